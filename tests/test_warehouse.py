"""Star tables, quality checks and the full job on the shared tables."""

import os

from pyspark.sql import functions as F

from starmart.plans import job, quality, tables
from starmart.plans.warehouse import Warehouse

CHECKS = [
    "dim_date not empty", "dim_channel surrogate key present", "dim_channel.channel_code unique",
    "dim_status surrogate key present", "dim_status.status_code unique", "dim_plan surrogate key present",
    "dim_plan.plan_id unique", "dim_user surrogate key present", "fact_play_session.start_date_key >=95% coverage",
    "fact_play_session.channel_key valid >=95%", "fact_play_session has duration_minutes",
]


def test_code_dimensions_follow_first_appearance(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    ch = [tuple(r) for r in tables.dim_channel(spark, sf).orderBy("channel_key").collect()]
    assert [(k, c) for k, c, _ in ch] == [(1, "BROWSER"), (2, "MOBILE"), (3, "TABLET")]
    st = [tuple(r)[:2] for r in tables.dim_status(spark, sf).orderBy("status_key").collect()]
    assert st == [(1, "COMPLETED"), (2, "ABORTED"), (3, "TIMEOUT")]


def test_dim_plan_keeps_every_listing(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    wh = Warehouse(spark, sf)
    plans = wh.clean("subscription_plan")
    freq = wh.clean("plan_payment_frequency")
    listings = {r.payment_frequency_code: r["count"] for r in freq.groupBy("payment_frequency_code").count().collect()}
    expected = sum(listings.get(r.payment_frequency_code, 1) for r in plans.collect())
    dp = wh.dim_plan
    assert dp.count() == expected
    assert [r.plan_key for r in dp.orderBy("plan_key").collect()] == list(range(1, expected + 1))


def test_dim_user_is_dense_and_deduplicated(spark, data_dir):
    for name in ("sf0.01", "odd"):
        du = tables.dim_user(spark, f"{data_dir}/{name}")
        n = du.count()
        assert du.agg(F.min("user_key"), F.max("user_key"), F.count_distinct("user_key")).first() == (1, n, n)
        cols = ["user_id", "username", "email_masked", "first_name", "last_name"]
        assert du.select(cols).distinct().count() == n
        users = spark.read.parquet(f"{data_dir}/{name}/app_user.parquet").select("user_id").distinct().count()
        assert du.select("user_id").distinct().count() == users


def test_facts_preserve_row_counts(spark, data_dir):
    sf = f"{data_dir}/odd"
    wh = Warehouse(spark, sf)
    assert wh.fact_play_session.count() == spark.read.parquet(f"{sf}/user_play_session.parquet").count()
    n = spark.read.parquet(f"{sf}/user_plan.parquet").count()
    assert wh.fact_subscription.count() == n
    assert wh.fact_payments.count() == n


def test_quality_report_names_and_order(spark, data_dir):
    rep = quality.data_quality_report(spark, f"{data_dir}/sf0.01").collect()
    assert [r.check for r in rep] == CHECKS
    assert [r.position for r in rep] == list(range(1, 12))
    by = {r.check: r.passed for r in rep}
    assert by["dim_plan.plan_id unique"] is False  # plan 9 is listed twice
    assert by["dim_channel.channel_code unique"] is True


def test_quality_checks_without_sessions(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, sf)
    dims = {n: wh.table(n) for n in ("dim_date", "dim_channel", "dim_status", "dim_plan", "dim_user")}
    rep = quality.data_quality_checks(dims, None).collect()
    assert [r.check for r in rep] == CHECKS[:8]


def test_unique_check_counts_nulls(spark):
    one = spark.createDataFrame([(1,), (None,)], "k int")
    two = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    assert one.agg(quality.unique_flag("k")).first()[0] is True
    assert two.agg(quality.unique_flag("k")).first()[0] is False


def test_publish_round_trips_and_replaces(spark, data_dir, scratch):
    out = f"{scratch}/publish"
    sf = f"{data_dir}/sf0.001"
    first = {(r.table_name, r.format): r.rows for r in job.publish_star_tables(spark, sf, out).collect()}
    again = {(r.table_name, r.format): r.rows for r in job.publish_star_tables(spark, sf, out).collect()}
    assert first == again
    assert {t for t, _ in first} == {"dim_date", "dim_channel", "dim_status", "dim_plan", "dim_user",
                                     "fact_play_session", "fact_subscription", "fact_payments"}
    for (t, fmt), n in first.items():
        assert n == first[(t, "parquet")]
    built = tables.dim_user(spark, sf)
    back = spark.read.option("header", True).csv(f"{out}/csv/dim_user")
    as_text = built.select([F.col(c).cast("string").alias(c) for c in built.columns])
    assert as_text.exceptAll(back.select(built.columns)).count() == 0


def test_full_job_and_summary(spark, data_dir, scratch):
    out = f"{scratch}/etl"
    sf = f"{data_dir}/sf0.001"
    summary = {(r.metric, r.label): r.value for r in job.etl_run_summary(spark, sf, out).collect()}
    assert sum(1 for m, _ in summary if m == "input_loaded") == 9
    assert summary[("checks_run", None)] == 11
    assert os.path.isdir(f"{out}/insights/monthly_revenue_forecast_2025")
    sessions = sum(v for (m, _), v in summary.items() if m == "sessions_2024")
    monthly = {r.month: r.sessions for r in spark.read.option("header", True).option("inferSchema", True)
               .csv(f"{out}/insights/monthly_sessions_2024").collect()}
    assert sessions == sum(monthly.values())


def test_quarantine_splits_every_row_once(spark, data_dir, scratch):
    out = f"{scratch}/quarantine"
    sf = f"{data_dir}/odd"
    q = job.quarantine_bad_sessions(spark, sf, out)
    total = spark.read.parquet(f"{sf}/user_play_session.parquet").count()
    clean = spark.read.parquet(f"{out}/clean_sessions")
    assert q.count() + clean.count() == total
    assert not {"reasons", "start_datetime_raw"} & set(clean.columns)
    assert q.where(F.size("reasons") == 0).count() == 0
    raw_junk = q.where(F.col("start_datetime") == "N/A").count()
    assert raw_junk > 0


def test_csv_export_reload_has_no_mismatch(spark, data_dir, scratch):
    rows = job.csv_export_reload(spark, f"{data_dir}/odd", f"{scratch}/csv-export").collect()
    assert len(rows) == 9
    assert all(r.mismatches == 0 for r in rows)


def test_inferred_csv_dates_survive_junk(spark, scratch):
    rows = [("2024-01-05T10:00:00.000-06:00", "2024-01-05", "a"), ("N/A", "unknown", "2024-01-05"),
            ("2024-01-06T11:00:00.000-06:00", "2024-01-06", "b"), ("soon", "2024-02-30", "c"),
            ("2024-01-07T12:00:00.000-06:00", "2024-01-07", "d")]
    path = f"{scratch}/inferred-junk"
    spark.createDataFrame(rows, "at string, day string, note string").write.option("header", True).csv(path)
    back = job.read_inferred_csv(spark, path)
    assert dict(back.dtypes) == {"at": "timestamp_ntz", "day": "date", "note": "string"}
    assert back.agg(F.count("at"), F.count("day"), F.count("note")).first()[:] == (3, 3, 5)


def test_inferred_csv_keeps_wall_clock_times(spark, scratch):
    from starmart.sources.raw import csv_sink

    # made-up rows for the test
    df = spark.createDataFrame([(1, "2024-12-31T20:30:00.000-06:00"), (2, "2024-01-01T00:00:00.000+09:00")],
                               "id bigint, start_date string")
    path = f"{scratch}/inferred-csv"
    csv_sink(df, path)
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        back = job.read_inferred_csv(spark, path)
        assert dict(back.dtypes)["start_date"] == "timestamp_ntz"
        got = sorted((r.id, str(r.start_date)) for r in back.collect())
        assert got == [(1, "2024-12-31 20:30:00"), (2, "2024-01-01 00:00:00")]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _wall_clock(text):
    import re
    from datetime import datetime

    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?([+-]\d{2}:\d{2})?", text or "")
    if not m:
        return None
    try:
        base = datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = (m.group(3) or ".")[1:]
    return base.replace(microsecond=int((frac + "000000")[:6])) if frac else base


def test_quarantine_reasons_match_a_row_by_row_check(spark, data_dir, scratch):
    import pyarrow.parquet as pq

    sf = f"{data_dir}/odd"
    tokens = {"", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}
    channels = {c for c in pq.read_table(f"{sf}/channel_code.parquet").column(0).to_pylist()
                if c is not None and c not in tokens}
    statuses = {c for c in pq.read_table(f"{sf}/status_code.parquet").column(0).to_pylist()
                if c is not None and c not in tokens}
    expected = []
    for r in pq.read_table(f"{sf}/user_play_session.parquet").to_pylist():
        s, e = _wall_clock(r["start_datetime"]), _wall_clock(r["end_datetime"])
        ch = None if r["channel_code"] in tokens else r["channel_code"]
        st = None if r["status_code"] in tokens else r["status_code"]
        reasons = [name for name, bad in (
            ("no_start", s is None), ("no_end", e is None), ("end_before_start", s is not None and e is not None and e < s),
            ("unknown_channel", ch not in channels), ("unknown_status", st not in statuses),
            ("no_user", r["user_id"] is None)) if bad]
        if reasons:
            expected.append((r["play_session_id"], r["start_datetime"], tuple(reasons)))
    got = [(r.play_session_id, r.start_datetime, tuple(r.reasons))
           for r in job.quarantine_bad_sessions(spark, sf, f"{scratch}/quarantine-brute").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_command_line_run_prints_the_summary(spark, data_dir, scratch, capsys):
    from starmart.__main__ import main

    main(["--input", f"{data_dir}/sf0.001", "--output", f"{scratch}/cli"])
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    metrics = [m for m, *_ in lines]
    assert metrics.count("input_loaded") == 9
    assert "checks_run" in metrics and "gross_revenue_2024" in metrics


def test_churn_by_cohort_uses_the_latest_subscription(spark):
    import datetime as dt

    from starmart.plans.subscriptions import churn_by_cohort_report

    d = dt.date
    # made-up registrations and subscriptions for the test
    regs = spark.createDataFrame(
        [(1, d(2024, 1, 5)), (2, d(2024, 1, 9)), (3, d(2024, 1, 20)), (4, None), (5, d(2024, 2, 1))],
        "user_registration_id bigint, registration_date date")
    subs = spark.createDataFrame([
        (1, 10, d(2024, 1, 6), d(2024, 3, 1)), (1, 11, d(2024, 3, 1), None),          # latest is open: not churned
        (2, 20, d(2024, 2, 1), d(2024, 5, 1)), (2, 21, d(2024, 2, 1), d(2024, 6, 1)),  # tie on start: id 21 wins
        (4, 40, d(2024, 1, 1), d(2024, 2, 1)),                                          # undated registration
        (5, 50, d(2024, 2, 2), d(2025, 3, 1)),                                          # ends after the year
    ], "user_registration_id bigint, payment_detail_id bigint, start_date date, end_date date")
    got = {r.cohort: (r.registrations, r.subscribed, r.churned, r.churn_share)
           for r in churn_by_cohort_report(regs, subs, 2024).collect()}
    assert got == {"2024-01": (3, 2, 1, 0.5), "2024-02": (1, 1, 0, 0.0)}
