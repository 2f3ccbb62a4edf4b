"""Cleaning, masking, labelling and calendar expressions on hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.sources.raw import normalize_columns


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_local_timestamp_drops_offset_in_any_zone(spark):
    vals = ["2024-12-31T20:30:00.000-06:00", "2024-01-02 03:04:05", "0000-00-00 00:00:00", "N/A", "", None,
            "2024-02-30T00:00:00.000-06:00", "2024-01-01"]
    for zone in ("UTC", "America/Chicago", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = one_col(spark, vals, C.local_timestamp)
        assert got == [dt.datetime(2024, 12, 31, 20, 30), dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None, None,
                       None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_date_nulls_sentinel_and_impossible_dates(spark):
    vals = ["2024-12-31T20:30:00.000-06:00", "9999-01-01T00:00:00.000-06:00", "2024-02-30", "junk", "2024-03-02"]
    assert one_col(spark, vals, C.local_date) == [dt.date(2024, 12, 31), None, None, None, dt.date(2024, 3, 2)]


def test_expiry_is_last_day_of_month(spark):
    vals = ["12/26", "02/28", "13/26", "00/26", "N/A", "2/26"]
    assert one_col(spark, vals, C.month_year_expiry) == [dt.date(2026, 12, 31), dt.date(2028, 2, 29), None, None, None, None]


def test_decimal_amount(spark):
    vals = ["1.99", " -3 ", "0", "12.00", "abc", "n/a", None]
    assert one_col(spark, vals, C.decimal_amount) == [Decimal("1.99"), Decimal("-3.00"), Decimal("0.00"),
                                                      Decimal("12.00"), None, None, None]


def test_mask_email(spark):
    # made-up addresses for the test
    vals = ["abcd@x.io", "ab@x.io", "@x.io", "ab.c@d@e", "plain", None, "éabc@x.io", "a@b"]
    assert one_col(spark, vals, C.mask_email) == ["a**d@x.io", "**@x.io", "@x.io", "a**c@d@e", "plain", None,
                                                  "é**c@x.io", "*@b"]


def test_plan_type_rules(spark):
    df = spark.createDataFrame([
        ("Annual subscription", "X"), ("once a year", None), (None, "ANNUALLY"), ("Weekly", "MONTHLY"),
        ("Once per quarter", None), ("Weekly billing", None), (None, "YEARLY_PROMO"), (None, None), ("One time", None),
    ], "d string, c string")
    got = [r[0] for r in df.select(C.plan_type("d", "c")).collect()]
    assert got == ["Subscription (Monthly)", "One-time", "Subscription (Annual)", "Other/Unknown", "One-time",
                   "Other/Unknown", "Subscription (Annual)", "Other/Unknown", "Other/Unknown"]


def test_calendar_and_duration(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 6),)], "d date")
    got = df.select(C.date_key("d"), C.day_of_week("d"), C.is_weekend("d")).collect()
    assert [tuple(r) for r in got] == [(20240101, 0, 0), (20240106, 5, 1)]
    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    df = spark.createDataFrame([(t, t + dt.timedelta(seconds=90)), (t, t - dt.timedelta(seconds=90)), (t, None)],
                               "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(C.minutes_between("s", "e")).collect()] == [1.5, -1.5, None]


def test_null_tokens_exact_only(spark):
    vals = ["N/A", "N/A@example.com", " n/a", "null", "x"]
    assert one_col(spark, vals, C.null_tokens_to_null) == [None, "N/A@example.com", " n/a", None, "x"]


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` User  ID ` int, `Plan Id` int")
    assert normalize_columns(df).columns == ["user__id", "plan_id"]
    clash = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    try:
        normalize_columns(clash)
    except ValueError:
        return
    raise AssertionError("a name collision must fail")


def test_durations_and_instants_ignore_daylight_saving(spark):
    from starmart.streaming.jobs import instant_wall_clock, wall_clock_instant

    # 02:24:52 does not exist on the Chicago clock on 10 March 2024; the wall-clock value is kept anyway
    rows = [(dt.datetime(2024, 3, 10, 2, 24, 52), dt.datetime(2024, 3, 10, 3, 56, 12)),
            (dt.datetime(2024, 11, 3, 0, 30), dt.datetime(2024, 11, 3, 2, 30)),
            (dt.datetime(2024, 7, 1, 23, 59, 59, 500000), dt.datetime(2024, 7, 2, 0, 0, 0, 250000))]
    for zone in ("UTC", "America/Chicago", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
        got = df.select(C.minutes_between("s", "e").alias("m"), instant_wall_clock(wall_clock_instant("s")).alias("r"),
                        F.unix_micros(wall_clock_instant("s")).alias("u")).collect()
        assert [round(r.m, 6) for r in got] == [91.333333, 120.0, 0.0125]
        assert [r.r for r in got] == [s for s, _ in rows]
        assert got[0].u == 1710037492000000  # 2024-03-10 02:24:52 read as UTC
    spark.conf.set("spark.sql.session.timeZone", "UTC")
