"""Streaming jobs over hand-built landing files, with restarts between arrivals."""

import datetime as dt

from starmart.plans import sessions as S
from starmart.streaming import jobs

SCHEMA = ("play_session_id bigint, user_id bigint, start_datetime string, end_datetime string, "
          "channel_code string, status_code string")

# made-up session rows for the test: a re-sent copy, a late row, junk starts
BATCHES = [
    [(1, 10, "2024-01-05T10:00:00.000-06:00", "2024-01-05T10:30:00.000-06:00", "BROWSER", "COMPLETED"),
     (2, 11, "2024-01-05T11:00:00.000-06:00", None, "KIOSK", "ABORTED"),
     (3, None, "N/A", None, None, None)],
    [(1, 10, "2024-01-05T10:00:00.000-06:00", "2024-01-05T10:30:00.000-06:00", "BROWSER", "COMPLETED"),
     (4, 10, "2024-02-01T09:00:00.000-06:00", "2024-02-01T08:00:00.000-06:00", "MOBILE", "TIMEOUT")],
    [(5, 12, "2024-01-04T23:00:00.000-06:00", "2024-01-05T00:10:00.000-06:00", "mobile", "UNKNOWN")],
]


def _land_and_run(spark, scratch, name, run):
    landing = f"{scratch}/{name}/landing"
    result = None
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        result = run(landing, f"{scratch}/{name}")
    return result


def test_session_fact_stream_keeps_each_session_once(spark, data_dir, scratch):
    codes = f"{data_dir}/sf0.001"
    fact = _land_and_run(spark, scratch, "fact", lambda l, o: jobs.stream_session_fact(spark, l, codes, o))
    assert sorted(r.play_session_key for r in fact.collect()) == [1, 2, 3, 4, 5]
    late = fact.where("play_session_key = 5").first()
    assert late.start_datetime == dt.datetime(2024, 1, 4, 23, 0) and late.channel_key is None
    assert abs(fact.where("play_session_key = 1").first().duration_minutes - 30.0) < 1e-9


def test_monthly_and_daily_counts_match_batch(spark, data_dir, scratch):
    codes = f"{data_dir}/sf0.001"
    monthly = _land_and_run(spark, scratch, "monthly",
                            lambda l, o: jobs.stream_monthly_sessions_by_channel(spark, l, codes, o))
    got = {(r.month, r.channel_name): r.sessions for r in monthly.collect()}
    assert got == {("2024-01", "Web browser"): 1, ("2024-01", None): 2, ("2024-02", "Mobile app"): 1}
    daily = _land_and_run(spark, scratch, "daily", lambda l, o: jobs.stream_daily_active_users(spark, l, o))
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    from starmart.sources.raw import clean_play_sessions
    expected = S.daily_active_users_report(clean_play_sessions(all_rows))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, expected.select("activity_date", "active_users",
                                                                                      "sessions").collect()))


def test_quarantine_stream_routes_each_row(spark, data_dir, scratch):
    codes = f"{data_dir}/sf0.001"
    q = _land_and_run(spark, scratch, "quarantine",
                      lambda l, o: jobs.stream_quarantine_bad_sessions(spark, l, codes, o))
    reasons = {r.play_session_id: list(r.reasons) for r in q.collect()}
    assert reasons[2] == ["no_end", "unknown_channel"]
    assert reasons[3] == ["no_start", "no_end", "unknown_channel", "unknown_status", "no_user"]
    assert reasons[4] == ["end_before_start"]
    assert 1 not in reasons
    total = q.count() + spark.read.parquet(f"{scratch}/quarantine/clean_sessions").count()
    assert total == sum(len(b) for b in BATCHES)


def test_hourly_window_stream_counts_final_hours(spark, scratch):
    hourly = _land_and_run(spark, scratch, "hourly",
                           lambda l, o: jobs.stream_windowed_sessions_with_watermark(spark, l, o, "1 hour"))
    rows = {r.hour_start: r.sessions for r in hourly.collect()}
    assert rows.get(dt.datetime(2024, 1, 5, 10, 0)) == 1
    assert all(v >= 1 for v in rows.values())


def test_stream_starts_before_any_file_lands(spark, data_dir, scratch):
    import os

    landing = f"{scratch}/empty/landing"
    os.makedirs(landing, exist_ok=True)
    fact = jobs.stream_session_fact(spark, landing, f"{data_dir}/sf0.001", f"{scratch}/empty")
    assert fact.count() == 0
    spark.createDataFrame(BATCHES[0], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    fact = jobs.stream_session_fact(spark, landing, f"{data_dir}/sf0.001", f"{scratch}/empty")
    assert sorted(r.play_session_key for r in fact.collect()) == [1, 2, 3]


def test_hourly_stream_drops_rows_later_than_the_allowance(spark, scratch):
    import datetime as dt

    # made-up session rows for the test
    def row(i, start):
        return (i, 1, start, None, "BROWSER", "COMPLETED")

    arrivals = [
        [row(1, "2024-03-10T10:15:00.000-06:00"), row(2, "2024-03-10T11:20:00.000-06:00")],
        [row(3, "2024-03-01T09:00:00.000-06:00"),      # nine days behind the watermark: dropped
         row(4, "2024-03-10T10:45:00.000-06:00")],     # within the allowance: counted
        [row(5, "2024-03-14T08:00:00.000-06:00")],     # moves the watermark past 10 March
        [row(6, "2199-01-01T00:00:00.000-06:00")],     # not yet possible: must not move the watermark
        [row(7, "2024-03-14T08:30:00.000-06:00")],
        [row(8, "2024-03-18T08:00:00.000-06:00")],
    ]
    landing, out = f"{scratch}/late/landing", f"{scratch}/late"
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        hourly = jobs.stream_windowed_sessions_with_watermark(spark, landing, out, "1 day")
    got = {r.hour_start: r.sessions for r in hourly.collect()}
    assert got.get(dt.datetime(2024, 3, 10, 10, 0)) == 2
    assert got.get(dt.datetime(2024, 3, 10, 11, 0)) == 1
    assert dt.datetime(2024, 3, 1, 9, 0) not in got
    assert got.get(dt.datetime(2024, 3, 14, 8, 0)) == 2
