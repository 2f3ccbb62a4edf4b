"""Approximate reports stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from starmart.plans import sessions, subscriptions


def test_monthly_active_users_within_5_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    approx = {r.month: r.active_users for r in sessions.approx_monthly_active_users(spark, sf).collect()}
    s = sessions.Warehouse(spark, sf).sessions
    exact = {r.month: r.n for r in s.where(sessions.C.year_range("start_datetime", 2024))
             .groupBy(sessions.C.month_label("start_datetime").alias("month"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_plan_mix_within_5_percent(spark, data_dir):
    sf = f"{data_dir}/odd"
    approx = {r.plan_type: r.registrations_2024 for r in subscriptions.approx_plan_mix(spark, sf).collect()}
    exact = {r.plan_type: r.registrations_2024 for r in subscriptions.plan_mix(spark, sf).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_duration_quantiles_within_1_percent_rank(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    wh = sessions.Warehouse(spark, sf)
    usable = sessions.usable_durations(wh.sessions_in_year(2024), wh.dim_channel, 2024)
    values = {}
    for r in usable.select("channel_name", "duration_minutes").collect():
        values.setdefault(r.channel_name, []).append(r.duration_minutes)
    for r in sessions.approx_session_duration_quantiles(spark, sf).collect():
        vals = sorted(values[r.channel_name])
        n = len(vals)
        assert r.sessions == n
        for pct, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(pct * n / 100)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert hi >= lo, "the estimate must be one of the channel's durations"
            nearest = min(abs(k - target) for k in (lo, hi, min(max(target, lo), hi)))
            assert nearest <= 0.01 * n
