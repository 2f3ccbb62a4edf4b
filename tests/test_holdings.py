"""Subscriptions held on a day, peaks of running sessions, forecasts in hindsight and favourite channels."""

from datetime import date, datetime

from starmart.operators.trend import backtest
from starmart.plans.capacity import peak_concurrent_report
from starmart.plans.holdings import sessions_by_plan_held_report, subscriber_movements_report
from starmart.plans.subscriptions import favourite_channels

PROFILES = "user_registration_id long, user_id long"


def test_the_latest_of_several_subscriptions_counts(spark):
    profiles = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], PROFILES)
    paid = spark.createDataFrame([
        (1, 1, date(2024, 1, 1), None, "month"), (2, 2, date(2024, 3, 1), date(2024, 3, 5), "year"),
        (2, 3, date(2024, 3, 1), date(2024, 3, 3), "once"), (3, 4, date(2024, 3, 2), date(2024, 3, 2), "year"),
    ], "user_registration_key long, payment_detail_id long, start_date date, end_date date, payment_frequency_desc string")
    paid = paid.selectExpr("*", "payment_frequency_desc AS payment_frequency_code")
    at = lambda d: datetime(2024, 3, d, 12)
    fact = spark.createDataFrame(
        [(1, 10, at(2), 5.0), (2, 10, at(4), 5.0), (3, 10, at(5), -1.0), (3, 10, at(5), -1.0), (4, 11, at(2), 1.0), (5, None, at(2), None)],
        "play_session_key long, user_id long, start_datetime timestamp_ntz, duration_minutes double")
    got = {r.plan_type: tuple(r)[2:] for r in sessions_by_plan_held_report(fact, paid, profiles).collect()}
    assert got == {"One-time": (1, 1, 5.0), "Subscription (Annual)": (1, 1, 5.0), "Subscription (Monthly)": (1, 1, 0.0), None: (2, 1, 1.0)}


def test_movements_add_up(spark):
    subs = spark.createDataFrame([
        (1, 1, 5, date(2023, 12, 1), date(2024, 2, 15)), (1, 2, None, date(2024, 4, 1), None), (1, 3, 6, date(2024, 5, 1), None),
        (2, 4, 5, date(2024, 2, 1), date(2024, 2, 20)), (9, 5, 5, date(2024, 2, 1), None), (2, 6, 5, None, None),
    ], "user_registration_id long, payment_detail_id long, plan_id long, start_date date, end_date date")
    rows = {r.month: tuple(r)[1:] for r in subscriber_movements_report(subs, spark.createDataFrame([(1, 10), (2, 11)], PROFILES)).collect()}
    assert len(rows) == 12 and all(o + w + b - lost == c for o, w, b, lost, _, c in rows.values())
    assert rows["2024-02"] == (1, 0, 0, 1, 0, 0) and rows["2024-04"] == (0, 0, 1, 0, 0, 1)
    assert rows["2024-05"] == (1, 0, 0, 0, 1, 1) and rows["2024-12"] == (1, 0, 0, 0, 0, 1)


def test_peaks_carry_over_midnight(spark):
    t = lambda d, h, m=0: datetime(2024, 1, d, h, m)
    rows = [(1, t(1, 22), t(2, 2)), (2, t(1, 23), t(4, 1)), (3, t(2, 2), t(2, 3)), (4, t(2, 5), t(2, 5)), (5, t(2, 6), None), (1, t(1, 22), t(2, 2)),
            (6, t(4, 0), t(4, 3)), (7, t(5, 9), t(5, 10)), (8, t(5, 10), t(5, 11))]
    out = peak_concurrent_report(spark.createDataFrame(rows, "play_session_id long, start_datetime timestamp_ntz, end_datetime timestamp_ntz"))
    assert [tuple(r) for r in out.collect()] == [
        (date(2024, 1, 1), 2, t(1, 23)), (date(2024, 1, 2), 2, t(2, 0)), (date(2024, 1, 4), 2, t(4, 0)), (date(2024, 1, 5), 1, t(5, 9))]


def test_a_month_is_judged_by_the_months_before_it(spark):
    series = spark.createDataFrame([("2024-05", 50), ("2024-01", 10), ("2024-02", 20)], "month string, n long")
    assert [tuple(r) for r in backtest(series, "n").collect()] == [("2024-05", 2, 50.0, 30.0, -20.0)]
    assert backtest(series.where("n < 50"), "n").count() == 0


def test_ties_go_to_the_first_channel_name(spark):
    fact = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (2, 7, 2), (3, 8, None), (4, None, 1)], "play_session_key long, user_id long, channel_key long")
    names = spark.createDataFrame([(1, "web"), (2, "app")], "channel_key long, channel_name string")
    assert [tuple(r) for r in favourite_channels(fact, names).collect()] == [(7, "app")]
