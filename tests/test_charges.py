"""Charges of running subscriptions, on the days worked out by hand."""

from datetime import date
from decimal import Decimal

from starmart.plans.charges import charges, lifetime_revenue_report, recurring_revenue_report

PAYMENTS = "user_registration_key long, start_date date, end_date date, payment_frequency_code string, cost_amount decimal(18,2)"


def payments(spark, *rows):
    day = lambda d: d and date.fromisoformat(d)
    return spark.createDataFrame([(k, day(a), day(b), f, c and Decimal(c)) for k, a, b, f, c in rows], PAYMENTS)


def days(spark, row, since="2024-01-01", until="2025-01-01"):
    return sorted(str(r.charged_on) for r in charges(payments(spark, row), since, until).collect())


def test_month_ends_are_kept_from_the_start(spark):
    assert days(spark, (1, "2024-01-31", "2024-04-30", "MONTHLY", "1")) == ["2024-01-31", "2024-02-29", "2024-03-31"]
    assert days(spark, (1, "2023-11-30", None, "QUARTERLY", "1")) == ["2024-02-29", "2024-05-30", "2024-08-30", "2024-11-30"]
    assert days(spark, (1, "2020-02-29", None, "ANNUALLY", "1"), "2023-01-01") == ["2023-02-28", "2024-02-29"]


def test_ends_weeks_and_other_codes(spark):
    assert days(spark, (1, "2023-12-20", "2024-01-17", "WEEKLY", "1")) == ["2024-01-03", "2024-01-10"]
    assert days(spark, (1, "2024-05-01", "2024-04-01", "MONTHLY", "1")) == ["2024-05-01"]
    assert days(spark, (1, "2024-05-01", None, "monthly", "1")) == days(spark, (1, "2024-05-01", None, None, "1")) == ["2024-05-01"]
    assert days(spark, (1, "2025-01-01", None, "WEEKLY", "1")) == days(spark, (1, None, None, "WEEKLY", "1")) == []
    assert len(days(spark, (1, "1700-01-01", None, "WEEKLY", "1"))) == 52


def test_months_of_a_year(spark):
    rows = payments(spark, (1, "2023-12-15", "2024-03-01", "MONTHLY", "5"), (2, "2024-02-01", None, "ONCE", None), (3, "2024-02-03", None, "ONCE", "2.50"))
    assert [tuple(r) for r in recurring_revenue_report(rows).collect()] == [
        ("2024-01", 0, 1, Decimal("5.00")), ("2024-02", 2, 1, Decimal("7.50"))]


def test_lifetime_of_a_cohort(spark):
    profiles = spark.createDataFrame(
        [(1, 10, date(2024, 9, 2)), (2, 10, date(2024, 11, 1)), (3, 11, date(2024, 9, 30)), (4, 12, None), (5, 13, date(2025, 1, 1))],
        "user_registration_id long, user_id long, registration_date date")
    paid = payments(spark, (2, "2024-10-15", None, "MONTHLY", "5"), (3, "2024-08-01", None, "ONCE", "1"), (4, "2024-08-01", None, "ONCE", "9"),
                    (99, "2024-08-01", None, "ONCE", "9"), (5, "2024-12-01", None, "ONCE", "9"))
    out = sorted(tuple(r) for r in lifetime_revenue_report(profiles, paid).collect())
    assert [(c, m, n, float(r), float(t), p) for c, m, n, r, t, p in out] == [
        ("2024-09", 0, 2, 1.0, 1.0, 0.5), ("2024-09", 1, 2, 5.0, 6.0, 3.0), ("2024-09", 2, 2, 5.0, 11.0, 5.5), ("2024-09", 3, 2, 5.0, 16.0, 8.0)]
