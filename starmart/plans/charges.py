"""Revenue with renewals: every charge of every subscription.

A subscription is charged when it starts and again at each calendar step of its
payment frequency, for as long as it runs.  Subscriptions that agree in dates, price
and frequency are counted first, so the charges of a large table are worked out for
its distinct terms only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.ordering import sort_bounded
from starmart.plans.warehouse import FACT_PAYMENTS_SQL, Warehouse, star_sql

DEFAULT_YEAR = 2024
MONEY = "decimal(18,2)"

#: Days or months from one charge to the next, by payment frequency code.  Any other
#: code is charged once.
DAY_STEPS = {"WEEKLY": 7}
MONTH_STEPS = {"MONTHLY": 1, "QUARTERLY": 3, "ANNUALLY": 12}

TERMS = ("start_date", "end_date", "payment_frequency_code", "cost_amount")


def month_number(d: Column | str) -> Column:
    """Months since year 0 of a date."""
    return F.year(d) * 12 + F.month(d)


def _step(steps: dict[str, int]) -> Column:
    """The step of a row's frequency code; null if it has none of these."""
    code, out = F.col("payment_frequency_code"), F.lit(None).cast("int")
    for name, n in steps.items():
        out = F.when(code == name, n).otherwise(out)
    return out


def charges(payments: DataFrame, since: str | None, until: str, by: Sequence[str] = ()) -> DataFrame:
    """Charges dated from ``since`` (or ever) to before ``until``, both first days of a month.

    One row per charge date and set of equal terms (and ``by``): ``charged_on``,
    ``is_first``, ``cost_amount`` and ``n``, the subscriptions charged.  Month steps
    keep the start's day of the month, or fall on the last day of a shorter month.
    ``payments`` must hold each subscription once.
    """
    terms = payments.where(F.col("start_date").isNotNull()).groupBy(*by, *TERMS).agg(F.count("*").alias("n"))
    start, until_day = F.col("start_date"), F.lit(until).cast("date")
    days, months = _step(DAY_STEPS), _step(MONTH_STEPS)
    last = F.coalesce(
        F.floor((F.datediff(until_day, start) - 1) / days),
        F.floor((month_number(until_day) - 1 - month_number(start)) / months),
        F.lit(0),
    ).cast("int")
    first = F.lit(0)
    if since is not None:
        since_day = F.lit(since).cast("date")
        reached = F.coalesce(
            F.ceil(F.datediff(since_day, start) / days), F.ceil((month_number(since_day) - month_number(start)) / months), F.lit(0))
        first = F.greatest(reached, F.lit(0)).cast("int")
    turns = F.when(last >= first, F.sequence(first, F.greatest(first, last)))
    dated = terms.withColumn("_turn", F.explode(turns))
    charged_on = F.when(days.isNotNull(), F.date_add(start, F.col("_turn") * days)).when(
        months.isNotNull(), F.add_months(start, F.col("_turn") * months)).otherwise(start)
    dated = dated.withColumn("charged_on", charged_on).withColumn("is_first", F.col("_turn") == 0)
    runs = F.col("is_first") | F.col("end_date").isNull() | (F.col("charged_on") < F.col("end_date"))
    in_time = F.col("charged_on") < until_day
    if since is not None:
        in_time = in_time & (F.col("charged_on") >= F.lit(since).cast("date"))
    return dated.where(runs & in_time).select(*by, "charged_on", "is_first", "cost_amount", "n")


def _revenue() -> Column:
    return F.coalesce(F.sum(F.col("cost_amount") * F.col("n")), F.lit(0)).cast(MONEY)


def recurring_revenue_report(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """First charges, renewals and revenue per month of the year."""
    due = charges(payments, f"{year}-01-01", f"{year + 1}-01-01")
    counted = lambda first: F.coalesce(F.sum(F.when(F.col("is_first") == first, F.col("n"))), F.lit(0)).alias(
        "first_charges" if first else "renewals")
    out = due.groupBy(C.month_label("charged_on").alias("month")).agg(counted(True), counted(False), _revenue().alias("revenue"))
    return sort_bounded(out, "month")


def lifetime_revenue_report(registrations: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Revenue of each registration month's players, month by month up to the end of ``year``."""
    last_month = F.lit(f"{year}-12-01").cast("date")
    joined = registrations.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("registration_date").alias("_since"))
    joined = joined.select(F.col("user_id").alias("_player"), F.trunc("_since", "month").alias("_cohort")).where(F.col("_cohort") <= last_month)
    owner = registrations.select(F.col("user_registration_id").alias("_reg"), F.col("user_id").alias("_player")).distinct()
    owner = owner.join(joined, "_player").select("_reg", "_cohort")
    paid = payments.join(owner, F.col("user_registration_key") == F.col("_reg"))
    due = charges(paid, None, f"{year + 1}-01-01", by=["_cohort"])
    since = F.greatest(month_number("charged_on") - month_number("_cohort"), F.lit(0)).cast("int")
    earned = due.groupBy("_cohort", since.alias("months_since")).agg(_revenue().alias("revenue"))
    months = F.sequence(F.lit(0), (month_number(last_month) - month_number("_cohort")).cast("int"))
    grid = joined.groupBy("_cohort").agg(F.count("*").alias("players")).withColumn("months_since", F.explode(months))
    upto = Window.partitionBy("_cohort").orderBy("months_since")
    out = grid.join(earned, ["_cohort", "months_since"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
    out = out.withColumn("revenue_to_date", F.sum("revenue").over(upto).cast(MONEY))
    return out.select(
        C.month_label("_cohort").alias("cohort"), "months_since", "players", "revenue", "revenue_to_date",
        (F.col("revenue_to_date").cast("double") / F.col("players")).alias("per_player"))


# --- queries over a source folder --------------------------------------------

def recurring_revenue(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """What running subscriptions are charged per month of the year, renewals included."""
    return recurring_revenue_report(Warehouse(spark, source_dir).payments_of(once=True), year)


def lifetime_revenue_by_cohort(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Revenue with renewals per registration month and month since, added up per player."""
    wh = Warehouse(spark, source_dir)
    return lifetime_revenue_report(wh.registrations, wh.payments_of(once=True), year)


# --- expected-result SQL (DuckDB over the raw tables) --------------------------------

_CHARGES_SQL = """
, u AS (SELECT DISTINCT * FROM payments WHERE start_date IS NOT NULL),
steps AS (
  SELECT u.*, k, CAST(start_date + CASE payment_frequency_code WHEN 'WEEKLY' THEN to_days(CAST(7 * k AS INT))
      WHEN 'MONTHLY' THEN to_months(CAST(k AS INT)) WHEN 'QUARTERLY' THEN to_months(CAST(3 * k AS INT))
      ELSE to_months(CAST(12 * k AS INT)) END AS DATE) AS charged_on
  FROM u, generate_series(0, 120) g(k)
  WHERE k = 0 OR payment_frequency_code IN ('WEEKLY', 'MONTHLY', 'QUARTERLY', 'ANNUALLY')),
charges AS (SELECT * FROM steps WHERE charged_on < DATE '2025-01-01' AND (k = 0 OR end_date IS NULL OR charged_on < end_date))"""

RECURRING_REVENUE_SQL = f"""WITH {FACT_PAYMENTS_SQL}{_CHARGES_SQL}
SELECT strftime(charged_on, '%Y-%m') AS month, count(*) FILTER (WHERE k = 0) AS first_charges,
  count(*) FILTER (WHERE k > 0) AS renewals, CAST(coalesce(sum(cost_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM charges WHERE charged_on >= DATE '2024-01-01' GROUP BY 1 ORDER BY 1"""

LIFETIME_REVENUE_BY_COHORT_SQL = star_sql(_CHARGES_SQL.lstrip("\n") + """,
joined AS (SELECT user_id, date_trunc('month', min(registration_date)) AS cohort FROM clean_registrations GROUP BY 1),
cohorts AS (SELECT cohort, count(*) AS players FROM joined WHERE cohort <= DATE '2024-12-01' GROUP BY 1),
earned AS (
  SELECT j.cohort, greatest(0, date_diff('month', j.cohort, date_trunc('month', c.charged_on))) AS m, sum(c.cost_amount) AS revenue
  FROM charges c JOIN (SELECT DISTINCT user_registration_id, user_id FROM clean_registrations) r
    ON c.user_registration_key = r.user_registration_id JOIN joined j USING (user_id) GROUP BY 1, 2),
grid AS (SELECT cohort, players, m FROM cohorts, generate_series(0, 2000) g(m) WHERE m <= date_diff('month', cohort, DATE '2024-12-01')),
filled AS (SELECT g.*, coalesce(e.revenue, 0) AS revenue FROM grid g LEFT JOIN earned e ON g.cohort = e.cohort AND g.m = e.m)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(m AS INT) AS months_since, players, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CAST(sum(revenue) OVER w AS DECIMAL(18,2)) AS revenue_to_date, CAST(sum(revenue) OVER w AS DOUBLE) / players AS per_player
FROM filled WINDOW w AS (PARTITION BY cohort ORDER BY m)""")
