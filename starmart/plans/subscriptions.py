"""Subscription reports: plan mix, proxy revenue, forecasts, switches and lengths.

Revenue is a proxy: each subscription books one plan price in its start
month, with no renewals or proration.  Reports that count subscriptions take
``payments`` with each subscription once.  Money stays ``decimal(18,2)`` so
sums are exact whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.lookups import last_wins_table
from starmart.operators.ordering import sort_bounded
from starmart.operators.trend import backtest, forecast, linear_trend
from starmart.plans.sessions import distinct_sessions, monthly_sessions_report, with_channel_name
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw import ORDER_COL

DEFAULT_YEAR = 2024
MONEY = "decimal(18,2)"


def _in_year(payments: DataFrame, year: int) -> DataFrame:
    return payments.where(C.year_range("start_date", year, timestamp=False))


def _money_sum(c: str = "cost_amount"):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def with_plan_type(payments: DataFrame) -> DataFrame:
    """Add ``plan_type`` from the frequency label, else the frequency code."""
    return payments.withColumn("plan_type", C.plan_type("payment_frequency_desc", "payment_frequency_code"))


# --- DataFrame-level reports -------------------------------------------------

def plan_mix_report(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    col = f"registrations_{year}"
    counts = (
        with_plan_type(_in_year(payments, year)).groupBy("plan_type")
        .agg(F.count_distinct("user_registration_key").alias(col))
    )
    return sort_bounded(counts, F.col(col).desc(), F.col("plan_type").asc())


def approx_plan_mix_report(payments: DataFrame, year: int = DEFAULT_YEAR, rsd: float = 0.01) -> DataFrame:
    col = f"registrations_{year}"
    counts = (
        with_plan_type(_in_year(payments, year)).groupBy("plan_type")
        .agg(F.approx_count_distinct("user_registration_key", rsd).alias(col))
    )
    return sort_bounded(counts, F.col(col).desc(), F.col("plan_type").asc())


def monthly_revenue_report(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    counts = (
        _in_year(payments, year).groupBy(C.month_label("start_date").alias("month"))
        .agg(_money_sum().alias("revenue"))
    )
    return sort_bounded(counts, "month")


def revenue_forecast_report(monthly: DataFrame, year: int = DEFAULT_YEAR, horizon: int = 12) -> DataFrame:
    return sort_bounded(forecast(monthly, "revenue", year + 1, horizon, "forecast_revenue"), "month")


def gross_revenue_report(monthly: DataFrame) -> DataFrame:
    return monthly.agg(_money_sum("revenue").alias("gross_revenue"))


def trend_fit_report(monthly_sessions: DataFrame | None, monthly_revenue: DataFrame | None) -> DataFrame | None:
    parts = []
    if monthly_sessions is not None:
        parts.append(linear_trend(monthly_sessions, "sessions").select(F.lit("sessions").alias("series"), "*"))
    if monthly_revenue is not None:
        parts.append(linear_trend(monthly_revenue, "revenue").select(F.lit("revenue").alias("series"), "*"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_backtest_report(monthly_sessions: DataFrame | None, monthly_revenue: DataFrame | None) -> DataFrame | None:
    """Each month of both series beside what the months before it predicted."""
    parts = [
        backtest(monthly, name).select(F.lit(name).alias("series"), "*")
        for name, monthly in (("sessions", monthly_sessions), ("revenue", monthly_revenue)) if monthly is not None
    ]
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None


def favourite_channels(fact: DataFrame, dim_channel: DataFrame | None) -> DataFrame:
    """``(player, channel_name)``: the channel with most of a player's sessions, ties to the first name.

    Counts per player and channel are combined before they are compared, so a player
    with very many sessions is a few rows.
    """
    named = with_channel_name(distinct_sessions(fact.where(F.col("user_id").isNotNull())), dim_channel)
    used = named.where(F.col("channel_name").isNotNull()).groupBy(F.col("user_id").alias("player"), "channel_name").agg(
        F.count("*").alias("n"))
    return used.groupBy("player").agg(F.min_by("channel_name", F.struct(-F.col("n"), "channel_name")).alias("channel_name"))


def revenue_by_channel_report(payments: DataFrame, registrations: DataFrame, fact_sessions: DataFrame,
                              dim_channel: DataFrame | None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Proxy revenue by the channel that each subscription's player uses most."""
    owner = registrations.select(F.col("user_registration_id").alias("_reg"), F.col("user_id").alias("_user")).distinct()
    p = _in_year(payments, year).select("user_registration_key", "cost_amount")
    p = p.join(owner, p["user_registration_key"] == owner["_reg"], "left")
    favourite = favourite_channels(fact_sessions, dim_channel)
    per_user = p.groupBy("_user").agg(F.count("*").alias("n"), F.sum("cost_amount").alias("cost"))
    return per_user.join(favourite, per_user["_user"] == favourite["player"], "left").groupBy("channel_name").agg(
        F.count("_user").alias("players"), F.sum("n").alias("subscriptions"), _money_sum("cost").alias("revenue"))


def monthly_revenue_by_plan_type_report(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    p = with_plan_type(_in_year(payments, year))
    return p.groupBy(C.month_label("start_date").alias("month"), "plan_type").agg(
        F.count("*").alias("subscriptions"), _money_sum().alias("revenue")
    )


def revenue_forecast_by_plan_type_report(by_type: DataFrame, year: int = DEFAULT_YEAR, horizon: int = 12) -> DataFrame:
    return forecast(by_type, "revenue", year + 1, horizon, "forecast_revenue", by=["plan_type"])


def plan_mix_by_month_report(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    p = with_plan_type(_in_year(payments, year))
    return p.groupBy(C.month_label("start_date").alias("month"), "plan_type").agg(
        F.count_distinct("user_registration_key").alias("registrations")
    )


def plan_switches_report(subscriptions: DataFrame) -> DataFrame:
    s = subscriptions.select("user_registration_id", "payment_detail_id", "plan_id", "start_date").distinct()
    known = F.col("start_date").isNotNull()
    first_order = F.when(known, F.struct(F.col("start_date"), F.col("payment_detail_id")))
    last_order = first_order
    picked = F.struct(F.col("plan_id").alias("plan_id"), F.col("start_date").alias("start_date"))
    agg = s.groupBy("user_registration_id").agg(
        F.count_distinct("payment_detail_id").alias("subscriptions"),
        F.min_by(picked, first_order).alias("_first"),
        F.max_by(picked, last_order).alias("_last"),
    )
    return agg.where(F.col("subscriptions") >= 2).select(
        "user_registration_id", "subscriptions",
        F.col("_first.plan_id").alias("first_plan_id"), F.col("_first.start_date").alias("first_start"),
        F.col("_last.plan_id").alias("last_plan_id"), F.col("_last.start_date").alias("last_start"),
    )


def revenue_by_payment_method_report(payments: DataFrame, details: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    p = _in_year(payments, year)
    d = details.select(F.col("payment_detail_id").alias("_pdi"), "payment_method_code").dropDuplicates(["_pdi"])
    j = p.join(d, p["payment_detail_id"] == d["_pdi"], "left")
    return j.groupBy("payment_method_code").agg(F.count("*").alias("subscriptions"), _money_sum().alias("revenue"))


def revenue_by_plan_report(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    p = _in_year(payments, year)
    per_plan = p.groupBy("plan_id").agg(F.count("*").alias("subscriptions"), _money_sum().alias("revenue"))
    # one row per plan id: the year's total is a tiny single-task window
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, (F.col("revenue") / total).cast("double"))
    return per_plan.withColumn("share", share)


def subscription_lengths_report(payments: DataFrame) -> DataFrame:
    p = with_plan_type(payments.where(F.col("start_date").isNotNull()))
    days = F.when(F.col("end_date").isNotNull(), F.datediff("end_date", "start_date"))
    return p.groupBy("plan_type").agg(
        F.count("*").alias("subscriptions"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("open_ended"),
        F.count(days).alias("closed"),
        F.avg(days).cast("double").alias("avg_days"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def latest_plan_terms_report(plans: DataFrame) -> DataFrame:
    return last_wins_table(plans, "plan_id", ["payment_frequency_code", "cost_amount"], ORDER_COL)


def churn_by_cohort_report(registrations: DataFrame, subscriptions: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per registration month: registrations, those with a subscription, and those
    whose latest subscription (latest start, ties by highest payment detail id)
    had ended by the end of ``year``."""
    as_of = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    regs = registrations.where(F.col("registration_date").isNotNull()).select(
        "user_registration_id", C.month_label("registration_date").alias("cohort")).distinct()
    subs = subscriptions.select("user_registration_id", "payment_detail_id", "start_date", "end_date").distinct()
    latest = subs.where(F.col("start_date").isNotNull()).groupBy(F.col("user_registration_id").alias("_rid")).agg(
        F.max_by(F.struct(F.col("end_date").alias("end_date")),
                 F.struct(F.col("start_date"), F.col("payment_detail_id"))).alias("_latest"))
    # one row per registration id on both sides, so the join never multiplies
    j = regs.join(latest, regs["user_registration_id"] == latest["_rid"], "left")
    ended = F.col("_latest.end_date") <= as_of
    out = j.groupBy("cohort").agg(
        F.count("*").alias("registrations"),
        F.count("_rid").alias("subscribed"),
        F.count(F.when(ended, 1)).alias("churned"),
    ).withColumn("churn_share", F.when(F.col("subscribed") > 0, F.col("churned") / F.col("subscribed")).cast("double"))
    return sort_bounded(out, "cohort")


# --- queries over a source folder --------------------------------------------

def _payments(spark: SparkSession, source_dir: str, year: int | None, once: bool = False) -> DataFrame:
    return Warehouse(spark, source_dir).payments_of(year, once)


def plan_mix(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct registrations per plan type among the year's starts."""
    return plan_mix_report(_payments(spark, source_dir, year), year)


def approx_plan_mix(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Approximate distinct registrations per plan type among the year's starts."""
    return approx_plan_mix_report(_payments(spark, source_dir, year), year)


def monthly_revenue(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Proxy revenue per start month of the year."""
    return monthly_revenue_report(_payments(spark, source_dir, year), year)


def revenue_forecast(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, horizon: int = 12) -> DataFrame:
    """Next year's monthly proxy revenue from this year's linear trend."""
    return revenue_forecast_report(monthly_revenue(spark, source_dir, year), year, horizon)


def gross_revenue(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Total proxy revenue of the year."""
    return gross_revenue_report(monthly_revenue(spark, source_dir, year))


def trend_fit_2024(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Slope, intercept and months used of the sessions and revenue trends."""
    wh = Warehouse(spark, source_dir)
    sessions = wh.sessions_in_year(year)
    payments = wh.payments_of(year)
    return trend_fit_report(
        None if sessions is None else monthly_sessions_report(sessions, year),
        None if payments is None else monthly_revenue_report(payments, year),
    )


def forecast_backtest(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How well the linear trend of earlier months would have predicted each month of the year."""
    wh = Warehouse(spark, source_dir)
    sessions, payments = wh.sessions_in_year(year), wh.payments_of(year)
    return forecast_backtest_report(
        None if sessions is None else monthly_sessions_report(sessions, year),
        None if payments is None else monthly_revenue_report(payments, year))


def revenue_by_channel(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Proxy revenue per channel, each subscription credited to its player's favourite one."""
    wh = Warehouse(spark, source_dir)
    return revenue_by_channel_report(wh.payments_of(year, once=True), wh.registrations, wh.fact_play_session, wh.dim_channel, year)


def monthly_revenue_by_plan_type(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Proxy revenue per start month and plan type, each subscription once."""
    return monthly_revenue_by_plan_type_report(_payments(spark, source_dir, year, once=True), year)


def revenue_forecast_by_plan_type(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR,
                                  horizon: int = 12) -> DataFrame:
    """Per-plan-type projection of next year's monthly proxy revenue."""
    return revenue_forecast_by_plan_type_report(monthly_revenue_by_plan_type(spark, source_dir, year), year, horizon)


def plan_mix_by_month(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct registrations starting a subscription per month and plan type."""
    return plan_mix_by_month_report(_payments(spark, source_dir, year), year)


def plan_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations with several subscriptions, with first and latest plan."""
    return plan_switches_report(Warehouse(spark, source_dir).subscriptions)


def revenue_by_payment_method(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Proxy revenue and subscriptions per payment method code."""
    wh = Warehouse(spark, source_dir)
    return revenue_by_payment_method_report(wh.payments_of(year, once=True), wh.clean("user_payment_detail"), year)


def revenue_by_plan(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Proxy revenue per plan id with its share of the year's total."""
    return revenue_by_plan_report(_payments(spark, source_dir, year, once=True), year)


def subscription_lengths_by_plan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days that closed subscriptions lasted, and open-ended counts, per plan type."""
    return subscription_lengths_report(_payments(spark, source_dir, None, once=True))


def latest_plan_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """One price and frequency per plan id, its last catalogue listing winning."""
    return latest_plan_terms_report(Warehouse(spark, source_dir).clean("subscription_plan"))


def subscription_churn_by_cohort(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per registration month, the share of subscribed registrations whose latest
    subscription had ended by the end of the year."""
    wh = Warehouse(spark, source_dir)
    return churn_by_cohort_report(wh.registrations, wh.subscriptions, year)


# --- expected-result SQL (DuckDB over the raw tables) --------------------------------

def _with(body: str) -> str:
    from starmart.plans.warehouse import FACT_PAYMENTS_SQL

    return f"WITH {FACT_PAYMENTS_SQL}\n{body}"


PLAN_MIX_SQL = _with("""SELECT plan_type, count(DISTINCT user_registration_key) AS registrations_2024
FROM payments_2024 GROUP BY 1 ORDER BY 2 DESC, 1""")

MONTHLY_REVENUE_SQL = _with("""SELECT strftime(start_date, '%Y-%m') AS month,
  CAST(coalesce(sum(cost_amount), 0) AS DECIMAL(18,2)) AS revenue FROM payments_2024 GROUP BY 1 ORDER BY 1""")

REVENUE_FORECAST_SQL = _with("""
, m AS (SELECT strftime(start_date, '%Y-%m') AS month, CAST(coalesce(sum(cost_amount), 0) AS DOUBLE) AS y
        FROM payments_2024 GROUP BY 1),
idx AS (SELECT y, row_number() OVER (ORDER BY month) AS t FROM m),
fit AS (SELECT count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept FROM idx HAVING count(*) >= 2)
SELECT strftime(make_date(2025, h::INT, 1), '%Y-%m') AS month, greatest(0, slope * (n + h) + intercept) AS forecast_revenue
FROM fit, generate_series(1, 12) g(h) ORDER BY 1""".lstrip("\n"))

GROSS_REVENUE_SQL = _with("""SELECT CAST(coalesce(sum(cost_amount), 0) AS DECIMAL(18,2)) AS gross_revenue FROM payments_2024""")

MONTHLY_REVENUE_BY_PLAN_TYPE_SQL = _with("""
, u AS (SELECT DISTINCT * FROM payments_2024)
SELECT strftime(start_date, '%Y-%m') AS month, plan_type, count(*) AS subscriptions,
  CAST(coalesce(sum(cost_amount), 0) AS DECIMAL(18,2)) AS revenue FROM u GROUP BY 1, 2""".lstrip("\n"))

PLAN_MIX_BY_MONTH_SQL = _with("""SELECT strftime(start_date, '%Y-%m') AS month, plan_type,
  count(DISTINCT user_registration_key) AS registrations FROM payments_2024 GROUP BY 1, 2""")

REVENUE_BY_PLAN_SQL = _with("""
, u AS (SELECT DISTINCT * FROM payments_2024),
p AS (SELECT plan_id, count(*) AS subscriptions, CAST(coalesce(sum(cost_amount), 0) AS DECIMAL(18,2)) AS revenue
      FROM u GROUP BY 1)
SELECT plan_id, subscriptions, revenue,
  CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM p""".lstrip("\n"))

SUBSCRIPTION_LENGTHS_BY_PLAN_TYPE_SQL = _with("""
, u AS (SELECT DISTINCT * FROM typed_payments WHERE start_date IS NOT NULL)
SELECT plan_type, count(*) AS subscriptions, count(*) FILTER (WHERE end_date IS NULL) AS open_ended,
  count(end_date) AS closed, avg(date_diff('day', start_date, end_date)) AS avg_days,
  CAST(min(date_diff('day', start_date, end_date)) AS INT) AS min_days,
  CAST(max(date_diff('day', start_date, end_date)) AS INT) AS max_days
FROM u GROUP BY 1""".lstrip("\n"))

LATEST_PLAN_TERMS_SQL = _with("""SELECT plan_id, p.code AS payment_frequency_code, p.cost AS cost_amount FROM last_plan""")

PLAN_SWITCHES_SQL = _with("""
, s AS (SELECT DISTINCT user_registration_key AS rid, payment_detail_id, plan_id, start_date FROM subs),
g AS (SELECT rid, count(DISTINCT payment_detail_id) AS n,
        arg_min({'plan_id': plan_id, 'start': start_date}, (start_date, payment_detail_id))
          FILTER (WHERE start_date IS NOT NULL) AS f,
        arg_max({'plan_id': plan_id, 'start': start_date}, (start_date, payment_detail_id))
          FILTER (WHERE start_date IS NOT NULL) AS l
      FROM s GROUP BY 1)
SELECT rid AS user_registration_id, n AS subscriptions, f.plan_id AS first_plan_id, f.start AS first_start,
  l.plan_id AS last_plan_id, l.start AS last_start FROM g WHERE n >= 2""".lstrip("\n"))

REVENUE_BY_PAYMENT_METHOD_SQL = _with("""
, u AS (SELECT DISTINCT * FROM payments_2024),
d AS (SELECT payment_detail_id, any_value(CASE WHEN payment_method_code IN
        ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL
        ELSE payment_method_code END) AS payment_method_code
      FROM user_payment_detail GROUP BY 1)
SELECT d.payment_method_code, count(*) AS subscriptions, CAST(coalesce(sum(cost_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM u LEFT JOIN d USING (payment_detail_id) GROUP BY 1""".lstrip("\n"))

REVENUE_FORECAST_BY_PLAN_TYPE_SQL = _with("""
, m AS (SELECT strftime(start_date, '%Y-%m') AS month, plan_type, CAST(coalesce(sum(cost_amount), 0) AS DOUBLE) AS y
        FROM (SELECT DISTINCT * FROM payments_2024) GROUP BY 1, 2),
idx AS (SELECT plan_type, y, row_number() OVER (PARTITION BY plan_type ORDER BY month) AS t FROM m),
fit AS (SELECT plan_type, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
        FROM idx GROUP BY 1 HAVING count(*) >= 2)
SELECT plan_type, strftime(make_date(2025, h::INT, 1), '%Y-%m') AS month,
  greatest(0, slope * (n + h) + intercept) AS forecast_revenue
FROM fit, generate_series(1, 12) g(h)""".lstrip("\n"))


def _trend_fit_sql() -> str:
    from starmart.plans.warehouse import star_sql

    return star_sql("""
, sm AS (SELECT strftime(start_datetime, '%Y-%m') AS month, CAST(count(play_session_key) AS DOUBLE) AS y
         FROM sessions_2024 GROUP BY 1),
rm AS (SELECT strftime(start_date, '%Y-%m') AS month, CAST(coalesce(sum(cost_amount), 0) AS DOUBLE) AS y
       FROM payments_2024 GROUP BY 1),
series AS (SELECT 'sessions' AS series, y, row_number() OVER (ORDER BY month) AS t FROM sm
           UNION ALL SELECT 'revenue', y, row_number() OVER (ORDER BY month) FROM rm)
SELECT series, CAST(count(*) AS INT) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
FROM series GROUP BY 1 HAVING count(*) >= 2""".lstrip("\n"))


TREND_FIT_2024_SQL = _trend_fit_sql()


def _churn_sql() -> str:
    from starmart.plans.warehouse import star_sql

    return star_sql("""
, r AS (SELECT DISTINCT user_registration_id, strftime(registration_date, '%Y-%m') AS cohort
        FROM clean_registrations WHERE registration_date IS NOT NULL),
l AS (SELECT user_registration_id AS rid, arg_max({'e': end_date}, (start_date, payment_detail_id)).e AS end_date
      FROM (SELECT DISTINCT user_registration_id, payment_detail_id, start_date, end_date FROM clean_subscriptions)
      WHERE start_date IS NOT NULL GROUP BY 1)
SELECT cohort, count(*) AS registrations, count(l.rid) AS subscribed,
  count(*) FILTER (WHERE l.end_date <= DATE '2024-12-31') AS churned,
  CASE WHEN count(l.rid) > 0 THEN count(*) FILTER (WHERE l.end_date <= DATE '2024-12-31') / count(l.rid) END
    AS churn_share
FROM r LEFT JOIN l ON r.user_registration_id = l.rid GROUP BY 1 ORDER BY 1""".lstrip("\n"))


SUBSCRIPTION_CHURN_BY_COHORT_SQL = _churn_sql()


def _backtest_sql() -> str:
    from starmart.plans.warehouse import star_sql

    return star_sql("""
, sm AS (SELECT strftime(start_datetime, '%Y-%m') AS month, CAST(count(play_session_key) AS DOUBLE) AS y
         FROM sessions_2024 GROUP BY 1),
rm AS (SELECT strftime(start_date, '%Y-%m') AS month, CAST(coalesce(sum(cost_amount), 0) AS DOUBLE) AS y
       FROM payments_2024 GROUP BY 1),
series AS (SELECT 'sessions' AS series, month, y, row_number() OVER (ORDER BY month) AS t FROM sm
           UNION ALL SELECT 'revenue', month, y, row_number() OVER (ORDER BY month) FROM rm),
fit AS (SELECT a.series, a.month, a.y, a.t, count(*) AS k, regr_slope(b.y, b.t) AS slope, regr_intercept(b.y, b.t) AS intercept
        FROM series a JOIN series b ON a.series = b.series AND b.t < a.t GROUP BY ALL HAVING count(*) >= 2)
SELECT series, month, CAST(k AS INT) AS months_used, y AS actual, greatest(0, slope * t + intercept) AS predicted,
  greatest(0, slope * t + intercept) - y AS error FROM fit""".lstrip("\n"))


FORECAST_BACKTEST_SQL = _backtest_sql()


def _revenue_by_channel_sql() -> str:
    from starmart.plans.warehouse import star_sql

    return star_sql("""
, used AS (SELECT user_id, channel_name, count(DISTINCT play_session_key) AS n FROM named_sessions
           WHERE channel_name IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
favourite AS (SELECT DISTINCT ON (user_id) user_id, channel_name FROM used ORDER BY user_id, n DESC, channel_name),
p AS (SELECT DISTINCT * FROM payments_2024)
SELECT f.channel_name, count(DISTINCT r.user_id) AS players, count(*) AS subscriptions,
  CAST(coalesce(sum(p.cost_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM p LEFT JOIN (SELECT DISTINCT user_registration_id, user_id FROM clean_registrations) r
    ON p.user_registration_key = r.user_registration_id
  LEFT JOIN favourite f ON r.user_id = f.user_id GROUP BY 1""".lstrip("\n"))


REVENUE_BY_CHANNEL_SQL = _revenue_by_channel_sql()
