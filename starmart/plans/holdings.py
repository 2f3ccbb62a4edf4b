"""Which subscription a player held on a day, and what follows from it.

A subscription is held from its start to the day before its end, or for good.  Where
several overlap, the latest start counts, then the highest payment detail id.

Both sides are reduced before they meet: subscriptions to one row per player and pair
of dates, sessions to one row per player and day.  So a player with a large share of
either table joins a number of rows that the calendar bounds, not the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.ordering import sort_bounded
from starmart.plans.sessions import dealt_out, distinct_sessions
from starmart.plans.subscriptions import with_plan_type
from starmart.plans.warehouse import Warehouse, star_sql

DEFAULT_YEAR = 2024

# Sessions that a task gets on average, at most.
TASK_SESSIONS = 250_000


def holdings(subscriptions: DataFrame, registrations: DataFrame, registration_id: str, held: str) -> DataFrame:
    """``(player, since, until, detail, held)``: per player and pair of dates, the subscription that counts.

    ``held`` names the column of interest.  Subscriptions without a start, a registration
    or a day between start and end are left out; ``until`` is the first day after, or null.
    """
    owner = registrations.select(F.col("user_registration_id").alias("_reg"), F.col("user_id").alias("player")).distinct()
    owned = subscriptions.where(
        F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))))
    owned = owned.join(owner, F.col(registration_id) == F.col("_reg"))
    detail = F.col("payment_detail_id")
    return owned.groupBy("player", F.col("start_date").alias("since"), F.col("end_date").alias("until")).agg(
        F.max(detail).alias("detail"), F.max_by(F.struct(F.col(held).alias("value")), detail).alias("held"))


def held_on(day: Column) -> Column:
    """Whether a row of ``holdings`` covers a day."""
    return (F.col("since") <= day) & (F.col("until").isNull() | (day < F.col("until")))


def _latest() -> Column:
    """The holding that counts among several of one day."""
    return F.max_by("held", F.when(F.col("held").isNotNull(), F.struct("since", "detail")))


def sessions_by_plan_held_report(fact: DataFrame, payments: DataFrame, registrations: DataFrame,
                                 year: int = DEFAULT_YEAR, tasks: int = 1) -> DataFrame:
    """Sessions, players and minutes of the year per month and plan type held at the start.

    ``tasks`` is how many tasks share the sessions, and then the players' days.
    """
    d = F.col("duration_minutes")
    played = distinct_sessions(fact.where(C.year_range("start_datetime", year)), tasks=tasks)
    played = played.select("user_id", F.to_date("start_datetime").alias("day"), "duration_minutes")
    played = dealt_out(played, tasks, "user_id", "day").groupBy("user_id", "day").agg(
        F.count("*").alias("n"), F.coalesce(F.sum(F.when(d >= 0, d)), F.lit(0.0)).alias("m"))
    played = dealt_out(played, tasks, "user_id")
    held = holdings(with_plan_type(payments), registrations, "user_registration_key", "plan_type")
    # counts and minutes are equal on all rows of a player's day
    days = played.join(held, (F.col("user_id") == F.col("player")) & held_on(F.col("day")), "left").groupBy("user_id", "day").agg(
        F.first("n").alias("n"), F.first("m").alias("m"), _latest()["value"].alias("plan_type"))
    per_player = days.groupBy(C.month_label("day").alias("month"), "plan_type", "user_id").agg(
        F.sum("n").alias("n"), F.sum("m").alias("m"))
    out = per_player.groupBy("month", "plan_type").agg(
        F.sum("n").alias("sessions"), F.count("user_id").alias("players"), F.sum("m").alias("minutes"))
    return sort_bounded(out, "month", "plan_type")


def subscriber_movements_report(subscriptions: DataFrame, registrations: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Players won, won back, lost and switching plan between the month ends of the year."""
    held = holdings(subscriptions, registrations, "user_registration_id", "plan_id")
    first_end = F.lit(f"{year - 1}-12-31").cast("date")
    ends = F.transform(F.sequence(F.lit(0), F.lit(12)), lambda m: F.last_day(F.add_months(first_end, m)))
    # at most 13 plans per player, and the first day with any
    at_ends = held.withColumn("end", F.explode(ends)).where(held_on(F.col("end"))).groupBy("player", "end").agg(_latest().alias("plan"))
    plans = at_ends.groupBy("player").agg(F.map_from_entries(F.collect_list(F.struct("end", "plan"))).alias("plans"))
    known = plans.join(held.groupBy("player").agg(F.min("since").alias("first_day")), "player")
    month = F.explode(F.sequence(F.lit(1), F.lit(12)))
    pairs = known.withColumn("m", month).select(
        F.last_day(F.add_months(first_end, F.col("m"))).alias("b"), F.last_day(F.add_months(first_end, F.col("m") - 1)).alias("a"),
        "plans", "first_day")
    old, new = F.try_element_at("plans", F.col("a")), F.try_element_at("plans", F.col("b"))
    before = F.col("first_day") <= F.col("a")
    count = lambda condition, name: F.count_if(condition).cast("long").alias(name)
    counted = pairs.groupBy(C.month_label("b").alias("month")).agg(
        count(old.isNotNull(), "opening"),
        count(new.isNotNull() & old.isNull() & ~before, "won"),
        count(new.isNotNull() & old.isNull() & before, "won_back"),
        count(old.isNotNull() & new.isNull(), "lost"),
        count(old.isNotNull() & new.isNotNull() & ~old["value"].eqNullSafe(new["value"]), "switched"),
        count(new.isNotNull(), "closing"))
    # every month has a row, also without subscribers
    months = subscriptions.sparkSession.createDataFrame([(f"{year}-{m:02d}",) for m in range(1, 13)], "month string")
    columns = [c for c in counted.columns if c != "month"]
    out = months.join(counted, "month", "left").fillna(0, subset=columns)
    return sort_bounded(out.select("month", *columns), "month")


# --- queries over a source folder --------------------------------------------

def sessions_by_plan_held(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's sessions by the plan type that the player held when each started."""
    wh = Warehouse(spark, source_dir)
    tasks = 1 + wh.raw("user_play_session").count() // TASK_SESSIONS
    return sessions_by_plan_held_report(wh.sessions_in_year(year), wh.payments_of(once=True), wh.registrations, year, tasks)


def subscriber_movements(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Why the number of subscribers changed in each month of the year."""
    wh = Warehouse(spark, source_dir)
    return subscriber_movements_report(wh.subscriptions, wh.registrations, year)


# --- expected-result SQL (DuckDB over the raw tables) --------------------------------

SESSIONS_BY_PLAN_HELD_SQL = star_sql("""
, s AS (SELECT DISTINCT ON (play_session_key) * FROM sessions_2024),
h AS (SELECT p.*, r.user_id AS player FROM (SELECT DISTINCT * FROM typed_payments WHERE start_date IS NOT NULL) p
      JOIN (SELECT DISTINCT user_registration_id, user_id FROM clean_registrations) r
        ON p.user_registration_key = r.user_registration_id),
j AS (SELECT s.play_session_key, s.user_id, s.start_datetime, s.duration_minutes, h.plan_type,
        row_number() OVER (PARTITION BY s.play_session_key
                           ORDER BY h.start_date DESC NULLS LAST, h.payment_detail_id DESC) AS place
      FROM s LEFT JOIN h ON s.user_id = h.player AND h.start_date <= CAST(s.start_datetime AS DATE)
        AND (h.end_date IS NULL OR CAST(s.start_datetime AS DATE) < h.end_date))
SELECT strftime(start_datetime, '%Y-%m') AS month, plan_type, count(*) AS sessions, count(DISTINCT user_id) AS players,
  coalesce(sum(duration_minutes) FILTER (WHERE duration_minutes >= 0), 0) AS minutes
FROM j WHERE place = 1 GROUP BY 1, 2""".lstrip("\n"))

SUBSCRIBER_MOVEMENTS_SQL = star_sql("""
, h AS (SELECT s.*, r.user_id AS player FROM (SELECT DISTINCT * FROM clean_subscriptions WHERE start_date IS NOT NULL) s
        JOIN (SELECT DISTINCT user_registration_id, user_id FROM clean_registrations) r USING (user_registration_id)
        WHERE end_date IS NULL OR end_date > start_date),
ends AS (SELECT last_day(CAST(DATE '2023-12-01' + to_months(CAST(m AS INT)) AS DATE)) AS day, m FROM generate_series(0, 12) g(m)),
held AS (SELECT player, m, arg_max({'plan': plan_id}, (start_date, payment_detail_id)).plan AS plan
         FROM h JOIN ends ON start_date <= day AND (end_date IS NULL OR day < end_date) GROUP BY 1, 2),
players AS (SELECT player, min(start_date) AS first_day FROM h GROUP BY 1),
pairs AS (SELECT e.m, p.player, a.player IS NOT NULL AS old, b.player IS NOT NULL AS new, a.plan AS old_plan, b.plan AS new_plan,
            p.first_day <= last_day(CAST(e.day - INTERVAL 1 MONTH AS DATE)) AS before
          FROM ends e CROSS JOIN players p LEFT JOIN held a ON a.player = p.player AND a.m = e.m - 1
          LEFT JOIN held b ON b.player = p.player AND b.m = e.m WHERE e.m > 0)
SELECT '2024-' || lpad(CAST(m AS VARCHAR), 2, '0') AS month, count(*) FILTER (WHERE old) AS opening,
  count(*) FILTER (WHERE new AND NOT old AND NOT before) AS won, count(*) FILTER (WHERE new AND NOT old AND before) AS won_back,
  count(*) FILTER (WHERE old AND NOT new) AS lost,
  count(*) FILTER (WHERE old AND new AND old_plan IS DISTINCT FROM new_plan) AS switched, count(*) FILTER (WHERE new) AS closing
FROM pairs GROUP BY 1 ORDER BY 1""".lstrip("\n"))
