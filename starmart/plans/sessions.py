"""Play-session reports: counts, durations, percentiles, players and forecasts.

DataFrame-level functions take the session fact (and dimensions) so they run
equally on freshly built or on published tables.  Query functions named
after each report take ``(spark, source_dir)`` and build what they need.

Where a report counts distinct sessions, rows are first deduplicated on the
session key (copies of a session id are identical re-sends), which shuffles
on a near-unique key and so never concentrates a hot player or channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.ordering import sort_bounded
from starmart.operators.ranks import nearest_rank_percentiles
from starmart.operators.trend import forecast
from starmart.operators.windows import next_by_key
from starmart.plans.warehouse import Warehouse

DEFAULT_YEAR = 2024


def _in_year(fact: DataFrame, year: int) -> DataFrame:
    return fact.where(C.year_range("start_datetime", year))


def with_channel_name(fact: DataFrame, dim_channel: DataFrame | None) -> DataFrame:
    """Add ``channel_name`` of each row's ``channel_key`` (null when unknown)."""
    if dim_channel is None:
        return fact.withColumn("channel_name", F.lit(None).cast("string"))
    names = dim_channel.select(F.col("channel_key").alias("_ck"), "channel_name")
    return fact.join(names, fact["channel_key"] == names["_ck"], "left").drop("_ck")


def with_status_name(fact: DataFrame, dim_status: DataFrame | None) -> DataFrame:
    if dim_status is None:
        return fact.withColumn("status_name", F.lit(None).cast("string"))
    names = dim_status.select(F.col("status_key").alias("_sk"), "status_name")
    return fact.join(names, fact["status_key"] == names["_sk"], "left").drop("_sk")


def dealt_out(df: DataFrame, tasks: int, *cols: str) -> DataFrame:
    """Rows with equal ``cols`` in one of ``tasks`` tasks; where one would do, Spark chooses how many."""
    return df.repartition(tasks, *cols) if tasks > 1 else df.repartition(*cols)


def distinct_sessions(fact: DataFrame, key: str = "play_session_key", tasks: int = 1) -> DataFrame:
    """One row per session key; copies of a key are identical re-sends.

    Copies are few, so rows are dealt out by key first: a task that looked for copies in
    its part of the input would hold nearly all of it in memory.
    """
    return dealt_out(fact, tasks, key).dropDuplicates([key])


# --- DataFrame-level reports -------------------------------------------------

def sessions_by_channel_report(fact: DataFrame, dim_channel: DataFrame | None, year: int = DEFAULT_YEAR) -> DataFrame:
    col = f"sessions_{year}"
    named = with_channel_name(_in_year(fact, year), dim_channel)
    counts = (
        named.groupBy("channel_name").agg(F.count("play_session_key").alias(col))
    )
    return sort_bounded(counts, F.col(col).desc(), F.col("channel_name").asc_nulls_last())


def monthly_sessions_report(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    counts = (
        _in_year(fact, year).groupBy(C.month_label("start_datetime").alias("month"))
        .agg(F.count("play_session_key").alias("sessions"))
    )
    return sort_bounded(counts, "month")


def sessions_forecast_report(monthly: DataFrame, year: int = DEFAULT_YEAR, horizon: int = 12) -> DataFrame:
    return sort_bounded(forecast(monthly, "sessions", year + 1, horizon, "forecast_sessions"), "month")


def sessions_by_channel_month_report(fact: DataFrame, dim_channel: DataFrame | None,
                                     year: int = DEFAULT_YEAR) -> DataFrame:
    named = with_channel_name(_in_year(fact, year), dim_channel)
    return named.groupBy(C.month_label("start_datetime").alias("month"), "channel_name").agg(
        F.count_distinct("play_session_key").alias("sessions")
    )


def sessions_forecast_by_channel_report(by_month: DataFrame, year: int = DEFAULT_YEAR, horizon: int = 12) -> DataFrame:
    return forecast(by_month, "sessions", year + 1, horizon, "forecast_sessions", by=["channel_name"])


def sessions_by_status_report(fact: DataFrame, dim_status: DataFrame | None, year: int = DEFAULT_YEAR) -> DataFrame:
    named = with_status_name(distinct_sessions(_in_year(fact, year)), dim_status)
    counts = named.groupBy("status_name").agg(F.count("*").alias("sessions"))
    # one row per status: the total is a tiny single-task window
    total = F.sum("sessions").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("sessions") / total).cast("double"))


def session_outcome_rates_report(fact: DataFrame, dim_channel: DataFrame | None, year: int = DEFAULT_YEAR) -> DataFrame:
    named = with_channel_name(distinct_sessions(_in_year(fact, year)), dim_channel)
    n = F.count("*")

    def share(code: str):
        return (F.count(F.when(F.col("status_code") == code, 1)) / n).cast("double")

    return named.groupBy(C.month_label("start_datetime").alias("month"), "channel_name").agg(
        n.alias("sessions"),
        share("COMPLETED").alias("completed_share"),
        share("ABORTED").alias("aborted_share"),
        share("TIMEOUT").alias("timeout_share"),
    )


def usable_durations(fact: DataFrame, dim_channel: DataFrame | None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct sessions of the year with a non-negative duration, named by channel."""
    s = distinct_sessions(_in_year(fact, year)).where(F.col("duration_minutes") >= 0)
    return with_channel_name(s, dim_channel)


def session_duration_by_channel_report(fact: DataFrame, dim_channel: DataFrame | None,
                                       year: int = DEFAULT_YEAR) -> DataFrame:
    d = F.col("duration_minutes")
    return usable_durations(fact, dim_channel, year).groupBy("channel_name").agg(
        F.count("*").alias("sessions"),
        F.sum(d).alias("total_minutes"),
        (F.sum(d) / F.count("*")).alias("avg_minutes"),
        F.min(d).alias("min_minutes"),
        F.max(d).alias("max_minutes"),
    )


def session_duration_percentiles_report(fact: DataFrame, dim_channel: DataFrame | None,
                                        year: int = DEFAULT_YEAR) -> DataFrame:
    s = usable_durations(fact, dim_channel, year)
    return nearest_rank_percentiles(s, ["channel_name"], "duration_minutes",
                                    {"p50": 50, "p90": 90, "p99": 99}, count_col="sessions")


def approx_session_duration_quantiles_report(fact: DataFrame, dim_channel: DataFrame | None,
                                             year: int = DEFAULT_YEAR, accuracy: int = 10000) -> DataFrame:
    """``percentile_approx`` keeps a bounded sketch per group; rank error <= n / accuracy."""
    s = usable_durations(fact, dim_channel, year)
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("channel_name").agg(F.count("*").alias("sessions"), q.alias("_q")).select(
        "channel_name", "sessions",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def sessions_per_user_report(fact: DataFrame) -> DataFrame:
    s = distinct_sessions(fact.where(F.col("user_id").isNotNull()))
    d = F.col("duration_minutes")
    # a player has one row per channel used, so both steps are plain hash aggregates
    per_channel = s.groupBy("user_id", "channel_key").agg(
        F.count("*").alias("n"), F.min("start_datetime").alias("first"), F.max("start_datetime").alias("last"),
        F.sum(F.when(d >= 0, d)).alias("minutes"),
    )
    return per_channel.groupBy("user_id").agg(
        F.sum("n").alias("sessions"),
        F.min("first").alias("first_start"),
        F.max("last").alias("last_start"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("total_minutes"),
        F.count("channel_key").alias("channels"),
    )


def daily_active_users_report(sessions: DataFrame) -> DataFrame:
    s = sessions.where(F.col("start_datetime").isNotNull())
    return s.groupBy(F.to_date("start_datetime").alias("activity_date")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("play_session_id").alias("sessions"),
    )


def top_users_by_playtime_report(fact: DataFrame, year: int = DEFAULT_YEAR, top: int = 100) -> DataFrame:
    s = distinct_sessions(_in_year(fact, year)).where(
        F.col("user_id").isNotNull() & (F.col("duration_minutes") >= 0)
    )
    per_user = s.groupBy("user_id").agg(
        F.sum("duration_minutes").alias("total_minutes"), F.count("*").alias("sessions")
    )
    # a top-k report: each partition keeps its best rows, then one merge
    best = per_user.orderBy(F.col("total_minutes").desc(), F.col("user_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("total_minutes").desc(), F.col("user_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "user_id", "total_minutes", "sessions")


def weekend_vs_weekday_report(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    s = distinct_sessions(_in_year(fact, year))
    d = F.col("duration_minutes")
    day = F.to_date("start_datetime")
    return s.groupBy(C.month_label("start_datetime").alias("month"), C.is_weekend(day).alias("is_weekend")).agg(
        F.count("*").alias("sessions"), F.avg(F.when(d >= 0, d)).alias("avg_minutes")
    )


def hourly_session_profile_report(sessions: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    s = distinct_sessions(_in_year(sessions, year), "play_session_id")
    return s.groupBy(
        C.day_of_week(F.to_date("start_datetime")).alias("dow"),
        F.hour("start_datetime").cast("int").alias("hour"),
    ).agg(F.count("*").alias("sessions"))


def new_vs_returning_report(sessions: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    s = sessions.where(F.col("user_id").isNotNull() & F.col("start_datetime").isNotNull())
    # the history is read once; a player has at most one row per calendar month
    months = s.select("user_id", C.month_label("start_datetime").alias("month")).distinct()
    played = months.groupBy("user_id").agg(F.min("month").alias("first_month"), F.collect_list("month").alias("months"))
    active = played.select("first_month", F.explode("months").alias("month")).where(F.col("month").startswith(f"{year}-"))
    new = F.count(F.when(F.col("first_month") == F.col("month"), 1))
    out = active.groupBy("month").agg(F.count("*").alias("active_players"), new.alias("new_players")).withColumn(
        "returning_players", F.col("active_players") - F.col("new_players")
    )
    return sort_bounded(out, "month")


def approx_monthly_active_users_report(sessions: DataFrame, year: int = DEFAULT_YEAR, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per month; ``rsd`` 0.01 keeps error well within 5%."""
    s = _in_year(sessions, year)
    return s.groupBy(C.month_label("start_datetime").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users")
    )


def weekly_return_rate_report(sessions: DataFrame, year: int = DEFAULT_YEAR, days: int = 7) -> DataFrame:
    """Per start month: sessions, and those after which the player's next
    session starts within ``days`` days (whenever it falls)."""
    # Only sessions from the year's start to ``days`` past its end can be a
    # year session or the return that counts for one, so the ordered layout
    # covers about a year however long the history is.
    lo = F.make_date(F.lit(year), F.lit(1), F.lit(1)).cast("timestamp_ntz")
    hi = F.date_add(F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)), days).cast("timestamp_ntz")
    start = F.col("start_datetime")
    s = distinct_sessions(
        sessions.where(F.col("user_id").isNotNull() & (start >= lo) & (start < hi)), "play_session_id"
    ).select("play_session_id", "user_id", "start_datetime")
    nxt = next_by_key(s, "user_id", ["start_datetime", "play_session_id"], ["start_datetime"])
    gap = C.wall_clock_micros("next_start_datetime") - C.wall_clock_micros("start_datetime")
    returned = F.count(F.when(gap <= days * 86_400_000_000, 1))
    out = _in_year(nxt, year).groupBy(C.month_label("start_datetime").alias("month")).agg(
        F.count("*").alias("sessions"), returned.alias(f"returned_within_{days}_days"),
    ).withColumn("return_share", (F.col(f"returned_within_{days}_days") / F.col("sessions")).cast("double"))
    return sort_bounded(out, "month")


# --- queries over a source folder --------------------------------------------

def sessions_by_channel(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """2024 sessions per channel name, the unknown-channel group kept, largest first."""
    wh = Warehouse(spark, source_dir)
    return sessions_by_channel_report(wh.sessions_in_year(year), wh.dim_channel, year)


def monthly_sessions(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """2024 sessions per observed start month, ascending."""
    return monthly_sessions_report(Warehouse(spark, source_dir).sessions_in_year(year), year)


def sessions_forecast(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, horizon: int = 12) -> DataFrame:
    """Next year's monthly sessions from this year's linear trend."""
    return sessions_forecast_report(monthly_sessions(spark, source_dir, year), year, horizon)


def sessions_by_channel_month(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct 2024 sessions per start month and channel name."""
    wh = Warehouse(spark, source_dir)
    return sessions_by_channel_month_report(wh.sessions_in_year(year), wh.dim_channel, year)


def sessions_forecast_by_channel(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR,
                                 horizon: int = 12) -> DataFrame:
    """Per-channel projection of next year's monthly sessions."""
    return sessions_forecast_by_channel_report(sessions_by_channel_month(spark, source_dir, year), year, horizon)


def sessions_by_status(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct 2024 sessions per status name with their share of the year."""
    wh = Warehouse(spark, source_dir)
    return sessions_by_status_report(wh.sessions_in_year(year), wh.dim_status, year)


def session_outcome_rates(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly completed, aborted and timed-out shares per channel."""
    wh = Warehouse(spark, source_dir)
    return session_outcome_rates_report(wh.sessions_in_year(year), wh.dim_channel, year)


def session_duration_by_channel(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Play-time count, total, mean, minimum and maximum per channel."""
    wh = Warehouse(spark, source_dir)
    return session_duration_by_channel_report(wh.sessions_in_year(year), wh.dim_channel, year)


def session_duration_percentiles(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of duration per channel."""
    wh = Warehouse(spark, source_dir)
    return session_duration_percentiles_report(wh.sessions_in_year(year), wh.dim_channel, year)


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of duration per channel."""
    wh = Warehouse(spark, source_dir)
    return approx_session_duration_quantiles_report(wh.sessions_in_year(year), wh.dim_channel, year)


def sessions_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-player session count, first and last start, play time and channels."""
    return sessions_per_user_report(Warehouse(spark, source_dir).fact_play_session)


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct players and sessions per local start date, all history."""
    return daily_active_users_report(Warehouse(spark, source_dir).sessions)


def top_users_by_playtime(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, top: int = 100) -> DataFrame:
    """The players with the most play time in the year, ranked."""
    return top_users_by_playtime_report(Warehouse(spark, source_dir).sessions_in_year(year), year, top)


def weekend_vs_weekday_sessions(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly sessions and mean play time on weekend versus weekday starts."""
    return weekend_vs_weekday_report(Warehouse(spark, source_dir).sessions_in_year(year), year)


def hourly_session_profile(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sessions by weekday and local start hour."""
    return hourly_session_profile_report(Warehouse(spark, source_dir).clean_sessions_in_year(year), year)


def new_vs_returning_players(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per month, first-time players versus players seen before."""
    return new_vs_returning_report(Warehouse(spark, source_dir).sessions, year)


def approx_monthly_active_users(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Approximate distinct players per start month."""
    return approx_monthly_active_users_report(Warehouse(spark, source_dir).clean_sessions_in_year(year), year)


def weekly_return_rate(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of the year's sessions per month after which the player returns within a week."""
    return weekly_return_rate_report(Warehouse(spark, source_dir).sessions, year)


# --- expected-result SQL (DuckDB over the raw tables) --------------------------------

def _with(body: str) -> str:
    from starmart.plans.warehouse import FACT_SESSIONS_SQL

    return f"WITH {FACT_SESSIONS_SQL},\nuniq_2024 AS (SELECT DISTINCT * FROM sessions_2024)\n{body}"


SESSIONS_BY_CHANNEL_SQL = _with("""SELECT channel_name, count(play_session_key) AS sessions_2024
FROM sessions_2024 GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST""")

MONTHLY_SESSIONS_SQL = _with("""SELECT strftime(start_datetime, '%Y-%m') AS month, count(play_session_key) AS sessions
FROM sessions_2024 GROUP BY 1 ORDER BY 1""")

SESSIONS_FORECAST_SQL = _with("""
, m AS (SELECT strftime(start_datetime, '%Y-%m') AS month, count(play_session_key) AS y FROM sessions_2024 GROUP BY 1),
idx AS (SELECT y, row_number() OVER (ORDER BY month) AS t FROM m),
fit AS (SELECT count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept FROM idx HAVING count(*) >= 2)
SELECT strftime(make_date(2025, h::INT, 1), '%Y-%m') AS month, greatest(0, slope * (n + h) + intercept) AS forecast_sessions
FROM fit, generate_series(1, 12) g(h) ORDER BY 1""".lstrip("\n"))

SESSIONS_BY_CHANNEL_MONTH_SQL = _with("""SELECT strftime(start_datetime, '%Y-%m') AS month, channel_name,
  count(DISTINCT play_session_key) AS sessions FROM sessions_2024 GROUP BY 1, 2""")

SESSIONS_BY_STATUS_SQL = _with("""SELECT ds.status_name, count(*) AS sessions,
  count(*) / sum(count(*)) OVER () AS share
FROM uniq_2024 u LEFT JOIN dim_status ds ON u.status_key = ds.status_key GROUP BY 1""")

SESSION_OUTCOME_RATES_SQL = _with("""SELECT strftime(start_datetime, '%Y-%m') AS month, channel_name, count(*) AS sessions,
  count(*) FILTER (WHERE status_code = 'COMPLETED') / count(*) AS completed_share,
  count(*) FILTER (WHERE status_code = 'ABORTED') / count(*) AS aborted_share,
  count(*) FILTER (WHERE status_code = 'TIMEOUT') / count(*) AS timeout_share
FROM uniq_2024 GROUP BY 1, 2""")

SESSION_DURATION_BY_CHANNEL_SQL = _with("""SELECT channel_name, count(*) AS sessions, sum(duration_minutes) AS total_minutes,
  sum(duration_minutes) / count(*) AS avg_minutes, min(duration_minutes) AS min_minutes, max(duration_minutes) AS max_minutes
FROM uniq_2024 WHERE duration_minutes >= 0 GROUP BY 1""")

SESSION_DURATION_PERCENTILES_SQL = _with("""
, r AS (SELECT channel_name, duration_minutes,
  row_number() OVER (PARTITION BY channel_name ORDER BY duration_minutes) AS rn,
  count(*) OVER (PARTITION BY channel_name) AS n FROM uniq_2024 WHERE duration_minutes >= 0)
SELECT channel_name, n AS sessions,
  max(CASE WHEN rn = (50 * n + 99) // 100 THEN duration_minutes END) AS p50,
  max(CASE WHEN rn = (90 * n + 99) // 100 THEN duration_minutes END) AS p90,
  max(CASE WHEN rn = (99 * n + 99) // 100 THEN duration_minutes END) AS p99
FROM r GROUP BY channel_name, n""".lstrip("\n"))

SESSIONS_PER_USER_SQL = _with("""
, u AS (SELECT DISTINCT * FROM fact_sessions WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS sessions, min(start_datetime) AS first_start, max(start_datetime) AS last_start,
  coalesce(sum(duration_minutes) FILTER (WHERE duration_minutes >= 0), 0) AS total_minutes,
  count(DISTINCT channel_key) AS channels
FROM u GROUP BY 1""".lstrip("\n"))

DAILY_ACTIVE_USERS_SQL = _with("""SELECT CAST(start_datetime AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users,
  count(DISTINCT play_session_key) AS sessions FROM fact_sessions WHERE start_datetime IS NOT NULL GROUP BY 1""")

TOP_USERS_BY_PLAYTIME_SQL = _with("""
, p AS (SELECT user_id, sum(duration_minutes) AS total_minutes, count(*) AS sessions FROM uniq_2024
        WHERE user_id IS NOT NULL AND duration_minutes >= 0 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_minutes DESC, user_id) AS INT) AS rank, user_id, total_minutes, sessions
FROM p ORDER BY total_minutes DESC, user_id LIMIT 100""".lstrip("\n"))

WEEKEND_VS_WEEKDAY_SESSIONS_SQL = _with("""SELECT strftime(start_datetime, '%Y-%m') AS month,
  CAST(CASE WHEN isodow(start_datetime) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend, count(*) AS sessions,
  avg(duration_minutes) FILTER (WHERE duration_minutes >= 0) AS avg_minutes
FROM uniq_2024 GROUP BY 1, 2""")

HOURLY_SESSION_PROFILE_SQL = _with("""SELECT CAST(isodow(start_datetime) - 1 AS INT) AS dow, CAST(hour(start_datetime) AS INT) AS hour,
  count(DISTINCT play_session_key) AS sessions FROM sessions_2024 GROUP BY 1, 2""")

NEW_VS_RETURNING_PLAYERS_SQL = _with("""
, f AS (SELECT user_id, strftime(min(start_datetime), '%Y-%m') AS first_month FROM fact_sessions
        WHERE user_id IS NOT NULL AND start_datetime IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT user_id, strftime(start_datetime, '%Y-%m') AS month FROM sessions_2024 WHERE user_id IS NOT NULL)
SELECT a.month, count(*) AS active_players, count(*) FILTER (WHERE f.first_month = a.month) AS new_players,
  count(*) - count(*) FILTER (WHERE f.first_month = a.month) AS returning_players
FROM a JOIN f USING (user_id) GROUP BY 1 ORDER BY 1""".lstrip("\n"))

SESSIONS_FORECAST_BY_CHANNEL_SQL = _with("""
, m AS (SELECT strftime(start_datetime, '%Y-%m') AS month, channel_name, count(DISTINCT play_session_key) AS y
        FROM sessions_2024 GROUP BY 1, 2),
idx AS (SELECT channel_name, y, row_number() OVER (PARTITION BY channel_name ORDER BY month) AS t FROM m),
fit AS (SELECT channel_name, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
        FROM idx GROUP BY 1 HAVING count(*) >= 2)
SELECT channel_name, strftime(make_date(2025, h::INT, 1), '%Y-%m') AS month,
  greatest(0, slope * (n + h) + intercept) AS forecast_sessions
FROM fit, generate_series(1, 12) g(h)""".lstrip("\n"))

APPROX_MONTHLY_ACTIVE_USERS_EXACT_SQL = _with("""SELECT strftime(start_datetime, '%Y-%m') AS month,
  count(DISTINCT user_id) AS active_users FROM sessions_2024 GROUP BY 1""")

WEEKLY_RETURN_RATE_SQL = _with("""
, s AS (SELECT DISTINCT play_session_id, user_id, start_datetime FROM clean_sessions
        WHERE user_id IS NOT NULL AND start_datetime IS NOT NULL),
n AS (SELECT *, lead(start_datetime) OVER (PARTITION BY user_id ORDER BY start_datetime, play_session_id) AS nxt FROM s)
SELECT strftime(start_datetime, '%Y-%m') AS month, count(*) AS sessions,
  count(*) FILTER (WHERE date_diff('microsecond', start_datetime, nxt) <= 604800000000) AS returned_within_7_days,
  count(*) FILTER (WHERE date_diff('microsecond', start_datetime, nxt) <= 604800000000) / count(*) AS return_share
FROM n WHERE start_datetime >= TIMESTAMP '2024-01-01' AND start_datetime < TIMESTAMP '2025-01-01'
GROUP BY 1 ORDER BY 1""".lstrip("\n"))
