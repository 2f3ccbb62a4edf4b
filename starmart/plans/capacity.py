"""How many sessions run at once.

Starts and ends are added up per moment, and a running total over all moments gives
the sessions that run after each.  The total is taken over one order that is laid out
in many ranges, so neither a busy day nor the whole history passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import global_positions
from starmart.operators.ordering import sort_bounded
from starmart.plans.sessions import distinct_sessions
from starmart.plans.warehouse import Warehouse, star_sql


def peak_concurrent_report(sessions: DataFrame) -> DataFrame:
    """Per date with a start: the most sessions running at one moment, and the first such moment.

    Sessions need a start and a later end.  Midnight is a moment of every such date, so
    sessions that run on from earlier dates count there.
    """
    start, end = F.col("start_datetime"), F.col("end_datetime")
    usable = distinct_sessions(sessions.where(start < end), "play_session_id")
    midnight = F.to_date(start).cast("timestamp_ntz")
    moment = lambda at, change, starts: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))
    changes = usable.select(F.explode(F.array(moment(start, 1, 1), moment(end, -1, 0), moment(midnight, 0, 0))).alias("c")).select("c.*")
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    running = global_positions(moments, ["at"], weight="change").withColumn("running", F.col("_before") + F.col("change"))
    peak = F.min(F.struct((-F.col("running")).alias("less"), "at"))
    days = running.groupBy(F.to_date("at").alias("activity_date")).agg(peak.alias("peak"), F.sum("starts").alias("starts"))
    days = days.where("starts > 0").select(
        "activity_date", (-F.col("peak.less")).cast("long").alias("peak_sessions"), F.col("peak.at").alias("peak_at"))
    return sort_bounded(days, "activity_date")


def peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most sessions running at the same moment of each day, and when that was first so."""
    return peak_concurrent_report(Warehouse(spark, source_dir).sessions)


PEAK_CONCURRENT_SESSIONS_SQL = star_sql("""
, s AS (SELECT DISTINCT ON (play_session_id) start_datetime AS a, end_datetime AS b FROM clean_sessions WHERE start_datetime < end_datetime),
days AS (SELECT DISTINCT CAST(a AS DATE) AS d FROM s),
moments AS (SELECT t, sum(change) AS change FROM (
    SELECT a AS t, 1 AS change FROM s UNION ALL SELECT b, -1 FROM s UNION ALL SELECT CAST(d AS TIMESTAMP), 0 FROM days) GROUP BY 1),
running AS (SELECT t, sum(change) OVER (ORDER BY t) AS n FROM moments)
SELECT d AS activity_date, CAST(max(n) AS BIGINT) AS peak_sessions, arg_min(t, (-n, t)) AS peak_at
FROM running JOIN days ON CAST(t AS DATE) = d GROUP BY 1 ORDER BY 1""".lstrip("\n"))
