"""Structured Streaming jobs over landing folders of raw Parquet files.

Every job reads new files from a landing folder, keeps its progress in a
checkpoint folder and writes to a sink that tolerates replays, so stopping
and restarting at any point gives the same final tables:

* append sinks are Spark's file sink, whose commit log makes them exactly
  once;
* running totals are aggregated in the state store and each trigger
  replaces the small results table (idempotent overwrite).

``run_available`` processes everything that has landed and stops, which
suits scheduled runs; the same queries run continuously with another
trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starmart.functions import columns as C
from starmart.operators.lookups import last_wins_table
from starmart.plans.job import check_sessions, split_sessions
from starmart.plans.sessions import with_channel_name
from starmart.plans.warehouse import Warehouse, build_fact_play_session
from starmart.sources.raw import ORDER_COL, RAW_SCHEMAS, clean_play_sessions, clean_subscriptions, read_if_present


def wall_clock_instant(c: Column | str) -> Column:
    """A ``timestamp`` whose UTC reading equals the wall-clock ``timestamp_ntz``.

    Watermarks need ``timestamp``; this mapping does not depend on the
    session time zone, so hours keep their local meaning.
    """
    return F.timestamp_micros(C.wall_clock_micros(c))


def instant_wall_clock(c: Column | str) -> Column:
    """The inverse of ``wall_clock_instant``."""
    c = F.col(c) if isinstance(c, str) else c
    return C.from_wall_clock_micros(F.unix_micros(c))


def read_landing(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Stream new Parquet files of raw ``table`` from a landing folder, oldest first.

    Columns are read as the landed files name them.  Before any file has landed,
    the table's usual columns are expected, so a stream can start at once.
    """
    landed = read_if_present(lambda: spark.read.parquet(landing))
    schema = RAW_SCHEMAS[table] if landed is None else landed.schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(landing)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk, with changelog checkpoints.

    The session dedup keeps one entry per session id, which outgrows executor
    memory at scale; RocksDB spills it to local disk and checkpoints only the
    changes of each batch.  Entries are not counted, as that looks each one up
    before it is written.  The provider is recorded in each query's
    checkpoint, so a restarted query keeps the one it started with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all landed data, then stop."""
    run_all_available({checkpoint: writer})


def run_all_available(writers: dict[str, DataStreamWriter]) -> None:
    """Process all landed data with several queries at once, by checkpoint folder, then stop."""
    running = []
    try:
        for checkpoint, writer in writers.items():
            running.append(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        for q in running:
            q.awaitTermination()
    finally:
        for q in running:
            q.stop()


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A job's output table; empty with ``schema`` before anything was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def _overwrite_each_trigger(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# --- session fact -------------------------------------------------------------

def session_fact_stream(raw: DataFrame, dim_channel: DataFrame | None, dim_status: DataFrame | None) -> DataFrame:
    """Streaming session fact, one row per session id.

    Copies are dropped by id in the state store with no watermark, so a copy
    is caught however late it arrives.  Dimension lookups are stream-static
    joins to the small code tables.
    """
    sessions = clean_play_sessions(raw).dropDuplicates(["play_session_id"])
    return build_fact_play_session(sessions, dim_channel, dim_status)


def stream_session_fact(spark: SparkSession, landing: str, codes_dir: str, output_dir: str) -> DataFrame:
    """Append new sessions to the session fact table; returns the table."""
    use_rocksdb_state(spark)
    wh = Warehouse(spark, codes_dir)
    fact = session_fact_stream(read_landing(spark, landing, "user_play_session"), wh.dim_channel, wh.dim_status)
    path = f"{output_dir}/fact_play_session"
    run_available(fact.writeStream.format("parquet").option("path", path).outputMode("append"),
                  f"{output_dir}/_checkpoints/fact_play_session")
    return read_output(spark, path, fact.schema)


# --- running counts -------------------------------------------------------------

def monthly_sessions_by_channel_stream(raw: DataFrame, dim_channel: DataFrame | None) -> DataFrame:
    s = clean_play_sessions(raw).where(F.col("start_datetime").isNotNull()).dropDuplicates(["play_session_id"])
    fact = build_fact_play_session(s, dim_channel, None)
    named = with_channel_name(fact, dim_channel)
    return named.groupBy(C.month_label("start_datetime").alias("month"), "channel_name").agg(
        F.count("*").alias("sessions"))


def stream_monthly_sessions_by_channel(spark: SparkSession, landing: str, codes_dir: str,
                                       output_dir: str) -> DataFrame:
    """Keep session counts per start month and channel; returns the results table."""
    use_rocksdb_state(spark)
    wh = Warehouse(spark, codes_dir)
    counts = monthly_sessions_by_channel_stream(read_landing(spark, landing, "user_play_session"), wh.dim_channel)
    path = f"{output_dir}/monthly_sessions_by_channel"
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_trigger(path)),
                  f"{output_dir}/_checkpoints/monthly_sessions_by_channel")
    return read_output(spark, path, counts.schema)


def daily_sessions_stream(raw: DataFrame) -> DataFrame:
    s = clean_play_sessions(raw).where(F.col("start_datetime").isNotNull()).dropDuplicates(["play_session_id"])
    return s.groupBy(F.to_date("start_datetime").alias("activity_date")).agg(F.count("*").alias("sessions"))


def daily_players_stream(raw: DataFrame) -> DataFrame:
    s = clean_play_sessions(raw).where(F.col("start_datetime").isNotNull() & F.col("user_id").isNotNull())
    pairs = s.select(F.to_date("start_datetime").alias("activity_date"), "user_id").dropDuplicates(
        ["activity_date", "user_id"])
    return pairs.groupBy("activity_date").agg(F.count("*").alias("active_users"))


def stream_daily_active_users(spark: SparkSession, landing: str, output_dir: str) -> DataFrame:
    """Keep daily distinct players and sessions; returns the joined results.

    Distinct counts are not streaming aggregates, so each is a deduplication
    on its own key followed by a count: one query per key.
    """
    use_rocksdb_state(spark)
    raw = read_landing(spark, landing, "user_play_session")
    s_path, u_path = f"{output_dir}/daily_sessions", f"{output_dir}/daily_players"
    run_all_available({
        f"{output_dir}/_checkpoints/{name}": counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_trigger(path))
        for name, counts, path in (("daily_sessions", daily_sessions_stream(raw), s_path), ("daily_players", daily_players_stream(raw), u_path))
    })
    sessions = read_output(spark, s_path, daily_sessions_stream(raw).schema)
    players = read_output(spark, u_path, daily_players_stream(raw).schema)
    j = sessions.join(players, "activity_date", "left")
    return j.select("activity_date", F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                    F.col("sessions").cast("long"))


def monthly_revenue_stream(raw_plans: DataFrame, catalogue: DataFrame) -> DataFrame:
    terms = last_wins_table(catalogue, "plan_id", ["cost_amount"], ORDER_COL)
    subs = clean_subscriptions(raw_plans).where(F.col("start_date").isNotNull()).dropDuplicates(["payment_detail_id"])
    priced = subs.join(terms, "plan_id", "left")
    return priced.groupBy(C.month_label("start_date").alias("month")).agg(
        F.count("*").alias("subscriptions"), F.sum("cost_amount").alias("revenue"))


def stream_monthly_revenue(spark: SparkSession, landing: str, codes_dir: str, output_dir: str) -> DataFrame:
    """Keep proxy revenue per start month; returns the results table."""
    use_rocksdb_state(spark)
    catalogue = Warehouse(spark, codes_dir).clean("subscription_plan")
    agg = monthly_revenue_stream(read_landing(spark, landing, "user_plan"), catalogue)
    path = f"{output_dir}/monthly_revenue"
    run_available(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_each_trigger(path)),
                  f"{output_dir}/_checkpoints/monthly_revenue")
    r = read_output(spark, path, agg.schema)
    return r.select("month", F.col("subscriptions").cast("long"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


# --- routing ----------------------------------------------------------------------

def stream_quarantine_bad_sessions(spark: SparkSession, landing: str, codes_dir: str, output_dir: str) -> DataFrame:
    """Route each arriving row to the quarantine or the clean session table.

    Each table has its own exactly-once file sink and its own progress.
    Returns the quarantine table.
    """
    wh = Warehouse(spark, codes_dir)
    checked = check_sessions(read_landing(spark, landing, "user_play_session"), wh.dim_channel, wh.dim_status)
    tables = split_sessions(checked)
    for name, rows in tables.items():
        run_available(rows.writeStream.format("parquet").option("path", f"{output_dir}/{name}").outputMode("append"),
                      f"{output_dir}/_checkpoints/{name}")
    return read_output(spark, f"{output_dir}/quarantined_sessions", tables["quarantined_sessions"].schema)


# --- bounded-state windows -------------------------------------------------------

def hourly_sessions_stream(raw: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Hourly session counts with a watermark on the local start time.

    An hour is final once the watermark passes its end; rows older than the
    watermark are dropped, and state for finished hours is released, so
    state stays bounded.  Copies within the lateness allowance count once.
    A start more than a day after its arrival is an error and is left out, so
    it cannot move the watermark past the sessions that follow.
    """
    s = clean_play_sessions(raw).where(F.col("start_datetime").isNotNull())
    s = s.withColumn("event_time", wall_clock_instant("start_datetime"))
    s = s.where(F.col("event_time") <= F.current_timestamp() + F.expr("interval 1 day"))
    s = s.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["play_session_id"])
    counts = s.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count("*").alias("sessions"))
    return counts.select(
        instant_wall_clock(F.col("w.start")).alias("hour_start"),
        instant_wall_clock(F.col("w.end")).alias("hour_end"),
        "sessions",
    )


def stream_windowed_sessions_with_watermark(spark: SparkSession, landing: str, output_dir: str,
                                            lateness: str = "1 day") -> DataFrame:
    """Append finalised hourly counts to a table; returns the table."""
    use_rocksdb_state(spark)
    hourly = hourly_sessions_stream(read_landing(spark, landing, "user_play_session"), lateness)
    path = f"{output_dir}/hourly_sessions"
    run_available(hourly.writeStream.format("parquet").option("path", path).outputMode("append"),
                  f"{output_dir}/_checkpoints/hourly_sessions")
    return read_output(spark, path, hourly.schema)
