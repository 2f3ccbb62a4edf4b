"""The full warehouse job: build, publish, validate and report.

Each star table is written once as Parquet and then re-read for its CSV copy
and for every later step, so no table is computed twice and the lineage of
later steps starts at a reliable file.  Outputs replace earlier ones, so a
rerun after a stop yields the same files and never appends duplicates.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import quality, sessions, subscriptions
from starmart.functions.columns import local_timestamp, null_tokens_to_null, plain_date
from starmart.plans.warehouse import STAR_TABLES, Warehouse, build_fact_payments
from starmart.sources.raw import (
    RAW_TABLES, clean_play_sessions, csv_scan, csv_sink, parquet_sink, read_raw, stored_output, withdraw_output, work_dir,
)

# Facts are read mostly by start period; their files are clustered on it.
CLUSTER_BY = {"fact_play_session": "start_datetime", "fact_subscription": "start_date", "fact_payments": "start_date"}

PUBLISH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def publish_table(spark: SparkSession, df: DataFrame | None, output_dir: str, name: str,
                  count_csv: bool = True) -> tuple[DataFrame, int, int | None] | None:
    """Write ``df`` as Parquet and headed CSV; ``None`` if it is absent or empty.

    The table is computed once, for its Parquet copy; everything else reads that.
    Earlier outputs of a table that now has no rows are withdrawn.

    Returns the Parquet read-back and the row counts read back from each copy
    (the CSV count only with ``count_csv``; Parquet counts come from footers).
    """
    pq_path, csv_path = f"{output_dir}/parquet/{name}", f"{output_dir}/csv/{name}"
    if df is not None:
        if name in CLUSTER_BY and CLUSTER_BY[name] in df.columns:
            # rows of each file ordered by start, so row-group statistics let
            # year filters on the published table skip most of it
            df = df.sortWithinPartitions(CLUSTER_BY[name])
        parquet_sink(df, pq_path)
        back = spark.read.parquet(pq_path)
        if rows := back.count():
            csv_sink(back, csv_path)
            return back, rows, csv_scan(spark, csv_path).count() if count_csv else None
    withdraw_output(spark, pq_path, "parquet")
    withdraw_output(spark, csv_path, "csv")
    return None


def publish_star(spark: SparkSession, wh: Warehouse, output_dir: str,
                 count_csv: bool = True) -> tuple[dict[str, DataFrame], list]:
    """Publish every non-empty star table; returns read-backs and counts.

    Tables that do not depend on each other are written by concurrent jobs
    (one Spark driver thread each), so small tables do not leave executors idle;
    the payment fact follows, built from the published subscription fact
    and plan dimension.
    """
    def one(name: str, df: DataFrame | None):
        return name, publish_table(spark, df, output_dir, name, count_csv)

    first = [n for n in STAR_TABLES if n != "fact_payments"]
    with ThreadPoolExecutor(max_workers=len(first)) as pool:
        results = dict(pool.map(lambda n: one(n, wh.table(n)), first))
    fs, dp = results.get("fact_subscription"), results.get("dim_plan")
    payments = None if fs is None or dp is None else build_fact_payments(
        fs[0], dp[0], wh.clean("plan_payment_frequency"))
    results["fact_payments"] = one("fact_payments", payments)[1]
    published: dict[str, DataFrame] = {}
    counts = []
    for name in STAR_TABLES:
        out = results.get(name)
        if out is None:
            continue
        back, pq_rows, csv_rows = out
        published[name] = back
        counts.append((name, "parquet", pq_rows))
        if csv_rows is not None:
            counts.append((name, "csv", csv_rows))
    return published, counts


def _small_csv(df: DataFrame, path: str) -> None:
    # reports hold a handful of rows; one ordered file keeps their row order
    csv_sink(df.coalesce(1), path)


def insight_names(year: int) -> list[str]:
    """The six insight tables of a year."""
    return [f"sessions_by_channel_{year}", f"monthly_sessions_{year}", f"monthly_sessions_forecast_{year + 1}",
            f"plan_mix_and_revenue_{year}", f"monthly_revenue_{year}", f"monthly_revenue_forecast_{year + 1}"]


def write_insights(spark: SparkSession, published: dict[str, DataFrame], output_dir: str, year: int = 2024,
                   horizon: int = 12) -> dict[str, DataFrame]:
    """Write the six insight tables that apply, concurrently; returns them read back.

    A monthly series is computed once: its forecast reads what was written.  A series of
    fewer than two months has no table.  Earlier outputs that don't apply any more are
    withdrawn.
    """
    fact, channels, payments = (published.get(n) for n in ("fact_play_session", "dim_channel", "fact_payments"))
    by_channel, sessions_name, sessions_next, mix, revenue_name, revenue_next = insight_names(year)

    def write(name: str, df: DataFrame | None, least: int = 0) -> dict[str, DataFrame]:
        path = f"{output_dir}/insights/{name}"
        if df is not None:
            _small_csv(df, path)
            back = spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
            if not least or back.count() >= least:
                return {name: back}
        withdraw_output(spark, path, "csv")
        return {}

    def series(name: str, df: DataFrame | None, next_name: str, forecast) -> dict[str, DataFrame]:
        found = write(name, df, least=2)
        return found | write(next_name, forecast(found[name], year, horizon) if found else None)

    tasks = [
        lambda: write(by_channel, None if fact is None or channels is None else sessions.sessions_by_channel_report(fact, channels, year)),
        lambda: series(sessions_name, None if fact is None else sessions.monthly_sessions_report(fact, year), sessions_next,
                       sessions.sessions_forecast_report),
        lambda: write(mix, None if payments is None else subscriptions.plan_mix_report(payments, year)),
        lambda: series(revenue_name, None if payments is None else subscriptions.monthly_revenue_report(payments, year), revenue_next,
                       subscriptions.revenue_forecast_report),
    ]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        written = [future.result() for future in [pool.submit(task) for task in tasks]]
    return {name: df for part in written for name, df in part.items()}


def stored_outputs(spark: SparkSession, output_dir: str, year: int = 2024) -> DataFrame:
    """``(output, rows)`` of every table that a run left in an output folder."""
    places = [(n, f"parquet/{n}", "parquet") for n in STAR_TABLES] + [("data_quality_checks", "data_quality_checks", "csv")]
    places += [(n, f"insights/{n}", "csv") for n in insight_names(year)]
    found = [(n, stored_output(spark, f"{output_dir}/{path}", kind)) for n, path, kind in places]
    return spark.createDataFrame([(n, df.count()) for n, df in found if df is not None], "output string, rows bigint")


class WarehouseRun:
    """One run of the whole job over a source folder into an output folder."""

    def __init__(self, spark: SparkSession, source_dir: str, output_dir: str, year: int = 2024,
                 horizon: int = 12, validate: bool = True, newer_dir: str | None = None):
        self.spark, self.source_dir, self.output_dir = spark, source_dir, output_dir
        self.year, self.horizon, self.validate = year, horizon, validate
        self.warehouse = Warehouse(spark, source_dir, newer_dir)
        self.published: dict[str, DataFrame] = {}
        self.publish_counts: list = []
        self.checks: DataFrame | None = None
        self.insights: dict[str, DataFrame] = {}

    def run(self) -> "WarehouseRun":
        self.published, self.publish_counts = publish_star(self.spark, self.warehouse, self.output_dir,
                                                           count_csv=False)
        # checks and insights read only the published tables: run them side by side
        with ThreadPoolExecutor(max_workers=2) as pool:
            checks = pool.submit(self._write_checks) if self.validate else None
            insights = pool.submit(write_insights, self.spark, self.published, self.output_dir, self.year,
                                   self.horizon)
            self.checks = checks.result() if checks is not None else None
            self.insights = insights.result()
        return self

    def _write_checks(self) -> DataFrame:
        dims = {n: self.published.get(n) for n in STAR_TABLES if n.startswith("dim_")}
        if dims["dim_date"] is None:
            dims["dim_date"] = self.warehouse.dim_date
        report = quality.data_quality_checks(dims, self.published.get("fact_play_session"))
        path = f"{self.output_dir}/data_quality_checks"
        _small_csv(report.select("check", "passed"), path)
        return self.spark.read.schema("check string, passed boolean").option("header", True).csv(path)

    def with_published(self, published: dict[str, DataFrame]) -> "WarehouseRun":
        """Write insights from already published star tables."""
        self.published = published
        self.insights = write_insights(self.spark, published, self.output_dir, self.year, self.horizon)
        return self

    def table_rows(self) -> DataFrame:
        rows = [(n, r) for n, fmt, r in self.publish_counts if fmt == "parquet"]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")

    def insight_rows(self) -> DataFrame:
        parts = [df.agg(F.lit(n).alias("insight"), F.count("*").alias("rows")) for n, df in self.insights.items()]
        if not parts:
            return self.spark.createDataFrame([], "insight string, rows bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def summary(self) -> DataFrame:
        """Inputs loaded, checks passed and run, the year's sessions per channel
        and gross revenue, as ``(metric, label, value)``."""
        money = "decimal(20,2)"
        present = [n for n in RAW_TABLES if read_raw(self.spark, self.source_dir, n) is not None]
        loaded = self.spark.createDataFrame([("input_loaded", n, 1) for n in present],
                                            "metric string, label string, v int")
        parts = [loaded.select("metric", "label", F.col("v").cast(money).alias("value"))]
        if self.checks is not None:
            parts.append(self.checks.agg(
                F.count_if(F.col("passed")).alias("p"), F.count("*").alias("t")
            ).select(F.explode(F.array(
                F.struct(F.lit("checks_passed").alias("metric"), F.lit(None).cast("string").alias("label"),
                         F.col("p").cast(money).alias("value")),
                F.struct(F.lit("checks_run").alias("metric"), F.lit(None).cast("string").alias("label"),
                         F.col("t").cast(money).alias("value")),
            )).alias("s")).select("s.*"))
        by_channel = self.insights.get(f"sessions_by_channel_{self.year}")
        if by_channel is not None:
            parts.append(by_channel.select(F.lit(f"sessions_{self.year}").alias("metric"),
                                           F.col("channel_name").alias("label"),
                                           F.col(f"sessions_{self.year}").cast(money).alias("value")))
        revenue = self.insights.get(f"monthly_revenue_{self.year}")
        if revenue is not None:
            parts.append(subscriptions.gross_revenue_report(revenue).select(
                F.lit(f"gross_revenue_{self.year}").alias("metric"), F.lit(None).cast("string").alias("label"),
                F.col("gross_revenue").cast(money).alias("value")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# --- queries over a source folder --------------------------------------------

def build_star_warehouse(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         year: int = 2024, horizon: int = 12, validate: bool = True) -> DataFrame:
    """Run the whole job; one row per star table written with its row count."""
    out = output_dir or work_dir(spark, "warehouse")
    return WarehouseRun(spark, source_dir, out, year, horizon, validate).run().table_rows()


def publish_star_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each non-empty star table as Parquet and CSV; rows read back per copy."""
    out = output_dir or work_dir(spark, "publish")
    _, counts = publish_star(spark, Warehouse(spark, source_dir), out)
    return spark.createDataFrame(counts, PUBLISH_SCHEMA)


def insights_2024(spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = 2024,
                  horizon: int = 12) -> DataFrame:
    """Write the year's insight tables from published facts; rows per insight."""
    out = output_dir or work_dir(spark, "insights")
    published, _ = publish_star(spark, Warehouse(spark, source_dir), out, count_csv=False)
    return WarehouseRun(spark, source_dir, out, year, horizon).with_published(published).insight_rows()


def etl_run_summary(spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = 2024,
                    validate: bool = True) -> DataFrame:
    """Run everything with checks on and report the headline figures."""
    out = output_dir or work_dir(spark, "etl")
    return WarehouseRun(spark, source_dir, out, year, validate=validate).run().summary()


def warehouse_columns(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the star tables and describe every column: rows, non-null and different values."""
    published, _ = publish_star(spark, Warehouse(spark, source_dir), output_dir or work_dir(spark, "columns"), count_csv=False)
    parts = []
    for name, df in published.items():
        for c in df.columns:
            # a column at a time: together, a task would hold the different values of all columns
            values = df.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n"))
            parts.append(values.agg(
                F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "rows", "filled", "distinct_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_bad_sessions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flag untrusted session rows with every reason, writing both sides.

    Every row lands in one of two tables: ``quarantined_sessions`` or
    ``clean_sessions``.  Returns the quarantine table read back.
    """
    out = output_dir or work_dir(spark, "quarantine")
    wh = Warehouse(spark, source_dir)
    raw = read_raw(spark, source_dir, "user_play_session")
    checked = check_sessions(raw, wh.dim_channel, wh.dim_status)
    for name, rows in split_sessions(checked).items():
        parquet_sink(rows, f"{out}/{name}")
    return spark.read.parquet(f"{out}/quarantined_sessions")


def check_sessions(raw: DataFrame, dim_channel: DataFrame | None, dim_status: DataFrame | None) -> DataFrame:
    """Cleaned sessions with the raw start text and ``reasons``."""
    cleaned = clean_play_sessions(raw, keep_raw=("start_datetime",))
    # the raw start text is kept as given, null tokens included
    return quality.quarantine_reasons(cleaned, dim_channel, dim_status)


def split_sessions(checked: DataFrame) -> dict[str, DataFrame]:
    """Checked sessions as the quarantine table and the clean session table."""
    bad = checked.where(F.size("reasons") > 0)
    return {
        "quarantined_sessions": bad.select(
            "play_session_id", F.col("start_datetime_raw").alias("start_datetime"), "reasons"),
        "clean_sessions": checked.where(F.size("reasons") == 0).drop("start_datetime_raw", "reasons"),
    }


def csv_export_reload(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export each raw table as headed CSV, read it back as text, count mismatches."""
    out = output_dir or work_dir(spark, "csv-export")
    parts = []
    for name in RAW_TABLES:
        src = read_raw(spark, source_dir, name)
        if src is None:
            continue
        path = f"{out}/{name}"
        csv_sink(src, path)
        back = csv_scan(spark, path)
        cols = src.columns
        src_text = src.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols])
        back_text = back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])
        # equal rows meet in one task; files have a limited size, so their number keeps the tasks small
        both = src_text.withColumn("_more", F.lit(1)).unionByName(back_text.withColumn("_more", F.lit(-1)))
        dealt = both.repartition(max(1, len(back.inputFiles())), *cols)
        rows = dealt.groupBy(*cols).agg(F.sum("_more").alias("_more"), F.count_if(F.col("_more") < 0).alias("_back"))
        parts.append(rows.agg(
            F.coalesce(F.sum("_back"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.greatest("_more", F.lit(0))), F.lit(0)).alias("mismatches"),
        ).select(F.lit(name).alias("source_table"), "rows", "mismatches"))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV with column types inferred from the values.

    Columns inferred as timestamps are re-read as text and parsed on the
    local wall clock (``timestamp_ntz``, any offset dropped), so inference
    never moves a time into another day or year.  A text column in which most
    values are dates or times becomes one too; its other values become null.
    """
    inferred = csv_scan(spark, path, infer_types=True).schema
    times = [f.name for f in inferred.fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz")]
    texts = [f.name for f in inferred.fields if f.dataType.typeName() == "string"]
    as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name in times else f for f in inferred.fields])
    df = spark.read.schema(as_text).option("header", True).option("escape", '"').option("multiLine", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    parsed = {c: local_timestamp(c) for c in times}
    if texts:
        given = [F.count(null_tokens_to_null(c)) for c in texts]
        found = [F.count(parse(c)) for parse in (local_timestamp, plain_date) for c in texts]
        counts = df.agg(F.array(*given).alias("given"), F.array(*found).alias("found")).first()
        for c, n, n_times, n_dates in zip(texts, counts["given"], counts["found"], counts["found"][len(texts):]):
            if 2 * (n_times + n_dates) > n:
                whole_day = F.coalesce(local_timestamp(c), plain_date(c).cast("timestamp_ntz"))
                parsed[c] = whole_day if n_times else plain_date(c)
    return df.withColumns(parsed) if parsed else df


def inferred_csv_ingest(spark: SparkSession, csv_root: str, tables: tuple[str, ...] = (
        "user_play_session", "user_plan", "user_registration")) -> DataFrame:
    """Read headed CSV folders with inferred types; one row per (table, column)
    with the resulting type and its non-null count."""
    parts = []
    for name in tables:
        df = read_inferred_csv(spark, f"{csv_root}/{name}")
        stacked = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.count(F.col(f.name)).alias("non_null"))
            for f in df.schema.fields
        ])
        parts.append(df.agg(stacked.alias("s")).select(F.lit(name).alias("source_table"), F.explode("s").alias("c")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_table", "c.column_name", "c.data_type",
                      F.col("c.non_null").cast("long").alias("non_null"))
