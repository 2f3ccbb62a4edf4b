"""Raw inputs: reading, column-name normalisation and per-table cleaning.

The nine raw tables are exported text: dates, times and money arrive as
strings.  ``clean_*`` functions turn one raw table into its typed form with
whole-column Spark expressions; ``load_sources`` does all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import columns as C

# Raw tables in load order.
RAW_TABLES = (
    "channel_code",
    "status_code",
    "plan_payment_frequency",
    "subscription_plan",
    "app_user",
    "user_registration",
    "user_plan",
    "user_payment_detail",
    "user_play_session",
)

# Usual layout of each raw export.  Stored columns decide what is read; this
# gives the types of exports that arrive as CSV text.
RAW_SCHEMAS = {
    "channel_code": "play_session_channel_code string, english_description string, french_description string",
    "status_code": "play_session_status_code string, english_description string, french_description string",
    "plan_payment_frequency": "payment_frequency_code string, english_description string, french_description string",
    "subscription_plan": "plan_id bigint, payment_frequency_code string, cost_amount string",
    "app_user": "user_id bigint, ip_address string, social_media_handle string, email string",
    "user_registration": ("user_registration_id bigint, user_id bigint, username string, email string, "
                          "first_name string, last_name string, registration_date string"),
    "user_plan": ("user_registration_id bigint, payment_detail_id bigint, plan_id bigint, start_date string, "
                  "end_date string"),
    "user_payment_detail": ("payment_detail_id bigint, payment_method_code string, payment_method_value string, "
                            "payment_method_expiry string"),
    "user_play_session": ("play_session_id bigint, user_id bigint, start_datetime string, end_datetime string, "
                          "channel_code string, status_code string"),
}

# Tables of numbers, codes and times, whose fields never hold a line break.
PLAIN_TABLES = ("user_plan", "user_play_session")

# Rows of a CSV file at most.  A field may hold line breaks, so one task reads a whole file.
CSV_FILE_ROWS = 500_000

# Column that records each row's position in its source, used wherever
# "first appearance" or "last listing" decides a result.
ORDER_COL = "_src_order"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str, with_order: bool = False) -> DataFrame | None:
    """Read one raw table with its stored columns, or ``None`` when it is missing.

    The table is ``<name>.parquet``, else headed CSV in ``<name>.csv``.
    ``with_order`` adds ``_src_order``, a struct of file path and row number
    that sorts rows in stored order.
    """
    row = F.col("_metadata.row_index")
    df = read_if_present(lambda: spark.read.parquet(table_path(source_dir, name)))
    if df is None:
        df = read_if_present(lambda: csv_scan(
            spark, f"{source_dir.rstrip('/')}/{name}.csv", line_breaks=name not in PLAIN_TABLES))
        row = F.monotonically_increasing_id()
        if df is None:
            return None
        whole = {f.split()[0] for f in RAW_SCHEMAS.get(name, "").split(", ") if f.endswith(" bigint")}
        numbers = {c: F.expr(f"try_cast(`{c}` as bigint)") for c in df.columns if normalized_name(c) in whole}
        df = df.withColumns(numbers) if numbers else df
    if with_order:
        df = df.withColumn(ORDER_COL, F.struct(F.col("_metadata.file_path").alias("file"), row.alias("row")))
    return df


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or ``None`` where there is no path or no file."""
    try:
        return read()
    except AnalysisException as e:
        if any(missing in str(e) for missing in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def normalized_name(name: str) -> str:
    """Trim, lower-case and turn each space into ``_`` (runs are kept)."""
    return name.strip().lower().replace(" ", "_")


def source_column(df: DataFrame, name: str) -> str | None:
    """The column of a raw table whose normalised name is ``name``, as the table spells it."""
    return next((c for c in df.columns if normalized_name(c) == name), None)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; fail on a collision."""
    names = [normalized_name(c) if c != ORDER_COL else c for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def _null_tokens(df: DataFrame, keep: tuple[str, ...] = ()) -> list[Column]:
    out = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.simpleString() == "string" and name not in keep:
            out.append(C.null_tokens_to_null(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return out


def clean_text(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise column names and turn null tokens into nulls in text columns.

    Columns named in ``keep`` stay exactly as given.
    """
    df = normalize_columns(df)
    return df.select(*_null_tokens(df, keep))


def _typed(raw: DataFrame, typed: Mapping[str, Callable[[Column], Column]],
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean text columns, then parse each ``typed`` column from its raw text.

    Parsers treat null tokens as unparseable, so typed columns skip the
    token step and each parse stays a single expression.
    """
    df = clean_text(raw, keep=tuple(typed) + keep)
    present = {k: f(F.col(k)) for k, f in typed.items() if k in df.columns}
    return df.withColumns(present) if present else df


def clean_play_sessions(raw: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Sessions with start and end as local wall-clock ``timestamp_ntz``.

    A status exported under its other name becomes ``status_code``.  Each column
    in ``keep_raw`` is also kept untouched as ``<name>_raw``.
    """
    kept = tuple(f"{c}_raw" for c in keep_raw)
    if keep_raw:
        raw = raw.withColumns({k: F.col(c) for c, k in zip(keep_raw, kept)})
    df = _typed(raw, {"start_datetime": C.local_timestamp, "end_datetime": C.local_timestamp}, kept)
    if "status_code" not in df.columns:
        df = df.withColumnRenamed("play_session_status_code", "status_code")
    return df


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Subscriptions with local start and end dates; the open end is null."""
    return _typed(raw, {"start_date": C.local_date, "end_date": C.local_date})


def clean_payment_details(raw: DataFrame) -> DataFrame:
    """Payment methods with the ``MM/yy`` expiry as the month's last day."""
    return _typed(raw, {"payment_method_expiry": C.month_year_expiry})


def clean_registrations(raw: DataFrame) -> DataFrame:
    """Registration profiles with a parsed date and ``email_masked`` added."""
    df = _typed(raw, {"registration_date": C.plain_date})
    if "email" in df.columns:
        df = df.withColumn("email_masked", C.mask_email("email"))
    return df


def clean_plans(raw: DataFrame) -> DataFrame:
    """Plan catalogue with the cost as a two-place decimal."""
    return _typed(raw, {"cost_amount": C.decimal_amount})


def clean_users(raw: DataFrame) -> DataFrame:
    """User accounts with null tokens as nulls."""
    return clean_text(raw)


CLEANERS = {
    "channel_code": clean_text,
    "status_code": clean_text,
    "plan_payment_frequency": clean_text,
    "subscription_plan": clean_plans,
    "app_user": clean_users,
    "user_registration": clean_registrations,
    "user_plan": clean_subscriptions,
    "user_payment_detail": clean_payment_details,
    "user_play_session": clean_play_sessions,
}

# Small code tables read with their stored row order, which decides
# surrogate keys and "last listing wins" lookups.
ORDERED_TABLES = ("channel_code", "status_code", "plan_payment_frequency", "subscription_plan")


def load_sources(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """Read and clean every raw table present; missing tables are skipped."""
    out = {}
    for name in tables:
        raw = read_raw(spark, source_dir, name, with_order=name in ORDERED_TABLES)
        if raw is not None:
            out[name] = CLEANERS[name](raw)
    return out


def csv_scan(spark: SparkSession, path: str, infer_types: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read headed CSV; quoted fields may hold commas, quotes and newlines.

    Without ``line_breaks`` in fields, several tasks share a large file.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("inferSchema", infer_types)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]")
        .option("preferDate", True)
        .csv(path)
    )


def csv_sink(df: DataFrame, path: str) -> None:
    """Write headed CSV, replacing earlier output; nulls are empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parquet_sink(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write Parquet, replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for job output under the session's checkpoint folder.

    The checkpoint folder is the cluster's shared, reliable storage, so
    output written there survives the loss of any executor.
    """
    import uuid

    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/starmart-{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return d


def stored_output(spark: SparkSession, path: str, kind: str) -> DataFrame | None:
    """The table that an earlier job wrote to ``path``, or ``None``; ``kind`` is ``parquet`` or ``csv``."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", kind == "csv")
    df = read_if_present(lambda: reader.format(kind).load(path))
    return df if df is not None and df.columns else None


def withdraw_output(spark: SparkSession, path: str, kind: str) -> None:
    """Replace an earlier output that no longer applies by nothing, so readers find no table there.

    The write has no rows and no file without rows, as its column of partitions has no
    value.  Nothing is written where no output is.
    """
    if stored_output(spark, path, kind) is not None:
        nothing = spark.createDataFrame([], "part int, value int")
        nothing.write.format(kind).partitionBy("part").mode("overwrite").save(path)
