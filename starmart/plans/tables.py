"""Queries that return the cleaned inputs and the star tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import columns as C
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw import ORDER_COL, RAW_TABLES, normalized_name, read_raw


def _clean(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = Warehouse(spark, source_dir).clean(name)
    return df.drop(ORDER_COL) if ORDER_COL in df.columns else df


def clean_play_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with local wall-clock start and end timestamps, every row kept."""
    return _clean(spark, source_dir, "user_play_session")


def clean_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions with local start and end dates; open ends are null."""
    return _clean(spark, source_dir, "user_plan")


def clean_payment_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment methods with expiry as the last day of its month."""
    return _clean(spark, source_dir, "user_payment_detail")


def clean_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration profiles with a parsed date and masked email."""
    return _clean(spark, source_dir, "user_registration")


def clean_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan catalogue with decimal costs, in catalogue order, nothing merged."""
    return Warehouse(spark, source_dir).clean("subscription_plan").orderBy(ORDER_COL).drop(ORDER_COL)


def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User accounts with null tokens as nulls."""
    return _clean(spark, source_dir, "app_user")


def masked_registration_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each registration's email and its masked form."""
    return _clean(spark, source_dir, "user_registration").select("user_registration_id", "email", "email_masked")


NORMALIZED_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("normalized_name", T.StringType()),
])


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw column with its normalised name; fails on a collision.

    Reads only each table's schema, never its rows.
    """
    rows = []
    for name in RAW_TABLES:
        df = read_raw(spark, source_dir, name)
        if df is None:
            continue
        seen = {}
        for i, c in enumerate(df.columns, start=1):
            n = normalized_name(c)
            if n in seen:
                raise ValueError(f"{name}: columns {seen[n]!r} and {c!r} both normalise to {n!r}")
            seen[n] = c
            rows.append((name, i, c, n))
    return spark.createDataFrame(rows, NORMALIZED_SCHEMA)


def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of each cleaned raw table present."""
    wh = Warehouse(spark, source_dir)
    parts = []
    for name in RAW_TABLES:
        df = wh.clean(name)
        if df is None:
            continue
        ncols = len([c for c in df.columns if c != ORDER_COL])
        parts.append(df.agg(F.lit(name).alias("source_table"), F.count("*").cast("long").alias("rows"),
                            F.lit(ncols).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Star-table layouts, for an empty table when a needed input is missing.
STAR_SCHEMAS = {
    "dim_channel": "channel_key bigint, channel_code string, channel_name string",
    "dim_status": "status_key bigint, status_code string, status_name string",
    "dim_plan": ("plan_key bigint, plan_id bigint, payment_frequency_code string, cost_amount decimal(18,2), "
                 "payment_frequency_desc_en string, payment_frequency_desc_fr string"),
    "dim_user": ("user_key bigint, user_id bigint, username string, email_masked string, first_name string, "
                 "last_name string"),
    "fact_play_session": ("play_session_key bigint, user_id bigint, start_datetime timestamp_ntz, "
                          "end_datetime timestamp_ntz, channel_code string, status_code string, "
                          "start_datetime_date_key int, end_datetime_date_key int, channel_key bigint, "
                          "status_key bigint, duration_minutes double"),
    "fact_subscription": ("user_registration_key bigint, payment_detail_id bigint, plan_id bigint, start_date date, "
                          "end_date date, plan_key bigint, start_date_key int, end_date_key int"),
    "fact_payments": ("user_registration_key bigint, payment_detail_id bigint, plan_id bigint, start_date date, "
                      "end_date date, plan_key bigint, start_date_key int, end_date_key int, "
                      "payment_frequency_code string, cost_amount decimal(18,2), payment_frequency_desc string"),
}


def star_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A star table by name; empty with its columns when a needed input is missing."""
    df = Warehouse(spark, source_dir).table(name)
    return df if df is not None else spark.createDataFrame([], STAR_SCHEMAS[name])


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse date dimension of every observed date."""
    return Warehouse(spark, source_dir).dim_date


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel dimension keyed by first appearance."""
    return star_table(spark, source_dir, "dim_channel")


def dim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session status dimension keyed by first appearance."""
    return star_table(spark, source_dir, "dim_status")


def dim_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan dimension with frequency labels, keyed in catalogue order."""
    return star_table(spark, source_dir, "dim_plan")


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension: accounts with registration profiles, keyed by user id."""
    return star_table(spark, source_dir, "dim_user")


def fact_play_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session fact: every session row with its keys and duration."""
    return star_table(spark, source_dir, "fact_play_session")


def fact_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription fact: every subscription row with plan and date keys."""
    return star_table(spark, source_dir, "fact_subscription")


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact: each subscription with its plan's cost and frequency."""
    return star_table(spark, source_dir, "fact_payments")


def plan_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each plan dimension row labelled with its plan type."""
    p = Warehouse(spark, source_dir).dim_plan
    return p.select("plan_key", "plan_id",
                    C.plan_type("payment_frequency_desc_en", "payment_frequency_code").alias("plan_type"))



# --- expected-result SQL (DuckDB over the raw tables) --------------------------------

def _sql(body: str) -> str:
    from starmart.plans.warehouse import star_sql

    return star_sql(body)


CLEAN_PLAY_SESSIONS_SQL = _sql("SELECT * FROM clean_sessions")
CLEAN_SUBSCRIPTIONS_SQL = _sql("SELECT * FROM clean_subscriptions")
CLEAN_PAYMENT_DETAILS_SQL = _sql("SELECT * FROM clean_details")
CLEAN_REGISTRATIONS_SQL = _sql("SELECT * FROM clean_registrations")
CLEAN_PLANS_SQL = _sql("SELECT plan_id, code AS payment_frequency_code, cost AS cost_amount FROM plans")
CLEAN_USERS_SQL = _sql("SELECT * FROM clean_users")
MASKED_REGISTRATION_EMAILS_SQL = _sql("SELECT user_registration_id, email, email_masked FROM clean_registrations")
DIM_DATE_SQL = _sql("SELECT * FROM dim_date")
DIM_CHANNEL_SQL = _sql("SELECT * FROM dim_channel")
DIM_STATUS_SQL = _sql("SELECT * FROM dim_status")
DIM_PLAN_SQL = _sql("SELECT * FROM dim_plan")
DIM_USER_SQL = _sql("SELECT * FROM dim_user")
FACT_PLAY_SESSION_SQL = _sql("SELECT * FROM fact_play_session")
FACT_SUBSCRIPTION_SQL = _sql("SELECT * FROM fact_subscription")
FACT_PAYMENTS_SQL = _sql("SELECT * FROM fact_payments")
PLAN_TYPES_SQL = _sql("""SELECT plan_key, plan_id, CASE
    WHEN t LIKE '%one-time%' OR t LIKE '%onetime%' OR t LIKE '%once%' OR t LIKE '%single%' THEN 'One-time'
    WHEN t LIKE '%month%' OR t LIKE '%subscription%' OR t LIKE '%subs%' THEN 'Subscription (Monthly)'
    WHEN t LIKE '%year%' OR t LIKE '%annual%' THEN 'Subscription (Annual)'
    ELSE 'Other/Unknown' END AS plan_type
FROM (SELECT *, lower(coalesce(payment_frequency_desc_en, payment_frequency_code)) AS t FROM dim_plan)""")

# raw tables and their cleaned column counts (registrations gain email_masked)
_CLEANED_COLUMNS = {
    "channel_code": 3, "status_code": 3, "plan_payment_frequency": 3, "subscription_plan": 3, "app_user": 4,
    "user_registration": 8, "user_plan": 5, "user_payment_detail": 4, "user_play_session": 6,
}
LOAD_RAW_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, count(*) AS rows, {n} AS columns FROM {t}" for t, n in _CLEANED_COLUMNS.items()
)
NORMALIZE_COLUMN_NAMES_SQL = f"""SELECT table_name AS source_table, CAST(ordinal_position AS INT) AS position,
  column_name AS source_name, replace(lower(trim(column_name)), ' ', '_') AS normalized_name
FROM information_schema.columns WHERE table_name IN ({", ".join(f"'{t}'" for t in _CLEANED_COLUMNS)})"""
