"""Data-quality checks on the star tables and audits of the raw inputs.

Checks are advisory: they report and never stop a build.  Each table's
checks fold into one aggregate, so a check suite is a single job whose
shuffles carry only partial aggregates.  Key-coverage checks count the
referring side per value first, so a hot value (a load-test account) is one
row before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.ordering import sort_bounded
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw import ORDER_COL, RAW_TABLES, read_raw

MIN_RATIO = 0.95


def dq_not_empty() -> Column:
    """Aggregate flag: the table has a row."""
    return F.count("*") > 0


def dq_column_present(df: DataFrame, col: str) -> Column:
    """Flag: a required key or measure column exists (decided while planning)."""
    return F.lit(col in df.columns)


def dq_unique(df: DataFrame, col: str) -> Column:
    """Aggregate flag: no value twice; one null passes, two nulls fail.

    The struct wrapper makes a null key count as a value.
    """
    if col not in df.columns:
        return F.lit(False)
    return F.count("*") == F.count_distinct(F.struct(F.col(col)))


def unique_flag(c: str) -> Column:
    """``dq_unique`` for a column known to exist."""
    return F.count("*") == F.count_distinct(F.struct(F.col(c)))


def dq_coverage(df: DataFrame, col: str, min_ratio: float = MIN_RATIO) -> Column:
    """Aggregate flag: the column exists and at least ``min_ratio`` of rows hold a value."""
    if col not in df.columns:
        return F.lit(False)
    return F.coalesce(F.try_divide(F.count(col), F.count("*")) >= min_ratio, F.lit(False))


def matched_ratio(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: ``rows`` of the child, ``matched`` rows whose value is in the parent.

    The child is counted per value first, so a hot value is one row in the join.
    """
    per_value = child.groupBy(F.col(child_col).alias("_v")).agg(F.count("*").alias("_n"))
    keys = parent.select(F.col(parent_col).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    j = per_value.join(keys, per_value["_v"] == keys["_p"], "left")
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_p").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("matched"),
    )


def dq_foreign_key(df: DataFrame, col: str, dim: DataFrame, key: str, min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row, ``passed``: at least ``min_ratio`` of all rows match a dimension key.

    A null key is a miss.
    """
    m = matched_ratio(df, col, dim, key)
    ratio = F.try_divide(F.col("matched"), F.col("rows"))
    return m.select(F.coalesce(ratio >= min_ratio, F.lit(False)).alias("passed"))


def _check_rows(agg: DataFrame, *checks: tuple[int, str, Column, Column]) -> DataFrame:
    """One row per check ``(place, name, passed, applies)`` of a one-row aggregate."""
    rows = F.array(*[
        F.struct(F.lit(p).alias("position"), F.lit(n).alias("check"), c.alias("passed"), a.alias("applies")) for p, n, c, a in checks
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def data_quality_checks(dims: dict[str, DataFrame | None], fact_play_session: DataFrame | None,
                        min_ratio: float = MIN_RATIO) -> DataFrame:
    """The eleven advisory checks, in order, as ``(position, check, passed)``.

    Checks on an empty or absent table are left out, except the first, and the others
    are numbered without gaps.  A check on two tables needs rows in both.
    ``dims["dim_date"]`` is required; it is empty, not absent, without dates.
    """
    n = F.col("n")
    parts = [_check_rows(dims["dim_date"].agg(dq_not_empty().alias("n")), (1, "dim_date not empty", n, F.lit(True)))]
    for pos, name, key, natural in (
        (2, "dim_channel", "channel_key", "channel_code"),
        (4, "dim_status", "status_key", "status_code"),
        (6, "dim_plan", "plan_key", "plan_id"),
        (8, "dim_user", "user_key", None),
    ):
        df = dims.get(name)
        if df is None:
            continue
        checks = [(pos, f"{name} surrogate key present", dq_column_present(df, key), n)]
        aggs = [dq_not_empty().alias("n")]
        if natural is not None:
            aggs.append(dq_unique(df, natural).alias("u"))
            checks.append((pos + 1, f"{name}.{natural} unique", F.col("u"), n))
        parts.append(_check_rows(df.agg(*aggs), *checks))
    f, channels = fact_play_session, dims.get("dim_channel")
    if f is not None:
        agg = f.agg(dq_not_empty().alias("n"), dq_coverage(f, "start_datetime_date_key", min_ratio).alias("cov"))
        checks = [
            (9, "fact_play_session.start_date_key >=95% coverage", F.col("cov"), n),
            (11, "fact_play_session has duration_minutes", dq_column_present(f, "duration_minutes"), n),
        ]
        if "channel_key" in f.columns and channels is not None:
            matched = dq_foreign_key(f, "channel_key", channels, "channel_key", min_ratio).withColumnRenamed("passed", "fk")
            agg = agg.crossJoin(matched).crossJoin(channels.agg(dq_not_empty().alias("has_channels")))
            checks.append((10, "fact_play_session.channel_key valid >=95%", F.col("fk"), n & F.col("has_channels")))
        parts.append(_check_rows(agg, *checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # at most eleven rows
    place = F.row_number().over(Window.orderBy("position")).cast("int")
    return sort_bounded(out.where("applies").select(place.alias("position"), "check", "passed"), "position")


def dq_summary_report(report: DataFrame) -> DataFrame:
    return report.agg(
        F.count_if(F.col("passed")).cast("long").alias("passed"), F.count("*").cast("long").alias("total")
    )


def raw_key_uniqueness_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        key = [c for c in df.columns if c != ORDER_COL][0]
        per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("_n"))
        parts.append(per_key.agg(
            F.lit(name).alias("source_table"),
            F.lit(key).alias("key_column"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count("_k").cast("long").alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
            F.count(F.when(F.col("_k").isNotNull() & (F.col("_n") >= 2), 1)).cast("long").alias("repeated_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", (F.col("repeated_keys") == 0) & (F.col("null_keys") <= 1))


def raw_column_coverage_report(tables: dict[str, DataFrame], min_ratio: float = MIN_RATIO) -> DataFrame:
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != ORDER_COL]
        agg = df.agg(F.count("*").alias("_rows"), *[F.count(F.col(c)).alias(f"_f{i}") for i, c in enumerate(cols)])
        stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("filled"))
                            for i, c in enumerate(cols)])
        parts.append(agg.select(F.lit(name).alias("source_table"), F.col("_rows").alias("rows"),
                                F.explode(stacked).alias("s")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cov = F.when(F.col("rows") > 0, F.col("filled") / F.col("rows")).cast("double")
    return out.select(
        "source_table", F.col("s.column_name").alias("column_name"), F.col("rows").cast("long").alias("rows"),
        F.col("s.filled").cast("long").alias("filled"), cov.alias("coverage"),
        F.coalesce(cov >= min_ratio, F.lit(False)).alias("passed"),
    )


# (child table, child column, parent table, parent column)
REFERENCES = (
    ("user_play_session", "channel_code", "channel_code", "play_session_channel_code"),
    ("user_play_session", "status_code", "status_code", "play_session_status_code"),
    ("user_play_session", "user_id", "app_user", "user_id"),
    ("user_registration", "user_id", "app_user", "user_id"),
    ("user_plan", "user_registration_id", "user_registration", "user_registration_id"),
    ("user_plan", "plan_id", "subscription_plan", "plan_id"),
    ("user_plan", "payment_detail_id", "user_payment_detail", "payment_detail_id"),
)


def foreign_key_coverage_report(tables: dict[str, DataFrame], min_ratio: float = MIN_RATIO) -> DataFrame | None:
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        m = matched_ratio(tables[child], ccol, tables[parent], pcol)
        parts.append(m.select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "rows", "matched"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ratio = F.when(F.col("rows") > 0, F.col("matched") / F.col("rows")).cast("double")
    return out.withColumn("ratio", ratio).withColumn("passed", F.coalesce(ratio >= min_ratio, F.lit(False)))


def quarantine_reasons(sessions: DataFrame, channel_codes: DataFrame | None,
                       status_codes: DataFrame | None) -> DataFrame:
    """Add ``reasons``: every check the session row fails, in a fixed order."""
    df = sessions
    for codes, col, code_col, flag in (
        (channel_codes, "channel_code", "channel_code", "_known_channel"),
        (status_codes, "status_code", "status_code", "_known_status"),
    ):
        if codes is None:
            df = df.withColumn(flag, F.lit(False))
            continue
        known = codes.select(F.col(code_col).alias("_code")).where(F.col("_code").isNotNull()).distinct() \
            .withColumn(flag, F.lit(True))
        df = df.join(known, df[col] == known["_code"], "left").drop("_code") \
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    s, e = F.col("start_datetime"), F.col("end_datetime")
    rules = [
        ("no_start", s.isNull()),
        ("no_end", e.isNull()),
        ("end_before_start", e < s),
        ("unknown_channel", ~F.col("_known_channel")),
        ("unknown_status", ~F.col("_known_status")),
        ("no_user", F.col("user_id").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.withColumn("reasons", reasons).drop("_known_channel", "_known_status")


def invalid_emails_report(registrations: DataFrame) -> DataFrame:
    e = F.col("email")
    ats = F.size(F.split(e, "@", -1)) - 1
    reason = (
        F.when(e.isNull(), "missing")
        .when(e.rlike(r"^\s|\s$"), "padded")
        .when(ats == 0, "no_at")
        .when(ats > 1, "many_at")
        .when(e.startswith("@"), "empty_local")
        .when(e.endswith("@"), "empty_domain")
    )
    return registrations.select("user_registration_id", "email", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# --- queries over a source folder --------------------------------------------

def _star(wh: Warehouse) -> tuple[dict[str, DataFrame | None], DataFrame | None]:
    dims = {n: wh.table(n) for n in ("dim_date", "dim_channel", "dim_status", "dim_plan")}
    users = wh.clean("app_user")
    # the user dimension has a row for every account, so its keys need not be worked out
    dims["dim_user"] = None if users is None or wh.registrations is None else users.select(F.col("user_id").alias("user_key"))
    return dims, wh.fact_play_session


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven advisory checks on freshly built star tables."""
    dims, fact = _star(Warehouse(spark, source_dir))
    return data_quality_checks(dims, fact)


def dq_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks passed and checks run."""
    return dq_summary_report(data_quality_report(spark, source_dir))


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: df for n in RAW_TABLES if (df := read_raw(spark, source_dir, n)) is not None}


def raw_key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each raw table's first column identifies its rows."""
    return raw_key_uniqueness_report(_raw_tables(spark, source_dir))


def raw_column_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rows holding a value, per column of each cleaned table."""
    wh = Warehouse(spark, source_dir)
    return raw_column_coverage_report({n: df for n in RAW_TABLES if (df := wh.clean(n)) is not None})


def foreign_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of referring rows whose value exists in the referenced table."""
    wh = Warehouse(spark, source_dir)
    return foreign_key_coverage_report({n: df for n in RAW_TABLES if (df := wh.clean(n)) is not None})


def unknown_session_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session channel and status codes missing from their code tables."""
    wh = Warehouse(spark, source_dir)
    s = wh.sessions
    parts = []
    for kind, col, table, code_col in (
        ("channel", "channel_code", "channel_code", "play_session_channel_code"),
        ("status", "status_code", "status_code", "play_session_status_code"),
    ):
        per_code = s.groupBy(F.col(col).alias("code")).agg(F.count("*").alias("sessions"))
        codes = wh.clean(table)
        if codes is not None:
            known = codes.select(F.col(code_col).alias("code")).where(F.col("code").isNotNull()).distinct()
            per_code = per_code.join(known, "code", "left_anti")
        parts.append(per_code.select(F.lit(kind).alias("code_kind"), "code", "sessions"))
    return parts[0].unionByName(parts[1])


def orphan_plan_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription rows whose plan id is null or not in the catalogue."""
    wh = Warehouse(spark, source_dir)
    subs = wh.clean("user_plan").select("user_registration_id", "payment_detail_id", "plan_id")
    plans = wh.clean("subscription_plan").select("plan_id").distinct()
    # an anti join keeps null keys, which match nothing
    return subs.join(plans, "plan_id", "left_anti").select("user_registration_id", "payment_detail_id", "plan_id")


def subscriptions_without_payment_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription rows whose payment detail id has no payment method row."""
    wh = Warehouse(spark, source_dir)
    subs = wh.clean("user_plan").select("user_registration_id", "payment_detail_id", "plan_id")
    details = wh.clean("user_payment_detail").select("payment_detail_id").distinct()
    return subs.join(details, "payment_detail_id", "left_anti").select(
        "user_registration_id", "payment_detail_id", "plan_id")


def duplicate_session_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session ids on several rows, and whether the copies are identical."""
    s = read_raw(spark, source_dir, "user_play_session")
    whole = F.struct(*[F.col(c) for c in s.columns])
    return s.groupBy("play_session_id").agg(
        F.count("*").alias("copies"), (F.count_distinct(whole) == 1).alias("identical")
    ).where(F.col("copies") >= 2)


def invalid_registration_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration emails unusable as addresses, with the first rule broken."""
    return invalid_emails_report(Warehouse(spark, source_dir).registrations)


def missing_calendar_dates(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Days of the year without a row in the sparse date dimension."""
    from starmart.functions import columns as C

    dim_date = Warehouse(spark, source_dir).dim_date
    days = spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))
    )).alias("full_date"))
    missing = days.join(dim_date.select("full_date"), "full_date", "left_anti")
    return missing.select(C.date_key("full_date").alias("date_key"), "full_date")


# --- expected-result SQL (DuckDB over the raw tables) --------------------------------

def _sql(body: str) -> str:
    from starmart.plans.warehouse import star_sql

    return star_sql(body)


# first stored column of each raw table
_RAW_KEYS = {
    "channel_code": "play_session_channel_code", "status_code": "play_session_status_code",
    "plan_payment_frequency": "payment_frequency_code", "subscription_plan": "plan_id", "app_user": "user_id",
    "user_registration": "user_registration_id", "user_plan": "user_registration_id",
    "user_payment_detail": "payment_detail_id", "user_play_session": "play_session_id",
}
RAW_KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, '{k}' AS key_column, sum(n) AS rows, count(k) AS distinct_keys,
  coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) = 0 AND coalesce(sum(n) FILTER (WHERE k IS NULL), 0) <= 1 AS passed
FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY 1)""" for t, k in _RAW_KEYS.items()
)

# cleaned tables and their columns
_CLEANED = {
    "channel_code": ("clean_channel_rows", ["play_session_channel_code", "english_description", "french_description"]),
    "status_code": ("clean_status_rows", ["play_session_status_code", "english_description", "french_description"]),
    "plan_payment_frequency": ("clean_frequency_rows",
                               ["payment_frequency_code", "english_description", "french_description"]),
    "subscription_plan": ("clean_plan_rows", ["plan_id", "payment_frequency_code", "cost_amount"]),
    "app_user": ("clean_users", ["user_id", "ip_address", "social_media_handle", "email"]),
    "user_registration": ("clean_registrations", ["user_registration_id", "user_id", "username", "email",
                                                  "first_name", "last_name", "registration_date", "email_masked"]),
    "user_plan": ("clean_subscriptions", ["user_registration_id", "payment_detail_id", "plan_id", "start_date",
                                          "end_date"]),
    "user_payment_detail": ("clean_details", ["payment_detail_id", "payment_method_code", "payment_method_value",
                                              "payment_method_expiry"]),
    "user_play_session": ("clean_sessions", ["play_session_id", "user_id", "start_datetime", "end_datetime",
                                             "channel_code", "status_code"]),
}


def _code_rows(table: str, cols: list[str]) -> str:
    from starmart.plans.warehouse import _nt

    return f"SELECT {', '.join(f'{_nt(c)} AS {c}' for c in cols)} FROM {table}"


RAW_COLUMN_COVERAGE_SQL = _sql(f""", clean_channel_rows AS ({_code_rows('channel_code', _CLEANED['channel_code'][1])}),
clean_status_rows AS ({_code_rows('status_code', _CLEANED['status_code'][1])}),
clean_frequency_rows AS ({_code_rows('plan_payment_frequency', _CLEANED['plan_payment_frequency'][1])}),
clean_plan_rows AS (SELECT plan_id, code AS payment_frequency_code, cost AS cost_amount FROM plans),
cov AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, '{c}' AS column_name, count(*) AS rows, count({c}) AS filled FROM {cte}"
    for t, (cte, cols) in _CLEANED.items() for c in cols
) + """)
SELECT source_table, column_name, rows, filled, CASE WHEN rows > 0 THEN filled / rows END AS coverage,
  coalesce(CASE WHEN rows > 0 THEN filled / rows END >= 0.95, false) AS passed FROM cov""")

FOREIGN_KEY_COVERAGE_SQL = _sql(f""", clean_channel_rows AS ({_code_rows('channel_code', _CLEANED['channel_code'][1])}),
clean_status_rows AS ({_code_rows('status_code', _CLEANED['status_code'][1])}),
clean_plan_rows AS (SELECT plan_id FROM plans),
rel AS (""" + "\nUNION ALL\n".join(
    f"""SELECT '{child}.{cc}->{parent}.{pc}' AS relation, count(*) AS rows,
  count(*) FILTER (WHERE {cc} IN (SELECT {pc} FROM {pcte} WHERE {pc} IS NOT NULL)) AS matched FROM {ccte}"""
    for child, cc, parent, pc in REFERENCES
    for ccte in [_CLEANED[child][0]] for pcte in [_CLEANED[parent][0]]
) + """)
SELECT relation, rows, matched, CASE WHEN rows > 0 THEN matched / rows END AS ratio,
  coalesce(CASE WHEN rows > 0 THEN matched / rows END >= 0.95, false) AS passed FROM rel""")

UNKNOWN_SESSION_CODES_SQL = _sql(f""", clean_channel_rows AS ({_code_rows('channel_code', _CLEANED['channel_code'][1])}),
clean_status_rows AS ({_code_rows('status_code', _CLEANED['status_code'][1])})
SELECT 'channel' AS code_kind, channel_code AS code, count(*) AS sessions FROM clean_sessions
WHERE channel_code IS NULL OR channel_code NOT IN (SELECT play_session_channel_code FROM clean_channel_rows
                                                   WHERE play_session_channel_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'status', status_code, count(*) FROM clean_sessions
WHERE status_code IS NULL OR status_code NOT IN (SELECT play_session_status_code FROM clean_status_rows
                                                 WHERE play_session_status_code IS NOT NULL) GROUP BY 2""")

ORPHAN_PLAN_SUBSCRIPTIONS_SQL = """SELECT user_registration_id, payment_detail_id, plan_id FROM user_plan
WHERE plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM subscription_plan WHERE plan_id IS NOT NULL)"""

SUBSCRIPTIONS_WITHOUT_PAYMENT_DETAIL_SQL = """SELECT user_registration_id, payment_detail_id, plan_id FROM user_plan
WHERE payment_detail_id IS NULL OR payment_detail_id NOT IN (
  SELECT payment_detail_id FROM user_payment_detail WHERE payment_detail_id IS NOT NULL)"""

DUPLICATE_SESSION_IDS_SQL = """WITH g AS (
  SELECT play_session_id, user_id, start_datetime, end_datetime, channel_code, status_code, count(*) AS n
  FROM user_play_session GROUP BY ALL)
SELECT play_session_id, sum(n) AS copies, count(*) = 1 AS identical FROM g GROUP BY 1 HAVING sum(n) >= 2"""

INVALID_REGISTRATION_EMAILS_SQL = _sql("""
, r AS (SELECT user_registration_id, email, length(email) - length(replace(email, '@', '')) AS ats
        FROM clean_registrations)
SELECT user_registration_id, email, reason FROM (
  SELECT user_registration_id, email, CASE
    WHEN email IS NULL THEN 'missing'
    WHEN regexp_matches(email, '^\\s|\\s$') THEN 'padded'
    WHEN ats = 0 THEN 'no_at'
    WHEN ats > 1 THEN 'many_at'
    WHEN starts_with(email, '@') THEN 'empty_local'
    WHEN ends_with(email, '@') THEN 'empty_domain' END AS reason
  FROM r) WHERE reason IS NOT NULL""".lstrip("\n"))

MISSING_CALENDAR_DATES_SQL = _sql("""
, days AS (SELECT CAST(g AS DATE) AS full_date FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31',
                                                                    INTERVAL 1 DAY) t(g))
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INT) AS date_key, full_date
FROM days WHERE full_date NOT IN (SELECT full_date FROM dim_date)""".lstrip("\n"))

_DQ_BODY = """SELECT 1 AS position, 'dim_date not empty' AS "check", count(*) > 0 AS passed FROM dim_date
UNION ALL SELECT 2, 'dim_channel surrogate key present', true FROM dim_channel HAVING count(*) > 0
UNION ALL SELECT 3, 'dim_channel.channel_code unique',
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT channel_code FROM dim_channel)) FROM dim_channel HAVING count(*) > 0
UNION ALL SELECT 4, 'dim_status surrogate key present', true FROM dim_status HAVING count(*) > 0
UNION ALL SELECT 5, 'dim_status.status_code unique',
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT status_code FROM dim_status)) FROM dim_status HAVING count(*) > 0
UNION ALL SELECT 6, 'dim_plan surrogate key present', true FROM dim_plan HAVING count(*) > 0
UNION ALL SELECT 7, 'dim_plan.plan_id unique',
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT plan_id FROM dim_plan)) FROM dim_plan HAVING count(*) > 0
UNION ALL SELECT 8, 'dim_user surrogate key present', true FROM dim_user HAVING count(*) > 0
UNION ALL SELECT 9, 'fact_play_session.start_date_key >=95% coverage', count(start_datetime_date_key) / count(*) >= 0.95
  FROM fact_play_session HAVING count(*) > 0
UNION ALL SELECT 10, 'fact_play_session.channel_key valid >=95%',
  count(*) FILTER (WHERE channel_key IN (SELECT channel_key FROM dim_channel)) / count(*) >= 0.95
  FROM fact_play_session HAVING count(*) > 0
UNION ALL SELECT 11, 'fact_play_session has duration_minutes', true FROM fact_play_session HAVING count(*) > 0"""

DATA_QUALITY_REPORT_SQL = _sql(_DQ_BODY + "\nORDER BY 1")

DQ_SUMMARY_SQL = _sql(f""", report AS ({_DQ_BODY})
SELECT count(*) FILTER (WHERE passed) AS passed, count(*) AS total FROM report""")
