"""The star schema: five dimensions and three facts over the cleaned inputs.

``Warehouse`` builds every table lazily from a source folder; nothing runs
until a table is used, except ``dim_user``'s distributed keys, which
checkpoint once.  Dimension lookups into facts use the small code tables
(broadcast by the planner); date keys are computed from the dates themselves,
since the date dimension holds every date the facts can carry.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import columns as C
from starmart.operators.conform import conform_columns, pick_column, project_available
from starmart.operators.keys import dense_keys, first_appearance, small_table_keys
from starmart.operators.lookups import last_wins_lookup
from starmart.sources.raw import CLEANERS, ORDER_COL, ORDERED_TABLES, read_raw, source_column

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("dow", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
])

STAR_TABLES = (
    "dim_date", "dim_channel", "dim_status", "dim_plan", "dim_user",
    "fact_play_session", "fact_subscription", "fact_payments",
)


def calendar_attributes(dates: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Date-dimension columns for a column of dates."""
    d = F.col(date_col)
    return dates.select(
        C.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        C.day_of_week(d).alias("dow"),
        C.is_weekend(d).alias("is_weekend"),
    )


def observed_dates(sources: list[tuple[DataFrame, list[str]]]) -> DataFrame | None:
    """Distinct non-null dates found in the given columns of the given tables."""
    parts = []
    for df, cols in sources:
        present = [c for c in cols if c in df.columns]
        if not present:
            continue
        arr = F.array(*[F.to_date(F.col(c)).alias(c) for c in present])
        parts.append(df.select(F.explode(arr).alias("full_date")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # map-side partial distinct per source, then one shuffle on the date
    return out.where(F.col("full_date").isNotNull()).distinct()


def build_dim_date(spark: SparkSession, sessions: DataFrame | None, subscriptions: DataFrame | None,
                   registrations: DataFrame | None) -> DataFrame:
    """Sparse calendar of every observed date, ascending by key."""
    sources = []
    if sessions is not None:
        sources.append((sessions, ["start_datetime", "end_datetime"]))
    if subscriptions is not None:
        sources.append((subscriptions, ["start_date", "end_date"]))
    if registrations is not None:
        sources.append((registrations, ["registration_date"]))
    dates = observed_dates(sources)
    if dates is None:
        return spark.createDataFrame([], DIM_DATE_SCHEMA)
    return calendar_attributes(dates)


def _code_dimension(codes: DataFrame, key: str, code_col: str, name_col: str | None,
                    out_code: str, out_name: str) -> DataFrame:
    name = F.col(name_col) if name_col else F.col(code_col).cast("string")
    pairs = codes.select(F.col(code_col).alias(out_code), name.alias(out_name), F.col(ORDER_COL))
    firsts = first_appearance(pairs, [out_code, out_name], ORDER_COL)
    return small_table_keys(firsts, key, [ORDER_COL]).drop(ORDER_COL)


def build_dim_channel(channels: DataFrame) -> DataFrame:
    """Distinct (code, English name), keyed 1..n by first appearance."""
    code = pick_column(channels, ["play_session_channel_code"], 0)
    name = pick_column(channels, ["english_description"])
    return _code_dimension(channels, "channel_key", code, name, "channel_code", "channel_name")


def build_dim_status(statuses: DataFrame) -> DataFrame:
    """Distinct (code, English name), keyed 1..n by first appearance."""
    code = pick_column(statuses, ["play_session_status_code", "status_code"], 0)
    name = pick_column(statuses, ["english_description"])
    return _code_dimension(statuses, "status_key", code, name, "status_code", "status_name")


def build_dim_plan(plans: DataFrame, frequencies: DataFrame | None) -> DataFrame:
    """Every catalogue row with its frequency labels, keyed in catalogue order.

    Not deduplicated: a frequency code listed twice gives its plans one row
    per listing, ordered by frequency-table row within a catalogue row.
    """
    p = plans.select(
        "plan_id", "payment_frequency_code", "cost_amount", F.col(ORDER_COL).alias("_plan_order")
    )
    if frequencies is not None:
        f = conform_columns(frequencies, {
            "payment_frequency_code": (["frequency_code"], 0),
            "english_description": ((), None),
            "french_description": ((), None),
        }).select(
            F.col("payment_frequency_code").alias("_fkey"),
            F.col("english_description").alias("payment_frequency_desc_en"),
            F.col("french_description").alias("payment_frequency_desc_fr"),
            F.col(ORDER_COL).alias("_freq_order"),
        )
        # equality join: a null code matches nothing
        joined = p.join(f, p["payment_frequency_code"] == f["_fkey"], "left").drop("_fkey")
    else:
        joined = p.select(
            "*",
            F.lit(None).cast("string").alias("payment_frequency_desc_en"),
            F.lit(None).cast("string").alias("payment_frequency_desc_fr"),
            F.lit(None).alias("_freq_order"),
        )
    keyed = small_table_keys(joined, "plan_key", [F.col("_plan_order"), F.col("_freq_order")])
    return keyed.select(
        "plan_key", "plan_id", "payment_frequency_code", "cost_amount",
        "payment_frequency_desc_en", "payment_frequency_desc_fr",
    )


def build_dim_user(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every account with each registration profile, deduplicated and keyed.

    Keys follow ``user_id`` and then the lowest registration id behind each
    row; they are assigned by ``dense_keys``, which never gathers the table
    in one task.
    """
    u = users.select("user_id")
    # the allow-list drops addresses, handles and raw emails
    r = project_available(registrations, ["user_id", "user_registration_id", "username", "email_masked",
                                          "first_name", "last_name"]).withColumnRenamed("user_id", "_ruid")
    joined = u.join(r, u["user_id"] == r["_ruid"], "left")
    rows = joined.groupBy("user_id", "username", "email_masked", "first_name", "last_name").agg(
        F.min("user_registration_id").alias("_first_reg")
    )
    keyed = dense_keys(rows, "user_key", ["user_id", "_first_reg"])
    return keyed.select("user_key", "user_id", "username", "email_masked", "first_name", "last_name")


def build_fact_play_session(sessions: DataFrame, dim_channel: DataFrame | None,
                            dim_status: DataFrame | None) -> DataFrame:
    """Every session row with date, channel and status keys and duration."""
    df = sessions.withColumnRenamed("play_session_id", "play_session_key")
    df = df.withColumns({
        "start_datetime_date_key": C.date_key(F.to_date("start_datetime")),
        "end_datetime_date_key": C.date_key(F.to_date("end_datetime")),
    })
    if dim_channel is not None and "channel_code" in df.columns:
        df = last_wins_lookup(df, "channel_code", dim_channel, "channel_code", ["channel_key"], "channel_key")
    else:
        df = df.withColumn("channel_key", F.lit(None).cast("long"))
    if dim_status is not None and "status_code" in df.columns:
        df = last_wins_lookup(df, "status_code", dim_status, "status_code", ["status_key"], "status_key")
    else:
        df = df.withColumn("status_key", F.lit(None).cast("long"))
    return df.withColumn("duration_minutes", C.minutes_between("start_datetime", "end_datetime"))


def build_fact_subscription(subscriptions: DataFrame, dim_plan: DataFrame | None) -> DataFrame:
    """Every subscription row with its plan key (last listing) and date keys."""
    df = subscriptions.select(
        F.col("user_registration_id").alias("user_registration_key"),
        "payment_detail_id", "plan_id", "start_date", "end_date",
    )
    if dim_plan is not None:
        df = last_wins_lookup(df, "plan_id", dim_plan, "plan_id", ["plan_key"], "plan_key")
    else:
        df = df.withColumn("plan_key", F.lit(None).cast("long"))
    return df.withColumns({
        "start_date_key": C.date_key("start_date"),
        "end_date_key": C.date_key("end_date"),
    })


def build_fact_payments(fact_subscription: DataFrame, dim_plan: DataFrame,
                        frequencies: DataFrame | None) -> DataFrame:
    """Each subscription with its plan's cost, frequency code and label."""
    plan_terms = dim_plan.select(F.col("plan_key").alias("_pk"), "payment_frequency_code", "cost_amount")
    # one dim_plan row per plan_key, so this join never multiplies rows
    df = fact_subscription.join(plan_terms, fact_subscription["plan_key"] == plan_terms["_pk"], "left").drop("_pk")
    if frequencies is not None:
        fkey = pick_column(frequencies, ["payment_frequency_code", "frequency_code"], 0)
        label = pick_column(frequencies, ["english_description"], 1)
        df = last_wins_lookup(df, "payment_frequency_code", frequencies, fkey, [label], ORDER_COL,
                              rename={label: "payment_frequency_desc"})
    else:
        df = df.withColumn("payment_frequency_desc", F.lit(None).cast("string"))
    return df


class Warehouse:
    """Lazily built cleaned inputs, dimensions and facts of one source folder.

    A raw table that ``newer_dir`` holds is read from there instead.
    """

    def __init__(self, spark: SparkSession, source_dir: str, newer_dir: str | None = None):
        self.spark = spark
        self.source_dir, self.newer_dir = source_dir, newer_dir
        self._tables: dict[str, DataFrame | None] = {}

    def raw(self, name: str) -> DataFrame | None:
        for folder in filter(None, (self.newer_dir, self.source_dir)):
            raw = read_raw(self.spark, folder, name, with_order=name in ORDERED_TABLES)
            if raw is not None:
                return raw
        return None

    def clean(self, name: str) -> DataFrame | None:
        """The cleaned raw table ``name``, or ``None`` when it is missing."""
        if name not in self._tables:
            raw = self.raw(name)
            self._tables[name] = None if raw is None else CLEANERS[name](raw)
        return self._tables[name]

    @property
    def sessions(self) -> DataFrame | None:
        return self.clean("user_play_session")

    @property
    def subscriptions(self) -> DataFrame | None:
        return self.clean("user_plan")

    @property
    def registrations(self) -> DataFrame | None:
        return self.clean("user_registration")

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.spark, self.sessions, self.subscriptions, self.registrations)

    @cached_property
    def dim_channel(self) -> DataFrame | None:
        c = self.clean("channel_code")
        return None if c is None else build_dim_channel(c)

    @cached_property
    def dim_status(self) -> DataFrame | None:
        s = self.clean("status_code")
        return None if s is None else build_dim_status(s)

    @cached_property
    def dim_plan(self) -> DataFrame | None:
        p = self.clean("subscription_plan")
        return None if p is None else build_dim_plan(p, self.clean("plan_payment_frequency"))

    @cached_property
    def dim_user(self) -> DataFrame | None:
        u, r = self.clean("app_user"), self.registrations
        if u is None or r is None:
            return None
        return build_dim_user(u, r)

    def fact_play_session_from(self, sessions: DataFrame) -> DataFrame:
        """The session fact of any subset of cleaned session rows."""
        return build_fact_play_session(sessions, self.dim_channel, self.dim_status)

    @cached_property
    def fact_play_session(self) -> DataFrame | None:
        s = self.sessions
        return None if s is None else self.fact_play_session_from(s)

    @cached_property
    def fact_subscription(self) -> DataFrame | None:
        s = self.subscriptions
        return None if s is None else build_fact_subscription(s, self.dim_plan)

    @cached_property
    def fact_payments(self) -> DataFrame | None:
        fs = self.fact_subscription
        if fs is None or self.dim_plan is None:
            return None
        return build_fact_payments(fs, self.dim_plan, self.clean("plan_payment_frequency"))

    def payments_of(self, year: int | None = None, once: bool = False) -> DataFrame | None:
        """Payment fact rows of subscriptions that start in ``year`` (or ever).

        The year is tested on the raw text first, like that of sessions.  With ``once``,
        exact repeated subscriptions are merged before any join, while rows are narrow.
        """
        raw = self.raw("user_plan")
        if raw is None or self.dim_plan is None:
            return None
        if year is not None and (start := source_column(raw, "start_date")):
            raw = raw.where(C.text_year_prefix(F.col(f"`{start}`"), year))
        subscriptions = CLEANERS["user_plan"](raw)
        if year is not None:
            subscriptions = subscriptions.where(C.year_range("start_date", year, timestamp=False))
        if once:
            subscriptions = subscriptions.distinct()
        fact = build_fact_subscription(subscriptions, self.dim_plan)
        return build_fact_payments(fact, self.dim_plan, self.clean("plan_payment_frequency"))

    def table(self, name: str) -> DataFrame | None:
        """A star table by name (``None`` when its inputs are missing)."""
        return getattr(self, name)

    def clean_sessions_in_year(self, year: int) -> DataFrame | None:
        """Cleaned session rows whose local start falls in ``year``.

        The raw-text prefix test runs before parsing, so Parquet skips row
        groups of other years; the typed range test keeps the result exact.
        """
        raw = self.raw("user_play_session")
        if raw is None:
            return None
        if start := source_column(raw, "start_datetime"):
            raw = raw.where(C.text_year_prefix(F.col(f"`{start}`"), year))
        return CLEANERS["user_play_session"](raw).where(C.year_range("start_datetime", year))

    def sessions_in_year(self, year: int) -> DataFrame | None:
        """Session fact rows whose local start falls in ``year``."""
        s = self.clean_sessions_in_year(year)
        return None if s is None else self.fact_play_session_from(s)


# --- expected-result SQL ------------------------------------------------------------
# DuckDB common table expressions over the raw tables (views named like the
# tables) that restate the cleaning and the star tables; tests compare query
# results with SQL built on them.  Code tables are tiny single-row-group
# files, so ``row_number() OVER ()`` is their stored order.

NULL_TOKENS_SQL = "('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN {NULL_TOKENS_SQL} THEN NULL ELSE {c} END"


def _ts(c: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}"
            f"(?:\\.\\d{{1,9}})?)(?:[+-]\\d{{2}}:\\d{{2}})?$', 1), '') AS TIMESTAMP)")


def _date(c: str) -> str:
    text = (f"regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})(?:T\\d{{2}}:\\d{{2}}:\\d{{2}}(?:\\.\\d{{1,9}})?"
            f"(?:[+-]\\d{{2}}:\\d{{2}})?)?$', 1)")
    return f"CASE WHEN {text} BETWEEN '1677-09-22' AND '2262-04-11' THEN TRY_CAST({text} AS DATE) END"


CLEAN_SESSIONS_SQL = f"""clean_sessions AS (
  SELECT play_session_id, user_id, {_ts('start_datetime')} AS start_datetime, {_ts('end_datetime')} AS end_datetime,
         {_nt('channel_code')} AS channel_code, {_nt('status_code')} AS status_code
  FROM user_play_session)"""

DIM_CHANNEL_SQL = f"""dim_channel AS (
  SELECT row_number() OVER (ORDER BY pos) AS channel_key, channel_code, channel_name FROM (
    SELECT code AS channel_code, name AS channel_name, min(pos) AS pos FROM (
      SELECT {_nt('play_session_channel_code')} AS code, {_nt('english_description')} AS name,
             row_number() OVER () AS pos FROM channel_code) GROUP BY 1, 2)),
channel_lookup AS (SELECT channel_code, max(channel_key) AS channel_key FROM dim_channel GROUP BY 1)"""

DIM_STATUS_SQL = f"""dim_status AS (
  SELECT row_number() OVER (ORDER BY pos) AS status_key, status_code, status_name FROM (
    SELECT code AS status_code, name AS status_name, min(pos) AS pos FROM (
      SELECT {_nt('play_session_status_code')} AS code, {_nt('english_description')} AS name,
             row_number() OVER () AS pos FROM status_code) GROUP BY 1, 2)),
status_lookup AS (SELECT status_code, max(status_key) AS status_key FROM dim_status GROUP BY 1)"""

FACT_SESSIONS_SQL = f"""{CLEAN_SESSIONS_SQL},
{DIM_CHANNEL_SQL},
{DIM_STATUS_SQL},
fact_sessions AS (
  SELECT s.play_session_id AS play_session_key, s.user_id, s.start_datetime, s.end_datetime,
         s.channel_code, s.status_code, cl.channel_key, sl.status_key,
         date_diff('microsecond', s.start_datetime, s.end_datetime) / 60000000.0 AS duration_minutes
  FROM clean_sessions s
  LEFT JOIN channel_lookup cl ON s.channel_code = cl.channel_code
  LEFT JOIN status_lookup sl ON s.status_code = sl.status_code),
named_sessions AS (
  SELECT f.*, dc.channel_name FROM fact_sessions f LEFT JOIN dim_channel dc ON f.channel_key = dc.channel_key),
sessions_2024 AS (
  SELECT * FROM named_sessions
  WHERE start_datetime >= TIMESTAMP '2024-01-01' AND start_datetime < TIMESTAMP '2025-01-01')"""

FACT_PAYMENTS_SQL = f"""plans AS (
  SELECT plan_id, {_nt('payment_frequency_code')} AS code,
         CASE WHEN regexp_full_match(cost_amount, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$')
              THEN TRY_CAST(trim(cost_amount) AS DECIMAL(18,2)) END AS cost,
         row_number() OVER () AS pos
  FROM subscription_plan),
freq AS (
  SELECT {_nt('payment_frequency_code')} AS code, {_nt('english_description')} AS en,
         {_nt('french_description')} AS fr, row_number() OVER () AS pos
  FROM plan_payment_frequency),
last_plan AS (
  SELECT plan_id, arg_max({{'code': code, 'cost': cost}}, pos) AS p FROM plans WHERE plan_id IS NOT NULL GROUP BY 1),
last_freq AS (SELECT code, arg_max({{'en': en}}, pos).en AS en FROM freq WHERE code IS NOT NULL GROUP BY 1),
subs AS (
  SELECT user_registration_id AS user_registration_key, payment_detail_id, plan_id,
         {_date('start_date')} AS start_date, {_date('end_date')} AS end_date
  FROM user_plan),
payments AS (
  SELECT s.*, lp.p.code AS payment_frequency_code, lp.p.cost AS cost_amount, lf.en AS payment_frequency_desc
  FROM subs s LEFT JOIN last_plan lp ON s.plan_id = lp.plan_id LEFT JOIN last_freq lf ON lp.p.code = lf.code),
typed_payments AS (
  SELECT *, CASE
    WHEN t LIKE '%one-time%' OR t LIKE '%onetime%' OR t LIKE '%once%' OR t LIKE '%single%' THEN 'One-time'
    WHEN t LIKE '%month%' OR t LIKE '%subscription%' OR t LIKE '%subs%' THEN 'Subscription (Monthly)'
    WHEN t LIKE '%year%' OR t LIKE '%annual%' THEN 'Subscription (Annual)'
    ELSE 'Other/Unknown' END AS plan_type
  FROM (SELECT *, lower(coalesce(payment_frequency_desc, payment_frequency_code)) AS t FROM payments)),
payments_2024 AS (
  SELECT * FROM typed_payments WHERE start_date >= DATE '2024-01-01' AND start_date < DATE '2025-01-01')"""


def _mask(e: str) -> str:
    at = f"strpos({e}, '@')"
    local = (f"CASE WHEN {at} - 1 <= 2 THEN repeat('*', {at} - 1) "
             f"ELSE substr({e}, 1, 1) || repeat('*', {at} - 3) || substr({e}, {at} - 1, 1) END")
    return f"CASE WHEN {at} > 0 THEN ({local}) || substr({e}, {at}) ELSE {e} END"


def _date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INT)"


_EXPIRY = ("CASE WHEN regexp_full_match(payment_method_expiry, '(0[1-9]|1[0-2])/\\d{2}') THEN "
           "last_day(make_date(2000 + CAST(substr(payment_method_expiry, 4, 2) AS INT), "
           "CAST(substr(payment_method_expiry, 1, 2) AS INT), 1)) END")

# Every cleaned table, dimension and fact, on top of the session and payment
# expressions above.
STAR_SQL = f"""{FACT_SESSIONS_SQL},
{FACT_PAYMENTS_SQL},
clean_users AS (
  SELECT user_id, {_nt('ip_address')} AS ip_address, {_nt('social_media_handle')} AS social_media_handle,
         {_nt('email')} AS email FROM app_user),
clean_registrations AS (
  SELECT user_registration_id, user_id, {_nt('username')} AS username, {_nt('email')} AS email,
         {_nt('first_name')} AS first_name, {_nt('last_name')} AS last_name,
         TRY_CAST(NULLIF(regexp_extract(registration_date, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})$', 1), '') AS DATE)
           AS registration_date,
         {_mask(_nt('email'))} AS email_masked
  FROM user_registration),
clean_details AS (
  SELECT payment_detail_id, {_nt('payment_method_code')} AS payment_method_code,
         {_nt('payment_method_value')} AS payment_method_value, {_EXPIRY} AS payment_method_expiry
  FROM user_payment_detail),
clean_subscriptions AS (
  SELECT user_registration_key AS user_registration_id, payment_detail_id, plan_id, start_date, end_date FROM subs),
dim_plan AS (
  SELECT row_number() OVER (ORDER BY p.pos, f.pos) AS plan_key, p.plan_id, p.code AS payment_frequency_code,
         p.cost AS cost_amount, f.en AS payment_frequency_desc_en, f.fr AS payment_frequency_desc_fr
  FROM plans p LEFT JOIN freq f ON p.code = f.code),
user_rows AS (
  SELECT u.user_id, r.username, r.email_masked, r.first_name, r.last_name, min(r.user_registration_id) AS first_reg
  FROM (SELECT user_id FROM app_user) u LEFT JOIN clean_registrations r ON u.user_id = r.user_id
  GROUP BY 1, 2, 3, 4, 5),
dim_user AS (
  SELECT row_number() OVER (ORDER BY user_id, first_reg NULLS FIRST) AS user_key, user_id, username, email_masked,
         first_name, last_name FROM user_rows),
observed_dates AS (
  SELECT CAST(start_datetime AS DATE) AS d FROM clean_sessions
  UNION SELECT CAST(end_datetime AS DATE) FROM clean_sessions
  UNION SELECT start_date FROM subs UNION SELECT end_date FROM subs
  UNION SELECT registration_date FROM clean_registrations),
dim_date AS (
  SELECT {_date_key('d')} AS date_key, d AS full_date, CAST(year(d) AS INT) AS year,
         CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
         CAST(isodow(d) - 1 AS INT) AS dow, CAST(CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend
  FROM observed_dates WHERE d IS NOT NULL),
fact_play_session AS (
  SELECT play_session_key, user_id, start_datetime, end_datetime, channel_code, status_code,
         {_date_key('start_datetime')} AS start_datetime_date_key, {_date_key('end_datetime')} AS end_datetime_date_key,
         channel_key, status_key, duration_minutes
  FROM fact_sessions),
plan_lookup AS (SELECT plan_id, max(plan_key) AS plan_key FROM dim_plan WHERE plan_id IS NOT NULL GROUP BY 1),
fact_subscription AS (
  SELECT s.user_registration_key, s.payment_detail_id, s.plan_id, s.start_date, s.end_date, pl.plan_key,
         {_date_key('s.start_date')} AS start_date_key, {_date_key('s.end_date')} AS end_date_key
  FROM subs s LEFT JOIN plan_lookup pl ON s.plan_id = pl.plan_id),
fact_payments AS (
  SELECT fs.*, dp.payment_frequency_code, dp.cost_amount, lf.en AS payment_frequency_desc
  FROM fact_subscription fs LEFT JOIN dim_plan dp ON fs.plan_key = dp.plan_key
  LEFT JOIN last_freq lf ON dp.payment_frequency_code = lf.code)"""


def star_sql(body: str) -> str:
    """A query over the star CTEs."""
    return f"WITH {STAR_SQL}\n{body}"
