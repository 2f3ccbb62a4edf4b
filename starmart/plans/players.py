"""Player-level reports joining accounts, registrations, subscriptions and sessions.

Sessions are aggregated per player before any join, so a player with a
large share of all sessions (such as a load-test account) contributes a
single row to the join rather than a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.plans.sessions import distinct_sessions
from starmart.plans.warehouse import Warehouse


def email_domain_report(registrations: DataFrame) -> DataFrame:
    e = C.comparable_email("email")
    at = F.instr(e, "@")
    domain = C.comparable_email(F.substring(e, at + 1, F.length(e)))
    domain = F.when((at > 0) & (F.length(domain) > 0), domain)
    return registrations.distinct().groupBy(domain.alias("domain")).agg(
        F.count_distinct("user_registration_id").alias("registrations"),
        F.count_distinct("user_id").alias("users"),
    )


def registration_cohort_report(registrations: DataFrame, sessions: DataFrame) -> DataFrame:
    def month_index(c):
        return F.year(c) * 12 + F.month(c)

    cohorts = registrations.where(F.col("registration_date").isNotNull()).groupBy("user_id").agg(
        F.min("registration_date").alias("_reg")
    )
    active = sessions.where(F.col("user_id").isNotNull() & F.col("start_datetime").isNotNull()).select(
        "user_id", F.trunc(F.to_date("start_datetime"), "month").alias("_act")
    ).distinct()
    sizes = cohorts.groupBy(F.trunc("_reg", "month").alias("_cm")).agg(F.count("*").alias("cohort_users"))
    j = active.join(cohorts, "user_id").withColumn("_cm", F.trunc("_reg", "month")).where(F.col("_act") >= F.col("_cm"))
    per = j.groupBy("_cm", "_act").agg(F.count("*").alias("active_users"))
    return per.join(sizes, "_cm").select(
        C.month_label("_cm").alias("cohort"),
        C.month_label("_act").alias("activity_month"),
        (month_index(F.col("_act")) - month_index(F.col("_cm"))).cast("int").alias("months_since"),
        F.col("cohort_users").cast("long").alias("cohort_users"),
        F.col("active_users").cast("long").alias("active_users"),
    )


def user_activity_report(users: DataFrame, registrations: DataFrame | None, subscriptions: DataFrame | None,
                         fact_sessions: DataFrame | None) -> DataFrame:
    out = users.select("user_id").distinct()
    zero = {}
    if registrations is not None:
        regs = registrations.select("user_registration_id", "user_id").distinct()
        out = out.join(regs.groupBy("user_id").agg(F.count_distinct("user_registration_id").alias("registrations")),
                       "user_id", "left")
        zero["registrations"] = 0
        if subscriptions is not None:
            subs = subscriptions.select("user_registration_id", "payment_detail_id").distinct()
            per_user = subs.join(regs, "user_registration_id").groupBy("user_id").agg(
                F.count_distinct("payment_detail_id").alias("subscriptions"))
            out = out.join(per_user, "user_id", "left")
            zero["subscriptions"] = 0
    if fact_sessions is not None:
        s = distinct_sessions(fact_sessions.where(F.col("user_id").isNotNull()))
        d = F.col("duration_minutes")
        per_user = s.groupBy("user_id").agg(
            F.count("*").alias("sessions"),
            F.sum(F.when(d >= 0, d)).alias("total_minutes"),
            F.max("start_datetime").alias("last_session_start"),
        )
        out = out.join(per_user, "user_id", "left")
        zero.update({"sessions": 0, "total_minutes": 0.0})
    for c in ("registrations", "subscriptions", "sessions"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(0).cast("long"))
    if "total_minutes" not in out.columns:
        out = out.withColumn("total_minutes", F.lit(0.0))
    if "last_session_start" not in out.columns:
        out = out.withColumn("last_session_start", F.lit(None).cast("timestamp_ntz"))
    out = out.fillna(zero)
    return out.select(
        "user_id", F.col("registrations").cast("long"), F.col("subscriptions").cast("long"),
        F.col("sessions").cast("long"), F.col("total_minutes").cast("double"), "last_session_start",
    )


def email_domain_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations and distinct users per case-insensitive email domain."""
    return email_domain_report(Warehouse(spark, source_dir).registrations)


def registration_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly activity of players grouped by their registration month."""
    wh = Warehouse(spark, source_dir)
    return registration_cohort_report(wh.registrations, wh.sessions)


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per account with its registrations, subscriptions and play."""
    wh = Warehouse(spark, source_dir)
    return user_activity_report(wh.clean("app_user"), wh.registrations, wh.subscriptions, wh.fact_play_session)


# --- expected-result SQL (DuckDB over the raw tables) --------------------------------

def _sql(body: str) -> str:
    from starmart.plans.warehouse import star_sql

    return star_sql(body)


EMAIL_DOMAIN_REGISTRATIONS_SQL = _sql("""
, r AS (SELECT DISTINCT user_registration_id, user_id, email FROM clean_registrations),
d AS (SELECT *, lower(regexp_replace(substr(email, strpos(email, '@') + 1), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS dom FROM r)
SELECT CASE WHEN strpos(email, '@') > 0 AND length(dom) > 0 THEN dom END AS domain,
  count(DISTINCT user_registration_id) AS registrations, count(DISTINCT user_id) AS users FROM d GROUP BY 1""".lstrip("\n"))

REGISTRATION_COHORT_ACTIVITY_SQL = _sql("""
, c AS (SELECT user_id, date_trunc('month', min(registration_date)) AS cm FROM clean_registrations
        WHERE registration_date IS NOT NULL GROUP BY 1),
sizes AS (SELECT cm, count(*) AS cohort_users FROM c GROUP BY 1),
a AS (SELECT DISTINCT user_id, date_trunc('month', start_datetime) AS am FROM clean_sessions
      WHERE user_id IS NOT NULL AND start_datetime IS NOT NULL)
SELECT strftime(c.cm, '%Y-%m') AS cohort, strftime(a.am, '%Y-%m') AS activity_month,
  CAST((year(a.am) * 12 + month(a.am)) - (year(c.cm) * 12 + month(c.cm)) AS INT) AS months_since,
  any_value(s.cohort_users) AS cohort_users, count(*) AS active_users
FROM a JOIN c USING (user_id) JOIN sizes s ON s.cm = c.cm
WHERE a.am >= c.cm GROUP BY 1, 2, 3""".lstrip("\n"))

USER_ACTIVITY_SUMMARY_SQL = _sql("""
, u AS (SELECT DISTINCT user_id FROM app_user),
r AS (SELECT DISTINCT user_registration_id, user_id FROM user_registration),
rc AS (SELECT user_id, count(DISTINCT user_registration_id) AS registrations FROM r GROUP BY 1),
sc AS (SELECT r.user_id, count(DISTINCT p.payment_detail_id) AS subscriptions
       FROM (SELECT DISTINCT user_registration_id, payment_detail_id FROM user_plan) p JOIN r USING (user_registration_id)
       GROUP BY 1),
ss AS (SELECT user_id, count(*) AS sessions, sum(duration_minutes) FILTER (WHERE duration_minutes >= 0) AS total_minutes,
         max(start_datetime) AS last_session_start
       FROM (SELECT DISTINCT * FROM fact_sessions WHERE user_id IS NOT NULL) GROUP BY 1)
SELECT u.user_id, coalesce(rc.registrations, 0) AS registrations, coalesce(sc.subscriptions, 0) AS subscriptions,
  coalesce(ss.sessions, 0) AS sessions, coalesce(ss.total_minutes, 0) AS total_minutes, ss.last_session_start
FROM u LEFT JOIN rc USING (user_id) LEFT JOIN sc USING (user_id) LEFT JOIN ss USING (user_id)""".lstrip("\n"))
