"""User dimension with history: every profile of a player and when it applied.

Profiles and days of play are laid out in one order by player and date, and each day
takes the latest profile before it.  The layout is cut into ranges, so a player with a
large share of all profiles or sessions is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import global_positions
from starmart.operators.windows import latest_by_key, next_by_key
from starmart.plans.sessions import distinct_sessions
from starmart.plans.warehouse import Warehouse, star_sql
from starmart.sources.raw import parquet_sink, work_dir

#: Days before and after all others, for a first profile and an unknown start.
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def profile_versions(registrations: DataFrame) -> DataFrame:
    """Each profile with its ``version`` of the player, ``valid_from``, ``valid_to`` and ``is_current``.

    Profiles follow each other by registration date, unknown dates first, then by id.
    """
    order = ["registration_date", "user_registration_id"]
    once = registrations.dropDuplicates(["user_registration_id"])
    followed = next_by_key(once, "user_id", order, order)
    placed = global_positions(followed, ["user_id", *order])
    starts = placed.groupBy(F.col("user_id").alias("_user")).agg(F.min("_before").alias("_start"))
    return placed.join(starts, placed["user_id"] == starts["_user"]).select(
        "user_registration_id", "user_id", (F.col("_before") - F.col("_start") + 1).cast("int").alias("version"),
        "username", "email_masked", "first_name", "last_name", F.col("registration_date").alias("valid_from"),
        F.col("next_registration_date").alias("valid_to"), F.col("next_user_registration_id").isNull().alias("is_current"))


def profile_on_day(versions: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (``user_id``, ``day``, ...) with the ``user_registration_id`` that applied.

    Days before the first profile belong to it, and ``LAST_DAY`` to the last one.
    """
    first, last = F.lit(FIRST_DAY).cast("date"), F.lit(None).cast("int")
    since = F.when(F.col("version") > 1, F.coalesce("valid_from", first)).otherwise(first)
    starts = versions.select("user_id", since.alias("day"), F.col("version").alias("_version"), "user_registration_id")
    both = starts.unionByName(days.withColumn("_version", last), allowMissingColumns=True)
    # on one day, profiles come before play
    both = both.withColumn("_is_play", F.col("_version").isNull())
    found = latest_by_key(both, "user_id", ["day", "_is_play", "_version"], "user_registration_id")
    return found.where("_is_play").select(*days.columns, "user_registration_id")


def build_user_history(registrations: DataFrame, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dimension with its number of sessions, and the session fact with the profile of each session."""
    versions = profile_versions(registrations)
    played = distinct_sessions(fact).withColumn("_day", F.coalesce(F.to_date("start_datetime"), F.lit(LAST_DAY).cast("date")))
    days = played.where(F.col("user_id").isNotNull()).groupBy("user_id", F.col("_day").alias("day")).agg(F.count("*").alias("n"))
    named = profile_on_day(versions, days).where(F.col("user_registration_id").isNotNull()).checkpoint(eager=True)
    counts = named.groupBy(F.col("user_registration_id").alias("_reg")).agg(F.sum("n").alias("sessions"))
    dimension = versions.join(counts, F.col("user_registration_id") == F.col("_reg"), "left").drop("_reg")
    of_day = named.select(F.col("user_id").alias("_user"), F.col("day").alias("_of"), "user_registration_id")
    linked = played.join(of_day, (F.col("user_id") == F.col("_user")) & (F.col("_day") == F.col("_of")), "left")
    return dimension.withColumn("sessions", F.coalesce("sessions", F.lit(0)).cast("long")), linked.drop("_user", "_of", "_day")


def dim_user_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the user dimension with history and the session fact that refers to it; returns the dimension."""
    out = output_dir or work_dir(spark, "history")
    wh = Warehouse(spark, source_dir)
    dimension, fact = build_user_history(wh.registrations, wh.fact_play_session)
    parquet_sink(dimension, f"{out}/dim_user_history")
    parquet_sink(fact, f"{out}/fact_play_session")
    return spark.read.parquet(f"{out}/dim_user_history")


DIM_USER_HISTORY_SQL = star_sql("""
, p AS (SELECT *, row_number() OVER w AS version, lead(registration_date) OVER w AS valid_to,
          lead(user_registration_id) OVER w IS NULL AS is_current
        FROM (SELECT DISTINCT * FROM clean_registrations)
        WINDOW w AS (PARTITION BY user_id ORDER BY registration_date NULLS FIRST, user_registration_id)),
s AS (SELECT DISTINCT ON (play_session_id) play_session_id, user_id, CAST(start_datetime AS DATE) AS d FROM clean_sessions),
owned AS (SELECT s.play_session_id, arg_max(p.user_registration_id, p.version) AS reg
          FROM s JOIN p ON s.user_id = p.user_id
            AND (p.version = 1 OR s.d IS NULL OR p.registration_date IS NULL OR p.registration_date <= s.d) GROUP BY 1),
n AS (SELECT reg, count(*) AS sessions FROM owned GROUP BY 1)
SELECT user_registration_id, user_id, CAST(version AS INT) AS version, username, email_masked, first_name, last_name,
  registration_date AS valid_from, valid_to, is_current, coalesce(sessions, 0) AS sessions
FROM p LEFT JOIN n ON p.user_registration_id = n.reg""".lstrip("\n"))
