"""Models of player behaviour: who comes back, and who plays alike.

Sessions are first added up per player, so a player with a large share of all
sessions is one row to the models.  Both models are fitted by Spark over all players.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.plans.sessions import distinct_sessions
from starmart.plans.warehouse import Warehouse

DEFAULT_YEAR = 2024

#: Months before the one to predict whose outcome is known and learned from.
TRAINING_MONTHS = 3

#: What is known about a player on the first day of a month.
RETURN_FEATURES = ("all_sessions", "last_month", "last_quarter", "months_played", "months_away")

SEGMENTS = 5

#: Random starts of the segmentation; the tightest result counts.
STARTS = 8
HABITS = ("sessions", "minutes", "days_away")


def history_at(monthly: DataFrame, months: list[date]) -> DataFrame:
    """Per player and first day of a month: what was known then, and ``came_back`` for that month.

    ``monthly`` has one row per player and month played.  Players without an earlier
    session have no row.  Nothing from ``at`` on enters the features.
    """
    m, n = F.months_between("at", "month"), F.col("n")
    rows = monthly.withColumn("at", F.explode(F.array(*[F.lit(d) for d in months]))).where(F.col("month") <= F.col("at"))
    within = lambda k: F.coalesce(F.sum(F.when(m.between(1, k), n)), F.lit(0))
    found = rows.groupBy("user_id", "at").agg(
        F.coalesce(F.sum(F.when(m >= 1, n)), F.lit(0)).alias("all_sessions"), within(1).alias("last_month"), within(3).alias("last_quarter"),
        F.count_if(m >= 1).alias("months_played"), F.min(F.when(m >= 1, m)).alias("months_away"),
        F.max((m == 0).cast("double")).alias("came_back"))
    return found.where("months_played > 0").select(
        "user_id", "at", "came_back", *[F.log1p(F.col(c).cast("double")).alias(c) for c in RETURN_FEATURES])


def player_return_report(sessions: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each player's chance of starting a session in January after ``year``.

    A logistic regression learns from the last months of the year who came back.  Only
    sessions started by the end of the year are read.  Without both outcomes in those
    months there is nothing to learn, and the number of sessions orders the players.
    """
    start, after = F.col("start_datetime"), date(year + 1, 1, 1)
    seen = distinct_sessions(
        sessions.where(F.col("user_id").isNotNull() & (start < F.lit(str(after)).cast("timestamp_ntz"))), "play_session_id")
    monthly = seen.groupBy("user_id", F.trunc(F.to_date(start), "month").alias("month")).agg(F.count("*").alias("n"))
    monthly = monthly.checkpoint(eager=True)
    known = history_at(monthly, [date(year, 12 - i, 1) for i in range(TRAINING_MONTHS)])
    players = history_at(monthly, [after])
    if known.select("came_back").distinct().count() < 2:
        return players.select("user_id", (1 - F.exp(-F.col("all_sessions"))).alias("return_probability"))
    steps = [
        VectorAssembler(inputCols=list(RETURN_FEATURES), outputCol="features"),
        LogisticRegression(labelCol="came_back", regParam=1e-4, maxIter=50, probabilityCol="chance"),
    ]
    scored = Pipeline(stages=steps).fit(known).transform(players)
    return scored.select("user_id", vector_to_array("chance")[1].alias("return_probability"))


def player_segments_report(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's players in ``SEGMENTS`` groups by how often, how long and how recently they played.

    Players with equal measures are one weighted point, so they share a segment.
    """
    d = F.col("duration_minutes")
    played = distinct_sessions(fact.where(C.year_range("start_datetime", year) & F.col("user_id").isNotNull()))
    last_day = F.lit(f"{year}-12-31").cast("date")
    players = played.groupBy("user_id").agg(
        F.count("*").alias("sessions"), F.round(F.coalesce(F.sum(F.when(d >= 0, d)), F.lit(0.0)), 9).alias("minutes"),
        F.datediff(last_day, F.to_date(F.max("start_datetime"))).cast("int").alias("days_away"),
    ).checkpoint(eager=True)
    kinds = players.groupBy(*HABITS).count().limit(SEGMENTS + 1)
    if kinds.count() <= SEGMENTS:
        # so few different players are a segment each
        place = F.row_number().over(Window.orderBy(F.col("sessions").desc(), "minutes", "days_away"))
        return players.join(kinds.select(*HABITS, place.alias("segment")), [*HABITS]).select("user_id", *HABITS, "segment")
    measures = players.select("user_id", *HABITS, *[F.log1p(F.col(c).cast("double")).alias(f"_{c}") for c in HABITS])
    assembled = VectorAssembler(inputCols=[f"_{c}" for c in HABITS], outputCol="_raw").transform(measures)
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="_raw", outputCol="_point").fit(assembled)
    points = scaler.transform(assembled).select("user_id", *HABITS, "_point")
    weighted = points.groupBy(*HABITS).agg(F.first("_point").alias("_point"), F.count("*").cast("double").alias("_players"))
    weighted = weighted.persist()
    fits = [
        KMeans(k=SEGMENTS, seed=seed, maxIter=60, tol=1e-5, featuresCol="_point", predictionCol="_group", weightCol="_players").fit(weighted)
        for seed in range(STARTS)
    ]
    weighted.unpersist()
    grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    # one row per segment
    order = grouped.groupBy("_group").agg(F.avg("sessions").alias("often")).orderBy(F.col("often").desc(), "_group").collect()
    place = F.create_map(*[F.lit(x) for i, row in enumerate(order, 1) for x in (row["_group"], i)])
    return grouped.select("user_id", *HABITS, place[F.col("_group")].cast("int").alias("segment"))


# --- queries over a source folder --------------------------------------------

def player_return_model(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every player's chance of playing again in the January after the year."""
    return player_return_report(Warehouse(spark, source_dir).sessions, year)


def player_segments(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's players divided into five groups with similar habits, busiest first."""
    return player_segments_report(Warehouse(spark, source_dir).sessions_in_year(year), year)
