"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)``, decides about every document that the
stage before it kept, and returns a table that is written before the next stage
reads it.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, language, pieces, secrets, simhash
from starmart.llm.tables import read_table, stored


#: Most documents that Spark hands to Python at a time.  Two tasks share an executor's
#: memory with the workers of earlier stages, and documents can be long.
BATCH = 2000


def hand_over_in_small_batches(spark: SparkSession) -> None:
    """Limit the session's batches to ``BATCH`` rows; a lower limit stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    limit = int(spark.conf.get(name, "0"))
    if not 0 < limit <= BATCH:
        spark.conf.set(name, str(BATCH))


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a recognisable language go."""
    hand_over_in_small_batches(spark)
    return language.in_known_language(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    hand_over_in_small_batches(spark)
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that leak a benchmark item go."""
    hand_over_in_small_batches(spark)
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets that look live are cut from the texts; every document stays."""
    return secrets.redact_live(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document gets its token ids."""
    hand_over_in_small_batches(spark)
    return pieces.with_pieces(docs)


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing the table after each."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
