"""Shared helpers: reading corpus tables, whole-text words, reliable checkpoints."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from starmart.sources.raw import work_dir

#: ASCII white space; everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"

#: Size of the bit map that spares rows a shuffle.
MAP_BITS = 1 << 22


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, on any file system Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Number rows, so repeated or null ids stay apart.

    The number depends on how Spark splits the input: write or checkpoint the
    result before reading it twice.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later joins see plain tables whose size Spark knows.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def possibly_in(value: Column, hashes: DataFrame) -> Column:
    """Whether the single column of ``hashes`` may hold a 64-bit hash.

    Never wrongly false.  Rows that it rules out need no join, so their texts need
    no shuffle.  Its bit map has a fixed size, whatever the number of hashes.
    """
    bit = F.col(hashes.columns[0]).bitwiseAND(F.lit(MAP_BITS - 1)).alias("bit")
    held = np.zeros(MAP_BITS, dtype=bool)
    held[hashes.select(bit).distinct().toPandas()["bit"].to_numpy(dtype=np.int64)] = True
    packed = np.packbits(held, bitorder="little")

    @F.pandas_udf(BooleanType())
    def look_up(values: pd.Series) -> pd.Series:
        at = values.to_numpy(dtype=np.int64) & (MAP_BITS - 1)
        return pd.Series((packed[at >> 3] >> (at & 7)) & 1 == 1)

    return look_up(value)
