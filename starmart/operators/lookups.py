"""Joins used to enrich facts.

Two behaviours are kept apart on purpose: ``left_enrich`` is a relational
left join that fans out on duplicate right keys, while ``last_wins_lookup``
maps each key to exactly one value and never adds rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_wins_table(mapping: DataFrame, key: str, values: list[str], order: Column | str) -> DataFrame:
    """One row per non-null ``key``: the ``values`` of its last row in ``order``.

    Aggregates with ``max_by``, which combines map-side, so a key repeated
    on many rows never gathers them in one task.
    """
    o = F.col(order) if isinstance(order, str) else order
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    return (
        mapping.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(packed, o).alias("_last"))
        .select(key, *[F.col("_last")[v].alias(v) for v in values])
    )


def last_wins_lookup(df: DataFrame, on: str, mapping: DataFrame, mapping_key: str, values: list[str],
                     order: Column | str, rename: dict[str, str] | None = None) -> DataFrame:
    """Left-join ``df`` to the last value of each key; a miss gives null.

    Row count is preserved.  The planner broadcasts the mapping when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (code
    tables always are) and falls back to a shuffle join otherwise.
    """
    rename = rename or {}
    table = last_wins_table(mapping, mapping_key, values, order)
    table = table.select(
        F.col(mapping_key).alias("_lk"), *[F.col(v).alias(rename.get(v, v)) for v in values]
    )
    return df.join(table, df[on] == table["_lk"], "left").drop("_lk")


def left_enrich(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                null_safe: bool = True) -> DataFrame:
    """Left join that keeps every left row and multiplies on repeated keys.

    ``null_safe`` matches a null key to a null key, like a pandas merge.
    """
    cond = left[left_on].eqNullSafe(right[right_on]) if null_safe else left[left_on] == right[right_on]
    return left.join(right, cond, "left")


def date_key_lookup(df: DataFrame, dim_date: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, per ``{date column: key column}``, the ``date_key`` of its local date.

    Null when the date is null or absent from ``dim_date``.  A date dimension
    holds at most one row per calendar day of the valid range (about 214,000
    rows), a proven bound, so it is broadcast.
    """
    for col, key in columns.items():
        dates = F.broadcast(dim_date.select(F.col("full_date").alias("_d"), F.col("date_key").alias(key)))
        df = df.join(dates, F.to_date(df[col]) == dates["_d"], "left").drop("_d")
    return df
