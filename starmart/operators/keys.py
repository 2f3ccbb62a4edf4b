"""Dense surrogate keys and global row positions.

A global ``row_number()`` runs in a single task, which only suits tables of a
fixed small size.  ``global_positions`` numbers rows of a table of any size:
it range-partitions and sorts by the order columns, tags each row with its
partition and position, checkpoints that (range boundaries are sampled, so
they must not be recomputed), and adds the size of all earlier partitions.
Only one row per partition reaches the broadcast offset table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_positions(df: DataFrame, order: Sequence[Column | str], weight: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Add ``_before``: the number (or total ``weight``) of rows before each row.

    Rows are in the total order ``order`` (ascending, nulls first).  Ties are
    placed in an arbitrary but fixed order.  The result is checkpointed to the
    session's reliable checkpoint folder, so later stages never re-sample it.
    """
    cols = _cols(order)
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    tagged = ranged.sortWithinPartitions(*cols).withColumn("_row_id", F.monotonically_increasing_id())
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    tagged = tagged.withColumn("_part", F.shiftright("_row_id", _POS_BITS)).withColumn("_w", w)
    if weight is not None:
        # running weight inside the partition, in row position order
        inner = Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, -1)
        tagged = tagged.withColumn("_inner", F.coalesce(F.sum("_w").over(inner), F.lit(0)))
    else:
        tagged = tagged.withColumn("_inner", F.col("_row_id").bitwiseAND((1 << _POS_BITS) - 1))
    tagged = tagged.checkpoint(eager=True)
    # one row per partition: bounded by the partition count, safe to broadcast
    sizes = tagged.groupBy("_part").agg(F.sum("_w").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("_before", F.col("_offset") + F.col("_inner"))
        .drop("_part", "_row_id", "_w", "_inner", "_offset")
    )


def dense_keys(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Prepend ``key`` numbering the rows 1..n in ``order`` (which must be total)."""
    numbered = global_positions(df, order).withColumn(key, F.col("_before") + 1).drop("_before")
    return numbered.select(key, *[c for c in numbered.columns if c != key])


def small_table_keys(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Prepend ``key`` = 1..n in ``order`` for code tables of fixed small size.

    A single-task window is cheaper than ``dense_keys`` here and exact.
    """
    numbered = df.withColumn(key, F.row_number().over(Window.orderBy(*_cols(order))).cast("long"))
    return numbered.select(key, *[c for c in numbered.columns if c != key])


def first_appearance(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """Distinct ``cols`` with the smallest ``order`` of each (nulls compare equal)."""
    return df.groupBy(*cols).agg(F.min(order).alias(order))
