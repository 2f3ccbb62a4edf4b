"""Per-key "next row" without a window partitioned by the key.

``lead(...).over(Window.partitionBy(key).orderBy(...))`` sends every row of a
key to one task, so a key holding a large share of the table (a load-test
account) becomes one huge task.  ``next_by_key`` instead lays all rows out in
one global ``(key, order)`` order with range partitioning, which splits a hot
key across many partitions, takes the next row inside each partition, and
finds the successor of each partition's last row in a table of one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def latest_by_key(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Fill ``value`` with the last one up to each row of the same ``key`` in ``order``.

    This joins rows to the latest earlier row of another table, once both are in one
    table.  ``order`` must be total within a key; nulls come first.  Rows before the first
    value of their key stay null.
    """
    cols = [key, *order]
    held = F.when(F.col(value).isNotNull(), F.struct(F.col(key).alias("key"), F.col(value).alias("value")))
    tagged = (
        df.repartitionByRange(*cols).sortWithinPartitions(*cols)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_id", _POS_BITS))
        .withColumn("_held", held)
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, 0)
    # what the partitions before hold last: a table with one row per partition
    lasts = tagged.groupBy("_part").agg(F.max_by("_held", F.when(F.col("_held").isNotNull(), F.col("_row_id"))).alias("_last"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(F.col("_part").alias("_p"), F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    local = tagged.withColumn("_inside", F.last("_held", ignorenulls=True).over(inside))
    joined = local.join(F.broadcast(carried), local["_part"] == carried["_p"], "left")
    found = F.coalesce("_inside", "_carried")
    filled = F.when(found["key"] == F.col(key), found["value"])
    return joined.select(*[filled.alias(c) if c == value else F.col(c) for c in df.columns])


def next_by_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value on the next row of the
    same ``key`` in ``order`` (null on a key's last row).

    ``order`` must be total within a key.  Rows with a null key are kept and
    get nulls.  The range-partitioned layout is checkpointed, since its
    sampled boundaries must not change between the two passes over it.
    """
    cols = [key, *order]
    tagged = (
        df.repartitionByRange(*cols).sortWithinPartitions(*cols)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_id", _POS_BITS))
        .checkpoint(eager=True)
    )
    carried = [key, *values]
    nxt = F.struct(*[F.col(c).alias(c) for c in carried])
    # successor inside the partition: a window over one balanced range partition
    inner = Window.partitionBy("_part").orderBy("_row_id")
    local = tagged.withColumn("_next", F.lead(nxt).over(inner))
    # successor of a partition's last row: the first row of the next non-empty
    # partition, from a table with one row per partition (safe to broadcast)
    firsts = tagged.groupBy("_part").agg(F.min_by(nxt, F.col("_row_id")).alias("_first"))
    following = firsts.select(
        F.col("_part").alias("_p"),
        F.lead("_first").over(Window.orderBy("_part")).alias("_boundary"),
    )
    joined = local.join(F.broadcast(following), local["_part"] == following["_p"], "left")
    succ = F.coalesce(F.col("_next"), F.col("_boundary"))
    same_key = succ[key].eqNullSafe(F.col(key)) & F.col(key).isNotNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same_key, succ[v]).alias(prefix + v) for v in values],
    )
