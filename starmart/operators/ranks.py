"""Exact nearest-rank percentiles per group, without gathering a group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task.  Here values are first counted per ``(group, value)`` (a map-side
combined aggregate), then the counts are laid out in one global order with
``global_positions``, which range-partitions them, so a hot group is split
over many tasks.  The value at rank ``r`` of a group is the one whose
cumulative count first reaches ``r``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import global_positions

#: Most groups whose bounds are broadcast; a row has a key and a few numbers.
BROADCAST_GROUPS = 100_000


def nearest_rank_percentiles(df: DataFrame, group: Sequence[str], value: str,
                             percents: dict[str, int], count_col: str = "n") -> DataFrame:
    """One row per group: ``count_col`` and, per ``name: X``, the smallest value
    ``d`` such that at least X% of the group's rows are at most ``d``.

    Null values are ignored.  Null group keys form their own group.
    The per-group bounds (one row per group) join back on the group key.
    They are counted first: up to ``BROADCAST_GROUPS`` are broadcast, so no
    value is shuffled by its group; more are joined by a shuffle.
    """
    g = list(group)
    counted = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count("*").alias("_cnt"))
    # group keys in a null-safe packed form for joins
    gkey = F.struct(*[F.col(c) for c in g]) if g else F.lit(0)
    counted = counted.withColumn("_g", gkey)
    placed = global_positions(counted, ["_g", value], weight="_cnt")
    placed = placed.withColumn("_upto", F.col("_before") + F.col("_cnt"))
    # per group: rows before the group starts, and its size
    bounds = placed.groupBy("_g").agg(F.min("_before").alias("_start"), F.sum("_cnt").alias("_size"))
    targets = bounds.select(
        "_g", "_start", "_size",
        *[((F.lit(x) * F.col("_size") + 99) / 100).cast("long").alias(f"_r_{name}") for name, x in percents.items()],
    )
    targets = targets.checkpoint(eager=True)
    few = targets.count() <= BROADCAST_GROUPS
    j = placed.join(F.broadcast(targets) if few else targets, "_g")
    local_before = F.col("_before") - F.col("_start")
    local_upto = F.col("_upto") - F.col("_start")
    picks = []
    for name in percents:
        r = F.col(f"_r_{name}")
        hit = (local_before < r) & (local_upto >= r)
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    agg = j.groupBy("_g").agg(F.first("_size").alias(count_col), *picks)
    out_cols = [F.col("_g")[c].alias(c) for c in g] if g else []
    return agg.select(*out_cols, F.col(count_col).cast("long").alias(count_col), *percents.keys())
