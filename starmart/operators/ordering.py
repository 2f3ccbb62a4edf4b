"""Ordering of small report results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sort_bounded(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Order a result whose row count is bounded by design (months, channels,
    plan types, checks).

    A global ``orderBy`` samples its input to plan a range shuffle; for a
    handful of rows one partition sorted in place is cheaper and keeps the
    order when written.  The upstream aggregation has already combined its
    partial results, so only one row per group reaches this task.
    """
    return df.coalesce(1).sortWithinPartitions(*cols)
