"""Schema conformance for exports whose column names vary.

Exports name the same field differently (``play_session_status_code`` or
``status_code``; ``payment_frequency_code`` or ``frequency_code``).  These
helpers pick names from ``df.columns`` while the plan is built, so they cost
no job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.raw import ORDER_COL


def data_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` without the source-order helper column."""
    return [c for c in df.columns if c != ORDER_COL]


def pick_column(df: DataFrame, aliases: Sequence[str], position: int | None = None) -> str | None:
    """The first of ``aliases`` present in ``df``, else the column at ``position``."""
    cols = data_columns(df)
    for a in aliases:
        if a in cols:
            return a
    if position is not None and position < len(cols):
        return cols[position]
    return None


def conform_columns(df: DataFrame, spec: Mapping[str, tuple[Sequence[str], int | None]]) -> DataFrame:
    """Rename, per canonical name, its first present alias (or positional fallback).

    A canonical name with no match is added as a null text column, so later
    steps see one schema whatever the export called its fields.
    """
    renames, missing = {}, []
    for canonical, (aliases, position) in spec.items():
        found = pick_column(df, [canonical, *aliases], position)
        if found is None:
            missing.append(canonical)
        elif found != canonical:
            renames[found] = canonical
    out = df.withColumnsRenamed(renames) if renames else df
    for m in missing:
        out = out.withColumn(m, F.lit(None).cast("string"))
    return out


def project_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the allow-listed columns that exist, in the given order."""
    return df.select(*[c for c in columns if c in df.columns])
