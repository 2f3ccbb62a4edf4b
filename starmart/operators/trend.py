"""Linear trends over monthly series and their projections.

A monthly series is a DataFrame with one row per observed month (and per
group in ``by``).  Observed months are numbered ``t = 1..n`` with gaps
closed up, an ordinary least-squares line is fitted with ``regr_slope`` and
``regr_intercept`` (partial aggregates, so groups of any size are fine), and
the next year's twelve months are projected with ``max(0, line)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_index(series: DataFrame, period: str, by: Sequence[str] = ()) -> DataFrame:
    """Number observed periods ``t = 1..n`` per group, ascending."""
    w = Window.partitionBy(*by).orderBy(period) if by else Window.orderBy(period)
    return series.withColumn("t", F.row_number().over(w))


def linear_trend(series: DataFrame, value: str, period: str = "month", by: Sequence[str] = (),
                 min_points: int = 2) -> DataFrame:
    """``by`` columns, ``n``, ``slope`` and ``intercept`` of value on ``t``.

    Groups with fewer than ``min_points`` periods have no row.
    """
    indexed = period_index(series, period, by)
    y = F.col(value).cast("double")
    t = F.col("t").cast("double")
    fit = indexed.groupBy(*by).agg(
        F.count("*").cast("int").alias("n"),
        F.regr_slope(y, t).alias("slope"),
        F.regr_intercept(y, t).alias("intercept"),
    )
    return fit.where(F.col("n") >= min_points)


def project(fit: DataFrame, year: int, horizon: int = 12, out: str = "forecast", by: Sequence[str] = ()) -> DataFrame:
    """Rows ``month`` = January of ``year`` onward for ``h = 1..horizon``.

    The value is ``max(0, slope * (n + h) + intercept)``, unrounded.
    """
    h = F.col("h")
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    value = F.greatest(F.lit(0.0), F.col("slope") * (F.col("n") + h) + F.col("intercept"))
    return (
        fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(*by, F.date_format(F.add_months(start, h - 1), "yyyy-MM").alias("month"), value.alias(out))
    )


def forecast(series: DataFrame, value: str, year: int, horizon: int = 12, out: str = "forecast",
             by: Sequence[str] = ()) -> DataFrame:
    """Fit ``series`` and project ``horizon`` months from January of ``year``."""
    return project(linear_trend(series, value, "month", by), year, horizon, out, by)


def backtest(series: DataFrame, value: str, period: str = "month", min_points: int = 2) -> DataFrame:
    """Each period beside the line of all earlier ones: ``months_used``, ``actual``,
    ``predicted`` and ``error``, predicted minus actual.

    Periods with fewer than ``min_points`` earlier ones have no row.  The series is one
    row per period, so its expanding window fits one task.
    """
    y, t = F.col(value).cast("double"), F.col("t").cast("double")
    earlier = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    line = period_index(series, period).select(
        period, F.count("*").over(earlier).cast("int").alias("months_used"), y.alias("actual"),
        (F.regr_slope(y, t).over(earlier) * t + F.regr_intercept(y, t).over(earlier)).alias("line"))
    judged = line.where(F.col("months_used") >= min_points).withColumn("predicted", F.greatest(F.lit(0.0), "line"))
    return judged.select(period, "months_used", "actual", "predicted", (F.col("predicted") - F.col("actual")).alias("error"))
