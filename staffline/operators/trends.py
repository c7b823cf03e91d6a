"""Headcount-against-sales trends: point sets and least-squares fits per
series, as planners read staffing against sales.

Fits are closed forms over a few aggregates per series, so any number of
points is fitted in one aggregation; no point set is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.params import COOKS, DEFAULT, WAITERS, PlanParams


def cook_points(report: DataFrame, pattern: str | None = None, params: PlanParams = DEFAULT) -> DataFrame:
    """Cook rows of restaurants whose name contains ``pattern`` (case, accents
    and spaces significant): x = sales per week in thousands, y = headcount."""
    pattern = params.cook_name_pattern if pattern is None else pattern
    rows = report.where((F.col("role") == COOKS) & (F.instr(F.col("name"), pattern) > 0))
    return rows.select(
        "unit_id", "month",
        (F.col("sales").cast("double") / params.weeks_per_month / params.sales_scale).alias("x"),
        F.col("headcount").alias("y"),
    )


def waiter_points(report: DataFrame, format_detail: str | None = None,
                  params: PlanParams = DEFAULT) -> DataFrame:
    """Waiter rows, optionally of one format detail: x = dine-in sales in
    thousands (null when unknown), y = headcount."""
    rows = report.where(F.col("role") == WAITERS)
    if format_detail is not None:
        rows = rows.where(F.col("format_detail") == F.lit(format_detail))
    return rows.select(
        "unit_id", "month",
        (F.col("floor_sales").cast("double") / params.sales_scale).alias("x"),
        F.col("headcount").alias("y"),
    )


def _centred(points: DataFrame) -> DataFrame:
    """Points with the means of their series and u = x - mean(x), v = y - mean(y),
    over the points with an x. A point without one keeps null u and v, so a series
    without any x still has its row."""
    y = F.when(F.col("x").isNotNull(), F.col("y").cast("double"))
    means = points.groupBy("series").agg(
        F.avg("x").alias("_mx"), F.avg(y).alias("_my"),
        F.count("x").alias("n"), F.count_distinct("x").alias("_distinct"),
    )
    return points.join(means, "series").withColumns(
        {"_u": F.col("x") - F.col("_mx"), "_v": y - F.col("_my"), "_yd": y}
    )


def fit_sums(points: DataFrame) -> DataFrame:
    """Per series, in one aggregation: n, means, distinct x and the centred
    sums both fits are solved from (u = x - mean(x), v = y - mean(y))."""
    u, v, yd = F.col("_u"), F.col("_v"), F.col("_yd")
    return _centred(points).groupBy("series", "n", "_mx", "_my", "_distinct").agg(
        F.sum(u * u).alias("s2"), F.sum(u * u * u).alias("s3"), F.sum(u * u * u * u).alias("s4"),
        F.sum(u * v).alias("_suv"), F.sum(v * v).alias("_svv"),
        F.sum(u * yd).alias("t1"), F.sum(u * u * yd).alias("t2raw"),
    )


def _linear(sums: DataFrame) -> list:
    """slope, intercept and r2 of y = intercept + slope * x; null with fewer
    than two distinct x, r2 null when y is constant."""
    ok = F.col("_distinct") >= 2
    slope = F.when(ok, F.col("_suv") / F.col("s2"))
    return [
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & (F.col("_svv") > 0),
               F.col("_suv") * F.col("_suv") / (F.col("s2") * F.col("_svv"))).alias("r2"),
    ]


def _quadratic(sums: DataFrame) -> list:
    """a, b, c of y = a + b*x + c*x^2, solved on centred u and mapped back to
    x; null with fewer than three distinct x."""
    n, m, my = F.col("n"), F.col("_mx"), F.col("_my")
    s2, s3, s4, t1 = F.col("s2"), F.col("s3"), F.col("s4"), F.col("t1")
    t2 = F.col("t2raw") - s2 * my
    q = s4 - s2 * s2 / n
    det = s2 * q - s3 * s3
    ok = F.col("_distinct") >= 3
    bu = (t1 * q - t2 * s3) / det
    cu = (s2 * t2 - s3 * t1) / det
    au = my - cu * s2 / n
    return [
        F.when(ok, au - bu * m + cu * m * m).alias("a"),
        F.when(ok, bu - 2 * cu * m).alias("b"),
        F.when(ok, cu).alias("c"),
    ]


def linear_fit(points: DataFrame) -> DataFrame:
    """Per series: n, slope, intercept and r2 of the least-squares line."""
    sums = fit_sums(points)
    return sums.select("series", "n", *_linear(sums))


def quadratic_fit(points: DataFrame) -> DataFrame:
    """Per series: n, a, b, c of the least-squares parabola y = a + b*x + c*x^2."""
    sums = fit_sums(points)
    return sums.select("series", "n", *_quadratic(sums))


def fits(points: DataFrame) -> DataFrame:
    """Both fits per series from the same sums: n, slope, intercept, r2, a, b, c."""
    sums = fit_sums(points)
    return sums.select("series", "n", *_linear(sums), *_quadratic(sums))


def fitted_values(points: DataFrame, fitted: DataFrame) -> DataFrame:
    """Every point with non-null x beside its linear and quadratic fit;
    ``fitted`` is the per-series result of ``fits``."""
    x = F.col("x")
    return (
        points.where(x.isNotNull())
        .join(fitted.select("series", "slope", "intercept", "a", "b", "c"), "series", "left")
        .select(
            "series", "unit_id", "month", "x", "y",
            (F.col("intercept") + F.col("slope") * x).alias("fit_linear"),
            (F.col("a") + F.col("b") * x + F.col("c") * x * x).alias("fit_quadratic"),
        )
    )
