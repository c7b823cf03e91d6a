"""Service-percentile aggregates.

The exact percentile interpolates linearly between order statistics at
position q * (n - 1) (Hyndman and Fan type 7). Its value is rounded to a few
decimals before the ceiling so floating noise such as 2.000000000000014 does
not add a person. Spark's ``percentile`` keeps one counter per distinct value
and combines partial results map-side, and staff counts have few distinct
values, so a hot restaurant costs no more than a small one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.params import DEFAULT, PlanParams


def ceil_rounded(x: Column, digits: int) -> Column:
    return F.ceil(F.round(x, digits)).cast("bigint")


def ceil_quantile(col: str, q, params: PlanParams = DEFAULT, times: str | None = None) -> Column:
    """Ceiling of the exact q-quantile of ``col`` (nulls skipped); null when
    the group has no values. ``q`` may be a float or a list of floats, in which
    case the result is an array in the same order. ``times`` names a column with
    how often a row's value counts, default once."""
    count = F.lit(1) if times is None else F.col(times)
    if isinstance(q, (list, tuple)):
        values = F.percentile(F.col(col), F.array(*[F.lit(float(v)) for v in q]), count)
        return F.transform(values, lambda v: ceil_rounded(v, params.quantile_digits))
    return ceil_rounded(F.percentile(F.col(col), F.lit(float(q)), count), params.quantile_digits)


#: Steps of the grid of quantiles asked of one sketch.
GRID = 400


def approx_quantile(col: str, q: float, params: PlanParams = DEFAULT) -> Column:
    """Approximate q-quantile of ``col`` (nulls skipped) from one bounded
    sketch per group (``percentile_approx``): memory per group depends on the
    accuracy, not on the number of rows, and partial sketches merge map-side.

    As in the exact quantile, the two order statistics around position
    q * (n - 1) are interpolated, for groups of every size. The sketch is asked for
    a fixed grid of quantiles, and rank r of n is read at the grid point nearest
    (r - 0.5) / n. That is off by half a grid step at most, an eighth of a hundredth
    of n, and names the exact rank while n is under the number of steps. Null for
    no values.
    """
    x = F.col(col).cast("double")
    n = F.count(x)
    grid = F.array(*[F.lit(k / GRID) for k in range(GRID + 1)])
    values = F.percentile_approx(x, grid, params.approx_accuracy)
    # In decimals, so that a whole position stays whole.
    position = (F.lit(Decimal(str(q))) * (n - 1)).cast("decimal(38,10)")
    below = F.floor(position)

    def ranked(rank: Column) -> Column:
        return F.try_element_at(values, F.round((rank - 0.5) / n * GRID).cast("int") + 1)

    low, high = ranked(below + 1), ranked(F.least(below + 2, n))
    return F.when(n > 0, low + (position - below).cast("double") * (high - low))


def ceil_approx_quantile(col: str, q: float, params: PlanParams = DEFAULT) -> Column:
    """Ceiling of the approximate q-quantile (see ``approx_quantile``),
    rounded like the exact one; null when the group has no values."""
    return ceil_rounded(approx_quantile(col, q, params), params.quantile_digits)
