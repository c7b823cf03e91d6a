"""Staffing rules as column expressions: sales channel, spend per head,
people present, waiters and cooks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions.money import ceil_div, decimal_lit
from staffline.params import CAFE, DEFAULT, PlanParams

DINE_IN = "dine_in"
TAKEAWAY = "takeaway"


def is_dine_in(params: PlanParams = DEFAULT) -> Column:
    """A check is dine-in when it has a table (any text, the empty string
    included) and a tip that is set and not one of the takeaway tips."""
    tips = [decimal_lit(t) for t in params.takeaway_tips]
    return (
        F.col("table_id").isNotNull()
        & F.col("tip").isNotNull()
        & ~F.col("tip").isin(*tips)
    )


def channel(params: PlanParams = DEFAULT) -> Column:
    return F.when(is_dine_in(params), F.lit(DINE_IN)).otherwise(F.lit(TAKEAWAY))


def spend(hour_col, params: PlanParams = DEFAULT) -> Column:
    """Spend per dish or guest by opening hour; null for a null hour."""
    h = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    return (
        F.when(h < params.noon_hour, F.lit(params.morning_spend))
        .when(h >= params.noon_hour, F.lit(params.day_spend))
    )


def stay_rate(profile_col="profile", horizon: str = "monthly", params: PlanParams = DEFAULT) -> Column:
    """Share of arriving guests still seated, by planning profile."""
    p = F.col(profile_col) if isinstance(profile_col, str) else profile_col
    cafe = params.profile(horizon, CAFE).stay_rate
    standard = params.profile(horizon, "standard").stay_rate
    return F.when(p == F.lit(CAFE), decimal_lit(cafe)).otherwise(decimal_lit(standard)).cast("decimal(3,2)")


def people_present(guests_in="guests_in", guests_out="guests_out", rate="stay_rate") -> Column:
    """ceil(guests_in * stay_rate + guests_out), exactly."""
    return ceil_div(F.col(guests_in) * F.col(rate) + F.col(guests_out), 1)


def waiters_for(people="people", params: PlanParams = DEFAULT) -> Column:
    """One waiter below ``guests_per_waiter`` people, else ceil(people / ratio)."""
    p = F.col(people)
    return F.when(p < params.guests_per_waiter, F.lit(1).cast("bigint")).otherwise(
        ceil_div(p, params.guests_per_waiter)
    )


def cooks_for(dishes="dishes", params: PlanParams = DEFAULT) -> Column:
    """round((dishes / scale) ** (1 / exponent)), halves to even; null for
    negative dishes (net refunds)."""
    d = F.col(dishes)
    curve = F.pow(d / F.lit(params.cook_scale), F.lit(1.0 / params.cook_exponent))
    return F.when(d >= 0, F.bround(curve, 0).cast("bigint"))
