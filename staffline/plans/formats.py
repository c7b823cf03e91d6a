"""Monthly plans where some restaurant formats have constants of their own."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.demand import hourly_staff_need, stay_covers, stay_occupancy
from staffline.params import CAFE, DEFAULT, MONTHLY, STANDARD, PlanParams, Profile
from staffline.plans.monthly import monthly_headcount, monthly_profile


@dataclass(frozen=True)
class FormatRules:
    """Constants of the restaurants whose format detail is exactly ``format_detail``.
    Both service hours are included."""

    format_detail: str
    open_from: int
    open_to: int
    stay_rate: Decimal
    guests_per_waiter: int
    morning_spend: int
    day_spend: int

    def applied(self, params: PlanParams) -> PlanParams:
        """``params`` with these constants and the shifts that fit the hours."""
        shifts = tuple(
            shift for shift, first, last in params.pattern.shifts() if self.open_from <= first and last <= self.open_to
        )
        return replace(
            params,
            guests_per_waiter=self.guests_per_waiter,
            morning_spend=self.morning_spend,
            day_spend=self.day_spend,
            profiles=tuple(
                Profile(MONTHLY, name, self.open_from, self.open_to, self.stay_rate, shifts) for name in (STANDARD, CAFE)
            ),
        )


OWN_FORMATS = (
    FormatRules("cafe de paso", 7, 17, Decimal("0.60"), 20, 60, 90),
    FormatRules("restaurante familiar", 11, 21, Decimal("0.90"), 12, 100, 160),
)


def headcount_by_format(
    buckets: DataFrame, units: DataFrame, formats: tuple[FormatRules, ...] = OWN_FORMATS, params: PlanParams = DEFAULT
) -> DataFrame:
    """Fewest waiters and cooks per restaurant and month, each format by its rules.

    ``buckets`` are the stay buckets of ``sales_by_stay``; they hold no constant that
    a format can change, so every format reads the same ones. Restaurants of other
    formats, or without one, keep ``params``. Fails when an hour with demand has no
    covering shift.
    """
    detail = F.col("format_detail")
    own = F.coalesce(detail.isin([f.format_detail for f in formats]), F.lit(False))
    groups = [(units.where(~own), params)]
    groups += [(units.where(detail == f.format_detail), f.applied(params)) for f in formats]

    def headcount(group: DataFrame, rules: PlanParams) -> DataFrame:
        covers = stay_covers(buckets.join(group.select("unit_id", "profile"), "unit_id"), params=rules)
        need = hourly_staff_need(stay_occupancy(covers, ("profile",)), MONTHLY, rules)
        need = need.withColumn("month", F.month("business_date"))
        return monthly_headcount(monthly_profile(need, group, baseline=False, params=rules), params=rules)

    return reduce(DataFrame.unionByName, [headcount(*group) for group in groups])
