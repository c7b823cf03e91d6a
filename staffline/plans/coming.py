"""Planning a week that has not traded yet from the same week a year earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.checks import STAY_FACTS, current_facts, on_dates, stay_facts, versions_dated
from staffline.operators.demand import hourly_staff_need, sales_by_stay, stay_covers, stay_occupancy
from staffline.operators.shifts import cover_shifts
from staffline.params import DEFAULT, WEEKLY, PlanParams
from staffline.plans.common import labelled_shifts
from staffline.plans.weekly import weekly_series

#: 52 whole weeks, so that weekdays stay the same.
YEAR = dt.timedelta(days=364)
GROWTH_DAYS = 28


def _days(first: dt.date, count: int) -> list[dt.date]:
    return [first + dt.timedelta(days=n) for n in range(count)]


def unit_growth(facts: DataFrame, units: DataFrame, monday: dt.date) -> DataFrame:
    """``units`` with ``growth``: sales of the 28 days before ``monday`` over those of
    the same days a year earlier, to two decimals; 1 unless both are positive."""
    recent = _days(monday - dt.timedelta(days=GROWTH_DAYS), GROWTH_DAYS)
    before = [day - YEAR for day in recent]
    sales = facts.groupBy("unit_id").agg(
        F.sum(F.when(on_dates(recent), F.col("net_sales"))).alias("_now"),
        F.sum(F.when(on_dates(before), F.col("net_sales"))).alias("_then"),
    )
    # In whole cents and hundredths: halves are rounded up exactly.
    now, then = ((100 * F.col(c)).cast("decimal(38,0)") for c in ("_now", "_then"))
    hundredths = F.call_function("div", 200 * now + then, 2 * then)
    growth = F.when((now > 0) & (then > 0), (hundredths.cast("decimal(18,0)") / 100).cast("decimal(18,2)"))
    return units.join(sales, "unit_id", "left").select(
        *units.columns, F.coalesce(growth, F.lit(1).cast("decimal(18,2)")).alias("growth")
    )


def coming_week_shifts(
    checks: DataFrame, units: DataFrame, labels: DataFrame, monday: dt.date, params: PlanParams = DEFAULT
) -> DataFrame:
    """People per restaurant, day, role and shift for the week from ``monday`` on,
    with each restaurant's growth.

    ``day`` is 'week', or a weekday on which the restaurant traded a year earlier.
    Only the versions of checks dated in the days that count are shuffled.
    """
    if monday.weekday():
        raise ValueError(f"{monday} is not a Monday")
    recent = _days(monday - dt.timedelta(days=GROWTH_DAYS), GROWTH_DAYS)
    model = _days(monday - YEAR, 7)
    dates = sorted({*recent, *(day - YEAR for day in recent), *model})
    narrow = stay_facts(checks, params).select("check_id", *STAY_FACTS, "loaded_at")
    facts = current_facts(versions_dated(narrow, dates), params).where(on_dates(dates))
    planned = unit_growth(facts, units, monday)
    buckets = sales_by_stay(facts.where(on_dates(model)), params=params).join(
        planned.select("unit_id", "profile", "growth"), "unit_id"
    )
    covers = stay_covers(buckets, F.col("growth"), params)
    need = hourly_staff_need(stay_occupancy(covers, ("profile",)), WEEKLY, params)
    covered = cover_shifts(weekly_series(need, units, params), WEEKLY, params)
    shifts = labelled_shifts(covered, labels, by=("day",))
    return shifts.join(planned.select("unit_id", "growth"), "unit_id").withColumn("monday", F.lit(monday))
