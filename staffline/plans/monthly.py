"""Monthly staffing plan: people per shift, role and calendar month for every
listed restaurant, from all years of checks pooled by month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.demand import staff_need
from staffline.operators.profiles import (
    baseline_waiters, hourly_profile, month_frame, with_baseline,
)
from staffline.params import DEFAULT, MONTHLY, PlanParams
from staffline.plans.common import (
    PlanOutputs, cover, label_summary, labelled_shifts, min_headcount, role_summary, write_once,
)


def monthly_need(current: DataFrame, units: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Hourly staff need rows with the calendar month of their business date."""
    need = staff_need(current, units, horizon=MONTHLY, params=params)
    return need.withColumn("month", F.month("business_date"))


def monthly_baseline(need: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    return baseline_waiters(need, MONTHLY, params.monthly_baseline_year,
                            params.monthly_baseline_to, params=params)


def monthly_profile(need: DataFrame, units: DataFrame, q=None, approx: bool = False,
                    baseline: bool = True, params: PlanParams = DEFAULT, times: str | None = None) -> DataFrame:
    """Per listed unit, month 1-12 and monthly service hour: sales, waiters,
    cooks at the service percentile, and the baseline when asked for. ``times`` is
    as in ``hourly_profile``."""
    prof = hourly_profile(need, month_frame(units), MONTHLY, by=("month",), q=q,
                          approx=approx, params=params, times=times)
    if baseline:
        prof = with_baseline(prof, monthly_baseline(need, params))
    return prof


def monthly_profile_by_year(need: DataFrame, units: DataFrame, years: DataFrame,
                            params: PlanParams = DEFAULT) -> DataFrame:
    """As monthly_profile, but per calendar year instead of pooled over years.

    ``years`` has one ``year`` column listing the years to plan. Their sorted
    distinct values are gathered by a scalar subquery into one array - a few
    calendar years, so bounded whatever the data size - and every listed unit
    is planned for each of them.
    """
    planned = years.select(F.sort_array(F.collect_set("year"))).scalar()
    frame = month_frame(units).withColumn("year", F.explode(planned))
    rows = need.withColumn("year", F.year("business_date"))
    return hourly_profile(rows, frame, MONTHLY, by=("year", "month"), params=params)


def monthly_headcount(profile: DataFrame, by=("month",), params: PlanParams = DEFAULT) -> DataFrame:
    return min_headcount(cover(profile, MONTHLY, by=by, params=params), by=by)


@dataclass
class MonthlyPlan(PlanOutputs):
    plan: DataFrame
    role_summary: DataFrame
    unit_summary: DataFrame


def monthly_shifts(current: DataFrame, units: DataFrame, labels: DataFrame,
                   params: PlanParams = DEFAULT) -> DataFrame:
    """People per unit, month, role and shift (zeros included) with labels."""
    need = monthly_need(current, units, params)
    profile = monthly_profile(need, units, baseline=False, params=params)
    covered = cover(profile, MONTHLY, by=("month",), params=params)
    return labelled_shifts(covered, labels, by=("month",))


def monthly_outputs(plan: DataFrame, units: DataFrame) -> MonthlyPlan:
    """The plan with its per-profile role summary and per-unit label summary,
    both derived from the plan's shift rows."""
    return MonthlyPlan(
        plan=plan,
        role_summary=role_summary(plan, units, by=("month",)),
        unit_summary=label_summary(plan, by=("month",)),
    )


def plan_monthly(current: DataFrame, units: DataFrame, labels: DataFrame,
                 params: PlanParams = DEFAULT) -> MonthlyPlan:
    """People per unit, month, role and shift (zeros included), with the
    per-profile role summary and the per-unit label summary."""
    return monthly_outputs(monthly_shifts(current, units, labels, params), units)


def write_monthly_plan(spark: SparkSession, current: DataFrame, units: DataFrame, labels: DataFrame,
                       root: str, params: PlanParams = DEFAULT) -> dict[str, str]:
    """Writes the plan and both summaries under ``root``; the chain from the
    checks runs once and the summaries are read off the written plan."""
    shifts = monthly_shifts(current, units, labels, params)
    return write_once(spark, shifts, root, lambda plan: monthly_outputs(plan, units).tables())
