"""Weekly staffing plan: people per shift and role for one ISO week of one
calendar year, for the whole week and for each weekday traded, with a sales
growth factor applied to the week's checks."""

from __future__ import annotations

from decimal import Decimal

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.calendar import iso_week, weekday_name
from staffline.functions.money import ceil_div, decimal_lit
from staffline.functions.quantile import ceil_approx_quantile, ceil_quantile
from staffline.operators.checks import in_week
from staffline.operators.demand import (
    hourly_staff_need, sales_by_stay, stay_covers, stay_occupancy,
)
from staffline.operators.profiles import (
    baseline_waiters, demand_series, hourly_profile, in_service, service_bound,
)
from staffline.operators.shifts import cover_shifts
from staffline.params import COOKS, DEFAULT, WAITERS, WEEKLY, PlanParams
from staffline.plans.common import (
    PlanOutputs, label_summary, labelled_shifts, min_headcount, role_summary, write_once,
)

WEEK = "week"


def need_from_checks(checks: DataFrame, units: DataFrame, keys=(), growth: Column | None = None,
                     params: PlanParams = DEFAULT) -> DataFrame:
    """Hourly staff need of the given checks on the weekly horizon, with the
    stay buckets' sales scaled by ``growth`` (a column, possibly one of
    ``keys``) before dishes and guests are taken."""
    buckets = sales_by_stay(checks, keys, params).join(units.select("unit_id", "profile"), "unit_id")
    covers = stay_covers(buckets, growth, params)
    return hourly_staff_need(stay_occupancy(covers, (*keys, "profile")), WEEKLY, params)


def weekly_need(current: DataFrame, units: DataFrame, year: int, week: int, growth=None,
                params: PlanParams = DEFAULT) -> DataFrame:
    g = decimal_lit(params.growth if growth is None else growth)
    return need_from_checks(in_week(current, year, week), units, growth=g, params=params)


def weekly_baseline(need: DataFrame, keys=(), params: PlanParams = DEFAULT) -> DataFrame:
    return baseline_waiters(need, WEEKLY, params.weekly_baseline_year, keys=keys, params=params)


def planned_days(need: DataFrame, units: DataFrame, approx: bool = False,
                 params: PlanParams = DEFAULT, keys=()) -> DataFrame:
    """The service hours of every day to plan: one row per unit and ``day``, which is
    'week' for the whole week (of every listed unit) or a weekday the unit traded on.
    With ``keys``, such as the year and the week, ``units`` has them too.

    Every need row counts in its weekday and in the week, as grouping sets would count
    it, so all days come from one pass. ``hours`` holds the sales, waiters, cooks and
    baseline of each service hour in order; hours without need rows need nobody and
    have null sales and baseline.
    """
    quantile = ceil_approx_quantile if approx else ceil_quantile
    in_baseline = F.year("business_date") == params.weekly_baseline_year
    rows = in_service(need, WEEKLY, params=params).select(
        *keys, "unit_id", "profile", F.explode(F.array(F.lit(WEEK), weekday_name("business_date"))).alias("day"),
        "hour", "sales", "waiters", "cooks", F.when(in_baseline, F.col("waiters")).alias("_baseline"),
    )
    listed = units.select(*keys, "unit_id", "profile", F.lit(WEEK).alias("day"))
    hourly = rows.unionByName(listed, allowMissingColumns=True).groupBy(*keys, "unit_id", "profile", "day", "hour").agg(
        F.sum("sales").alias("sales"),
        quantile("waiters", params.quantile, params).alias("waiters"),
        quantile("cooks", params.quantile, params).alias("cooks"),
        F.sum("_baseline").alias("_sum"),
        F.count("_baseline").alias("_n"),
    )
    baseline = ceil_div("_sum", F.when(F.col("_n") > 0, F.col("_n")))
    measures = F.struct("hour", F.struct("sales", "waiters", "cooks", baseline.alias("baseline_waiters")))
    # At most 24 hours a day.
    days = hourly.groupBy(*keys, "unit_id", "profile", "day").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("hour").isNotNull(), measures))).alias("_at")
    )

    def hour_of(hour: Column) -> Column:
        at, nobody = F.try_element_at("_at", hour), F.lit(0).cast("bigint")
        return F.struct(
            hour.alias("hour"), at["sales"].alias("sales"),
            F.coalesce(at["waiters"], nobody).alias("waiters"), F.coalesce(at["cooks"], nobody).alias("cooks"),
            at["baseline_waiters"].alias("baseline_waiters"),
        )

    first, last = (service_bound(WEEKLY, which, params=params) for which in ("open_from", "open_to"))
    return days.select(*keys, "unit_id", "profile", "day", F.transform(F.sequence(first, last), hour_of).alias("hours"))


def weekly_profile(need: DataFrame, units: DataFrame, approx: bool = False,
                   params: PlanParams = DEFAULT) -> DataFrame:
    """Per unit and weekly service hour over the whole week."""
    days = planned_days(need, units, approx, params)
    return days.where(F.col("day") == WEEK).select("unit_id", "profile", F.inline("hours"))


def weekday_profile(need: DataFrame, units: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Per unit, traded weekday and weekly service hour. The baseline is that of the
    hour over the whole week, for hours with trade on the weekday."""
    hours = planned_days(need, units, params=params).select("unit_id", "profile", "day", F.inline("hours"))
    of_week = F.max(F.when(F.col("day") == WEEK, F.col("baseline_waiters")))
    return (
        hours.withColumn("_week", of_week.over(Window.partitionBy("unit_id", "hour")))
        .where(F.col("day") != WEEK)
        .withColumn("baseline_waiters", F.when(F.col("baseline_waiters").isNotNull(), F.col("_week")))
        .withColumnRenamed("day", "weekday")
        .drop("_week")
    )


def weekly_series(need: DataFrame, units: DataFrame, params: PlanParams = DEFAULT, keys=()) -> DataFrame:
    """Demand series per unit, role and day: 'week' for the whole week and the
    weekday name for each traded weekday."""
    roles = F.array(*[
        F.struct(F.lit(role).alias("role"), F.transform("hours", lambda h: h[role]).alias("demand"))
        for role in (WAITERS, COOKS)
    ])
    return planned_days(need, units, params=params, keys=keys).select(
        *keys, "unit_id", "profile", "day", service_bound(WEEKLY, "open_from", params=params).alias("first_hour"),
        F.inline(roles),
    )


@dataclass
class WeeklyPlan(PlanOutputs):
    plan: DataFrame
    weekday_plan: DataFrame
    role_summary: DataFrame
    unit_summary: DataFrame
    weekday_summary: DataFrame


def covered_week(current: DataFrame, units: DataFrame, year: int, week: int, growth=None,
                 params: PlanParams = DEFAULT) -> DataFrame:
    need = weekly_need(current, units, year, week, growth, params)
    return cover_shifts(weekly_series(need, units, params), WEEKLY, params)


def weekly_shifts(current: DataFrame, units: DataFrame, labels: DataFrame, year: int | None = None,
                  week: int | None = None, growth=None, params: PlanParams = DEFAULT) -> DataFrame:
    """Labelled people per shift of the whole week (``day`` 'week') and of
    each traded weekday (``day`` the weekday name), zeros included."""
    year = params.plan_year if year is None else year
    week = params.plan_week if week is None else week
    covered = covered_week(current, units, year, week, growth, params)
    return labelled_shifts(covered, labels, by=("day",))


def weekly_outputs(shifts: DataFrame, units: DataFrame) -> WeeklyPlan:
    """The week plan, the weekday plans and their summaries, all derived from
    the labelled shift rows of ``weekly_shifts``."""
    cols = ["shift_id", "start_label", "end_label", "headcount"]
    plan = shifts.where(F.col("day") == WEEK).select("unit_id", "role", *cols)
    weekday_plan = shifts.where(F.col("day") != WEEK).select(
        "unit_id", F.col("day").alias("weekday"), "role", *cols
    )
    return WeeklyPlan(
        plan=plan,
        weekday_plan=weekday_plan,
        role_summary=role_summary(plan, units),
        unit_summary=label_summary(plan),
        weekday_summary=label_summary(weekday_plan, by=("weekday",)),
    )


def plan_weekly(current: DataFrame, units: DataFrame, labels: DataFrame, year: int | None = None,
                week: int | None = None, growth=None, params: PlanParams = DEFAULT) -> WeeklyPlan:
    return weekly_outputs(weekly_shifts(current, units, labels, year, week, growth, params), units)


def write_weekly_plan(spark: SparkSession, current: DataFrame, units: DataFrame, labels: DataFrame,
                      root: str, year: int | None = None, week: int | None = None, growth=None,
                      params: PlanParams = DEFAULT) -> dict[str, str]:
    """Writes the week plan, the weekday plans and the three summaries under
    ``root``; the chain from the checks runs once."""
    shifts = weekly_shifts(current, units, labels, year, week, growth, params)
    return write_once(spark, shifts, root, lambda rows: weekly_outputs(rows, units).tables())


def all_weeks_need(current: DataFrame, units: DataFrame, growth=None,
                   params: PlanParams = DEFAULT) -> DataFrame:
    """Weekly staff need of every (calendar year, ISO week) at once: the week
    is a grouping key from the stay buckets on."""
    g = decimal_lit(params.growth if growth is None else growth)
    keys = ("year", "iso_week")
    dated = current.withColumns({"year": F.year("business_date"), "iso_week": iso_week("business_date")})
    return need_from_checks(dated, units, keys, g, params)


def units_in_weeks(need: DataFrame, units: DataFrame) -> DataFrame:
    """Every listed unit in every week that ``all_weeks_need`` has rows of."""
    traded = need.select(F.sort_array(F.collect_set(F.struct("year", "iso_week")))).scalar()
    return units.select("unit_id", "profile", F.inline(traded))


def crew_size(need: DataFrame, units: DataFrame, work_days: int = 6, params: PlanParams = DEFAULT) -> DataFrame:
    """The fewest people on the payroll of every week from ``all_weeks_need``, when each
    works at most ``work_days`` days of it and one shift a day.

    Dealing the week's shifts to the people in turn gives everyone almost the same number
    of days, and never two shifts on one day while there are as many people as the busiest
    day needs. So a crew is large enough once it covers that day and all shifts together.
    """
    if not 1 <= work_days <= 7:
        raise ValueError(f"a week has 1 to 7 work days, not {work_days}")
    keys = ("year", "iso_week")
    series = weekly_series(need, units_in_weeks(need, units), params, keys)
    # The row of the whole week gives units without trade a row.
    people = F.when(F.col("day") != WEEK, F.col("headcount")).otherwise(F.lit(0))
    crews = cover_shifts(series, WEEKLY, params).groupBy(*keys, "unit_id", "role").agg(
        F.sum(people).alias("day_shifts"), F.max(people).alias("peak_headcount")
    )
    return crews.withColumn("crew", F.greatest("peak_headcount", ceil_div("day_shifts", work_days)))


def all_weeks_headcount(need: DataFrame, units: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Weekly minimum headcount of every traded week from ``all_weeks_need``.

    The traded weeks - at most 53 per calendar year, so bounded whatever the
    data size - are gathered by a scalar subquery into one array, and every
    listed unit gets a row per traded week, zero where it did not trade. Every
    current listed check lies in a stay bucket and so in a need row, so the
    need rows name exactly the traded weeks.
    """
    keys = ("year", "iso_week")
    prof = hourly_profile(need, units_in_weeks(need, units), WEEKLY, keys=keys, params=params)
    covered = cover_shifts(demand_series(prof, WEEKLY, keys=keys, params=params), WEEKLY, params)
    return min_headcount(covered, keys=keys)


def growth_headcount(current: DataFrame, units: DataFrame, growths, year: int | None = None,
                     week: int | None = None, params: PlanParams = DEFAULT) -> DataFrame:
    """Weekly minimum headcount under several growth factors in one job: the
    week's stay buckets are aggregated once and replicated per factor."""
    year = params.plan_year if year is None else year
    week = params.plan_week if week is None else week
    unfit = [g for g in growths if not 0 <= Decimal(str(g)) < 100 or Decimal(str(g)) % Decimal("0.01")]
    if unfit:
        raise ValueError(f"growth factors have at most two decimals and lie under 100: {unfit}")
    factors = F.array(*[decimal_lit(g).cast("decimal(4,2)") for g in growths])
    buckets = (
        sales_by_stay(in_week(current, year, week), (), params)
        .join(units.select("unit_id", "profile"), "unit_id")
        .withColumn("growth", F.explode(factors))
    )
    covers = stay_covers(buckets, F.col("growth"), params)
    need = hourly_staff_need(stay_occupancy(covers, ("growth", "profile")), WEEKLY, params)
    frame = units.select("unit_id", "profile", F.explode(factors).alias("growth"))
    prof = hourly_profile(need, frame, WEEKLY, keys=("growth",), params=params)
    covered = cover_shifts(demand_series(prof, WEEKLY, keys=("growth",), params=params), WEEKLY, params)
    return min_headcount(covered, keys=("growth",))
