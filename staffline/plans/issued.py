"""Weekly plans as they were issued, beside what today's checks would give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.calendar import iso_week
from staffline.operators.checks import STAY_FACTS, listed, stay_facts
from staffline.operators.demand import sales_by_stay
from staffline.operators.profiles import demand_series, hourly_profile
from staffline.operators.shifts import cover_shifts
from staffline.params import DEFAULT, WEEKLY, PlanParams
from staffline.plans.weekly import need_from_checks

WEEK_KEYS = ["year", "iso_week"]
ISSUED, CURRENT = "issued", "current"


def last_date(year: Column, week: Column) -> Column:
    """The last date of a calendar year with an ISO week number.

    Late December can belong to week 1, and early January to week 52 or 53."""
    end = F.make_date(year, F.lit(12), F.lit(31))
    first_monday = F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week")
    weeks = iso_week(F.make_date(year, F.lit(12), F.lit(28)))
    return (
        F.when(iso_week(end) == week, end)
        .when(week > weeks, F.date_sub(first_monday, 1))
        .otherwise(F.date_add(first_monday, 7 * week - 1))
    )


def issue_time(year: Column, week: Column) -> Column:
    """When a week's plan is issued: at 00:00 two days after its last date."""
    return F.date_add(last_date(year, week), 2).cast("timestamp_ntz")


def issued_and_current(checks: DataFrame, units: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Minimum headcount of every traded week, listed restaurant and role: as issued
    (see ``issue_time``) and from the current checks.

    A version counts in the issued plan if it landed before that time and the next
    version of its check did not. Each version has one date and so one week, so both
    plans come from one pass over the checks. Of equal copies, only the last one
    has a later or no next version.

    The counted versions are dealt out by restaurant and day before they are summed:
    spread by check, few of them share a stay bucket, and each task would hold sums for
    nearly every one.
    """
    narrow = stay_facts(checks, params).select("check_id", *STAY_FACTS, "loaded_at")
    week_of = {"year": F.year("business_date"), "iso_week": iso_week("business_date")}
    landed = Window.partitionBy("check_id").orderBy("loaded_at")
    versions = narrow.withColumn("_next", F.lead("loaded_at").over(landed))
    issue = issue_time(week_of["year"], week_of["iso_week"])
    in_issued = (F.col("loaded_at") < issue) & (F.col("_next").isNull() | (F.col("_next") >= issue))
    plans = F.array_compact(
        F.array(F.when(in_issued, F.lit(ISSUED)), F.when(F.col("_next").isNull(), F.lit(CURRENT)))
    )
    keys = (*WEEK_KEYS, "plan")
    counted = versions.select(*STAY_FACTS, F.explode(plans).alias("plan")).repartition("unit_id", "business_date")
    need = need_from_checks(counted.withColumns(week_of), units, keys, params=params)
    # At most 53 weeks a year, whatever the number of checks.
    dated = listed(checks.select("unit_id", "business_date"), units)
    weeks = dated.select(F.year("business_date").alias("year"), iso_week("business_date").alias("iso_week"))
    traded = weeks.select(F.sort_array(F.collect_set(F.struct(*WEEK_KEYS)))).scalar()
    frame = units.select("unit_id", "profile", F.inline(traded)).withColumn(
        "plan", F.explode(F.array(F.lit(ISSUED), F.lit(CURRENT)))
    )
    profile = hourly_profile(need, frame, WEEKLY, keys=keys, params=params)
    covered = cover_shifts(demand_series(profile, WEEKLY, keys=keys, params=params), WEEKLY, params)
    of = lambda plan: F.sum(F.when(F.col("plan") == plan, F.col("headcount"))).alias(f"{plan}_headcount")
    return covered.groupBy(*WEEK_KEYS, "unit_id", "role").agg(of(ISSUED), of(CURRENT))
