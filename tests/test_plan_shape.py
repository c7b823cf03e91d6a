"""Physical plans of the batch jobs: no Python evaluation, no window or
exchange that gathers all rows in one partition, filters and pruned columns at
the Parquet scan, and one shuffle per big step."""

import re

import pytest

from staffline import jobs

BATCH_JOBS = [
    jobs.sales_by_stay, jobs.stay_occupancy, jobs.hourly_staff_need, jobs.monthly_profile,
    jobs.approx_monthly_profile, jobs.min_headcount_monthly, jobs.percentile_sensitivity,
    jobs.shift_plan_slack, jobs.weekly_profile, jobs.weekday_profile, jobs.min_headcount_weekly,
    jobs.weekly_plan_slack, jobs.growth_scenarios, jobs.check_quality_report, jobs.duplicate_checks,
    jobs.late_checks, jobs.unit_day_totals, jobs.monthly_sales_reconciliation, jobs.unit_floor_guests,
    jobs.role_summary_monthly, jobs.unit_shift_summary_weekly, jobs.trend_linear,
    jobs.occupancy_heatmap, jobs.plan_stability,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _gathered(plan: str) -> list[str]:
    """What is sent to one partition other than one partial sum, count or minimum per task."""
    lines = plan.splitlines()
    found = [below for line, below in zip(lines, lines[1:]) if "SinglePartition" in line]
    return [line for line in found if "HashAggregate(keys=[], functions=[partial_" not in line]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_and_nothing_gathered_in_one_partition(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not _gathered(plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_check_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.unit_day_totals(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    checks = [s for s in schemas if "check_id" in s]
    assert checks and all("opened_at" not in s and "closed_at" not in s for s in checks)


def test_week_range_reaches_the_scan(spark, sf0001):
    # Plan text shortens scan details to 100 characters by default.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.weekly_profile(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(business_date" in p and "LessThanOrEqual(business_date" in p
               for p in pushed)


def _final(df) -> list[str]:
    """The lines of the plan that ran, its subqueries included."""
    df.collect()
    lines, skipped = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped is not None and depth > skipped:
            continue
        skipped = line.index("+-") if "== Initial Plan ==" in line else None
        lines.append(line)
    return lines


def _check_scans(df) -> int:
    return sum("FileScan parquet" in line and "business_date" in line for line in _final(df))


def test_stay_buckets_are_computed_once_for_the_occupancy_join(spark, sf0001):
    df = jobs.stay_occupancy(spark, sf0001)
    assert any("ReusedExchange" in line for line in _final(df))
    assert _check_scans(df) == 1


@pytest.mark.parametrize(
    "job", [jobs.min_headcount_weekly, jobs.weekday_profile, jobs.weekly_hourly_flow, jobs.demand_series_weekly],
    ids=lambda job: job.__name__,
)
def test_a_week_is_planned_from_one_pass(spark, sf0001, job):
    """All days and roles of a week read the checks as often as its arrivals alone."""
    assert _check_scans(job(spark, sf0001)) == _check_scans(jobs.weekly_arrivals(spark, sf0001)) == 3
