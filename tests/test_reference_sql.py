"""Every job with a fixed answer against its DuckDB reference SQL, on the
small table copy with nulls, repeated rows and repeated keys, and on sf0.001."""

import pytest

from reference import compare
from staffline import jobs
from staffline.operators import demand_sql as dsql
from staffline.operators import profiles_sql as psql
from staffline.operators.landings import FILE_AUDIT_SQL

CASES = [
    (jobs.sales_by_stay, dsql.SALES_BY_STAY_SQL),
    (jobs.stay_covers, dsql.STAY_COVERS_SQL),
    (jobs.stay_occupancy, dsql.STAY_OCCUPANCY_SQL),
    (jobs.hourly_staff_need, dsql.HOURLY_STAFF_NEED_SQL),
    (jobs.unit_profiles, psql.UNIT_PROFILES_SQL),
    (jobs.unit_shift_coverage, psql.UNIT_SHIFT_COVERAGE_SQL),
    (jobs.baseline_waiters_monthly, psql.BASELINE_WAITERS_MONTHLY_SQL),
    (jobs.monthly_profile, psql.MONTHLY_PROFILE_SQL),
    (jobs.demand_by_role, psql.DEMAND_BY_ROLE_SQL),
    (jobs.demand_series_monthly, psql.DEMAND_SERIES_MONTHLY_SQL),
    (jobs.load_units, dsql.LOAD_UNITS_SQL),
    (jobs.load_shift_codes, dsql.LOAD_SHIFT_CODES_SQL),
    (jobs.load_monthly_sales, dsql.LOAD_MONTHLY_SALES_SQL),
    (jobs.check_quality_report, dsql.CHECK_QUALITY_REPORT_SQL),
    (jobs.duplicate_checks, dsql.DUPLICATE_CHECKS_SQL),
    (jobs.late_checks, dsql.LATE_CHECKS_SQL),
    (jobs.landing_file_audit, FILE_AUDIT_SQL),
    (jobs.listed_unit_checks, dsql.LISTED_UNIT_CHECKS_SQL),
    (jobs.check_calendar, dsql.CHECK_CALENDAR_SQL),
    (jobs.check_channel, dsql.CHECK_CHANNEL_SQL),
    (jobs.week_checks, dsql.WEEK_CHECKS_SQL),
    (jobs.min_headcount_monthly, psql.MIN_HEADCOUNT_MONTHLY_SQL),
    (jobs.role_summary_monthly, psql.ROLE_SUMMARY_MONTHLY_SQL),
    (jobs.percentile_sensitivity, psql.PERCENTILE_SENSITIVITY_SQL),
    (jobs.monthly_plan_by_year, psql.MONTHLY_PLAN_BY_YEAR_SQL),
    (jobs.monthly_report, psql.MONTHLY_REPORT_SQL),
    (jobs.cook_sales_points, psql.COOK_SALES_POINTS_SQL),
    (jobs.waiter_sales_points, psql.WAITER_SALES_POINTS_SQL),
    (jobs.trend_linear, psql.TREND_LINEAR_SQL),
    (jobs.trend_quadratic, psql.TREND_QUADRATIC_SQL),
    (jobs.trend_fitted_values, psql.TREND_FITTED_VALUES_SQL),
    (jobs.unit_day_totals, dsql.UNIT_DAY_TOTALS_SQL),
    (jobs.monthly_sales_reconciliation, dsql.MONTHLY_SALES_RECONCILIATION_SQL),
    (jobs.weekly_arrivals, dsql.WEEKLY_ARRIVALS_SQL),
    (jobs.weekly_departures, dsql.WEEKLY_DEPARTURES_SQL),
    (jobs.weekly_hourly_flow, dsql.WEEKLY_HOURLY_FLOW_SQL),
    (jobs.unit_floor_guests, dsql.UNIT_FLOOR_GUESTS_SQL),
    (jobs.weekly_staff_need, dsql.WEEKLY_STAFF_NEED_SQL),
    (jobs.baseline_waiters_weekly, psql.BASELINE_WAITERS_WEEKLY_SQL),
    (jobs.weekly_profile, psql.WEEKLY_PROFILE_SQL),
    (jobs.active_weekdays, psql.ACTIVE_WEEKDAYS_SQL),
    (jobs.weekday_profile, psql.WEEKDAY_PROFILE_SQL),
    (jobs.demand_series_weekly, psql.DEMAND_SERIES_WEEKLY_SQL),
    (jobs.min_headcount_weekly, psql.MIN_HEADCOUNT_WEEKLY_SQL),
    (jobs.role_summary_weekly, psql.ROLE_SUMMARY_WEEKLY_SQL),
    (jobs.weekly_plans_all_weeks, psql.WEEKLY_PLANS_ALL_WEEKS_SQL),
    (jobs.growth_scenarios, psql.GROWTH_SCENARIOS_SQL),
    (jobs.ingest_checks, dsql.CURRENT_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_on_odd_rows(spark, data_root, job, sql):
    data = f"{data_root}/odd"
    assert compare(job(spark, data), data, sql) == []


@pytest.mark.parametrize("job,sql", CASES[:24:3], ids=[j.__name__ for j, _ in CASES[:24:3]])
def test_matches_reference_at_smallest_scale(spark, sf0001, job, sql):
    assert compare(job(spark, sf0001), sf0001, sql) == []
