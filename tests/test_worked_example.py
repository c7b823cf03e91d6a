"""The eight-check worked example through every stage of the staffing model."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import units_df, worked_checks
from staffline.operators import demand as dm
from staffline.params import MONTHLY
from staffline.plans import monthly as mp
from staffline.plans import weekly as wp
from staffline.plans.common import cover
from staffline.sources.tables import units_dimension

MARCH = dt.date(2019, 3, 4)
MONDAY = dt.date(2020, 8, 31)


@pytest.fixture(scope="module")
def units(spark):
    return units_dimension(units_df(spark, [(1, "standard", "North 1", "standard")]))


def test_stay_buckets(spark, units):
    buckets = dm.stay_covers(dm.sales_by_stay(worked_checks(spark, MARCH)).join(units, "unit_id"))
    got = {
        (r.open_hour, r.close_hour): (r.floor_sales, r.sales, r.dishes, r.guests)
        for r in buckets.collect()
    }
    D = Decimal
    assert got == {
        (8, 8): (D("850.00"), D("850.00"), 10, 10),
        (8, 9): (D("850.00"), D("850.00"), 10, 10),
        (9, 9): (D("850.00"), D("850.00"), 10, 10),
        (12, 13): (None, D("1300.00"), 10, None),
        (13, 13): (None, D("390.00"), 3, None),
        (19, 20): (D("5200.00"), D("5200.00"), 40, 40),
        (21, 21): (None, D("-260.00"), -2, None),
    }


def test_occupancy_and_staff(spark, units):
    need = dm.staff_need(worked_checks(spark, MARCH), units)
    got = Counter(
        (r.hour, r.dishes, r.guests_in, r.guests_out, int(r.sales), r.people, r.waiters, r.cooks)
        for r in need.collect()
    )
    assert got == Counter({
        (8, 10, 10, 10, 850, 19, 2, 2): 2,
        (9, 10, 10, 10, 850, 19, 2, 2): 2,
        (12, 10, 0, 0, 0, 0, 1, 2): 1,
        (13, 3, 0, 0, 390, 0, 1, 1): 1,
        (13, 10, 0, 0, 1300, 0, 1, 2): 1,
        (19, 40, 40, 0, 0, 34, 3, 4): 1,
        (20, 40, 0, 40, 5200, 40, 3, 4): 1,
        (21, -2, 0, 0, -260, 0, 1, None): 1,
    })


def _series(covered):
    return {(r.month, r.role): (list(r.demand), r.headcount) for r in covered.collect()}


def test_march_plan(spark, units):
    need = mp.monthly_need(worked_checks(spark, MARCH), units)
    covered = cover(mp.monthly_profile(need, units, baseline=False), MONTHLY, by=("month",))
    got = _series(covered)
    assert got[(3, "waiters")] == ([0, 2, 2, 0, 0, 1, 1, 0, 0, 0, 0, 0, 3, 3, 1], 5)
    assert got[(3, "cooks")] == ([0, 2, 2, 0, 0, 2, 2, 0, 0, 0, 0, 0, 4, 4, 0], 6)
    assert {k: v[1] for k, v in got.items() if k[0] != 3} == {
        (m, r): 0 for m in range(1, 13) if m != 3 for r in ("waiters", "cooks")
    }
    split = {
        (r.role, r.shift_id): r.headcount
        for r in covered.where(F.col("month") == 3)
        .select("role", F.inline(F.arrays_zip("shift_ids", "headcounts").alias("z")))
        .withColumnRenamed("shift_ids", "shift_id").withColumnRenamed("headcounts", "headcount")
        .collect() if r.headcount
    }
    assert split == {("waiters", "h1"): 2, ("waiters", "h8"): 3, ("cooks", "h1"): 2, ("cooks", "h8"): 4}


def test_weekly_flow(spark):
    week = worked_checks(spark, MONDAY)
    g = F.lit(Decimal("1"))
    arrivals = {r.hour: (r.dishes, r.guests_in) for r in dm.weekly_arrivals(week, g).collect()}
    departures = {r.hour: r.guests_out for r in dm.weekly_departures(week, g).collect()}
    flow = {r.hour: r.guests_out for r in dm.hourly_flow(week, g).collect()}
    assert arrivals == {8: (20, 20), 9: (10, 10), 12: (10, 0), 13: (3, 0), 19: (40, 40), 21: (-2, 0)}
    assert departures == {8: 10, 9: 20, 13: 0, 20: 40, 21: 0}
    assert flow == {8: 10, 9: 20, 12: None, 13: 0, 19: None, 21: 0}


def test_weekly_and_monday_plans(spark, units):
    covered = wp.covered_week(worked_checks(spark, MONDAY), units, 2020, 36)
    rows = covered.select("day", "role", F.inline(F.arrays_zip("shift_ids", "headcounts"))).collect()
    plans = {}
    for r in rows:
        if r.headcounts:
            plans.setdefault(r.day, {})[(r.role, r.shift_ids)] = r.headcounts
    expected = {("waiters", "h1"): 2, ("waiters", "h7"): 3, ("cooks", "h1"): 2, ("cooks", "h7"): 4}
    assert plans == {"week": expected, "Monday": expected}


def test_unit_without_checks_plans_zero(spark):
    units = units_dimension(units_df(spark, [(1, "standard", "North 1", None), (2, "cafe", "South 2", "cafe")]))
    need = mp.monthly_need(worked_checks(spark, MARCH), units)
    covered = cover(mp.monthly_profile(need, units, baseline=False), MONTHLY, by=("month",))
    totals = {(r.unit_id, r.role): r.total for r in covered.groupBy("unit_id", "role").agg(
        F.sum("headcount").alias("total")).collect()}
    assert totals[(2, "waiters")] == 0 and totals[(2, "cooks")] == 0
    assert covered.where("unit_id = 2").count() == 24
    assert covered.where("unit_id = 2").select(F.size("demand")).distinct().collect()[0][0] == 13
    wk = wp.covered_week(worked_checks(spark, MONDAY), units, 2020, 36)
    assert {r.day for r in wk.where("unit_id = 2").collect()} == {"week"}
