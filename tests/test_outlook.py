"""Jobs that look ahead of the plans and back at them, against plain Python.

All checks and restaurants built here are made up for the tests.
"""

import datetime as dt
import itertools
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import checks_df, units_df
from staffline import jobs
from staffline.operators.shifts import paid_hours
from staffline.params import DEFAULT, MONTHLY
from staffline.plans.coming import coming_week_shifts, unit_growth
from staffline.plans.formats import FormatRules
from staffline.plans.issued import issued_and_current, last_date
from staffline.sources.tables import load_shift_codes, load_units, scan_checks


def _units(spark, *rows):
    return units_df(spark, rows).withColumn("profile", F.lit("standard"))


def _heads(frame, *columns):
    return {tuple(r[c] for c in columns): r["headcount"] for r in frame.collect()}


def test_last_date_of_every_week(spark):
    last = {}
    for n in range((dt.date(2036, 1, 1) - dt.date(2000, 1, 1)).days):
        day = dt.date(2000, 1, 1) + dt.timedelta(days=n)
        last[day.year, day.isocalendar()[1]] = day
    weeks = spark.createDataFrame([(*k, v) for k, v in last.items()], "year int, week int, day date")
    assert weeks.where(last_date(F.col("year"), F.col("week")) != F.col("day")).count() == 0


def test_fewest_paid_hours(spark):
    shifts = DEFAULT.pattern.shifts()
    on_duty = np.array([[first <= hour <= last for hour in range(7, 22)] for _, first, last in shifts], int)
    rosters = np.array(list(itertools.product(range(3), repeat=len(shifts))))
    staffed, total = rosters @ on_duty, rosters.sum(axis=1)
    long = rosters[:, : DEFAULT.pattern.long_shifts].sum(axis=1)
    rng = np.random.default_rng(3)
    demands = [[1, 1, 2, 2, 3, 5, 6, 4, 2, 2, 3, 4, 5, 3, 1], *rng.integers(0, 3, (60, 15)).tolist()]
    series = spark.createDataFrame(
        [(i, "standard", d) for i, d in enumerate(demands)], "unit_id long, profile string, demand array<long>"
    )
    rows = {(r["unit_id"], r["shift_hours"]): r for r in paid_hours(series, MONTHLY, keep=("unit_id",)).collect()}
    assert (rows[0, 8]["least_headcount"], rows[0, 7]["least_headcount"]) == (2, 8)
    for i, demand in enumerate(demands[1:], 1):
        enough = (staffed >= demand).all(axis=1)
        fewest = total[enough].min()
        least_long = long[enough & (total == fewest)].min()
        assert rows[i, 8]["least_headcount"] == least_long
        assert rows[i, 7]["least_headcount"] == fewest - least_long
        assert rows[i, 8]["headcount"] + rows[i, 7]["headcount"] == fewest
        assert rows[i, 8]["least_paid_hours"] == 8 * least_long


def test_issued_plan_keeps_late_news_out(spark, sf0001):
    day = dt.date(2020, 9, 2)  # a Wednesday; its week is issued on Tuesday the 8th
    issue = dt.datetime(2020, 9, 8)
    before = issue - dt.timedelta(seconds=1)
    big, small = 40_000, 850
    rows = [
        (1, 1, day, "13:00", "14:30", "T", 5, small, before),
        (1, 1, day, "13:00", "14:30", "T", 5, small, before),  # a copy
        (1, 1, day, "13:00", "14:30", "T", 5, big, issue),  # restated too late
        (2, 2, day, "13:00", "14:30", "T", 5, big, before),
        (2, 2, day + dt.timedelta(days=7), "13:00", "14:30", "T", 5, big, issue),  # moved a week later
        (3, 9, day, "13:00", "14:30", "T", 5, big, before),  # not listed
    ]
    units = _units(spark, (1, "f", "a", None), (2, "f", "b", None), (3, "f", "c", None))
    found = {
        (r["iso_week"], r["unit_id"]): (r["issued_headcount"], r["current_headcount"])
        for r in issued_and_current(checks_df(spark, rows), units).where("role = 'waiters'").collect()
    }
    assert found[36, 1][0] == 1 < found[36, 1][1]
    assert found[36, 2][0] > 1 and found[36, 2][1] == 0
    assert found[37, 2][0] == found[37, 2][1] == found[36, 2][0]
    assert found[36, 3] == found[37, 3] == (0, 0)

    key = ["year", "iso_week", "unit_id", "role"]
    every = _heads(jobs.weekly_plans_all_weeks(spark, sf0001), *key)
    current = jobs.issued_weekly_plans(spark, sf0001).withColumnRenamed("current_headcount", "headcount")
    assert every.items() <= _heads(current, *key).items()


def test_counted_versions_are_dealt_out_before_they_are_summed(spark, sf0001):
    units = load_units(spark, sf0001)
    plan = issued_and_current(scan_checks(spark, sf0001), units)._jdf.queryExecution().executedPlan().toString()
    lines = plan[: plan.index(" Window [")].splitlines()
    shuffle = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not [line for line in lines[shuffle:] if "Aggregate" in line]


def test_issued_plans_are_kept(spark, sf0001, tmp_path):
    store = str(tmp_path / "issued")
    first = jobs.issued_weekly_plans(spark, sf0001, store).collect()
    assert sorted(jobs.issued_weekly_plans(spark, sf0001, store).collect()) == sorted(first)
    stored = spark.read.parquet(store)
    assert stored.count() == len(first)
    jobs.issued_weekly_plans(spark, sf0001, store, reissue=((2020, 36),))
    again = spark.read.parquet(store)
    assert again.count() - len(first) == again.where("year = 2020 and iso_week = 36").count() / 2 > 0


def test_growth_rounds_halves_up(spark):
    monday = dt.date(2020, 9, 7)
    recent, before = monday - dt.timedelta(days=1), monday - dt.timedelta(days=365)
    rows = [(1, recent, 1125), (1, before, 1000), (2, recent, 5), (3, recent, -5), (3, before, 10)]
    facts = spark.createDataFrame(
        [(u, d, Decimal(s)) for u, d, s in rows], "unit_id long, business_date date, net_sales decimal(18,2)"
    )
    units = _units(spark, *[(i, "f", "n", None) for i in range(1, 5)])
    growth = {r["unit_id"]: float(r["growth"]) for r in unit_growth(facts, units, monday).collect()}
    assert growth == {1: 1.13, 2: 1, 3: 1, 4: 1}


def test_coming_week_is_last_years_week_with_growth(spark, sf0001, tmp_path):
    monday = dt.date(2020, 9, 7)
    plan = jobs.plan_coming_week(spark, sf0001, monday, str(tmp_path / "plans"))
    got = _heads(plan, "unit_id", "day", "role")
    assert _heads(jobs.plan_coming_week(spark, sf0001, monday, str(tmp_path / "plans")), "unit_id", "day", "role") == got
    growth = {r["unit_id"]: r["growth"] for r in plan.select("unit_id", "growth").distinct().collect()}
    for unit in sorted(growth)[:3]:
        week = jobs.min_headcount_weekly(spark, sf0001, 2019, 37, growth[unit]).where(F.col("unit_id") == unit)
        assert _heads(week, "unit_id", "day", "role") == {k: n for k, n in got.items() if k[0] == unit}

    checks = spark.read.parquet(f"{sf0001}/checks.parquet").where(F.col("business_date") < F.lit(monday))
    known = coming_week_shifts(checks, load_units(spark, sf0001), load_shift_codes(spark, sf0001), monday)
    known = known.groupBy("unit_id", "day", "role").agg(F.sum("headcount").alias("headcount"))
    assert _heads(known, "unit_id", "day", "role") == got
    with pytest.raises(ValueError, match="Monday"):
        jobs.plan_coming_week(spark, sf0001, dt.date(2020, 9, 8))


def test_own_formats(spark, sf0001):
    key = ["unit_id", "month", "role"]
    usual = _heads(jobs.min_headcount_monthly(spark, sf0001), *key)
    assert _heads(jobs.plan_own_formats(spark, sf0001, ()), *key) == usual
    detail = {r["unit_id"]: r["format_detail"] for r in load_units(spark, sf0001).collect()}
    name = next(d for d in detail.values() if d)
    # Guests spend so little that far more people are needed.
    rich = FormatRules(name, 7, 21, Decimal("0.84"), 15, 5, 5)
    own = _heads(jobs.plan_own_formats(spark, sf0001, (rich,)), *key)
    assert own.keys() == usual.keys()
    assert {k[0] for k in own if own[k] != usual[k]} <= {u for u, d in detail.items() if d == name}
    assert sum(own.values()) > sum(usual.values())
    with pytest.raises(Exception, match="no covering shift"):
        jobs.plan_own_formats(spark, sf0001, (FormatRules(name, 10, 12, Decimal("1"), 15, 85, 130),)).collect()


def test_backtest_against_plain_python(spark, sf0001):
    hours = {r["unit_id"]: (r["open_from"], r["open_to"]) for r in jobs.unit_profiles(spark, sf0001).collect() if r["horizon"] == MONTHLY}
    planned, tested = defaultdict(list), defaultdict(list)
    for r in jobs.hourly_staff_need(spark, sf0001).collect():
        first, last = hours[r["unit_id"]]
        if r["hour"] is None or not first <= r["hour"] <= last:
            continue
        for role in ("waiters", "cooks"):
            if r[role] is not None:
                by_year = {2019: planned, 2020: tested}.get(r["business_date"].year, defaultdict(list))
                by_year[r["unit_id"], r["business_date"].month, role, r["hour"]].append(r[role])
    expected = defaultdict(lambda: [0, 0, 0])
    for key, needs in tested.items():
        plan = math.ceil(round(float(np.quantile(planned[key], 0.95)), 9)) if planned[key] else 0
        sums = expected[key[:3]]
        sums[0] += len(needs)
        sums[1] += sum(n > plan for n in needs)
        sums[2] += sum(max(0, n - plan) for n in needs)
    got = {
        (r["unit_id"], r["month"], r["role"]): [r["need_rows"], r["short_rows"], r["short_people"]]
        for r in jobs.profile_backtest(spark, sf0001).collect()
    }
    assert got == expected


def test_new_units_follow_the_line_of_the_others(spark, sf0001):
    traded = {r["unit_id"] for r in jobs.listed_unit_checks(spark, sf0001).select("unit_id").distinct().collect()}
    points = defaultdict(dict)
    for r in jobs.monthly_report(spark, sf0001).collect():
        x = float(r["sales"]) / 4.33 / 1000 if r["role"] == "cooks" else r["floor_sales"] and float(r["floor_sales"]) / 1000
        if x is not None:
            points[r["role"]][r["unit_id"], r["month"]] = (x, r["headcount"])
    got = {(r["role"], r["unit_id"], r["month"]): r for r in jobs.new_unit_headcount(spark, sf0001).collect()}
    expected = {(role, *k) for role in points for k in points[role] if k[0] not in traded}
    assert got.keys() == expected and expected
    for role, of_role in points.items():
        slope, intercept = np.polyfit(*zip(*[p for k, p in of_role.items() if k[0] in traded], strict=True), 1)
        for k in (k for k in got if k[0] == role):
            estimate = intercept + slope * of_role[k[1:]][0]
            assert got[k]["estimate"] == pytest.approx(estimate)
            assert got[k]["headcount"] == max(0, math.ceil(round(estimate, 9)))
