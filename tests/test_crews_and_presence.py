"""Crew sizes, and open checks counted at every moment. All rows are made up for the tests."""

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest

from staffline import jobs
from staffline.operators.presence import hourly_peaks


def _enough(crew, needs, work_days):
    """Whether a crew can fill all days: the people with most days left work first."""
    left = [work_days] * crew
    for need in needs:
        if need > sum(n > 0 for n in left):
            return False
        left = sorted(left, reverse=True)
        left = [n - 1 for n in left[:need]] + left[need:]
    return True


@pytest.mark.parametrize("work_days", [1, 5, 6, 7])
def test_the_crew_formula_is_the_fewest_people_that_can_do_it(work_days):
    for needs in product([0, 2, 5], [3], [0, 4], [1], [5, 9], [2], [0, 5]):
        crew = max(max(needs), -(-sum(needs) // work_days))
        assert _enough(crew, needs, work_days) and not _enough(crew - 1, needs, work_days)


def test_crews_follow_from_the_weekday_plans(spark, sf0001):
    crews = jobs.crew_size(spark, sf0001).where("year = 2020 and iso_week in (1, 36, 53)").collect()
    for week in (1, 36, 53):
        needs = defaultdict(list)
        for r in jobs.min_headcount_weekly(spark, sf0001, 2020, week).collect():
            needs[r["unit_id"], r["role"]] += [r["headcount"]] if r["day"] != "week" else [0]
        found = {(r["unit_id"], r["role"]): tuple(r)[4:] for r in crews if r["iso_week"] == week}
        assert found == {k: (sum(n), max(n), max(max(n), -(-sum(n) // 6))) for k, n in needs.items()}


def _at(clock, day=1):
    return dt.datetime(2020, 3, day, *map(int, clock.split(":")))


def test_peaks_of_open_checks(spark):
    visits = [("12:10", "13:00"), ("13:00", "13:30"), ("13:10", "15:00"), ("13:30", "13:40"), ("9:00", "9:00"), ("9:30", "9:10")]
    rows = [(1, _at(a), _at(b), "T1", 5) for a, b in visits]
    rows += [(1, _at("23:30"), _at("0:20", 2), "T1", 5), (1, _at("8:00", 3), _at("8:01", 4), "T1", 5), (2, _at("12:00"), _at("13:00"), None, 5)]
    rows += [(1, _at("8:00", 3), None, "T1", 5)]
    checks = spark.createDataFrame(rows, "unit_id long, opened_at timestamp_ntz, closed_at timestamp_ntz, table_id string, tip int")
    found = {(r["slot"].day, r["slot"].hour): r["peak"] for r in hourly_peaks(checks).collect()}
    assert found == {(1, 12): 1, (1, 13): 2, (1, 14): 1, (1, 23): 1, (2, 0): 1}


def test_measured_occupancy_counts_every_minute(spark, sf0001):
    """Against counting the open checks of every hour at each opening in it."""
    checks = jobs.listed_unit_checks(spark, sf0001).join(jobs.check_channel(spark, sf0001).drop("unit_id"), "check_id")
    checks = checks.where("channel = 'dine_in' and opened_at < closed_at and closed_at <= opened_at + interval 24 hours")
    open_checks, peaks = defaultdict(list), defaultdict(dict)
    for r in checks.select("unit_id", "opened_at", "closed_at").collect():
        slot = r["opened_at"].replace(minute=0, second=0, microsecond=0)
        while slot < r["closed_at"]:
            open_checks[r["unit_id"], slot].append((max(slot, r["opened_at"]), r["closed_at"]))
            slot += dt.timedelta(hours=1)
    for (unit, slot), spans in open_checks.items():
        peaks[unit, slot.month][slot] = max(sum(a <= at < b for a, b in spans) for at, _ in spans)
    rows = jobs.measured_occupancy(spark, sf0001).collect()
    hours = defaultdict(set)
    for r in rows:
        hours[r["unit_id"]].add(r["hour"])
    for r in rows:
        own = {slot: peak for slot, peak in peaks[r["unit_id"], r["month"]].items() if slot.hour in hours[r["unit_id"]]}
        days, found = len({slot.date() for slot in own}), [p for slot, p in own.items() if slot.hour == r["hour"]]
        assert r["days"] == days and r["most_open"] == (max(found, default=0) if days else None)
        assert r["mean_open"] == (pytest.approx(sum(found) / days) if days else None)
    profile = jobs.monthly_profile(spark, sf0001).select("unit_id", "month", "hour", "waiters")
    assert {tuple(r) for r in profile.collect()} == {(r["unit_id"], r["month"], r["hour"], r["waiters"]) for r in rows}
