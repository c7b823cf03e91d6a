"""Cheapest rosters against trying all of them. Demands are made up for the tests."""

import random
from functools import cache

import pytest

from staffline import jobs
from staffline.operators.rosters import cheapest_roster

STANDARD = [(0, 7, 8), (1, 8, 8), (2, 9, 8), (3, 10, 8), (4, 10, 7), (5, 11, 7), (6, 12, 7), (7, 13, 7), (8, 14, 7)]


def _best(demand, shifts):
    """Hours and people of the best roster: every choice at the first hour that is short."""

    @cache
    def best(left):
        hour = next((h for h, need in enumerate(left) if need > 0), None)
        if hour is None:
            return 0, 0
        found = []
        for first, last, paid in shifts:
            if first <= hour <= last:
                hours, people = best(tuple(n - (first <= h <= last) for h, n in enumerate(left)))
                found.append((hours + paid, people + 1))
        return min(found)

    return best(tuple(demand))


def test_equals_the_best_of_all_rosters():
    rng = random.Random(9)
    for _ in range(150):
        hours = rng.randrange(1, 8)
        demand = [rng.choice([0, 0, 1, 1, 2, 3]) for _ in range(hours)]
        shifts = [(a, min(hours - 1, a + rng.randrange(1, 5)), rng.randrange(1, 9)) for a in range(hours)] + [(0, hours - 1, 9)]
        assert cheapest_roster(demand, shifts) == _best(demand, shifts), (demand, shifts)


def test_worked_day():
    demand = [1, 1, 2, 2, 3, 5, 6, 4, 2, 2, 3, 4, 5, 3, 1]
    assert cheapest_roster(demand, STANDARD)[0] == 72
    assert cheapest_roster(demand, STANDARD + [(h, h + 3, 4) for h in range(12)]) == (50, 10)
    assert cheapest_roster([0] * 15, STANDARD) == (0, 0)
    with pytest.raises(ValueError, match="no covering shift"):
        cheapest_roster([1, 1], [(0, 0, 1)])


def test_savings_follow_from_the_monthly_demand(spark, sf0001):
    rows = jobs.part_time_savings(spark, sf0001).collect()
    demand = {(r["unit_id"], r["month"], r["role"]): r for r in jobs.demand_series_monthly(spark, sf0001).collect()}
    assert len(rows) == len(demand)
    for r in rows:
        own = demand[r["unit_id"], r["month"], r["role"]]
        cafe = own["first_hour"] == 9
        usual = [(a - 2, b - 2, paid) for a, b, paid in STANDARD[2:]] if cafe else STANDARD
        assert r["usual_hours"] == cheapest_roster(own["demand"], usual)[0]
        assert r["saved_hours"] == r["usual_hours"] - r["mixed_hours"] >= 0
        assert 4 * r["mixed_headcount"] <= r["mixed_hours"] <= 8 * r["mixed_headcount"]
