"""The shift cover: minimal, feasible and equal to brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from staffline.operators.shifts import cover_shifts
from staffline.params import DEFAULT, MONTHLY, WEEKLY

PROFILES = [(MONTHLY, "standard"), (MONTHLY, "cafe"), (WEEKLY, "standard"), (WEEKLY, "cafe")]


def _matrix(horizon, profile):
    p = DEFAULT.profile(horizon, profile)
    hours = list(range(p.open_from, p.open_to + 1))
    shifts = DEFAULT.shift_hours(horizon, profile)
    return np.array([[1 if a <= h <= b else 0 for _, a, b in shifts] for h in hours])


def _brute_force(matrix, demand):
    """Least total over all splits with at most max(demand) people per shift."""
    top = max(demand)
    best = None
    for x in itertools.product(range(top + 1), repeat=matrix.shape[1]):
        if best is not None and sum(x) >= best:
            continue
        if np.all(matrix @ np.array(x) >= demand):
            best = sum(x)
    return best or 0


def _run(spark, cases):
    schema = T.StructType([
        T.StructField("case", T.IntegerType()),
        T.StructField("profile", T.StringType()),
        T.StructField("demand", T.ArrayType(T.LongType())),
    ])
    return spark.createDataFrame(cases, schema)


@pytest.mark.parametrize("horizon,profile,demand,split,total", [
    (MONTHLY, "standard", [1] * 15, [1, 0, 0, 0, 0, 0, 0, 0, 1], 2),
    (MONTHLY, "standard", [1, 1, 2, 2, 3, 5, 6, 4, 2, 2, 3, 4, 5, 3, 1], [1, 0, 1, 1, 0, 2, 1, 0, 4], 10),
    (MONTHLY, "cafe", [1, 2, 2, 4, 4, 3, 2, 2, 3, 3, 2, 1, 1], [1, 1, 0, 2, 0, 0, 2], 6),
    (WEEKLY, "standard", [2, 2, 2, 3, 5, 5, 3, 2, 2, 3, 4, 4, 2], [2, 0, 1, 0, 2, 0, 4], 9),
    (WEEKLY, "cafe", [1, 2, 4, 5, 3, 2, 2, 2, 1], [5, 0], 5),
])
def test_worked_cases(spark, horizon, profile, demand, split, total):
    out = cover_shifts(_run(spark, [(0, profile, demand)]), horizon).collect()[0]
    assert list(out.headcounts) == split
    assert out.headcount == total


@pytest.mark.parametrize("horizon,profile", PROFILES)
def test_random_demand_is_feasible_and_minimal(spark, horizon, profile):
    rng = random.Random(hash((horizon, profile)) % 1000)
    matrix = _matrix(horizon, profile)
    n_hours = matrix.shape[0]
    cases = [(i, profile, [rng.choice([0, 0, 1, 2]) for _ in range(n_hours)]) for i in range(25)]
    cases.append((len(cases), profile, [0] * n_hours))
    out = {r.case: r for r in cover_shifts(_run(spark, cases), horizon).collect()}
    for case, _, demand in cases:
        r = out[case]
        x = np.array(r.headcounts)
        assert (x >= 0).all()
        assert np.all(matrix @ x >= np.array(demand)), (demand, list(x))
        assert r.headcount == x.sum() == _brute_force(matrix, demand), demand


def test_row_order_and_partitions_do_not_matter(spark):
    rng = random.Random(7)
    cases = [(i, "standard", [rng.randint(0, 6) for _ in range(15)]) for i in range(200)]
    a = {r.case: tuple(r.headcounts) for r in cover_shifts(_run(spark, cases), MONTHLY).collect()}
    shuffled = list(reversed(cases))
    df = _run(spark, shuffled).repartition(7)
    b = {r.case: tuple(r.headcounts) for r in cover_shifts(df, MONTHLY).collect()}
    assert a == b


def test_uncovered_hour_with_demand_fails(spark):
    from dataclasses import replace

    from staffline.params import Profile

    # A made-up profile whose service runs two hours past its last shift.
    narrow = Profile(WEEKLY, "cafe", 10, 19, DEFAULT.profile(WEEKLY, "cafe").stay_rate, ("h3", "h4"))
    params = replace(DEFAULT, profiles=(*[p for p in DEFAULT.profiles if p.profile != "cafe" or p.horizon != WEEKLY], narrow))
    df = _run(spark, [(0, "cafe", [1] * 9 + [2])])
    with pytest.raises(Exception, match="no covering shift"):
        cover_shifts(df, WEEKLY, params).collect()
    ok = _run(spark, [(0, "cafe", [1] * 8 + [0, 0])])
    assert cover_shifts(ok, WEEKLY, params).collect()[0].headcount == 1
