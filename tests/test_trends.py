"""Least-squares fits against closed-form cases and numpy."""

import random

import numpy as np
import pytest

from staffline.operators import trends as tr


def _points(spark, rows):
    return spark.createDataFrame(rows, "series string, unit_id long, month int, x double, y long")


def test_worked_fits(spark):
    pts = _points(spark, [("s", i, 1, float(x), y) for i, (x, y) in enumerate([(1, 2), (2, 3), (3, 6), (4, 11)])])
    lin = tr.linear_fit(pts).collect()[0]
    quad = tr.quadratic_fit(pts).collect()[0]
    assert lin.n == 4 and lin.slope == pytest.approx(3) and lin.intercept == pytest.approx(-2)
    assert (quad.a, quad.b, quad.c) == pytest.approx((3, -2, 1))


def test_against_numpy_and_degenerate_series(spark):
    rng = random.Random(3)
    rows = [("r", i, 1, rng.uniform(100, 900), rng.randint(1, 12)) for i in range(60)]
    rows += [("flat_x", 1, 1, 5.0, 1), ("flat_x", 2, 1, 5.0, 3), ("two_x", 1, 1, 1.0, 1),
             ("two_x", 2, 1, 2.0, 3), ("flat_y", 1, 1, 1.0, 2), ("flat_y", 2, 1, 2.0, 2),
             ("nulls", 1, 1, None, 2)]
    pts = _points(spark, rows)
    lin = {r.series: r for r in tr.linear_fit(pts).collect()}
    quad = {r.series: r for r in tr.quadratic_fit(pts).collect()}
    xs = np.array([r[3] for r in rows if r[0] == "r"])
    ys = np.array([r[4] for r in rows if r[0] == "r"], dtype=float)
    slope, intercept = np.polyfit(xs, ys, 1)
    c, b, a = np.polyfit(xs, ys, 2)
    assert (lin["r"].slope, lin["r"].intercept) == pytest.approx((slope, intercept))
    assert lin["r"].r2 == pytest.approx(np.corrcoef(xs, ys)[0, 1] ** 2)
    assert (quad["r"].a, quad["r"].b, quad["r"].c) == pytest.approx((a, b, c), rel=1e-6)
    assert lin["flat_x"].slope is None and lin["flat_x"].r2 is None
    assert lin["two_x"].slope == pytest.approx(2) and quad["two_x"].a is None
    assert lin["flat_y"].slope == pytest.approx(0) and lin["flat_y"].r2 is None
    assert lin["nulls"].n == 0 and lin["nulls"].slope is None and quad["nulls"].a is None


def test_fitted_value_laws(spark):
    rng = random.Random(5)
    rows = [("s", i, 1, rng.uniform(0, 50), rng.randint(0, 9)) for i in range(40)]
    pts = _points(spark, rows)
    fitted = tr.fitted_values(pts, tr.fits(pts)).collect()
    res_lin = [r.y - r.fit_linear for r in fitted]
    res_quad = [r.y - r.fit_quadratic for r in fitted]
    assert sum(res_lin) == pytest.approx(0, abs=1e-6)
    assert sum(v * v for v in res_quad) <= sum(v * v for v in res_lin) + 1e-9
