"""Reports read back value by value, weekly versions, and approximate quantiles."""

import datetime as dt
import random

import numpy as np
import pytest

from builders import checks_df
from staffline.functions.quantile import approx_quantile
from staffline.operators import checks as ck
from staffline.sources.sinks import read_report, write_report


def test_report_text_reads_back_equal(spark, tmp_path):
    # Made-up names with everything that CSV treats specially.
    texts = ["", None, " lead", "trail ", 'say "hi"', "a,b", "two\nlines", "caf\u00e9", '""']
    report = spark.createDataFrame(list(enumerate(texts)), "id int, name string")
    write_report(report, f"{tmp_path}/report")
    back = {r["id"]: r["name"] for r in read_report(spark, f"{tmp_path}/report", report.schema).collect()}
    assert back == dict(enumerate(texts))


def test_checks_moved_into_or_out_of_a_week_count_where_they_are_now(spark):
    inside, outside = dt.date(2019, 3, 6), dt.date(2019, 5, 8)
    landed = [dt.datetime(2019, 3, 7) + dt.timedelta(days=k) for k in range(90)]
    row = lambda check, day, at: (check, 1, day, "12:00", "13:00", "T1", 5, 100, landed[at])
    rows = [row(1, inside, 0), row(1, inside, 70), row(2, inside, 1), row(2, outside, 65), row(3, outside, 0)]
    rows += [row(3, inside, 80), row(4, outside, 66)]
    checks = checks_df(spark, rows)
    want = ck.in_week(ck.current_versions(checks), 2019, 10)
    got = ck.current_in_week(checks, 2019, 10)
    assert sorted(r["check_id"] for r in got.collect()) == [1, 3]
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    facts = ck.current_facts_in_week(checks, 2019, 10)
    assert sorted(r["check_id"] for r in facts.collect()) == [1, 3]
    assert ck.current_in_week(checks, 2019, 53).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 99, 100, 101, 399, 1500, 20000])
def test_approximate_quantile_stays_in_the_band(spark, size):
    rng = random.Random(size)
    values = [rng.paretovariate(1.2) for _ in range(size)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    got = frame.agg(approx_quantile("v", 0.95).alias("q")).first()["q"]
    assert np.quantile(values, 0.94) - 1e-9 <= got <= np.quantile(values, 0.96) + 1e-9
