"""Boundary cases of the staffing rules and percentiles."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import checks_df, units_df
from staffline.functions.money import ceil_div, decimal_lit
from staffline.functions.quantile import ceil_quantile
from staffline.functions.staff import cooks_for, waiters_for
from staffline.operators import checks as ck
from staffline.operators import demand as dm
from staffline.sources.tables import units_dimension


def test_waiters(spark):
    df = spark.createDataFrame([(p,) for p in (0, 14, 15, 16, 30, 31)], "people long")
    assert [r.w for r in df.select(waiters_for("people").alias("w")).collect()] == [1, 1, 1, 2, 2, 3]


def test_cooks(spark):
    values = (-2, 0, 1, 2, 7, 8, 18, 19, 33, 34)
    df = spark.createDataFrame([(d,) for d in values], "dishes long")
    got = [r.c for r in df.select(cooks_for("dishes").alias("c")).collect()]
    assert got == [None, 0, 0, 1, 1, 2, 2, 3, 3, 4]


def test_exact_ceilings(spark):
    df = spark.createDataFrame([(Decimal("850.00"),), (Decimal("-260.00"),), (Decimal("850.01"),), (None,)],
                               T.StructType([T.StructField("s", T.DecimalType(18, 2))]))
    got = [r.d for r in df.select(ceil_div(F.col("s") * decimal_lit("1.1"), 85).alias("d")).collect()]
    assert got == [11, -3, 12, None]
    got = [r.d for r in df.select(ceil_div("s", 130).alias("d")).collect()]
    assert got == [7, -2, 7, None]


def test_price_band_and_growth(spark):
    day = dt.date(2020, 8, 31)
    rows = [(1, 1, day, "11:59", "12:30", "T1", 10, 850), (2, 1, day, "12:00", "12:30", "T2", 10, 850)]
    units = units_dimension(units_df(spark, [(1, "standard", "North 1", None)]))
    covers = dm.stay_covers(dm.sales_by_stay(checks_df(spark, rows)).join(units, "unit_id"))
    assert {r.open_hour: r.dishes for r in covers.collect()} == {11: 10, 12: 7}
    morning = checks_df(spark, [(1, 1, day, "08:00", "08:30", "T1", 10, 850)])
    arrivals = dm.weekly_arrivals(morning, decimal_lit("1.1")).collect()
    assert [r.dishes for r in arrivals] == [11]


def test_percentile_interpolation_and_noise(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 1, 1, 21)] + [(2, v) for v in [1] * 19 + [21]]
                               + [(3, None)], "g int, v long")
    got = {r.g: r.q for r in df.groupBy("g").agg(ceil_quantile("v", 0.95).alias("q")).collect()}
    assert got == {1: 18, 2: 2, 3: None}


def test_year_edge_of_iso_week(spark):
    rows = [(1, 1, dt.date(2021, 1, 1), "10:00", "11:00", "T1", 10, 100),
            (2, 1, dt.date(2020, 12, 31), "10:00", "11:00", "T1", 10, 100)]
    checks = checks_df(spark, rows)
    assert [r.check_id for r in ck.in_week(checks, 2020, 53).collect()] == [2]
    assert [r.check_id for r in ck.in_week(checks, 2021, 53).collect()] == [1]


def test_latest_version_wins_and_copies_count_once(spark):
    day = dt.date(2019, 5, 1)
    t0, t1 = dt.datetime(2019, 5, 2), dt.datetime(2019, 6, 9)
    rows = [
        (7, 1, day, "10:00", "11:00", "T1", 10, 100, t0),
        (7, 1, day, "10:00", "11:00", "T1", 10, 100, t0),
        (7, 2, day, "10:00", "11:30", None, None, -100, t1),
        (8, 1, day, None, None, "", 0, None, t0),
    ]
    current = {r.check_id: r for r in ck.current_versions(checks_df(spark, rows)).collect()}
    assert len(current) == 2 and current[7].unit_id == 2 and current[7].net_sales == Decimal("-100.00")
    units = units_df(spark, [(1, "cafe", "A", None)])
    listed = ck.current_listed(checks_df(spark, rows), units).collect()
    assert [r.check_id for r in listed] == [8]
    channel = ck.with_channel(checks_df(spark, rows[3:])).collect()[0].channel
    assert channel == "takeaway"


@pytest.mark.parametrize("table,tip,expected", [
    ("T1", 10, "dine_in"), ("", 10, "dine_in"), (None, 10, "takeaway"),
    ("T1", None, "takeaway"), ("T1", 0, "takeaway"), ("T1", 7.75, "takeaway"),
])
def test_channel(spark, table, tip, expected):
    day = dt.date(2019, 5, 1)
    df = checks_df(spark, [(1, 1, day, "10:00", "11:00", table, tip, 100)])
    assert ck.with_channel(df).collect()[0].channel == expected


def test_current_facts_are_the_facts_of_the_current_versions(spark, data_root):
    from staffline.sources import tables as tb

    checks = tb.scan_checks(spark, f"{data_root}/odd")
    cols = ["check_id", *ck.STAY_FACTS]
    by_hash = ck.current_facts(checks).select(*cols).collect()
    by_window = ck.stay_facts(ck.current_versions(checks)).select(*cols).collect()
    assert sorted(map(tuple, by_hash), key=repr) == sorted(map(tuple, by_window), key=repr)
    assert len(by_hash) == checks.select("check_id").distinct().count()
