"""Laws of the plans, summaries and reports, whose shift split is open: the
totals, the coverage of every service hour and the written outputs."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staffline import jobs
from staffline.params import MONTHLY, WEEKLY
from staffline.plans import monthly as mp
from staffline.plans import weekly as wp
from staffline.plans.common import cover, min_headcount
from staffline.sources import tables as tb
from staffline.operators import checks as ck


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def _inputs(spark, data):
    current = ck.current_versions(tb.scan_checks(spark, data))
    return current, tb.load_units(spark, data), tb.load_shift_codes(spark, data)


def test_monthly_plan_totals_summaries_and_cover(spark, data, tmp_path):
    current, units, labels = _inputs(spark, data)
    paths = mp.write_monthly_plan(spark, current, units, labels, str(tmp_path / "plan"))
    plan = spark.read.parquet(paths["plan"])
    totals = plan.groupBy("unit_id", "month", "role").agg(F.sum("headcount").alias("headcount"))
    expected = jobs.min_headcount_monthly(spark, data)
    assert _rows(totals, "unit_id", "month", "role", "headcount") == _rows(
        expected, "unit_id", "month", "role", "headcount")
    assert plan.where(F.col("headcount") < 0).count() == 0
    assert _rows(spark.read.parquet(paths["role_summary"]), "profile", "role", "month", "headcount") == _rows(
        jobs.role_summary_monthly(spark, data), "profile", "role", "month", "headcount")
    assert _rows(spark.read.parquet(paths["unit_summary"]), "*") == _rows(
        jobs.unit_shift_summary_monthly(spark, data), "unit_id", "role", "start_label", "end_label",
        "month", "headcount")
    slack = jobs.shift_plan_slack(spark, data)
    assert slack.where(F.col("slack") < 0).count() == 0
    assert slack.where(F.col("staffed") - F.col("demand") != F.col("slack")).count() == 0


def test_weekly_plans_totals_and_summaries(spark, data, tmp_path):
    current, units, labels = _inputs(spark, data)
    paths = wp.write_weekly_plan(spark, current, units, labels, str(tmp_path / "week"))
    heads = jobs.min_headcount_weekly(spark, data)
    plan = spark.read.parquet(paths["plan"])
    week_totals = plan.groupBy("unit_id", "role").agg(F.sum("headcount"))
    assert _rows(week_totals, "*") == _rows(heads.where(F.col("day") == "week"), "unit_id", "role", "headcount")
    days = spark.read.parquet(paths["weekday_plan"])
    day_totals = days.groupBy("unit_id", "weekday", "role").agg(F.sum("headcount"))
    assert _rows(day_totals, "*") == _rows(heads.where(F.col("day") != "week"), "unit_id", "day", "role", "headcount")
    summary = spark.read.parquet(paths["weekday_summary"])
    assert _rows(summary.groupBy("unit_id", "role", "weekday").agg(F.sum("headcount")), "*") == _rows(
        day_totals.select("unit_id", "role", "weekday", "sum(headcount)"), "*")
    assert _rows(jobs.plan_weekday(spark, data), "unit_id", "weekday", "role", "headcount") != [] or days.count() == 0


def test_reports_follow_the_plans(spark, data):
    heads = jobs.min_headcount_weekly(spark, data).where(F.col("day") == "week")
    report = jobs.weekly_report(spark, data)
    assert _rows(report.groupBy("unit_id", "role").agg(F.sum("headcount")), "*") == _rows(
        heads, "unit_id", "role", "headcount")
    missing = report.where(F.col("start_label").isNull() | F.col("end_label").isNull())
    assert missing.where(F.col("shift_label").isNotNull()).count() == 0
    exported = {r.report: (r.rows, r.columns) for r in jobs.export_reports(spark, data).collect()}
    assert exported["weekly"] == (report.count(), len(report.columns))
    assert exported["weekday"][0] == jobs.weekday_report(spark, data).count()
    assert exported["monthly"][0] == jobs.monthly_report(spark, data).count()


def test_approximate_plan_lies_between_neighbouring_exact_quantiles(spark, data):
    current, units, _ = _inputs(spark, data)
    listed_units = units
    need = mp.monthly_need(ck.listed(current, units), listed_units)

    def headcount(q):
        prof = mp.monthly_profile(need, listed_units, q=q, baseline=False)
        return {(r.unit_id, r.month, r.role): r.headcount
                for r in min_headcount(cover(prof, MONTHLY, by=("month",)), by=("month",)).collect()}

    low, high = headcount(0.94), headcount(0.96)
    approx = {(r.unit_id, r.month, r.role): r.headcount
              for r in jobs.approx_min_headcount_monthly(spark, data).collect()}
    assert approx.keys() == low.keys()
    outside = {k: (low[k], v, high[k]) for k, v in approx.items() if not low[k] <= v <= high[k]}
    assert outside == {}


def test_weekly_slack_matches_plan_rows_on_covering_shifts(spark, data):
    slack = jobs.weekly_plan_slack(spark, data)
    assert slack.where(F.col("slack") < 0).count() == 0
    coverage = jobs.unit_shift_coverage(spark, data).where(F.col("horizon") == WEEKLY)
    week = jobs.plan_weekly(spark, data).withColumn("day", F.lit("week"))
    days = jobs.plan_weekday(spark, data).withColumnRenamed("weekday", "day")
    shifts = week.unionByName(days.select(*week.columns))
    staffed = (
        shifts.join(coverage, ["unit_id", "shift_id"])
        .groupBy("unit_id", "day", "role", "hour")
        .agg(F.sum("headcount").alias("staffed"))
    )
    got = slack.select("unit_id", "day", "role", "hour", "staffed")
    assert _rows(got, "*") == _rows(staffed, "unit_id", "day", "role", "hour", "staffed")
    demand = jobs.weekly_profile(spark, data)
    week_rows = slack.where(F.col("day") == "week")
    joined = week_rows.join(demand, ["unit_id", "hour"])
    want = joined.select(F.when(F.col("role") == "waiters", F.col("waiters")).otherwise(F.col("cooks")))
    assert _rows(joined, "demand") == _rows(want, "*")


def test_planning_units_together_equals_one_at_a_time(spark, data_root):
    data = f"{data_root}/sf0.001"
    current, units, _ = _inputs(spark, data)
    together = mp.monthly_headcount(
        mp.monthly_profile(mp.monthly_need(current, units), units, baseline=False))
    alone = None
    for row in units.select("unit_id").collect():
        one = units.where(F.col("unit_id") == row.unit_id)
        plan = mp.monthly_headcount(mp.monthly_profile(mp.monthly_need(current, one), one, baseline=False))
        alone = plan if alone is None else alone.unionByName(plan)
    cols = ("unit_id", "month", "role", "headcount")
    assert _rows(together, *cols) == _rows(alone, *cols)


def test_row_order_and_partitioning_do_not_change_the_plan(spark, data_root):
    data = f"{data_root}/odd"
    checks = tb.scan_checks(spark, data)
    units = tb.load_units(spark, data)

    def plan(c):
        current = ck.current_versions(c)
        return _rows(mp.monthly_headcount(mp.monthly_profile(mp.monthly_need(current, units), units,
                                                             baseline=False)), "*")

    base = plan(checks)
    assert plan(checks.repartition(1)) == base
    assert plan(checks.repartition(13, "net_sales").sortWithinPartitions(F.rand(7))) == base


def test_occupancy_heatmap_against_pandas(spark, data):
    need = jobs.hourly_staff_need(spark, data).toPandas()
    need["weekday"] = [d.strftime("%A") for d in need["business_date"]]
    need["hour"] = need["hour"].astype("Int64")
    groups = need.groupby(["unit_id", "weekday", "hour"], dropna=False)
    want = {}
    for (unit, day, hour), g in groups:
        cooks = g["cooks"].dropna().astype(float)
        want[(unit, day, None if pd.isna(hour) else int(hour))] = (
            len(g), round(g["people"].astype(float).mean(), 6), round(g["waiters"].astype(float).mean(), 6),
            round(cooks.mean(), 6) if len(cooks) else None)
    got = {(r.unit_id, r.weekday, r.hour): (r.rows, round(r.mean_people, 6), round(r.mean_waiters, 6),
                                            None if r.mean_cooks is None else round(r.mean_cooks, 6))
           for r in jobs.occupancy_heatmap(spark, data).collect()}
    assert got == want


def test_plan_stability_against_consecutive_months(spark, data):
    heads = {(r.unit_id, r.role, r.month): r.headcount
             for r in jobs.min_headcount_monthly(spark, data).collect()}
    want = {(u, role, m): (h, heads[(u, role, m - 1)], h - heads[(u, role, m - 1)])
            for (u, role, m), h in heads.items() if m > 1}
    got = {(r.unit_id, r.role, r.month): (r.headcount, r.previous, r.change)
           for r in jobs.plan_stability(spark, data).collect()}
    assert got == want
