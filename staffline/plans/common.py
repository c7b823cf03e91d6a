"""Pieces shared by the monthly and the weekly plan."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.profiles import demand_series
from staffline.operators.shifts import cover_shifts, shift_rows
from staffline.params import DEFAULT, PlanParams


def cover(profile: DataFrame, horizon: str, by=(), keys=(), params: PlanParams = DEFAULT) -> DataFrame:
    """Demand series of a profile with the optimal shift split and total."""
    return cover_shifts(demand_series(profile, horizon, by, keys, params), horizon, params)


def min_headcount(covered: DataFrame, by=(), keys=()) -> DataFrame:
    return covered.select(*keys, "unit_id", *by, "role", "headcount")


def labelled_shifts(covered: DataFrame, labels: DataFrame, by=(), keys=()) -> DataFrame:
    """People per shift with the sheet's start and end labels (null when the
    sheet lacks the code)."""
    rows = shift_rows(covered, (*keys, "unit_id", *by, "role"))
    return rows.join(labels, "shift_id", "left").select(
        *keys, "unit_id", *by, "role", "shift_id", "start_label", "end_label", "headcount"
    )


def label_summary(plan: DataFrame, by=()) -> DataFrame:
    """People per unit, role, start and end label (and period): shifts with
    equal labels, or both labels missing, merge."""
    return plan.groupBy("unit_id", "role", "start_label", "end_label", *by).agg(
        F.sum("headcount").alias("headcount")
    )


def role_summary(headcount: DataFrame, units: DataFrame, by=()) -> DataFrame:
    """Total people per planning profile, role and period across units.

    ``headcount`` may hold one row per unit, period and role or, as a shift
    plan does, one per shift: the sum is the same.
    """
    return (
        headcount.join(units.select("unit_id", "profile"), "unit_id")
        .groupBy("profile", "role", *by)
        .agg(F.sum("headcount").alias("headcount"))
    )


def write_once(spark: SparkSession, shared: DataFrame, root: str,
               derive: Callable[[DataFrame], dict[str, DataFrame]]) -> dict[str, str]:
    """Writes ``shared`` as the table ``root/shared`` and then every table that
    ``derive`` builds from the written copy, each as ``root/<name>``.

    A plan with several outputs computes its shifts from the raw checks once;
    the summaries read the written shifts, which also cuts their lineage. An output
    that is the written table itself is not written again.
    """
    root = root.rstrip("/")
    shared.write.mode("overwrite").parquet(f"{root}/shared")
    paths = {"shared": f"{root}/shared"}
    written = spark.read.parquet(paths["shared"])
    for name, df in derive(written).items():
        paths[name] = paths["shared"] if df is written else f"{root}/{name}"
        if df is not written:
            df.write.mode("overwrite").parquet(paths[name])
    return paths


@dataclass
class PlanOutputs:
    """A set of named result tables that can be written together."""

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}
