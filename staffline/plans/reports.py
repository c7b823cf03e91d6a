"""Staffing reports for planners: the weekly and weekday shift reports and
the monthly headcount beside the monthly sales ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.params import DEFAULT, PlanParams


def with_unit_info(df: DataFrame, units: DataFrame) -> DataFrame:
    """Adds the unit's name and format detail, unchanged."""
    return df.join(units.select("unit_id", "name", "format_detail"), "unit_id", "left")


def shift_report(summary: DataFrame, units: DataFrame, by=()) -> DataFrame:
    """A label summary with the 'start-end' shift label and unit details."""
    label = F.concat(F.col("start_label"), F.lit("-"), F.col("end_label"))
    return with_unit_info(summary.withColumn("shift_label", label), units).select(
        "unit_id", "role", *by, "start_label", "end_label", "shift_label", "headcount",
        "name", "format_detail",
    )


def monthly_report(headcount: DataFrame, ledger: DataFrame, units: DataFrame,
                   year: int | None = None, params: PlanParams = DEFAULT) -> DataFrame:
    """Monthly headcount per unit and role beside that month's ledger sales of
    ``year``; months without ledger sales are left out."""
    year = params.report_year if year is None else year
    book = ledger.where((F.col("year") == year) & F.col("sales").isNotNull()).select(
        "unit_id", "month", "year", "sales", "floor_sales"
    )
    return with_unit_info(headcount.join(book, ["unit_id", "month"]), units).select(
        "unit_id", "role", "month", "headcount", "year", "sales", "floor_sales",
        "name", "format_detail",
    )


def report_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Headcount per report, unit, period and role, summed over shifts. ``reports`` holds
    the 'weekly', 'weekday' and 'monthly' report; the period is 'week', the weekday's
    name or the month."""
    periods = {"weekly": F.lit("week"), "weekday": F.col("weekday"), "monthly": F.col("month").cast("string")}
    rows = [
        reports[name].select(F.lit(name).alias("report"), "unit_id", period.alias("period"), "role", "headcount")
        for name, period in periods.items()
    ]
    every = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return every.groupBy("report", "unit_id", "period", "role").agg(F.sum("headcount").alias("headcount"))


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The ``report_totals`` that differ between two runs; one that a run lacks is null
    there and differs from every number."""
    key = ["report", "unit_id", "period", "role"]
    before, after = (
        totals.withColumnRenamed("headcount", name) for totals, name in ((old, "old_headcount"), (new, "new_headcount"))
    )
    joined = before.join(after, key, "full")
    return joined.where(~F.col("old_headcount").eqNullSafe(F.col("new_headcount"))).select(
        *key, "old_headcount", "new_headcount"
    )
