"""Operators on check rows: current versions, the planning list, calendar,
channel, week selection and data-quality measures.

Checks land in several versions (restated amounts, refunds, table or tip
changes) and some rows land twice. The current version of a check is the row
with the greatest ``loaded_at``; rows equal in ``check_id`` and ``loaded_at``
are copies, so any one of them stands for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.calendar import clock_hour, iso_week, week_dates, weekday_name
from staffline.functions.staff import channel, is_dine_in
from staffline.params import DEFAULT, PlanParams

CHECK_COLUMNS = [
    "check_id", "unit_id", "business_date", "opened_at", "closed_at",
    "table_id", "tip", "net_sales", "loaded_at",
]


def current_versions(checks: DataFrame) -> DataFrame:
    """Latest version of every check, one row per ``check_id``.

    A row_number window over ``check_id`` filtered to the first row: Spark
    plans it as a per-partition group limit before the shuffle and one after,
    so each task forwards at most one row per check, and columns that later
    operators never read are pruned from the scan.
    """
    latest = Window.partitionBy("check_id").orderBy(F.col("loaded_at").desc())
    return (
        checks.withColumn("_version_rank", F.row_number().over(latest))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


# What the stay buckets read of a check: all fixed-width values.
STAY_FACTS = ["unit_id", "business_date", "open_hour", "close_hour", "net_sales", "dine_in"]


def stay_facts(rows: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Adds the clock hours and the dine-in flag to check rows; rows that
    already carry them (from ``current_facts``) pass through unchanged."""
    if {"open_hour", "close_hour", "dine_in"} <= set(rows.columns):
        return rows
    return rows.withColumns({
        "open_hour": clock_hour("opened_at"),
        "close_hour": clock_hour("closed_at"),
        "dine_in": is_dine_in(params),
    })


def current_facts(checks: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """The stay facts and ``loaded_at`` of the current version of every check,
    one row per check_id: the same rows as the facts of ``current_versions``.

    One aggregation on check_id takes each fact from the version with the
    greatest loaded_at (``max_by``); versions equal in loaded_at are copies, so
    ties give equal values. The facts are fixed-width, so Spark aggregates in a
    hash map and combines copies map-side, with no sort of the check rows, and
    the shuffle carries six narrow columns instead of whole checks.
    """
    facts = stay_facts(checks, params)
    return facts.groupBy("check_id").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in STAY_FACTS],
        F.max("loaded_at").alias("loaded_at"),
    )


def on_dates(dates: list) -> Column:
    """Whether the business date is one of ``dates``, with their range spelled out
    for scans that skip by ranges only."""
    day = F.col("business_date")
    return day.between(F.lit(min(dates)), F.lit(max(dates))) & day.isin(dates) if dates else F.lit(False)


def versions_dated(checks: DataFrame, dates: list) -> DataFrame:
    """The versions that can be current of every check that has a version dated on
    one of ``dates``.

    A check whose current version has such a date is among them, and one that was
    moved away keeps its newer version, so the current versions of these rows, cut
    to the dates, are exactly the current checks of those dates. A current version
    never landed before the same check's version on those dates. So rows landed
    before the first of these are skipped at the scan, whatever the semi join does.
    """
    dated = checks.where(on_dates(dates))
    # One value, which Spark works out before the scan below starts and skips files by.
    first = dated.agg(F.min("loaded_at")).scalar()
    return checks.where(F.col("loaded_at") >= first).join(dated.select("check_id"), "check_id", "left_semi")


def current_in_week(checks: DataFrame, year: int, week: int) -> DataFrame:
    """Current versions of the checks whose current business date lies in ISO
    week ``week`` of calendar year ``year``; the versions of other weeks are
    dropped before the shuffle that picks the current version."""
    return in_week(current_versions(versions_dated(checks, week_dates(year, week))), year, week)


def current_facts_in_week(checks: DataFrame, year: int, week: int,
                          params: PlanParams = DEFAULT) -> DataFrame:
    """``current_facts`` of the checks whose current business date lies in ISO
    week ``week`` of calendar year ``year``, choosing among the week's checks'
    versions only (see ``versions_dated``). Only the fixed-width facts are joined."""
    facts = stay_facts(checks, params).select("check_id", *STAY_FACTS, "loaded_at")
    return in_week(current_facts(versions_dated(facts, week_dates(year, week)), params), year, week)


def listed(checks: DataFrame, units: DataFrame) -> DataFrame:
    """Checks of restaurants on the planning list (a left semi join, which
    Spark broadcasts while the unit list is below its broadcast threshold)."""
    return checks.join(units.select("unit_id"), "unit_id", "left_semi")


def current_listed(checks: DataFrame, units: DataFrame) -> DataFrame:
    """Current versions of the checks of listed restaurants.

    The current version is chosen first and the list applied after, because a
    restated version may move a check to another unit.
    """
    return listed(current_versions(checks), units)


def with_calendar(checks: DataFrame) -> DataFrame:
    """Adds open_hour, close_hour (clock hours) and month, year, iso_week and
    weekday of the business date."""
    return checks.select(
        "*",
        clock_hour("opened_at").alias("open_hour"),
        clock_hour("closed_at").alias("close_hour"),
        F.month("business_date").alias("month"),
        F.year("business_date").alias("year"),
        iso_week("business_date").alias("iso_week"),
        weekday_name("business_date").alias("weekday"),
    )


def with_channel(checks: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Adds ``channel``: 'dine_in' or 'takeaway' from the table and the tip."""
    return checks.withColumn("channel", channel(params))


def in_week(checks: DataFrame, year: int, week: int) -> DataFrame:
    """Checks whose business date has ISO week ``week`` and calendar year
    ``year``, as a list of dates that the Parquet scan can skip by."""
    return checks.where(on_dates(week_dates(year, week)))


# Defect reasons of the check quality report, in report order.
DEFECT_REASONS = (
    "no_open_time", "no_close_time", "closed_before_open", "no_sales", "refund",
    "no_table_tip", "unknown_unit",
)
# Reasons reported at landing; a table check without a tip is only of interest later.
LANDING_REASONS = tuple(r for r in DEFECT_REASONS if r != "no_table_tip")


def defects(current: DataFrame, units: DataFrame, reasons=DEFECT_REASONS) -> DataFrame:
    """One row per current check and defect it shows: (check_id, unit_id, reason).

    ``unknown_unit`` needs the planning list; it is found with a left join
    flag so checks of every unit are kept.
    """
    flagged = current.join(
        units.select("unit_id", F.lit(True).alias("_listed")), "unit_id", "left"
    )
    tests = {
        "no_open_time": F.col("opened_at").isNull(),
        "no_close_time": F.col("closed_at").isNull(),
        "closed_before_open": F.col("closed_at") < F.col("opened_at"),
        "no_sales": F.col("net_sales").isNull(),
        "refund": F.col("net_sales") < 0,
        "no_table_tip": F.col("table_id").isNotNull() & F.col("tip").isNull(),
        "unknown_unit": F.col("_listed").isNull(),
    }
    found = F.array(*[F.when(tests[r], F.lit(r)) for r in reasons])
    return flagged.select(
        "check_id", "unit_id",
        F.explode(F.filter(found, lambda r: r.isNotNull())).alias("reason"),
    )


def quality_report(current: DataFrame, units: DataFrame) -> DataFrame:
    """Current checks per restaurant and defect reason."""
    return (
        defects(current, units)
        .groupBy("unit_id", "reason")
        .agg(F.count(F.lit(1)).alias("checks"))
    )


def duplicate_checks(checks: DataFrame) -> DataFrame:
    """Checks that landed more than once, with their first and last version.

    One aggregation by check_id: min_by / max_by pick the amounts of the first
    and last landed version without a second pass.
    """
    return (
        checks.groupBy("check_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("loaded_at").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by("net_sales", "loaded_at").alias("first_net_sales"),
            F.max_by("net_sales", "loaded_at").alias("last_net_sales"),
        )
        .where(F.col("rows") > 1)
    )


def late_checks(current: DataFrame, days: int = 3) -> DataFrame:
    """Per restaurant and month of business date: current checks, how many
    landed ``days`` or more days after their business date began, and the
    longest delay in whole days among them."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("business_date"))
    late = F.col("loaded_at") >= F.date_add("business_date", days).cast("timestamp_ntz")
    return (
        current.groupBy(
            "unit_id",
            F.year("business_date").alias("year"),
            F.month("business_date").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count(F.when(late, F.lit(1))).alias("late_checks"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )


def day_totals(current: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Daily trading summary per restaurant: checks, dine-in checks, sales,
    dine-in sales and dine-in share. ``current`` holds current check rows or
    their facts from ``current_facts``."""
    dine_in = F.col("dine_in")
    return (
        stay_facts(current, params).groupBy("unit_id", "business_date")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count(F.when(dine_in, F.lit(1))).alias("dine_in_checks"),
            F.sum("net_sales").alias("sales"),
            F.sum(F.when(dine_in, F.col("net_sales"))).alias("floor_sales"),
        )
        .withColumn("dine_in_share", F.col("dine_in_checks") / F.col("checks"))
    )


def sales_reconciliation(ledger: DataFrame, totals: DataFrame, units: DataFrame) -> DataFrame:
    """Monthly ledger beside the monthly sums of the checks, per listed unit."""
    from_checks = (
        totals.groupBy(
            "unit_id",
            F.year("business_date").alias("year"),
            F.month("business_date").alias("month"),
        )
        .agg(
            F.sum("sales").alias("check_sales"),
            F.sum("floor_sales").alias("check_floor_sales"),
        )
    )
    book = listed(ledger, units).select(
        "unit_id", "year", "month",
        F.col("sales").alias("ledger_sales"),
        F.col("floor_sales").alias("ledger_floor_sales"),
    )
    joined = book.join(listed(from_checks, units), ["unit_id", "year", "month"], "full")
    return joined.select(
        "unit_id", "year", "month", "ledger_sales", "ledger_floor_sales",
        "check_sales", "check_floor_sales",
        (F.col("ledger_sales") - F.col("check_sales")).cast("decimal(38,2)").alias("sales_gap"),
    )


