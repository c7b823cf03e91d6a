"""How many checks are really open at once, measured from their times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.calendar import clock_hour
from staffline.functions.staff import is_dine_in
from staffline.operators.profiles import in_service
from staffline.params import DEFAULT, MONTHLY, PlanParams


def hourly_peaks(checks: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """The most dine-in checks of a unit open at one moment, per hour of a date in which
    any was open: ``unit_id``, ``slot`` (when the hour starts) and ``peak``.

    A check is open from its opening up to, but not including, its closing. Checks
    without both times, or that close before they open or over 24 hours later, are left
    out. Each check enters the hours it touches, at most 25, and leaves those it ends
    in. A running sum within one hour of one unit then gives the peak, so a busy unit is
    spread over as many groups as it has hours.
    """
    opened, closed, hour = F.col("opened_at"), F.col("closed_at"), F.expr("interval 1 hour")
    sound = is_dine_in(params) & (opened < closed) & (closed <= opened + F.expr("interval 24 hours"))
    last = F.date_trunc("hour", closed - F.expr("interval 1 microsecond"))
    slots = F.sequence(F.date_trunc("hour", opened).cast("timestamp_ntz"), last.cast("timestamp_ntz"), hour)
    held = checks.where(sound).select("unit_id", "opened_at", "closed_at", F.explode(slots).alias("slot"))
    moves = F.array(
        F.struct(F.greatest("opened_at", "slot").alias("at"), F.lit(1).alias("change")),
        F.when(F.col("closed_at") < F.col("slot") + hour, F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("change"))),
    )
    # At one moment, those who leave go before others come.
    so_far = Window.partitionBy("unit_id", "slot").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, 0)
    return (
        held.select("unit_id", "slot", F.inline(F.array_compact(moves)))
        .withColumn("open", F.sum("change").over(so_far))
        .groupBy("unit_id", "slot")
        .agg(F.max("open").alias("peak"))
    )


def measured_occupancy(checks: DataFrame, units: DataFrame, profile: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """The rows of a monthly ``profile`` with what was measured in that hour: on how many
    ``days`` of the month, in any year, guests were seated in service hours, and the
    greatest and the mean peak of open checks over these days."""
    peaks = hourly_peaks(checks, params).join(units.select("unit_id", "profile"), "unit_id").select(
        "unit_id", "profile", F.to_date("slot").alias("date"), F.month("slot").alias("month"),
        clock_hour("slot").alias("hour"), "peak",
    )
    served = in_service(peaks, MONTHLY, params=params)
    days = served.groupBy("unit_id", "month").agg(F.count_distinct("date").alias("days"))
    hours = served.groupBy("unit_id", "month", "hour").agg(F.max("peak").alias("_most"), F.sum("peak").alias("_sum"))
    joined = profile.join(days, ["unit_id", "month"], "left").join(hours, ["unit_id", "month", "hour"], "left")
    seated = lambda value: F.when(F.col("days") > 0, value)
    return joined.select(
        "unit_id", "month", "hour", F.coalesce("days", F.lit(0)).alias("days"),
        seated(F.coalesce("_most", F.lit(0))).cast("bigint").alias("most_open"),
        seated(F.coalesce("_sum", F.lit(0)).cast("double") / F.col("days")).alias("mean_open"),
        "waiters",
    )
