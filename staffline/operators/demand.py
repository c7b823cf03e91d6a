"""From current checks to hourly staff need.

    checks -> stay buckets (sales per unit, day, opening and closing hour)
           -> covers (dishes and seated guests from a spend per head)
           -> occupancy (arrivals matched with departures by hour and dishes)
           -> people present, waiters and cooks per occupancy row

Every operator takes ``keys``: extra grouping columns such as a growth
scenario or a planned week, carried through aggregations and joins so several
scenarios are planned in one job instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.calendar import clock_hour
from staffline.functions.money import ceil_div
from staffline.operators.checks import stay_facts
from staffline.functions.staff import (
    cooks_for, is_dine_in, people_present, spend, stay_rate, waiters_for,
)
from staffline.params import DEFAULT, MONTHLY, PlanParams

BUCKET = ["unit_id", "business_date", "open_hour", "close_hour"]


def sales_by_stay(current: DataFrame, keys=(), params: PlanParams = DEFAULT) -> DataFrame:
    """All and dine-in sales per unit, business date, opening and closing hour.

    ``current`` holds current check rows, or their facts from
    ``checks.current_facts``. A null hour is its own bucket. floor_sales is
    null when the bucket has no dine-in sales. The aggregation is combined map-side, so a restaurant with a
    large share of the checks sends at most one partial row per bucket from
    each task.
    """
    return (
        stay_facts(current, params)
        .select(*keys, *BUCKET, "net_sales", "dine_in")
        .groupBy(*keys, *BUCKET)
        .agg(
            F.sum("net_sales").alias("sales"),
            F.sum(F.when(F.col("dine_in"), F.col("net_sales"))).alias("floor_sales"),
        )
    )


def stay_covers(buckets: DataFrame, growth: Column | None = None, params: PlanParams = DEFAULT) -> DataFrame:
    """Dishes and seated guests of each stay bucket.

    dishes = ceil(sales * growth / spend) and guests = ceil(floor_sales *
    growth / spend), exactly, with the spend of the opening hour. Null sales or
    a null opening hour give null counts. With a growth factor, the sales
    columns carry the scaled amounts.
    """
    sales, floor_sales = F.col("sales"), F.col("floor_sales")
    if growth is not None:
        sales, floor_sales = sales * growth, floor_sales * growth
    per_head = spend("open_hour", params)
    out = buckets.withColumns({
        "dishes": ceil_div(sales, per_head),
        "guests": ceil_div(floor_sales, per_head),
    })
    if growth is not None:
        out = out.withColumns({
            "sales": sales.cast("decimal(38,2)"),
            "floor_sales": floor_sales.cast("decimal(38,2)"),
        })
    return out


def stay_occupancy(covers: DataFrame, keys=()) -> DataFrame:
    """Occupancy rows: arrivals of each bucket at its opening hour matched with
    departures at its closing hour on unit, day, hour and dish count.

    A full outer equi-join with null equal to null; every matching pair is a
    row, so equal dish counts multiply rows and a bucket opening and closing in
    the same hour meets itself. A day has at most 25 x 25 buckets, so one key
    meets at most 25 arrivals and 25 departures and the fan-out is bounded.
    Missing measures become 0; a null hour stays null.
    """
    arr = covers.select(
        *keys, "unit_id", "business_date", F.col("open_hour").alias("hour"),
        "dishes", F.col("guests").alias("guests_in"),
    ).alias("a")
    dep = covers.select(
        *keys, "unit_id", "business_date", F.col("close_hour").alias("hour"),
        "dishes", F.col("guests").alias("guests_out"), "sales",
    ).alias("d")
    cond = [F.col(f"a.{k}") == F.col(f"d.{k}") for k in (*keys, "unit_id", "business_date")]
    cond += [F.col("a.hour").eqNullSafe(F.col("d.hour")), F.col("a.dishes").eqNullSafe(F.col("d.dishes"))]
    joined = arr.join(dep, cond, "full")

    def either(c: str) -> Column:
        return F.coalesce(F.col(f"a.{c}"), F.col(f"d.{c}")).alias(c)

    zero = F.lit(0).cast("bigint")
    return joined.select(
        *[either(k) for k in keys],
        either("unit_id"), either("business_date"), either("hour"),
        F.coalesce(F.col("a.dishes"), F.col("d.dishes"), zero).alias("dishes"),
        F.coalesce(F.col("a.guests_in"), zero).alias("guests_in"),
        F.coalesce(F.col("d.guests_out"), zero).alias("guests_out"),
        F.coalesce(F.col("d.sales"), F.lit(0).cast(covers.schema["sales"].dataType)).alias("sales"),
    )


def hourly_staff_need(occupancy: DataFrame, horizon: str = MONTHLY,
                      params: PlanParams = DEFAULT) -> DataFrame:
    """People present, waiters and cooks of each occupancy row.

    Needs a ``profile`` column ('cafe' or 'standard') for the stay rate.
    people = ceil(guests_in * stay_rate + guests_out); one waiter per started
    15 people and at least one; cooks from the kitchen curve, null for net
    refunds.
    """
    rate = stay_rate("profile", horizon, params)
    return (
        occupancy.withColumn("stay_rate", rate)
        .withColumn("people", people_present())
        .withColumn("waiters", waiters_for("people", params))
        .withColumn("cooks", cooks_for("dishes", params))
        .drop("stay_rate")
    )


def staff_need(current: DataFrame, units: DataFrame, keys=(), growth: Column | None = None,
               horizon: str = MONTHLY, params: PlanParams = DEFAULT) -> DataFrame:
    """The whole chain from current checks to hourly staff need.

    Checks of every unit are aggregated first and the planning list is applied
    to the buckets, where a restaurant holds at most one row per day and pair
    of hours, so a restaurant with a large share of the checks does not load
    one task in the join.
    """
    return bucket_need(sales_by_stay(current, keys, params), units, keys, growth, horizon, params)


def bucket_need(buckets: DataFrame, units: DataFrame, keys=(), growth: Column | None = None,
                horizon: str = MONTHLY, params: PlanParams = DEFAULT) -> DataFrame:
    """Hourly staff need of the listed units from their stay buckets."""
    covers = stay_covers(buckets.join(units.select("unit_id", "profile"), "unit_id"), growth, params)
    occupancy = stay_occupancy(covers, (*keys, "profile"))
    return hourly_staff_need(occupancy, horizon, params)


# ---------------------------------------------------------------- weekly flow

def _events(week: DataFrame, params: PlanParams) -> DataFrame:
    """Two rows per check: its arrival, at its opening hour, and its departure, at its
    closing hour. ``net_sales`` counts all of the check and ``floor`` its dine-in part;
    ``morning`` says that the opening hour has the morning's spend."""
    opened, closed = clock_hour("opened_at"), clock_hour("closed_at")
    moves = F.array(
        F.struct(opened.alias("hour"), F.lit(True).alias("arrives")),
        F.struct(closed.alias("hour"), F.lit(False).alias("arrives")),
    )
    return week.select(
        "unit_id", "business_date", F.inline(moves), "net_sales",
        F.when(is_dine_in(params), F.col("net_sales")).alias("floor"),
        (opened < params.noon_hour).alias("morning"),
    )


def _hourly_sums(events: DataFrame, growth: Column, params: PlanParams) -> DataFrame:
    """Dishes, arriving and leaving guests per unit, day and hour, and how many checks
    ``arrived`` and ``left``.

    Guests who leave are priced by the opening hour of their check. Their sales are
    summed per spend band and divided once over the common denominator, so the
    ceiling is exact: ceil((S_morning * day_spend + S_day * morning_spend) *
    growth / (morning_spend * day_spend)).
    """
    arrives = F.col("arrives")
    of = lambda test, value: F.sum(F.when(test, F.col(value)))
    sums = events.groupBy("unit_id", "business_date", "hour").agg(
        F.count_if(arrives).alias("arrived"),
        F.count_if(~arrives).alias("left"),
        of(arrives, "net_sales").alias("_sales"),
        of(arrives, "floor").alias("_floor"),
        of(~arrives & F.col("morning"), "floor").alias("_morning"),
        of(~arrives & ~F.col("morning"), "floor").alias("_day"),
    )
    per_head, none = spend("hour", params), F.lit(0).cast("bigint")
    no_sales = F.lit(0).cast(sums.schema["_morning"].dataType)
    leaving = (
        F.coalesce("_morning", no_sales) * F.lit(params.day_spend)
        + F.coalesce("_day", no_sales) * F.lit(params.morning_spend)
    ) * growth
    return sums.select(
        "unit_id", "business_date", "hour",
        F.coalesce(ceil_div(F.col("_sales") * growth, per_head), none).alias("dishes"),
        F.coalesce(ceil_div(F.col("_floor") * growth, per_head), none).alias("guests_in"),
        ceil_div(leaving, params.morning_spend * params.day_spend).alias("guests_out"),
        "arrived", "left",
    )


def weekly_arrivals(week: DataFrame, growth: Column, params: PlanParams = DEFAULT) -> DataFrame:
    """Dishes and arriving seated guests per unit, day and opening hour of the
    week's checks, scaled by ``growth``; missing values become 0."""
    arrivals = _events(week, params).where("arrives")
    return _hourly_sums(arrivals, growth, params).select("unit_id", "business_date", "hour", "dishes", "guests_in")


def weekly_departures(week: DataFrame, growth: Column, params: PlanParams = DEFAULT) -> DataFrame:
    """Seated guests leaving per unit, day and closing hour, each check priced by its
    own opening hour."""
    departures = _events(week, params).where("not arrives")
    return _hourly_sums(departures, growth, params).select("unit_id", "business_date", "hour", "guests_out")


def hourly_flow(week: DataFrame, growth: Column, params: PlanParams = DEFAULT) -> DataFrame:
    """Arrivals with the departures of the same unit, day and hour beside them, from
    one pass over the week's checks. Hours with departures only are left out; without
    departures, ``guests_out`` is null."""
    return _hourly_sums(_events(week, params), growth, params).where("arrived > 0").select(
        "unit_id", "business_date", "hour", "dishes", "guests_in",
        F.when(F.col("left") > 0, F.col("guests_out")).alias("guests_out"),
    )


def unit_floor_sales(facts: DataFrame) -> DataFrame:
    """All-time dine-in sales of each restaurant with dine-in checks."""
    return facts.where("dine_in").groupBy("unit_id").agg(F.sum("net_sales").alias("unit_floor_sales"))


def unit_floor_guests(facts: DataFrame, totals: DataFrame, growth: Column,
                      params: PlanParams = DEFAULT) -> DataFrame:
    """Each check with its restaurant's all-time dine-in sales (``totals``), scaled
    by growth and divided by the check's spend per head."""
    return facts.select("check_id", "unit_id", "open_hour").join(totals, "unit_id", "left").select(
        "check_id", "unit_id", "unit_floor_sales",
        (F.col("unit_floor_sales").cast("double") * growth.cast("double")
         / spend("open_hour", params).cast("double")).alias("floor_guests"),
    )
