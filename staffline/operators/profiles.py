"""Hourly staffing profiles: the service-percentile need of each restaurant
and hour over a period, with every service hour present.

A profile row exists for every hour of the restaurant's service window in
every planned period; hours without need rows get 0 waiters and 0 cooks so the
shift planner always receives a full series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.money import ceil_div
from staffline.functions.quantile import ceil_approx_quantile, ceil_quantile
from staffline.params import CAFE, COOKS, DEFAULT, STANDARD, WAITERS, PlanParams


def service_bound(horizon: str, which: str, profile_col="profile", params: PlanParams = DEFAULT) -> Column:
    """First ('open_from') or last ('open_to') service hour of the unit's profile."""
    cafe = getattr(params.profile(horizon, CAFE), which)
    standard = getattr(params.profile(horizon, STANDARD), which)
    return F.when(F.col(profile_col) == F.lit(CAFE), F.lit(cafe)).otherwise(F.lit(standard))


def unit_profiles(units: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Service hours and stay rate of every listed unit for each horizon."""
    horizons = sorted({p.horizon for p in params.profiles})
    per_horizon = F.array(*[
        F.struct(
            F.lit(h).alias("horizon"),
            service_bound(h, "open_from", params=params).alias("open_from"),
            service_bound(h, "open_to", params=params).alias("open_to"),
            F.when(F.col("profile") == F.lit(CAFE), F.lit(params.profile(h, CAFE).stay_rate))
            .otherwise(F.lit(params.profile(h, STANDARD).stay_rate)).cast("decimal(3,2)").alias("stay_rate"),
        )
        for h in horizons
    ])
    return units.select("unit_id", "profile", F.inline(per_horizon)).select(
        "unit_id", "horizon", "profile", "open_from", "open_to", "stay_rate"
    )


def in_service(df: DataFrame, horizon: str, to_hour: int | None = None,
               params: PlanParams = DEFAULT) -> DataFrame:
    """Rows whose hour lies in the unit's service window (both ends included);
    ``to_hour`` replaces the window's last hour when given."""
    upper = F.lit(to_hour) if to_hour is not None else service_bound(horizon, "open_to", params=params)
    return df.where(F.col("hour").between(service_bound(horizon, "open_from", params=params), upper))


def baseline_waiters(need: DataFrame, horizon: str, year: int, to_hour: int | None = None,
                     keys=(), params: PlanParams = DEFAULT) -> DataFrame:
    """Rounded-up mean waiter need per unit and hour over one year's rows.

    The mean is taken as an exact integer ceiling of sum / count; every
    occupancy row counts as often as it occurs.
    """
    rows = in_service(need, horizon, to_hour, params).where(F.year("business_date") == year)
    return (
        rows.groupBy(*keys, "unit_id", "hour")
        .agg(F.sum("waiters").alias("_sum"), F.count("waiters").alias("_n"))
        .select(*keys, "unit_id", "hour", ceil_div("_sum", "_n").alias("baseline_waiters"))
    )


def hourly_profile(need: DataFrame, frame: DataFrame, horizon: str, by=(), keys=(),
                   q=None, approx: bool = False, params: PlanParams = DEFAULT,
                   times: str | None = None) -> DataFrame:
    """Per unit, period and service hour: summed sales and the ceiling of the
    q-quantile of waiters and of non-null cooks.

    ``need`` carries unit_id, profile, hour, sales, waiters, cooks and the
    period columns ``by``. ``frame`` lists the (keys, unit_id, profile, by)
    groups to plan; each is expanded to all of its service hours and unioned
    with the need rows before one aggregation, so the filling of empty hours
    costs no join. Empty hours get 0 waiters and cooks and null sales. ``q`` may
    be a list, giving array columns in the same order. ``times`` names a column of
    ``need`` with how many rows a row stands for, default one; rows that withdraw
    others have it negative. Only exact quantiles take it.

    A ``_rows`` column counts the need rows behind each profile row.
    """
    if approx and times:
        raise ValueError("approximate quantiles take no times")
    q = params.quantile if q is None else q
    group = [*keys, "unit_id", "profile", *by, "hour"]
    rows = in_service(need, horizon, params=params).select(
        *group, "sales", "waiters", "cooks", (F.col(times) if times else F.lit(1)).alias("_real")
    )
    spine = frame.select(
        *keys, "unit_id", "profile", *by,
        F.explode(F.sequence(service_bound(horizon, "open_from", params=params),
                             service_bound(horizon, "open_to", params=params))).alias("hour"),
    ).select(
        *group,
        F.lit(None).cast(rows.schema["sales"].dataType).alias("sales"),
        F.lit(None).cast("bigint").alias("waiters"),
        F.lit(None).cast("bigint").alias("cooks"),
        F.lit(0).alias("_real"),
    )
    rows = rows.unionByName(spine)
    if approx:
        waiters, cooks = (ceil_approx_quantile(c, q, params) for c in ("waiters", "cooks"))
    else:
        # An hour has few different numbers of waiters and cooks. Counted first, in a
        # hash map, only these reach the percentiles.
        rows = rows.groupBy(*group, "waiters", "cooks").agg(F.sum("sales").alias("sales"), F.sum("_real").alias("_real"))
        waiters, cooks = (ceil_quantile(c, q, params, times="_real") for c in ("waiters", "cooks"))
    agg = rows.groupBy(*group).agg(
        F.sum("sales").alias("sales"),
        waiters.alias("waiters"),
        cooks.alias("cooks"),
        F.sum("_real").alias("_rows"),
    )
    if isinstance(q, (list, tuple)):
        zeros = F.array_repeat(F.lit(0).cast("bigint"), len(q))
        fill = {"waiters": F.coalesce("waiters", zeros), "cooks": F.coalesce("cooks", zeros)}
    else:
        zero = F.lit(0).cast("bigint")
        fill = {"waiters": F.coalesce("waiters", zero), "cooks": F.coalesce("cooks", zero)}
    return agg.withColumns(fill)


def with_baseline(profile: DataFrame, baseline: DataFrame, keys=()) -> DataFrame:
    """Adds the unit and hour baseline to profile rows that have need rows."""
    joined = profile.join(baseline, [*keys, "unit_id", "hour"], "left")
    return joined.withColumn(
        "baseline_waiters", F.when(F.col("_rows") > 0, F.col("baseline_waiters"))
    )


def month_frame(units: DataFrame, keys_df: DataFrame | None = None) -> DataFrame:
    """Every listed unit in every calendar month."""
    return units.select("unit_id", "profile", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))


def active_days(need: DataFrame, horizon: str, keys=(), params: PlanParams = DEFAULT) -> DataFrame:
    """Weekdays (English names) with need rows inside the unit's service window."""
    return (
        in_service(need, horizon, params=params)
        .select(*keys, "unit_id", "profile", F.date_format("business_date", "EEEE").alias("weekday"))
        .distinct()
    )


def demand_by_role(profile: DataFrame, by=(), keys=()) -> DataFrame:
    """One demand value per unit, period, hour and role."""
    return profile.unpivot(
        [*keys, "unit_id", *by, "hour"], [WAITERS, COOKS], "role", "demand"
    )


def demand_series(profile: DataFrame, horizon: str, by=(), keys=(),
                  params: PlanParams = DEFAULT) -> DataFrame:
    """Each unit's demand per period and role as an array ordered by service
    hour, starting at the profile's first hour.

    A series holds one element per service hour (at most 24), so gathering it
    in one row is bounded.
    """
    grouped = profile.groupBy(*keys, "unit_id", "profile", *by).agg(
        F.sort_array(F.collect_list(F.struct("hour", WAITERS, COOKS))).alias("_s")
    )
    def values_of(role: str) -> Column:
        return F.transform("_s", lambda s: s.getField(role))

    roles = F.array(*[
        F.struct(F.lit(r).alias("role"), values_of(r).alias("demand")) for r in (WAITERS, COOKS)
    ])
    return grouped.select(
        *keys, "unit_id", "profile", *by,
        service_bound(horizon, "open_from", params=params).alias("first_hour"),
        F.inline(roles),
    )
