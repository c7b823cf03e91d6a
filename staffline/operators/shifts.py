"""Shift cover: the fewest whole people on shifts so that every service hour's
demand is met.

Every shift is one contiguous run of hours and all shifts cost the same, so the
constraint matrix is an interval matrix and a greedy sweep is exact: visit the
hours in order and, when the people already placed fall short at an hour, add
the shortfall to the covering shift that ends latest (ties: earliest start,
then shift order). Earlier hours are already met, so the latest-ending shift
serves every later hour at least as well as any other choice.

The sweep runs inside Spark as an ``aggregate`` fold over the hours of each
demand series, so every unit, period and role is planned in the same job with
no solver and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.params import CAFE, DEFAULT, STANDARD, PlanParams


def coverage_rows(params: PlanParams = DEFAULT) -> list[tuple[str, str, str, int, int]]:
    """(horizon, profile, shift_id, first_hour, last_hour) of every shift of
    every profile, cut to the profile's service hours."""
    return [
        (p.horizon, p.profile, sid, a, b)
        for p in params.profiles
        for sid, a, b in params.shift_hours(p.horizon, p.profile)
    ]


def unit_shift_coverage(units: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Which shift covers which service hour, per unit and horizon."""
    per_profile = {}
    for horizon, profile, sid, a, b in coverage_rows(params):
        per_profile.setdefault(profile, []).append(
            F.struct(F.lit(horizon).alias("horizon"), F.lit(sid).alias("shift_id"),
                     F.sequence(F.lit(a), F.lit(b)).alias("hours"))
        )
    shifts = F.when(F.col("profile") == F.lit(CAFE), F.array(*per_profile[CAFE])).otherwise(
        F.array(*per_profile[STANDARD])
    )
    return (
        units.select("unit_id", F.inline(shifts))
        .select("unit_id", "horizon", "shift_id", F.explode("hours").alias("hour"))
    )


def _profile_arrays(horizon: str, profile: str, params: PlanParams):
    """Shift ids, first and last hour offsets from the profile's first hour,
    and for each hour offset the shift that receives a shortfall (-1 when no
    shift covers the hour), once preferring the earliest and once the latest start
    among shifts that end together."""
    p = params.profile(horizon, profile)
    shifts = params.shift_hours(horizon, profile)
    ids = [s for s, _, _ in shifts]
    starts = [a - p.open_from for _, a, _ in shifts]
    ends = [b - p.open_from for _, _, b in shifts]
    best, short = [], []
    for h in range(p.open_to - p.open_from + 1):
        covering = [k for k in range(len(shifts)) if starts[k] <= h <= ends[k]]
        best.append(min(covering, key=lambda k: (-ends[k], starts[k], k), default=-1))
        short.append(min(covering, key=lambda k: (-ends[k], -starts[k], k), default=-1))
    return ids, starts, ends, best, short


def _by_profile(horizon: str, params: PlanParams, pick, kind: str = "int") -> Column:
    cafe = pick(_profile_arrays(horizon, CAFE, params))
    standard = pick(_profile_arrays(horizon, STANDARD, params))

    def arr(values):
        return F.array(*map(F.lit, values)).cast(f"array<{kind}>")

    return F.when(F.col("profile") == F.lit(CAFE), arr(cafe)).otherwise(arr(standard))


def cover_shifts(series: DataFrame, horizon: str, params: PlanParams = DEFAULT,
                 fewest_hours: bool = False) -> DataFrame:
    """Adds ``shift_ids`` and ``headcounts`` (people per shift, in the same
    order) and ``headcount`` (their total) to each demand series row.

    ``series`` has a ``profile`` and a ``demand`` array ordered by service hour
    from the profile's first hour. The job fails when an hour with demand has
    no covering shift.

    With ``fewest_hours``, people go to the latest start among shifts that end
    together. Where shifts that start later never end earlier, as in the monthly
    pattern, everyone then starts as late as the demand allows. So the fewest
    people work the early, longer shifts, and the same total pays the fewest hours.
    """
    ids = _by_profile(horizon, params, lambda a: a[0], "string")
    starts = _by_profile(horizon, params, lambda a: a[1])
    ends = _by_profile(horizon, params, lambda a: a[2])
    best = _by_profile(horizon, params, lambda a: a[4 if fewest_hours else 3])
    zero = F.lit(0).cast("bigint")
    staged = series.withColumns({
        "_starts": starts, "_ends": ends, "_best": best, "shift_ids": ids,
    })

    def step(placed: Column, h: Column) -> Column:
        need = F.coalesce(F.get(F.col("demand"), h), zero)
        on_duty = F.aggregate(
            F.transform(
                placed,
                lambda v, k: F.when(
                    (F.get(F.col("_starts"), k) <= h) & (h <= F.get(F.col("_ends"), k)), v
                ).otherwise(zero),
            ),
            zero, lambda acc, v: acc + v,
        )
        short = F.greatest(need - on_duty, zero)
        target = F.coalesce(F.get(F.col("_best"), h), F.lit(-1))
        placed_next = F.transform(
            placed, lambda v, k: F.when(k == target, v + short).otherwise(v)
        )
        return F.when(
            (target < 0) & (need > 0),
            F.raise_error(F.lit("an hour with staff demand has no covering shift")),
        ).otherwise(placed_next)

    hours = F.sequence(F.lit(0), F.size("demand") - 1)
    start = F.array_repeat(zero, F.size("shift_ids"))
    return (
        staged.withColumn("headcounts", F.aggregate(hours, start, step))
        .withColumn("headcount", F.aggregate("headcounts", zero, lambda acc, v: acc + v))
        .drop("_starts", "_ends", "_best")
    )


def shift_rows(covered: DataFrame, keep=()) -> DataFrame:
    """One row per shift of each covered series: shift_id and headcount,
    zeros included."""
    return covered.select(
        *keep,
        F.inline(F.arrays_zip(F.col("shift_ids").alias("shift_id"),
                              F.col("headcounts").alias("headcount"))),
    )


def paid_hours(series: DataFrame, horizon: str, keep=(), params: PlanParams = DEFAULT) -> DataFrame:
    """People and paid hours of a day by shift length, for the planned roster and for
    the one with as many people that pays the fewest hours. Lengths without people
    have zeros. Both rosters are taken on the series' own row, without a shuffle."""
    planned = cover_shifts(series, horizon, params).withColumnRenamed("headcounts", "_planned").drop("headcount")
    rosters = cover_shifts(planned, horizon, params, fewest_hours=True)
    lengths: dict[int, list[str]] = {}
    for shift, first, last in params.pattern.shifts():
        lengths.setdefault(last - first + 1, []).append(shift)

    def people(counts: str, shifts: list[str]) -> Column:
        zero = F.lit(0).cast("bigint")
        of_length = F.zip_with("shift_ids", counts, lambda s, n: F.when(s.isin(shifts), n).otherwise(zero))
        return F.aggregate(of_length, zero, lambda total, n: total + n)

    per_length = F.array(*[
        F.struct(
            F.lit(hours).alias("shift_hours"),
            people("_planned", shifts).alias("headcount"),
            (people("_planned", shifts) * hours).alias("paid_hours"),
            people("headcounts", shifts).alias("least_headcount"),
            (people("headcounts", shifts) * hours).alias("least_paid_hours"),
        )
        for hours, shifts in sorted(lengths.items())
    ])
    return rosters.select(*keep, F.inline(per_length))


def hourly_slack(covered: DataFrame, horizon: str, keep=(), params: PlanParams = DEFAULT) -> DataFrame:
    """Per service hour of each covered series: demand, people on covering
    shifts and the idle difference."""
    starts = _by_profile(horizon, params, lambda a: a[1])
    ends = _by_profile(horizon, params, lambda a: a[2])
    zero = F.lit(0).cast("bigint")
    staged = covered.withColumns({"_starts": starts, "_ends": ends})
    per_hour = F.transform(
        F.col("demand"),
        lambda d, h: F.struct(
            (F.col("first_hour") + h).alias("hour"),
            d.alias("demand"),
            F.aggregate(
                F.transform(
                    F.col("headcounts"),
                    lambda v, k: F.when(
                        (F.get(F.col("_starts"), k) <= h) & (h <= F.get(F.col("_ends"), k)), v
                    ).otherwise(zero),
                ),
                zero, lambda acc, v: acc + v,
            ).alias("staffed"),
        ),
    )
    return staged.select(*keep, F.inline(per_hour)).withColumn(
        "slack", F.col("staffed") - F.col("demand")
    )
