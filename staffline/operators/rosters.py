"""Rosters that pay the fewest hours, with and without short part-time shifts.

Where shifts differ in length, the sweep that finds the fewest people no longer finds the
fewest hours. The people on duty form a flow through the hours of the day instead: a
shift carries them from its first hour to its end at the price of its hours, and people
beyond the demand flow back for nothing. The cheapest such flow is a cheapest roster of
whole people. A day has at most 24 hours, so each roster is a matter of milliseconds,
and Spark spreads the rosters over its tasks.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.params import DEFAULT, PlanParams

#: Ranks hours before people; no roster has as many people.
HOUR_COST = 10**9


def cheapest_roster(demand: list[int], shifts: list[tuple[int, int, int]]) -> tuple[int, int]:
    """The fewest paid hours that cover ``demand``, people per hour, and the fewest people
    who do so for these hours. ``shifts`` are (first hour, last hour, paid hours), with
    hours counted from the first of ``demand``."""
    prices = {(hour + 1, hour): 0 for hour in range(len(demand))}
    for first, last, paid in shifts:
        price = HOUR_COST * paid + 1
        prices[first, last + 1] = min(price, prices.get((first, last + 1), price))
    flow = dict.fromkeys(prices, 0)
    left = [after - before for before, after in zip([0, *demand], [*demand, 0])]
    while (start := next((n for n, more in enumerate(left) if more > 0), None)) is not None:
        # Bellman-Ford. People can also be taken back, which returns their price.
        back = {(b, a): -price for (a, b), price in prices.items() if flow[a, b]}
        cost, came = [math.inf] * len(left), {}
        cost[start] = 0
        for _ in left:
            for arcs in (prices, back):
                for (a, b), price in arcs.items():
                    if cost[a] + price < cost[b]:
                        cost[b], came[b] = cost[a] + price, (a, arcs)
        end = min((n for n, more in enumerate(left) if more < 0), key=cost.__getitem__)
        if cost[end] == math.inf:
            raise ValueError("an hour with staff demand has no covering shift")
        path, at = [], end
        while at != start:
            before, arcs = came[at]
            path.append((before, at, arcs))
            at = before
        people = min(left[start], -left[end], *(flow[b, a] for a, b, arcs in path if arcs is back))
        for a, b, arcs in path:
            flow[(a, b) if arcs is prices else (b, a)] += people if arcs is prices else -people
        left[start] -= people
        left[end] += people
    total = sum(people * prices[arc] for arc, people in flow.items())
    return total // HOUR_COST, total % HOUR_COST


def part_time_savings(series: DataFrame, horizon: str, keep: tuple[str, ...], part_time: int = 4,
                      params: PlanParams = DEFAULT) -> DataFrame:
    """Fewest paid hours of each demand series with the usual shifts (``usual_hours``)
    and with shifts of ``part_time`` hours at any time of service as well
    (``mixed_hours``, and ``mixed_headcount`` people)."""
    if part_time < 1:
        raise ValueError(f"a part-time shift has at least one hour, not {part_time}")
    paid = {shift: last - first + 1 for shift, first, last in params.pattern.shifts()}
    usual = {
        p.profile: [
            (first - p.open_from, last - p.open_from, paid[shift])
            for shift, first, last in params.shift_hours(horizon, p.profile)
        ]
        for p in params.profiles
        if p.horizon == horizon
    }

    @F.pandas_udf("usual_hours long, mixed_hours long, mixed_headcount long")
    def rosters(profiles: pd.Series, demands: pd.Series) -> pd.DataFrame:
        rows, known = [], {}
        for profile, demand in zip(profiles, demands, strict=True):
            case = (profile, tuple(map(int, demand)))
            if case not in known:  # many units and months have the same demand
                short = [(n, n + part_time - 1, part_time) for n in range(len(demand) - part_time + 1)]
                demand = case[1]
                known[case] = (cheapest_roster(demand, usual[profile])[0], *cheapest_roster(demand, usual[profile] + short))
            rows.append(known[case])
        return pd.DataFrame(rows, columns=["usual_hours", "mixed_hours", "mixed_headcount"])

    found = series.select(*keep, rosters("profile", "demand").alias("_roster")).select(*keep, "_roster.*")
    return found.withColumn("saved_hours", F.col("usual_hours") - F.col("mixed_hours"))
