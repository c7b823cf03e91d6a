"""Looking back at plans and ahead of them: how a year's profile would have done in
the next year, and what new restaurants may need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.quantile import ceil_rounded
from staffline.operators.profiles import demand_by_role, in_service
from staffline.operators.trends import linear_fit
from staffline.params import COOKS, DEFAULT, MONTHLY, WAITERS, PlanParams
from staffline.plans.monthly import monthly_profile


def profile_backtest(need: DataFrame, units: DataFrame, year: int, params: PlanParams = DEFAULT) -> DataFrame:
    """How often and by how many people the profile of ``year`` falls short of the
    need of the next year, per restaurant, month and role.

    ``need`` are the monthly need rows. Those of the test year are counted by value
    first, so a large restaurant sends few rows to the join.
    """
    dated = F.year("business_date")
    planned = demand_by_role(monthly_profile(need.where(dated == year), units, baseline=False, params=params), by=("month",))
    tested = in_service(need.where(dated == year + 1), MONTHLY, params=params)
    tested = (
        tested.groupBy("unit_id", "month", "hour", WAITERS, COOKS)
        .agg(F.count("*").alias("rows"))
        .unpivot(["unit_id", "month", "hour", "rows"], [WAITERS, COOKS], "role", "need")
        .where("need is not null")
    )
    short = F.greatest(F.col("need") - F.col("demand"), F.lit(0))
    return (
        tested.join(planned, ["unit_id", "month", "hour", "role"])
        .groupBy("unit_id", "month", "role")
        .agg(
            F.sum("rows").alias("need_rows"),
            F.sum(F.when(short > 0, F.col("rows")).otherwise(0)).alias("short_rows"),
            F.sum(short * F.col("rows")).alias("short_people"),
        )
        .withColumn("short_share", F.col("short_rows") / F.col("need_rows"))
    )


def new_unit_headcount(report: DataFrame, traded: DataFrame, params: PlanParams = DEFAULT) -> DataFrame:
    """Monthly headcount of restaurants without checks, read off the line of headcount
    on ledger sales of all others.

    ``report`` is the monthly report and ``traded`` lists the restaurants with checks
    (unit_id). The estimate is null when a role's line has under two different x.
    """
    weekly = F.col("sales").cast("double") / params.weeks_per_month
    x = F.when(F.col("role") == COOKS, weekly).otherwise(F.col("floor_sales").cast("double")) / params.sales_scale
    points = report.select("unit_id", "month", "role", x.alias("x"), F.col("headcount").alias("y")).where("x is not null")
    known = points.join(traded, "unit_id", "left_semi").withColumnRenamed("role", "series")
    lines = linear_fit(known).select(F.col("series").alias("role"), "intercept", "slope")
    # A line for each of the two roles.
    new = points.join(traded, "unit_id", "left_anti").join(F.broadcast(lines), "role", "left")
    estimate = F.col("intercept") + F.col("slope") * F.col("x")
    people = F.greatest(ceil_rounded(F.col("estimate"), params.quantile_digits), F.lit(0))
    return new.withColumn("estimate", estimate).select(
        "unit_id", "month", "role", "x", "estimate", F.when(F.col("estimate").isNotNull(), people).alias("headcount")
    )
