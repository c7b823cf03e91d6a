"""Keeping a stored monthly plan current as checks land.

Each micro-batch of landed checks is upserted into the check version store, and what it
changes is added to kept stay buckets: sales per restaurant, day, opening and closing
hour. Staff need follows from the buckets of one restaurant and day, so it is worked out
again for the days whose buckets changed alone: their need before the batch is taken out
of kept counts - how often a restaurant needs how many people, per month and hour - and
their need after it is put in. The restaurants whose buckets changed - a check moved
between two changes both - are replanned from these counts, and their plan rows are
written under the batch's label. A batch thus costs what it changes, however long the
history is. The stored plan of a unit is its rows of the latest batch that planned it;
units never touched keep what they had, and listed units that have never had a check
plan at zero.

The counts hold for one set of planning constants, but for every restaurant and planning
profile, so a restaurant may join the planning list later or change its profile. With
other constants, they are built anew from the buckets.

A replayed batch rewrites the same label, so a stop and restart between or
within batches gives the same stored plan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staffline.operators.checks import listed
from staffline.operators.demand import BUCKET, hourly_staff_need, stay_covers, stay_occupancy
from staffline.params import CAFE, DEFAULT, ROLES, STANDARD, PlanParams
from staffline.plans.monthly import monthly_headcount, monthly_profile
from staffline.sources.ingest import BATCH, _written
from staffline.streaming.checks import (
    SIGN, check_changes, read_totals, run_batches, signed_stay_sales, upsert, write_deltas,
)

#: Kept counts of need rows; each planning profile has its own number of waiters.
COUNTS = (
    T.StructType().add("unit_id", "long").add("month", "integer").add("hour", "integer")
    .add(CAFE, "long").add(STANDARD, "long").add("cooks", "long").add("times", "long").add(BATCH, "string")
)
PLAN = (
    T.StructType().add("unit_id", "long").add("month", "integer").add("role", "string")
    .add("headcount", "long").add(BATCH, "string")
)


def plan_path(root: str) -> str:
    return f"{root.rstrip('/')}/plan"


def store_path(root: str) -> str:
    return f"{root.rstrip('/')}/checks"


def buckets_path(root: str) -> str:
    return f"{root.rstrip('/')}/buckets"


def counts_path(root: str, params: PlanParams = DEFAULT) -> str:
    return f"{root.rstrip('/')}/need/{hashlib.sha256(repr(params).encode()).hexdigest()[:16]}"


def need_changes(deltas: DataFrame, counted: str, params: PlanParams = DEFAULT) -> DataFrame:
    """What the bucket changes of the batches after ``counted`` change in the number of
    need rows per restaurant, month, hour, waiters and cooks.

    Only days with such changes are looked at. Their buckets are added up twice, as of
    ``counted`` with sign -1 and as of now with sign +1, and both go through the staff
    need as scenarios of one job.
    """
    later = F.col(BATCH) > counted
    day = ["unit_id", "business_date"]
    signs = F.when(later, F.array(F.lit(1))).otherwise(F.array(F.lit(-1), F.lit(1)))
    changed = deltas.join(deltas.where(later).select(*day).distinct(), day, "left_semi")
    buckets = read_totals(changed.withColumn(SIGN, F.explode(signs)), [*BUCKET, SIGN])
    need = stay_occupancy(stay_covers(buckets, params=params), (SIGN,))
    for profile in (CAFE, STANDARD):
        need = hourly_staff_need(need.withColumn("profile", F.lit(profile)), params=params)
        need = need.withColumnRenamed("waiters", profile)
    return (
        need.groupBy("unit_id", F.month("business_date").alias("month"), "hour", CAFE, STANDARD, "cooks")
        .agg(F.sum(SIGN).alias("times"))
        .where("times != 0")
    )


def counted_need(counts: DataFrame, units: DataFrame) -> DataFrame:
    """The kept counts of ``units`` as need rows that stand for ``times`` rows each."""
    waiters = F.when(F.col("profile") == CAFE, F.col(CAFE)).otherwise(F.col(STANDARD))
    return counts.join(units.select("unit_id", "profile"), "unit_id").select(
        "unit_id", "profile", "month", "hour", F.lit(None).cast("decimal(28,2)").alias("sales"),
        waiters.alias("waiters"), "cooks", "times",
    )


def replan_batch(batch: DataFrame, batch_id: int, root: str, units: DataFrame, params: PlanParams = DEFAULT) -> None:
    """Upserts one batch of checks and replans the units it changes."""
    spark = batch.sparkSession
    label = upsert(batch, batch_id, store_path(root))
    changes = signed_stay_sales(check_changes(batch, store_path(root), label, params))
    write_deltas(changes.sortWithinPartitions("unit_id"), buckets_path(root), label)
    deltas = spark.read.parquet(buckets_path(root)).where(F.col(BATCH) <= label)
    path = counts_path(root, params)
    counted = _written(spark, path, COUNTS).where(F.col(BATCH) < label).agg(F.max(BATCH)).first()[0]
    write_deltas(need_changes(deltas, counted or "", params), path, label)
    plan_units = listed(units, deltas.where(F.col(BATCH) == label).select("unit_id").distinct())
    need = counted_need(_written(spark, path, COUNTS).where(F.col(BATCH) <= label), plan_units)
    profile = monthly_profile(need, plan_units, baseline=False, params=params, times="times")
    write_deltas(monthly_headcount(profile, params=params), plan_path(root), label)


def incremental_plan(stream: DataFrame, root: str, progress: str, units: DataFrame,
                     params: PlanParams = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Runs ``replan_batch`` on every micro-batch of the check stream."""
    return run_batches(stream, lambda batch, n: replan_batch(batch, n, root, units, params), progress, available_now)


def stored_plan(spark: SparkSession, root: str, units: DataFrame) -> DataFrame:
    """The stored monthly plan: each unit's rows from the latest batch that
    planned it, and zeros for listed units never planned."""
    rows = _written(spark, plan_path(root), PLAN)
    # The latest batch per unit by an aggregation that combines map-side: a unit
    # replanned by many batches never gathers its stored rows in one task.
    last = rows.groupBy("unit_id").agg(F.max(BATCH).alias(BATCH))
    latest = rows.join(last, ["unit_id", BATCH])
    frame = units.select(
        "unit_id",
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
    ).withColumn("role", F.explode(F.array(*[F.lit(r) for r in ROLES])))
    return frame.join(
        latest.select("unit_id", "month", "role", "headcount"), ["unit_id", "month", "role"], "left"
    ).select("unit_id", "month", "role", F.coalesce("headcount", F.lit(0).cast("bigint")).alias("headcount"))
