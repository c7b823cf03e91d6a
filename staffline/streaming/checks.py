"""Keeping checks and daily figures current from a stream of landed checks.

Checks arrive as files in a landing folder, read as a file stream with the
declared schema. Every micro-batch is upserted into the check version store (see
``staffline.sources.ingest``) under its own label, and Spark keeps the stream's
progress in a checkpoint folder, so each job counts every check once across restarts.

Totals follow from signed changes. A batch's newest version of each check is set beside
the version that earlier batches stored: if it is newer, its stay facts count with sign
+1 and those of the stored version with sign -1. An older version changes nothing, so
late rows never undo newer ones. Each batch writes the sums of its changes per key, and
``read_totals`` adds them up. Sums, counts and counts of non-null values are kept, so a
total is null again when its last value is withdrawn and a key with no checks left
disappears.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.operators.checks import STAY_FACTS, stay_facts
from staffline.params import DEFAULT, PlanParams
from staffline.sources import schemas
from staffline.sources.ingest import BATCH, append_batch, compact, earlier_versions, stream_label

SIGN = "sign"
#: Batches from one compaction of the store to the next.
COMPACT_EVERY = 16


def check_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                 bytes_per_batch: str = "4g") -> DataFrame:
    """Landed check files as a stream, read with the declared schema. A batch has
    ``files_per_batch`` files, or by default as many as make up ``bytes_per_batch``."""
    reader = spark.readStream.schema(schemas.CHECKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing)


def upsert(batch: DataFrame, batch_id: int, store: str, compact_every: int = COMPACT_EVERY) -> str:
    """Adds a micro-batch to the version store and returns its label. All earlier
    batches are complete by now, so this is when they are compacted."""
    label = stream_label(batch_id)
    if batch_id and batch_id % compact_every == 0:
        compact(batch.sparkSession, store, stream_label(batch_id - compact_every), label)
    append_batch(batch, store, label)
    return label


def run_batches(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], progress: str,
                available_now: bool = True) -> StreamingQuery:
    """Calls ``on_batch`` for every micro-batch; ``progress`` keeps how far it came."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", progress)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_checks_stream(stream: DataFrame, store: str, progress: str, available_now: bool = True,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Upserts every micro-batch of checks into the check version store."""
    return run_batches(stream, lambda batch, n: upsert(batch, n, store, compact_every), progress, available_now)


def check_changes(batch: DataFrame, store: str, label: str, params: PlanParams = DEFAULT) -> DataFrame:
    """The signed stay facts by which a batch changes the checks of earlier ones: +1 for
    each version that becomes current, -1 for the version it replaces.

    The facts of the batch and of the stored versions go through one shuffle by check.
    Newest first, and stored ones first among equals, a check changes if its first version
    is the batch's; the first stored one is then what it replaces.
    """

    def facts(rows: DataFrame, landed: bool) -> DataFrame:
        return stay_facts(rows, params).select("check_id", *STAY_FACTS, "loaded_at", F.lit(landed).alias("_new"))

    versions = facts(batch, True).unionByName(facts(earlier_versions(batch, store, label), False))
    newest = Window.partitionBy("check_id").orderBy(F.desc("loaded_at"), "_new")
    so_far = newest.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = versions.withColumns({
        "_rank": F.row_number().over(newest),
        "_changed": F.first("_new").over(so_far),
        "_stored": F.count_if(~F.col("_new")).over(so_far),
    }).where("_changed")
    sign = F.when(F.col("_rank") == 1, 1).when(~F.col("_new") & (F.col("_stored") == 1), -1)
    return ranked.select("check_id", *STAY_FACTS, sign.alias(SIGN)).where(F.col(SIGN).isNotNull())


def signed_day_totals(changes: DataFrame) -> DataFrame:
    """Per-batch deltas of the daily trading totals from signed changes."""
    sign = F.col(SIGN)
    dine = F.col("dine_in")
    has_sales = F.col("net_sales").isNotNull()
    return changes.groupBy("unit_id", "business_date").agg(
        F.sum(sign).alias("checks"),
        F.sum(F.when(dine, sign).otherwise(0)).alias("dine_in_checks"),
        F.sum(F.col("net_sales") * sign).alias("sales"),
        F.sum(F.when(has_sales, sign).otherwise(0)).alias("sales_n"),
        F.sum(F.when(dine, F.col("net_sales") * sign)).alias("floor_sales"),
        F.sum(F.when(dine & has_sales, sign).otherwise(0)).alias("floor_n"),
    )


def signed_stay_sales(changes: DataFrame) -> DataFrame:
    """Per-batch deltas of the stay-bucket sales from signed changes.

    The changes are dealt out by restaurant and day first: spread by check, few of them
    share a bucket, and each task would hold sums for nearly every one.
    """
    sign = F.col(SIGN)
    dine = F.col("dine_in")
    has_sales = F.col("net_sales").isNotNull()
    by_day = changes.drop("check_id").repartition("unit_id", "business_date")
    return by_day.groupBy("unit_id", "business_date", "open_hour", "close_hour").agg(
        F.sum(sign).alias("checks"),
        F.sum(F.col("net_sales") * sign).alias("sales"),
        F.sum(F.when(has_sales, sign).otherwise(0)).alias("sales_n"),
        F.sum(F.when(dine, F.col("net_sales") * sign)).alias("floor_sales"),
        F.sum(F.when(dine & has_sales, sign).otherwise(0)).alias("floor_n"),
    )


def write_deltas(deltas: DataFrame, path: str, label: str) -> None:
    """Writes what a batch adds to the totals, replacing what it wrote before."""
    (
        deltas.withColumn(BATCH, F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def stream_totals(stream: DataFrame, to_deltas: Callable[[DataFrame], DataFrame], root: str, progress: str,
                  params: PlanParams = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Keeps totals current: a version store in ``root/checks`` and each micro-batch's
    sums of changes in ``root/deltas``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        label = upsert(batch, batch_id, f"{root}/checks")
        write_deltas(to_deltas(check_changes(batch, f"{root}/checks", label, params)), f"{root}/deltas", label)

    return run_batches(stream, on_batch, progress, available_now)


def read_totals(d: DataFrame, keys, exact_type: str = "decimal(28,2)") -> DataFrame:
    """Adds up stored deltas per key; keys whose checks all went away are
    dropped and sums with no values left are null."""
    measures = [c for c in ("dine_in_checks",) if c in d.columns]
    summed = d.groupBy(*keys).agg(
        F.sum("checks").alias("checks"),
        *[F.sum(c).alias(c) for c in measures],
        F.sum("sales").alias("sales"), F.sum("sales_n").alias("sales_n"),
        F.sum("floor_sales").alias("floor_sales"), F.sum("floor_n").alias("floor_n"),
    ).where(F.col("checks") > 0)
    return summed.withColumns({
        "sales": F.when(F.col("sales_n") > 0, F.col("sales")).cast(exact_type),
        "floor_sales": F.when(F.col("floor_n") > 0, F.col("floor_sales")).cast(exact_type),
    }).drop("sales_n", "floor_n")
