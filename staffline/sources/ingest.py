"""Landing checks into the current checks table.

Landed check files are read with the declared schema and written, batch by
batch, into a version store that holds the versions of each check as they landed. The
current checks table is the latest version of every check across the store.

The store is cut into parts by check number, and each part into batches, both as Parquet
partitions. Tills count their checks up, so a batch falls in few parts besides those of
late and restated checks, and looks up earlier versions in these parts alone. A part
that many batches wrote to is compacted now and then: its current versions are written
once more as a base, and readers skip what is older. Nothing is deleted.

Why this layout survives reloads, out-of-order loads and stops:

* a batch is written with dynamic partition overwrite under its own label, made
  of its files' paths, sizes and times. Loading the same files again replaces
  that partition, and a stop part way is repaired by running the batch again. A
  new file under an old name gets a new partition and deletes nothing;
* "latest loaded_at wins, copies count once" does not depend on the order in
  which batches arrive, so any order and any split into batches give the
  same current table.

A defect report of the current checks is written beside the store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators.checks import CHECK_COLUMNS, LANDING_REASONS, current_versions, defects
from staffline.sources import schemas

BATCH = "batch"
PART = "part"
#: Check numbers in a part of the store.
IDS_PER_PART = 1 << 24
#: Ends the label of a base, so that it sorts after the last batch it covers.
BASE = "+"


def versions_path(store: str) -> str:
    return f"{store.rstrip('/')}/versions"


def bases_path(store: str) -> str:
    return f"{store.rstrip('/')}/bases"


def part_of(check_id: str = "check_id") -> Column:
    return F.floor(F.col(check_id) / IDS_PER_PART)


def stream_label(batch_id: int) -> str:
    """The label of a micro-batch; later batches sort after earlier ones."""
    return f"stream-{batch_id:012d}"


def defects_path(store: str) -> str:
    return f"{store.rstrip('/')}/defects"


def batch_label(spark: SparkSession, paths) -> str:
    """A label for the landed files in ``paths`` as they are now: the same for any
    order, another one once a file is replaced. The files are listed, not read."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(list(paths))
        .select("path", F.col("modificationTime").cast("double").alias("changed"), "length")
    )
    mixed = F.expr("coalesce(bit_xor(xxhash64(path, length, changed)), 0L)")
    count, mixed = files.agg(F.count(F.lit(1)), mixed).first()
    return f"files-{count}-{mixed & (2**64 - 1):016x}"


def read_landed(spark: SparkSession, paths) -> DataFrame:
    """Landed check files read with the declared checks schema; fails if they lack
    one of its columns or hold it as another type."""
    schemas.require(spark.read.parquet(*paths).schema, schemas.CHECKS)
    return spark.read.schema(schemas.CHECKS).parquet(*paths)


def _write(versions: DataFrame, store: str, label: str) -> None:
    (
        versions.withColumns({PART: part_of(), BATCH: F.lit(label)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART, BATCH)
        .parquet(versions_path(store))
    )


def append_batch(batch: DataFrame, store: str, label: str) -> None:
    """Writes the versions in the batch as batch ``label`` of the store, replacing that
    batch if it exists. They are written where they are read, without a shuffle: which
    one is current is settled by readers and by compaction, across all batches."""
    _write(batch.select(*CHECK_COLUMNS), store, label)


def _written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, without rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Without Python rows, so that no Python worker starts for it.
        return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).limit(0)


def _stored(spark: SparkSession, store: str, before: str | None = None, parts: list[int] | None = None) -> DataFrame:
    """Stored versions with their part and batch, from each part's latest base on; of
    batches ``before`` a label and of some ``parts``, if given. The conditions are on
    partition columns only, so other files are not opened."""
    partitions = [T.StructField(PART, T.LongType()), T.StructField(BATCH, T.StringType())]
    rows = _written(spark, versions_path(store), T.StructType([*schemas.CHECKS.fields, *partitions]))
    bases = _written(spark, bases_path(store), T.StructType(partitions))
    if before is not None:
        rows, bases = rows.where(F.col(BATCH) < before), bases.where(F.col(BATCH) < before)
    if parts is not None:
        rows, bases = rows.where(F.col(PART).isin(parts)), bases.where(F.col(PART).isin(parts))
    # A row per part at most.
    latest = bases.groupBy(PART).agg(F.max(BATCH).alias(BATCH)).collect()
    if latest:
        base_of = F.create_map(*[F.lit(value) for row in latest for value in (row[PART], row[BATCH])])
        rows = rows.where(F.col(BATCH) >= F.coalesce(F.try_element_at(base_of, F.col(PART)), F.lit("")))
    return rows


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every stored version since its part's last base, with the label of the batch that
    wrote it."""
    return _stored(spark, store).drop(PART)


def earlier_versions(batch: DataFrame, store: str, label: str) -> DataFrame:
    """The versions that batches before ``label`` stored in the parts that ``batch`` falls
    in, among them all of its checks: the same ones when the batch runs again."""
    parts = [row[0] for row in batch.select(part_of()).distinct().collect()]
    return _stored(batch.sparkSession, store, label, parts).drop(PART, BATCH)


def compact(spark: SparkSession, store: str, since: str, before: str) -> None:
    """Writes a base for every part that batches from ``since`` on and ``before`` a
    label wrote to. These batches must be complete."""
    rows = _stored(spark, store, before)
    written = rows.where(F.col(BATCH) >= since).groupBy(PART).agg(F.max(BATCH).alias(BATCH)).collect()
    if not written:
        return
    label = max(row[BATCH] for row in written) + BASE
    parts = [row[PART] for row in written]
    _write(current_versions(rows.where(F.col(PART).isin(parts)).drop(PART, BATCH)), store, label)
    # Named last: a base that a stop left half written is never read as one.
    names = spark.createDataFrame([(part, label) for part in parts], f"{PART} long, {BATCH} string")
    names.coalesce(1).write.mode("append").parquet(bases_path(store))


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current checks table: the latest version of every check."""
    return current_versions(read_versions(spark, store).drop(BATCH))


def ingest_checks(spark: SparkSession, paths, store: str, units: DataFrame,
                  label: str | None = None) -> DataFrame:
    """Loads landed check files into the store, rewrites the defect report of
    the current checks and returns the current checks table."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    append_batch(read_landed(spark, paths), store, label or batch_label(spark, paths))
    current = read_current(spark, store)
    defects(current, units, LANDING_REASONS).write.mode("overwrite").parquet(defects_path(store))
    return read_current(spark, store)
