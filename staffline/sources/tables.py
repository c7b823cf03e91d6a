"""Scans of the planner's input tables.

Each table is one Parquet dataset named after the table inside a data folder.
Reads declare the schema, so Catalyst can prune columns and push filters into
the Parquet scan from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.params import CAFE, STANDARD
from staffline.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema; fails if the
    table lacks one of its columns."""
    path = table_path(data_dir, name)
    schemas.require(spark.read.parquet(path).schema, schemas.BY_NAME[name])
    return spark.read.schema(schemas.BY_NAME[name]).parquet(path)


def read_database_table(spark: SparkSession, url: str, table: str, name: str,
                        partition_column: str | None = None, partitions: int | None = None,
                        properties: dict[str, str] | None = None, quote: str = '"') -> DataFrame:
    """Input table ``name`` read from database table ``table`` over JDBC and
    cast to the declared schema (column names matched without regard to case).

    With an integral ``partition_column`` (``check_id`` for checks) and
    ``partitions``, the executors read the table as that many range queries in
    parallel. The range bounds are the column's minimum and maximum, asked of
    the database in one aggregate query, so every row falls in some range;
    the first and last ranges are open-ended. ``quote`` quotes the column in
    that query (ANSI double quotes; a backtick for MySQL). Without a partition
    column the table is read by one query.
    """
    options = {"url": url, "dbtable": table, "preferTimestampNTZ": "true", "fetchsize": "10000",
               **(properties or {})}
    raw = spark.read.format("jdbc").options(**options).load()
    by_lower = {c.lower(): c for c in raw.columns}
    if partition_column and partitions and partitions > 1:
        column = by_lower[partition_column.lower()]
        quoted = f"{quote}{column}{quote}"
        # One aggregate query run by the database; only two numbers come back.
        lo, hi = (
            spark.read.format("jdbc")
            .options(**{k: v for k, v in options.items() if k != "dbtable"})
            .option("query", f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}")
            .load()
            .first()
        )
        if lo is not None:
            raw = (
                spark.read.format("jdbc").options(**options)
                .options(partitionColumn=column, lowerBound=str(lo), upperBound=str(int(hi) + 1),
                         numPartitions=str(partitions))
                .load()
            )
    return raw.select(*[
        F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
        for f in schemas.BY_NAME[name].fields
    ])


def scan_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed check rows, every version and copy included."""
    return read_table(spark, data_dir, "checks")


def planning_profile(format_col="format"):
    """'cafe' when the unit's format is exactly 'cafe', otherwise 'standard'."""
    c = F.col(format_col) if isinstance(format_col, str) else format_col
    return F.when(c.eqNullSafe(F.lit(CAFE)), F.lit(CAFE)).otherwise(F.lit(STANDARD))


def units_dimension(units: DataFrame) -> DataFrame:
    """The planning list with each unit's planning profile; names kept as stored."""
    return units.select(
        "unit_id", "format", planning_profile("format").alias("profile"), "name", "format_detail"
    )


def load_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit dimension: unit_id, format, profile, name, format_detail."""
    return units_dimension(read_table(spark, data_dir, "units"))


def shift_labels(shift_codes: DataFrame) -> DataFrame:
    """One row per shift code with 12-hour clock labels such as '07:00 AM'.

    Copies of a code are identical, so a distinct over the code and its times
    keeps one. The date part of the times is ignored.
    """
    return (
        shift_codes.select(
            "shift_id",
            F.date_format("start_time", "hh:mm a").alias("start_label"),
            F.date_format("end_time", "hh:mm a").alias("end_label"),
        ).dropDuplicates(["shift_id"])
    )


def load_shift_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shift_labels(read_table(spark, data_dir, "shift_codes"))


def monthly_ledger(monthly_sales: DataFrame) -> DataFrame:
    """The monthly sales ledger with repeated identical rows counted once."""
    return monthly_sales.dropDuplicates(["unit_id", "year", "month"])


def load_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_ledger(read_table(spark, data_dir, "monthly_sales"))
