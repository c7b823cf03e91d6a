"""Writing staffing reports as datasets planners can open.

Reports are written as CSV with a header row, one dataset per report. Values
are written as stored: leading and trailing spaces are kept, a null is written as
``\\N`` and an empty string as a quoted empty field, so a report read back with its
schema equals the report. A text that is itself ``\\N`` would read back as null and
fails. Writing again replaces the dataset.

``publish`` keeps every run of the reports in a folder of its own below one place. A run
is named in the list of published runs once all of its reports are written, and readers
take the last one on that list. So nobody sees half a run, a failed run leaves the
former one in force, and earlier ones stay readable.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_report(df: DataFrame, path: str, partition_by=()) -> None:
    texts = {
        name: F.when(F.col(name) == NULL, F.raise_error(F.lit(f"{name} holds the text for null"))).otherwise(F.col(name))
        for name, kind in df.dtypes
        if kind == "string"
    }
    writer = df.withColumns(texts).write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="").csv(path)


def publish(spark: SparkSession, reports: dict[str, DataFrame], place: str) -> str:
    """Writes all ``reports`` as the latest run at ``place`` and returns its name."""
    run = f"t{time.time_ns():020d}"
    for name, df in reports.items():
        write_report(df, _published(place, run, name))
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(_runs(place))
    return run


def _runs(place: str) -> str:
    return f"{place.rstrip('/')}/published"


def _published(place: str, run: str, name: str) -> str:
    return f"{place.rstrip('/')}/{run}/{name}"


def published_runs(spark: SparkSession, place: str) -> list[str]:
    """The complete runs at ``place``, the latest last."""
    try:
        return sorted(row["run"] for row in spark.read.schema("run string").parquet(_runs(place)).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_published(spark: SparkSession, place: str, name: str, schema, run: str | None = None) -> DataFrame:
    """A report of the latest run at ``place``, or of an earlier one."""
    runs = published_runs(spark, place)
    if not runs or (run or runs[-1]) not in runs:
        raise ValueError(f"nothing was published at {place}" if not runs else f"{run} was not published at {place}")
    return read_report(spark, _published(place, run or runs[-1], name), schema)
