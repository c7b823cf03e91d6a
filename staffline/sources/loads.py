"""Copying a growing table into a store, each load reading only what is new.

The source gives every row the time at which it arrived and never changes a row. A load
asks for the rows from the latest stored arrival on - a row may still arrive at that very
time - and leaves out those it has. Each load writes to a folder of its own and is then
entered in the list of loads. Readers go by that list, so a load that failed half way
leaves nothing behind that counts, and the next one reads its rows again.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD, NUMBER = "load", "load_no"


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _loads(spark: SparkSession, store: str, arrived: T.StructField) -> DataFrame:
    """The complete loads: name, number and the latest arrival up to then."""
    fields = [T.StructField(LOAD, T.StringType()), T.StructField(NUMBER, T.IntegerType()), arrived]
    return _table(spark, f"{store.rstrip('/')}/loads", T.StructType(fields))


def read_loaded(spark: SparkSession, store: str, schema: T.StructType, arrived: str) -> DataFrame:
    """Every stored row with the number of the load that found it."""
    stored = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    rows = _table(spark, f"{store.rstrip('/')}/rows", stored)
    return rows.join(_loads(spark, store, schema[arrived]).drop(arrived), LOAD).drop(LOAD)


def load_new(source: DataFrame, store: str, keys: list[str], arrived: str) -> None:
    """Adds the rows of ``source`` that the store lacks, one for each value of ``keys``.

    ``arrived`` is one of the keys. The condition on it reaches the source, which can
    skip files or use an index.
    """
    spark, place = source.sparkSession, store.rstrip("/")
    known = _loads(spark, store, source.schema[arrived])
    number, latest = known.agg(F.max(NUMBER), F.max(arrived)).first()
    rows = source
    if latest is not None:
        since = F.lit(latest).cast(source.schema[arrived].dataType)
        at_latest = read_loaded(spark, store, source.schema, arrived).where(F.col(arrived) == since)
        rows = source.where(F.col(arrived) >= since).join(at_latest.select(keys), keys, "left_anti")
    load = f"t{time.time_ns():020d}"
    written = f"{place}/rows/{LOAD}={load}"
    rows.select(source.columns).dropDuplicates(keys).write.parquet(written)
    last = spark.read.schema(source.schema).parquet(written).agg(F.max(arrived)).first()[0]
    entry = [(load, (number or 0) + 1, latest if last is None else last)]
    spark.createDataFrame(entry, known.schema).coalesce(1).write.mode("append").parquet(f"{place}/loads")
