"""Tables that keep every run and show the latest one.

Each run adds its rows under its own time. A reader takes, for every key, the rows
of the latest run that wrote it, so planning a week again replaces that week and
nothing is ever deleted.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run"


def add_run(rows: DataFrame, path: str) -> None:
    """Adds ``rows`` to the table at ``path`` as its latest run."""
    rows.withColumn(RUN, F.lit(f"t{time.time_ns():020d}")).write.mode("append").partitionBy(RUN).parquet(path)


def latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The rows that the latest run wrote for each value of ``keys`` (never null);
    none when nothing was written yet."""
    stored = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
    try:
        rows = spark.read.schema(stored).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    last = rows.groupBy(*keys).agg(F.max(RUN).alias(RUN))
    return rows.join(last, [*keys, RUN]).select(schema.names)
