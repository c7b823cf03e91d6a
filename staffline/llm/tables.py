"""Reading input tables and writing the intermediate tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.session import run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that any executor can read, so a lost
    executor costs a stage and never the whole job.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
