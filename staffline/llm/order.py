"""Numbering rows in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.tables import staged

#: Bits of a monotonically increasing id that count the rows of a partition.
ROW_BITS = 33


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``place`` in the ascending ``order`` of their ``group``,
    from 0, and the group's number of rows, ``size``. Nulls come first.

    Sorted ranges of rows are written once. A range counts its rows of each group,
    and running sums over these counts say where it starts, so a group of any size
    is spread over many tasks. Rows equal in ``group`` and ``order`` get different
    places, in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = staged(ranges.withColumn("_row", F.monotonically_increasing_id()), name)
    part = F.shiftright("_row", ROW_BITS)
    counts = ranges.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")
    )
    own = Window.partitionBy("_group")
    earlier = F.sum("_rows").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        "_group", "_part", "_first", F.coalesce(earlier, F.lit(0)).alias("_start"), F.sum("_rows").over(own).alias("size")
    )
    found = ranges.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part")))
    return found.select(*rows.columns, (F.col("_row") - F.col("_first") + F.col("_start")).alias("place"), "size")
