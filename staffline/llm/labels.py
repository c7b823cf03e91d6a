"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The cross-validation fold of an id, the same in every run."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int) -> DataFrame:
    """``docs`` (id, ...) with a ``label`` of 0 or 1, about ``most_rows`` at most.

    ``labels`` has ``id`` and the label column. An id labelled several times takes
    its largest label. Which rows are kept depends on the id alone.
    """
    known = labels.where(f"id is not null and {label_col} in (0, 1)")
    known = known.groupBy("id").agg(F.max(label_col).cast("int").alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    kept = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 20)) < int(share * (1 << 20))
    # At most about most_rows ids and labels, so they fit every task.
    return docs.join(F.broadcast(known.where(kept)), "id")
