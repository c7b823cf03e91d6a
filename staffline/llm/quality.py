"""A quality score from document statistics and gradient-boosted trees."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.labels import labelled
from staffline.llm.trees import Trees, fit_trees

_KINDS = np.array(
    [
        0 if b >= 128 or chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if b in (32, *range(9, 14)) else 4
        for b in range(256)
    ]
)
STATISTICS = 14


def statistics(text: str | None) -> list[float]:
    """Length, word and line shape, repetition and character kinds of one text."""
    data = (text or "").encode()
    tokens, lines = data.split(), data.split(b"\n")
    n, size = max(1, len(tokens)), max(1, len(data))
    counts = Counter(tokens)
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, bytes_seen, 5) / size
    shares = bytes_seen[bytes_seen > 0] / size
    common = counts.most_common(2)
    return [
        np.log1p(len(tokens)),
        (len(data) - bytes_seen[32]) / n,
        len(counts) / n**0.5,
        (common[0][1] if common else 0) / n,
        (common[1][1] if len(common) > 1 else 0) / n,
        sum(a == b for a, b in zip(tokens, tokens[1:], strict=False)) / n,
        len(set(lines)) / len(lines),
        len(data) / len(lines) / 100,
        *kinds,
        float(-(shares * np.log2(shares)).sum()),
    ]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(text) for text in texts], float).reshape(-1, STATISTICS)


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int = 20_000) -> Trees:
    """Learns the quality label from ``docs`` (id, text).

    The statistics are computed in Spark for about ``most_rows`` labelled documents
    at most, and the trees are fitted on that bounded table.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_table(texts)))

    rows = labelled(docs, labels, label_col, most_rows).select("id", "label", measured("text").alias("x"))
    found = sorted(rows.collect(), key=lambda r: (r["id"], r["x"]))
    return fit_trees(np.array([r["x"] for r in found]).reshape(-1, STATISTICS), np.array([r["label"] for r in found]))


def quality(model: Trees, text: Column) -> Column:
    """The score of a text from 0 to 1; higher means that label 1 is likelier. A
    null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(_table(texts)))

    return score(text)
