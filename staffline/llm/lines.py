"""Removal of lines that many documents share, such as menus and legal notes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.bloom import filter_bits, in_filter, seen_filter
from staffline.llm.tables import staged


def _key(line: bytes) -> bytes:
    """A 128-bit digest of a stripped, lower-cased line."""
    return xxhash.xxh3_128_digest(line)


def _keys(text: str, min_chars: int) -> list[bytes]:
    """The key of each line of ``text``; empty for a line under ``min_chars``."""
    lines = map(bytes.strip, text.encode().lower().split(b"\n"))
    return [
        _key(line) if len(line) >= min_chars and len(line.decode()) >= min_chars else b"" for line in lines
    ]


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row (id, key) for each different long line of a document."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set(_keys(text, min_chars)) - {b""} for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": np.repeat(batch["id"].to_numpy(np.int64), [len(keys) for keys in found]),
                    "key": [key for keys in found for key in keys],
                }
            )

    known = docs.where("id is not null and text is not null").select("id", "text")
    return known.mapInPandas(split, "id long, key binary")


def drop_shared_lines(
    docs: DataFrame, id_col: str, text_col: str, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. A shared line of at least ``min_chars`` characters stays only
    in the document with the largest id; there, and below either bound, every line
    stays as it was.

    Two Bloom filters, of keys seen once and twice, name the keys that may repeat.
    Only those are shuffled, counted exactly and given the document that keeps
    them, so a wrongly named key changes nothing.

    Returns ``id``, ``n_lines`` (before dropping), ``n_dropped``, ``text`` and
    ``row``, the input row as a struct, so no column name can clash. A null text
    stays null and counts as one line. Rows with one id count as one document and
    lose the same lines; a row without an id keeps all of its lines.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row")
    )
    keys = staged(_line_keys(rows, min_chars).withColumn("hash", F.xxhash64("key")), "line-keys")
    repeated = seen_filter(keys, "hash", filter_bits(keys.count()), times=2)
    suspects = staged(keys.where(in_filter(keys, "hash", repeated)).select("key", "id"), "repeated-lines")
    shared = suspects.distinct().groupBy("key").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
    # Written, so that the join below can split a line that a third of all rows hold.
    shared = staged(shared.where(F.col("documents") >= min_documents), "shared-lines")
    dropped = (
        suspects.join(shared, "key").where("id < keeper").groupBy("id").agg(F.collect_set("key").alias("drop"))
    )

    @F.pandas_udf("text string, n_dropped long")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        kept, counts = [], []
        for text, drop in zip(texts, drops, strict=True):
            if text is None:
                kept.append(None)
                counts.append(0)
                continue
            drop = set(drop)
            lines = text.split("\n")
            stay = [line for line, key in zip(lines, _keys(text, min_chars), strict=True) if key not in drop]
            kept.append("\n".join(stay))
            counts.append(len(lines) - len(stay))
        return pd.DataFrame({"text": kept, "n_dropped": counts})

    # Texts without a line to drop are not sent to Python.
    affected = F.when(F.col("drop").isNotNull(), F.col("text"))
    joined = rows.join(dropped.hint("shuffle_hash"), "id", "left").withColumn("cut", without(affected, "drop"))
    return joined.select(
        "id",
        F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
        F.col("cut.n_dropped").alias("n_dropped"),
        F.when(F.col("drop").isNotNull(), F.col("cut.text")).otherwise(F.col("text")).alias("text"),
        "row",
    )
