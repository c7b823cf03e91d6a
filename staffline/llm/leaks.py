"""Benchmark passages inside training documents, found by winnowing.

A document leaks a benchmark item if it holds a window of ``window`` consecutive
words of it; an item with fewer words is one window. Both sides keep, from every
run of overlapping word k-grams that fits a window, the smallest hash. Equal
windows keep equal hashes, so every shared window meets in the join on them. Each
meeting is then extended word by word and counts only if a whole window agrees.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.bloom import filter_bits, has, seen_filter
from staffline.llm.hashing import WordHashes
from staffline.llm.tables import staged

#: ASCII letters and digits and all bytes of non-ASCII characters are word bytes.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: A kept gram: where it starts, its words, whether it is a whole short item, its
#: hash, and the words around it with the number of words that stand before it.
_PRINTS = "array<struct<at:long,size:int,whole:boolean,hash:long,before:int,words:string>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def n_words(text: Column) -> Column:
    """The number of words that ``split_words`` finds; null for null."""
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def _grams(hashes: np.ndarray, size: int, whole: bool = False) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    count = max(0, len(hashes) - size + 1)
    mixed = np.full(count, 2 * size + whole, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _winnow(grams: np.ndarray, run: int) -> np.ndarray:
    """Where the last smallest hash of each ``run`` consecutive ones is."""
    count = max(0, len(grams) - run + 1)
    least, at = grams[:count], np.arange(count)
    for i in range(1, run):
        other = grams[i : i + count]
        lower = other <= least
        least, at = np.where(lower, other, least), np.where(lower, np.arange(i, i + count), at)
    return np.unique(at)


def _prints(words: list[bytes], at: np.ndarray, grams: np.ndarray, size: int, window: int) -> list[tuple]:
    """The grams at ``at`` with all words that a window around them can reach."""
    reach = window - size
    return [
        (i, size, not reach, h, min(i, reach), b" ".join(words[max(0, i - reach) : i + window]).decode())
        for i, h in zip(at.tolist(), grams[at].view(np.int64).tolist(), strict=True)
    ]


def _item_prints(items: DataFrame, window: int, gram: int) -> DataFrame:
    """The kept grams of every item; the whole item if it is under a window."""

    @F.pandas_udf(_PRINTS)
    def prints(texts: pd.Series) -> pd.Series:
        hashes, out = WordHashes(), []
        for text in texts:
            words = split_words(text)
            hashed = hashes.of(words)
            if 0 < len(words) < window:
                grams = _grams(hashed, len(words), whole=True)
                out.append(_prints(words, np.zeros(1, np.int64), grams, len(words), len(words)))
            else:
                grams = _grams(hashed, gram)
                out.append(_prints(words, _winnow(grams, window - gram + 1), grams, gram, window))
        return pd.Series(out)

    return items.select("item", F.explode(prints("text")).alias("print")).select("item", "print.*")


def find_leaks(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    items: DataFrame,
    item_id_col: str,
    item_text_col: str,
    window: int = 10,
    gram: int = 5,
) -> DataFrame:
    """How much of every document stands in the benchmark ``items``.

    Words are runs of letters and digits, A-Z lower-cased. Returns one row for
    each document row: ``id``, ``n_words``, ``n_hit`` (words inside any occurring
    window) and ``items``, the distinct ids of the items with an occurring window.
    A null or wordless text has no words and no hits. An item without words never
    occurs; one without an id marks words but is not listed. Repeated document
    rows are judged one by one. Other columns are ignored.
    """
    items = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    item_prints = staged(_item_prints(items, window, gram), "item-prints")
    seen = seen_filter(item_prints, "hash", filter_bits(item_prints.count()), times=1)
    shared = docs.sparkSession.sparkContext.broadcast(seen)
    short = [r["size"] for r in item_prints.where("whole").select("size").distinct().collect()]

    @F.pandas_udf(f"n_words long, prints {_PRINTS}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        hashes, counts, out = WordHashes(), [], []
        for text in texts:
            words = split_words(text)
            hashed = hashes.of(words)
            grams = _grams(hashed, gram)
            at = _winnow(grams, window - gram + 1)
            found = _prints(words, at[has(shared.value, grams[at])], grams, gram, window)
            for size in short:
                grams = _grams(hashed, size, whole=True)
                found += _prints(words, np.flatnonzero(has(shared.value, grams)), grams, size, size)
            counts.append(len(words))
            out.append(found)
        return pd.DataFrame({"n_words": counts, "prints": out})

    scanned = staged(
        docs.select(F.col(id_col).alias("id"), scan(F.col(text_col)).alias("scan")).select(
            F.monotonically_increasing_id().alias("row"), "id", "scan.*"
        ),
        "document-prints",
    )

    @F.pandas_udf("before long, after long")
    def agree(
        size: pd.Series, words: pd.Series, before: pd.Series, item_words: pd.Series, item_before: pd.Series
    ) -> pd.DataFrame:
        """Equal words before the shared gram and from its start on."""
        out = []
        for n, a, i, b, j in zip(size, words, before, item_words, item_before, strict=True):
            a, b = a.split(" "), b.split(" ")
            left = right = 0
            while left < min(i, j) and a[i - left - 1] == b[j - left - 1]:
                left += 1
            while right < min(len(a) - i, len(b) - j) and a[i + right] == b[j + right]:
                right += 1
            out.append((left, right) if right >= n else (0, 0))
        return pd.DataFrame(out, columns=["before", "after"])

    met = (
        scanned.select("row", F.explode("prints").alias("d"))
        .select("row", "d.*")
        .join(item_prints.select("item", "hash", F.col("before").alias("j"), F.col("words").alias("b")), "hash")
        .withColumn("agree", agree("size", "words", "before", "b", "j"))
        .withColumn("length", F.col("agree.before") + F.col("agree.after"))
        .where(F.col("length") >= F.when(F.col("whole"), F.col("size")).otherwise(window))
        .withColumn("start", F.col("at") - F.col("agree.before"))
        .select("row", "item", "start", (F.col("start") + F.col("length")).alias("end"))
    )
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        met.withColumn("reached", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
        .groupBy("row")
        .agg(
            F.sum(F.greatest(F.col("end") - F.col("reached"), F.lit(0))).alias("n_hit"),
            F.collect_set("item").alias("items"),
        )
    )
    return scanned.join(hits, "row", "left").select(
        "id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
    )
