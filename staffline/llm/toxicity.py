"""Toxicity by compression distance.

Short windows of a text are compressed twice with zstandard: once with a
dictionary trained on ordinary text, once with one that also holds text typical of
toxic documents. A window that shrinks more with the second resembles toxic text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.labels import labelled
from staffline.llm.tables import staged
from staffline.llm.trees import Trees, fit_trees

GRAM = 5
WINDOW, STEP = 6, 4
LEVEL = 6
FEATURES = 4


def _grams(word: bytes) -> set[bytes]:
    """The byte 5-grams of a word and of the spaces around it."""
    word = b" " + word.strip(b".,;:!?") + b" "
    return {word[i : i + GRAM] for i in range(max(1, len(word) - GRAM + 1))}


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _train(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too few samples to train on, the samples."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass(frozen=True)
class Dictionaries:
    ordinary: bytes
    toxic: bytes

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False)

    @cached_property
    def _pair(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return self._compressor(self.ordinary), self._compressor(self.toxic + self.ordinary)

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic}

    def distances(self, text: str | None) -> list[float]:
        """How many bytes the toxic dictionary saves: in the best window, in the
        mean of the best three, over all windows that save over three bytes, and
        the logarithm of the number of windows."""
        tokens, (plain, both) = _tokens(text), self._pair
        windows = (
            b" " + b" ".join(tokens[i : i + WINDOW]) + b" "
            for i in range(0, max(1, len(tokens) - WINDOW + STEP), STEP)
        )
        saved = np.array([len(plain.compress(w)) - len(both.compress(w)) for w in windows])
        best = np.sort(saved)[-3:]
        return [best[-1], best.mean(), np.maximum(saved - 3, 0).sum(), np.log(len(saved))]


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    thresholds: Trees

    def score(self, texts: pd.Series) -> np.ndarray:
        table = np.array([self.dictionaries.distances(t) for t in texts], float).reshape(-1, FEATURES)
        return self.thresholds.probability(table)


def _markers(sample: DataFrame, toxic: int, ordinary: int, ratio: float, share: float, most: int) -> list[bytes]:
    """5-grams that at least ``share`` of the toxic documents hold, ``ratio`` times
    as often as ordinary ones; the ``most`` frequent."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"], strict=True):
                seen[label].update(set().union(*map(_grams, set(_tokens(text)))))
        grams = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"gram": grams, "a": [seen[1][g] for g in grams], "b": [seen[0][g] for g in grams]})

    counts = sample.select("label", "text").mapInPandas(count, "gram binary, a long, b long")
    counts = counts.groupBy("gram").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    often = F.col("a") >= max(3, share * toxic)
    rare = (F.col("a") + 0.5) / toxic >= ratio * (F.col("b") + 0.5) / max(1, ordinary)
    return sorted(bytes(r["gram"]) for r in counts.where(often & rare).orderBy(F.desc("a"), "gram").limit(most).collect())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    most_rows: int = 20_000,
    ratio: float = 20.0,
    share: float = 0.02,
    sizes: tuple[int, int] = (8192, 1024),
    most_typical: int = 2000,
    most_repeats: int = 1000,
    most_ordinary: int = 1500,
) -> ToxicityModel:
    """Learns the toxic label from about ``most_rows`` labelled ``docs`` (id, text)
    at most.

    Most of a toxic document is ordinary text. The toxic dictionary is therefore
    trained on those words of toxic documents that hold a typical 5-gram. ``sizes``
    are the bytes of the ordinary and the toxic dictionary. A 5-gram is typical if at least
    ``share`` of the toxic documents hold it, ``ratio`` times as often as ordinary ones.

    What the dictionaries are trained on is bounded: the ``most_typical`` most frequent
    5-grams, and as many words with one, each repeated ``most_repeats`` times at most, and
    the texts of ``most_ordinary`` ordinary documents. Repeated rows count one by one, and
    rows without an id or a text teach nothing. The thresholds on the
    distances are calibrated on the same documents. Without toxic examples every
    text scores near zero.
    """
    sample = staged(labelled(docs, labels, label_col, most_rows).select("id", "label", "text"), "toxicity-sample")
    sample = sample.where("text is not null")
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, ordinary = counts.get(1, 0), counts.get(0, 0)
    markers = set(_markers(sample, toxic, ordinary, ratio, share, most_typical)) if toxic else set()

    def typical(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(w for text in batch["text"] for w in _tokens(text) if _grams(w) & markers)
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    words = sample.where("label = 1").select("text").mapInPandas(typical, "word binary, n long")
    words = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most_typical)
    toxic_words = [b" " + bytes(r["word"]) + b" " for r in words.collect() for _ in range(min(r["n"], most_repeats))]
    np.random.default_rng(1).shuffle(toxic_words)
    plain = sample.where("label = 0").orderBy(F.xxhash64("id", F.lit(5))).select("text").limit(most_ordinary)
    passages = [
        b" ".join(tokens[i : i + 8])
        for tokens in (_tokens(r["text"]) for r in plain.toLocalIterator())
        for i in range(0, len(tokens), 8)
    ]
    dictionaries = Dictionaries(_train(passages, sizes[0]), _train(toxic_words, sizes[1]))

    @F.pandas_udf("array<double>")
    def distances(texts: pd.Series) -> pd.Series:
        return pd.Series([dictionaries.distances(text) for text in texts])

    found = sorted(sample.select("id", "label", distances("text").alias("x")).collect())
    table = np.array([r["x"] for r in found], float).reshape(-1, FEATURES)
    return ToxicityModel(dictionaries, fit_trees(table, np.array([r["label"] for r in found]), trees=40, depth=3))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of a text from 0 to 1; higher means that label 1 is likelier. A
    null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)
