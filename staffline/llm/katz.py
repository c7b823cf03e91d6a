"""A Katz backoff language model of word pairs, trained and evaluated in Spark.

A pair seen in training keeps its Good-Turing discounted share of its first word's
occurrences. What the discounts free goes to unseen pairs in proportion to the
words' own probabilities, so the probabilities after every word sum to one.

Every word seen in training has pairs of its own. Pairs are keyed by the 64-bit hashes
of their words, so no task needs a list of all words. Each block of documents lists
its distinct pairs once, cut into slices by first word, and a slice of all blocks is
counted and scored in one task, which gets the counts of the slice's words from the
table of all words. A first word that would fill a slice alone is dealt over all
slices by its second word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.hashing import WordHashes
from staffline.llm.tables import staged

#: No word is empty, so the empty string stands for the end of a text.
END = b""
#: Counts above this are not discounted.
DISCOUNTED = 5
#: Characters of text whose tokens are held together in one task's memory. A longer
#: text makes a block of its own.
BLOCK_CHARS = 1 << 22

_DOCUMENTS = "ids array<string>, held_out array<boolean>, n_tokens array<long>"
_BLOCKS = (
    "slice int, block long, firsts binary, seconds binary, keys binary, trained binary, runs binary, places binary, "
    + _DOCUMENTS
)
_SLICES = (
    "slice int, firsts binary, seconds array<long>, keys binary, counts binary, sizes array<long>, "
    "block long, pairs binary, runs binary, places binary, " + _DOCUMENTS
)
_WORDS = "slice int, known binary, first array<long>, total array<double>, left array<double>, seen array<double>"
_SCORES = "block long, places binary, known binary, base array<double>, score array<double>, " + _DOCUMENTS


def _pack(values: np.ndarray) -> bytes:
    """Small numbers in any order, all their lowest bytes first, so the high bytes
    compress away."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _pack_ascending(values: np.ndarray) -> bytes:
    return _pack(np.diff(values.astype(np.int64), prepend=0))


def _unpack_ascending(data: bytes) -> np.ndarray:
    return _unpack(data).cumsum()


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """The kept share of a count r, at index min(r, 6). Katz's Good-Turing ratios;
    where the counts are too few for them, r loses n1 / (n1 + 2 n2) or a half."""
    n = [0] + [counts_of_counts.get(r, 0) for r in range(1, DISCOUNTED + 2)]
    kept = np.ones(DISCOUNTED + 2)
    if all(n[1:]):
        common = (DISCOUNTED + 1) * n[-1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            kept[r] = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common < 1 else 0
    if not all(n[1:]) or not ((kept[1:-1] > 0) & (kept[1:-1] < 1)).all():
        lost = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        kept[1:-1] = 1 - lost / np.arange(1, DISCOUNTED + 1)
    return kept


@dataclass(frozen=True)
class WordShares:
    """The model's probability of a single word, given its training count. All words
    with count zero are one unknown word."""

    kept: np.ndarray
    total: int
    scale: float
    unknown: float

    @classmethod
    def learn(cls, sizes: dict[int, int], total: int) -> WordShares:
        """From the number of words with each count."""
        kept = discounts(sizes)
        left = sum(n * kept[min(r, DISCOUNTED + 1)] * r for r, n in sizes.items()) / max(1, total)
        # At least one unseen token in the whole text is expected.
        scale = min(1.0, (1 - 1 / (total + 1)) / max(left, 1e-300))
        return cls(kept, total, scale, 1 - scale * left)

    def of(self, counts: np.ndarray) -> np.ndarray:
        known = self.scale * self.kept[np.minimum(counts, DISCOUNTED + 1)] * counts / max(1, self.total)
        return np.where(counts > 0, known, self.unknown)


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in order, cut so that each part has about BLOCK_CHARS at most."""
    for batch in batches:
        block = batch["text"].str.len().fillna(0).cumsum() // BLOCK_CHARS
        for _, part in batch.groupby(block.to_numpy(), sort=False):
            yield part


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in _parts(batches):
            found = np.concatenate([hashes.of(_tokens(text)) for text in batch["text"]])
            words, counts = np.unique(found, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "count": counts})

    counts = docs.select("text").mapInPandas(count, "word long, count long")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _cuts(values: np.ndarray) -> list[np.ndarray]:
    """The places of each distinct value, values and places in ascending order."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)


def _blocks(docs: DataFrame, hot: np.ndarray, slices: int) -> DataFrame:
    """One row for each slice of a block's pairs. A block's first row also has its
    documents. First words in ``hot`` are dealt over all slices."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for number, batch in enumerate(_parts(batches)):
            found = [hashes.of(_tokens(text)) for text in batch["text"]]
            sizes = np.array([len(f) for f in found])
            words, second = np.unique(np.concatenate(found).view(np.int64), return_inverse=True)
            del found
            # A text's first word follows the end of the text before.
            keys = np.concatenate([second[-1:], second[:-1]]) * len(words) + second
            del second
            order = np.argsort(keys, kind="stable")
            keys, doc = keys[order], np.repeat(np.arange(len(batch), dtype=np.int32), sizes)[order]
            del order
            at = np.flatnonzero(np.diff(keys, prepend=-1))
            runs = np.diff(at, append=len(keys))
            first, second = np.divmod(keys[at], len(words))
            del keys
            trained = np.add.reduceat((~batch["held_out"].to_numpy(bool))[doc], at, dtype=np.int64)
            dealt = words[first] ^ np.where(np.isin(words, hot)[first], words[second], 0)
            of = (dealt.view(np.uint64) % np.uint64(slices)).astype(np.int32)
            rows = []
            for own, tokens in zip(_cuts(of), _cuts(np.repeat(of, runs)), strict=True):
                (firsts, a), (seconds, b) = (np.unique(x[own], return_inverse=True) for x in (first, second))
                keyed = map(_pack_ascending, (words[firsts], words[seconds], a * len(seconds) + b))
                counted = map(_pack, (trained[own], runs[own], doc[tokens]))
                rows.append((int(of[own[0]]), (TaskContext.get().partitionId() << 32) + number, *keyed, *counted))
            documents = [(batch["id"].to_numpy(object), batch["held_out"].to_numpy(bool), sizes)]
            documents += [(None, None, None)] * (len(rows) - 1)
            columns = [c.split()[0] for c in _BLOCKS.split(", ")]
            yield pd.DataFrame([r + d for r, d in zip(rows, documents, strict=True)], columns=columns)

    return docs.mapInPandas(split, _BLOCKS)


def _pair_counts(blocks: pd.DataFrame) -> pd.DataFrame:
    """The pairs in one slice of all blocks with their training counts, then for each
    block which of them it has."""
    own = [(_unpack_ascending(f), _unpack_ascending(s)) for f, s in zip(blocks["firsts"], blocks["seconds"], strict=True)]
    firsts, seconds = (np.unique(np.concatenate(words)) for words in zip(*own, strict=True))
    keys = []
    for (a, b), packed in zip(own, blocks["keys"], strict=True):
        first, second = np.divmod(_unpack_ascending(packed), len(b))
        keys.append(np.searchsorted(firsts, a)[first] * len(seconds) + np.searchsorted(seconds, b)[second])
    ends = np.cumsum([len(k) for k in keys])[:-1]
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate([_unpack(t) for t in blocks["trained"]])).astype(np.int64)
    sizes = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    model = {"firsts": _pack_ascending(firsts), "seconds": seconds, "keys": _pack_ascending(keys)}
    model |= {"counts": _pack(counts), "sizes": sizes}
    asked = blocks.drop(columns=["firsts", "seconds", "keys", "trained"])
    asked["pairs"] = [_pack_ascending(pairs) for pairs in np.split(at, ends)]
    rows = [{"slice": blocks["slice"].iloc[0], **model}, *asked.to_dict("records")]
    columns = [c.split()[0] for c in _SLICES.split(", ")]
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object) for c in columns})


@dataclass(frozen=True)
class Slice:
    """The pairs of one slice: places of their words, training counts, and the
    probability of the second words on their own."""

    firsts: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    shares: np.ndarray

    def sums(self, kept: np.ndarray) -> pd.DataFrame:
        """For each first word: its pairs, what the discounts leave of them, and the
        probability of the second words on their own."""
        left = kept[np.minimum(self.counts, DISCOUNTED + 1)] * self.counts
        sums = {"total": self.counts, "left": left, "seen": self.shares * (self.counts > 0)}
        return pd.DataFrame({k: np.bincount(self.first, v, len(self.firsts)) for k, v in sums.items()}, self.firsts)

    def log_shares(self, sums: pd.DataFrame, kept: np.ndarray) -> np.ndarray:
        """log10 of each pair's probability: its own if it was seen, else the weight of
        its first word times the second word's; the latter alone for a new first word."""
        total, left, seen = (sums[c].to_numpy(float) for c in ("total", "left", "seen"))
        factor, weight = np.ones(len(sums)), np.ones(len(sums))
        old = total > 0
        factor[old], weight[old] = backoff(total[old], left[old], seen[old])
        own = factor[self.first] * kept[np.minimum(self.counts, DISCOUNTED + 1)] * self.counts
        own /= np.maximum(total, 1)[self.first]
        return np.log10(np.maximum(np.where(self.counts > 0, own, weight[self.first] * self.shares), 1e-300))


def _known(seconds: np.ndarray, words: pd.DataFrame) -> np.ndarray:
    """The training counts of ``seconds``, in ascending order. ``words`` has those of
    them that were seen in training."""
    counts = np.zeros(len(seconds), np.int64)
    counts[np.searchsorted(seconds, words["word"].to_numpy(np.int64))] = words["count"]
    return counts


def _slice(row, known: np.ndarray, shares: WordShares) -> tuple[Slice, np.ndarray]:
    """A slice's pairs and the training counts of their second words."""
    first, second = np.divmod(_unpack_ascending(row["keys"]), len(known))
    return Slice(_unpack_ascending(row["firsts"]), first, _unpack(row["counts"]), shares.of(known)[second]), known[second]


def backoff(total: np.ndarray, left: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A factor on seen pairs and the weight of unseen ones, for each first word.

    The factor is one unless the discounts free less than one pair's worth. If every
    word was seen after the first word, its pairs share all of the probability.
    """
    share, rest = left / total, 1 - seen
    factor = np.where(rest > 1e-9, np.minimum(1, (1 - 1 / (total + 1)) / share), 1 / share)
    return factor, np.where(rest > 1e-9, (1 - factor * share) / np.maximum(rest, 1e-9), 0)


def score_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    held_out,
    slice_tokens: int = 1 << 21,
) -> DataFrame:
    """Scores every text with a model learned from the rows where ``held_out`` (a
    Boolean column expression) is not true.

    Tokens are the words, A-Z lower-cased, and one end of text; a null text has only
    the end. Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability with single
    words and one added to each count) and ``score`` (the model's). Counts cover all
    training rows. Without any training row every word is unknown. Repeated rows
    are scored, and learned from, one by one; other columns are ignored.
    """
    rows = docs.select(
        # As text, since pandas would round large numbers next to a null.
        F.col(id_col).cast("long").cast("string").alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    words = staged(_word_counts(rows.where("not held_out")), "words")
    sizes = {r["count"]: r["n"] for r in words.groupBy("count").agg(F.count("*").alias("n")).collect()}
    total, distinct = sum(r * n for r, n in sizes.items()), sum(sizes.values())
    shares = WordShares.learn(sizes, total)
    slices = max(1, -(-total // slice_tokens))
    # Fewer words than slices are that frequent.
    hot = [r["word"] for r in words.where(F.col("count") > total / slices).collect()] if slices > 1 else []

    blocks = _blocks(rows, np.array(hot, np.int64), slices)
    pairs = staged(blocks.groupBy("slice").applyInPandas(_pair_counts, _SLICES), "word-pairs")
    models = pairs.where("keys is not null")
    found = models.select(F.posexplode("sizes").alias("r", "n")).groupBy("r").agg(F.sum("n").alias("n")).collect()
    kept = discounts({r["r"] + 1: r["n"] for r in found})
    known = models.select(F.col("slice").alias("of"), F.explode("seconds").alias("word")).join(words, "word")

    def count_words(model: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        """The counts of a slice's second words, and its part of the sums of the first
        words that are dealt over all slices."""
        row = model.iloc[0]
        counts = _known(np.asarray(row["seconds"], np.int64), words)
        sums = _slice(row, counts, shares)[0].sums(kept) if hot else pd.DataFrame(columns=["total", "left", "seen"])
        sums = sums[sums.index.isin(hot)]
        columns = [sums.index.to_numpy(np.int64), *(sums[c].to_numpy(float) for c in sums)]
        return pd.DataFrame([(row["slice"], _pack(counts), *columns)], columns=[c.split()[0] for c in _WORDS.split(", ")])

    parts = models.select("slice", "firsts", "seconds", "keys", "counts").groupBy("slice").cogroup(known.groupBy("of"))
    counted = staged(parts.applyInPandas(count_words, _WORDS), "slice-words")
    often = counted.select(F.inline(F.arrays_zip("first", "total", "left", "seen"))).groupBy("first")
    often = often.agg(*[F.sum(c).alias(c) for c in ("total", "left", "seen")]).toPandas().set_index("first")

    def score(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        asked = rows["keys"].isna()
        model, counts = _slice(rows[~asked].iloc[0], _unpack(words["known"].iloc[0]), shares)
        sums = model.sums(kept)
        sums.update(often)
        logs, base = model.log_shares(sums, kept), np.log10(counts + 1.0)
        out = []
        for row in rows[asked].itertuples():
            at, places = np.repeat(_unpack_ascending(row.pairs), _unpack(row.runs)), _unpack(row.places)
            docs = np.flatnonzero(np.bincount(places))
            seen, *scores = (np.bincount(places, v[at])[docs] for v in (counts > 0, base, logs))
            out.append((row.block, _pack_ascending(docs), _pack(seen), *scores, row.ids, row.held_out, row.n_tokens))
        return pd.DataFrame(out, columns=[c.split()[0] for c in _SCORES.split(", ")])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        own = parts[parts["ids"].notna()].iloc[0]
        sums = np.zeros((3, len(own["ids"])))
        for part in parts.itertuples():
            sums[:, _unpack_ascending(part.places)] += [_unpack(part.known), part.base, part.score]
        columns = {"id": own["ids"], "held_out": own["held_out"], "n_tokens": own["n_tokens"]}
        return pd.DataFrame(columns | {"n_known": sums[0].astype(np.int64), "base": sums[1], "score": sums[2]})

    counts = counted.select("slice", "known").groupBy("slice")
    scores = pairs.drop("sizes", "seconds").groupBy("slice").cogroup(counts).applyInPandas(score, _SCORES)
    return (
        scores.groupBy("block")
        .applyInPandas(add, "id string, held_out boolean, n_tokens long, n_known long, base double, score double")
        .select(
            F.col("id").cast("long").alias("id"),
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
            "score",
        )
    )
