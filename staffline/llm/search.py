"""Ranked lexical search of all documents for a set of items.

A document scores for the words it shares with an item: rare words weigh more, further
occurrences add less and less, and long documents need more of them. All arithmetic
after the words' weights is in whole numbers, so ranks do not depend on the machine.

Documents are searched in blocks. A bitmap per word says which documents hold it. For
each item, the documents are grouped by the mask of the item's words that they hold,
and a mask has a greatest possible score. Masks are evaluated from the greatest one
down until no other can reach the ranking.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.tables import staged

#: Bytes that separate words: all of ASCII but letters and digits.
_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
_SPACED = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))
#: Documents and characters of text that are listed together.
BLOCK_DOCUMENTS, BLOCK_CHARS = 4096, 1 << 24
#: Words by documents that are held in memory at once.
CELLS = 1 << 24
#: Different words, or items, after which items are searched in another pass.
MOST_WORDS, MOST_ITEMS = 1 << 18, 1 << 14
#: Stands for a missing id, so that it sorts last and stays a whole number.
NO_ID = 2**63 - 1

_BLOCKS = "ids array<long>, sizes array<long>, words array<int>, places array<int>, counts array<int>"


def words(text: str | None) -> list[bytes]:
    """The runs of letters and digits of a text, only A-Z lower-cased; characters
    beyond ASCII are letters."""
    return (text or "").encode().lower().translate(_SPACED).split()


def _blocks(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Documents in blocks: their ids, how many words they have, and for each of the
    ``known`` words in a document its number, the document's place and the count."""

    def block(rows: list[tuple]) -> pd.DataFrame:
        ids, sizes, found, counts = zip(*rows, strict=True)
        places = np.repeat(np.arange(len(rows)), [len(f) for f in found])
        flat = [np.fromiter((x for part in parts for x in part), np.int32) for parts in (found, counts)]
        row = (np.array(ids), np.array(sizes), flat[0], places.astype(np.int32), flat[1])
        return pd.DataFrame([row], columns=[c.split()[0] for c in _BLOCKS.split(", ")])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, chars = [], 0
        for batch in batches:
            for id_, text in zip(batch["id"], batch["text"], strict=True):
                if not (own := words(text)):
                    continue
                counts = Counter(own)
                held = counts.keys() & known.keys()
                rows.append((id_, len(own), [known[w] for w in held], [counts[w] for w in held]))
                chars += len(text)
                if len(rows) == BLOCK_DOCUMENTS or chars >= BLOCK_CHARS:
                    yield block(rows)
                    rows, chars = [], 0
        if rows:
            yield block(rows)

    return docs.mapInPandas(split, _BLOCKS)


@dataclass
class Ranking:
    """The best documents of one item so far."""

    words: np.ndarray
    weights: np.ndarray
    most: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def least(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        best = np.lexsort((ids, -scores))[: self.most]
        best = best[scores[best] > 0]
        self.ids, self.scores = ids[best], scores[best]


@dataclass(frozen=True)
class Block:
    """Some documents with what each word adds to them (a row per word that any of them
    holds), and the same as bitmaps."""

    ids: np.ndarray
    row_of: np.ndarray
    parts: np.ndarray
    bitmaps: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, ids, sizes, numbers, places, counts, known: int, mean: tuple[int, int]) -> Block:
        documents, total = mean
        length = 75 + 25 * sizes * documents // total
        held, at = np.unique(numbers, return_inverse=True)
        parts = np.zeros((len(held), len(ids)), np.int32)
        counts = counts.astype(np.int64)
        parts[at, places] = 10**9 * counts // (1000 * counts + 12 * length[places])
        row_of = np.full(known, -1)
        row_of[held] = np.arange(len(held))
        most = parts.max(axis=1, initial=0).astype(np.int64)
        return cls(ids, row_of, parts, np.packbits(parts > 0, axis=1), most)

    def search(self, item: Ranking) -> None:
        rows = self.row_of[item.words]
        rows, weights = rows[rows >= 0], item.weights[rows >= 0]
        if (weights * self.most[rows]).sum() < item.least:
            return
        holds = np.unpackbits(self.bitmaps[rows], axis=1, count=len(self.ids))
        masks = np.zeros((len(self.ids), -(-len(rows) // 64) * 8), np.uint8)
        masks[:, : -(-len(rows) // 8)] = np.packbits(holds, axis=0).T
        masks = masks.view(np.uint64)
        masks = masks[:, 0] if masks.shape[1] == 1 else masks
        _, first, mask = np.unique(masks, axis=0, return_index=True, return_inverse=True)
        # The documents of a mask follow each other, those of the greatest mask first.
        limits = ((weights * self.most[rows]) @ holds[:, first].astype(np.int64))[mask.ravel()]
        order = np.argsort(-limits, kind="stable")
        limits, at, step = limits[order], 0, 64
        while at < len(order) and limits[at] >= item.least:
            some = order[at : at + step]
            item.offer(self.ids[some], weights @ self.parts[np.ix_(rows, some)].astype(np.int64))
            at, step = at + step, step * 2


def _search(docs: DataFrame, items: list[tuple[int, Counter]], most: int) -> DataFrame:
    """The best documents of each item (number, words): ``item``, ``doc`` and ``score``."""
    known = {word: n for n, word in enumerate(sorted(set().union(*(own for _, own in items))))}
    blocks = staged(_blocks(docs, known), "search-blocks")
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    documents, total = blocks.agg(F.sum(F.size("ids").cast("long")), F.sum(sizes)).first()
    # At most MOST_WORDS words and those of one item.
    holders = blocks.select(F.explode("words").alias("word")).groupBy("word").count().toPandas()
    held = np.zeros(len(known))
    held[holders["word"]] = holders["count"]
    weights = np.floor(1000 * np.log((2 * (documents or 0) + 2) / (2 * held + 1))).astype(np.int64)
    queries = []
    for number, own in items:
        numbers = np.array([known[w] for w in own], np.int64)
        queries.append((number, numbers, weights[numbers] * np.array([*own.values()], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {number: Ranking(numbers, weights, most) for number, numbers, weights in shared.value}
        for row in (r for batch in batches for r in batch.itertuples()):
            step = max(8, CELLS // max(1, min(len(known), len(row.words))))
            for at in range(0, len(row.ids), step):
                own = slice(*np.searchsorted(row.places, [at, at + step]))
                docs, sizes = row.ids[at : at + step], row.sizes[at : at + step]
                block = Block.of(
                    docs, sizes, row.words[own], row.places[own] - at, row.counts[own], len(known), (documents, total)
                )
                for item in found.values():
                    block.search(item)
        for number, item in found.items():
            yield pd.DataFrame({"item": number, "doc": item.ids, "score": item.scores})

    return staged(blocks.mapInPandas(rank, "item long, doc long, score long"), "search-hits")


def rank_documents(
    docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text_col: str, most: int = 20
) -> DataFrame:
    """The ``most`` documents that match each item best: ``item``, ``rank`` (from 1),
    ``id`` and ``score``, always above 0; equal scores are ranked by ascending id.

    Every row of ``items`` is an item of its own, even if its id is missing or repeats;
    one without words finds nothing. Repeated documents are ranked one by one, those
    without an id after others of the same score. Null texts have no words; other
    columns are ignored. Items are sent to the tasks in passes of a bounded number of
    words, so their number is not limited by memory.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text")
    )
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
    asked = staged(asked.withColumn("item", F.monotonically_increasing_id()), "search-items")
    hits, block, found = [], [], set()
    for row in asked.select("item", "item_text").toLocalIterator():
        block.append((row["item"], Counter(words(row["item_text"]))))
        found |= block[-1][1].keys()
        if len(found) >= MOST_WORDS or len(block) >= MOST_ITEMS:
            hits.append(_search(texts, block, most))
            block, found = [], set()
    if block or not hits:
        hits.append(_search(texts, block, most))
    every = hits[0]
    for more in hits[1:]:
        every = every.union(more)
    best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    ranked = every.withColumn("rank", best).where(F.col("rank") <= most).join(asked.drop("item_text"), "item")
    return ranked.select(
        F.col("item_id").alias("item"), "rank", F.nullif("doc", F.lit(NO_ID)).alias("id"), "score"
    )
