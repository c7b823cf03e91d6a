"""Near-duplicate groups from SimHash fingerprints, compared exactly in tiles.

Texts whose fingerprints differ in at most ``radius`` bits are linked, and a
group is everything reachable over links. Fingerprints are tiled by population
count (how many bits are set). Two fingerprints within the radius have counts
within the radius, so only such tile pairs meet; within a tile pair the same
rule is applied again to the counts of the four 16-bit quarters. What remains is
compared with exclusive-or and bit counts, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.components import components
from staffline.llm.tables import staged

HASH_SEED = 42
BLOCK = 1 << 20


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text: a bit is set if it is set in over
    half of the shingles' hashes. A text without words gives zero."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(shingle_words, len(tokens))
    total = len(tokens) - size + 1
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        block = np.fromiter(hashes, np.uint64, min(BLOCK, total - start))
        bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text_col: str, shingle_words: int, name: str) -> DataFrame:
    """``docs`` with the fingerprint of its text as a long column ``name``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return docs.withColumn(name, fingerprint(F.col(text_col)))


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints of ``a`` and ``b`` within ``radius`` bits."""

    def quarters(prints: np.ndarray) -> np.ndarray:
        return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)

    cells_a, of_a = np.unique(quarters(a), axis=0, return_inverse=True)
    cells_b, of_b = np.unique(quarters(b), axis=0, return_inverse=True)
    order = np.argsort(of_a, kind="stable")
    ends = np.cumsum(np.bincount(of_a, minlength=len(cells_a)))
    start = 0
    for cell, end in zip(cells_a, ends, strict=True):
        rows, start = order[start:end], end
        columns = np.flatnonzero((np.abs(cells_b - cell).sum(axis=1) <= radius)[of_b])
        step = max(1, BLOCK // max(1, len(columns)))
        for first in range(0, len(rows), step):
            some = rows[first : first + step]
            i, j = np.nonzero(np.bitwise_count(a[some, None] ^ b[columns]) <= radius)
            if len(i):
                yield some[i], columns[j]


def _join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merges the trees of each index pair; every entry then names its root."""
    while True:
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, above := root[root]):
            root[:] = above


def _tile_links(tile: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links inside one pair of tiles, as one edge from each linked node to the
    smallest node it is linked with here: never all pairs of a group."""
    tile = tile.sort_values("node")
    prints, nodes = tile["fingerprint"].to_numpy().view(np.uint64), tile["node"].to_numpy()
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("in_left", "in_right"))
    root = np.arange(len(tile))
    for i, j in _near(prints[left], prints[right], radius):
        _join_roots(root, left[i], right[j])
    linked = np.flatnonzero(root != np.arange(len(tile)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def links(nodes: DataFrame, radius: int, tile_rows: int = 1 << 16) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` (fingerprint, node) whose
    fingerprints differ in at most ``radius`` bits.

    A population count with over ``tile_rows`` fingerprints is dealt over
    several tiles, so a task compares two tiles of about that size at most.
    """
    ones = nodes.withColumn("ones", F.expr("bit_count(fingerprint)").cast("long"))
    sizes = ones.groupBy("ones").count().collect()  # 65 counts at most
    if not sizes:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    tiles = F.create_map(*[F.lit(x) for r in sizes for x in (r["ones"], -(-r["count"] // tile_rows))])

    def tile(count: Column, part: Column) -> Column:
        return count * F.lit(1 << 32) + part

    met = (
        ones.withColumn("tiles", tiles[F.col("ones")])
        .withColumn("own", tile(F.col("ones"), F.expr("pmod(xxhash64(fingerprint), tiles)")))
        .withColumn("met", F.explode(F.sequence(F.col("ones") - radius, F.col("ones") + radius)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.try_element_at(tiles, F.col("met")) - 1)))
        .withColumn("other", tile(F.col("met"), F.col("part")))
    )
    pairs = met.select(
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        (F.col("own") <= F.col("other")).alias("in_left"),
        (F.col("own") >= F.col("other")).alias("in_right"),
        "fingerprint",
        "node",
    )
    return pairs.groupBy("low", "high").applyInPandas(
        lambda tile_pair: _tile_links(tile_pair, radius), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """The fingerprint and group of every document.

    Returns ``id``, ``fingerprint`` (long) and ``component``, the smallest id
    reachable over links, the document's own included. Rows with equal texts are
    one group. A null or blank text has fingerprint zero and is linked like any
    other. A row without an id gets the group of its fingerprint, or null if no
    row with an id has it. Repeated rows stay repeated; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = staged(
        with_fingerprint(docs, "text", shingle_words, "fingerprint").select("id", "fingerprint"), "simhash"
    )
    nodes = staged(
        prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node")), "simhash-nodes"
    )
    groups = nodes.join(components(links(nodes, radius)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    return prints.join(groups, "fingerprint", "left").select("id", "fingerprint", "component")
