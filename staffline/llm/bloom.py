"""Bloom filters of the keys seen at least once and at least twice.

Each task fills its own pair of filters and hands them on in slices. Two pairs
merge by or, and a key that each saw once has its bits in both once-seen filters,
so their common bits join the twice-seen filter. A filter can name a key that was
not seen, never miss one that was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 16
#: 2^29 bits are 64 MB, the most that is ever sent to a task.
MOST_BITS = 1 << 29


def filter_bits(keys: int) -> int:
    """Sixteen bits for each key, as a power of two and bounded. With more keys
    than the largest filter is made for, more of them are named wrongly."""
    return min(MOST_BITS, max(SLICE * 8, 1 << (16 * max(1, keys) - 1).bit_length()))


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.view(np.uint64)
    mask = np.uint64(bits - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def has(seen: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter ``seen`` names each of ``hashes``."""
    first, second = _places(hashes, len(seen) * 8)
    at = lambda place: seen[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
    return (at(first) & at(second)).astype(bool)


def _add(seen: np.ndarray, hashes: np.ndarray) -> None:
    for place in _places(hashes, len(seen) * 8):
        np.bitwise_or.at(seen, place >> np.uint64(3), np.left_shift(1, place & np.uint64(7)).astype(np.uint8))


def _merge(slices: pd.DataFrame) -> pd.DataFrame:
    once, twice = np.zeros(SLICE, np.uint8), np.zeros(SLICE, np.uint8)
    for a, b in zip(slices["once"], slices["twice"], strict=True):
        a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        twice |= b | (once & a)
        once |= a
    return pd.DataFrame({"slice": slices["slice"][:1], "once": [once.tobytes()], "twice": [twice.tobytes()]})


def seen_filter(keys: DataFrame, hash_col: str, bits: int, times: int, builders: int = 256) -> np.ndarray:
    """The filter of the 64-bit hashes seen at least ``times`` (1 or 2) times.

    At most ``builders`` tasks fill filters, which bounds what a merge reads. The
    result has ``bits`` bits whatever the number of keys, so it is safe to send
    to every task.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            hashes, counts = np.unique(batch["hash"].to_numpy(), return_counts=True)
            _add(twice, hashes[(counts > 1) | has(once, hashes)])
            _add(once, hashes)
        for at in np.flatnonzero(once.reshape(-1, SLICE).any(axis=1)):
            part = slice(at * SLICE, (at + 1) * SLICE)
            yield pd.DataFrame({"slice": [at], "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    schema = "slice long, once binary, twice binary"
    filled = keys.select(F.col(hash_col).alias("hash")).coalesce(builders).mapInPandas(fill, schema)
    merged = filled.groupBy("slice").applyInPandas(_merge, schema)
    seen = np.zeros(bits // 8, np.uint8)
    for row in merged.select("slice", "once" if times == 1 else "twice").toLocalIterator():
        seen[row[0] * SLICE : (row[0] + 1) * SLICE] = np.frombuffer(row[1], np.uint8)
    return seen


def in_filter(keys: DataFrame, hash_col: str, seen: np.ndarray) -> Column:
    """Whether the filter names a row's hash."""
    shared = keys.sparkSession.sparkContext.broadcast(seen)

    @F.pandas_udf("boolean")
    def named(hashes: pd.Series) -> pd.Series:
        return pd.Series(has(shared.value, hashes.to_numpy()))

    return named(F.col(hash_col))
