"""Packing documents into token sequences of one length.

A training step is as slow as its most costly sequence. What a document costs grows
with its tokens and, as its tokens attend to each other, with their square. Documents
are therefore dealt in descending order, each to the sequence that costs least so far
among those with room for it. One that fits nowhere is cut, so every sequence is full.

Each task packs its own documents as it reads them, without any shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens that are packed together; the rest is carried on.
POOL = 1 << 20
#: Characters of text that are split into tokens together.
CHARS = 1 << 18
#: Signs of ASCII.
SIGNS = punctuation.encode()
#: Bytes of a token's number.
WIDTH = 4

_PIECES = "id string, start long, tokens binary, doc_tokens long, sequence_id long, offset long"


def _cut(word: bytes) -> tuple[bytes, bytes] | None:
    """A word and the signs at its end, if there are any after a Latin letter. No token
    joins the two."""
    own = word.rstrip(SIGNS)
    last = own[-2:].decode(errors="ignore")[-1:]
    return (own, word[len(own) :]) if len(own) < len(word) and last.isalpha() and last < "\u0250" else None


class WordTokens:
    """The token numbers of texts as little-endian 32-bit integers.

    Made for tokenizers that ignore case and white space, so that the tokens of a text
    are those of its words one after another. Words seen lately are not encoded again.
    """

    MOST = 1 << 19
    #: A character that is a token of its own, to tell words apart that are encoded together.
    MARK = "\x01"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.special = [str(t).encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lately, self.before = {}, {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{WIDTH}")

    def _learn(self, words: list[bytes]) -> None:
        tokens = self._encode("".join(f"{w.decode()} {self.MARK} " for w in words))
        ends = np.flatnonzero(tokens == self.mark).tolist()
        if len(ends) == len(words):
            data, starts = tokens.tobytes(), [0, *(end + 1 for end in ends)]
            self.lately.update((w, data[WIDTH * a : WIDTH * b]) for w, a, b in zip(words, starts, ends))
        else:  # a word has the mark itself
            self.lately.update((w, self._encode(w.decode()).tobytes()) for w in words)

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The tokens of different words."""
        if len(self.lately) > self.MOST:
            self.lately, self.before = {}, self.lately
        new = {w for w in words if w not in self.lately}
        ends = {w: cut for w in new if w not in self.before and (cut := _cut(w))}
        wanted = (new - ends.keys()).union(*ends.values())
        self.lately.update((w, self.before[w]) for w in wanted if w in self.before)
        if unseen := [w for w in wanted if w not in self.lately]:
            self._learn(unseen)
        self.lately.update((w, self.lately[a] + self.lately[b]) for w, (a, b) in ends.items())
        return [self.lately[w] for w in words]

    def of(self, texts: list[str | None]) -> list[bytes]:
        texts = [text or "" for text in texts]
        lower = [text.encode().lower() for text in texts]
        # A special token is only one in its own case, and may follow a letter.
        special = [any(token in text for token in self.special) for text in lower]
        split = [[] if own else text.split() for own, text in zip(special, lower, strict=True)]
        places, words = pd.factorize(np.array([w for own in split for w in own], object))
        tokens = self._words(words.tolist())
        # Each word's tokens are copied to all of its places at once.
        sizes = np.array([len(t) // WIDTH for t in tokens], np.int64)
        starts, counts = (np.cumsum(sizes) - sizes)[places], sizes[places]
        ends = np.cumsum(counts)
        flat = np.frombuffer(b"".join(tokens), f"<u{WIDTH}")
        flat = flat[np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())]
        bounds = np.append(0, ends)[np.cumsum([0, *map(len, split)])]
        own = [flat[a:b].tobytes() for a, b in pairwise(bounds)]
        return [self._encode(text).tobytes() if odd else o for odd, text, o in zip(special, texts, own, strict=True)]


@cache
def _word_tokens(path: str) -> WordTokens:
    """Kept by a Python worker from one task to the next."""
    return WordTokens(path)


def deal(sizes: np.ndarray, capacities: np.ndarray, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Places documents of the given sizes in sequences of the given capacities.

    Yields document, start, length, sequence and offset of each piece until every
    sequence is full. There must be enough documents for that. A piece of n tokens
    costs n + quadratic * n^2.
    """
    room, cost = capacities.copy(), np.zeros(len(capacities))
    left = len(capacities)
    for document in np.argsort(-sizes, kind="stable").tolist():
        start, rest = 0, int(sizes[document])
        while rest and left:
            fits = room >= rest
            at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            length = min(rest, int(room[at]))
            yield document, start, length, at, int(capacities[at] - room[at])
            room[at] -= length
            cost[at] += length + quadratic * length**2
            left -= room[at] == 0
            start, rest = start + length, rest - length


def _capacities(total: int, most: int, last: bool) -> np.ndarray:
    """Full sequences; at the end of a task the tokens left over fill shorter ones whose
    lengths are powers of two."""
    rest = total % most if last else 0
    shorter = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.array([most] * (total // most) + shorter, np.int64)


def pack_documents(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer: str,
    end: int,
    most: int = 4096,
    quadratic: float = 1 / 12288,
) -> DataFrame:
    """Cuts and packs the tokens of all documents into sequences of ``most`` tokens.

    ``tokenizer`` is the file of a tokenizer as ``WordTokens`` takes it; environment
    variables in it are those of the executors. ``end`` is the token that follows each
    document. ``quadratic`` is what attention adds to the cost of a token per token
    before it; the default suits a model 2,048 wide.

    Returns a row per piece: ``id``, ``start`` (tokens of the document before it),
    ``tokens`` (little-endian 32-bit integers), ``doc_tokens`` (of the whole document,
    with its end), ``sequence_id`` and ``offset`` (tokens of the sequence before it).
    Every sequence is full, except that the last tokens of a task fill up to
    log2(most) shorter ones, each a power of two long, which need no padding if batches
    come in such lengths. A null text has only its end. Rows with missing or repeated
    ids are packed one by one; other columns are ignored.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens_of, closing = _word_tokens(os.path.expandvars(tokenizer)), np.array([end], f"<u{WIDTH}").tobytes()
        first = TaskContext.get().partitionId() << 32
        # Documents waiting: id, tokens, and how many of them have been packed.
        waiting, held = [], 0

        def flush(last: bool) -> pd.DataFrame:
            nonlocal waiting, held, first
            capacities = _capacities(held, most, last)
            done = [packed for _, _, packed in waiting]
            sizes = np.array([len(data) // WIDTH - packed for _, data, packed in waiting], np.int64)
            rows = []
            for document, start, length, sequence, offset in deal(sizes, capacities, quadratic):
                id_, data, packed = waiting[document]
                start += packed
                own = data[WIDTH * start : WIDTH * (start + length)]
                rows.append((id_, start, own, len(data) // WIDTH, first + sequence, offset))
                done[document] = start + length
            waiting = [(i, data, n) for (i, data, _), n in zip(waiting, done, strict=True) if n * WIDTH < len(data)]
            held -= int(capacities.sum())
            first += len(capacities)
            return pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])

        for batch in batches:
            together = batch["text"].str.len().fillna(0).cumsum() // CHARS
            for _, part in batch.groupby(together.to_numpy(), sort=False):
                for id_, tokens in zip(part["id"], tokens_of.of(part["text"].tolist()), strict=True):
                    waiting.append((id_, tokens + closing, 0))
                    held += len(tokens) // WIDTH + 1
                if held >= POOL:
                    yield flush(last=False)
        if held:
            yield flush(last=True)

    # Ids travel as text, since pandas would round large numbers next to a null.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(pack, _PIECES).withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))
