"""Packed pieces put together again. All texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from staffline.llm import packing
from staffline.llm.packing import deal, pack_documents
from staffline.llm.queries import packed_sequences

PATH = "$TOKENIZER_DIR/word_bpe_49k.json"
ODD = [None, "", " \n\t ", "It's 2x\x01 <|endoftext|>b \x01 ¿Qué? naïve é 日本", "x" * 50_000, "a b, " * 30_000]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.expandvars(PATH))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def _check(pieces, texts, encode, most):
    """Every token lies in one piece, and sequences are gapless and not padded."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], len(p["tokens"]) // 4))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= most and ends[-1] & (ends[-1] - 1) == 0
    own = defaultdict(list)
    for p in pieces:
        own[p["id"]].append((p["start"], p["tokens"], p["doc_tokens"]))
    assert own.keys() == dict(texts).keys()
    for id_, text in texts:
        parts, tokens = sorted(own[id_]), encode(text)
        assert np.frombuffer(b"".join(t for _, t, _ in parts), "<u4").tolist() == tokens
        assert [start for start, *_ in parts] == [0, *np.cumsum([len(t) // 4 for _, t, _ in parts])[:-1]]
        assert {n for *_, n in parts} == {len(tokens)}


def test_pieces_give_the_documents_back(spark, encode):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé'.-3K") for _ in range(rng.randrange(1, 9)))
    texts = [(2**60 + i, " ".join(word() for _ in range(int(10 * rng.paretovariate(1))))) for i in range(300)]
    texts += [(None, "no id"), *enumerate(ODD)]
    docs = spark.createDataFrame([(*t, 1, "s") for t in texts], "doc_id long, text string, start long, tokens string")
    for most in (4096, 64):
        _check(pack_documents(docs.repartition(3), "doc_id", "text", PATH, 2, most).collect(), texts, encode, most)


def test_rest_is_carried_on(encode, monkeypatch):
    """Sequences stay full from one pool to the next."""
    tokens = packing.WordTokens(os.path.expandvars(PATH))
    monkeypatch.setattr(packing.WordTokens, "MOST", 2)
    texts = ["One two three", "three, four!", "a<|ENDOFTEXT|>b", *ODD, "One two\x0bthree"]
    for parts in ([texts], [[t] for t in texts], [texts]):
        found = [np.frombuffer(t, "<u4").tolist() for part in parts for t in tokens.of(part)]
        assert found == [encode(t)[:-1] for t in texts]
    assert packing._capacities(4096 * 3 + 70, 4096, last=False).tolist() == [4096] * 3
    assert packing._capacities(4096 * 3 + 70, 4096, last=True).tolist() == [4096] * 3 + [64, 4, 2]


def test_costs_are_balanced():
    # No document costs more than an average sequence, so that balance is possible.
    rng = np.random.default_rng(6)
    sizes = (400 * rng.pareto(1.2, 2000) + 20).astype(np.int64).clip(max=2000)
    capacities = np.full(sizes.sum() // 4096, 4096)
    dealt = _squares(deal(sizes, capacities, 1 / 12288))
    ends = np.cumsum(sizes)
    cuts = np.unique(np.concatenate([[0], ends, np.arange(1, len(capacities) + 1) * 4096]))
    in_order = defaultdict(int)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        in_order[a // 4096] += (b - a) ** 2
    in_order = np.array([in_order[s] for s in range(len(capacities))], float)
    assert dealt.std() < 0.5 * in_order.std()


def _squares(pieces):
    sums = defaultdict(int)
    for _, _, length, sequence, _ in pieces:
        sums[sequence] += length**2
    return np.array([sums[s] for s in range(len(sums))], float)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, "doc_id", "text", PATH, 2).collect() == []


def test_query_columns_on_odd_rows(spark, data_root, encode):
    folder = f"{data_root}/odd"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = packed_sequences(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == texts.keys()
    known = {i: np.array(encode(t), "<u4") for i, t in texts.items()}
    for r in rows:
        own = known[r["doc_id"]]
        assert r["doc_tokens"] == len(own) and r["length"] > 0
        assert r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
    assert sum(r["length"] for r in rows) == sum(map(len, known.values()))
