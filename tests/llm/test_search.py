"""Ranked search against a plain scorer. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from staffline.llm import search
from staffline.llm.queries import benchmark_search
from staffline.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(UPPER))


def _expected(docs, items, most=20):
    """(item, rank, doc, score), every document scored for every item."""
    found = [(doc, Counter(_terms(text))) for doc, text in docs if _terms(text)]
    n_docs, total = len(found), sum(sum(c.values()) for _, c in found)
    holders = Counter(t for _, c in found for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
    out = []
    for item, text in items:
        scores = []
        for doc, counts in found:
            m = 75 + 25 * sum(counts.values()) * n_docs // total
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in _terms(text))
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc, doc))
        out += [(item, i + 1, doc, -s) for i, (s, _, doc) in enumerate(sorted(scores, key=lambda x: x[:2])[:most])]
    return sorted(out, key=str)


def test_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(150)] + ["Éa", "ÉA", "日本", "K"]
    text = lambda n: " ".join(vocabulary[min(int(rng.paretovariate(0.6)), len(vocabulary)) - 1] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 460)]  # copies tie
    docs += [(None, docs[7][1]), (None, "w1"), (1, docs[1][1]), (500, None), (501, "- . \n"), (502, "W3\x00w4_w5-" * 20_000)]
    items = [(i, text(rng.randrange(1, 40))) for i in range(30)]
    items += [(30, " ".join(vocabulary)), (31, docs[7][1]), (32, None), (33, "!"), (34, "unseen"), (None, "w1 w1 w2"), (3, "w9")]
    frame = spark.createDataFrame([(*d, "r", 1) for d in docs], "doc_id long, text string, item string, rank int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = _expected(docs, items)
    run = lambda: sorted(map(tuple, rank_documents(frame.repartition(5), "doc_id", "text", asked, "item_id", "text").collect()), key=str)
    assert run() == expected
    monkeypatch.setattr(search, "MOST_ITEMS", 15)  # several passes over the documents
    assert run() == expected


def test_small_blocks_rank_alike():
    rng = random.Random(4)
    item = lambda: search.Ranking(np.arange(70), np.arange(1, 71), 20)
    whole, cut = item(), item()
    ids, sizes = np.arange(300), np.array([rng.randrange(100, 200) for _ in range(300)])
    cells = sorted({(rng.randrange(300), rng.randrange(70)) for _ in range(3000)})
    places, numbers = (np.array(x) for x in zip(*cells))
    counts = np.array([rng.randrange(1, 9) for _ in cells])
    search.Block.of(ids, sizes, numbers, places, counts, 70, (300, 45_000)).search(whole)
    for at in range(0, 300, 7):
        own = (places >= at) & (places < at + 7)
        some = search.Block.of(
            ids[at : at + 7], sizes[at : at + 7], numbers[own], places[own] - at, counts[own], 70, (300, 45_000)
        )
        some.search(cut)
    assert whole.ids.tolist() == cut.ids.tolist() and whole.scores.tolist() == cut.scores.tolist()


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert rank_documents(docs.limit(0), "doc_id", "text", docs, "doc_id", "text").collect() == []
    assert rank_documents(docs, "doc_id", "text", docs.limit(0), "doc_id", "text").collect() == []


def test_benchmark_items_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    found = benchmark_search(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == _expected(read("documents"), read("benchmark"))
