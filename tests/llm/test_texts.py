"""Corpus operators on small tables against plain Python, odd rows included.

All texts, addresses and numbers here are made up for the tests.
"""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.llm import katz
from staffline.llm.components import components
from staffline.llm.katz import score_texts
from staffline.llm.leaks import find_leaks
from staffline.llm.lines import drop_shared_lines
from staffline.llm.minhash import fingerprint_edits
from staffline.llm.mixing import mix_sources
from staffline.llm.pii import find_personal_data
from staffline.llm.simhash import near_duplicates, simhash
from staffline.llm.trees import fit_trees
from staffline.llm.urls import judge_urls

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa") for b in ("ba", "de", "fi", "go", "hu", "to")]
ODD = [None, "", " \n ", "one", "x" * 50_000, "a b " * 5_000]
SCHEMA = "doc_id long, text string, source string, row string, id string, fingerprint string, drop string"


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _docs(spark, texts, sources=None):
    """Documents with extra columns named like the operators' own."""
    rows = [(i, t, sources[i] if sources else None, "r", "i", "f", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _by_id(frame):
    return {r["id"]: r for r in frame.collect()}


def test_personal_data_spans(spark):
    text = "é write a@b.example or 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111, call +1 (555) 010-9999."
    text += " iban GB82 WEST 1234 5698 7654 32, 4111111111111112, a@b.c_x@d.example"
    found = _by_id(find_personal_data(_docs(spark, [text, *ODD]), "doc_id", "text"))
    got = [(s["kind"], text[s["start"] : s["end"]]) for s in found[0]["spans"]]
    assert got == [
        ("email", "a@b.example"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("email", "a@b.c"),
        ("email", "_x@d.example"),
    ]
    assert found[0]["spans"][0]["score"] > found[0]["spans"][-1]["score"]
    assert all(not found[i]["spans"] for i in range(1, 1 + len(ODD)))


def test_iban_ends_before_the_next_word(spark):
    # Made-up sentences around the IBANs that standards give as examples.
    ibans = ["DE89370400440532013000", *["GB82 WEST 1234 5698 7654 32"] * 3, "NO93 8601 1117 947"]
    after = [" Please", " BIC WESTGB22", " I paid", " 2024", " DE89 3704 0044 0532 0130 00"]
    texts = [f"to {iban}{rest}" for iban, rest in zip(ibans, after, strict=True)] + ["DE89370400440532013000X"]
    found = _by_id(find_personal_data(_docs(spark, texts), "doc_id", "text"))
    got = [[t[s["start"] : s["end"]] for s in found[i]["spans"] if s["kind"] == "iban"] for i, t in enumerate(texts)]
    assert got == [*[[iban] for iban in ibans[:4]], [ibans[4], after[4].strip()], []]


def test_shared_lines_stay_once(spark):
    menu = "Home News Contact and everything else there is"
    texts = [f"own {i}\n {menu.upper() if i % 2 else menu}\t\nend" for i in range(6)] + ODD
    docs = _docs(spark, texts)
    kept = _by_id(drop_shared_lines(docs, "doc_id", "text"))
    assert [kept[i]["text"] for i in range(5)] == [f"own {i}\nend" for i in range(5)]
    assert [kept[i]["text"] for i in range(5, len(texts))] == texts[5:]
    assert (kept[0]["n_lines"], kept[0]["n_dropped"], kept[5]["n_dropped"], kept[6]["n_lines"]) == (3, 1, 0, 1)
    assert kept[0]["row"]["drop"] == "d"
    assert drop_shared_lines(docs.limit(0), "doc_id", "text").count() == 0


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [_sentence(rng, 80) for _ in range(40)]
    texts += [t.rsplit(" ", 1)[0] + " changed" for t in texts[:20]] + texts[:5] + ODD
    got = _by_id(near_duplicates(_docs(spark, texts), "doc_id", "text"))
    prints = np.array([simhash(t, 4) for t in texts], np.int64).view(np.uint64)
    group = np.arange(len(texts))
    for _ in texts:
        near = np.bitwise_count(prints[:, None] ^ prints) <= 4
        group = np.array([group[row].min() for row in near])
    assert [got[i]["component"] for i in range(len(texts))] == group.tolist()
    assert len(set(group)) < len(texts) - 10


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 0), 101: 100}


def test_url_rules_and_odd_urls(spark):
    urls = ["http://WWW.example.com/en/1", "http://a.example.com/en/", "https://shop.com/x?y=1", "x://b.net/es/#a"]
    urls += ["http://b.net/de/", "no url", None, "://", "http://example.com"]
    got = _by_id(judge_urls(spark.createDataFrame(list(enumerate(urls)), "id long, url string"), "id", "url"))
    assert [got[i]["rule"] for i in range(9)] == [
        "www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None, None,
    ]
    assert [got[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "block"]
    assert (got[0]["host"], got[0]["path"], got[6]["host"]) == ("www.example.com", "/en/1", "")


def test_fingerprints_estimate_overlap(spark):
    rng = random.Random(9)
    texts = [_sentence(rng, 600), _sentence(rng, 500), _sentence(rng, 3), None, "", _sentence(rng, 600)]
    got = _by_id(fingerprint_edits(_docs(spark, texts), "doc_id", "text", bucket_rows=2))
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert got[i]["edited"] == text[: len(text) - half] + following[:half]
    assert got[0]["near_edited"] == pytest.approx(1 / 3, abs=0.15)
    assert got[0]["near_next"] < 0.1 and got[3]["near_edited"] == 1
    assert got[3]["fingerprint"] == got[4]["fingerprint"] != got[0]["fingerprint"]


def test_leaks_match_brute_force(spark):
    rng = random.Random(2)
    items = [_sentence(rng, n) for n in (30, 12, 10, 7, 1)] + [None, "", "a b " * 20]
    texts = [_sentence(rng, 40) + " " + items[i % 5] + " " + _sentence(rng, 20) for i in range(15)] + ODD
    bench = spark.createDataFrame(list(enumerate(items)), "item long, text string")
    got = _by_id(find_leaks(_docs(spark, texts), "doc_id", "text", bench, "item", "text"))
    for i, text in enumerate(texts):
        words, hit, found = (text or "").split(), set(), set()
        for k, item in enumerate(items):
            item = (item or "").split()
            size = min(10, len(item))
            windows = {tuple(item[j : j + size]) for j in range(len(item) - size + 1)} if item else set()
            for j in range(len(words) - size + 1) if windows else ():
                if tuple(words[j : j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found.add(k)
        assert (got[i]["n_words"], got[i]["n_hit"], set(got[i]["items"])) == (len(words), len(hit), found)


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sources = [rng.choice(["a", "b", "c", "d", None]) for _ in range(300)]
    texts = [_sentence(rng, rng.randint(0, 60)) for _ in sources]
    docs = _docs(spark, texts, sources)
    first, again = (_by_id(mix_sources(d, "doc_id", "text", "source")) for d in (docs, docs.repartition(7)))
    assert {i: r["taken"] for i, r in first.items()} == {i: r["taken"] for i, r in again.items()}
    taken = {s: sum(r["taken"] for r in first.values() if r["source"] == s) for s in set(sources)}
    for r in first.values():
        assert r["size"] == len(texts[r["id"]].split()) and 0 <= r["taken"] <= 2 * r["size"]
        assert abs(taken[r["source"]] - r["target"]) <= 1 and r["target"] <= 2 * r["source_size"]
    assert sum(taken.values()) == pytest.approx(1.5 * sum(len(t.split()) for t in texts), abs=3)
    assert mix_sources(docs.limit(0), "doc_id", "text", "source").count() == 0


def test_language_model_is_normalised(spark):
    """The shares after each first word sum to one, however the pairs are cut."""
    rng = random.Random(5)
    texts = [_sentence(rng, 30) for _ in range(40)] + ODD[:4]
    docs = _docs(spark, texts)
    got = _by_id(score_texts(docs, "doc_id", "text", F.col("doc_id") % 5 == 0, slice_tokens=100))
    whole = _by_id(score_texts(docs, "doc_id", "text", F.col("doc_id") % 5 == 0))
    assert all(r["score"] == pytest.approx(whole[i]["score"]) for i, r in got.items())
    assert all(r["score"] < 0 for r in got.values()) and got[41]["n_tokens"] == 1

    shares = np.array([0.4, 0.3, 0.2, 0.1])
    kept = katz.discounts({1: 5, 2: 2})
    counts = np.array([[3, 1, 0, 0], [9, 0, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0], [1, 1, 1, 1]])
    model = katz.Slice(np.arange(5), np.repeat(np.arange(5), 4), counts.ravel(), np.tile(shares, 5))
    for logs in model.log_shares(model.sums(kept), kept).reshape(5, 4):
        assert math.fsum(10**logs) == pytest.approx(1)


def _kept(counts):
    """Good-Turing: the kept share of counts one to five; larger ones stay whole."""
    n = [sum(c == r for c in counts) for r in range(7)]
    if all(n[1:]) and 6 * n[6] < n[1]:
        common = 6 * n[6] / n[1]
        kept = [((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) for r in range(1, 6)]
        if all(0 < k < 1 for k in kept):
            return lambda c: kept[c - 1] if c <= 5 else 1
    lost = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    return lambda c: 1 - lost / c if c <= 5 else 1


def _katz(training):
    """A plain backoff model of word pairs: a function of a word and the one before."""
    tokens = [[*text.lower().split(), ""] for text in training]
    words = Counter(w for text in tokens for w in text)
    pairs = Counter(pair for text in tokens for pair in pairwise(["", *text]))
    total, kept, kept_pair = sum(words.values()), _kept(words.values()), _kept(pairs.values())
    left = sum(kept(c) * c for c in words.values()) / total
    scale = min(1, (1 - 1 / (total + 1)) / left)

    def single(word):
        return scale * kept(words[word]) * words[word] / total if word in words else 1 - scale * left

    def share(before, word):
        after = {b: c for (a, b), c in pairs.items() if a == before}
        if not after:
            return single(word)
        size = sum(after.values())
        own = {b: kept_pair(c) * c / size for b, c in after.items()}
        factor = min(1, (1 - 1 / (size + 1)) / sum(own.values()))
        if word in own:
            return factor * own[word]
        return (1 - factor * sum(own.values())) * single(word) / (1 - sum(map(single, after)))

    return share


@pytest.mark.parametrize("slice_tokens", [1 << 21, 150])
def test_language_scores_match_a_plain_model(spark, slice_tokens):
    rng = random.Random(8)
    # "the" is so common that its pairs are dealt over several slices.
    texts = [" ".join(rng.choice([*WORDS, *["the"] * 12]) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += ["The new THE", "", "unseen words only"]
    held_out = [i % 4 == 0 or i >= 60 for i in range(len(texts))]
    share = _katz([t for t, out in zip(texts, held_out, strict=True) if not out])
    chosen = (F.col("doc_id") % 4 == 0) | (F.col("doc_id") >= 60)
    got = _by_id(score_texts(_docs(spark, texts), "doc_id", "text", chosen, slice_tokens=slice_tokens))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens = ["", *text.lower().split(), ""]
        assert got[i]["score"] == pytest.approx(sum(math.log10(share(*pair)) for pair in pairwise(tokens)))


def test_trees_learn_and_survive_little_data():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(2000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(int)
    model = fit_trees(rows[:1500], labels[:1500])
    assert ((model.probability(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95
    assert fit_trees(rows[:0], labels[:0]).probability(rows[:2]).tolist() == [0.5, 0.5]
    assert all(a == b for a, b in pairwise(fit_trees(rows[:1], labels[:1]).probability(rows[:3])))


def test_rare_words_keep_their_own_pairs(spark):
    # Made-up texts: "a" fills the corpus, every other word is rarer than one in 2^21.
    texts = ["a " * 1_100_000] * 4 + ["b c", "d e", "b b b b"] + ["b c", "b e", "c", "new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(score_texts(docs, "doc_id", "text", F.col("doc_id") >= 7))
    counts = {"b": 5, "c": 1, "d": 1, "e": 1, "a": 4_400_000, "": 7}
    total = sum(counts.values())
    for i in range(7, 11):
        words = [*texts[i].split(), ""]
        assert got[i]["n_known"] == sum(w in counts for w in words)
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i]["base_score"] == pytest.approx(base)
    # Both have words of equal counts, but only "b c" was seen as a pair.
    assert got[7]["score"] > got[8]["score"] + 1


def test_null_and_large_ids_keep_their_scores(spark):
    rows = [((1 << 60) + 1, "a b"), (None, "a b"), ((1 << 60) + 1, "a c")]
    got = score_texts(spark.createDataFrame(rows, "id long, text string"), "id", "text", F.lit(False)).collect()
    assert sorted((r["id"] or 0, r["n_tokens"]) for r in got) == [(0, 3), ((1 << 60) + 1, 3), ((1 << 60) + 1, 3)]
