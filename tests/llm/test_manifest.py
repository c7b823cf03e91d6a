"""The Merkle manifest against a plain hash tree. All texts are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from staffline.llm.manifest import manifest
from staffline.llm.queries import dataset_manifest


def _hash(values):
    return sha256("".join(values).encode()).hexdigest()


def _leaf(values):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _climb(nodes):
    """The top of a tree and, for each node, its siblings up to there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            paths[i] += [(nodes[run:place], nodes[place + 1 : run + 16])]
            at[i] = place // 16
        nodes = [_hash(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _expected(rows, columns, changed):
    """(id, leaf, subroot, root, proof, folded root) of every row, sorted."""
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append(row)
    keys = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for key in keys:
        leaf = lambda r: _leaf(r[c] for c in columns)
        own = sorted(sources[key], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees.append((own, [leaf(r) for r in own], *_climb([leaf(r) for r in own])))
    root, above = _climb([top for _, _, top, _ in trees])
    out = []
    for (own, leaves, top, paths), rest in zip(trees, above, strict=True):
        for row, leaf, path in zip(own, leaves, paths, strict=True):
            node = _leaf(changed(row, c) for c in columns)
            for left, right in path + rest:
                node = _hash([*left, node, *right])
            proof = _hash(h for left, right in path + rest for h in left + right)
            out.append((row["doc_id"], leaf, top, root, proof, node))
    return sorted(out, key=str)


@pytest.mark.parametrize("count", [1, 17, 300, 5000])
def test_equals_a_plain_tree(spark, count):
    # One source holds most rows; ids repeat and are missing; extra columns have the operator's own names.
    kinds = [None, "", "é", "z", "one"]
    rows = [(i if i % 50 else None, kinds[i % 37] if i % 37 < 5 else "hot", f"Text {i % 90}", "t", i) for i in range(count)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string, place long").repartition(7)
    got = manifest(docs, "doc_id", "source", ["doc_id", "text"], {"text": F.lower("text")})
    assert got.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    change = lambda row, c: row[c].lower() if c == "text" else row[c]
    expected = _expected([r.asDict() for r in docs.collect()], ["doc_id", "text"], change)
    assert sorted(map(tuple, got.collect()), key=str) == expected


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest(docs, "doc_id", "source", ["text"]).collect() == []


def test_documents_are_verified_unless_changed(spark, data_root):
    rows = dataset_manifest(spark, f"{data_root}/odd").collect()
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    assert rows and len({r["root"] for r in rows}) == 1
    for r in rows:
        text = docs[r["doc_id"]]["text"] or ""
        assert r["verified"] or any("A" <= c <= "Z" for c in text)
    assert 0 < sum(not r["verified"] for r in rows) < len(rows) / 3
