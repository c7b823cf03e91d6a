"""The stages on documents without an id and with repeated ids.

All texts are made up for the tests.
"""

import random

import corpus_pipeline
from staffline.llm.tables import staged


def _after_quality(spark, tmp_path, rows, items):
    """The rows that the stages after the quality classifier keep."""
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "cast(length(text) as long) as n_chars")
    docs = staged(corpus_pipeline.number_rows(docs), "numbered")
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = staged(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
    return docs


def _text(rng, n=60):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_rows_without_or_with_repeated_ids(spark, tmp_path):
    rng = random.Random(1)
    own, item, menu = [_text(rng) for _ in range(12)], _text(rng, 20), "Home News Contact and everything else there is"
    rows = [(1, own[0]), (1, own[1]), (1, own[1]), (None, own[2]), (None, own[3]), (None, own[0])]
    rows += [(None, own[4] + " " + item), (2, own[5] + " " + item)]
    rows += [(None, f"{text}\n{menu}") for text in own[6:]]
    mix = _after_quality(spark, tmp_path, [(*r, "s") for r in rows], [item])
    got = mix.collect()
    assert mix.columns == ["doc_id", "text", "source", "n_chars", "size", "taken"]
    assert sorted((r["doc_id"] or 0, r["text"].split("\n")[0]) for r in got) == sorted(
        [(1, own[0]), (1, own[1]), *[(0, text) for text in own[2:4] + own[6:]]]
    )
    assert sum(menu in r["text"] for r in got) == 1
    assert sum(r["taken"] for r in got) == round(1.5 * sum(r["size"] for r in got))


def test_any_further_columns_are_kept(spark, tmp_path):
    """Also those named like a column that a stage adds."""
    rng = random.Random(2)
    rows = [(i, _text(rng), "s", "en", 9, "size", "taken", "row") for i in range(20)]
    names = "doc_id long, text string, source string, lang string, n_chars long, size string, taken string, row_number string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    own = ["document_size", "document_taken", "document_row_number"]
    assert mix.columns == ["doc_id", "text", "source", "lang", "n_chars", *own, "size", "taken"]
    assert {tuple(r)[5:8] for r in mix.collect()} <= {("size", "taken", "row")}


def test_a_short_item_drops_only_documents_that_consist_of_it(spark, tmp_path):
    rng = random.Random(3)
    texts = [_text(rng) + " the answer is four", "The answer: is four!", _text(rng)]
    kept = _after_quality(spark, tmp_path, [(i, t, "s") for i, t in enumerate(texts)], ["the answer is four", None, "?"])
    assert {r["doc_id"] for r in kept.collect()} == {0, 2}
