"""Held-out accuracy and ranking of the trained scores on the labelled documents."""

from staffline.llm import queries


def _held_out(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return scored(spark, folder).where("held_out").join(labels, "doc_id").collect()


def _accuracy(rows, label):
    return sum(r["predicted"] == r[label] for r in rows) / len(rows)


def _ranked(rows, label):
    """How often a document with the label scores above one without (the area under
    the curve); ties count half."""
    with_label, without = ([r["score"] for r in rows if r[label] == value] for value in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in with_label for b in without)
    return above / (len(with_label) * len(without))


def test_quality_accuracy(spark, sf001):
    rows = _held_out(spark, sf001, queries.quality_scores, "quality")
    assert _accuracy(rows, "quality") > 0.9
    assert _ranked(rows, "quality") > 0.9


def test_toxicity_accuracy(spark, sf001):
    rows = _held_out(spark, sf001, queries.toxicity_scores, "toxic")
    assert _accuracy(rows, "toxic") > 0.85
    assert _ranked(rows, "toxic") > 0.7
