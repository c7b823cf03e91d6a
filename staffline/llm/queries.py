"""Runnable corpus jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.katz import score_texts
from staffline.llm.labels import fold
from staffline.llm.leaks import find_leaks
from staffline.llm.lines import drop_shared_lines
from staffline.llm.manifest import manifest
from staffline.llm.minhash import fingerprint_edits
from staffline.llm.mixing import mix_sources
from staffline.llm.packing import pack_documents
from staffline.llm.pii import KINDS, find_personal_data
from staffline.llm.quality import quality, train_quality
from staffline.llm.search import rank_documents
from staffline.llm.simhash import near_duplicates
from staffline.llm.tables import read
from staffline.llm.text import ascii_lower
from staffline.llm.toxicity import toxicity, train_toxicity
from staffline.llm.urls import judge_urls

#: Documents scoring at least this are given label 1.
LABEL_FROM = 0.3


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts, positions and scores."""
    found = find_personal_data(read(spark, folder, "documents"), "doc_id", "text")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k.name).alias(f"n_{k.name}") for k in KINDS if k.base]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        _sha256(F.array_join(F.transform(base, place), ",")).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because many documents share them."""
    kept = drop_shared_lines(read(spark, folder, "documents"), "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", _sha256(text).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read(spark, folder, "documents"), "doc_id", "text")
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks the URL of every page."""
    return judge_urls(read(spark, folder, "pages"), "page_id", "url").withColumnRenamed("id", "page_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy."""
    edits = fingerprint_edits(read(spark, folder, "documents"), "doc_id", "text")
    return edits.select(
        F.col("id").alias("doc_id"),
        "n_chars",
        _sha256(F.col("edited")).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select(F.col("id").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LABEL_FROM).cast("int")
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")


def _labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return read(spark, folder, "labels").select(F.col("doc_id").alias("id"), label)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs, held_out = _documents(spark, folder), fold("id", 5) == 0
    model = train_quality(docs, _labels(spark, folder, "quality").where(~held_out), "quality")
    return _scored(docs, held_out, quality(model, F.col("text")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from three quarters of the labels."""
    docs, held_out = _documents(spark, folder), fold("id", 4) == 2
    model = train_toxicity(docs, _labels(spark, folder, "toxic").where(~held_out), "toxic")
    return _scored(docs, held_out, toxicity(model, F.col("text")))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, learned from six sevenths of the documents."""
    scores = score_texts(read(spark, folder, "documents"), "doc_id", "text", fold("doc_id", 7) == 2)
    return scores.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item."""
    leaks = find_leaks(
        read(spark, folder, "documents"), "doc_id", "text", read(spark, folder, "benchmark"), "item_id", "text"
    )
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return leaks.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join(items, ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document taken into a mix of all sources."""
    mixed = mix_sources(read(spark, folder, "documents"), "doc_id", "text", "source")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents with a proof for each of them, and what the
    proofs say when the texts of a fifth of the documents are lower-cased."""
    text = F.when(fold("doc_id", 5) == 0, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    proven = manifest(
        read(spark, folder, "documents"), "doc_id", "source", ["doc_id", "source", "lang", "n_chars", "text"], {"text": text}
    )
    return proven.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    ranked = rank_documents(
        read(spark, folder, "documents"), "doc_id", "text", read(spark, folder, "benchmark"), "item_id", "text"
    )
    return ranked.withColumnsRenamed({"item": "item_id", "id": "doc_id"})


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer: str = "$TOKENIZER_DIR/word_bpe_49k.json", end: int = 2
) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, a row per piece."""
    pieces = pack_documents(read(spark, folder, "documents"), "doc_id", "text", tokenizer, end)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
