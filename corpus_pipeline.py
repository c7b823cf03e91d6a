"""Turns raw documents into a training mix, one written stage after another.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
kept and the data folder with the other tables. All but the last return documents
with their own columns; the last adds how often and how far each one is used.

The first stage numbers the rows (``ROW``), and its result must be written before
the next one starts. The later stages tell rows apart by that number alone, so
documents without an id or with a repeated one are treated like all others. Documents
may have any further columns; those named like one that a stage adds are returned with
``document_`` before their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.leaks import find_leaks, n_words
from staffline.llm.lines import drop_shared_lines
from staffline.llm.mixing import mix_sources
from staffline.llm.quality import quality, train_quality
from staffline.llm.queries import LABEL_FROM
from staffline.llm.simhash import near_duplicates
from staffline.llm.tables import read, staged


#: The number of a row, in the order of the ids; rows without an id come last.
ROW = "row_number"
#: What the last stage adds.
ADDED = ("size", "taken")
#: Benchmark items of fewer words can occur by chance. A document has to consist of them
#: to at least this share to be dropped for them.
FEW_WORDS, MOSTLY = 10, 0.5


def number_rows(docs: DataFrame) -> DataFrame:
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return ordered.withColumn(ROW, F.monotonically_increasing_id())


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on all labels, rejects."""
    docs = docs.withColumnsRenamed({c: f"document_{c}" for c in docs.columns if c in (ROW, *ADDED)})
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("id"), "quality")
    model = train_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels, "quality")
    # Written, so that sorting does not score every text again.
    return number_rows(staged(docs.where(quality(model, F.col("text")) >= LABEL_FROM), "good-quality"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that many documents share and counts the characters anew."""
    kept = drop_shared_lines(docs, ROW, "text")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each near-duplicate group."""
    groups = near_duplicates(docs, ROW, "text")
    copies = groups.where("id <> component").select(F.col("id").alias(ROW))
    return docs.join(copies.hint("shuffle_hash"), ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item, or that consist for the
    most part of items of a few words."""
    items, words = read(spark, folder, "benchmark"), n_words(F.col("text"))
    leaked = _leaked(docs, items.where(words >= FEW_WORDS), 0)
    short = items.where((words > 0) & (words < FEW_WORDS))
    if not short.isEmpty():
        leaked = leaked.union(_leaked(docs, short, MOSTLY)).distinct()
    return docs.join(leaked.hint("shuffle_hash"), ROW, "left_anti").select(docs.columns)


def _leaked(docs: DataFrame, items: DataFrame, share: float) -> DataFrame:
    """The numbers of the rows that ``items`` cover to at least ``share``, and at all."""
    leaks = find_leaks(docs, ROW, "text", items, "item_id", "text")
    covered = (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))
    return leaks.where(covered).select(F.col("id").alias(ROW))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that the source mix uses, with the words it takes of
    each (``taken``; above the document's size, it is used more than once)."""
    mixed = mix_sources(docs, "doc_id", "text", "source", row_col=ROW).where("taken > 0")
    taken = mixed.select(F.col("row").alias(ROW), *ADDED)
    return docs.join(taken.hint("shuffle_hash"), ROW).select(*docs.columns, *ADDED).drop(ROW)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder`` and returns the mix."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
