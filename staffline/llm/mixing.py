"""Mixing sources to target shares of a word budget.

Each source gets a target number of words. Whole epochs of a source come first;
the rest is a weighted sample without replacement (Efraimidis and Spirakis):
document i with weight w gets the key -ln(u) / w with u uniform, and the documents
with the smallest keys are taken until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.tables import staged
from staffline.llm.text import words

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_EPOCHS = 2.0
#: Ranges of keys that a source is cut into for its running sum.
KEY_RANGES = 4096


def variety(tokens: Column) -> Column:
    """A quality weight from 0.05 to 1: different words over twice the root of all
    words, which hardly depends on length and is low for repetitive texts."""
    found = F.size(F.array_distinct(tokens)) / (2 * F.sqrt(F.greatest(F.size(tokens), F.lit(1))))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.05), found))


def source_targets(sizes: DataFrame, budget: float = BUDGET, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """The target of each source (source, source_size), one row per source.

    Sources ordered by code point, null last, weigh 5, 2, 1 and so on. They share
    ``budget`` times all words by weight. A source stops at ``most_epochs`` times
    its own size and the others share the excess, so in the end each gets
    min(cap, level * weight) with one common level. The level follows from running
    sums over the sources in the order in which they reach their caps.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary")))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    capped = sizes.withColumn("weight", F.get(weights, (place - 1) % len(WEIGHTS))).withColumn(
        "cap", F.col("source_size") * F.lit(most_epochs)
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").cast("binary"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        capped.withColumn("total", F.sum("source_size").over(everything) * F.lit(budget))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("share", F.greatest(F.col("left"), F.lit(0.0)) / F.sum("weight").over(after))
        # The first source that its share does not fill sets the level for the rest.
        .withColumn("open", F.when(F.col("share") * F.col("weight") < F.col("cap"), F.col("share")))
        .withColumn("level", F.first("open", ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    source_col: str,
    weight: Column | None = None,
    seed: int = 7,
    row_col: str | None = None,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``taken``: whole epochs, plus the document's words if the sample takes it. The
    last sampled document of a source gives only the words still missing, so a
    source meets its target to the word. ``weight`` is the quality weight, by
    default ``variety`` of the words. Keys depend on the id, the text and ``seed``
    alone, so a rerun takes the same words. Null and blank texts have size 0 and
    give nothing; null is a source of its own. Equal rows count one by one.
    ``row_col``, a written unique number of each row, is returned as ``row``.
    """
    text = F.col(text_col)
    sized = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            words(text).alias("words"),
            *([weight.alias("given")] if weight is not None else []),
            F.xxhash64(F.col(id_col), text, F.lit(seed)).alias("draw"),
            *([F.col(row_col).alias("row")] if row_col else []),
        ).select(
            F.col("row") if row_col else F.monotonically_increasing_id().alias("row"),
            "id",
            "source",
            F.size("words").cast("long").alias("size"),
            (F.col("given") if weight is not None else variety(F.col("words"))).alias("weight"),
            "draw",
        ),
        "mix-sizes",
    )
    sources = staged(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets"
    )
    uniform = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = (
        sized.withColumn("key", -F.log(uniform) / F.greatest("weight", F.lit(1e-6)))
        # Key ranges keep a large source from being summed up in one task.
        .withColumn("range", F.floor((1 - F.exp(-F.col("key") / 2)) * KEY_RANGES))
    )
    within = Window.partitionBy("source", "range").orderBy("key", "row")
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    starts = ranges.withColumn(
        "start", F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    ).join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    starts = starts.select("source", "range", "start", "source_size", "target")
    summed = keyed.withColumn("ahead", F.sum("size").over(within) - F.col("size")).alias("d")
    joined = summed.join(
        starts.alias("r"), F.expr("d.source <=> r.source and d.range = r.range")
    ).select("d.*", "start", "source_size", "target")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    missing = F.round("target") - F.col("epochs") * F.col("source_size") - F.col("start") - F.col("ahead")
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), missing.cast("long")))
    return joined.withColumn("epochs", epochs).select(
        "id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + sampled).cast("long").alias("taken"),
        *(["row"] if row_col else []),
    )
