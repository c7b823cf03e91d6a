"""Compact document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The hash's top bits choose a bin and each bin
keeps its smallest hash. An empty bin borrows from a filled one, picked by the
bin's own pseudo-random order of all bins (optimal densification), so two texts
agree in a bin as often as their shingle sets overlap. Only the low byte of each
bin is stored; likeness corrects for bytes that agree by chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.text import ascii_lower, words

BIN_BITS = 7
BINS = 1 << BIN_BITS
SHINGLE_WORDS = 5
FIRST_STEPS = 6


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def _borrowed(by_bin: Column, filled: Column, empty: Column) -> Column:
    """The smallest hash of the filled bin that comes first in the order of bin
    ``empty``. The order visits bin (factor * step + offset) mod BINS at each step.

    The first steps are looked up one by one, which nearly always suffices. Else the
    step of every filled bin is computed and the earliest one taken."""
    draw = random.Random(1)
    factors = [2 * draw.randrange(BINS // 2) + 1 for _ in range(BINS)]
    offsets = [draw.randrange(BINS) for _ in range(BINS)]
    of = lambda numbers: F.get(F.array(*map(F.lit, numbers)), empty)
    factor, offset, back = of(factors), of(offsets), of([pow(f, -1, BINS) for f in factors])
    steps = [F.try_element_at(by_bin, (factor * k + offset).bitwiseAND(BINS - 1)) for k in range(FIRST_STEPS)]
    step = lambda x: ((_bin(x) - offset) * back).bitwiseAND(BINS - 1).cast("long")
    # The step goes above the hash's low bits, so the least number has the least step.
    ranked = F.transform(filled, lambda x: F.shiftleft(step(x), 48) + x.bitwiseAND((1 << 48) - 1))
    return F.coalesce(*steps, F.array_min(ranked))


def with_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with its text's fingerprint as hexadecimal digits, two for each bin.

    Shingles have five words, A-Z lower-cased; a shorter text is one shingle. A
    text without words has the fingerprint of zeros only.
    """
    h, low = f"{name}_hashes", f"{name}_filled"
    count = F.size(h)
    shingle = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE_WORDS)])
    shingles = F.transform(F.sequence(F.lit(0), F.greatest(count - SHINGLE_WORDS, F.lit(0))), shingle)
    docs = docs.withColumn(h, F.transform(words(ascii_lower(F.col(text_col))), lambda w: F.xxhash64(w)))
    docs = docs.withColumn(h, F.when(count > 0, F.sort_array(shingles)))
    first = lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1)))
    docs = docs.withColumn(low, F.filter(h, first)).drop(h)
    docs = docs.withColumn(f"{name}_map", F.map_from_arrays(F.transform(low, _bin), low))
    by_bin = F.col(f"{name}_map")
    value = lambda b: F.coalesce(F.try_element_at(by_bin, b), _borrowed(by_bin, F.col(low), b))
    byte = lambda b: F.lpad(F.hex(value(b).bitwiseAND(255)), 2, "0")
    packed = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), byte), "")
    return docs.withColumn(name, F.coalesce(F.lower(packed), F.lit("00" * BINS))).drop(low, f"{name}_map")


def likeness(a: Column, b: Column) -> Column:
    """The estimated overlap (0 to 1) of two fingerprints' shingle sets."""
    byte = lambda text, i: F.substr(text, 2 * i + 1, F.lit(2))
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        F.lit(0),
        lambda n, i: n + F.when(byte(a, i) == byte(b, i), 1).otherwise(0),
    )
    return F.greatest(F.lit(0.0), (same / BINS - 1 / 256) / (1 - 1 / 256))


def _with_next(docs: DataFrame, columns: list[str], bucket_rows: int) -> DataFrame:
    """``docs`` (id, ...) with ``columns`` of the next row by id as next_...; the
    last row is followed by the first.

    Quantiles of the ids cut the table into buckets of about ``bucket_rows`` rows.
    The first rows of a bucket also go to the bucket before, so each bucket finds
    its neighbours alone and no task sees the whole table.
    """
    count, least = docs.agg(F.count("id"), F.min("id")).first()
    cuts = min(10_000, count // bucket_rows)
    bounds = [] if least is None else [least]
    if cuts:
        shares = [(i + 1) / (cuts + 1) for i in range(cuts)]
        bounds = sorted({*bounds, *docs.agg(F.percentile_approx("id", shares, 100_000)).first()[0]})
    starts = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")
    own = F.size(F.filter(starts, lambda b: b <= F.col("id")))
    before = F.when(own > 1, own - 1).otherwise(len(bounds))
    copies = F.when(F.array_contains(starts, F.col("id")), F.array(own, before)).otherwise(F.array(own))
    # Rows without an id have no neighbour and are spread by their text.
    spread = F.array(-1 - F.pmod(F.xxhash64("text"), F.lit(len(bounds) + 1)).cast("int"))
    dealt = docs.select("*", F.posexplode(F.when(F.col("id").isNull(), spread).otherwise(copies)).alias("copy", "bucket"))
    wraps = (F.col("copy") == 1) & (F.col("id") == F.lit(least))
    order = Window.partitionBy("bucket").orderBy("wraps", "id", "copy", "tie")
    following = {f"next_{c}": F.when(F.col("id").isNotNull(), F.lead(c).over(order)) for c in columns}
    dealt = dealt.withColumns({"wraps": wraps, "tie": F.xxhash64("text")}).withColumns(following)
    return dealt.where("copy = 0").drop("copy", "bucket", "wraps", "tie")


def fingerprint_edits(docs: DataFrame, id_col: str, text_col: str, bucket_rows: int = 2048) -> DataFrame:
    """Fingerprints every text and an edited copy, to show how likeness responds.

    In the edited copy the last half of the characters (rounded down) is replaced
    by as many from the start of the next document by id, or by all it has. Returns
    ``id``, ``n_chars``, ``edited`` (text), ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited copy and to the
    next document. A null text counts as empty. Rows with equal ids follow each
    other in an order fixed by their text; a row without an id has no next document
    and gets an empty replacement. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = _with_next(with_fingerprint(rows, "text", "fingerprint"), ["text", "fingerprint"], bucket_rows)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.left("text", F.length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half)
    )
    rows = rows.select(
        "id",
        F.length("text").cast("long").alias("n_chars"),
        edited.alias("edited"),
        "fingerprint",
        F.coalesce("next_fingerprint", F.lit("00" * BINS)).alias("next_fingerprint"),
    )
    return with_fingerprint(rows, "edited", "edited_fingerprint").select(
        "id",
        "n_chars",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
