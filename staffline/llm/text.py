"""Column expressions that split texts into words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """The runs of ``text`` between ASCII white space; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
