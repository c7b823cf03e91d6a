"""Personal data in texts: patterns propose spans, checksums confirm them, and
nearby words adjust how sure a span is.

Everything is a column expression on the document row, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on each side of a span in which context words count.
CONTEXT_CHARS = 40
BLOCK = 256


#: The length of an IBAN in each country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()
)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap pattern that every text with a
    match also fits; ``sure`` is the score without a context word."""

    name: str
    pattern: str
    hint: str
    context: str
    sure: float
    base: bool = True


# Patterns are possessive and start only where a run starts, so a long run of
# letters or digits is read once.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "(?i)mail|contact|write",
        0.9,
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", r"(?i)\bip\b|address|host|server", 0.6
    ),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9][\x20-]?[0-9]", "(?i)card|credit|visa|pay|account", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", "(?i)phone|tel|call|mobile|fax", 0.7),
    Kind(
        "iban",
        # The country bounds the span, so it never reaches into the next word.
        rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])",
        r"[A-Z]{2}[0-9]{2}",
        "(?i)iban|bank|account",
        0.8,
        base=False,
    ),
)


def _running_sums(values: Column) -> Column:
    """Sums up to each element, first within blocks and then over blocks, so that
    thousands of spans in one text stay cheap."""
    block = lambda b: F.slice(values, b * BLOCK + 1, BLOCK)
    total = lambda array: F.aggregate(array, F.lit(0), lambda a, x: a + x)
    blocks = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    sums = F.transform(blocks, lambda b: total(block(b)))
    parts = F.transform(
        blocks,
        lambda b: F.transform(
            F.sequence(F.lit(1), F.size(block(b))),
            lambda i: total(F.slice(sums, 1, b)) + total(F.slice(values, b * BLOCK + 1, i)),
        ),
    )
    return F.when(F.size(values) > 0, F.flatten(parts)).otherwise(F.array().cast("array<int>"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and reduced, and the
    others sum to a multiple of ten."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod97(code: Column) -> Column:
    """Whether the number made of the code, its first four characters moved to the
    end and letters read as 10 to 35, is 1 modulo 97."""
    packed = F.replace(code, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(packed, F.lit(5)), F.substr(packed, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        char = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(char < 65, rest * 10 + char - 48).otherwise(rest * 100 + char - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _confirmed(kind: str, found: Column) -> Column:
    count = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(found, r"\."), lambda part: F.substr(F.concat(F.lit("000"), part), F.lit(-3)).cast("int") <= 255
        )
    if kind == "card":
        return F.when(count.between(12, 19), _luhn(_digits(found))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    if kind == "iban":
        return _mod97(found)
    return F.lit(True)


def find_personal_data(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The personal data in every text.

    Returns ``id`` and ``spans``, an array of (start, rank, end, kind, base, score)
    ordered by start and then by the order of ``KINDS``. Positions count code
    points from 0, the end is exclusive. The spans of one kind never overlap and
    start as far left as possible; a span that fails its check is dropped without
    another try. A null or blank text has no spans. Repeated rows stay repeated;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumns(
        {
            f"{k.name}_found": F.when(
                F.col("text").rlike(k.hint), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))
            )
            for k in KINDS
        }
    )
    # The texts between the matches give their positions and their context.
    rows = rows.withColumns(
        {
            f"{k.name}_between": F.when(F.size(f"{k.name}_found") > 0, F.split("text", k.pattern, -1))
            for k in KINDS
        }
    ).drop("text")

    def steps(kind: Kind) -> Column:
        """From the start of each match back to the start of the one before."""
        found, between = f"{kind.name}_found", f"{kind.name}_between"
        return F.transform(
            found,
            lambda _, i: F.length(F.get(between, i)) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0)),
        )

    rows = rows.withColumns({f"{k.name}_steps": steps(k) for k in KINDS})
    rows = rows.withColumns({f"{k.name}_starts": _running_sums(F.col(f"{k.name}_steps")) for k in KINDS})

    def spans(rank: int, kind: Kind) -> Column:
        between, starts = f"{kind.name}_between", f"{kind.name}_starts"

        def span(found: Column, i: Column) -> Column:
            near = F.concat(
                F.right(F.get(between, i), F.lit(CONTEXT_CHARS)),
                F.lit(" "),
                F.left(F.get(between, i + 1), F.lit(CONTEXT_CHARS)),
            )
            return F.when(
                _confirmed(kind.name, found),
                F.struct(
                    F.get(starts, i).alias("start"),
                    F.lit(rank).alias("rank"),
                    (F.get(starts, i) + F.length(found)).alias("end"),
                    F.lit(kind.name).alias("kind"),
                    F.lit(kind.base).alias("base"),
                    F.when(near.rlike(kind.context), F.lit((1 + kind.sure) / 2))
                    .otherwise(F.lit(kind.sure))
                    .alias("score"),
                ),
            )

        found = F.when(F.size(f"{kind.name}_found") > 0, F.transform(f"{kind.name}_found", span))
        empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,base:boolean,score:double>>")
        return F.coalesce(F.array_compact(found), empty)

    return rows.select("id", F.sort_array(F.concat(*[spans(i, k) for i, k in enumerate(KINDS)])).alias("spans"))
