"""URL filtering: a short rule list first, a model of the URL's form for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.tables import staged
from staffline.llm.text import ascii_lower


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains under a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

_PARTS = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "suffix_blocked")


def _by_rule(rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` of the longest rule that fits, else null."""

    def fits(rule: Rule) -> Column:
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        return host & F.col("path").startswith(rule.path)

    ordered = sorted(rules, key=lambda rule: len(rule.name), reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(getattr(rule, value))) for rule in ordered])


def _entropy(text: Column) -> Column:
    """Bits per character."""

    def part(total: Column, char: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / F.length(text)
        return total - share * F.log2(share)

    chars = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(chars, F.lit(0.0), part)


def _lexical(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    return pages.withColumns(
        {
            "length": length.cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
            "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.size(F.regexp_extract_all(url, F.lit("[?&][^=&#]+="), F.lit(0))).cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "suffix": F.element_at(F.split("host", r"\."), -1),
        }
    )


def judge_urls(
    pages: DataFrame,
    id_col: str,
    url_col: str,
    rules: tuple[Rule, ...] = RULES,
    train_rows: int = 20_000,
    trees: int = 15,
    seed: int = 7,
) -> DataFrame:
    """Allows or blocks every URL.

    The longest fitting rule decides. The URLs that rules decide are also the
    labelled examples from which gradient-boosted trees learn to judge the others
    by length, depth, digit share, entropy, parameters, host labels and how often
    their host's suffix was blocked. The suffix shares come from all labelled URLs;
    the trees are fitted on about ``train_rows`` of them, picked by hash.

    Returns ``id``, ``host`` (A-Z lower-cased), ``path``, ``rule`` and ``verdict``.
    A null URL, or one without ``://``, has an empty host and path and is judged by
    the model. If the rules label no URL, or all alike, the model's answer is that
    label, or allow. Repeated rows stay repeated; other columns are ignored.
    """
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url_col), _PARTS, i), F.lit(""))
    parsed = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), ascii_lower(part(1)).alias("host"), part(2).alias("path")
    )
    ruled = _lexical(parsed.withColumns({"rule": _by_rule(rules, "name"), "ruled": _by_rule(rules, "verdict")}))
    ruled = staged(ruled.withColumn("label", F.when(F.col("ruled").isNotNull(), F.expr("int(ruled = 'block')"))), "urls")
    labelled, blocked = ruled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    suffixes = (
        ruled.groupBy(F.col("suffix"))
        .agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("k"))
        .select("suffix", ((F.col("k") + 5 * blocked / max(1, labelled)) / (F.col("n") + 5)).alias("suffix_blocked"))
    )
    known = ruled.join(suffixes, "suffix")
    if blocked in (0, labelled):
        judged = known.withColumn("prediction", F.lit(float(blocked > 0)))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
        share = min(1.0, train_rows / labelled)
        picked = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 20)) < int(share * (1 << 20))
        train = vectors.where(F.col("label").isNotNull() & picked).select("features", "label")
        model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.2, seed=seed).fit(train)
        judged = model.transform(vectors)
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
