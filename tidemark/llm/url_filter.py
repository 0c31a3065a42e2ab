"""URL filter: explicit rules first, then gradient-boosted trees on lexical features.

Everything runs as DataFrame operations. The trees are fitted with Spark's
machine-learning library on a bounded sample of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.training import fit_two_classes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("url_length", "host_length", "depth", "host_depth", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_pages", "suffix_blocked")
# Labelled URLs that a model is fitted on at most.
TRAINING_ROWS = 20_000


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, or NULL.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        on_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(on_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits a character of the text's own letter frequencies."""
    letters = F.split(text, "")
    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    each = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / n)
    return F.aggregate(each, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with ``FEATURES``.

    Suffix statistics cover all rows: pages under the last two labels of the
    host, and the share of labelled pages there that are blocked, drawn
    towards one half by one page of each kind.
    """
    suffix = F.substring_index(F.col("host"), ".", -2)
    pages = urls.groupBy(suffix.alias("suffix")).agg(F.log1p(F.count("*")).alias("suffix_pages"))
    blocked = labelled.groupBy(F.substring_index(host_of(F.col("url")), ".", -2).alias("suffix"))
    blocked = blocked.agg(((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    known = pages.join(blocked, "suffix", "left").withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(0.5)))
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)

    def count(text, pattern):
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return urls.withColumns(
        {
            "suffix": suffix,
            "url_length": length.cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": count(F.col("path"), "/[^/]"),
            "host_depth": count(F.col("host"), "[.]"),
            "digit_ratio": count(url, "[0-9]") / F.greatest(length, F.lit(1)),
            "entropy": _entropy(F.col("host")),
            "parameters": count(url, "[?&][^?&=]*="),
            "hyphens": count(F.col("host"), "-"),
        }
    ).join(known, "suffix")


def fit(featured: DataFrame, trees: int = 15, depth: int = 4, seed: int = 7) -> GBTClassificationModel | None:
    """Boosted trees on ``FEATURES`` and ``blocked`` (0 or 1); None unless both kinds occur.

    Fits on up to ``TRAINING_ROWS`` different URLs, as many of each kind where there are enough.
    """
    return fit_two_classes(GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed), featured, "blocked", "url", FEATURES, TRAINING_ROWS)


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], limit: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) for each row of ``pages``.

    ``labelled`` holds ``url`` and ``blocked`` (0 or 1). The longest rule that
    fits decides; without one, a URL is blocked if the trees give it a score
    above ``limit``. Without labels of both kinds nothing is blocked but by
    rule. A NULL url or one without ``://`` has an empty host and path and is
    scored like any other. Repeated rows get the same verdict each, and columns
    with other names are ignored.
    """
    url = F.col("url")
    urls = pages.select("page_id", "url").withColumns({"host": host_of(url), "path": path_of(url)})
    labelled = labelled.select("url", "blocked").where("url is not null and blocked is not null")
    known = labelled.withColumns({"host": host_of(url), "path": path_of(url)})
    featured = lexical_features(urls, labelled)
    model = fit(lexical_features(known, labelled))
    if model is None:
        scored = featured.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    ruled = scored.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    said = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None).cast("string")
    verdict = F.coalesce(said, F.when(F.col("score") > limit, "block").otherwise("allow"))
    return ruled.select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))
