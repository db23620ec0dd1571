"""Allowing or blocking URLs by rules and, beyond them, by how the URL looks.

Rules name hosts and paths. URLs that a rule decides are labelled examples;
gradient-boosted trees learn from them to judge the others by lexical features
alone: length, depth, digits, entropy, parameters, and how often the labelled
URLs with the same host suffix are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import few_of, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled URLs that the trees learn from, at most.
MAX_EXAMPLES = 20_000
FEATURES = (
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share", "hyphens", "parameters",
    "has_fragment", "entropy", "suffix_blocked", "domain_blocked",
)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: str) -> Column:
    """What follows ``://`` up to the path, A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_verdict(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct ``rule, verdict``, else null."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda r: (len(str(r)), str(r))):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame, url: str) -> DataFrame:
    """``urls`` with the lexical features of each URL and its ``suffix`` and ``domain``, the last one and two labels of the host."""
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    # Shannon entropy of the characters, in bits.
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.length(text) - F.length(F.replace(text, c)))
    spread = F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0))
    return urls.withColumns(
        {
            "url_length": F.length(text),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "host_depth": F.regexp_count("host", F.lit(r"\.")),
            "path_depth": F.regexp_count("path", F.lit("/[^/]")),
            "digit_share": F.regexp_count(text, F.lit("[0-9]")) / length,
            "hyphens": F.regexp_count("host", F.lit("-")),
            "parameters": F.regexp_count(text, F.lit("[?&][^?&#=]+=")),
            "has_fragment": F.contains(text, F.lit("#")).cast("int"),
            "entropy": F.log2(length.cast("double")) - spread / length,
            "suffix": F.substring_index("host", ".", -1),
            "domain": F.substring_index("host", ".", -2),
        }
    )


def blocked_shares(labelled: DataFrame, usual: float) -> dict[str, DataFrame]:
    """For each suffix and domain of the labelled URLs, the share that is blocked.

    The ``usual`` share counts as ten more URLs, so that rare suffixes say little.
    """
    share = (F.sum("label") + 10 * usual) / (F.count("*") + 10)
    return {key: stored(labelled.groupBy(key).agg(share.alias(f"{key}_blocked")), f"url-{key}") for key in ("suffix", "domain")}


def with_suffix_shares(urls: DataFrame, shares: dict[str, DataFrame], usual: float) -> DataFrame:
    """``urls`` with the blocked share of their suffix and domain, where no label has it the ``usual`` share."""
    for key, table in shares.items():
        urls = urls.join(table, key, "left").withColumn(f"{key}_blocked", F.coalesce(f"{key}_blocked", F.lit(usual)))
    return urls


def filter_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...], url: str = "url", max_examples: int = MAX_EXAMPLES, seed: int = 3
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``, allow or block.

    A null URL, an empty one and one without ``://`` have an empty host and
    path, so no rule decides them. The trees learn from at most
    ``max_examples`` URLs that rules decide; how often a suffix or domain is
    blocked is counted over all of these. Where the rules never both allow and
    block, URLs beyond them are allowed. Existing columns of the added names
    are replaced, all others stay.
    """
    rows = pages.select(F.struct("*").alias("page"), F.col(url).alias("own_url"), url_host(url).alias("host"), url_path(url).alias("path"))
    looks = lexical_features(rows.withColumn("ruled", rule_verdict(rules)), "own_url")
    labelled = looks.where("ruled IS NOT NULL").withColumn("label", (F.col("ruled.verdict") == "block").cast("double")).drop("page", "ruled")
    usual = labelled.agg(F.avg("label").alias("blocked")).first()["blocked"]
    if not usual or usual == 1:
        judged = looks.withColumn("blocked", F.lit(0.0))
    else:
        shares = blocked_shares(labelled, usual)
        examples = stored(few_of(labelled, "own_url", max_examples), "url-examples")
        model = fitted_trees(with_suffix_shares(examples, shares, usual), seed)
        judged = model.transform(with_suffix_shares(looks, shares, usual)).withColumn("blocked", vector_to_array("probability")[1])
    verdict = F.coalesce(F.col("ruled.verdict"), F.when(F.col("blocked") > 0.5, "block").otherwise("allow"))
    own = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*own, "host", "path", F.col("ruled.rule").alias("rule"), verdict.alias("verdict"))


def fitted_trees(examples: DataFrame, seed: int) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, subsamplingRate=1.0, seed=seed)
    return Pipeline(stages=[assembler, trees]).fit(examples)
