"""URL filtering by rules, and by gradient-boosted trees where no rule fits.

The trees look at lexical features of an address: its length, depth, share of digits,
character entropy, number of parameters, and how often addresses with the same
top-level domain are blocked. They learn from labelled addresses. Everything runs as
Spark SQL expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.text import LOWER, UPPER, stored

#: Labelled addresses that the trees learn from, at most.
EXAMPLES = 20_000

FEATURES = ("url_chars", "host_chars", "path_chars", "host_labels", "depth", "digit_share", "entropy", "parameters", "suffix_blocked")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @classmethod
    def parse(cls, verdict: str, text: str) -> Rule:
        """A rule from text such as ``example.com/news/``."""
        host, slash, path = text.partition("/")
        return cls(host, slash + path, verdict)


def split_url(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both are empty without a ``://``."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def longest_rule(rules: list[Rule]):
    """The longest rule that fits ``host`` and ``path``, as a struct; NULL if none does.

    Every address is held against every rule, so this is for lists of up to some hundred.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule.host, rule.path))
    fits = [
        ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        for rule in ordered
    ]
    cases = [
        F.when(fit, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for fit, rule in zip(fits, ordered)
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def lexical_features(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with ``suffix`` and all of ``FEATURES`` but the suffix's statistics."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    length = F.greatest(F.char_length(url), F.lit(1))
    others = lambda character: F.char_length(url) - F.char_length(F.replace(url, character, F.lit("")))
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")),
        F.lit(0.0),
        lambda total, character: total - F.when(character == "", 0.0).otherwise(others(character) / length * F.log2(F.greatest(others(character), F.lit(1)) / length)),
    )
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return pages.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "url_chars": F.char_length(url),
            "host_chars": F.char_length("host"),
            "path_chars": F.char_length("path"),
            "host_labels": F.size(F.split("host", r"\.")),
            "depth": F.regexp_count("path", F.lit("[^/]+")),
            "digit_share": F.regexp_count(url, F.lit("[0-9]")) / length,
            "entropy": entropy,
            "parameters": F.regexp_count(query, F.lit("[^&]+")),
        }
    )


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """``(suffix, suffix_blocked)``: share of blocked addresses, drawn towards one half by two more."""
    return labelled.groupBy("suffix").agg(((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url", seed: int = 5) -> DataFrame:
    """``(id, host, path, rule, verdict, block_score)``: allow or block every address.

    A rule fits its host and all subdomains, if the path starts with the rule's; the
    longest one decides. Addresses that a rule decides are also the labelled ones: up to
    ``EXAMPLES`` of them, chosen by hash, teach the trees, which decide on all others.
    Where the rules decide on none or all in the same way, there is nothing to learn and
    the others get that verdict, or are allowed. A NULL address has an empty host and path.
    """
    spark = pages.sparkSession
    judged = split_url(pages.select(F.col(id_column), F.col(url_column)), url_column).withColumn("fit", longest_rule(rules))
    judged = lexical_features(judged, url_column).withColumn("blocked", (F.col("fit.verdict") == "block").cast("double"))
    judged = stored(spark, judged.withColumn("order", F.xxhash64(url_column)).drop(url_column), "url-features")
    labelled = judged.where(F.col("fit").isNotNull())
    statistics = stored(spark, suffix_statistics(labelled), "suffix-statistics")
    with_suffix = lambda rows: rows.join(statistics, "suffix", "left").fillna(0.5, ["suffix_blocked"])
    kinds = [row.blocked for row in labelled.select("blocked").distinct().collect()]
    if len(kinds) == 2:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        examples = assembler.transform(with_suffix(labelled.orderBy("order", id_column).limit(EXAMPLES)))
        trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, stepSize=0.3, seed=seed, cacheNodeIds=False)
        model = trees.fit(examples.select("features", "blocked"))
        scored = model.transform(assembler.transform(with_suffix(judged)))
        scored = scored.withColumn("block_score", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        scored = judged.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    verdict = F.coalesce("fit.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return scored.select(id_column, "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "block_score")
