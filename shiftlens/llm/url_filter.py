"""URL filtering: rules first, then boosted trees on lexical features trained from the URLs that rules decide."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

#: Labelled URLs that the trees are fitted on at most, chosen by hash and so alike in every run.
MAX_TRAINING_URLS = 20_000
FEATURES = ("length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_length", "suffix_pages", "suffix_path")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null and where there is no ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], string.ascii_uppercase, string.ascii_lowercase), parts[1]


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does. Meant for short rule lists."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def character_entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    n = F.length(text)
    share = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n)
    return F.aggregate(F.filter(share, lambda p: p > 0), F.lit(0.0), lambda a, p: a - p * F.log2(p))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to rows of url, host and path. Suffix statistics cover all rows of ``pages``:
    the logarithm of its number of pages and the mean length of their paths."""
    url = F.coalesce("url", F.lit(""))
    rows = pages.withColumn("suffix", F.substring_index("host", ".", -1)).withColumns({
        "length": F.length(url), "host_length": F.length("host"), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "labels": F.size(F.split("host", r"\.")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.when(F.length(url) > 0, character_entropy(url)).otherwise(0.0), "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "hyphens": F.regexp_count(url, F.lit("[-_]")), "suffix_length": F.length("suffix")})
    suffixes = rows.groupBy("suffix").agg(F.log1p(F.count(F.lit(1))).alias("suffix_pages"), F.avg(F.length("path")).alias("suffix_path"))
    return rows.join(suffixes, "suffix")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, max_training: int = MAX_TRAINING_URLS, key: str = "page_id") -> DataFrame:
    """Per row of ``pages`` its host, path, rule and verdict, with the trees' ``block_probability``.

    A rule's verdict stands. The trees learn from the URLs that rules decide and judge the others; if
    rules gave only one verdict, or none, there is nothing to learn and the others are allowed. A null
    or malformed URL has empty parts and is judged like any other. Repeated rows get equal verdicts.
    """
    host, path = url_parts(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = pages.select(key, "url").withColumns({"host": host, "path": path}).withColumns({"rule": rule, "ruled": verdict})
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(lexical_features(rows)).select(key, "host", "path", "rule", "ruled", "features", "url").checkpoint()
    sample = (rows.where("ruled IS NOT NULL").select("features", (F.col("ruled") == "block").cast("double").alias("label"), F.xxhash64("url").alias("draw"))
              .orderBy("draw", "label").limit(max_training).drop("draw").checkpoint())
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        judged = rows.withColumn("block_probability", F.lit(0.0))
    else:
        # Both verdicts weigh the same, however many URLs each has.
        weight = reduce(lambda c, x: F.when(F.col("label") == x[0], 0.5 / x[1] * sum(counts.values())).otherwise(c), counts.items(), F.lit(1.0))
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=42, weightCol="weight").fit(sample.withColumn("weight", weight).repartition(4))
        judged = trees.transform(rows).withColumn("block_probability", F.get(vector_to_array("probability"), F.lit(1)))
    chosen = F.coalesce("ruled", F.when(F.col("block_probability") > 0.5, "block").otherwise("allow"))
    return judged.select(key, "host", "path", "rule", chosen.alias("verdict"), "block_probability")


def url_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
