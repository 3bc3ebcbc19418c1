"""Allowing or blocking pages by their address: host rules first, gradient-boosted trees for the rest.

Everything here is built from SQL functions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.session import stored

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens",
            "longest_part"]


def split_url(url: Column) -> tuple[Column, Column]:
    """``(host, path)``: the host in lower case (A-Z only), the path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """``(rule, verdict)`` of the longest rule that fits, else nulls.

    A rule ``(name, verdict)`` is a host and the beginning of a path, such as
    ``example.org/en/``; it fits the host, all its subdomains and all paths that begin so.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, _, begin = name.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{begin}"))
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def lexical_features(pages: DataFrame) -> DataFrame:
    """Numbers that describe the string ``url``; ``host`` and ``path`` are its parts."""
    url = F.coalesce("url", F.lit(""))
    signs = F.split(url, "")
    size = F.greatest(F.length(url), F.lit(1))

    def surprise(total: Column, sign: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, sign, F.lit("")))) / size
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return pages.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "labels": F.size(F.split("host", r"\.")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": F.aggregate(F.array_distinct(signs), F.lit(0.0), surprise),
        "parameters": F.regexp_count(query, F.lit("[^&]+")), "hyphens": F.regexp_count(url, F.lit("[-_]")),
        "longest_part": F.array_max(F.transform(F.split(url, "[/.?&=#_-]"), F.length)),
        "folder": F.regexp_extract("path", "^/([^/]*)/", 1)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url",
               limit: int = 20_000, trees: int = 15, depth: int = 4) -> DataFrame:
    """``(page_id, host, path, rule, verdict, blocked)`` for every page.

    Pages that a rule fits are the labelled ones.  A sample of at most ``limit``
    of them trains gradient-boosted trees on the lexical features.  How often all
    labelled sites with the same first folder are blocked then shifts the odds; a
    site is the last two labels of a host with one first folder, and each weighs
    the same.  Rules mostly decide whole sites, so trees that saw these shares would
    recognise the sites by them and learn nothing for others.  ``blocked`` is the
    probability of a block, for every page; it decides the pages without a rule.
    If the sample lacks one of the two verdicts, there is nothing to learn and
    pages without a rule are allowed.
    A null url has an empty host and path and is judged like any other.
    """
    host, path = split_url(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"),
                         host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    described = lexical_features(parts.select("*", rule.alias("rule"), verdict.alias("ruled")))
    sample = (described.where("rule is not null").orderBy(F.xxhash64("page_id", "url")).limit(limit)
              .withColumn("label", (F.col("ruled") == BLOCK).cast("double")).checkpoint())
    result = ["page_id", "host", "path", "rule"]
    if sample.select("label").distinct().count() < 2:
        return described.select(*result, F.coalesce("ruled", F.lit(ALLOW)).alias("verdict"), F.lit(0.0).alias("blocked"))
    sites = (described.where("rule is not null").groupBy("folder", F.substring_index("host", ".", -2).alias("domain"))
             .agg(F.avg((F.col("ruled") == BLOCK).cast("double")).alias("share")))
    folders = stored(sites.groupBy("folder").agg(F.sum("share").alias("_blocks"), F.count(F.lit(1)).alias("_sites")), "url-folders")
    usual = folders.agg(F.sum("_blocks") / F.sum("_sites")).first()[0]
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model: GBTClassificationModel = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(vectors.transform(sample))
    looks = F.get(vector_to_array("probability"), F.lit(1))
    here = (F.coalesce("_blocks", F.lit(0.0)) + usual) / (F.coalesce("_sites", F.lit(0)) + 1)
    block, allow = looks * here * (1 - usual), (1 - looks) * (1 - here) * usual
    judged = (model.transform(vectors.transform(described)).join(folders, "folder", "left")
              .withColumn("blocked", block / (block + allow)))
    guess = F.when(F.col("blocked") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(*result, F.coalesce("ruled", guess).alias("verdict"), "blocked")
