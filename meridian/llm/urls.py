"""URL filtering: host and path rules first, gradient-boosted trees for the rest.

The trees see lexical features only: lengths, path depth, share of digits, character
entropy, number of parameters, and how common the host's suffix is over all pages. They
learn from URLs whose verdict is known, here those that a rule decides.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import let, pin
from meridian.operators.joins import small_side

# Labelled URLs that teach the trees, lowest hash first.
TRAINING_URLS = 20_000
# (host, path, verdict): the longest matching rule decides.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
FEATURES = ["length", "host_length", "host_labels", "hyphens", "depth", "digits", "entropy", "parameters", "suffix_pages"]


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both empty for null URLs and those without ``://``."""
    text, pattern = F.coalesce(F.col(url), F.lit("")), r"(?s)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(text, pattern, 2)})


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule whose host and path fit, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for h, p, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _features(url: Column) -> dict[str, Column]:
    n = F.greatest(F.char_length(url), F.lit(1))

    def surprise(chars: Column) -> Column:
        share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.size(chars)
        return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))

    return {
        "length": F.char_length(url).cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / n,
        "entropy": F.coalesce(let(F.split(url, ""), surprise), F.lit(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
    }


def judge_urls(pages: DataFrame, rules=RULES, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for every page.

    A rule's verdict stands; the trees judge the other URLs. Without labelled URLs of both
    verdicts the others get ``default``. Repeated rows are each returned.
    """
    parts = with_parts(pages.select("page_id", "url")).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    parts = parts.withColumn("_suffix", F.substring_index("host", ".", -1))
    suffixes = pin(parts.groupBy("_suffix").agg(F.log1p(F.count(F.lit(1))).alias("suffix_pages")))
    suffixes, _ = small_side(suffixes)
    url = F.coalesce("url", F.lit(""))
    rows = parts.join(suffixes, "_suffix").withColumns(_features(url)).select(
        "page_id", "host", "path", "_rule.rule", "_rule.verdict", *FEATURES
    )
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    known = rows.where(F.col("verdict").isNotNull()).select(
        "features", (F.col("verdict") == "block").cast("double").alias("label"), F.xxhash64("host", "path").alias("h")
    )
    sample = pin(known.orderBy("h").limit(TRAINING_URLS))
    if sample.select("label").distinct().count() < 2:
        return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"), F.lit(None).cast("double").alias("block_score"))
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=7).fit(sample)
    score = F.get(vector_to_array("probability"), F.lit(1))
    judged = model.transform(rows).withColumn("block_score", score)
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "block_score")
