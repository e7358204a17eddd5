"""Judge URLs by host rules and, where none fits, by gradient-boosted trees.

The trees see lexical features only: length, depth, digit ratio, entropy,
number of parameters, and what the labelled URLs say about the site's suffix.
They learn from labelled URLs.  All of it runs as Spark expressions and Spark's
own tree learner.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import stored

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "labels", "suffix_blocked", "suffix_urls"]


def host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host_col: Column, path_col: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict.

    A rule such as ``example.com/de/`` fits its host and all subdomains, if the
    path starts with the rule's.  ``rules`` is a short, hand-kept list.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = text.partition("/")
        fits = (((host_col == name) | host_col.endswith("." + name))
                & path_col.startswith(slash + rest))
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def suffix(host_col: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host_col, ".", -2)


def lexical(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the features to rows that have a url column."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    letters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(
        -((F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
        * F.log2(F.greatest((F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size, F.lit(1e-9)))))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    plain = urls.select(
        "*", F.length(url).alias("url_length"), F.length(host(url)).alias("host_length"),
        (F.size(F.split(path(url), "/")) - 1).alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / size).alias("digit_ratio"),
        entropy.alias("entropy"),
        F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))).alias("parameters"),
        F.length(F.regexp_replace(host(url), "[^-]", "")).alias("hyphens"),
        F.size(F.split(host(url), r"\.")).alias("labels"), suffix(host(url)).alias("suffix"))
    return plain.join(suffixes, "suffix", "left").fillna(
        {"suffix_blocked": 0.5, "suffix_urls": 0.0}).drop("suffix")


def train(labelled: DataFrame, trees: int = 10, depth: int = 4, smoothing: float = 20.0):
    """Fit the trees to (url, blocked); returns (model, suffix statistics).

    One half of the URLs gives the suffix statistics, the other half trains
    the trees, so no URL's own label leaks into its features.  The model is
    None unless both labels occur.
    """
    rows = stored(labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna(), "labelled_urls")
    half = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    mean = rows.agg(F.avg("label")).first()[0] or 0.0
    stats = stored(rows.where(half).groupBy(suffix(host(F.col("url"))).alias("suffix")).agg(
        ((F.sum("label") + smoothing * mean) / (F.count("*") + smoothing)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_urls")), "url_suffixes")
    x = stored(lexical(rows.where(~half), stats).select("label", *[F.col(f).cast("double") for f in FEATURES]),
               "url_features")
    if x.select("label").distinct().count() < 2:
        return None, stats
    learner = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth,
                            minInstancesPerNode=50, stepSize=0.2, seed=7)
    return learner.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(x)), stats


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages``.

    The longest rule that fits decides.  Elsewhere the trees do: a URL is
    blocked if its chance of being unwanted is over one half.  ``score`` is
    that chance, given for every URL.  A null URL, or one without ://, has an
    empty host and path and is judged by the trees.  If the labelled URLs
    don't have both labels, URLs without a rule are allowed.
    """
    model, stats = train(labelled)
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    if model is None:
        scored = urls.withColumn("score", F.lit(0.0))
    else:
        x = lexical(urls, stats).withColumns({f: F.col(f).cast("double") for f in FEATURES})
        x = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(x)
        scored = model.transform(x).withColumn("score", vector_to_array("probability")[1])
    cut = scored.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "score")
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    return cut.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "score")

