"""Allow or block URLs by rules and, where none fits, by boosted trees on lexical features.

The URLs that rules decide are the labelled examples. Everything is DataFrame and SQL
functions, so it runs without Python on the executors.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored

#: Host and path prefix, and what becomes of the URLs below it.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Labelled URLs that the trees are fitted on, at most.
LABELLED = 20_000
FEATURES = (
    "length", "host_length", "depth", "labels", "digit_ratio", "mark_ratio", "entropy", "parameters",
    "ending_share", "domain_share", "domain_blocked", "folder_blocked", "section_blocked",
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (lower case) and ``path`` of ``url``; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), ascii_uppercase, ascii_lowercase)).withColumn("path", part(2))


def rule_of(rules: dict[str, str]) -> Column:
    """The longest of a short list of rules that fits ``host`` and ``path``, else null."""
    fit = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fit = F.when(inside & F.col("path").startswith(slash + path), rule).otherwise(fit)
    return fit


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _blocked_rates(labelled: DataFrame, by: str) -> DataFrame:
    """For each value of ``by`` the rate of blocked examples, drawn towards one half where there are few.

    ``rate_0`` and ``rate_1`` leave out the examples of that half, so that no example is judged by its own label.
    """
    rate = lambda own: (F.sum(F.when(own, F.col("blocked")).otherwise(0.0)) + 1) / (F.count_if(own) + 2)
    halves = [rate(F.col("half") != k).alias(f"rate_{k}") for k in (0, 1)]
    return labelled.groupBy(F.col(by).alias("value")).agg(rate(F.lit(True)).alias("rate"), *halves)


def with_features(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Lexical features of ``url``, how common its host's endings are among all pages, and how
    often examples of the same domain, first folder of the path or both ending and folder are blocked.

    ``labelled`` has ``url``, ``host``, ``path`` and ``blocked`` (0 or 1) of the examples.
    """
    url, size = F.coalesce("url", F.lit("")), F.greatest(F.length("url"), F.lit(1))
    parts = F.split("host", r"\.")
    ending = lambda n: F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n))
    folder = F.lower(F.regexp_extract("path", "^/([^/]*)/", 1))
    named = lambda df: df.withColumns({"ending": ending(1), "domain": ending(2), "folder": folder}).withColumn("section", F.concat_ws("/", "ending", "folder"))
    pages = named(pages)
    common = pages.groupBy("ending", "domain").agg(F.count("*").alias("n"))
    total = F.lit(common.agg(F.sum("n")).first()[0])
    endings = common.groupBy("ending").agg(F.sum("n").alias("of_ending"))
    shares = common.join(endings, "ending").select(
        "domain", (F.col("of_ending") / total).alias("ending_share"), (F.col("n") / total).alias("domain_share")
    )
    labelled = named(labelled).withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2)))
    halves = labelled.select(F.col("url").alias("example"), "half")
    pages = pages.join(halves, pages["url"] == halves["example"], "left").drop("example")
    for name in ("domain", "folder", "section"):
        rates = _blocked_rates(labelled, name)
        rate = F.when(F.col("half") == 0, F.col("rate_0")).when(F.col("half") == 1, F.col("rate_1")).otherwise(F.col("rate"))
        pages = pages.join(rates, pages[name] == rates["value"], "left").withColumn(f"{name}_blocked", F.coalesce(rate, F.lit(0.5)))
        pages = pages.drop("value", "rate", "rate_0", "rate_1")
    letters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(
        F.transform(letters, lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size),
        F.lit(0.0),
        lambda total, share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0),
    )
    return (
        pages.withColumn("length", F.length(url))
        .withColumn("host_length", F.length("host"))
        .withColumn("depth", _count(F.col("path"), "/"))
        .withColumn("labels", F.size(parts))
        .withColumn("digit_ratio", F.length(F.regexp_replace(url, "[^0-9]", "")) / size)
        .withColumn("mark_ratio", F.length(F.regexp_replace(url, "[A-Za-z0-9]", "")) / size)
        .withColumn("entropy", entropy)
        .withColumn("parameters", _count(url, "="))
        .join(shares, "domain")
    )


def judge(pages: DataFrame, rules: dict[str, str] = RULES, labelled: int = LABELLED) -> DataFrame:
    """``pages`` (``url``) with ``host``, ``path``, ``rule`` and ``verdict``, ``allow`` or ``block``.

    A rule fits its host and all subdomains if the path starts with the rule's path; the
    longest one decides. Other URLs get the verdict of boosted trees fitted on at most
    ``labelled`` distinct URLs that a rule decided, taken in the order of a hash. Where rules decide only
    one way, so do the trees; where they decide nothing, everything is allowed. A null URL
    has an empty host and path. Columns with the names of results are replaced.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = with_host_and_path(pages.select(*own)).withColumn("rule", rule_of(rules))
    verdict = reduce(lambda c, r: F.when(F.col("rule") == r, rules[r]).otherwise(c), rules, F.lit(None).cast("string"))
    judged = judged.withColumn("verdict", verdict)
    sample = judged.where("rule is not null").select("url", "host", "path", (F.col("verdict") == "block").cast("double").alias("blocked"))
    sample = stored(sample.distinct().orderBy(F.xxhash64("url"), "url").limit(labelled), "labelled-urls")
    kinds = [r[0] for r in sample.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        return judged.withColumn("verdict", F.coalesce("verdict", F.lit("block" if kinds == [1.0] else "allow")))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    urls = judged.groupBy("url", "host", "path").agg(F.first("rule").alias("rule"))  # the same URL is judged once
    urls = stored(with_features(urls, sample), "url-features")
    examples = stored(assembler.transform(urls.join(F.broadcast(sample.select("url", "blocked")), "url")).select("features", "blocked"), "url-examples")
    trees = GBTClassifier(labelCol="blocked", maxIter=15, maxDepth=4, stepSize=0.3, seed=1).fit(examples.coalesce(4))
    scored = trees.transform(assembler.transform(urls.where("rule is null")))
    scored = scored.select(F.col("url").alias("key"), F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("found"))
    joined = judged.join(scored, judged["url"].eqNullSafe(scored["key"]), "left")
    columns = [judged[c] for c in (*own, "host", "path", "rule")]
    return joined.select(*columns, F.coalesce(judged["verdict"], scored["found"]).alias("verdict"))
