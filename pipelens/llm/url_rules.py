"""URL filter by association rules mined from labelled pages.

The tokens of a URL are its host, the domains above it, and the words of its
path and query. FP-growth mines the token combinations that are frequent among
labelled URLs; a rule "these tokens -> block" is kept when its confidence and
support reach the thresholds and no shorter rule inside it is as confident.
Tokens that occur in exactly the same labelled URLs are mined as one, since the
combinations of the words of one common URL double with each word; any of them
then stands for all. A URL is judged by an inverted index: each rule is filed
under its rarest token, so a URL meets only rules that it can fit.

Fixed rules for hosts and paths come first: the longest fitting rule decides,
and where none fits, the mined rules do.

Everything is DataFrame and Spark ML code. The rules are few (each covers at
least ``support`` of the labelled URLs), so they are broadcast.

Defined results: a null URL, or one without ``://``, has an empty host and
path, no tokens and is allowed; repeated rows are judged alike; without
labelled pages nothing is blocked but by fixed rules.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.storage import Scratch

BAD = "label=block"
#: Fixed rules: (host and path prefix, verdict).
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a query, fragment or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens: ``host=`` for the host and each domain above it, ``word=`` for words of path and query."""
    labels = F.split(url_host(url), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(F.lit("host="), F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    words = F.transform(F.regexp_extract_all(F.lower(rest), F.lit(r"([\p{L}]+|[0-9]+)")), lambda w: F.concat(F.lit("word="), w))
    return F.array_distinct(F.filter(F.concat(hosts, words), lambda t: ~t.isin("host=", "word=")))


def url_document(url: Column) -> Column:
    """Number of the document that a page shows: the last part of the path, without a file ending; null if there is none."""
    return F.regexp_extract(url_path(url), r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")


def fixed_rule(host: Column, path: Column, rules=SITE_RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        site, _, prefix = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{prefix}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def alike_tokens(rows: DataFrame, least: int) -> DataFrame:
    """``(token, alike, freq)``: a row for each set ``alike`` of tokens that share all their ``freq`` rows; ``token`` is the smallest.

    Tokens in fewer than ``least`` rows are left out. Equal counts and equal sums
    of two hashes of the row numbers tell that tokens share their rows.
    """
    found = rows.select(F.monotonically_increasing_id().alias("row"), "tokens").select("row", F.explode("tokens").alias("token"))
    marks = [F.sum(F.xxhash64("row", F.lit(seed)).cast("decimal(38,0)")).alias(f"mark{seed}") for seed in (0, 1)]
    seen = found.groupBy("token").agg(F.count(F.lit(1)).alias("freq"), *marks).where(F.col("freq") >= least)
    return seen.groupBy("freq", "mark0", "mark1").agg(F.min("token").alias("token"), F.array_sort(F.collect_list("token")).alias("alike")).select(
        "token", "alike", "freq"
    )


def mine_rules(labelled: DataFrame, support: float = 0.001, least: int = 20, confidence: float = 0.8, longest: int = 3) -> DataFrame:
    """``(tokens, confidence, key)`` of the rules that block.

    ``tokens`` is an array of sets: a URL fits if it has a token of each.
    A rule has a row for each ``key``, a token of its rarest set.

    ``labelled`` has ``tokens`` (array) and ``bad`` (boolean). A rule has to
    hold for the share ``support`` of its rows and for ``least`` of them, since
    fewer prove nothing; ``longest`` is the largest number of sets in a rule.
    """
    scratch = Scratch(labelled.sparkSession, "url-rules")
    labelled = scratch.table(labelled.select(F.array_distinct(F.coalesce("tokens", F.array().cast("array<string>"))).alias("tokens"), "bad"), "labelled")
    n = max(1, labelled.count())
    support = min(1.0, max(support, least / n))
    alike = scratch.table(alike_tokens(labelled, math.ceil(support * n * (1 - 1e-9))), "alike")
    # at most (tokens of a URL) / support entries, however many URLs there are
    kept = alike.agg(F.map_from_entries(F.collect_list(F.struct("token", F.lit(True)))).alias("kept"))
    items = F.filter("tokens", lambda t: F.col("kept")[t].isNotNull())
    rows = labelled.join(F.broadcast(kept), how="left").select(
        F.concat(items, F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(rows)
    rules = model.associationRules.where((F.col("consequent")[0] == BAD) & (F.size("antecedent") <= longest))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), "confidence")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("sure"), F.explode("tokens").alias("token"))
    longer = rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
    inside = (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("sure") >= F.col("confidence"))
    covered = longer.join(shorter, "token").where(inside).select("tokens").distinct()
    rules = rules.join(covered, "tokens", "left_anti")
    filed = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(alike, "token")
    filed = filed.groupBy("tokens", "confidence").agg(F.min(F.struct("freq", "token", "alike")).alias("rarest"), F.collect_list("alike").alias("sets"))
    return filed.select(F.col("sets").alias("tokens"), "confidence", F.explode("rarest.alike").alias("key"))


def rule_index(rules: DataFrame) -> DataFrame:
    """One row: a map from each key token to the rules filed under it."""
    filed = rules.groupBy("key").agg(F.collect_list(F.struct("tokens", "confidence")).alias("rules"))
    return filed.agg(F.map_from_entries(F.collect_list(F.struct("key", "rules"))).alias("index"))


def judged(pages: DataFrame, labelled: DataFrame, url: str = "url", rules=SITE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` (of the best mined rule that fits)."""
    text = F.col(url).cast("string")
    host, path = url_host(text), url_path(text)
    rule, says = fixed_rule(F.col("host"), F.col("path"), rules)
    tokens = url_tokens(text)
    index = rule_index(mine_rules(labelled))
    met = F.flatten(F.transform(tokens, lambda t: F.coalesce(F.col("_index")[t], F.array().cast("array<struct<tokens:array<array<string>>,confidence:double>>"))))
    fits = F.filter(met, lambda r: F.forall(r["tokens"], lambda alike: F.arrays_overlap(alike, tokens)))
    sure = F.array_max(F.transform(fits, lambda r: r["confidence"]))
    seen = pages.join(F.broadcast(index.withColumnRenamed("index", "_index")), how="left")
    seen = seen.withColumns({"confidence": sure, "host": host, "path": path}).drop("_index")
    verdict = F.coalesce(says, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return seen.withColumns({"rule": rule, "verdict": verdict})


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``tokens`` and ``bad`` of the pages whose document has a label; low quality and toxic text is bad."""
    bad = labels.groupBy(F.col("doc_id").alias("_doc")).agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return pages.withColumn("_doc", url_document(F.col("url"))).join(bad, "_doc").select(url_tokens(F.col("url")).alias("tokens"), "bad")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL; pages that show documents of low quality or toxic text are the bad examples."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labelled = labelled_urls(pages, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged(pages, labelled).select("page_id", "host", "path", "rule", "verdict", "confidence")
