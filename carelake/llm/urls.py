"""URL filter: fixed rules first, then combinations of URL tokens mined from labelled pages.

Spark's FP-growth finds token combinations that are frequent among labelled pages and mostly
belong to bad ones.  The rules are applied through an inverted index: each token of a URL finds
the rules that contain it, and a rule fires when all of its tokens are found.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, small, stored

#: Fixed rules: host and path, and the verdict for URLs below them.
BASE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Share of the labelled pages that a mined combination must have, and of bad ones among those.
MIN_SUPPORT, MIN_CONFIDENCE = 0.001, 0.6
#: Labelled pages that a combination must have at least, however few there are.
MIN_PAGES = 20
#: Characters from which a line counts as a passage that only one text or its copies have.
PASSAGE_CHARS = 40
_BAD = "=bad"  # no URL token has an equals sign


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or above it and whose path starts the URL's."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, _, rest = rule.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}"), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of the host and path; numbers stand for any number."""
    parts = F.split(F.regexp_replace(F.concat(host, F.lower(path)), r"\d+", "0"), r"[^\p{L}\p{N}-]+")
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations (``tokens``, ``confidence``) that mark bad pages.

    ``labelled`` has ``tokens`` and ``bad``.  A combination is dropped if fewer tokens say the
    same with no less confidence.
    """
    baskets = labelled.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(_BAD))))
                              .otherwise(F.col("tokens")).alias("items"))
    baskets = stored(baskets)
    least = min(1.0, max(min_support, MIN_PAGES / max(baskets.count(), 1)))
    model = FPGrowth(minSupport=least, minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules.where(F.col("consequent")[0] == _BAD)
                   .select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    token = F.explode("tokens").alias("without")
    shorter = rules.select("tokens", "confidence", token).select(
        F.col("tokens").alias("whole"), "confidence", F.array_remove("tokens", F.col("without")).alias("tokens"))
    implied = (shorter.join(rules.withColumnRenamed("confidence", "of_shorter"), "tokens")
               .where("of_shorter >= confidence").select(F.col("whole").alias("tokens")))
    return rules.join(implied, "tokens", "left_anti")


def judge_pages(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = BASE_RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``labels`` marks pages by ``page_id`` as ``bad`` or not; null labels are ignored.  A fixed
    rule decides where one fits; else a page is blocked if a mined combination fits its URL.
    A null URL has no tokens and is allowed.  Repeated rows are judged each time.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    labelled = split.join(labels.where("bad is not null"), "page_id").select(tokens.alias("tokens"), "bad")
    mined = stored(mine_rules(labelled).select("tokens", F.xxhash64("tokens").alias("combination")))
    index = mined.select(F.explode("tokens").alias("token"), "combination", F.size("tokens").alias("size"))

    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = split.withColumn("rule", rule).withColumn("tokens", tokens)
    # Pages share few different sets of tokens, so the index is asked once for each set.
    blocked = (judged.where("rule is null").select("tokens").distinct()
               .select(F.xxhash64("tokens").alias("key"), F.explode("tokens").alias("token"))
               .join(small(index, 100_000), "token")
               .groupBy("key", "combination").agg(F.count("*").alias("found"), F.first("size").alias("size"))
               .where("found = size").select("key").distinct().withColumn("blocked", F.lit(True)))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return (judged.withColumn("key", F.xxhash64("tokens")).join(small(stored(blocked), 1_000_000), "key", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(
                verdicts[F.col("rule")], F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict")))


def _passages(parts: Column) -> Column:
    """Hashes of the distinct passages among ``parts`` that are long enough to tell texts apart."""
    long = F.filter(F.transform(parts, lambda part: F.trim(part)), lambda part: F.length(part) >= PASSAGE_CHARS)
    return F.array_distinct(F.transform(long, lambda part: F.xxhash64(part))).alias("passages")


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels of the pages (``page_id``, ``bad``) that show text of labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``bad``.  The text between the tags of ``html`` is compared with the lines of
    the documents.  A page is bad if most of what it shares with them is from bad ones; a page without a
    shared passage, or without an id, gets no label.
    """
    passage = F.explode("passages").alias("passage")
    # Only hashes of the lines meet the labels, so no text is shuffled.
    lines = (docs.select("doc_id", _passages(F.split("text", "\n"))).where(F.size("passages") > 0)
             .join(labels.where("bad is not null"), "doc_id").select(passage, F.col("bad").cast("int").alias("bad"))
             .groupBy("passage").agg(F.avg("bad").alias("share")))
    shown = (pages.where("page_id is not null").select("page_id", _passages(F.split("html", "<[^>]*>")))
             .select("page_id", passage))
    return shown.join(lines, "passage").groupBy("page_id").agg((F.avg("share") > 0.5).alias("bad"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict; a page is bad if it shows text that is labelled as poor or toxic."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = read_table(spark, data_dir, "pages")
    return judge_pages(pages, label_pages(pages, read_table(spark, data_dir, "documents"), labels))
