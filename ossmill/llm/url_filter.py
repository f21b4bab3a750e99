"""Judge URLs by host and path rules, and else by token combinations mined from labelled pages.

FP-growth finds the combinations of URL tokens that occur with harmful pages.
Those with enough support and confidence block a URL that has all their
tokens. They are looked up by an inverted index: a rule stands under its
rarest token, so a URL meets only the rules of tokens that it has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (rule, verdict): host, then the start of a path. A rule holds for subdomains too; the longest wins.
HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
BLOCK_LABEL = "label:block"
#: Harmful pages that a rule needs, however many pages are labelled.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.6


def lower_az(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case. Without ://, empty."""
    return F.coalesce(lower_az(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's registered part and its labels, and path words without digits."""
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    words = F.filter(F.split(lower_az(path), r"[^a-z\-]+"), lambda x: x != "")
    return F.array_sort(F.array_distinct(F.concat(
        F.transform(labels, lambda x: F.concat(F.lit("host:"), x)), F.transform(words, lambda x: F.concat(F.lit("path:"), x)))))


def host_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """tokens, confidence, support of the combinations that foretell a harmful page.

    `labelled` has tokens (array) and harmful (boolean). A rule goes if a part of it is at least as sure.
    """
    baskets = labelled.where("harmful is not null and size(tokens) > 0").select(
        F.when(F.col("harmful"), F.array_append("tokens", F.lit(BLOCK_LABEL))).otherwise(F.col("tokens")).alias("items"))
    # The share is rounded up to pages, so half a page less keeps it exact.
    share = min(1.0, (min_pages - 0.5) / max(1, baskets.count()))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCK_LABEL))).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    less = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"), F.explode("tokens").alias("token"))
    longer = rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
    beaten = longer.join(less, "token").where(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("part_confidence") >= F.col("confidence")))
    return rules.join(beaten.select("tokens").distinct(), "tokens", "left_anti")


def matching_sets(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct `tokens` arrays that hold all tokens of some rule."""
    each = token_sets.select("tokens").distinct()
    frequency = each.select(F.explode("tokens").alias("token")).groupBy("token").count()
    keys = rules.select(F.col("tokens").alias("rule"), F.explode("tokens").alias("token")).join(frequency, "token")
    index = keys.groupBy("rule").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    return each.select("tokens", F.explode("tokens").alias("token")).join(index, "token").where(
        F.size(F.array_except("rule", "tokens")) == 0).select("tokens").distinct()


def judge(pages: DataFrame, labels: DataFrame, id_col: str = "page_id", url_col: str = "url",
          label_id: str = "doc_id", harmful_col: str = "toxic", rules=HOST_RULES) -> DataFrame:
    """Per page: id, host, path, rule (or null) and verdict, `allow` or `block`.

    `labels` says of some pages whether they are harmful; null and missing labels teach nothing.
    A null URL, or one without ://, has an empty host and path, and is allowed. Repeated pages are
    judged alike. Other columns are not read.
    """
    host, path = url_host(F.col(f"`{url_col}`")), url_path(F.col(f"`{url_col}`"))
    parts = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.where(F.col(harmful_col).isNotNull()).groupBy(F.col(label_id).alias("id")).agg((F.max(harmful_col) > 0).alias("harmful"))
    mined = mine_rules(parts.join(known, "id").select("tokens", "harmful"))
    blocked = matching_sets(parts, mined).withColumn("mined", F.lit(True))
    rule = host_rule(F.col("host"), F.col("path"), rules)
    verdict = F.lit(None).cast("string")
    for name, says in rules:
        verdict = F.when(F.col("rule") == name, F.lit(says)).otherwise(verdict)
    return parts.withColumn("rule", rule).join(blocked, "tokens", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce(verdict, F.when(F.col("mined"), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))
