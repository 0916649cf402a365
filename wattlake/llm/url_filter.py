"""Allow or block pages by their URL: a list of rules first, learned token combinations for the rest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCKED, _ALLOWED = "is:block", "is:allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _listed(host: Column, path: Column, rules: Mapping[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, decision in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        domain, _, start = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule = F.when(fits, F.lit(name)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """What a URL is made of: scheme, host labels counted from the last, folders, query fields."""
    labels = F.reverse(F.split(host, "\\."))
    folders = F.filter(F.split(path, "/"), lambda x: x != "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "\\?([^#]*)", 1)
    fields = F.filter(F.split(query, "&"), lambda x: x != "")
    return F.array_distinct(F.concat(
        F.array(F.concat(F.lit("scheme:"), F.substring_index(F.coalesce(url, F.lit("")), "://", 1))),
        F.transform(labels, lambda x, i: F.concat(F.lit("host"), i, F.lit(":"), x)),
        F.transform(folders, lambda x: F.concat(F.lit("folder:"), x)),
        F.transform(fields, lambda x: F.concat(F.lit("field:"), F.substring_index(x, "=", 1)))))


def token_groups(labelled: DataFrame, min_support: float) -> DataFrame:
    """Tokens with enough support, those that occur on just the same pages in one group: token, group.

    The tokens of a group are interchangeable in a rule, and a rule gains
    nothing from a second one.  So mining groups finds the same rules, but a
    long URL pattern that many pages share does not multiply into all
    combinations of its parts.
    """
    least = labelled.count() * min_support
    pages = labelled.groupBy("tokens").agg(F.count("*").alias("n")).select(
        "n", F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit(1), "tokens").alias("b"), F.explode("tokens").alias("token"))
    return (pages.groupBy("token").agg(F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
            .where(F.col("n") >= least).select("token", F.xxhash64("n", "a", "b").cast("string").alias("group")))


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that predict a verdict: rule_id, tokens, decision, confidence, support.

    ``labelled``: tokens and verdict.  A combination goes if a smaller part of it
    predicts the same verdict with at least its confidence.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("is:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules.where(F.col("consequent")[0].isin(_BLOCKED, _ALLOWED)).select(
        F.sort_array("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 4, 9).alias("decision"),
        "confidence", "support").where("not exists(tokens, x -> x like 'is:%')"))
    rules = rules.withColumn("rule_id", F.xxhash64("tokens", "decision"))
    # Each rule looks up the rules over its tokens less one.
    parts = rules.select("rule_id", "decision", "confidence", F.explode("tokens").alias("less"), "tokens").select(
        "rule_id", "confidence", F.xxhash64(F.array_except("tokens", F.array("less")), "decision").alias("part"))
    implied = (parts.join(rules.select(F.col("rule_id").alias("part"), F.col("confidence").alias("known")), "part")
               .where("known >= confidence").select("rule_id").distinct())
    return rules.join(implied, "rule_id", "left_anti")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], min_support: float = 0.01, min_confidence: float = 0.8,
               default: str = "allow") -> DataFrame:
    """Verdict on every page: page_id, host, path, rule, verdict, confidence.

    ``rules`` maps a host and start of path (``example.net/en/``) to ``block`` or
    ``allow``; a rule fits its host and all subdomains, and the longest one wins.
    The pages that a rule fits are the labels from which FP-growth mines
    combinations of URL tokens.  Combinations with enough support and confidence
    judge the other pages, the most confident first; where none fits, the
    verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path.  Repeated
    rows each get the same verdict.  Other columns are ignored.  An empty table
    gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = _listed(F.col("host"), F.col("path"), rules)
    parsed = parsed.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"),
                           url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"))
    parsed = stored(parsed)
    labelled = parsed.where("verdict is not null")
    open_pages = parsed.where("verdict is null").select("tokens").distinct().withColumn("key", F.xxhash64("tokens"))
    if labelled.isEmpty():
        found = open_pages.select("key", F.lit(None).cast("string").alias("decision"), F.lit(None).cast("double").alias("confidence"))
    else:
        groups = stored(token_groups(labelled, min_support))
        baskets = (labelled.select("verdict", F.monotonically_increasing_id().alias("row"), F.explode("tokens").alias("token"))
                   .join(groups, "token", "left").groupBy("row", "verdict").agg(F.collect_set("group").alias("tokens")))
        mined = mined_rules(stored(baskets), min_support, min_confidence)
        # Inverted index: a rule is found under each of its token groups, and fits if all of them are there.
        index = mined.select("rule_id", "decision", "confidence", "support", F.size("tokens").alias("size"),
                             F.explode("tokens").alias("group"))
        hits = (open_pages.select("key", F.explode("tokens").alias("token")).join(groups, "token")
                .select("key", "group").distinct().join(index, "group")
                .groupBy("key", "rule_id").agg(F.count("*").alias("hits"), F.first("size").alias("size"),
                                               F.first(F.struct("confidence", "support", "decision")).alias("found"))
                .where("hits = size"))
        found = hits.groupBy("key").agg(F.max("found").alias("best")).select("key", "best.decision", "best.confidence")
    return (parsed.withColumn("key", F.when(F.col("verdict").isNull(), F.xxhash64("tokens")))
            .join(found, "key", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "decision", F.lit(default)).alias("verdict"),
                    "confidence"))
