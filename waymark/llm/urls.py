"""URL filter: a rule list first, mined token combinations for everything else.

URLs that the list decides serve as labels. FP-growth finds the combinations of
host and path tokens that go with blocked ones; those with enough support and
confidence become further rules. An inverted index from token to rule matches
them: a rule fires when all of its tokens were found in a URL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.tables import stored

BLOCKED = "blocked"  # the label among a URL's items; tokens carry a prefix and never equal it

SUPPORT = 0.02  # share of labelled URLs that a combination must occur in
CONFIDENCE = 0.9  # share of a combination's URLs that must be blocked


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without a ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """After the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule and its verdict as a struct, null if none fits.

    Rules are ``(verdict, "host/path")`` and hold for the host and its subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL, marked by the part that they come from."""
    marked = lambda mark, part, pattern: F.transform(
        F.regexp_extract_all(F.lower(part), F.lit(pattern), 0), lambda token: F.concat(F.lit(mark), token))
    return F.array_distinct(F.concat(marked("host:", host, r"[^.:]+"), marked("path:", path, r"[\p{L}\p{N}-]+")))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations of blocked URLs: ``rule_id, tokens, confidence``.

    ``labelled`` has ``tokens`` and a boolean ``blocked``. No labelled rows give no rules.
    """
    items = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED)))
                            .otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    found = model.associationRules.filter(F.array_contains("consequent", BLOCKED))
    return found.select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"),
                        F.col("antecedent").alias("tokens"), "confidence")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``url`` values of ``urls`` (``url, tokens``) in which a mined rule finds all of its tokens."""
    index = rules.select("rule_id", F.size("tokens").alias("_needed"), F.explode("tokens").alias("token"))
    return (urls.select("url", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("url", "rule_id", "_needed").count().filter("count = _needed").select("url").distinct())


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url",
               support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` in the struct column ``judged``.

    The list decides where it can. Other URLs are blocked if a mined rule fires and
    allowed otherwise; null URLs and those without a ``://`` have an empty host and
    path and are allowed.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    parts = pages.select(F.struct("*").alias("page"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("list", listed(F.col("host"), F.col("path"), rules))
    known = parts.filter(F.col("list").isNotNull()).select(
        tokens(F.col("host"), F.col("path")).alias("tokens"), (F.col("list.verdict") == "block").alias("blocked"))
    mined = stored(mine_rules(known, support, confidence), "url-rules")
    others = parts.filter(F.col("list").isNull() & (F.col("host") != "")).select(
        "url", tokens(F.col("host"), F.col("path")).alias("tokens")).distinct()
    fired = match_rules(others, mined).select(F.col("url").alias("_fired"))
    verdict = F.coalesce(F.col("list.verdict"), F.when(F.col("_fired").isNotNull(), "block").otherwise("allow"))
    return (parts.join(fired, F.col("url") == F.col("_fired"), "left")
            .select("page", F.struct("host", "path", F.col("list.rule").alias("rule"), verdict.alias("verdict"))
                    .alias("judged")))
