"""Host reputation: labelled page outcomes shrunk from host to registered
domain to public suffix, and address rules that overrule it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.texts import read_table
from tripcast.sources.staging import materialize

#: (verdict, host and path prefix); the longest fitting rule decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Suffixes of two parts under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.in", "co.nz", "co.za")
#: A host is allowed if its good share is above this, by the lower bound.
MIN_GOOD_SHARE = 0.5
#: Posterior standard deviations between the mean and the bound.
BOUND_WIDTH = 1.645
#: Least and most outcomes that a parent's share counts for.
PRIOR_RANGE = (2.0, 1000.0)
LEVELS = ("suffix", "domain", "host")
TITLE_CHARS = 60


def host_of(url: Column) -> Column:
    """Lower-cased authority of a url; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def levels_of(host: Column) -> dict[str, Column]:
    """Public suffix, registered domain and host."""
    two = F.substring_index(host, ".", -2)
    long = two.isin(*LONG_SUFFIXES)
    return {
        "suffix": F.when(long, two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(two),
        "host": host,
    }


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = pattern.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(pattern)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _prior_weight(groups: DataFrame) -> Column:
    """How many outcomes the parent's share is worth, by the method of moments:
    small where the children differ more than chance allows."""
    share = F.col("parent_share")
    surplus = F.sum((F.col("good") - F.col("n") * share) ** 2 - F.col("n") * share * (1 - share))
    pairs = F.sum(F.col("n") * (F.col("n") - 1) * share * (1 - share))
    weight = F.when(surplus > 0, pairs / surplus - 1).otherwise(PRIOR_RANGE[1])
    return groups.agg(F.greatest(F.lit(PRIOR_RANGE[0]), F.least(F.lit(PRIOR_RANGE[1]), F.coalesce(weight, F.lit(PRIOR_RANGE[0]))))).scalar()


def host_reputation(hosts: DataFrame) -> DataFrame:
    """Posterior good share of each host from `hosts` (host, n, good), one row
    a host: columns host, n_outcomes, good_share, lower_bound. A host without
    outcomes takes its domain's share, then its suffix's, then the overall."""
    table = hosts.select("n", "good", *(c.alias(k) for k, c in levels_of(F.col("host")).items()))
    overall = table.agg(((F.sum("good") + 1.0) / (F.sum("n") + 2.0)).alias("s")).scalar()
    parents = None
    for i, level in enumerate(LEVELS):
        keys = list(LEVELS[: i + 1])
        counts = table.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if parents is None:
            counts = counts.withColumn("parent_share", F.coalesce(overall, F.lit(0.5)))
        else:
            counts = counts.join(parents, keys[:-1])
        counts = counts.withColumn("weight", _prior_weight(counts))
        alpha = F.col("good") + F.col("parent_share") * F.col("weight")
        total = F.col("n") + F.col("weight")
        counts = counts.withColumn("share", alpha / total)
        parents = counts.select(*keys, F.col("share").alias("parent_share"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("weight") + 1))
    return counts.select("host", F.col("n").alias("n_outcomes"), F.col("share").alias("good_share"), (F.col("share") - BOUND_WIDTH * spread).alias("lower_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """A verdict for every row of `pages` (page_id, url), repeated ones too.

    `outcomes` has good (0 or 1) per labelled page and its host; null outcomes
    are left out. A null or malformed url has an empty host and path, fits no
    rule, and is judged like any other host.
    """
    rated = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    seen = materialize(placed.select("host").distinct().join(rated, "host", "left").na.fill(0, ["n", "good"]))
    rule, decision = rule_for(F.col("host"), F.col("path"), rules)
    by_share = F.when(F.col("lower_bound") >= MIN_GOOD_SHARE, "allow").otherwise("block")
    return placed.join(host_reputation(seen), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(decision, by_share).alias("verdict"), "n_outcomes", "good_share", "lower_bound"
    )


def _title_key(text: Column) -> Column:
    return F.substring(F.regexp_replace(F.trim(text), r"\s+", " "), 1, TITLE_CHARS)


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Host and outcome of the pages whose article is a labelled document,
    matched on the opening of the text that a page repeats as its headline. An
    opening shared by good and bad documents says nothing and is left out."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    opening = (
        docs.select("doc_id", _title_key(F.substring("text", 1, 4 * TITLE_CHARS)).alias("title"))
        .join(labels.filter("quality is not null and toxic is not null").select("doc_id", good.cast("int").alias("good")), "doc_id")
        .groupBy("title")
        .agg(F.min("good").alias("good"), F.max("good").alias("most"))
        .filter("good = most and title <> ''")
    )
    headline = F.regexp_extract("html", r"(?is)<h1[^>]*>(.*?)</h1>", 1)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        headline = F.replace(headline, F.lit(entity), F.lit(char))
    shown = pages.select(host_of(F.col("url")).alias("host"), _title_key(headline).alias("title"))
    return shown.join(opening, "title").select("host", "good")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the url of every page."""
    pages, docs, labels = (read_table(spark, tables_dir, t) for t in ("pages", "documents", "labels"))
    return judge_urls(pages, page_outcomes(pages, docs, labels))
