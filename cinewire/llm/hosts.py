"""Url filtering by rules and by what is known of a page's host.

Pages with a known outcome (good or not) say something about their host, its
registered domain and the suffix above.  Each level's share of good pages is
drawn towards the level above it by a beta-binomial prior: a host with few
known pages is judged mostly by its domain, one with many by itself.  How
strongly is estimated from how much the groups of a level really differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.llm.corpus import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Limits of a prior's weight, in pages.
WEAKEST, STRONGEST = 1.0, 10_000.0


# Suffixes of two labels under which anyone can register a domain.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
                      "com.cn", "com.mx", "com.sg", "com.tr", "com.tw", "gov.uk", "net.au", "org.au", "org.uk")


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` (A-Z lower-cased) and ``path`` of each url.

    A null url, or one without ``://``, has an empty host and path.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
            .withColumn("raw", F.regexp_extract("rest", "^[^/?#]*", 0))
            .select("page_id", F.translate("raw", UPPER, LOWER).alias("host"),
                    F.regexp_extract(F.expr("substring(rest, length(raw) + 1)"), "^[^?#]*", 0).alias("path")))


def longest_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, as text, and its verdict."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def prior_weight(groups: DataFrame, mean: Column) -> float:
    """Weight in pages of the prior of one level, by the method of moments.

    ``groups`` has ``known`` and ``good`` pages of each group; ``mean`` is what
    the level above expects.  Groups that differ no more than chance allows
    give the strongest prior.
    """
    share, known = F.col("good") / F.col("known"), F.col("known")
    spread, chance, n, squares, count = groups.where("known > 0").agg(
        F.sum(known * (share - mean) ** 2), F.avg(mean * (1 - mean)),
        F.sum(known), F.sum(known * known), F.count("*")).first()
    free = (n or 0) - (squares or 0) / (n or 1) - (count - 1)
    if not chance or free <= 0:
        return WEAKEST
    alike = (spread / chance - (count - 1)) / free  # correlation of pages within a group
    return min(STRONGEST, max(WEAKEST, 1 / alike - 1)) if alike > 0 else STRONGEST


def host_reputation(pages: DataFrame, outcomes: DataFrame,
                    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Beta posterior of the share of good pages, for every host in ``pages``.

    ``pages`` has ``page_id`` and ``host``; ``outcomes`` has ``page_id`` and
    ``good`` (boolean; null counts as unknown).  A suffix is a host's last label, or
    its last two if they are among ``suffixes``; the registered domain has one
    label more.  Pages and outcomes that are repeated count each time.  Returns ``host``, ``known``,
    ``share`` (posterior mean) and ``deviation`` (its standard deviation).
    Without any known page every share is one half.
    """
    good = F.col("good").cast("long")
    two = F.substring_index("host", ".", -2)
    long = two.isin(list(suffixes))
    # Every level adds up this table, so it is worked out once.
    hosts = saved(pages.select("page_id", "host").join(outcomes.select("page_id", "good"), "page_id", "left")
                  .groupBy("host").agg(F.count("good").alias("known"), F.coalesce(F.sum(good), F.lit(0)).alias("good"))
                  .withColumn("domain", F.when(long, F.substring_index("host", ".", -3)).otherwise(two))
                  .withColumn("suffix", F.when(long, two).otherwise(F.substring_index("host", ".", -1))))
    total, hits = hosts.agg(F.sum("known"), F.sum("good")).first()
    above = None
    expected = F.lit((hits or 0) / total if total else 0.5)
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level, parent] if parent else [level]
        groups = hosts.groupBy(*keys).agg(F.sum("known").alias("known"), F.sum("good").alias("good"))
        if parent:
            groups, expected = groups.join(above, parent), F.col("expected")
        weight = prior_weight(groups, expected)
        a, n = F.col("good") + expected * weight, F.col("known") + weight
        groups = groups.select(level, "known", (a / n).alias("share"), n.alias("size"))
        above = groups.select(level, F.col("share").alias("expected"))
    return groups.select("host", "known", "share",
                         F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("size") + 1)).alias("deviation"))


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (),
                least_share: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """Allow or block every page by the longest fitting rule, else by its host.

    A host is blocked if even the upper bound of its share of good pages
    (``deviations`` standard deviations above the mean) is under
    ``least_share``.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null if
    none fits), ``verdict`` and the host's ``share`` and ``upper_bound``.
    """
    parsed = with_host_and_path(pages)
    # Written before the join, so that the pages of a host with very many can be split over tasks.
    known = saved(host_reputation(parsed, outcomes).select(
        "host", "share", (F.col("share") + deviations * F.col("deviation")).alias("upper_bound")))
    rule, verdict = longest_rule(rules)
    own = F.when(F.col("upper_bound") < least_share, "block").otherwise("allow")
    return parsed.join(known, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "share", "upper_bound")
