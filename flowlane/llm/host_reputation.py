"""URL filter by host reputation, estimated with empirical Bayes.

Labelled pages say how often a host, its registered domain and its public
suffix turned out bad. Each level is a beta-binomial posterior whose prior is
centred on the level above: all pages, then suffix, then domain, then host. The
strength of each prior is estimated from how much the groups of that level
differ, and from how certain the level above is itself. So a host with a handful
of labelled pages stays near its domain's rate, and one with thousands speaks for
itself. A page is blocked when the lower bound of its host's bad rate (mean minus
``z`` standard deviations) is above the limit, so a few bad pages never block hosts
that nobody has judged. A short list of hand-written rules comes first.

Null URLs and those without ``://`` have an empty host and path, are covered by
no rule, and get the judgement of the empty host. Hosts without labelled pages
get that of their domain, suffix or all pages. Repeated pages are judged alike, one
row each, and repeated outcomes count each time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlane.llm.shrinkage import with_priors
from flowlane.llm.staging import materialize

LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` all pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), *LETTERS)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def public_suffix(host: Column, suffixes: Sequence[str]) -> Column:
    """The longest given suffix that ends the host, else its last label."""
    found = F.element_at(F.split(host, r"\."), -1)
    for suffix in sorted(suffixes, key=len):
        found = F.when((host == suffix) | host.endswith(f".{suffix}"), suffix).otherwise(found)
    return found


def registered_domain(host: Column, suffix: Column) -> Column:
    """The suffix and the one label before it."""
    before = F.left(host, F.greatest(F.char_length(host) - F.char_length(suffix) - 1, F.lit(0)))
    label = F.element_at(F.split(before, r"\."), -1)
    return F.when(host == suffix, host).otherwise(F.concat_ws(".", label, suffix))


def host_posteriors(hosts: DataFrame) -> DataFrame:
    """Estimated bad rate of each host, given one row a host: host, domain, suffix, n (judged pages, may be 0), bad."""
    a, b = F.col("prior_hits") + F.col("hits"), F.col("prior_misses") + F.col("n") - F.col("hits")
    known = with_priors(hosts.withColumnRenamed("bad", "hits"), ["suffix", "domain", "host"])
    return known.select("host", (a / (a + b)).alias("bad_rate"), F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))).alias("bad_rate_sd"))


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], suffixes: Sequence[str],
    max_bad_rate: float, z: float = 1.645, key: str = "page_id", url: str = "url",
) -> DataFrame:
    """Every page's host, path, the rule that covers it, the verdict, and its host's estimated bad rate.

    ``outcomes`` has a row a judged page: ``url`` and ``bad`` (0 or 1).
    """
    parsed = pages.select(F.col(key).alias(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = outcomes.where("bad IS NOT NULL").groupBy(host_of(F.col("url")).alias("host")).agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    hosts = (
        parsed.select("host", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("bad"))
        .unionByName(judged).groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .withColumn("suffix", public_suffix(F.col("host"), suffixes))
        .withColumn("domain", registered_domain(F.col("host"), F.col("suffix")))
    )
    posteriors = host_posteriors(materialize(hosts, "hosts"))
    host, path = F.col("host"), F.col("path")
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):  # the longest is asked last and so wins
        rule = F.when(r.fits(host, path), r.host + r.path).otherwise(rule)
        verdict = F.when(r.fits(host, path), r.verdict).otherwise(verdict)
    learned = F.when(F.col("bad_rate") - z * F.col("bad_rate_sd") > max_bad_rate, "block").otherwise("allow")
    return parsed.join(posteriors, "host", "left").select(
        key, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "bad_rate", "bad_rate_sd")
