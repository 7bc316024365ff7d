"""URL filtering by explicit rules and the reputation of hosts.

A page's address is judged by the longest rule that fits it. Addresses without
a rule are judged by their host: the share of bad pages among its labelled ones
is shrunk by beta-binomial priors, from the host to its registered domain, from
there to the suffix and to all pages. How strongly each level pulls is estimated
from the data (empirical Bayes). A host is blocked when the lower bound of its
posterior exceeds the tolerated share, so a few bad pages alone block nothing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import ascii_lower
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw


class Rule(NamedTuple):
    """Holds for ``host``, all its subdomains and all paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
# Suffixes of two labels under which domains are registered.
DOUBLE_SUFFIXES = ("co.uk", "org.uk", "com.br", "com.au", "co.jp", "co.in", "com.mx", "com.ar")
TOLERATED = 0.5
BOUND = 1.645  # standard deviations below the posterior mean: a one-sided 95 % bound
STRENGTHS = (1.0, 1000.0)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The rule that fits as a struct of rule and verdict, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def strength(groups: DataFrame, bad: str, pages: str, mean: str) -> float:
    """How many pages a prior of mean ``mean`` is worth, from the spread of the
    groups' shares around it beyond what chance explains."""
    n, p = F.col(pages), F.col(mean)
    spread, chance, total, squares, count = groups.where(n > 0).agg(
        F.sum(n * F.pow(F.col(bad) / n - p, F.lit(2))), F.avg(p * (1 - p)), F.sum(n), F.sum(n * n), F.count("*")).first()
    room = chance * (total - squares / total - (count - 1)) if total else 0
    if not room or room <= 0:
        return STRENGTHS[1]
    likeness = (spread - chance * (count - 1)) / room
    return min(STRENGTHS[1], max(STRENGTHS[0], (1 - likeness) / likeness)) if likeness > 0 else STRENGTHS[1]


def shrunk(bad: Column, pages: Column, mean: Column, weight: float) -> Column:
    return (bad + mean * weight) / (pages + weight)


def others(upper: str, lower: str, mean: str, weight: float) -> Column:
    """The shrunk share of bad pages in the upper level without those of the lower."""
    return shrunk(F.col(f"{upper}_bad") - F.col(f"{lower}_bad"), F.col(f"{upper}_pages") - F.col(f"{lower}_pages"), F.col(mean), weight)


def host_reputations(pages: DataFrame) -> DataFrame:
    """For ``pages`` (host, bad: 1, 0 or null where unlabelled), the posterior
    share of bad pages of every host and its lower bound."""
    bare = F.regexp_replace("host", ":[0-9]*$", "")
    labels = F.split(bare, "\\.")
    double = F.array_join(F.slice(labels, -2, 2), ".").isin(*DOUBLE_SUFFIXES) & (F.size(labels) > 1)

    def tail(n: int) -> Column:
        return F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")).otherwise(bare)

    hosts = persist_run_table(pages.groupBy("host").agg(F.count("bad").alias("host_pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("host_bad")).select(
        "*", F.when(double, tail(2)).otherwise(tail(1)).alias("suffix"), F.when(double, tail(3)).otherwise(tail(2)).alias("domain")), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("host_pages").alias("domain_pages"), F.sum("host_bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_pages").alias("suffix_pages"), F.sum("domain_bad").alias("suffix_bad"))
    bad, labelled = hosts.agg(F.coalesce(F.sum("host_bad"), F.lit(0)), F.coalesce(F.sum("host_pages"), F.lit(0))).first()
    suffixes = suffixes.withColumn("mean", F.lit((bad + 1) / (labelled + 2)))
    suffix_weight = strength(suffixes, "suffix_bad", "suffix_pages", "mean")
    # A level's prior leaves out its own pages, or they would count twice.
    domains = domains.join(suffixes, "suffix").withColumn("suffix_mean", others("suffix", "domain", "mean", suffix_weight))
    domain_weight = strength(domains, "domain_bad", "domain_pages", "suffix_mean")
    hosts = hosts.join(domains, ["suffix", "domain"]).withColumn("domain_mean", others("domain", "host", "suffix_mean", domain_weight))
    weight = strength(hosts, "host_bad", "host_pages", "domain_mean")
    mean = shrunk(F.col("host_bad"), F.col("host_pages"), F.col("domain_mean"), weight)
    return hosts.select("host", mean.alias("bad_share"),
                        (mean - BOUND * F.sqrt(mean * (1 - mean) / (F.col("host_pages") + weight + 1))).alias("bad_share_bound"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, tolerated: float = TOLERATED) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, bad): page_id, host, path,
    rule, verdict (allow or block) and bad_share_bound.

    ``bad`` is the labelled outcome of a page, null where unknown. A null
    address, or one without ``://``, has empty host and path; such pages form a
    host of their own. Repeated rows are judged alike. Other columns are ignored.
    """
    addressed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "bad")
    known = host_reputations(addressed).withColumnRenamed("host", "known")
    found = addressed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    return found.join(known, F.col("host") == F.col("known")).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bad_share_bound") > tolerated, "block").otherwise("allow")).alias("verdict"),
        "bad_share_bound")


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``bad`` to ``pages``: an address that ends in the number of a
    labelled document shows that document, which is bad if toxic or of low quality."""
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)([.][a-z]+)?/?([?#].*)?$', 1) AS bigint)")
    outcomes = labels.groupBy("doc_id").agg(
        F.max(F.greatest(F.coalesce(F.col("toxic"), F.lit(0)), 1 - F.coalesce(F.col("quality"), F.lit(1)))).alias("bad"))
    numbered = pages.select("page_id", "url", number.alias("number"))
    return numbered.join(outcomes, F.col("number") == F.col("doc_id"), "left").select("page_id", "url", "bad")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge every address of the pages table."""
    return judge_pages(labelled_pages(read_raw(spark, root, "pages"), read_raw(spark, root, "labels")))
