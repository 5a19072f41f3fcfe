"""Filtering web pages by the reputation of their hosts.

A host's share of bad pages is learned from labelled pages. Hosts with few of
them borrow from their registered domain, domains from their suffix, and
suffixes from the whole web. Each level is a beta-binomial prior for the next,
as strong as the shares of the level's members are alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import ascii_lower, checkpointed, read_table

#: Suffixes of two labels under which the public registers names; any other suffix is the last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.kr", "co.in", "com.br", "com.mx", "com.cn", "com.tr", "co.za")
#: (verdict, rule): a host and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule for the host, or a parent domain, and the path's start; else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(members: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Adds each member's posterior ``a`` and ``b`` (pseudo-counts of bad and good pages) under its parent's share.

    The prior's strength follows by moments from how far members' shares lie
    from their parents': one number for the whole level.
    """
    joined = members.join(parents.select(parent, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")), parent)
    n, share = F.col("n"), F.col("prior")
    spread = joined.where("n > 0").agg(
        F.sum(n * (F.col("bad") / n - share) ** 2).alias("seen"),
        F.sum(share * (1 - share)).alias("chance"),
        F.sum(n * share * (1 - share)).alias("most"),
    )
    # Var(share of n pages) = p(1-p)(1 + (n-1)r)/n with strength 1/r - 1.
    # Members with one page each tell nothing of it: "most" equals "chance", and the strength is 1.
    beyond = F.col("most") - F.col("chance")
    alike = F.least(F.greatest((F.col("seen") - F.col("chance")) / beyond, F.lit(0.001)), F.lit(0.5))
    strength = spread.select(F.when(beyond > 1e-9, 1 / alike - 1).otherwise(1.0).alias("strength")).first()["strength"]
    return joined.withColumn("a", F.col("bad") + strength * share).withColumn("b", n - F.col("bad") + strength * (1 - share)).drop("prior")


def host_reputations(pages: DataFrame) -> DataFrame:
    """The posterior of every host's share of bad pages: ``host, n, bad, a, b``.

    ``pages`` has ``host`` and ``is_bad`` (null: not labelled). ``a / (a + b)``
    is the shrunken share. Without any labels all hosts have a share of a half.
    """
    hosts = checkpointed(pages.groupBy("host").agg(F.count("is_bad").alias("n"), F.count(F.when(F.col("is_bad"), 1)).alias("bad")))
    labels = F.split("host", r"\.")
    size = F.when(F.substring_index("host", ".", -2).isin(*LONG_SUFFIXES), 2).otherwise(1)
    for name, count in (("suffix", size), ("domain", size + 1)):
        hosts = hosts.withColumn(name, F.array_join(F.slice(labels, -F.least(F.size(labels), count), count), "."))
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    suffixes = domains.groupBy("suffix").agg(*total).withColumn("web", F.lit(1))
    web = suffixes.groupBy("web").agg((F.sum("bad") + 1).alias("a"), (F.sum("n") - F.sum("bad") + 1).alias("b"))
    return _shrunk(hosts, _shrunk(domains, _shrunk(suffixes, web, "web"), "suffix"), "domain").select("host", "n", "bad", "a", "b")


def judge_pages(pages: DataFrame, max_bad: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict, bad_share``.

    ``pages`` has ``page_id``, ``url`` and ``is_bad`` (null: not labelled).
    Where a rule fits, it decides. Otherwise a host is blocked if its share of
    bad pages is above ``max_bad`` at the posterior's lower bound, which lies
    ``deviations`` standard deviations below its mean. Hosts without labelled
    pages are judged by their domain, suffix or the whole web. A null url, or one without ``://``, has an empty host
    and path, and all such pages count as one host. Repeated rows stay.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "is_bad")
    a, b = F.col("a"), F.col("b")
    share = a / (a + b)
    bound = share - deviations * F.sqrt(share * (1 - share) / (a + b + 1))
    known = host_reputations(parts).select("host", share.alias("bad_share"), F.when(bound > max_bad, "block").otherwise("allow").alias("by_host"))
    rule = matching_rule(F.col("host"), F.col("path"))
    return parts.join(known, "host").select(
        "page_id", "host", "path", rule["rule"].alias("rule"), F.coalesce(rule["verdict"], "by_host").alias("verdict"), "bad_share"
    )


def page_is_bad(html: Column, min_words: int = 20, max_symbols: float = 0.02) -> Column:
    """Labels a page by its visible text: too few words, or too many characters of ``#*$%&|<>``."""
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))
    return (F.size(F.split(F.trim(text), r"\s+")) < min_words) | (symbols > max_symbols * F.length(text))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every page's url; outcomes are labelled by the pages' own text."""
    pages = read_table(spark, data_dir, "pages")
    return judge_pages(pages.select("page_id", "url", page_is_bad(F.col("html")).alias("is_bad")))
