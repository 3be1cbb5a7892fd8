"""Block URLs of hosts with a bad record, learned from labelled pages.

A host with three labelled pages says little by itself. Its rate of good
pages is therefore shrunk towards that of its registered domain, the domain's
towards its suffix and the suffix's towards all pages, each by a beta prior
whose weight is fitted to how much the groups of that level differ. A host is
blocked once its rate of bad pages is above a limit even at the lower bound
of the posterior. Hosts without labels follow their domain, and domains
without labels their suffix; the more such groups differ, the lower the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import salted_join, stored, table

#: Host, path and verdict of each rule; a rule also holds for the subdomains of its host.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule (host first, then path) that fits, and its verdict; nulls if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: (len(r[0]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _prior_weight(good: Column, n: Column, mean: Column) -> Column:
    """Weight of the beta prior whose spread equals that of the groups' rates around ``mean``.

    The moments of the beta-binomial give a correlation rho within groups; the
    weight is 1 / rho - 1, held between 1 and 1000. Groups that differ no more
    than chance get the largest weight.
    """
    expected = F.sum(n * mean * (1 - mean))
    excess = F.sum((good - n * mean) * (good - n * mean)) - expected
    rho = excess / F.nullif(F.sum(n * (n - 1) * mean * (1 - mean)), F.lit(0.0))
    return F.least(F.lit(1000.0), F.greatest(F.lit(1.0), F.when(rho > 0, 1 / rho - 1).otherwise(1000.0)))


def host_reputation(outcomes: DataFrame, limit: float = 0.3, z: float = 1.645) -> DataFrame:
    """Posterior of each host of ``outcomes`` (host, good: 1, 0 or null where unlabelled).

    Returns host, labelled, good_rate (posterior mean), bad_bound (lower bound
    of the rate of bad pages, ``z`` standard deviations below its mean) and
    blocked (bad_bound over ``limit``). The deviation counts what is unknown of
    the domain, the suffix and all pages by the share that the host takes from them.
    """
    label = F.element_at(F.split("host", r"\."), -1)
    two = F.substring_index("host", ".", -2)
    longer = two.isin(TWO_LABEL_SUFFIXES)
    hosts = stored(
        outcomes.groupBy("host")
        .agg(F.count("good").cast("double").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("k"))
        .withColumn("suffix", F.when(longer, two).otherwise(label))
        .withColumn("domain", F.when(longer, F.substring_index("host", ".", -3)).otherwise(two)),
        "host-counts",
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    size = (total.n or 0) + 2
    mean = ((total.k or 0) + 1) / size
    level = None
    for key, parents in (("suffix", []), ("domain", ["suffix"]), ("host", ["domain"])):
        keys = [key, *parents]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if level is None:
            groups = groups.select("*", F.lit(mean).alias("prior"), F.lit(mean * (1 - mean) / (size + 1)).alias("variance"))
        else:
            groups = salted_join(groups, level, parents)
        weight = groups.agg(_prior_weight(F.col("k"), F.col("n"), F.col("prior"))).first()[0] or 1000.0
        size = F.col("n") + weight
        rate, taken = (F.col("k") + weight * F.col("prior")) / size, weight / size
        variance = rate * (1 - rate) / (size + 1) + taken * taken * F.col("variance")
        level = groups.select(key, rate.alias("prior"), variance.alias("variance"), F.col("n").alias("labelled"))
    bound = F.greatest(F.lit(0.0), 1 - F.col("prior") - z * F.sqrt("variance"))
    return level.select(
        "host",
        F.col("labelled").cast("long").alias("labelled"),
        F.col("prior").alias("good_rate"),
        bound.alias("bad_bound"),
        (bound > limit).alias("blocked"),
    )


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, good) labels some pages. The verdict is that of the
    longest rule that fits, else the host's reputation. A null or broken url
    has an empty host, judged like any other. Repeated pages are all returned;
    a page labelled more than once counts with its worst label.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    reputation = host_reputation(urls.select("page_id", "host").join(labels, "page_id", "left"))
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("blocked"), "block").otherwise("allow")
    return salted_join(urls, reputation, ["host"], "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "good_rate", "bad_bound"
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page by the rules and by how good its host's labelled pages are."""
    outcomes = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return filter_urls(table(spark, tables_dir, "pages"), outcomes, RULES)
