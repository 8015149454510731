"""URL filter: explicit host and path rules, then an empirical-Bayes reputation of the host.

A host's share of good pages is shrunk towards that of its registered domain, the domain's towards its
public suffix, and the suffix's towards the overall share. Each level uses a beta-binomial prior whose
strength is estimated from how much the shares at that level really differ. A host is blocked when even the
upper bound of its posterior share lies below the required share. DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import shared_dir
from aerolake.sources.tables import read_table

#: (verdict, host and path prefix) of the rules that apply before any reputation.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
#: Public suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.mx",
                 "com.pe", "com.tr", "gob.pe", "gov.uk", "org.uk")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Text between the first `://` and the next `/`, `?`, `#` or end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of `rule` and `verdict` of the longest rule that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(rows: DataFrame, mean: Column) -> float:
    """Prior observations worth of the parent's share, from the spread of the groups' shares (moments)."""
    labelled = rows.where("n > 0")
    spread = F.lit(1.0) * F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2)
    row = labelled.agg(F.sum(spread).alias("spread"), F.sum(F.col("n") * mean * (1 - mean)).alias("within"),
                       F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                       F.count("*").alias("groups")).first()
    if not row["within"] or row["groups"] < 2:
        return 10.0
    variance = row["within"] / row["n"]
    free = row["n"] - row["squares"] / row["n"] - (row["groups"] - 1)
    related = (row["spread"] - variance * (row["groups"] - 1)) / (variance * max(free, 1e-9))
    return min(max(1 / max(related, 1e-6) - 1, 1.0), 1e4)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages per host, from rows of `host` and `good` (1, 0, or null if unlabelled).

    Returns `host`, `n` (labelled pages), `share` (posterior mean) and `share_high` (its upper bound, 1.645
    posterior deviations above). Hosts without labelled pages carry their domain's share with a wide bound.
    """
    shared_dir(outcomes.sparkSession)
    last_two = F.substring_index("host", ".", -2)
    suffix = F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index("host", ".", -1))
    labels = F.size(F.split(suffix, "[.]")) + 1
    domain = F.array_join(F.slice(F.reverse(F.split("host", "[.]")), F.lit(1), labels), ".")
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "good")
        .checkpoint()
    )
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    shares = F.lit((((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)))
    parent = hosts.select("suffix").distinct().withColumn("parent_share", shares)
    for level, keys in (("suffix", ["suffix"]), ("domain", ["suffix", "domain"]), ("host", ["suffix", "domain", "host"])):
        rows = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        rows = rows.join(parent, keys[:-1] or keys)
        strength = _strength(rows, F.col("parent_share"))
        share = (F.col("good") + strength * F.col("parent_share")) / (F.col("n") + strength)
        if level != "host":
            parent = rows.select(*keys, share.alias("parent_share"))
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + strength + 1))
    return rows.select("host", "n", share.alias("share"), F.least(share + 1.645 * deviation, F.lit(1.0)).alias("share_high"))


def judge_urls(
    pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str]] = RULES, least_share: float = 0.5
) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and posterior shares of every page.

    `verdict` is the longest fitting rule's, else `block` where `share_high` is under `least_share`, else
    `allow`. A null url, or one without `://`, has an empty host and path. Other input columns are ignored.
    """
    hosts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = hosts.na.fill("", ["host", "path"])
    by_host = F.when(F.col("share_high") < least_share, "block").otherwise("allow")
    return (
        hosts.join(reputation, "host", "left")
        .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"),
                "share", "share_high")
    )


def url_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page's url; a page's outcome is the quality label of the document its path numbers."""
    pages = read_table(spark, source_dir, "pages")
    labels = (
        read_table(spark, source_dir, "labels").where(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").alias("document")).agg(F.min("quality").alias("good"))
    )
    number = F.regexp_extract(url_path(F.col("url")), "/([0-9]{1,18})(?:[./]|$)", 1)
    outcomes = pages.select(
        F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), number.try_cast("long").alias("document")
    ).join(labels, "document", "left")
    return judge_urls(pages, host_reputation(outcomes.select("host", "good")))
