"""URL filter: explicit rules first, then the reputation of the host.

Reputation is an empirical-Bayes estimate of a host's share of bad pages.  Labelled
pages are counted per host; each level of the name (host, registered domain, suffix)
is shrunk towards the level above it with a beta prior whose weight is estimated
from how much the shares vary between hosts.  A host is blocked only when the lower
bound of its posterior share is over the threshold, so a few bad pages don't condemn
a host and a host without labels inherits what is known about its domain.  The registered domain
is one label longer than the longest suffix that fits, so sites under co.uk stay apart.

Results for odd input: a null URL or one without ``://`` has an empty host and path,
no rule, and the reputation of the empty host.  Repeated rows count as often as they
occur.  With no labelled pages at all every host gets the prior of one bad page in two
with wide bounds and is allowed.  Columns named like an output are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")
# Names under which countries register sites; callers with a longer list can pass it.
SUFFIXES = tuple(f"{name}.{country}" for country, names in {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "bd": "ac com edu gov net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "co": "com edu gov net org", "eg": "com edu gov net org", "hk": "com edu gov idv net org", "id": "ac co go or sch web", "il": "ac co gov muni net org",
    "in": "ac co edu firm gen gov ind net org res", "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or sc", "kr": "ac co go ne or pe re", "mx": "com edu gob net org",
    "my": "com edu gov net org", "ng": "com edu gov net org", "nz": "ac co geek gen govt iwi maori net org school", "pe": "com edu gob net org", "ph": "com edu gov net org",
    "pk": "com edu gov net org", "pl": "com edu gov net org", "sa": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go in net or", "tr": "com edu gov net org",
    "tw": "com edu gov idv net org", "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc police sch", "vn": "com edu gov net org", "za": "ac co gov net org web",
}.items() for name in names.split())


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (``host/path``) that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_by_rules(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``rule_verdict`` (allow, block or null)."""
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    return pages.withColumn("rule_verdict", F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow"))


def host_reputation(outcomes: DataFrame, sigmas: float = 1.64, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Posterior share of bad pages per host from rows of (``host``, ``bad``), ``bad`` true, false or null.

    Returns ``host``, ``n_labelled``, ``n_bad``, ``bad_share`` and ``bad_at_least``, the
    lower bound ``sigmas`` posterior standard deviations below the share.  One row per host.
    ``suffixes`` are those of several labels; a host without one has its last label as suffix.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("n_host"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("k_host")
    )
    labels = F.split("host", r"\.")
    last = lambda n: F.concat_ws(".", F.slice(F.concat(F.array(F.lit("")), labels), -n, n))  # an empty label stands before the first
    fitting = [F.when(F.size(labels) >= n, F.when(last(n).isin([s for s in suffixes if s.count(".") == n - 1]), n)) for n in sorted({s.count(".") + 1 for s in suffixes}, reverse=True)]
    hosts = hosts.withColumn("labels", F.coalesce(*fitting, F.lit(1)))
    hosts = hosts.withColumns({"suffix": last(F.col("labels")), "domain": last(F.col("labels") + 1)})
    # Method of moments: the weight that explains the spread of the shares between hosts.
    n, k = F.col("n_host"), F.col("k_host")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.sum(n * F.pow(F.try_divide(k, n), 2)).alias("s"), F.sum(F.signum(n)).alias("h")).first()
    pages, hosts_seen = total.n or 0, total.h or 0
    mean = (total.k + 1) / (pages + 2) if pages else 0.5
    weight = 2.0
    if hosts_seen > 1 and pages > hosts_seen:
        within = mean * (1 - mean)
        between = max((total.s / pages - (total.k / pages) ** 2) - within * hosts_seen / pages, 1e-4)
        weight = min(max(within / between - 1, 1.0), 100.0)

    # A host's own pages don't count in what it inherits.
    prior = F.lit(mean)
    for level in LEVELS[:-1]:
        sums = hosts.groupBy(level).agg(F.sum("n_host").alias(f"n_{level}"), F.sum("k_host").alias(f"k_{level}"))
        hosts = hosts.join(sums, level)
        prior = (F.col(f"k_{level}") - k + weight * prior) / (F.col(f"n_{level}") - n + weight)
    share = (k + weight * prior) / (n + weight)
    spread = F.sqrt(share * (1 - share) / (n + weight + 1))
    return hosts.select("host", n.alias("n_labelled"), k.alias("n_bad"), share.alias("bad_share"), F.greatest(F.lit(0.0), share - sigmas * spread).alias("bad_at_least"))


def filter_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url: str = "url", threshold: float = 0.5, outcomes: DataFrame | None = None, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_at_least`` to each page.

    A page with a rule gets the rule's verdict, any other page that of its host.
    ``outcomes`` holds labelled pages as (``host``, ``bad``); without it the pages
    that a rule decides are the labelled ones.
    """
    judged = judge_by_rules(pages, allow, block, url)
    if outcomes is None:
        outcomes = judged.select("host", (F.col("rule_verdict") == "block").alias("bad"))
    known = host_reputation(outcomes, suffixes=suffixes).select("host", "bad_share", "bad_at_least")
    judged = judged.drop("bad_share", "bad_at_least").join(known, "host", "left")
    verdict = F.coalesce("rule_verdict", F.when(F.col("bad_at_least") > threshold, "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).drop("rule_verdict")
