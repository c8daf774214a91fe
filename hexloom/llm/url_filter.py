"""Filter pages by the reputation of their hosts.

Outcomes of labelled pages are counted per host.  A host with few of them says
little about itself, so its rate of bad pages is shrunk towards that of its
registered domain, which is shrunk towards that of its suffix, and that towards
the rate of all pages.  Each step is a beta-binomial model whose prior strength
is estimated from how much the units of that level differ.  A host is blocked
when even the lower bound of its posterior rate is over the limit.
Rules of the operator come before all that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.text import ascii_lower
from hexloom.session import checkpointed

BLOCK_OVER = 0.5
"""A host is blocked when its rate of bad pages is over this ..."""

DEVIATIONS = 1.645
"""... even this many standard deviations below the posterior mean (one-sided 95 %)."""

WEAKEST, STRONGEST = 2.0, 1000.0
"""Limits of a prior's strength, counted in pages; no prior counts for more pages than have labels."""

SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
"""Labels that belong to the suffix when a country code of two letters follows, as in co.uk."""


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def with_host(pages: DataFrame) -> DataFrame:
    """``(page_id, host, path)``; both parts are empty when ``url`` is null or has no ``://``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    blank = F.lit("")
    return pages.select("page_id", F.coalesce(host, blank).alias("host"), F.coalesce(path, blank).alias("path"))


def _with_levels(hosts: DataFrame) -> DataFrame:
    """Adds ``suffix`` and ``domain``, the registered domain, to rows with a ``host``."""
    suffix = rf"(?:(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}|[^.]*)$"
    return hosts.select(
        "*",
        F.regexp_extract("host", rf"(?:^|\.)({suffix})", 1).alias("suffix"),
        F.regexp_extract("host", rf"(?:^|\.)((?:[^.]*\.)?{suffix})", 1).alias("domain"),
    )


def _strength(units: DataFrame, mean: str) -> float:
    """Prior strength by the method of moments from rows ``(n, bad, <mean>)`` of one level.

    Units that differ no more than chance allows give the strongest prior.
    """
    p = F.col(mean)
    row = units.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * p, 2) - F.col("n") * p * (1 - p)).alias("over"),
        F.sum(F.col("n") * (F.col("n") - 1) * p * (1 - p)).alias("scale"),
    ).first()
    if not row["scale"] or row["over"] is None or row["over"] <= 0:
        return STRONGEST
    return min(max(row["scale"] / row["over"] - 1, WEAKEST), STRONGEST)


def _shrunk(units: DataFrame, prior: str, name: str, labelled: int) -> DataFrame:
    """Adds the posterior mean of each unit's bad rate, with column ``prior`` as the prior mean."""
    k = min(_strength(units, prior), labelled + WEAKEST)
    return units.withColumn(name, (F.col("bad") + k * F.col(prior)) / (F.col("n") + k)).withColumn("weight", F.col("n") + k)


def host_reputation(hosts: DataFrame) -> DataFrame:
    """``(host, rate, bound)`` from one row ``(host, n, bad)`` per host.

    ``rate`` is the posterior mean share of bad pages and ``bound`` its lower
    bound.  Hosts without labelled pages take the rate of their domain.
    """
    hosts = _with_levels(hosts)
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    labelled = total["n"] or 0
    overall = ((total["bad"] or 0) + 1) / (labelled + 2)
    suffixes = _shrunk(suffixes.withColumn("overall", F.lit(float(overall))), "overall", "suffix_rate", labelled)
    domains = _shrunk(domains.join(suffixes.select("suffix", "suffix_rate"), "suffix"), "suffix_rate", "domain_rate", labelled)
    hosts = _shrunk(hosts.join(domains.select("domain", "domain_rate"), "domain"), "domain_rate", "rate", labelled)
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return hosts.select("host", "rate", F.greatest(F.col("rate") - DEVIATIONS * spread, F.lit(0.0)).alias("bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, rate, bound)`` for every row of ``pages``.

    ``outcomes`` holds ``(page_id, bad)`` with ``bad`` 0 or 1; null outcomes and
    those of unknown pages are ignored.  The longest fitting rule decides;
    without one, the host's reputation does.  Pages without a host share one
    reputation, that of the empty host.
    """
    places = with_host(pages)
    known = outcomes.where("bad IS NOT NULL AND page_id IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = (
        places.select("page_id", "host")
        .join(known, "page_id", "left")
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    )
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    rule = F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(), r.text) for r in longest_first])
    ruling = F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(), r.verdict) for r in longest_first])
    verdict = F.coalesce(ruling, F.when(F.col("bound") > BLOCK_OVER, "block").otherwise("allow"))
    judged = places.join(host_reputation(checkpointed(hosts)), "host", "left")  # read several times
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "rate", "bound")
