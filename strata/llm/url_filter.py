"""URL filters: a list of rules, and the reputation of hosts where no rule speaks.

A host's reputation comes from the labelled pages it has. Few labels say little, so the
share of bad pages is shrunk: that of a host towards its registered domain, a domain's
towards its suffix, and a suffix's towards all pages. How strongly, each level learns from
how much its members differ (a beta-binomial prior fitted by moments). A host is blocked
only if even the lower bound of its share of bad pages is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name, saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labels that make a suffix of two parts with a country code: co.uk, com.br.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty for null and for a url without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    ``rules`` maps a host and the beginning of a path, such as ``example.net/en/``, to a
    verdict. A rule fits its host and all subdomains. This is for rules that people write;
    they become one expression.
    """
    found = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, rules[rule]).otherwise(verdict)
    return found, verdict


def _names(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix of a host. Addresses in digits have no suffix."""
    parts = F.split(F.regexp_replace(host, r"^.*@|:\d*$|\.$", ""), r"\.")
    part = lambda k: F.coalesce(F.get(parts, F.size(parts) - k), F.lit(""))
    long = (F.length(part(1)) == 2) & part(2).isin(*SECOND_LEVEL) & (F.size(parts) > 2)
    suffix = F.when(long, F.concat_ws(".", part(2), part(1))).otherwise(part(1))
    domain = F.when(F.size(parts) < 2, part(1)).when(long, F.concat_ws(".", part(3), suffix)).otherwise(F.concat_ws(".", part(2), suffix))
    digits = host.rlike(r"^[0-9.:\[\]]*$")
    return F.when(digits, host).otherwise(domain), F.when(digits, "").otherwise(suffix)


def _strength(groups: DataFrame) -> float:
    """How many labelled pages the prior counts for, from groups (n, bad, prior): the more
    their shares differ beyond chance, the fewer."""
    spread = F.col("prior") * (1 - F.col("prior"))
    far = F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 / F.col("n"))
    chance, room = groups.where("n > 0").agg(far - F.sum(spread), F.sum(spread * (F.col("n") - 1))).first()
    alike = min(0.99, max(0.01, (chance or 0.0) / room)) if room else 0.01
    return (1 - alike) / alike


def reputation(pages: DataFrame, host_col: str = "host", bad_col: str = "bad", deviations: float = 1.645) -> DataFrame:
    """One row per host: ``bad_share``, the expected share of bad pages, and ``at_least``,
    its lower bound (so many standard deviations below).

    ``bad_col`` is a boolean, null for pages without a label; those count for nothing but
    name their host. Hosts without labels get the share of their domain. Without any label
    the share is 0.
    """
    domain, suffix = _names(F.col("host"))
    label = F.col(bad_col)
    hosts = saved(pages.groupBy(F.col(host_col).alias("host")).agg(F.count(label).alias("n"), F.count_if(label).alias("bad"))
                  .withColumns({"domain": domain, "suffix": suffix}))
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    groups = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        own = hosts.groupBy(*([level] if above is None else [level, above])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        own = own.withColumn("prior", F.lit(bad / n if n else 0.0)) if above is None else own.join(groups, above)
        own = saved(own)
        strength = _strength(own)
        good_for = F.col("bad") + strength * F.col("prior")
        own = own.withColumn("share", good_for / (F.col("n") + strength))
        groups = own.select(level, F.col("share").alias("prior"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1))
    return own.select("host", F.col("share").alias("bad_share"), F.greatest(F.lit(0.0), F.col("share") - deviations * deviation).alias("at_least"))


def filter_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", bad_col: str = "bad", most_bad: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block), bad_share and at_least.

    The verdict is that of the longest rule that fits; without one, hosts are blocked whose
    share of bad pages is above ``most_bad`` even at its lower bound. Columns of these names
    are replaced. Null urls have an empty host, which is judged like any other.
    """
    url = free_name(pages, "filtered_url")
    pages = pages.withColumn(url, F.col(url_col)).drop("host", "path", "rule", "verdict", "bad_share", "at_least")
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop(url)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = reputation(pages.select("host", bad_col), bad_col=bad_col)
    learned = F.when(F.col("at_least") > most_bad, "block").otherwise("allow")
    return pages.join(known, "host").withColumns({"rule": rule, "verdict": F.coalesce(verdict, learned)})
