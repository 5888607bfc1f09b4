"""Allow or block URLs by rule, falling back to the host's empirical Bayes reputation.

The model is hierarchical. A host's bad-page rate has a beta prior centered on the rate of the other
hosts in its registered domain. That rate's prior is centered on the other domains under the same
public suffix, and the suffix's prior on the global rate. Each level's prior strength is estimated
from the variance between its members. A host is blocked only if its posterior lower bound exceeds a
threshold, so one bad page does not block a host, while an unseen host inherits its domain's rate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from tenderlake.operators.joins import LookupTable
from tenderlake.session import checkpoint

ALLOW, BLOCK = "allow", "block"
# Common two-label public suffixes. For any other host, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.br",
    "gov.br",
    "gov.uk",
    "org.br",
    "org.uk",
)
_LEVELS = ("suffix", "domain", "site")
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return coalesce(translate(host, ascii_uppercase, ascii_lowercase), lit(""))


def extract_path(url: Column) -> Column:
    return coalesce(regexp_extract(url, "://[^/?#]*+([^?#]*)", 1), lit(""))


@dataclass(frozen=True)
class Reputation:
    """Labeled (``n``) and ``bad`` page counts per site, domain and suffix, plus fitted priors."""

    counts: dict[str, DataFrame]
    strengths: dict[str, float]
    overall_rate: float
    suffixes: Sequence[str]


def fit_reputation(
    outcomes: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> Reputation:
    """Fit host reputations from the ``url`` and boolean ``bad`` columns.

    Rows without a label or host are ignored, and duplicates are counted. With no usable rows, every
    host has a rate of 0.5.
    """
    by_host = outcomes.groupBy(extract_host(col("url")).alias("host")).agg(
        count("bad").alias("n"), count_if("bad").alias("bad")
    )
    level_df = _with_host_levels(by_host, suffixes).where(
        (col("site") != "") & (col("n") > 0)
    )
    counts = {}
    for depth in (3, 2, 1):
        sums = F.sum("n").alias("n"), F.sum("bad").alias("bad")
        level_df = checkpoint(level_df.groupBy(*_LEVELS[:depth]).agg(*sums))
        counts[_LEVELS[depth - 1]] = level_df
    n, bad = level_df.agg(zeroifnull(F.sum("n")), zeroifnull(F.sum("bad"))).first()
    strengths = {
        level: _estimate_prior_strength(counts[level], _LEVELS[:i])
        for i, level in enumerate(_LEVELS)
    }
    return Reputation(counts, strengths, (bad + 1) / (n + 2), suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Mapping[str, str],
    max_bad_rate: float = 0.5,
    credibility: float = 0.95,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and its
    ``lower_bound``.

    ``rules`` maps patterns like ``example.net/en/`` to ``allow`` or ``block``. A rule matches its
    host and all subdomains by path prefix. The longest match takes precedence, with ties broken
    alphabetically. If no rule matches, a page is blocked when its host's rate exceeds
    ``max_bad_rate`` at the given ``credibility`` level.

    A URL that is null or has no ``://`` gets an empty host and path and uses the overall rate. Each
    input row produces one output row, including duplicates and rows with a null id. Other columns
    are ignored, and empty input returns no rows.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    url = col("url")
    urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    hosts = _compute_posteriors(urls.select("host").distinct(), reputation, credibility)

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        outcome = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        return when(host_matches & col("path").startswith(slash + path), outcome)

    reputation_verdict = when(col("lower_bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    fallback = struct(
        lit(None).cast("string").alias("rule"), reputation_verdict.alias("verdict")
    )
    decision = coalesce(
        *map(match_rule, sorted(rules, key=lambda r: (-len(r), r))), fallback
    )
    return (
        LookupTable(hosts, ["host"])
        .join(urls, "left")
        .withColumn("decided", decision)
        .select("page_id", "host", "path", "decided.*", "bad_rate", "lower_bound")
    )


def _with_host_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without userinfo, port or trailing dot), ``domain`` and ``suffix``."""
    site = col("site")
    last_labels = {n: substring_index(site, ".", -n) for n in (1, 2, 3)}
    is_ip = site.rlike(r"^(\[.*|[0-9.]+)$")
    has_two_label_suffix = last_labels[2].isin(list(suffixes))
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*+)?\z", "")
    domain = (
        when(is_ip, site)
        .when(has_two_label_suffix, last_labels[3])
        .otherwise(last_labels[2])
    )
    suffix = (
        when(is_ip, "ip")
        .when(has_two_label_suffix, last_labels[2])
        .otherwise(last_labels[1])
    )
    return hosts.withColumn("site", hostname).withColumns(
        {"domain": domain, "suffix": suffix}
    )


def _estimate_prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's ``a + b`` from the variance between members of each parent group.

    Uses the ANOVA estimator of the intraclass correlation between pages of the same member.
    """
    n = col("n").cast("double")
    bad = col("bad").cast("double")
    parent_stats = counts.groupBy(*parent_keys).agg(
        (F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n)).alias("between"),
        F.sum(bad - bad * bad / n).alias("within"),
        (count("*") - 1).alias("between_freedom"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("spread"),
    )
    sums = parent_stats.agg(
        *(F.sum(name) for name in parent_stats.columns[len(parent_keys) :])
    ).first()
    ss_between, ss_within, dof_between, dof_within, effective_n = sums
    if not dof_within or dof_between <= 0:
        return _WEAKEST_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_n
    strength = var_within / var_between if var_between > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _compute_posteriors(
    hosts: DataFrame, reputation: Reputation, credibility: float
) -> DataFrame:
    """Compute the posterior mean and lower credible bound of each host's bad-page rate."""
    df = _with_host_levels(hosts, reputation.suffixes)
    for level in _LEVELS:
        level_counts = reputation.counts[level].select(
            level, struct("n", "bad").alias(f"of_{level}")
        )
        df = LookupTable(level_counts, [level]).join(df, "left", unique=level == "site")

    def get_count(level: str | None, field: str) -> Column:
        return zeroifnull(col(f"of_{level}.{field}")) if level else lit(0)

    # Each level excludes its child level's pages to avoid double counting.
    df = df.withColumns({"rate": lit(reputation.overall_rate), "variance": lit(0.0)})
    for level, child in zip(_LEVELS, [*_LEVELS[1:], None]):
        strength = reputation.strengths[level]
        n, bad = (
            get_count(level, field) - get_count(child, field) for field in ("n", "bad")
        )
        rate = (bad + strength * col("rate")) / (n + strength)
        inherited_variance = col("variance") * (strength / (n + strength)) ** 2
        variance = rate * (1 - rate) / (n + strength + 1) + inherited_variance
        df = df.withColumns({"rate": rate, "variance": variance})

    # Approximate the beta quantile with a normal distribution on the log-odds scale.
    rate = col("rate")
    margin = NormalDist().inv_cdf(credibility) * sqrt("variance") / (rate * (1 - rate))
    lower_bound = rate / (rate + (1 - rate) * exp(margin))
    return df.select("host", rate.alias("bad_rate"), lower_bound.alias("lower_bound"))
