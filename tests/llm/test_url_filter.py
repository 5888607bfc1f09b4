"""All hosts and labels in these tests are synthetic."""

import numpy as np
import pytest

from tenderlake.llm import queries
from tenderlake.llm.url_filter import fit_reputation, classify_urls
from tests.llm.corpus import collect_by_id, sample, with_conflicting_columns


def build_reputation(spark, hosts):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n) in hosts.items()
        for i in range(n)
    ]
    invalid_rows = [(None, True), ("no host", True), ("http://unlabelled.org/", None)]
    return fit_reputation(
        spark.createDataFrame(rows + invalid_rows, "url string, bad boolean").coalesce(
            2
        )
    )


def run_url_filter(spark, urls, reputation, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    results = collect_by_id(
        classify_urls(
            with_conflicting_columns(pages, "host", "rule", "rate"), reputation, rules
        ),
        "page_id",
    )
    return [results[i] for i in range(len(urls))]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://M.Example.NET/en/1?x=/de/": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?a=/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://example.com/de/a://b#c": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "ftp://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "://net/" + "a" * 200_000: ("net", "/" + "a" * 200_000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = run_url_filter(
        spark, list(cases), build_reputation(spark, {}), queries.URL_RULES
    )
    assert [row[1:5] for row in results] == list(cases.values())


def test_host_rates_shrink_towards_domain_rate(spark, crowded):
    hosts = {
        f"h{h}.good{d}.co.uk": ((h + d) % 3, 20) for d in range(8) for h in range(4)
    }
    hosts |= {f"h{h}.farm.co.uk": (19 + h % 2, 20) for h in range(4)} | {
        "once.good0.co.uk": (1, 1)
    }
    query_hosts = [
        "h0.farm.co.uk",
        "u@NEW.farm.co.uk.:8080",
        "once.good0.co.uk",
        "new.co.uk",
        "new.good1.co.uk",
    ]
    results = run_url_filter(
        spark,
        [f"http://{host}/" for host in query_hosts],
        build_reputation(spark, hosts),
        {},
    )
    assert [row.verdict for row in results] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert results[3].bad_rate > results[4].bad_rate
    assert all(0 < row.lower_bound < row.bad_rate < 1 for row in results)


def test_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    hosts = {
        f"h{i}.one.org": (rng.binomial(30, rng.beta(3, 7)), 30) for i in range(400)
    }
    assert build_reputation(spark, hosts).strengths["site"] == pytest.approx(
        10, rel=0.25
    )


def beta_quantile(mean, variance, probability):
    concentration = mean * (1 - mean) / variance - 1
    x = (np.arange(200_000) + 0.5) / 200_000
    log_density = (mean * concentration - 1) * np.log(x) + (
        (1 - mean) * concentration - 1
    ) * np.log1p(-x)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return x[np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])]


def test_posteriors_match_reference_and_lower_bounds_match_beta_quantile(spark):
    rng = np.random.default_rng(1)
    names = [
        f"h{h}.d{d}.{suffix}"
        for h in range(3)
        for d in range(3)
        for suffix in ("de", "fr")
    ]
    hosts = {name: (int(rng.integers(4, 27)), 30) for name in names}
    reputation = build_reputation(spark, hosts)
    for name, row in zip(
        names, run_url_filter(spark, [f"http://{n}/" for n in names], reputation, {})
    ):
        rate = (sum(n_bad for n_bad, _ in hosts.values()) + 1) / (30 * len(hosts) + 2)
        variance = 0
        suffixes = [name[-2:], name[-5:], name, "none"]
        for level, level_suffix, child_suffix in zip(
            ["suffix", "domain", "site"], suffixes, suffixes[1:]
        ):
            counts = [
                hosts[n]
                for n in names
                if n.endswith(level_suffix) and not n.endswith(child_suffix)
            ]
            (n_bad, n), strength = np.sum(counts, axis=0), reputation.strengths[level]
            rate = (n_bad + strength * rate) / (n + strength)
            variance *= (strength / (n + strength)) ** 2
            variance += rate * (1 - rate) / (n + strength + 1)
        assert row.bad_rate == pytest.approx(rate)
        assert row.lower_bound == pytest.approx(
            beta_quantile(rate, variance, 0.05), abs=0.025
        )


def test_handles_duplicate_rows_and_empty_input(spark):
    pages = spark.createDataFrame(
        [(1, "a://b/"), (1, "a://b/"), (None, "")], "page_id long, url string"
    )
    reputation = build_reputation(spark, {"b": (1, 1)})
    assert [
        classify_urls(df, reputation, {}).count() for df in (pages, pages.limit(0))
    ] == [3, 0]


def test_query_classifies_every_sample_page(spark, sample_dir):
    results = collect_by_id(queries.url_verdicts(spark, sample_dir), "page_id")
    for page in sample(sample_dir, "pages"):
        row = results[page["page_id"]]
        assert f"://{row.host}{row.path}" in page["url"]
        fallback_verdict = "block" if row.lower_bound > 0.5 else "allow"
        assert row.verdict == queries.URL_RULES.get(row.rule, fallback_verdict)
