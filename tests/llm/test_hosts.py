"""Tests for URL rule matching and for host reputation scoring on synthetic outcomes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm import hosts
from pagetide.llm.queries import URL_RULES
from tests.llm.support import sort_rows
from tests.support import create_df, collect_sorted_rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def make_host_outcomes(host, num_bad, num_good):
    return [(f"http://{host}/", n < num_bad) for n in range(num_bad + num_good)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        (
            "http://Example.ORG/es/a?b#c",
            "example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://m.example.org/en/12",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://m.example.org/en/21", "m.example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?to=x://a.com/de/", "example.org", "", None, "allow"),
        ("x://É.com/de/\n1://2", "É.com", "/de/\n1://2", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://com/fr/#/de/", "com", "/fr/", "com/fr/", "allow"),
        (f"http://{'a.' * 50_000}net", f"{'a.' * 50_000}net", "", None, "allow"),
    ] * 2
    pages_df = create_df(spark, "url string", [case[:1] for case in cases])
    pages_df = pages_df.withColumns(
        {"host": F.lit(1), "reputation": F.lit(2), "bad": F.lit(3)}
    )
    classified_df = hosts.classify_urls(
        pages_df, create_df(spark, OUTCOMES_SCHEMA, []), URL_RULES
    )
    assert collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert collect_sorted_rows(
        classified_df.select("reputation", "bad").distinct()
    ) == [(2, 3)]


def get_host_verdicts(spark, hostnames, extra_outcomes):
    """Classify hosts using a baseline of ten good domains and one bad one, plus extra outcomes."""
    outcomes = [(None, True), ("http://unjudged.net/", None), *extra_outcomes]
    for n in range(30):
        outcomes += make_host_outcomes(f"h{n % 3}.site{n // 3}.co.uk", n % 3, 30)
    for n in range(6):
        outcomes += make_host_outcomes(f"h{n}.spam.co.uk", 29, 1)
    pages_df = create_df(
        spark, "url string", [(f"http://{host}/",) for host in hostnames]
    )
    classified_df = hosts.classify_urls(
        pages_df,
        create_df(spark, OUTCOMES_SCHEMA, outcomes),
        {"h1.spam.co.uk/": "allow"},
    )
    return {row.host: row for row in classified_df.collect()}


def test_unseen_hosts_inherit_domain_reputation(spark):
    expected = {
        "new.spam.co.uk": "block",
        "user@new.spam.co.uk:8080": "block",
        "h0.spam.co.uk": "block",
        "h1.spam.co.uk": "allow",
        "unlucky.site1.co.uk": "allow",
        "new.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    rows_by_host = get_host_verdicts(
        spark, expected, make_host_outcomes("unlucky.site1.co.uk", 1, 0)
    )
    assert {host: row.verdict for host, row in rows_by_host.items()} == expected


def test_large_host_keeps_own_reputation_without_dominating_domain(spark):
    outcomes = make_host_outcomes("hacked.site2.co.uk", 1800, 200) + make_host_outcomes(
        "honest.spam.co.uk", 20, 2000
    )
    hostnames = [
        "hacked.site2.co.uk",
        "honest.spam.co.uk",
        "new.site2.co.uk",
        "new.spam.co.uk",
    ]
    bad_host, good_host, bad_host_sibling, good_host_sibling = map(
        get_host_verdicts(spark, hostnames, outcomes).get, hostnames
    )
    assert (bad_host.verdict, good_host.verdict) == ("block", "allow")
    assert bad_host_sibling.bad_rate < 0.4
    assert good_host_sibling.bad_rate > 0.7


def test_shrinkage_reduces_sampling_noise_between_hosts(spark):
    samples = np.random.default_rng(1).random((200, 20)) < 0.3
    outcomes = [
        (f"h{n}.one.org", bool(is_bad))
        for n, row in enumerate(samples)
        for is_bad in row
    ]
    reputation_df = hosts.compute_host_reputation(
        create_df(spark, "host string, bad boolean", outcomes)
    )
    assert np.ptp(collect_sorted_rows(reputation_df, "bad_rate")) < 0.25 * np.ptp(
        samples.mean(axis=1)
    )


def test_lower_bound_is_close_to_the_beta_quantile(spark):
    shapes = [
        (a, b) for a in (0.05, 1.0, 3.0, 40.0, 1e9) for b in (1.0, 2.5, 60.0, 1e9)
    ]
    bound = hosts.beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, actual in collect_sorted_rows(
        create_df(spark, "a double, b double", shapes).withColumn("x", bound)
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        quantile = 0.05 ** (1 / a) if b == 1 else np.quantile(samples, 0.05)
        assert actual == pytest.approx(quantile, abs=0.01)


def test_weak_labels_use_only_visible_text(spark):
    text = " ".join(f"w{n}" for n in range(60))
    pages = [
        (
            1,
            f'<script>"</p>casino"</script><!-- casino --><a href="/casino">{text}</a>',
            False,
        ),
        (2, f"<p>{text} Casino</p>", True),
        (3, f"<p>short</p><style>{text}", True),
        (4, None, None),
    ]
    pages_df = create_df(spark, "n long, html string", [page[:2] for page in pages])
    assert (
        collect_sorted_rows(
            pages_df.withColumn("bad", hosts.is_low_quality_or_spam(F.col("html")))
        )
        == pages
    )
