"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

import re

import numpy as np
import pytest

from moodtide.llm import queries
from moodtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    compute_host_reputation,
    classify_urls,
    shows_spam,
)
from moodtide.sources.tables import literal_table, read_table
from tests.helpers import evaluate, get_physical_plan
from tests.llm.texts import collect_sorted_by_id, with_extra_columns


def make_page_outcomes(spark, host_counts):
    """Build page outcomes from per-host (bad, good) counts, plus one null outcome per host."""
    outcomes = {
        host: [True] * n_bad + [False] * n_good + [None]
        for host, (n_bad, n_good) in host_counts.items()
    }
    rows = [
        (f"http://{host}/", is_bad) for host in host_counts for is_bad in outcomes[host]
    ]
    return literal_table(spark, rows, "url string, bad boolean")


def pages(spark, urls):
    return literal_table(spark, enumerate(urls), "page_id long, url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/en/12?x=/y#z": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, ALLOW),
        "x://com/de/a\nb": ("com", "/de/a\nb", "com/de/", BLOCK),
        "http://Ä.com:80/de/": ("Ä.com:80", "/de/", None, ALLOW),
        "http://a.net/bc": ("a.net", "/bc", "net/bc", BLOCK),
        "file:///de/": ("", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://a.org/" + "p" * 100_000: ("a.org", "/" + "p" * 100_000, "org/", ALLOW),
    }
    rules = [*queries.URL_RULES, Rule(BLOCK, "net", "/bc"), Rule(ALLOW, "a.net", "/")]
    classified = classify_urls(
        pages(spark, expected),
        compute_host_reputation(make_page_outcomes(spark, {})),
        rules,
    )
    assert [
        (row.host, row.path, row.rule, row.verdict)
        for row in collect_sorted_by_id(classified)
    ] == list(expected.values())


def test_host_reputation_uses_domain_prior_and_rules_take_precedence(
    spark, either_lookup
):
    host_counts = {f"h{i}.good.co.uk": (1, 30) for i in range(5)}
    host_counts |= {f"h{i}.spam.co.uk": (30, 1) for i in range(5)}
    host_counts |= {
        "unlucky.good.co.uk": (1, 0),
        "new.spam.co.uk": (0, 0),
        "new.co.uk": (0, 0),
        "10.0.0.1": (40, 0),
    }
    host_counts |= {"10.1.0.1": (0, 40)}
    expected = {
        "http://unlucky.good.co.uk/": ALLOW,
        "http://new.spam.co.uk/": BLOCK,
        "http://new.co.uk/": ALLOW,
        "http://me@H1.spam.co.uk.:8080/": BLOCK,
        "http://h2.spam.co.uk/vetted": ALLOW,
        "http://10.0.0.1/": BLOCK,
        "http://10.1.0.1/": ALLOW,
        "http://unrated.com/": ALLOW,
    }
    input_df = with_extra_columns(
        pages(spark, [*expected] * 2), "host", "site", "verdict", "bad_rate", "_salt"
    )
    classified = classify_urls(
        input_df,
        compute_host_reputation(make_page_outcomes(spark, host_counts)),
        [Rule(ALLOW, "spam.co.uk", "/vetted")],
    )
    assert [row.verdict for row in collect_sorted_by_id(classified)] == [
        *expected.values()
    ] * 2
    assert classified.select("site", "_salt").first() == ("site", "_salt")


def test_shrinkage_reduces_rate_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 7, 400)
    n_bad = rng.binomial(12, true_rates)
    host_counts = {
        f"h{i:03}.one.com": (bad_count, 12 - bad_count)
        for i, bad_count in enumerate(n_bad.tolist())
    }
    reputation = (
        compute_host_reputation(make_page_outcomes(spark, host_counts))
        .toPandas()
        .sort_values("site")
    )
    assert list(reputation.bad_rate) == pytest.approx((n_bad + 3) / 22, abs=0.04)
    assert ((reputation.bad_rate - true_rates) ** 2).mean() < 0.7 * (
        (n_bad / 12 - true_rates) ** 2
    ).mean()
    assert 0.9 < (reputation.bad_at_least < true_rates).mean() < 0.99


def test_spam_detection_matches_only_whole_phrases_in_visible_text(spark):
    html = [
        "<p>FREE <b>bets</b>!</p>",
        "<a href='casino'>x</a><script>casino()</script>",
        "casinos",
        "",
        None,
    ]
    assert evaluate(spark, shows_spam, html) == [True, False, False, False, None]


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(
        pages(spark, []), compute_host_reputation(make_page_outcomes(spark, {}))
    ).isEmpty()


def test_classifies_all_pages_without_python_udfs_and_reputation_blocks_only_spam_hosts(
    spark, large_dir
):
    classified = queries.url_verdicts(spark, large_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified))
    assert classified.count() == read_table(spark, large_dir, "pages").count()
    blocked_hosts = {
        row.host
        for row in classified.where("rule IS NULL AND verdict = 'block'").collect()
    }
    assert blocked_hosts
    assert all(re.search("casino|bets|pills", host) for host in blocked_hosts)
