"""URL filtering by explicit rules and empirical-Bayes host reputation, using only DataFrame operations.

A host's bad-page rate is estimated with hierarchical beta priors, each centred on the estimate one level up: host,
registered domain, public suffix, and finally the global rate. Prior strength is fitted per level from the variance
between siblings. A host is blocked only if the lower bound of its posterior exceeds the threshold, so one bad page
is not enough to block a host, while a new host in a consistently bad domain is blocked.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from moodtide.llm.scratch import Scratch, materialize, temporary_name
from moodtide.scaling.joins import SkewAwareLookupJoin

ALLOW, BLOCK = "allow", "block"
# Terms that indicate gambling, drug and get-rich-quick spam.
SPAM_TERMS = (
    "casino",
    "jackpot",
    "free bets",
    "cheap pills",
    "viagra",
    "payday loans",
    "make money fast",
    "xxx",
)
# Second-level labels used by country-code registries, as in "co.uk" and "com.au".
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
# Hosting services whose subdomains belong to different owners.
SHARED_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "herokuapp.com",
    "netlify.app",
    "wordpress.com",
)

_HOST_LEVELS = ("suffix", "domain", "site")
# Prior strength as a pseudo-count of pages. The default applies to levels with no comparable siblings.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if there is none."""
    host = coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment. Empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def shows_spam(html: Column, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Check the visible text for any of ``terms``, as a proxy label for unlabelled crawls. Null for null HTML."""
    visible_text = regexp_replace(
        lower(html), r"(?s)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>", " "
    )
    words = concat(
        lit(" "), regexp_replace(visible_text, r"[^\p{L}\p{N}]+", " "), lit(" ")
    )
    return regexp_like(
        words, lit("|".join(rf" \Q{term}\E " for term in terms) or "(?!)")
    )


def compute_host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Compute ``n_labelled``, ``n_bad``, posterior mean ``bad_rate`` and lower bound ``bad_at_least`` per ``site``.

    ``outcomes`` has a ``url`` and a boolean ``bad`` per page. Pages with a null ``bad`` are not counted, but their
    hosts are still scored. A site is a host without user info, port or trailing dot. Rows are not deduplicated, and
    URLs without a host are ignored. The bound is the Wilson lower bound at ``z`` standard deviations.
    """
    pages = outcomes.select(
        _extract_site(url_host(col("url"))).alias("site"), col("bad").cast("boolean")
    )
    counts = pages.groupBy("site").agg(
        count("bad").alias("n_labelled"), count_if("bad").alias("n_bad")
    )
    site = col("site")
    suffix = _extract_public_suffix(col("site"))
    with Scratch(outcomes.sparkSession, "reputation") as scratch:
        sites = scratch.store(
            counts.filter(site != "").withColumns(
                {"suffix": suffix, "domain": _extract_domain(site, suffix)}
            )
        )
        sites = sites.withColumn("web", lit(0))
        rates = sites.groupBy("web").agg(
            ((F.sum("n_bad") + 0.5) / (F.sum("n_labelled") + 1)).alias("bad_rate")
        )
        for parent, level in zip(("web", *_HOST_LEVELS), _HOST_LEVELS):
            level_counts = sites.groupBy(parent, level).agg(
                *(F.sum(name).alias(name) for name in ("n_labelled", "n_bad"))
            )
            strength = _estimate_prior_strength(level_counts, parent)
            priors = scratch.store(rates.select(parent, col("bad_rate").alias("prior")))
            weight = col("n_labelled") + strength
            posterior = {
                "weight": weight,
                "bad_rate": (col("n_bad") + strength * col("prior")) / weight,
            }
            rates = (
                SkewAwareLookupJoin(level_counts, parent)
                .join(priors)
                .withColumns(posterior)
            )
        lower_bound = _wilson_lower_bound(col("bad_rate"), col("weight") + 1, z).alias(
            "bad_at_least"
        )
        return materialize(
            rates.select("site", "n_labelled", "n_bad", "bad_rate", lower_bound),
            "reputation",
        )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` if any, ``bad_rate``, ``bad_at_least`` and the ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If none matches, a URL is blocked when
    its host's lower bound exceeds ``max_bad_rate``. Null URLs, malformed URLs and unscored hosts are allowed.
    All rows are preserved, including duplicates, and empty input gives empty output. URLs are never truncated.
    Existing columns are kept unless an output column has the same name.
    """
    site_col, rating_col, match_col = map(temporary_name, ("site", "rating", "fitting"))
    url = col("url").cast("string")
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    parsed = parsed.withColumns(
        {site_col: _extract_site(col("host")), match_col: _match_longest_rule(rules)}
    )
    ratings = reputation.select(
        col("site").alias(site_col),
        struct("bad_rate", "bad_at_least").alias(rating_col),
    )
    reputation_verdict = when(
        col(rating_col)["bad_at_least"] > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "rule": col(match_col)["rule"],
        "bad_rate": col(rating_col)["bad_rate"],
        "bad_at_least": col(rating_col)["bad_at_least"],
        "verdict": coalesce(col(match_col)["verdict"], reputation_verdict),
    }
    return (
        SkewAwareLookupJoin(parsed, site_col)
        .join(ratings, "left")
        .withColumns(output_columns)
        .drop(site_col, rating_col, match_col)
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_site(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?$", "")


def _extract_public_suffix(site: Column) -> Column:
    """Return the site's public suffix, or an empty string for IP addresses."""
    last_two = substring_index(site, ".", -2)
    has_two_label_suffix = last_two.rlike(
        rf"^({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$"
    ) | last_two.isin(*SHARED_SUFFIXES)
    is_ip = site.rlike(r"^\[|^[\d.]+$")
    return (
        when(is_ip, "")
        .when(has_two_label_suffix, last_two)
        .otherwise(substring_index(site, ".", -1))
    )


def _extract_domain(site: Column, suffix: Column) -> Column:
    """Return the registered domain (the suffix plus one label). IP addresses are returned unchanged."""
    domain = when(suffix.contains("."), substring_index(site, ".", -3)).otherwise(
        substring_index(site, ".", -2)
    )
    return when(suffix == "", site).otherwise(domain)


def _estimate_prior_strength(level_counts: DataFrame, parent: str) -> float:
    """Fit the beta-binomial by the method of moments. More overdispersion among siblings gives a weaker prior."""
    labelled = col("n_labelled").cast("double")
    bad = col("n_bad").cast("double")
    total = F.sum(labelled)
    rate = F.sum(bad) / F.sum(labelled)
    dof = count("*") - 1
    sum_squares = F.sum(bad * bad / labelled) - total * rate * rate
    variance = rate * (1 - rate)
    parent_stats = (
        level_counts.filter(labelled > 0)
        .groupBy(parent)
        .agg(
            (sum_squares - variance * dof).alias("excess"),
            (variance * (total - F.sum(labelled * labelled) / total - dof)).alias(
                "greatest_excess"
            ),
        )
    )
    comparable = parent_stats.filter(col("greatest_excess") > 1e-9)
    excess, max_excess = comparable.agg(
        F.sum("excess"), F.sum("greatest_excess")
    ).first()
    if max_excess is None:
        return _DEFAULT_STRENGTH
    return (
        round(min(max(max_excess / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH), 6)
        if excess > 0
        else _MAX_STRENGTH
    )


def _wilson_lower_bound(mean: Column, weight: Column, z: float) -> Column:
    margin = z * sqrt(mean * (1 - mean) * weight + z * z / 4)
    return greatest((mean * weight + z * z / 2 - margin) / (weight + z * z), lit(0.0))
