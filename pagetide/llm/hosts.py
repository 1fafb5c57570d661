"""Classify URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation uses a hierarchical model. A host's bad-page rate is beta-distributed around its
registered domain's rate, a domain's around its public suffix's rate, and a suffix's around the
global rate. The prior strength at each level is estimated by the method of moments. A host with
many labelled pages is therefore scored mostly on its own data, while a new host inherits its
domain's rate. A host is blocked only if the lower bound of its posterior exceeds the threshold,
never for lack of data.

Page counts are pre-aggregated per host before any shuffle, and no host table is collected to the
driver.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import unique_column_name, steps
from pagetide.llm.quality import fails_base_rules, text_statistics
from pagetide.storage import Materialize, materialize

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95
# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
LONG_SUFFIXES = (
    "ac.uk",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)
# Keywords used to flag spam when no human labels are available.
SPAM_TERMS = ("bets", "betting", "casino", "jackpot", "pills", "porn", "viagra", "xxx")

_DOMAIN_LEVELS = ["suffix", "domain", "host"]
# Minimum and maximum strength of the parent level's prior, as a pseudo-count of pages.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is everything after the first `://`, up to `/`, `?` or `#`.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def is_low_quality_or_spam(html: Column) -> Column:
    """Flag pages whose text fails the base quality rules or contains a spam term.

    Intended as a weak label. Returns null for null input.
    """
    text = F.regexp_replace(html, _MARKUP_PATTERN, " ")
    is_spam = text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_TERMS)})\b")
    return F.when(html.isNotNull(), is_spam | fails_base_rules(text_statistics(text)))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str],
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` to rows with a `url`.

    `outcomes` has a `url` and a boolean `bad` label per page, null if unknown. `rules` maps a host
    and path prefix, such as `example.org/es/`, to "allow" or "block". Rules also match subdomains,
    and the longest match takes precedence. If no rule matches, a page is blocked when its host's
    bad-page rate exceeds `max_bad_rate` with the given confidence.

    URLs that are null or have no host are grouped under the host "". Duplicate rows are all counted
    and get the same verdict. Other columns are preserved, and empty input returns an empty result.
    """
    if set(rules.values()) - {"allow", "block"}:
        raise ValueError('a rule must be "allow" or "block"')
    host = url_host(F.col("url"))
    host_labels = outcomes.select(host.alias("host"), "bad").union(
        pages.select(host, F.lit(None))
    )
    struct_name = unique_column_name(pages, "reputation")
    reputation = compute_host_reputation(host_labels, confidence, long_suffixes).select(
        F.struct("*").alias(struct_name)
    )
    host_stats = F.col(struct_name)
    block_rules = [rule for rule, action in rules.items() if action == "block"]
    is_blocked = F.when(
        F.col("rule").isNull(), host_stats.bad_rate_bound > max_bad_rate
    ).otherwise(F.col("rule").isin(block_rules))
    return (
        pages.withColumns({"host": host, "path": url_path(F.col("url"))})
        .join(reputation, F.col("host") == host_stats.host, "left")
        .withColumn("rule", _match_longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("verdict", F.when(is_blocked, "block").otherwise("allow"))
        .withColumns(
            {
                "bad_rate": host_stats.bad_rate,
                "bad_rate_bound": host_stats.bad_rate_bound,
            }
        )
        .drop(struct_name)
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = CONFIDENCE,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Compute each host's page counts, `bad_rate` and lower bound from `host` and `bad` labels."""
    if not 0.5 <= confidence < 1:
        raise ValueError("the confidence must be at least 0.5 and below 1")
    with steps(outcomes.sparkSession) as store:
        host_counts = (
            outcomes.groupBy("host")
            .agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad_pages"))
            .withColumns(_extract_parent_domains(F.col("host"), long_suffixes))
        )
        alpha, beta = F.col("alpha"), F.col("beta")
        return materialize(
            _compute_posteriors(store(host_counts), _DOMAIN_LEVELS, store).select(
                *_DOMAIN_LEVELS,
                "pages",
                "bad_pages",
                (alpha / (alpha + beta)).alias("bad_rate"),
                beta_lower_bound(alpha, beta, confidence).alias("bad_rate_bound"),
            )
        )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's one-sided lower bound by Paulson's cube-root approximation."""
    z = NormalDist().inv_cdf(confidence)
    # The approximation requires beta >= 1. Clamping is safe because it can only lower the bound.
    beta = F.greatest(beta, F.lit(1.0))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a**2 - z**2 * var_a
    root = margin / (mean_a * mean_b + z * F.sqrt(mean_b**2 * var_a + var_b * margin))
    bound = alpha * root**3 / (alpha * root**3 + beta)
    return F.when((mean_a > 0) & (margin > 0), bound).otherwise(0.0)


def _extract_parent_domains(
    host: Column, long_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the public suffix and registered domain. An IP address is its own domain."""
    hostname = F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    suffix = F.substring_index(hostname, ".", -1)
    domain = F.substring_index(hostname, ".", -2)
    for n_labels in sorted(
        {long_suffix.count(".") + 1 for long_suffix in long_suffixes}
    ):
        candidate_suffix = F.substring_index(hostname, ".", -n_labels)
        is_listed = candidate_suffix.isin(list(long_suffixes))
        suffix = F.when(is_listed, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_listed, F.substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip_address = hostname.rlike(r"^(\[|[\d.]+\z)")
    return {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, hostname).otherwise(domain),
    }


def _compute_posteriors(
    nodes: DataFrame, keys: list[str], store: Materialize
) -> DataFrame:
    """Add each node's posterior `alpha` and `beta`.

    Counts are aggregated up the hierarchy, then priors are propagated back down.
    """
    pages = F.col("pages")
    bad_pages = F.col("bad_pages")
    if not keys:
        return nodes.withColumns(
            {"alpha": 1 + bad_pages, "beta": 1 + pages - bad_pages}
        )
    parent_keys = keys[:-1]
    prior_strength = _estimate_prior_strength(nodes, parent_keys)
    # The higher the variance between nodes, the less each node's pages count towards the parent.
    page_weight = (prior_strength + 1) / (prior_strength + pages)
    parents = nodes.groupBy(parent_keys).agg(
        F.sum(page_weight * pages).alias("pages"),
        F.sum(page_weight * bad_pages).alias("bad_pages"),
    )
    parents = _compute_posteriors(store(parents), parent_keys, store).select(
        *parent_keys, "alpha", "beta"
    )
    if parent_keys:
        nodes = nodes.join(parents, parent_keys)
    else:
        nodes = nodes.withColumns(
            {name: parents.select(name).scalar() for name in parents.columns}
        )
    # Exclude the node's own pages from its prior to avoid counting them once per level.
    alpha = F.greatest(F.col("alpha") - page_weight * bad_pages, F.lit(1e-9))
    beta = F.greatest(F.col("beta") - page_weight * (pages - bad_pages), F.lit(1e-9))
    # Weaken the prior when the parent's estimate is uncertain.
    prior_scale = prior_strength / (prior_strength + alpha + beta + 1)
    posterior = {
        "alpha": prior_scale * alpha + bad_pages,
        "beta": prior_scale * beta + (pages - bad_pages),
    }
    return store(nodes.withColumns(posterior))


def _estimate_prior_strength(nodes: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, by ANOVA over sibling nodes."""
    anova_terms = (
        nodes.filter("pages > 0")
        .selectExpr(*parent_keys, "double(pages) AS n", "double(bad_pages) AS k")
        .groupBy(parent_keys)
        .agg(
            F.expr("sum(k * k / n) - sum(k) * sum(k) / sum(n) AS scatter"),
            F.expr("count(*) - 1 AS siblings"),
            F.expr("sum(k - k * k / n) AS noise"),
            F.expr("sum(n - 1) AS repeats"),
            F.expr("sum(n) - sum(n * n) / sum(n) AS weight"),
        )
    )
    ss_between, dof_between, ss_within, dof_within, weight = (
        anova_terms.drop(*parent_keys).groupBy().sum().first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not dof_within or min(dof_between, dof_within) < 1:
        return min_strength
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        max_strength
        if var_between * max_strength <= var_within
        else max(min_strength, var_within / var_between)
    )


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest matching rule. Ties prefer block rules, then lexicographic order."""
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        rule_host, slash, path_prefix = rule.partition("/")
        host_matches = (host == rule_host.lower()) | host.endswith(
            f".{rule_host.lower()}"
        )
        matches.append(
            F.when(host_matches & path.startswith(slash + path_prefix), rule)
        )
    return F.coalesce(*matches, F.lit(None).cast("string"))
