"""Classify referrer URLs by social platform."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A `suffix` or `exact` rule maps a host to a platform; a `contains` rule prefilters URLs."""

    match_kind: str
    pattern: str
    source: str


Rules = Sequence[Rule]

# Default hosts and URL substrings, in precedence order, for use without a rule table.
PUBLIC_PLATFORMS: Rules = (
    Rule("suffix", "facebook.com", "Facebook"),
    Rule("suffix", "youtube.com", "YouTube"),
    Rule("exact", "youtu.be", "YouTube"),
    Rule("suffix", "reddit.com", "Reddit"),
    Rule("suffix", "twitter.com", "Twitter"),
    Rule("exact", "t.co", "Twitter"),
    Rule("suffix", "tiktok.com", "TikTok"),
    Rule("contains", "reddit.com", "Reddit"),
    Rule("contains", "tiktok", "TikTok"),
    Rule("contains", "facebook.com", "Facebook"),
    Rule("contains", "t.co/", "Twitter"),
    Rule("contains", "twitter.com", "Twitter"),
    Rule("contains", "youtu", "YouTube"),
)

# Maximum number of rules of a kind to inline as branches in generated code. More would make the
# code too large for the JVM to compile, so larger rule sets are iterated as an array instead.
MAX_INLINED_RULES = 40

# scheme://[user@]host[:port][rest]. This runs on every request, and Java matches enumerated
# character classes faster than ranges.
_URL = (
    rf"(?U)\A[{ascii_letters}][{ascii_letters}{digits}+.-]*://"
    r"(?:[^/?#\s]*@)??"
    rf"([{ascii_letters}{digits}.-]+)"
    r"(?::[0-9]*)?"
    r"(?:[/?#]\S*)?\z"
)


def referrer_host(referer: Column) -> Column:
    """Extract the host from a URL, preserving case, or return an empty string if it is invalid.

    A URL is invalid if it has no scheme, contains whitespace, or has anything other than ASCII
    letters, digits, dots and hyphens in the host.
    """
    return F.coalesce(F.regexp_extract(referer, _URL, 1), F.lit(""))


def referrer_prefilter(referer: Column, rules: Rules) -> Column:
    """Check whether the URL matches any `contains` rule, as a cheap filter before parsing."""
    contains_rules = [rule for rule in rules if rule.match_kind == "contains"]
    if len(contains_rules) > MAX_INLINED_RULES:
        return F.exists(
            _build_rule_array(contains_rules),
            lambda rule: referer.contains(rule["pattern"]),
        )
    return reduce(
        or_, (referer.contains(rule.pattern) for rule in contains_rules), F.lit(False)
    )


def classify_platform(host: Column, rules: Rules) -> Column:
    """Return the first matching rule's platform, or null. Suffix matches need no dot boundary."""
    return _get_first_match_field(host, rules, "source")


def is_lookalike(host: Column, rules: Rules) -> Column:
    """Check whether the host matches a suffix rule without being that domain or a subdomain."""
    domain = F.concat(F.lit("."), _get_first_match_field(host, rules, "pattern"))
    return F.coalesce(~F.concat(F.lit("."), host).endswith(domain), F.lit(False))


def _get_first_match_field(host: Column, rules: Rules, field: str) -> Column:
    host_rules = [rule for rule in rules if rule.match_kind in ("suffix", "exact")]
    case_expr = F.when(host == "", F.lit(None).cast("string"))
    if len(host_rules) > MAX_INLINED_RULES:
        matching_rules = F.filter(
            _build_rule_array(host_rules),
            lambda rule: host.endswith(rule["pattern"])
            & ((rule["match_kind"] == "suffix") | (host == rule["pattern"])),
        )
        return case_expr.otherwise(F.get(matching_rules, 0)[field])
    for rule in host_rules:
        is_exact = rule.match_kind == "exact"
        is_match = host == rule.pattern if is_exact else host.endswith(rule.pattern)
        case_expr = case_expr.when(is_match, getattr(rule, field))
    return case_expr


def _build_rule_array(rules: Rules) -> Column:
    rules_json = F.lit(json.dumps([rule._asdict() for rule in rules]))
    return F.from_json(
        rules_json, "ARRAY<STRUCT<match_kind STRING, pattern STRING, source STRING>>"
    )
