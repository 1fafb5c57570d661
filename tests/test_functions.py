"""Tests for column expressions against hand-computed expected values."""

from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pagetide.functions import dates, formats, platforms, states
from pagetide.functions.dates import Span
from pagetide.functions.platforms import PUBLIC_PLATFORMS
from pagetide.session import session_settings
from tests.support import create_df, collect_sorted_rows, utc


def assert_function_results(
    spark: SparkSession,
    function: Callable[[Column], Column],
    cases: dict,
    input_type: str = "STRING",
):
    input_df = create_df(
        spark, f"place INT, value {input_type}", list(enumerate(cases))
    )
    results = collect_sorted_rows(
        input_df.select("place", function(F.col("value")).alias("result"))
    )
    assert dict(zip(cases, (result for _, result in results), strict=True)) == cases


@pytest.fixture(params=[0, 1000], ids=["few rules", "many rules"])
def rules(request) -> platforms.Rules:
    unrelated_rules = [
        platforms.Rule(match_type, f"site{i}.test", "Other")
        for i in range(request.param)
        for match_type in ("suffix", "contains")
    ]
    return [
        *unrelated_rules,
        *PUBLIC_PLATFORMS,
        platforms.Rule("exact", "l.facebook.com", "Outranked"),
    ]


def test_referrer_host_strips_userinfo_and_port(spark):
    cases = {
        "https://WWW.Site.test/a?b#c": "WWW.Site.test",
        "https://guest:pw@site.test:8080": "site.test",
        "https://site.test@other.test/": "other.test",
        "https://site.test/x@other.test": "site.test",
        "phone-app://site.test#top": "site.test",
        "https://site.test/a post": "",
        "https://my_site.test/": "",
        "site.test/": "",
        "https://": "",
        None: "",
    }
    assert_function_results(spark, platforms.referrer_host, cases)


def test_suffix_match_is_case_sensitive_and_ignores_dot_boundaries(spark, rules):
    cases = {
        "l.facebook.com": "Facebook",
        "notfacebook.com": "Facebook",
        "WWW.Facebook.com": None,
        "youtu.be": "YouTube",
        "www.youtu.be": None,
        "t.co": "Twitter",
        "": None,
    }
    assert_function_results(
        spark, lambda host: platforms.classify_platform(host, rules), cases
    )
    lookalike_cases = {
        "notfacebook.com": True,
        "facebook.com": False,
        "t.co": False,
        "other.test": False,
    }
    assert_function_results(
        spark, lambda host: platforms.is_lookalike(host, rules), lookalike_cases
    )


def test_referrer_prefilter_matches_against_full_url(spark, rules):
    cases = {
        "https://t.co/x": True,
        "https://t.co": False,
        "https://site.test/?u=reddit.com": True,
    }
    assert_function_results(
        spark, lambda url: platforms.referrer_prefilter(url, rules), cases
    )


@pytest.mark.parametrize(
    ("day", "span", "expected"),
    [
        (date(2020, 3, 1), -Span(days=14), "2020-02-16"),
        (date(2020, 3, 1), -Span(hours=1), "2020-02-29"),
        (date(2020, 3, 1), Span(hours=23, minutes=60), "2020-03-02"),
        (date(2020, 1, 30), Span(days=1, months=1), "2020-02-29"),
        (date(2020, 3, 31), -Span(months=1), "2020-02-29"),
    ],
)
def test_shift_date_truncates_to_midnight(spark, day, span, expected):
    assert_function_results(
        spark, lambda value: dates.shift_date(value, span), {day: utc(expected)}, "DATE"
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_normalize_dates_is_independent_of_session_time_zone(spark, zone):
    day = date(2020, 3, 8)
    cases = dict.fromkeys(["2020_03_08", "2020-03-08T23:59:59Z", "20200308023000"], day)
    cases |= dict.fromkeys(
        ["2020_02_30", "2020-03-08", "20200230000000", "infinity", "0", "", None]
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_results(spark, dates.normalize_dates, cases)


def test_only_zeros_are_masked(spark):
    cases = {0: "< 30", 7: "7", None: None}
    assert_function_results(
        spark, lambda count: formats.format_masked_count(count, 30), cases, "BIGINT"
    )


def test_format_share_rounds_half_to_even(spark):
    cases = {0.0625: "1 (0.062)", 0.1875: "1 (0.188)", 1.0: "1 (1.000)", None: None}
    assert_function_results(
        spark, lambda share: formats.format_share(F.lit(1), share), cases, "DOUBLE"
    )


def test_format_estimates_matches_python_formatting(spark):
    values = [1284.375, 2365.3125, 1e9, -0.0001, *(i / 80 for i in range(-80, 400))]
    cases = {value: "{0:.3f} [{0:.3f}-{0:.3f}]".format(value) for value in values}
    assert_function_results(
        spark,
        lambda value: formats.format_estimates(value, value, value),
        cases,
        "DOUBLE",
    )


def test_state_diff_reports_changed_level_as_added_and_removed(spark):
    before = [("move", "sysop"), ("edit", "autoconfirmed")]
    after = [("move", "sysop"), ("edit-x", ""), ("edit", "sysop")]
    states_df = create_df(
        spark, "a MAP<STRING, STRING>, b MAP<STRING, STRING>", [(before, after)]
    )
    added = states.state_diff(states_df.b, states_df.a)
    removed = states.state_diff(states_df.a, states_df.b)
    labels_df = states_df.select(
        states.format_state_or_null(added), states.format_state_or_null(removed)
    ).toDF("a", "r")
    assert collect_sorted_rows(labels_df) == [
        ("edit=sysop;edit-x=", "edit=autoconfirmed")
    ]
