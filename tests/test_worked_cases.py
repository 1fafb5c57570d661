"""Tests for trend, traffic audit and maintenance queries against hand-computed results."""

from datetime import date

import pytest

from pagetide.plans.catalog import QUERIES
from tests.support import collect_sorted_rows, utc, write_tables

# March 2, 2020 is a Monday.
D1, D2, D3, D4, D8, D9 = (date(2020, 3, day) for day in (1, 2, 3, 4, 8, 9))


def make_history_row(
    source: str,
    page: int,
    day: int,
    desktop_views: int,
    mobile_views: int = 0,
    total_views=None,
) -> tuple:
    return (source, "en", page, desktop_views, mobile_views, total_views, 2020, 3, day)


def requests(
    count: int, page: int, host="a.com", method="desktop", agent="user", late=False
):
    loaded_at = utc("2020-03-10T01:30" if late else "2020-03-09T13:00")
    request = (page, utc("2020-03-09T12:00"), f"https://{host}/", "external")
    return [
        (
            *request,
            ("en", "encyclopedia"),
            0,
            method,
            agent,
            True,
            loaded_at,
            2020,
            3,
            9,
        )
    ] * count


def line(
    line_no: int, day: date, page: int, views: int, previous_day_views: int
) -> tuple:
    return (
        line_no,
        day,
        "en",
        f"A\t{page}\t{views}\t{previous_day_views}\t\t\t\tTitle",
    )


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        platform_rules=[
            (1, "suffix", "a.com", "A"),
            (2, "exact", "b.org", "B"),
            (3, "contains", "a.com", "A"),
        ],
        request_log=[
            *requests(100, 1),
            *requests(400, 1, method="mobile web"),
            *requests(200, 1, method="mobile web", late=True),
            *requests(30, 2, host="nota.com"),
            *requests(70, 2, method="mobile app"),
            *requests(150, 1, agent="spider"),
            *requests(40, 3, host="b.org"),
            *requests(10, 3, host="a.com.net"),
        ],
        hourly_views=[
            (1, "en.encyclopedia", 0, "user", 1400, 2020, 3, 9, 12),
            (3, "en.encyclopedia", 0, "user", 45, 2020, 3, 9, 12),
        ],
        referral_history=[
            make_history_row("A", 1, 1, 1000),
            make_history_row("A", 1, 2, 1500),
            make_history_row("A", 1, 3, 500),
            make_history_row("A", 1, 9, 600, 100, 1400),
            make_history_row("B", 1, 4, 800),
            make_history_row("B", 2, 2, 2000),
            make_history_row("B", 3, 8, 1000),
        ],
        page_info=[(1, "en", "One", 40, 35, utc("2020-03-09T08:00"))],
        report_lines=[
            *(line(page, D1, page, 600, 0) for page in (1, 2, 3)),
            line(4, D2, 1, 700, 600),
            line(5, D2, 2, 700, 0),
            line(6, D2, 3, 700, 650),
            line(7, D2, 4, 700, 900),
        ],
    )
    return lambda name, columns: collect_sorted_rows(
        QUERIES[name](spark, data_dir), *columns.split()
    )


CASES = {
    "top_pages_per_platform": (
        "week_start source rank page_id sviews",
        [
            (date(2020, 2, 24), "A", 1, 1, 1000),
            (D2, "A", 1, 1, 1500),
            (D2, "B", 1, 2, 2000),
            (D2, "B", 2, 3, 1000),
            (D2, "B", 3, 1, 800),
            (D9, "A", 1, 1, 700),
        ],
    ),
    "day_over_day_change": (
        "dt page_id rank previous_rank percent_change",
        [
            (D1, 1, 1, None, None),
            (D2, 1, 2, 1, 50.0),
            (D2, 2, 1, None, None),
            (D4, 1, 1, None, None),
            (D8, 3, 1, None, None),
            (D9, 1, 1, None, None),
        ],
    ),
    "report_streaks": (
        "source start_date days sviews peak_date ongoing",
        [
            ("A", D1, 2, 2500, D2, False),
            ("A", D9, 1, 700, D9, True),
            ("B", D2, 1, 2000, D2, False),
            ("B", D4, 1, 800, D4, False),
            ("B", D8, 1, 1000, D8, False),
        ],
    ),
    "report_turnover": (
        "dt new_pages staying_pages returning_pages dropped_pages",
        [
            (D1, 1, 0, 0, 0),
            (D2, 1, 1, 0, 0),
            (D3, 0, 0, 0, 2),
            (D4, 0, 0, 1, 0),
            *((date(2020, 3, day), 0, 0, 0, int(day == 5)) for day in (5, 6, 7)),
            (D8, 1, 0, 0, 0),
            (D9, 0, 0, 1, 1),
        ],
    ),
    "cross_platform_spread": (
        "source_a source_b shared_pages a_first b_first mean_lag_days overlap",
        [("A", "B", 1, 1, 0, 3.0, 1 / 3)],
    ),
    "referral_spikes": (
        "dt page_id baseline stored_days ratio",
        [(D8, 3, 100, 0, 10.0)],
    ),
    "referral_filter_funnel": (
        "requests share",
        [(10, 0.01), (40, 0.04), (150, 0.15), (800, 0.8)],
    ),
    "referrer_host_audit": (
        "host source requests screened_out lookalike",
        [
            ("a.com", "A", 770, 0, False),
            ("a.com.net", None, 10, 0, False),
            ("b.org", "B", 40, 40, False),
            ("nota.com", "A", 30, 0, True),
        ],
    ),
    "platform_device_mix": (
        "requests sviews_desktop sviews_mobile other_access pages mobile_share",
        [(800, 130, 600, 70, 2, 600 / 730)],
    ),
    "referred_share_of_views": (
        "page_id sviews top_source share",
        [(1, 700, "A", 0.5), (3, 0, None, 0.0)],
    ),
    "log_hourly_reconciliation": (
        "page_id logged shortfall finding",
        [(2, 100, 100, "missing"), (3, 50, 5, "short")],
    ),
    "threshold_sensitivity": (
        "threshold retained_rows published_rows published_views",
        [(20, 2, 2, 730), (100, 1, 1, 700), (500, 1, 1, 700), (1000, 0, 0, 0)],
    ),
    "late_request_impact": (
        "page_id late_requests sviews_on_time newly_retained newly_published",
        [(1, 200, 500, False, True)],
    ),
    "request_load_completeness": ("hours_after loaded_share", [(0, 0.75), (2, 1.0)]),
    # Only the desktop/mobile split differs: 600/100 in the stored history, 100/600 in the log.
    "stored_day_drift": (
        "page_id finding stored_sviews fresh_sviews",
        [(1, "changed", 700, 700)],
    ),
    "report_continuity_audit": (
        "page_id finding",
        [(2, "withheld_but_published"), (3, "other_count"), (4, "never_published")],
    ),
    "page_lookup_fetch_batches": ("batch_no pages page_ids", [(1, 2, "2|3")]),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(answer, name):
    columns, expected = CASES[name]
    assert answer(name, columns) == expected


def test_decay_curve_treats_missing_days_as_zero(answer):
    curve = answer(
        "referral_decay_curve", "source day_offset series still_listed mean_ratio"
    )
    assert [ratio for source, *_, ratio in curve if source == "A"] == [
        1,
        1.5,
        0.5,
        *[0] * 5,
        0.7,
    ]
    assert curve[9:12] == [
        ("B", 0, 3, 3, 1.0),
        ("B", 1, 3, 0, 0.0),
        ("B", 2, 2, 0, 0.0),
    ]
