"""Tests for page version history and watcher growth versus controls, using hand-computed cases."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from pagetide.jobs import loads
from pagetide.operators import page_history, watchers
from pagetide.storage import materialize
from tests.support import create_df, collect_sorted_rows, utc


def make_api_response(response_id: int, day: str, *watcher_counts: int) -> tuple:
    pages = [
        {"pageid": 1, "title": "Tide", "watchers": count} for count in watcher_counts
    ]
    return (
        response_id,
        "en",
        "info",
        utc(day),
        json.dumps({"query": {"pages": pages}}),
    )


def test_versions_use_highest_priority_observations(spark, tmp_path):
    watchers_by_day = {1: "40", 2: "40.0", 3: "", 4: "99"}
    lines = [
        (day, date(2020, 4, day), "en", f"Chirp\t1\t600\t0\t900\t{count}\t0\tTide")
        for day, count in watchers_by_day.items()
    ]
    responses = [
        make_api_response(2, "2020-04-05", 97, 50),
        make_api_response(1, "2020-04-05", 96),
    ]
    later_responses = [
        make_api_response(0, "2020-04-09", 40),
        (3, "en", "info", utc("2020-04-10"), None),
    ]
    versions_df = loads.load_page_history(
        create_df(
            spark, "report_lines", [*lines, (9, date(2020, 4, 1), "en", "broken")]
        ),
        create_df(spark, "page_info", [(1, "en", "Tide", 98, None, utc("2020-04-05"))]),
        create_df(spark, "api_responses", responses + later_responses),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        versions_df, "valid_from", "valid_to", "last_seen", "watchers", "origin"
    ) == [
        (utc("2020-04-02"), utc("2020-04-05"), utc("2020-04-03"), 40, "report"),
        (utc("2020-04-05"), utc("2020-04-09"), utc("2020-04-05"), 50, "response"),
        (utc("2020-04-09"), None, utc("2020-04-09"), 40, "response"),
    ]
    for day, expected in {1: [], 4: [(40,)], 5: [(50,)], 30: [(40,)]}.items():
        snapshot_df = page_history.get_versions_as_of(
            versions_df, F.lit(date(2020, 4, day))
        )
        assert collect_sorted_rows(snapshot_df, "watchers") == expected
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected_lines"), "line_no"
    ) == [(9,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected_responses"), "response_id"
    ) == [(3,)]


@pytest.mark.usefixtures("tiny_limits")
def test_hot_page_versions_span_slices(spark):
    observations_df = spark.range(500).selectExpr(
        "'en' AS lang",
        "1L AS page_id",
        "timestamp_seconds(id) AS seen_at",
        "'response' AS origin",
        "struct('Tide' AS page_title, id div 200 % 2 AS watchers, 0L AS visitingwatchers) AS shows",
    )
    versions_df = page_history.build_page_versions(materialize(observations_df))
    epoch_seconds_df = versions_df.select(
        *map(F.unix_seconds, ("valid_from", "last_seen", "valid_to"))
    )
    assert collect_sorted_rows(epoch_seconds_df) == [
        (0, 199, 200),
        (200, 399, 400),
        (400, 499, None),
    ]


def test_cases_are_compared_with_size_matched_controls(spark):
    # Page ID -> (watchers on June 1, watchers on June 11, days in June the page was listed).
    pages = {
        1: (30, 130, [1]),
        2: (None, 40, [10, 20]),
        3: (60, 90, [5]),
        4: (59, 69, []),
        5: (31, 61, []),
        6: (None, None, []),
        7: (40, 900, [11]),
        8: (120, 120, []),
    }
    start_rows, end_rows = (
        [
            (page_id, "en", "Tide", row[index], None, utc(day))
            for page_id, row in pages.items()
        ]
        for index, day in enumerate(("2020-06-01T23:00", "2020-06-11T01:00"))
    )
    listings = [
        ("en", page_id, date(2020, 6, day))
        for page_id, row in pages.items()
        for day in row[2]
    ]
    result_df = watchers.compare_growth_to_controls(
        create_df(spark, "page_info", start_rows),
        create_df(spark, "page_info", end_rows),
        create_df(spark, "lang STRING, page_id BIGINT, dt DATE", listings),
    )
    assert collect_sorted_rows(result_df) == [
        ("visitingwatchers", "en", 3, 3, 4, 0.0, 0.0, 0.0),
        ("watchers", "en", 3, 2, 4, 7.0, 1.0, 6.0),
    ]
