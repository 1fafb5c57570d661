"""Tests for the edit, protection and watcher studies against hand-computed results."""

import json
from datetime import date
from string import ascii_lowercase

import pytest
from pyspark.errors import AnalysisException

from pagetide.functions.dates import Span
from pagetide.jobs import studies
from pagetide.operators import protections, revisions
from pagetide.operators.edits import EditWindows
from pagetide.policy import ProtectionScope
from pagetide.sources.dumps import INSERT_PREFIX
from tests.support import create_df, collect_sorted_rows, utc


def histories(spark, *hash_sequences: str):
    """Build one page per string, with one revision per character; `?` is a hidden (null) hash."""
    rows = [
        (
            1000 * page_id + position,
            page_id,
            utc("2020-03-01"),
            None if sha1 == "?" else sha1,
        )
        for page_id, history in enumerate(hash_sequences)
        for position, sha1 in enumerate(history)
    ]
    return create_df(spark, "page_revisions", rows * 2)


def make_protection_change(
    change_id: int, page_id: int, ts: str, **levels: str
) -> tuple:
    return (
        change_id,
        page_id,
        (ts,),
        list(levels.items()),
        "enwiki",
        int(ts[:4]),
        int(ts[5:7]),
    )


def test_detects_identity_reverts(spark):
    expected = {"ABA": 1, "AA": 0, "ABCA": 1, "ABAB": 2, "ABAA": 1, "?A?": 0, "A?A": 1}
    expected |= {f"A{ascii_lowercase[:15]}A": 1, f"A{ascii_lowercase[:16]}A": 0}
    actual = collect_sorted_rows(
        revisions.identity_reverts(histories(spark, *expected)), "page_id"
    )
    assert {
        history: actual.count((page_id,)) for page_id, history in enumerate(expected)
    } == expected


def test_reverted_revisions_include_reverts_in_edit_war(spark):
    reverted_df = revisions.find_reverted_revisions(histories(spark, "ABABC"))
    assert collect_sorted_rows(
        reverted_df, "rev_id", "revert_rev_id", "was_revert"
    ) == [(1, 2, False), (2, 3, True)]


def test_anchor_before_window_counts_as_edit_unless_excluded(spark):
    cohort_df = create_df(
        spark, "page_id BIGINT, first_date DATE", [(1, date(2020, 3, 20))]
    )
    windows = EditWindows(
        cohort_df, create_df(spark, "page_revisions", [(1, 1, utc("2004-01-01"), "a")])
    )
    assert collect_sorted_rows(windows.page_edit_counts(), "edits_before") == [(1,)]
    assert collect_sorted_rows(
        windows.page_edit_counts(include_anchor=False), "edits_before"
    ) == [(0,)]


def test_edit_study_from_cohort_file(spark, tmp_path):
    cohort_path = tmp_path / "cohort.tsv"
    cohort_path.write_text("1\t2020_03_20\n2\t2020_03_20\n3\tunknown\n")
    edits = zip(
        ["01-05", "02-01", "03-10", "03-21", "03-20", "04-02", "04-03"],
        "zabacad",
        strict=True,
    )
    rows = [
        (rev_id, 1, utc(f"2020-{day}T12:00"), sha1)
        for rev_id, (day, sha1) in enumerate(edits)
    ]
    revisions_df = create_df(
        spark, "page_revisions", [*rows, (9, 2, utc("2020-03-15"), "a")]
    )

    estimates_df = studies.edit_study(
        str(cohort_path), revisions_df, f"{tmp_path}/study"
    )
    assert collect_sorted_rows(estimates_df, "metric", "pages", "estimate") == [
        ("edits_after", 1, "3.000 [3.000-3.000]"),
        ("edits_before", 1, "2.000 [2.000-2.000]"),
        ("reverts_after", 1, "1.000 [1.000-1.000]"),
        ("reverts_before", 1, "0.000 [0.000-0.000]"),
    ]

    def read_output(table_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/study/{table_name}"), *columns
        )

    assert read_output("anchors", "revid_two_weeks_prior", "revid_two_weeks_later") == [
        (None, 9),
        (1, 5),
    ]
    assert read_output("history", "rev_id", "is_before") == [
        (rev_id, rev_id <= 2) for rev_id in range(1, 6)
    ]
    assert read_output("order_violations", "rev_id") == [(4,)]
    assert read_output("rejected_cohort") == [(3, "unknown")]

    short_span_df = studies.export_study_tables(
        str(cohort_path), revisions_df, f"{tmp_path}/narrow", Span(days=2)
    )
    assert collect_sorted_rows(short_span_df, "page_id", "n_revisions") == [
        (1, 2),
        (2, 1),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        studies.export_study_tables(str(cohort_path), revisions_df, f"{tmp_path}/study")


def test_protection_study_replays_before_and_after_independently(spark, tmp_path):
    cohort_df = create_df(
        spark, "study_cohort", [(page_id, "2020_03_20") for page_id in (1, 2, 3, 4)]
    )
    expiries = {1: "infinity", 2: "20200320000000", 3: "20200319235959"}
    sql_values = ",".join(
        f"({page_id},'edit','semi',0,NULL,'{expiry}',1)"
        for page_id, expiry in expiries.items()
    )
    dump_df = create_df(
        spark,
        "restriction_dump",
        [(1, date(2020, 3, 1), f"{INSERT_PREFIX}{sql_values};")],
    )
    events = [
        make_protection_change(1, 1, "2020-03-21T00:00:00Z", move="sysop"),
        make_protection_change(2, 2, "2020-04-01T00:00:00Z", edit="sysop"),
        make_protection_change(3, 4, "2020-03-20T23:59:59Z", edit="sysop"),
    ]
    change_log_df = create_df(spark, "restriction_changes", events)

    directions_df = studies.protection_study(
        cohort_df, dump_df, change_log_df, str(tmp_path)
    )
    assert collect_sorted_rows(directions_df, "direction", "label") == [
        ("decreased", "0 (0.000)"),
        ("increased", "1 (0.250)"),
        ("same", "3 (0.750)"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/states").drop("first_date")
    ) == [
        (1, "edit=semi", "edit=semi;move=sysop", "move=sysop", None),
        (2, "edit=semi", "edit=sysop", "edit=sysop", "edit=semi"),
        (3, None, None, None, None),
        (4, "edit=sysop", "edit=sysop", None, None),
    ]
    for table_name, count in {
        "level_counts": 1,
        "state_frequencies": 6,
        "change_signatures": 6,
    }.items():
        assert spark.read.parquet(f"{tmp_path}/{table_name}").count() == count


def test_change_log_scope_spans_year_boundary(spark):
    months = ["2020-10", "2020-11", "2021-01", "2022-01"]
    events = [
        make_protection_change(change_id, 1, f"{month}-01T00:00:00Z")
        for change_id, month in enumerate(months)
    ]
    scope = ProtectionScope(start=date(2020, 11, 1), end=date(2021, 2, 1))
    scoped_df = protections.scope_change_log(
        create_df(spark, "restriction_changes", events), scope
    )
    assert collect_sorted_rows(
        protections.get_first_n_changes(scoped_df), "row_no", "change_id"
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(
        protections.get_first_n_changes(scoped_df, n=1), "change_id"
    ) == [(1,)]


def test_watcher_study_from_baseline_file(spark, tmp_path):
    baseline_path = tmp_path / "baseline.tsv"
    baseline_path.write_text("\twatchers\tvisitingwatchers\n1\t0\t\n2\t50\t40\n")
    bodies = [json.dumps({"query": {"pages": [{"pageid": 1, "watchers": 31}]}}), None]
    rows = [
        (response_id, "en", "info", utc("2020-06-01"), body)
        for response_id, body in enumerate(bodies)
    ]
    responses_df = create_df(spark, "api_responses", rows)
    assert collect_sorted_rows(
        studies.watcher_study(str(baseline_path), responses_df, str(tmp_path))
    ) == [
        ("visitingwatchers", 0, None, None, None, None),
        ("watchers", 1, 31.0, 31.0, 31.0, "31.000 [31.000-31.000]"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/responses/rejected"), "response_id"
    ) == [(1,)]


def test_pivoted_snapshot_has_one_column_per_protection_type(spark):
    day = date(2020, 3, 1)
    rows = [
        (day, 1, "edit", "sysop"),
        (day, 1, "upload", "semi"),
        (day, 2, "move", "semi"),
    ]
    schema = "snapshot_date DATE, page_id BIGINT, pr_type STRING, pr_level STRING"
    pivoted_df = protections.pivot_snapshot_by_type(create_df(spark, schema, rows))
    assert collect_sorted_rows(pivoted_df, "page_id", "edit", "move", "upload") == [
        (1, "sysop", None, "semi"),
        (2, None, "semi", None),
    ]
