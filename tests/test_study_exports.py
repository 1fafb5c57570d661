"""Tests for TSV history exports and snapshot exports pivoted by protection type."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagetide.jobs import studies
from pagetide.plans.definitions import build_sql_definition
from pagetide.plans.editing import study_tables_tsv
from pagetide.sources.dumps import INSERT_PREFIX
from pagetide.sources.study_files import ANCHOR_COLUMN_TYPES
from pagetide.sources.wide_snapshots import column_of, parse_protection_type
from tests.comparison import assert_matches_sql
from tests.support import create_df, collect_sorted_rows, utc

HEADER = ["", "pageid", "first_date", *ANCHOR_COLUMN_TYPES]


def read_cells_by_page(
    output_dir: Path, expected_header: list[str]
) -> dict[str, list[str]]:
    rows_by_page = {}
    for path in output_dir.glob("part-*"):
        header, *rows = csv.reader(
            path.read_text(encoding="utf-8").splitlines(), delimiter="\t"
        )
        assert header == expected_header
        rows_by_page |= {row[1]: row for row in rows}
    return rows_by_page


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_exported_history_counts_match_source_revisions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = study_tables_tsv(spark, data_dir)
    assert_matches_sql(
        result_df.drop("row_no"), build_sql_definition("saved_history_counts"), data_dir
    )
    row_numbers = collect_sorted_rows(result_df, "row_no")
    assert row_numbers == [(row_no,) for row_no in range(len(row_numbers))]


def test_export_writes_full_histories_as_quoted_fields(spark, tmp_path):
    # Synthetic hashes cover every character that needs quoting or escaping in a field.
    hashes = ['a"\t\\', None, "", "\n", 'a"\t\\']
    timestamps = [
        "2020-02-01T10:00:00",
        *(f"2020-03-1{day}T23:59:59" for day in range(4)),
    ]
    revision_rows = [
        (rev_id, 1, utc(f"{timestamps[rev_id]}.999"), sha1)
        for rev_id, sha1 in enumerate(hashes)
    ]
    cohort_df = create_df(
        spark, "study_cohort", [(1, "2020_03_20"), (2, "2020_03_20"), (3, "soon")]
    )
    path = studies.export_study_files(
        cohort_df, create_df(spark, "page_revisions", revision_rows), str(tmp_path)
    )

    anchors = read_cells_by_page(tmp_path / "anchors", HEADER)
    histories = read_cells_by_page(Path(path), [*HEADER, "rev_history"])
    assert {page_id: row[:-1] for page_id, row in histories.items()} == anchors
    assert anchors["1"][2:] == [
        "2020_03_20",
        "0",
        f"{timestamps[0]}Z",
        "4",
        f"{timestamps[4]}Z",
    ]
    assert anchors["2"][2:] == ["2020_03_20", "", "", "", ""]
    assert json.loads(histories["1"][-1]) == [
        [0, 1, 2, 3, 4],
        [f"{ts}Z" for ts in timestamps],
        hashes,
    ]
    assert json.loads(histories["2"][-1]) == [None, None, None]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected_cohort")) == [
        (3, "soon")
    ]

    counts_df = studies.count_saved_histories(spark, path)
    assert collect_sorted_rows(
        counts_df, "page_id", "edits_before", "edits_after", "reverts_before"
    ) == [
        (1, 5, 0, 1),
        (2, None, None, None),
    ]


def test_truncated_history_raises_error(spark, tmp_path):
    # Synthetic row with deliberately truncated history JSON.
    row = ["0", "1", "2020_03_20", "5", "", "6", "", "[[5,6],["]
    path = tmp_path / "histories.tsv"
    path.write_text("\t".join([*HEADER, "rev_history"]) + "\n" + "\t".join(row) + "\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        studies.count_saved_histories(spark, str(path))


@given(st.text())
def test_protection_type_round_trips_through_column_name(pr_type):
    column = column_of(pr_type)
    assert column.isidentifier() and column.isascii() and column == column.lower()
    assert parse_protection_type(column) == pr_type


def test_each_snapshot_has_columns_for_its_own_protection_types(spark, tmp_path):
    march, may = date(2020, 3, 1), date(2020, 5, 1)
    restrictions_by_date = {
        march: [
            (1, "edit", "sysop"),
            (1, "Edit", ""),
            (2, "page_id", "semi"),
            (9, "move", "semi"),
        ],
        may: [(2, "a.b `c`", "sysop"), (2, "", "semi")],
    }
    dump_rows = [
        (
            line_no,
            day,
            f"{INSERT_PREFIX}({page_id},'{pr_type}','{level}',0,NULL,'infinity',1);",
        )
        for line_no, (day, page_id, pr_type, level) in enumerate(
            (day, *row) for day, rows in restrictions_by_date.items() for row in rows
        )
    ]
    cohort_df = create_df(spark, "study_cohort", [(1, "2020_03_20"), (2, "2020_03_20")])
    cells_df = studies.export_snapshots(
        cohort_df, create_df(spark, "restriction_dump", dump_rows), str(tmp_path)
    )
    assert collect_sorted_rows(cells_df) == [
        (march, 1, "Edit", ""),
        (march, 1, "edit", "sysop"),
        (march, 1, "page_id", None),
        (march, 2, "Edit", None),
        (march, 2, "edit", None),
        (march, 2, "page_id", "semi"),
        (may, 2, "", "semi"),
        (may, 2, "a.b `c`", "sysop"),
    ]
    snapshot_df = spark.read.parquet(f"{tmp_path}/snapshots/2020-03-01")
    assert snapshot_df.columns == [
        "page_id",
        "level__45dit",
        "level_edit",
        "level_page_5fid",
    ]
