"""Tests for loads and upserts: file formats, rejected records and merge idempotency."""

import gzip
from datetime import date

import pytest

from pagetide.jobs import loads, upserts
from pagetide.operators.cohorts import rejected_cohort, filter_valid_cohort
from pagetide.plans.dataset import Dataset
from pagetide.session import session_settings
from pagetide.sources import dumps, responses, study_files
from pagetide.sources.report_files import HEADER_LINE
from tests.awkward import BROKEN_BODIES
from tests.support import read_part_files, create_df, collect_sorted_rows, utc

MARCH, MAY = date(2020, 3, 1), date(2020, 5, 1)


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def insert(*page_ids: int) -> str:
    tuples = ",".join(
        f"({page_id},'edit','sysop',0,NULL,'infinity',1)" for page_id in page_ids
    )
    return f"{dumps.INSERT_PREFIX}{tuples};"


def test_accepted_rejected_and_header_lines_reconcile_with_input(spark, data, tmp_path):
    lines_df = data["report_lines"]
    accepted_df = loads.load_report_lines(lines_df, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    subset_dfs = [
        accepted_df,
        rejected_df,
        lines_df.filter(lines_df.line == HEADER_LINE),
    ]
    line_numbers = [
        row for df in subset_dfs for row in collect_sorted_rows(df, "line_no")
    ]
    assert sorted(line_numbers) == collect_sorted_rows(lines_df, "line_no")
    reasons = {reason for (reason,) in collect_sorted_rows(rejected_df, "reason")}
    assert reasons == {"blank", "field_count", "missing_value", "bad_number"}


def test_dump_is_parsed_as_data_and_malformed_lines_are_fully_rejected(spark, tmp_path):
    lines = [
        dumps.INSERT_PREFIX
        + r"(2,'mo),(ve','it\'s NULL',0,NULL,NULL,8),(3,'a','',0,4,'20200320000000',9);",
        insert(4, 5)[:-4],
        insert(6, 2**63),
        "DROP TABLE made_up_for_this_test;",
    ]
    dump_df = create_df(
        spark,
        "restriction_dump",
        [(line_no, MARCH, line) for line_no, line in enumerate(lines)],
    )
    restrictions_df = loads.load_restriction_dump(dump_df, str(tmp_path))
    assert collect_sorted_rows(
        restrictions_df, "pr_type", "pr_level", "pr_user", "expires_at"
    ) == [
        ("a", "", 4, utc("2020-03-20")),
        ("mo),(ve", "it's NULL", None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "line_no"
    ) == [(1,), (2,)]


def test_megabyte_dump_line_is_fully_parsed(spark):
    dump_df = create_df(spark, "restriction_dump", [(1, MARCH, insert(*range(30_000)))])
    assert collect_sorted_rows(
        dumps.dump_tuples(dump_df), "tuple_no", "pr_page"
    ) == list(enumerate(range(30_000), 1))


@pytest.mark.usefixtures("tiny_limits")
def test_dump_line_order_is_preserved_for_gzipped_and_split_files(spark, tmp_path):
    lines = [insert(page_id) for page_id in range(300)]
    (tmp_path / "march").mkdir()
    for filename, file_lines in {
        "a.sql.gz": lines[:20],
        "b.sql.gz": lines[20:200],
    }.items():
        (tmp_path / "march" / filename).write_bytes(
            gzip.compress("\n".join(file_lines).encode())
        )
    (tmp_path / "may.sql").write_text("\n".join(lines[200:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        dump_df = dumps.read_sql_dump(
            spark, {MAY: f"{tmp_path}/may.sql", MARCH: f"{tmp_path}/march"}
        )
    assert collect_sorted_rows(dump_df) == [
        (line_no, MARCH if line_no <= 200 else MAY, line)
        for line_no, line in enumerate(lines, 1)
    ]


def test_response_body_truncated_at_any_offset_is_rejected(spark):
    body = '{"query":{"pages":[{"pageid":7,"title":"a\\"b"}]},"continue":{"rvcontinue":"1|2"}}'
    offsets = range(len(body) + 1)
    rows = [
        (offset, "en", "info", utc("2020-06-01"), body[:offset]) for offset in offsets
    ]
    parsed_df = responses.parse_bodies(create_df(spark, "api_responses", rows))
    rejected_df = responses.filter_rejected_responses(parsed_df)
    assert collect_sorted_rows(rejected_df, "response_id") == [
        (offset,) for offset in offsets[:-1]
    ]


def test_accepts_duplicate_json_keys_and_rejects_trailing_text(spark, tmp_path):
    bodies = [
        '{"warnings":{"a":1,"a":2},"query":{"pages":[{"pageid":1,"title":"x","title":"y"}]}}',
        '{"query":{"pages":[{"pageid":2}]}},"end of body"] junk',
    ]
    rows = [
        (response_id, "en", "info", utc("2020-06-01"), body)
        for response_id, body in enumerate(bodies)
    ]
    page_info_df = loads.load_page_info(
        create_df(spark, "api_responses", rows), str(tmp_path)
    )
    assert collect_sorted_rows(page_info_df, "page_id", "page_title") == [(1, "y")]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected")) == rows[1:]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_malformed_cohort_line_does_not_affect_other_lines(spark, tmp_path):
    path = tmp_path / "cohort.tsv"
    path.write_text(
        '1\t2020_03_01\n2\t"2020_03_01\n3\t2020_03_01\r\nx\ty\n\n4\t"2020_05_01"\n'
    )
    cohort_df = study_files.read_cohort_tsv(spark, str(path))
    assert collect_sorted_rows(filter_valid_cohort(cohort_df)) == [
        (1, MARCH),
        (3, MARCH),
        (4, MAY),
    ]
    assert collect_sorted_rows(rejected_cohort(cohort_df)) == [
        (None, "x\ty"),
        (2, '"2020_03_01'),
    ]


def test_write_study_tsv_serializes_nested_columns_as_json(spark, tmp_path):
    study_df = create_df(
        spark, "page_id BIGINT, history ARRAY<STRUCT<rev_id: INT>>", [(1, [(7,), (8,)])]
    )
    study_files.write_study_tsv(study_df.coalesce(1), f"{tmp_path}/table")
    expected = 'page_id\thistory\n1\t"[{""rev_id"":7},{""rev_id"":8}]"\n'
    assert read_part_files(tmp_path) == {"table": expected}


def test_load_study_inputs_reconciles_cohort_with_baseline(spark, tmp_path):
    cohort_path = tmp_path / "cohort.tsv"
    baseline_path = tmp_path / "baseline.tsv"
    cohort_path.write_text(
        "1\t2020_03_20\n2\t2020_02_30\n3\t2020_03_01\n4\t2020_03_01\n"
    )
    baseline_path.write_text(
        "\twatchers\tvisitingwatchers\n1\t45.0\t0\n2\t31\t30\n4\t\t0\n5\t0\t0\n"
    )
    assert collect_sorted_rows(
        loads.load_study_inputs(
            spark, str(cohort_path), str(baseline_path), view="pages"
        )
    ) == [
        (1, date(2020, 3, 20), 45, 0, "ok"),
        (2, None, 31, 30, "bad_date"),
        (3, MARCH, None, None, "no_baseline"),
        (4, MARCH, None, 0, "no_counts"),
        (5, None, 0, 0, "not_in_cohort"),
    ]
    assert collect_sorted_rows(spark.sql("SELECT page_id FROM pages")) == [
        (1,),
        (3,),
        (4,),
    ]


def test_baseline_columns_are_resolved_by_header_name(spark, tmp_path):
    baseline_path = tmp_path / "baseline.tsv"
    baseline_path.write_text("\tvisitingwatchers\ttitle\twatchers\n7\t31\tAny\t45\n")
    assert collect_sorted_rows(
        study_files.read_watchers_tsv(spark, str(baseline_path))
    ) == [(7, 45, 31)]


def test_cohort_and_baseline_files_round_trip(spark, data, tmp_path):
    cohort_df = loads.build_cohort(data["report_lines"], f"{tmp_path}/cohort")
    reloaded_df = filter_valid_cohort(
        study_files.read_cohort_tsv(spark, f"{tmp_path}/cohort/lang=en")
    )
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        cohort_df.filter("lang = 'en'"), *reloaded_df.columns
    )

    baseline_df = loads.build_watcher_baseline(
        data["report_lines"], f"{tmp_path}/baseline"
    )
    reloaded_df = study_files.read_watchers_tsv(spark, f"{tmp_path}/baseline/lang=en")
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        baseline_df.filter("lang = 'en'"), *reloaded_df.columns
    )
    assert read_part_files(tmp_path / "baseline")["lang=en"].startswith(
        "\twatchers\tvisitingwatchers\n"
    )


@pytest.mark.parametrize(
    ("open_table", "merge", "initial"),
    [
        (upserts.page_lookup, upserts.merge_page_info, "page_info"),
        (upserts.revision_table, upserts.merge_revisions, "page_revisions"),
    ],
)
def test_merge_is_idempotent(spark, data, tmp_path, open_table, merge, initial):
    first_run_rows, second_run_rows = (
        collect_sorted_rows(
            merge(
                open_table(spark, f"{tmp_path}/table", data[initial]),
                data["api_responses"],
                run_dir,
            )
        )
        for run_dir in (f"{tmp_path}/first", f"{tmp_path}/second")
    )
    assert {row[-1] for row in first_run_rows} == {"inserted", "updated", "kept"}
    assert second_run_rows == [(*row[:-1], "kept") for row in first_run_rows]
    rejected_bodies = {
        body
        for (body,) in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/first/rejected"), "body"
        )
    }
    assert rejected_bodies and rejected_bodies <= set(BROKEN_BODIES)


def test_cohort_upsert_keeps_earliest_date(spark, tmp_path):
    initial_df = create_df(
        spark, "study_cohort", [(1, "2020_03_01"), (2, "2020_05_01"), (3, "soon")]
    )
    cohort_table = upserts.get_or_create_cohort_table(spark, str(tmp_path), initial_df)
    reports_df = create_df(
        spark,
        "page_id BIGINT, dt DATE",
        [(1, MARCH), (2, MARCH), (4, MAY), (None, MAY)],
    )
    for origin in ("first", "repeat"):
        upserts.merge_appearances(cohort_table, reports_df, origin)
    assert collect_sorted_rows(cohort_table.read()) == [
        (1, MARCH, "cohort"),
        (2, MARCH, "first"),
        (4, MAY, "first"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected/*"), "page_id"
    ) == [(3,)]
