"""Tests for the daily jobs: argument validation, partition overwrites and resuming runs."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from pagetide.arguments import parse_days, parse_langs, yesterday
from pagetide.jobs import daily
from pagetide.operators import report
from pagetide.sources.daily_table import DailyTable
from pagetide.sources.ledger import RunLedger
from pagetide.sources.report_files import (
    HEADER_LINE,
    read_report_files,
    read_report_tsv,
)
from pagetide.sources.schemas import TABLE_SCHEMAS
from pagetide.sources.tables import get_table_date_range, list_table_days
from tests.support import read_part_files, create_df, collect_sorted_rows, utc

FEB_28 = date(2020, 2, 28)
FEB_29 = date(2020, 2, 29)
MAR_1 = date(2020, 3, 1)


def requests(
    day: date, count: int, page=1, method="desktop", lang="en", site="reddit.com"
) -> list:
    timestamp = utc(str(day))
    request = (
        page,
        timestamp,
        f"https://{site}/",
        "external",
        (lang, "encyclopedia"),
        0,
        method,
        "user",
    )
    return [(*request, True, timestamp, day.year, day.month, day.day)] * count


def make_history_row(day: date, views: int, page=1, lang="en") -> tuple:
    return ("Reddit", lang, page, views, 0, None, day.year, day.month, day.day)


def make_traffic_inputs(
    spark, request_rows: list, hourly_rows: list = ()
) -> daily.TrafficInputs:
    return daily.TrafficInputs(
        create_df(spark, "request_log", request_rows),
        create_df(spark, "hourly_views", hourly_rows),
    )


def create_page_info_df(spark, *titles: str | None):
    rows = [
        (page_id, "en", title, 45, None, utc("2020-03-01"))
        for page_id, title in enumerate(titles, 1)
    ]
    return create_df(spark, "page_info", rows)


def list_part_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


@pytest.fixture
def table(spark, tmp_path) -> DailyTable:
    return DailyTable(spark, f"daily_{uuid4().hex}", str(tmp_path / "table"))


class TestArguments:
    def test_days_default_to_yesterday(self):
        assert parse_days(None) == [yesterday()]

    def test_single_string_parses_as_one_language_or_day(self):
        assert parse_langs("en") == ["en"]
        assert parse_days("2020-02-29") == [FEB_29]

    def test_invalid_arguments_raise_before_writing(self, spark, table, tmp_path):
        empty_inputs = make_traffic_inputs(spark, [])
        page_info_df = create_page_info_df(spark)
        output_dir = str(tmp_path)
        history_df = create_df(spark, "referral_history", [])
        with pytest.raises(ValueError, match="not a real date"):
            daily.extract_days(empty_inputs, table, "2021-02-29")
        with pytest.raises(ValueError, match="not a real date"):
            daily.render_report_lines(
                create_df(spark, "report_lines", []), output_dir, "2020-13-01"
            )
        with pytest.raises(ValueError, match="below the floor"):
            daily.run_daily(
                empty_inputs,
                page_info_df,
                table,
                output_dir,
                FEB_29,
                privacy_threshold=499,
            )
        with pytest.raises(ValueError, match="below the floor"):
            daily.export_reports(
                history_df, page_info_df, output_dir, FEB_29, privacy_threshold=499
            )
        with pytest.raises(FileNotFoundError):
            daily.export_reports(
                history_df, page_info_df, f"{output_dir}/absent", FEB_29
            )
        with pytest.raises(FileNotFoundError, match="2020-02-29"):
            daily.render_report_files(
                spark, output_dir, f"{output_dir}/pages", FEB_29, "en"
            )
        with pytest.raises(ValueError, match="after the last day"):
            daily.backfill(empty_inputs, table, f"{output_dir}/ledger", MAR_1, FEB_28)
        assert not list(tmp_path.iterdir())
        assert not spark.catalog.tableExists(table.name)


class TestExtract:
    def test_threshold_is_exclusive_and_counts_all_access_methods(self, spark, table):
        request_rows = requests(FEB_29, 100, page=1) + requests(
            FEB_29, 101, page=2, site="t.co"
        )
        for count, method in [(40, "desktop"), (30, "mobile web"), (31, None)]:
            request_rows += requests(FEB_29, count, page=2, method=method)
        hourly_rows = [
            (2, "en.encyclopedia", 0, "user", views, 2020, 2, 29, 5)
            for views in (700, 800)
        ]
        daily.extract_days(
            make_traffic_inputs(spark, request_rows, hourly_rows), table, FEB_29, "en"
        )
        assert collect_sorted_rows(table.read()) == [
            ("Reddit", "en", 2, 40, 30, 1500, 2020, 2, 29),
            ("Twitter", "en", 2, 101, 0, 1500, 2020, 2, 29),
        ]

    def test_table_is_partitioned_by_date_and_has_column_comments(self, spark, table):
        table.create()
        columns = spark.catalog.listColumns(table.name)
        assert [column.name for column in columns if column.isPartition] == [
            "year",
            "month",
            "day",
        ]
        assert all(column.description for column in columns)

    def test_rerun_overwrites_only_requested_partitions(self, spark, table):
        existing_rows = [
            make_history_row(FEB_28, 700),
            make_history_row(FEB_29, 700, lang="de"),
            make_history_row(MAR_1, 700),
        ]
        table.overwrite_days(
            create_df(spark, "referral_history", existing_rows), [FEB_28, FEB_29, MAR_1]
        )
        march_files = list_part_files(f"{table.location}/year=2020/month=3")
        request_rows = (
            requests(FEB_29, 150)
            + requests(FEB_29, 150, lang="de")
            + requests(MAR_1, 150)
        )
        for _ in range(2):
            daily.extract_days(
                make_traffic_inputs(spark, request_rows),
                table,
                [FEB_29, FEB_28],
                langs="en",
            )
            assert collect_sorted_rows(table.read()) == [
                make_history_row(FEB_29, 150),
                make_history_row(MAR_1, 700),
            ]
        assert list_part_files(f"{table.location}/year=2020/month=3") == march_files

    def test_preserves_other_partitions_of_preexisting_table(self, spark):
        table = DailyTable(spark, f"daily_{uuid4().hex}")
        history_df = create_df(
            spark, "referral_history", [make_history_row(FEB_28, 700)]
        )
        history_df.write.partitionBy("year", "month", "day").saveAsTable(table.name)
        daily.extract_days(
            make_traffic_inputs(spark, requests(FEB_29, 150)), table, FEB_29
        )
        assert collect_sorted_rows(table.read()) == [
            make_history_row(FEB_29, 150),
            make_history_row(FEB_28, 700),
        ]

    def test_prunes_request_log_partitions(self, spark, table, tmp_path):
        log_dir = tmp_path / "log"
        log_df = create_df(
            spark, "request_log", requests(FEB_28, 101) + requests(FEB_29, 101)
        )
        log_df.write.partitionBy("year", "month", "day").parquet(str(log_dir))
        for path in list_part_files(log_dir / "year=2020/month=2/day=28"):
            path.write_text("corrupted on purpose for this test")
        partitioned_df = spark.read.schema(TABLE_SCHEMAS["request_log"]).parquet(
            str(log_dir)
        )
        inputs = daily.TrafficInputs(
            partitioned_df, create_df(spark, "hourly_views", [])
        )
        daily.extract_days(inputs, table, FEB_29)
        assert collect_sorted_rows(table.read()) == [make_history_row(FEB_29, 101)]

    def test_lists_partition_dates_without_full_scan(self, spark, tmp_path):
        log_dir = tmp_path / "request_log.parquet"
        log_df = create_df(
            spark, "request_log", requests(FEB_28, 5) + requests(MAR_1, 5)
        )
        log_df.coalesce(1).write.partitionBy("year", "month", "day").parquet(
            str(log_dir)
        )
        for path in list_part_files(log_dir):
            path.with_name("part-later.parquet").write_text(
                "corrupted on purpose for this test"
            )
        empty_df = log_df.drop("year", "month", "day").limit(0)
        empty_df.write.parquet(str(log_dir / "year=2020/month=2/day=29"))
        assert list_table_days(spark, str(tmp_path), "request_log") == [FEB_28, MAR_1]
        assert get_table_date_range(spark, str(tmp_path), "request_log") == [
            FEB_28,
            FEB_29,
            MAR_1,
        ]


class TestExport:
    def test_suppresses_counts_at_or_below_privacy_threshold(self, spark, tmp_path):
        rows = [
            make_history_row(FEB_29, 500, 1),
            make_history_row(FEB_29, 501, 2),
            make_history_row(FEB_28, 900, 3),
        ]
        rows += [make_history_row(MAR_1, 600, page_id) for page_id in (1, 2, 3)] + [
            make_history_row(MAR_1, 500, 4)
        ]
        history_df = create_df(spark, "referral_history", rows)
        daily.export_reports(
            history_df, create_page_info_df(spark, 'A "B"', None), str(tmp_path), MAR_1
        )
        assert read_part_files(tmp_path) == {
            "dt=2020-03-01/lang=en": f"{HEADER_LINE}\n"
            'Reddit\t1\t600\t0\t\t45\t0\t"A ""B"""\n'
            "Reddit\t2\t600\t501\t\t45\t0\t--\n"
            "Reddit\t3\t600\t0\t\t\t\t\n"
        }

    def test_rerun_with_no_rows_clears_only_requested_report(self, spark, tmp_path):
        rows = [
            make_history_row(day, 600, lang=lang)
            for day in (FEB_29, MAR_1)
            for lang in ("en", "de")
        ]
        history_df = create_df(spark, "referral_history", rows)
        output_dir = str(tmp_path)
        daily.export_reports(
            history_df, create_page_info_df(spark), output_dir, [FEB_29, MAR_1]
        )
        original_reports = read_part_files(tmp_path)
        daily.export_reports(
            history_df,
            create_page_info_df(spark),
            output_dir,
            MAR_1,
            "de",
            privacy_threshold=600,
        )
        assert read_part_files(tmp_path) == original_reports | {
            "dt=2020-03-01/lang=de": f"{HEADER_LINE}\n"
        }

    def test_rerun_clears_stale_rows_for_removed_language(self, spark, tmp_path):
        for lang in ("de", "en"):
            history_df = create_df(
                spark, "referral_history", [make_history_row(MAR_1, 600, lang=lang)]
            )
            daily.export_reports(
                history_df, create_page_info_df(spark), str(tmp_path), MAR_1
            )
        assert collect_sorted_rows(
            read_report_tsv(spark, str(tmp_path), [MAR_1]), "lang"
        ) == [("en",)]

    @pytest.mark.usefixtures("tiny_limits")
    def test_titles_with_special_characters_round_trip_across_part_files(
        self, spark, tmp_path
    ):
        tokens = ['"', "\\", "\t", "\n", "\r", " ", "#", "\0", "﻿", "é", "😀", "NaN"]
        titles = [
            a + b + c for a in tokens for b in ["", *tokens] for c in ["", *tokens]
        ]
        rows = [
            make_history_row(MAR_1, 600, page_id)
            for page_id in range(1, len(titles) + 1)
        ]
        history_df = create_df(spark, "referral_history", rows)
        daily.export_reports(
            history_df, create_page_info_df(spark, *titles), str(tmp_path), MAR_1
        )
        assert len(list_part_files(tmp_path)) > 1
        exported_df = read_report_tsv(spark, str(tmp_path), [MAR_1])
        assert collect_sorted_rows(exported_df, "page_id", "page_title") == list(
            enumerate(titles, 1)
        )


class TestRender:
    def test_page_layout(self, spark, tmp_path):
        lines = [
            HEADER_LINE,
            "Reddit\t1\t600.0\t0\t\t45\t0\tA|B",
            "made-up broken line",
        ]
        rows = [(line_no, MAR_1, "en", line) for line_no, line in enumerate(lines)]
        daily.render_report_lines(
            create_df(spark, "report_lines", rows), str(tmp_path), MAR_1
        )
        assert read_part_files(tmp_path / "pages")[
            "dt=2020-03-01/lang=en"
        ].splitlines() == [
            "== Top articles by platform traffic on 2020-03-01 ==",
            "Last updated on ~~~~~",
            "",
            '{| class="wikitable sortable"',
            *("!Rank", "!Platform", "!Article"),
            *("!Platform traffic 03-01", "!Platform traffic 02-29"),
            *("!All traffic 03-01", "!Watchers", "!Visiting watchers"),
            *(
                "|-",
                "|1",
                "|Reddit",
                "|[[w:A|B|A|B]]",
                "|600",
                "|< 500",
                "|",
                "|45",
                "|< 30",
            ),
            "|}",
        ]
        rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
        assert collect_sorted_rows(rejected_df, "line_no", "reason") == [
            (2, "field_count")
        ]

    @pytest.mark.parametrize("count", [0, 3, 7])
    def test_rendered_page_is_independent_of_section_size(self, spark, count):
        history_df = create_df(
            spark,
            "referral_history",
            [make_history_row(MAR_1, 600, page_id) for page_id in range(count)],
        )
        entries_df = report.build_report_entries(
            report.build_daily_report(history_df, create_page_info_df(spark))
        )
        reports_df = create_df(spark, "dt DATE, lang STRING", [(MAR_1, "en")])
        unsplit_df, split_df = (
            report.render_sections(entries_df, reports_df, section_size)
            for section_size in (100, 3)
        )
        assert collect_sorted_rows(
            report.render_reports(split_df)
        ) == collect_sorted_rows(report.render_reports(unsplit_df))


class TestResume:
    @pytest.mark.parametrize("stage", ["export_reports", "render_report_files"])
    def test_restart_completes_interrupted_redo(
        self, spark, table, tmp_path, monkeypatch, stage
    ):
        def run(views: int, **options: bool) -> None:
            inputs = make_traffic_inputs(spark, requests(MAR_1, views))
            daily.run_daily(
                inputs,
                create_page_info_df(spark, "Title"),
                table,
                str(tmp_path),
                MAR_1,
                **options,
            )

        def interrupt(*_: object) -> None:
            raise InterruptedError

        run(600)
        original_pages = read_part_files(tmp_path / "pages")
        with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
            patcher.setattr(daily, stage, interrupt)
            run(700, redo=True)
        extracted_files = list_part_files(table.location)
        run(700)
        assert list_part_files(table.location) == extracted_files
        assert read_part_files(tmp_path / "pages") == {
            partition: page.replace("|600", "|700")
            for partition, page in original_pages.items()
        }
        assert read_part_files(tmp_path / "pages") != original_pages
        output_files = list_part_files(tmp_path)
        run(700)
        assert list_part_files(tmp_path) == output_files

    def test_run_returns_only_newly_published_entries(self, spark, table, tmp_path):
        inputs = make_traffic_inputs(
            spark, requests(FEB_29, 600) + requests(MAR_1, 700)
        )

        def run(*days: date) -> list[tuple]:
            entries_df = daily.run_daily(
                inputs, create_page_info_df(spark, "Title"), table, str(tmp_path), days
            )
            return collect_sorted_rows(
                entries_df, "dt", "rank", "sviews", "sviewsyesterday"
            )

        assert run(FEB_29) == [(FEB_29, 1, 600, "< 500")]
        assert run(FEB_29, MAR_1) == [(MAR_1, 1, 700, "600")]
        assert run(FEB_29, MAR_1) == []

    def test_backfill_skips_completed_days_and_reprocesses_unrecorded_days(
        self, spark, table, tmp_path
    ):
        inputs = make_traffic_inputs(
            spark, requests(FEB_28, 101) + requests(MAR_1, 103)
        )
        ledger_path = f"{tmp_path}/ledger"
        assert daily.backfill(
            inputs, table, ledger_path, FEB_28, MAR_1, stop_after=1
        ) == [FEB_28]
        partial_write_df = create_df(
            spark,
            "referral_history",
            [make_history_row(FEB_29, 999), make_history_row(MAR_1, 999)],
        )
        table.overwrite_days(partial_write_df, [FEB_29, MAR_1])

        reopened_table = DailyTable(spark, f"{table.name}_again", table.location)
        resumed_days = daily.backfill(
            inputs, reopened_table, ledger_path, FEB_28, MAR_1, days_per_step=1
        )
        assert resumed_days == [FEB_29, MAR_1]
        assert collect_sorted_rows(reopened_table.read()) == [
            make_history_row(FEB_28, 101),
            make_history_row(MAR_1, 103),
        ]
        output_files = list_part_files(tmp_path)
        assert daily.backfill(inputs, reopened_table, ledger_path, FEB_28, MAR_1) == []
        assert list_part_files(tmp_path) == output_files
        runs = collect_sorted_rows(
            RunLedger(spark, ledger_path).entries(), "dt", "run_no"
        )
        assert runs == [(FEB_28, 1), (FEB_29, 2), (MAR_1, 2)]

    def test_changed_settings_require_redo(self, spark, table, tmp_path):
        def run(**options: object) -> None:
            inputs = make_traffic_inputs(spark, requests(MAR_1, 600))
            daily.run_daily(
                inputs,
                create_page_info_df(spark, "Title"),
                table,
                str(tmp_path),
                MAR_1,
                **options,
            )

        run()
        for overrides in (
            {"privacy_threshold": 700},
            {"retention_threshold": 5},
            {"langs": ["de"]},
        ):
            with pytest.raises(ValueError, match="with the settings"):
                run(**overrides)
        run(privacy_threshold=700, redo=True)
        run(privacy_threshold=700)
        assert "Title" not in str(read_part_files(tmp_path / "pages"))


def test_renders_flat_report_file_and_clears_rejects_once_corrected(spark, tmp_path):
    report_path = tmp_path / "views_2020_03_01.tsv"
    output_dir = str(tmp_path / "out")
    for extra_line, expected_rejects in ("broken\n", 1), ("", 0):
        report_path.write_text(
            f"{HEADER_LINE}\nReddit\t1\t600\t0\t900\t45\t0\tTitle\n{extra_line}"
        )
        lines_df = read_report_files(spark, str(report_path), "en")
        sections_df = daily.render_report_lines(lines_df, output_dir, MAR_1).sections
        [(day, lang, text)] = collect_sorted_rows(sections_df, "dt", "lang", "text")
        assert (day, lang, "[[w:Title|Title]]" in text) == (MAR_1, "en", True)
        assert spark.read.parquet(f"{output_dir}/rejected").count() == expected_rejects
