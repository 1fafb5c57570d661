"""Test importing flat report files. All input lines, including malformed ones, are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from pagetide.arguments import yesterday
from pagetide.jobs import archive, daily
from pagetide.session import session_settings
from pagetide.sources.report_files import HEADER_LINE
from pagetide.sources.tables import read_table
from tests.support import read_part_files, collect_sorted_rows

FIRST, SECOND = date(2020, 4, 1), date(2020, 4, 2)


def make_report_line(page_id: int, views: int, title: str = "Tide") -> str:
    return f"Chirp\t{page_id}\t{views}\t0\t9000\t40\t0\t{title}"


def write_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


LINES = [
    HEADER_LINE,
    make_report_line(1, 600, '"Open'),
    "",
    make_report_line(2, 700, " é\\ "),
    make_report_line(1, 600),
    "broken",
]


@pytest.fixture
def imported(spark, tmp_path) -> list[tuple]:
    write_file(tmp_path / "old [1]" / "en" / "report_2020_04_01.tsv", *LINES)
    write_file(tmp_path / "old [1]" / "en" / "2020_04_02.tsv", HEADER_LINE)
    write_file(
        tmp_path / "old [1]" / "de" / "a+b 100%_2020_04_01.tsv",
        make_report_line(3, 800),
    )
    return collect_sorted_rows(
        archive.import_archive(spark, f"{tmp_path}/old [1]", str(tmp_path))
    )


def test_import_preserves_every_line_with_status_and_rank(imported):
    assert [row[3:] for row in imported if row[1:3] == (FIRST, "en")] == [
        (LINES[0], 1, "header", None),
        (LINES[1], 2, "accepted", 2),
        (LINES[2], 3, "rejected", None),
        (LINES[3], 4, "accepted", 1),
        (LINES[4], 5, "accepted", 3),
        (LINES[5], 6, "rejected", None),
    ]
    assert len({line_no for line_no, *_ in imported}) == len(imported) == 8


@pytest.mark.usefixtures("imported")
def test_rendering_stored_lines_reproduces_imported_pages(spark, tmp_path):
    lines_df = read_table(spark, str(tmp_path), "report_lines")
    daily.render_report_lines(lines_df, f"{tmp_path}/again", [FIRST, SECOND])
    assert len(read_part_files(tmp_path / "pages")) == 3
    assert read_part_files(tmp_path / "pages") == read_part_files(
        tmp_path / "again" / "pages"
    )


def test_reimport_overwrites_only_matching_report(spark, tmp_path, imported):
    def import_lines(*lines: str) -> list[tuple]:
        path = write_file(tmp_path / "elsewhere" / "copy {2}.txt", *lines)
        return collect_sorted_rows(
            archive.import_file(spark, path, str(tmp_path), "en", "2020-04-01")
        )

    other_report_rows = [row for row in imported if row[1:3] != (FIRST, "en")]
    assert import_lines(*LINES) == imported
    assert [
        row[3]
        for row in import_lines(make_report_line(9, 900))
        if row not in other_report_rows
    ] == [make_report_line(9, 900)]
    assert import_lines() == other_report_rows
    assert "Tide" not in read_part_files(tmp_path / "pages")["dt=2020-04-01/lang=en"]
    assert "Tide" in read_part_files(tmp_path / "pages")["dt=2020-04-01/lang=de"]


@pytest.mark.usefixtures("tiny_limits")
def test_import_preserves_line_order_across_input_partitions(spark, tmp_path):
    lines = [make_report_line(page_id, 1000 + page_id) for page_id in range(300)]
    path = write_file(tmp_path / "long.tsv", *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        imported_df = archive.import_file(spark, path, str(tmp_path))
    assert collect_sorted_rows(
        imported_df, "file_line", "line", "rank", "report_date"
    ) == [
        (index + 1, line, 300 - index, yesterday()) for index, line in enumerate(lines)
    ]


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        ("report_2020_02_30.tsv", "not a real date"),
        ("report.tsv", "does not end in"),
        ("other_2020_04_01.tsv", "same day and language"),
        ("_2020_04_05.tsv", "hidden file"),
    ],
)
def test_rejects_invalid_archive_before_writing_output(
    spark, tmp_path, name, complaint
):
    for filename in ("report_2020_04_01.tsv", name):
        write_file(tmp_path / "archive" / "en" / filename, make_report_line(1, 600))
    with pytest.raises(ValueError, match=complaint):
        archive.import_archive(spark, f"{tmp_path}/archive", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["archive"]


def test_rejects_missing_file_or_invalid_date(spark, tmp_path):
    path = write_file(tmp_path / "one.tsv", make_report_line(1, 600))
    with pytest.raises(ValueError, match="not a real date"):
        archive.import_file(spark, path, str(tmp_path), day="2020-02-30")
    for import_fn in (archive.import_file, archive.import_archive):
        with pytest.raises(FileNotFoundError):
            import_fn(spark, f"{tmp_path}/absent", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["one.tsv"]
