"""Test that every job can be run from the CLI."""

import pytest

from pagetide.cli import main
from tests.support import read_part_files

pytestmark = pytest.mark.usefixtures("spark")


def test_individual_stages_match_full_run_output(sample_dir, tmp_path):
    report_args = "--day 2020-05-31 --last-day 2020-06-01 --langs en de"
    staged_dir = tmp_path / "staged"
    full_run_dir = tmp_path / "whole"
    (staged_dir / "reports").mkdir(parents=True)
    full_run_dir.mkdir()
    source_args = f"--data {sample_dir} --table cli_staged --location {tmp_path}/table"
    for command in [
        f"backfill {source_args} {report_args} --ledger {tmp_path}/ledger --stop-after 1",
        f"extract {source_args} --day 2020-06-01",
        f"export {source_args} {report_args} --folder {staged_dir}/reports",
        f"render {report_args} --reports {staged_dir}/reports --folder {staged_dir}/pages",
        f"run --data {sample_dir} --table cli_whole {report_args} --folder {full_run_dir}",
    ]:
        main(command.split())
    assert len(read_part_files(full_run_dir / "pages")) == 4
    assert "\n|1\n" in read_part_files(full_run_dir / "pages")["dt=2020-06-01/lang=en"]
    for subdir in ("reports", "pages"):
        assert read_part_files(staged_dir / subdir) == read_part_files(
            full_run_dir / subdir
        )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("edit-study --window-days 7 --resamples 50 --folder", "reverts_after"),
        ("protection-study --folder", "increased"),
        ("watcher-study --alpha 0.1 --folder", "visitingwatchers"),
        ("evaluate --seed 7 --folder", "direction"),
        ("export-snapshots --folder", "pr_level"),
        ("page-history --folder", "valid_from"),
        ("query --name report_turnover --output", "dropped_pages"),
    ],
)
def test_command_writes_and_prints_result(sample_dir, tmp_path, capsys, command, shown):
    main([*command.split(), f"{tmp_path}/out", "--data", sample_dir])
    assert shown in capsys.readouterr().out
    assert list(tmp_path.rglob("*.parquet"))


def test_count_histories_reads_exported_histories(sample_dir, tmp_path, capsys):
    main(f"export-histories --data {sample_dir} --folder {tmp_path}".split())
    main(f"count-histories --histories {tmp_path}/histories".split())
    assert "reverts_after" in capsys.readouterr().out


def test_imports_archive_and_single_report_file(tmp_path):
    path = tmp_path / "archive" / "en" / "report_2020_04_01.tsv"
    path.parent.mkdir(parents=True)
    path.write_text("Chirp\t1\t600\t0\t900\t40\t30\tTide\n")
    main(f"import-archive --archive {tmp_path}/archive --folder {tmp_path}".split())
    main(
        f"import-file --file {path} --day 2020-04-02 --lang de --folder {tmp_path}".split()
    )
    assert list(read_part_files(tmp_path / "pages")) == [
        "dt=2020-04-01/lang=en",
        "dt=2020-04-02/lang=de",
    ]


def test_rejects_invalid_date(capsys):
    with pytest.raises(SystemExit):
        main(["extract", "--data", "anywhere", "--table", "any", "--day", "2020-02-30"])
    assert "2020-02-30" in capsys.readouterr().err
