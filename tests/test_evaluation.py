"""End-to-end test of interrupting and resuming the run from report lines to all three studies."""

from unittest.mock import patch

import pytest

from pagetide.jobs import studies
from pagetide.jobs.evaluation import StudyInputs, evaluate_reports
from pagetide.plans.definitions import build_sql_definition
from tests.comparison import assert_matches_sql
from tests.support import collect_sorted_rows


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, sample_dir, tmp_path
):
    inputs = StudyInputs.read(spark, sample_dir)
    output_dir = str(tmp_path)
    original_edit_study = studies.edit_study

    def interrupt_after_write(*args, **kwargs):
        original_edit_study(*args, **kwargs)
        raise InterruptedError

    def get_completed_stage_mtimes() -> dict:
        stages = ("cohort", "protections", "watchers")
        paths = [
            path for stage in stages for path in (tmp_path / stage).rglob("part-*")
        ]
        return {path: path.stat().st_mtime_ns for path in paths}

    with patch.object(studies, "edit_study", interrupt_after_write), pytest.raises(
        InterruptedError
    ):
        evaluate_reports(inputs, output_dir)
    mtimes_before = get_completed_stage_mtimes()
    assert (
        mtimes_before
        and not (tmp_path / "edits").exists()
        and not (tmp_path / "outcomes").exists()
    )
    with pytest.raises(ValueError, match="settings"):
        evaluate_reports(inputs, output_dir, seed=1)

    outcomes_df = evaluate_reports(inputs, output_dir)
    assert get_completed_stage_mtimes() == mtimes_before
    assert_matches_sql(
        outcomes_df, build_sql_definition("study_run_end_to_end"), sample_dir
    )

    def read_output_rows(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/{table}"), *columns
        )

    for study, suffix in {"edits": "", "watchers": "_delta"}.items():
        for metric, page_count, mean, lower, upper, _ in read_output_rows(
            f"{study}/estimates"
        ):
            expected_df = outcomes_df.selectExpr(
                f"count({metric}{suffix})", f"avg({metric}{suffix})"
            )
            assert (page_count, mean) == pytest.approx(tuple(expected_df.first()))
            assert lower <= mean <= upper
    direction_counts = [
        row
        for row in read_output_rows("protections/directions", "direction", "pages")
        if row[1]
    ]
    assert direction_counts == collect_sorted_rows(
        outcomes_df.groupBy("direction").count()
    )
    for subdir in ("cohort", "protections/dump", "watchers/responses"):
        assert (tmp_path / subdir / "rejected").is_dir()
