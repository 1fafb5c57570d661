"""End-to-end evaluation of a reporting period, from raw report lines through all three studies."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.jobs import studies
from pagetide.operators import cohorts
from pagetide.operators.bootstrap import Bootstrap
from pagetide.policy import STUDY_LANG, ProtectionScope
from pagetide.sources import report_files, study_files
from pagetide.sources.stages import StageRunner
from pagetide.sources.tables import read_table

# Columns joined to the edit counts to build the outcomes table, keyed by source table.
_OUTCOME_COLUMNS = {
    "protections/states": ["state_before", "state_after"],
    "protections/page_directions": ["direction"],
    "watchers/deltas": ["watchers_delta", "visitingwatchers_delta"],
}


@dataclass(frozen=True)
class StudyInputs:
    """Raw input tables for an evaluation."""

    report_lines: DataFrame
    page_revisions: DataFrame
    restriction_dump: DataFrame
    restriction_changes: DataFrame
    api_responses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "StudyInputs":
        """Read the five input tables from `data_dir`."""
        return cls(
            *(read_table(spark, data_dir, name) for name in cls.__dataclass_fields__)
        )


def evaluate_reports(
    inputs: StudyInputs,
    folder: str,
    seed: int = Bootstrap.seed,
    lang: str = STUDY_LANG,
    scope: ProtectionScope = ProtectionScope(),
) -> DataFrame:
    """Run the studies on every article reported in `lang` and return the saved outcomes table.

    Each stage writes to a subfolder of `folder`:

    - `cohort`: the `pages` and their `baseline` as TSV files, and the `rejected` lines.
    - `edits`, `protections`, `watchers`: the studies, run concurrently on those files. Each
      contains its summary and rejected input, as described in `pagetide.jobs.studies`.
    - `outcomes`: one row per article, including articles with no match in any other table.

    A rerun skips completed stages, so new inputs require a new folder. Rerunning with a different
    seed, language or scope raises an error.
    """
    spark = inputs.report_lines.sparkSession
    bootstrap = Bootstrap(seed=seed)
    runner = StageRunner(spark, folder, {"seed": seed, "lang": lang, **asdict(scope)})
    cohort_folder = runner.run(
        "cohort", partial(_write_cohort, inputs.report_lines, lang)
    )
    pages_path = f"{cohort_folder}/pages"
    baseline_path = f"{cohort_folder}/baseline"
    protection_tables = inputs.restriction_dump, inputs.restriction_changes
    study_stages = {
        "edits": partial(
            studies.edit_study, pages_path, inputs.page_revisions, bootstrap=bootstrap
        ),
        "protections": partial(
            studies.protection_study, pages_path, *protection_tables, scope=scope
        ),
        "watchers": partial(
            studies.watcher_study,
            baseline_path,
            inputs.api_responses,
            lang=lang,
            bootstrap=bootstrap,
        ),
    }
    storage.run_concurrently(
        spark, *(partial(runner.run, *stage) for stage in study_stages.items())
    )
    return spark.read.parquet(
        runner.run("outcomes", partial(_write_outcomes, spark, folder))
    )


def _write_cohort(lines: DataFrame, lang: str, folder: str) -> None:
    spark = lines.sparkSession
    with storage.scratch(spark) as checkpoint:
        entries = checkpoint(
            report_files.parse_valid_lines(lines.filter(F.col("lang") == lang))
        )
        pages_df = cohorts.get_first_appearances(entries)
        baseline_df = cohorts.get_baseline_watchers(entries)
        storage.run_concurrently(
            spark,
            lambda: study_files.write_cohort_tsv(pages_df, f"{folder}/pages", per=()),
            lambda: study_files.write_watchers_tsv(
                baseline_df, f"{folder}/baseline", per=()
            ),
            lambda: storage.save(
                report_files.filter_rejected_lines(lines), f"{folder}/rejected"
            ),
        )


def _write_outcomes(spark: SparkSession, studies_folder: str, path: str) -> None:
    outcomes_df = spark.read.parquet(f"{studies_folder}/edits/counts")
    for table, columns in _OUTCOME_COLUMNS.items():
        study_df = spark.read.parquet(f"{studies_folder}/{table}").select(
            "page_id", *columns
        )
        outcomes_df = outcomes_df.join(study_df, "page_id", "left")
    outcomes_df.write.parquet(path)
