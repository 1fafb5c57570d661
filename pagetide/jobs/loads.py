"""Jobs that load raw lines and API responses into typed tables.

Each job writes both its valid and its rejected records to `folder`, so that nothing is dropped
silently, and returns the valid rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from pagetide import storage
from pagetide.operators import cohorts, page_history, protections
from pagetide.policy import STUDY_LANG
from pagetide.sources import dumps, report_files, responses, study_files

log = logging.getLogger(__name__)

COHORT_VIEW = "valid_cohort"


def load_report_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse report lines and write them to `folder/rows`, partitioned by date and language.

    Malformed lines are written to `folder/rejected`.
    """
    parsed = report_files.parse_valid_lines(lines).withColumnRenamed(
        "dt", "report_date"
    )
    partition_cols = ["report_date", "lang"]
    saved, _ = storage.run_concurrently(
        lines.sparkSession,
        lambda: storage.save(
            parsed.hint("rebalance", *partition_cols), f"{folder}/rows", partition_cols
        ),
        lambda: storage.save(
            report_files.filter_rejected_lines(lines), f"{folder}/rejected"
        ),
    )
    # Empty partition values are read back as null. A line's language is never null, so restore "".
    return saved.fillna({"lang": ""})


def load_restriction_dump(lines: DataFrame, folder: str) -> DataFrame:
    """Parse dump tuples and write them to `folder/tuples`, partitioned by snapshot date.

    Malformed lines are written to `folder/rejected`. To load dump files, read `lines` with
    `pagetide.sources.dumps.read_sql_dump`.
    """
    saved, _ = storage.run_concurrently(
        lines.sparkSession,
        lambda: storage.save(
            dumps.dump_tuples(lines), f"{folder}/tuples", ["snapshot_date"]
        ),
        lambda: storage.save(
            dumps.filter_rejected_dump_lines(lines), f"{folder}/rejected"
        ),
    )
    return saved


def load_page_info(api_responses: DataFrame, folder: str) -> DataFrame:
    """Write the latest response for each page to `folder/pages`.

    Unparseable responses are written to `folder/rejected`.
    """
    parsed_responses = responses.parse_bodies(
        responses.filter_info_responses(api_responses)
    )
    tables = {
        "pages": responses.flatten_page_info(parsed_responses),
        "rejected": responses.filter_rejected_responses(parsed_responses),
    }
    return storage.save_all(folder, tables)["pages"]


def load_page_history(
    lines: DataFrame, page_info: DataFrame, api_responses: DataFrame, folder: str
) -> DataFrame:
    """Write the version history of each page's title and watcher counts to `folder/versions`.

    Malformed report lines are written to `folder/rejected_lines`, and unparseable responses to
    `folder/rejected_responses`.
    """
    parsed_responses = responses.parse_bodies(
        responses.filter_info_responses(api_responses)
    )
    observations = page_history.build_observations(
        report_files.parse_valid_lines(lines),
        page_info,
        responses.extract_page_info_entries(parsed_responses),
    )
    with storage.scratch(lines.sparkSession) as checkpoint:
        tables = {
            "versions": page_history.build_page_versions(checkpoint(observations)),
            "rejected_lines": report_files.filter_rejected_lines(lines),
            "rejected_responses": responses.filter_rejected_responses(parsed_responses),
        }
        return storage.save_all(folder, tables)["versions"]


def load_revisions(
    api_responses: DataFrame, folder: str, lang: str = STUDY_LANG
) -> DataFrame:
    """Write revisions to `folder/revisions` and unparseable responses to `folder/rejected`."""
    parsed_responses = responses.parse_bodies(
        responses.filter_revision_responses(api_responses, lang)
    )
    tables = {
        "revisions": responses.flatten_revisions(parsed_responses),
        "rejected": responses.filter_rejected_responses(parsed_responses),
    }
    return storage.save_all(folder, tables)["revisions"]


def load_protection_intervals(change_log: DataFrame, folder: str) -> DataFrame:
    """Write protection intervals to `folder/intervals` and invalid events to `folder/rejected`."""
    tables = {
        "intervals": protections.build_level_intervals(
            protections.filter_valid_changes(change_log)
        ),
        "rejected": protections.filter_rejected_changes(change_log),
    }
    return storage.save_all(folder, tables)["intervals"]


def load_study_inputs(
    spark: SparkSession, cohort_path: str, baseline_path: str, view: str = COHORT_VIEW
) -> DataFrame:
    """Reconcile a cohort file with a baseline file by page.

    Cohort rows with a valid date are registered as the temporary view `view`. Lines without a
    page id are skipped with a warning.
    """
    raw_cohort = study_files.read_cohort_tsv(spark, cohort_path)
    if malformed_count := raw_cohort.filter("page_id IS NULL").count():
        log.warning("%d lines of %s have no page id", malformed_count, cohort_path)
    cohort = raw_cohort.filter("page_id IS NOT NULL")
    cohorts.filter_valid_cohort(cohort).createOrReplaceTempView(view)
    return cohorts.check_study_inputs(
        cohort, study_files.read_watchers_tsv(spark, baseline_path)
    )


def build_cohort(lines: DataFrame, folder: str) -> DataFrame:
    """Build each language's cohort from historical report lines and write it as TSV."""
    cohort = storage.materialize(
        cohorts.get_first_appearances(report_files.parse_valid_lines(lines))
    )
    study_files.write_cohort_tsv(cohort, folder)
    return cohort


def build_watcher_baseline(lines: DataFrame, folder: str) -> DataFrame:
    """Build each language's watcher baseline from historical report lines and write it as TSV."""
    baseline = storage.materialize(
        cohorts.get_baseline_watchers(report_files.parse_valid_lines(lines))
    )
    study_files.write_watchers_tsv(baseline, folder)
    return baseline
