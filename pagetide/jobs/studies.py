"""The three before-and-after studies: edits, protections and watchers.

Each study saves its intermediate tables in `folder` and returns its main result table. Existing
output is never overwritten, so use a separate folder for each run. The studies have no control
group, so their results describe what followed a report, not what it caused.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.functions.dates import Span, cohort_date
from pagetide.jobs import loads
from pagetide.operators import (
    cohorts,
    edits,
    protection_outcomes,
    protections,
    watchers,
)
from pagetide.operators.bootstrap import Bootstrap, estimate_metrics
from pagetide.operators.revisions import find_history_order_violations
from pagetide.operators.skew import add_row_numbers
from pagetide.policy import STUDY_LANG, ProtectionScope
from pagetide.sources import dumps, study_files, wide_snapshots

log = logging.getLogger(__name__)


def export_study_tables(
    cohort: DataFrame | str,
    revisions: DataFrame,
    folder: str,
    window: Span = edits.STUDY_WINDOW,
) -> DataFrame:
    """Save the `anchors` and nested `histories` tables for the cohort, and return `histories`.

    `cohort` is a DataFrame of raw cohort rows or the path to a cohort file.
    """
    raw_cohort = _resolve_raw_cohort(revisions.sparkSession, cohort)
    windows = edits.EditWindows(cohorts.filter_valid_cohort(raw_cohort), revisions)
    anchors = windows.window_anchors(window)
    tables = {
        "rejected_cohort": cohorts.rejected_cohort(raw_cohort),
        "anchors": edits.build_anchor_table(anchors),
        "histories": edits.build_history_table(
            anchors, windows.history_between(anchors)
        ),
    }
    return storage.save_all(folder, tables)["histories"]


def export_study_files(
    cohort: DataFrame | str,
    revisions: DataFrame,
    folder: str,
    window: Span = edits.STUDY_WINDOW,
) -> str:
    """Like `export_study_tables`, but write TSV files and return the path to the histories.

    A page has the same row number in both tables. The returned path can be passed to
    `count_saved_histories`.
    """
    spark = revisions.sparkSession
    raw_cohort = _resolve_raw_cohort(spark, cohort)
    windows = edits.EditWindows(cohorts.filter_valid_cohort(raw_cohort), revisions)
    anchors = windows.window_anchors(window)
    nested_histories = edits.build_history_table(
        anchors, windows.history_between(anchors)
    )
    with storage.scratch(spark) as checkpoint:
        numbered_anchors = checkpoint(
            add_row_numbers(edits.build_anchor_table(anchors), "page_id", "row_no")
        )
        histories = numbered_anchors.join(
            nested_histories.select("page_id", "history"), "page_id"
        )
        storage.run_concurrently(
            spark,
            lambda: storage.save(
                cohorts.rejected_cohort(raw_cohort), f"{folder}/rejected_cohort"
            ),
            lambda: study_files.write_anchor_tsv(numbered_anchors, f"{folder}/anchors"),
            lambda: study_files.write_history_tsv(histories, f"{folder}/histories"),
        )
    return f"{folder}/histories"


def count_saved_histories(spark: SparkSession, path: str) -> DataFrame:
    """Count edits and reverts per row of saved history files without reading the revision table."""
    histories = storage.materialize(study_files.read_history_tsv(spark, path))
    with_parsed_dates = histories.withColumn(
        "first_date", cohort_date(F.col("first_date"))
    )
    counts = edits.count_edits_from_histories(with_parsed_dates).drop("first_date")
    page_metadata = histories.drop("history")
    return page_metadata.join(counts, "page_id").select(
        *page_metadata.columns, *edits.EDIT_METRICS
    )


def export_snapshots(
    cohort: DataFrame | str, dump_lines: DataFrame, folder: str
) -> DataFrame:
    """Save the cohort's protection snapshots in wide format and return them unpivoted.

    Writes one table per dump under `folder/snapshots`, named by dump date, with one column per
    protection type.
    """
    spark = dump_lines.sparkSession
    raw_cohort = _resolve_raw_cohort(spark, cohort)
    levels = protections.get_snapshot_levels(
        dumps.dump_tuples(dump_lines), cohorts.filter_valid_cohort(raw_cohort)
    )
    storage.save(cohorts.rejected_cohort(raw_cohort), f"{folder}/rejected_cohort")
    saved_levels = storage.save(levels, f"{folder}/levels", ["snapshot_date"])
    wide_snapshots.write_wide_snapshots(saved_levels, f"{folder}/snapshots")
    return wide_snapshots.read_unpivoted_snapshots(spark, f"{folder}/snapshots")


def edit_study(
    cohort: DataFrame | str,
    revisions: DataFrame,
    folder: str,
    window: Span = edits.STUDY_WINDOW,
    bootstrap: Bootstrap = Bootstrap(),
) -> DataFrame:
    """Estimate mean edits and reverts in the window before and after the first report.

    Saves each page's `anchors`, sorted `history` rows and `counts`. Revisions whose timestamps
    are inconsistent with their id order are listed in `order_violations` but do not fail the job.
    """
    raw_cohort = _resolve_raw_cohort(revisions.sparkSession, cohort)
    windows = edits.EditWindows(cohorts.filter_valid_cohort(raw_cohort), revisions)
    anchors = windows.window_anchors(window)
    rebalanced = windows.history_between(anchors).hint("rebalance", "page_id")
    history = storage.save(
        rebalanced.sortWithinPartitions("page_id", "rev_id"), f"{folder}/history"
    )
    tables = {
        "rejected_cohort": cohorts.rejected_cohort(raw_cohort),
        "anchors": edits.build_anchor_table(anchors),
        "counts": windows.counts_before_after(anchors, history),
        "order_violations": find_history_order_violations(history).filter(
            "problem = 'time_backwards'"
        ),
    }
    saved = storage.save_all(folder, tables)
    if not saved["order_violations"].isEmpty():
        log.warning(
            "some histories run backwards in time; see the study's table order_violations"
        )
    estimates = estimate_metrics(saved["counts"], edits.EDIT_METRICS, bootstrap)
    return storage.save(estimates, f"{folder}/estimates")


def protection_study(
    cohort: DataFrame | str,
    dump_lines: DataFrame,
    change_log: DataFrame,
    folder: str,
    scope: ProtectionScope = ProtectionScope(),
) -> DataFrame:
    """Count the cohort pages whose protections increased, decreased or stayed the same.

    Also saves `level_counts` for both dumps, per-page `states` and `page_directions`,
    `state_frequencies` and `change_signatures`. `cohort` is a DataFrame of raw cohort rows or the
    path to a cohort file.
    """
    raw_cohort = _resolve_raw_cohort(dump_lines.sparkSession, cohort)
    valid_cohort = cohorts.filter_valid_cohort(raw_cohort)
    restrictions = loads.load_restriction_dump(dump_lines, f"{folder}/dump")
    levels = protections.get_snapshot_levels(restrictions, valid_cohort)
    changes = protections.filter_valid_changes(
        protections.scope_change_log(change_log, scope)
    )
    initial_levels = levels.filter(F.col("snapshot_date") == scope.start)
    states = storage.materialize(
        protections.replay_states(valid_cohort, initial_levels, changes)
    )
    tables = {
        "rejected_cohort": cohorts.rejected_cohort(raw_cohort),
        "level_counts": protections.level_counts(levels),
        "states": protection_outcomes.describe_states(states),
        "page_directions": protection_outcomes.classify_protection_direction(states),
        "state_frequencies": protection_outcomes.state_frequencies(
            states, valid_cohort
        ),
        "change_signatures": protection_outcomes.change_signatures(
            states, valid_cohort
        ),
        "directions": protection_outcomes.count_protection_directions(states),
    }
    return storage.save_all(folder, tables)["directions"]


def watcher_study(
    baseline: DataFrame | str,
    api_responses: DataFrame,
    folder: str,
    lang: str = STUDY_LANG,
    bootstrap: Bootstrap = Bootstrap(),
) -> DataFrame:
    """Estimate the mean change in watchers and visiting watchers since the first report.

    Saves per-page `deltas`. `baseline` is a DataFrame of the counts at the first report or the
    path to a baseline file. Pages without current counts are excluded from the means.
    """
    if isinstance(baseline, str):
        baseline = study_files.read_watchers_tsv(api_responses.sparkSession, baseline)
    pages = loads.load_page_info(
        api_responses.filter(F.col("lang") == lang), f"{folder}/responses"
    )
    deltas = storage.save(
        watchers.watcher_deltas(baseline, pages, lang), f"{folder}/deltas"
    )
    return storage.save(
        watchers.estimate_watcher_change(deltas, bootstrap), f"{folder}/estimates"
    )


def _resolve_raw_cohort(spark: SparkSession, cohort: DataFrame | str) -> DataFrame:
    return (
        study_files.read_cohort_tsv(spark, cohort)
        if isinstance(cohort, str)
        else cohort
    )
