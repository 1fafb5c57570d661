"""Queries on the protections and watchers of reported articles."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs import evaluation, loads, studies
from pagetide.operators import protection_outcomes, protections, watchers
from pagetide.operators.edits import EditWindows
from pagetide.operators.report import get_listings
from pagetide.plans.dataset import Dataset
from pagetide.policy import STUDY_LANG
from pagetide.sources import responses
from pagetide.sources.tables import read_table
from pagetide.storage import create_temp_folder


def protection_impact_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort articles whose protection increased, decreased or stayed the same."""
    data = Dataset(spark, data_dir)
    output_dir = create_temp_folder(spark, "protection-study")
    return studies.protection_study(
        data["study_cohort"],
        data["restriction_dump"],
        data["restriction_changes"],
        output_dir,
    )


def cohort_snapshot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return protections per cohort article and dump, except those expired by its first report."""
    data = Dataset(spark, data_dir)
    return protections.build_snapshot_state(
        protections.get_snapshot_levels(data.dump_tuples(), data.cohort())
    )


def snapshot_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a cohort table per dump, pivoted by protection type, and return its cell values."""
    data = Dataset(spark, data_dir)
    output_dir = create_temp_folder(spark, "snapshots")
    return studies.export_snapshots(
        data["study_cohort"], data["restriction_dump"], output_dir
    )


def snapshot_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort articles per protection type and level in each dump."""
    data = Dataset(spark, data_dir)
    return protections.level_counts(
        protections.get_snapshot_levels(data.dump_tuples(), data.cohort())
    )


def protection_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort article's protection state at and after its first report."""
    return protection_outcomes.describe_states(
        Dataset(spark, data_dir).protection_states()
    )


def protection_state_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort articles per combined protection state, at and after their first report."""
    data = Dataset(spark, data_dir)
    return protection_outcomes.state_frequencies(
        data.protection_states(), data.cohort()
    )


def protection_change_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sets of protections added and removed after articles were first reported."""
    data = Dataset(spark, data_dir)
    return protection_outcomes.change_signatures(
        data.protection_states(), data.cohort()
    )


def first_restriction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 100,000 English protection changes since the start dump, by page and time."""
    change_log = read_table(spark, data_dir, "restriction_changes")
    return protections.get_first_n_changes(protections.scope_change_log(change_log))


def protection_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals for each page's protection levels, across all wikis."""
    change_log = read_table(spark, data_dir, "restriction_changes")
    return loads.load_protection_intervals(
        change_log, create_temp_folder(spark, "intervals")
    )


def replay_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replayed change log against the end dump and classify the mismatches."""
    data = Dataset(spark, data_dir)
    return protections.reconcile_replay(data.dump_tuples(), data.study_changes())


def time_to_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from first report to edit protection for cohort articles."""
    data = Dataset(spark, data_dir)
    return protection_outcomes.estimate_time_to_protection(
        data.protection_states(), data.study_changes()
    )


def unguarded_listed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed English articles with few active watchers and no edit protection."""
    data = Dataset(spark, data_dir)
    listings = get_listings(data["referral_history"], [STUDY_LANG])
    return protection_outcomes.find_at_risk_pages(
        listings, data["page_info"], data.start_tuples(), data.study_changes()
    )


def impact_by_protection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cohort articles' edits, reverts and watcher growth by edit protection status."""
    data = Dataset(spark, data_dir)
    edit_counts = EditWindows(data.cohort(), data["page_revisions"]).page_edit_counts()
    return protection_outcomes.summarise_impact_by_status(
        data.protection_states(), edit_counts, data.watcher_deltas()
    )


def watcher_impact_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean change in watchers and visiting watchers since a first report, with CIs."""
    data = Dataset(spark, data_dir)
    output_dir = create_temp_folder(spark, "watcher-study")
    return studies.watcher_study(
        data["watcher_baseline"], data["api_responses"], output_dir
    )


def watcher_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's watcher deltas, flagging those affected by a suppressed count."""
    return Dataset(spark, data_dir).watcher_deltas()


def watcher_control_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watcher growth of newly listed articles and never-listed controls of similar size."""
    data = Dataset(spark, data_dir)
    info_responses = responses.parse_bodies(
        responses.filter_info_responses(data["api_responses"])
    )
    latest_info = responses.flatten_page_info(info_responses)
    return watchers.compare_growth_to_controls(
        data["page_info"], latest_info, data.listed_days()
    )


def study_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the edit, protection and watcher studies on all previously reported English articles."""
    inputs = evaluation.StudyInputs.read(spark, data_dir)
    return evaluation.evaluate_reports(inputs, create_temp_folder(spark, "evaluation"))
