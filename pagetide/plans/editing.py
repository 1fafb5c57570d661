"""Queries on edits and reverts."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs import studies
from pagetide.operators import controls, edits, revisions
from pagetide.operators.report import get_listings
from pagetide.plans.dataset import Dataset
from pagetide.policy import STUDY_LANG
from pagetide.sources.tables import read_table
from pagetide.storage import create_temp_folder


def edit_impact_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean edits and reverts, with CIs, for two weeks before and after a first report."""
    data = Dataset(spark, data_dir)
    output_dir = create_temp_folder(spark, "edit-study")
    return studies.edit_study(data["study_cohort"], data["page_revisions"], output_dir)


def edit_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each cohort article's anchor revisions and the ordered history between them."""
    data = Dataset(spark, data_dir)
    output_dir = create_temp_folder(spark, "histories")
    return studies.export_study_tables(
        data["study_cohort"], data["page_revisions"], output_dir
    )


def study_tables_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each cohort article's history as TSV and count edits and reverts from the files."""
    data = Dataset(spark, data_dir)
    output_dir = create_temp_folder(spark, "study-files")
    histories = studies.export_study_files(
        data["study_cohort"], data["page_revisions"], output_dir
    )
    return studies.count_saved_histories(spark, histories)


def page_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort article's edits and reverts within two weeks of its first report."""
    data = Dataset(spark, data_dir)
    return edits.EditWindows(data.cohort(), data["page_revisions"]).page_edit_counts()


def edit_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the before-and-after edit comparison with shorter and longer windows."""
    data = Dataset(spark, data_dir)
    return edits.EditWindows(data.cohort(), data["page_revisions"]).window_sensitivity()


def edits_by_day_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits and reverts by day offset to show whether they lead or lag the first report."""
    data = Dataset(spark, data_dir)
    return edits.count_edits_by_day_offset(data.cohort(), data["page_revisions"])


def revision_as_of_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed English article's revision as of the start of each listing day."""
    data = Dataset(spark, data_dir)
    listings = get_listings(data["referral_history"], [STUDY_LANG])
    return revisions.get_revisions_at_midnight(listings, data["page_revisions"])


def first_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's first revision and, for cohort articles, the age at first report."""
    data = Dataset(spark, data_dir)
    return revisions.get_first_revisions(data["page_revisions"], data.cohort())


def history_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions with an out-of-order timestamp or a missing content hash."""
    return revisions.find_history_order_violations(
        read_table(spark, data_dir, "page_revisions")
    )


def identity_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that exactly restore an earlier revision, across all articles' full histories."""
    return revisions.identity_reverts(read_table(spark, data_dir, "page_revisions"))


def undone_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reverted revisions and the time until each was reverted."""
    return revisions.find_reverted_revisions(
        read_table(spark, data_dir, "page_revisions")
    )


def referrals_to_undone_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referred views of English article revisions that were later reverted."""
    data = Dataset(spark, data_dir)
    min_request_ts = data["request_log"].selectExpr("min(ts)").scalar()
    return revisions.count_reverted_revision_views(
        data.referred_requests([STUDY_LANG]), data["page_revisions"], min_request_ts
    )


def listed_edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a listed English article's reverts were themselves reverted."""
    data = Dataset(spark, data_dir)
    listings = get_listings(data["referral_history"], [STUDY_LANG])
    return revisions.find_edit_wars(listings, data["page_revisions"])


def paired_edit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cohort articles' mean before-and-after change in edits and reverts, with CIs."""
    data = Dataset(spark, data_dir)
    return controls.estimate_paired_change(data.cohort(), data["page_revisions"])


def near_threshold_control_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the change in editing for articles just above and below the listing threshold."""
    data = Dataset(spark, data_dir)
    traffic = controls.get_page_traffic(data["referral_history"])
    return controls.estimate_threshold_diff_in_diff(traffic, data["page_revisions"])


def matched_control_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listed English article to the never-listed control closest in prior editing."""
    data = Dataset(spark, data_dir)
    traffic = controls.get_page_traffic(data["referral_history"])
    return controls.match_controls(traffic, data["page_revisions"])
