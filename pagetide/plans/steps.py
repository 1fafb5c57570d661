"""Intermediate tables of the daily run and the studies, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions import formats
from pagetide.operators import edits, protections, referrals, report
from pagetide.plans.dataset import Dataset
from pagetide.sources.tables import read_table


def eligible_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human article views with an external referrer, before platform rules are applied."""
    eligible = referrals.filter_eligible_requests(
        read_table(spark, data_dir, "request_log")
    )
    return eligible.select("dt", "lang", "page_id", "access_method", "referer")


def count_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referred requests per day, platform and article, before the retention threshold."""
    return Dataset(spark, data_dir).referral_counts()


def total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly counts into daily views per article across all referrers."""
    return Dataset(spark, data_dir).daily_totals()


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishable rows with previous-day views, before metadata is added."""
    publishable = report.apply_privacy_filter(
        read_table(spark, data_dir, "referral_history")
    )
    return report.with_previous_day_views(publishable)


def format_report_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each historical report entry as wiki markup."""
    entries = report.build_report_entries(
        Dataset(spark, data_dir).report_rows(), tie_breakers=["line_no"]
    )
    row_text = formats.format_report_row().alias("row_text")
    return entries.select(F.col("dt").alias("report_date"), "lang", "rank", row_text)


def window_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort article's revisions as of two weeks before and after its first report."""
    data = Dataset(spark, data_dir)
    windows = edits.EditWindows(data.cohort(), data["page_revisions"])
    return edits.build_anchor_table(windows.window_anchors())


def history_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions between each cohort article's anchors, labelled pre- or post-report."""
    data = Dataset(spark, data_dir)
    windows = edits.EditWindows(data.cohort(), data["page_revisions"])
    return windows.history_between(windows.window_anchors())


def drop_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort protection levels from dumps, except those expired before the first report."""
    data = Dataset(spark, data_dir)
    return protections.get_snapshot_levels(data.dump_tuples(), data.cohort())


def scope_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw English protection events since the start dump."""
    change_log = read_table(spark, data_dir, "restriction_changes")
    return protections.describe_events(protections.scope_change_log(change_log))


def cohort_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort article's end-of-day protection levels for every day they changed."""
    data = Dataset(spark, data_dir)
    changes = protections.get_cohort_changes(data.study_changes(), data.cohort())
    return changes.select(
        "page_id", "first_date", "pr_type", "dt", "pr_level", "change_id"
    )
