"""Queries that replay stored input through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.sources.tables import read_rules
from pagetide.storage import create_temp_folder
from pagetide.streaming import editing, traffic
from pagetide.streaming.feeds import replay


def stream_daily_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily counts per platform and article incrementally, so late data needs no rerun."""
    job = traffic.DailyReferrals(
        spark, create_temp_folder(spark, "stream"), read_rules(spark, data_dir)
    )
    return replay(job, data_dir, "request_log")


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per article and day as soon as a platform's views exceed the threshold."""
    job = traffic.ThresholdAlerts(
        spark, create_temp_folder(spark, "stream"), read_rules(spark, data_dir)
    )
    return replay(job, data_dir, "request_log")


def stream_platform_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per platform and language over one-hour sliding windows."""
    job = traffic.PlatformWindows(
        spark, create_temp_folder(spark, "stream"), read_rules(spark, data_dir)
    )
    return replay(job, data_dir, "request_log")


def stream_referral_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic bursts per platform and article, including those that span midnight."""
    job = traffic.ReferralBursts(
        spark, create_temp_folder(spark, "stream"), read_rules(spark, data_dir)
    )
    return replay(job, data_dir, "request_log")


def stream_protection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each page's current protection levels, handling duplicate and out-of-order events."""
    job = editing.ProtectionState(spark, create_temp_folder(spark, "stream"))
    return replay(job, data_dir, "restriction_changes")


def stream_revert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily edits and reverts per article, updating the counts as late revisions arrive."""
    job = editing.RevertCounts(spark, create_temp_folder(spark, "stream"))
    return replay(job, data_dir, "page_revisions")


def stream_edits_before_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edit protection to the preceding day's edits to show what prompted it."""
    job = editing.EditsBeforeProtection(spark, create_temp_folder(spark, "stream"))
    return replay(job, data_dir, "restriction_changes", "page_revisions")
