"""Queries on historical reports and the stored daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import report, trends
from pagetide.operators.bootstrap import bootstrap_mean_ci
from pagetide.plans.dataset import Dataset
from pagetide.sources.tables import read_table


def report_ranked_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each historical report across platforms and mask suppressed counts with labels."""
    entries = report.build_report_entries(
        Dataset(spark, data_dir).report_rows(), tie_breakers=["line_no"]
    )
    return entries.withColumnRenamed("dt", "report_date")


def report_privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows that violate the privacy threshold, exceed their total or are duplicates."""
    violations = report.find_privacy_violations(Dataset(spark, data_dir).report_rows())
    return violations.withColumnRenamed("dt", "report_date")


def top_pages_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed articles per week, platform and language."""
    data = Dataset(spark, data_dir)
    return trends.get_weekly_top_pages(data["referral_history"], data["page_info"])


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed article's day-over-day change in views and rank."""
    return trends.compare_day_over_day(read_table(spark, data_dir, "referral_history"))


def report_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive listing days to separate sustained traffic from brief spikes."""
    return trends.find_streaks(read_table(spark, data_dir, "referral_history"))


def report_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily report turnover: new, retained, returning and dropped articles."""
    return trends.compute_turnover(read_table(spark, data_dir, "referral_history"))


def cross_platform_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trending articles shared by each platform pair and show which platform leads."""
    return trends.compute_platform_overlap(
        read_table(spark, data_dir, "referral_history")
    )


def referral_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with at least ten times the peak daily traffic of the preceding week."""
    return trends.detect_spikes(read_table(spark, data_dir, "referral_history"))


def referral_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's traffic decay over the two weeks after a first listing."""
    return trends.compute_decay_curve(read_table(spark, data_dir, "referral_history"))


def bootstrap_platform_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean listed views per article by platform and language, with 99% bootstrap CIs."""
    listings = report.get_listings(read_table(spark, data_dir, "referral_history"))
    page_totals = listings.groupBy(*report.SERIES_KEY).agg(
        F.sum("sviews").alias("value")
    )
    return bootstrap_mean_ci(page_totals, ["source", "lang"])
