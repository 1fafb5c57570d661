"""Operational queries for the daily jobs: when to schedule them and what to rerun or refetch."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import referrals, upkeep
from pagetide.operators.report import get_listings
from pagetide.plans.dataset import Dataset
from pagetide.sources.report_files import get_distinct_report_keys
from pagetide.sources.tables import filter_days, list_table_days


def request_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load completeness in the hours after each day ends, to help schedule the extract."""
    return upkeep.compute_load_completeness(
        Dataset(spark, data_dir).referred_requests()
    )


def stored_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff stored referrals against recomputed ones for the days still in the request log."""
    dataset = Dataset(spark, data_dir)
    stored_df = dataset["referral_history"]
    requests_df = dataset["request_log"]
    days = set(list_table_days(spark, data_dir, "referral_history"))
    days &= set(list_table_days(spark, data_dir, "request_log"))
    recomputed_df = referrals.build_daily_referrals(
        filter_days(requests_df, days),
        filter_days(dataset["hourly_views"], days),
        dataset.rules,
    )
    return upkeep.detect_table_drift(filter_days(stored_df, days), recomputed_df)


def report_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical report entries that are inconsistent with the previous day's report."""
    dataset = Dataset(spark, data_dir)
    return upkeep.find_previous_day_mismatches(
        dataset.report_rows(), get_distinct_report_keys(dataset["report_lines"])
    )


def page_lookup_fetch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listed pages with missing or stale title and watcher data into batches of 50."""
    dataset = Dataset(spark, data_dir)
    return upkeep.build_lookup_fetch_batches(
        get_listings(dataset["referral_history"]), dataset["page_info"]
    )
