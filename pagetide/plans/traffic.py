"""Analytical queries over the request log."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import components, referrals, sketches, traffic
from pagetide.plans.dataset import Dataset
from pagetide.storage import save, create_temp_folder


def referral_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article view referred by a social platform, with its host and platform."""
    referred_df = Dataset(spark, data_dir).referred_requests()
    return referred_df.select(
        "dt", "ts", "lang", "page_id", "access_method", "host", "source"
    )


def referral_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests dropped by each extract filter per day, to detect upstream changes."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_filter_funnel(dataset["request_log"], dataset.rules)


def referrer_host_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find look-alike hosts that the rules match and platform traffic that they miss."""
    dataset = Dataset(spark, data_dir)
    return traffic.audit_hosts(
        referrals.filter_eligible_requests(dataset["request_log"]), dataset.rules
    )


def platform_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each platform's daily traffic by language and device."""
    return traffic.compute_device_mix(Dataset(spark, data_dir).referral_counts())


def referred_share_of_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the platform-referred share of each article's daily views and its top platform."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_referral_share(
        dataset.referral_counts(), dataset.daily_totals()
    )


def log_hourly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article-days whose upstream totals are missing or below the request log count."""
    dataset = Dataset(spark, data_dir)
    views_df = referrals.filter_article_views(dataset["request_log"])
    return traffic.find_hourly_undercounts(views_df, dataset.daily_totals())


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, articles and views each candidate threshold would retain, per language."""
    return traffic.evaluate_thresholds(Dataset(spark, data_dir).referral_counts())


def late_request_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored counts affected by late-arriving requests, to identify days to reprocess."""
    return traffic.compute_late_arrival_impact(
        Dataset(spark, data_dir).referred_requests()
    )


def approx_distinct_referred_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct referred articles per platform from persisted daily sketches."""
    daily_df = sketches.build_page_sketches(
        Dataset(spark, data_dir).referred_requests()
    )
    return sketches.estimate_distinct_pages(
        save(daily_df, f"{create_temp_folder(spark, 'sketches')}/daily")
    )


def approx_heavy_referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent external referrers that match no platform rule."""
    dataset = Dataset(spark, data_dir)
    eligible_df = referrals.filter_eligible_requests(dataset["request_log"])
    return sketches.find_frequent_unmatched_hosts(eligible_df, dataset.rules)


def approx_page_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily referrals per article, for comparison with the thresholds."""
    return sketches.estimate_request_quantiles(
        Dataset(spark, data_dir).referral_counts()
    )


def co_promoted_page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles promoted by the same posts, so a campaign can be handled as a unit."""
    return components.find_co_promoted_groups(
        Dataset(spark, data_dir).referred_requests()
    )
