"""Queries that train models on the input tables and apply them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.models import (
    expiry,
    hidden_watchers,
    listing_effect,
    next_day,
    revert_risk,
    shapes,
    traffic_response,
)
from pagetide.operators.controls import get_page_traffic
from pagetide.operators.protections import filter_valid_changes
from pagetide.plans.dataset import Dataset
from pagetide.policy import ProtectionScope
from pagetide.sources.tables import read_table
from pagetide.storage import create_temp_folder


def hidden_watcher_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per language, the suppressed watcher counts that the studies treat as zero."""
    return hidden_watchers.estimate_hidden_watchers(
        read_table(spark, data_dir, "page_info")
    )


def next_day_listing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of being listed again the next day for the last week's listings."""
    history = read_table(spark, data_dir, "referral_history")
    return next_day.predict_listed_next(
        history, create_temp_folder(spark, "listing-model")
    )


def next_day_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day views for the last week's listings."""
    history = read_table(spark, data_dir, "referral_history")
    return next_day.forecast_views(history, create_temp_folder(spark, "views-model"))


def revert_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's English listings for the risk of a revert in the following week."""
    data = Dataset(spark, data_dir)
    model_dir = create_temp_folder(spark, "risk-model")
    return revert_risk.score_revert_risk(
        data["referral_history"], data["page_revisions"], model_dir
    )


def traffic_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster first-week traffic into four typical shapes, such as a spike or a slow decay."""
    history = read_table(spark, data_dir, "referral_history")
    return shapes.cluster_shapes(history, create_temp_folder(spark, "shapes"))


def adjusted_listing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing effects on edits and reverts, given traffic, watchers and protection."""
    data = Dataset(spark, data_dir)
    pages = listing_effect.build_study_pages(
        get_page_traffic(data["referral_history"]),
        data["page_revisions"],
        data["page_info"],
        data.start_tuples(),
        data.study_changes(),
    )
    return listing_effect.estimate_listing_effect(pages)


def traffic_edit_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate ratios for daily article edits and reverts per doubling of platform views."""
    data = Dataset(spark, data_dir)
    return traffic_response.estimate_traffic_response(
        data["referral_history"], data["page_revisions"]
    )


def protection_expiry_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the expiry time of each logged English protection from the dumps, where possible."""
    data = Dataset(spark, data_dir)
    change_log = data["restriction_changes"].filter(
        F.col("wiki_db") == ProtectionScope.wiki_db
    )
    return expiry.estimate_expiries(
        data.dump_tuples(), filter_valid_changes(change_log)
    )
