"""Tests for the physical plans of the highest-volume steps."""

from datetime import date

import pytest

from pagetide.jobs import loads
from pagetide.operators import referrals, revisions, trends
from pagetide.plans.dataset import Dataset
from pagetide.session import session_settings
from pagetide.sources.tables import filter_days
from pagetide.storage import materialize
from tests.support import (
    TINY_LIMITS,
    get_executed_plan,
    collect_sorted_rows,
    written_plans,
)


@pytest.fixture
def data(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield Dataset(spark, sample_dir)


def test_request_log_is_scanned_once_with_pushdown_and_partial_aggregation(data):
    requests_df = filter_days(data["request_log"], [date(2020, 6, 1)])
    plan = get_executed_plan(
        referrals.count_by_device(referrals.referred_requests(requests_df, data.rules))
    )
    pushed_filters, read_schema = plan.split("PushedFilters")[1].split("ReadSchema")
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "regexp_extract")
    ] == [1, 1, 1]
    assert "partial_count" in plan.split("Exchange")[1]
    assert "Join" not in plan
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(day,1)", "EqualTo(agent_type,user)")
    )
    assert "loaded_at" not in read_schema


def test_revert_detection_uses_one_shuffle(data):
    assert (
        get_executed_plan(
            revisions.find_reverted_revisions(data["page_revisions"])
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("load", [loads.load_page_info, loads.load_revisions])
def test_each_response_is_parsed_once_per_job(data, tmp_path, load):
    plans = []
    with written_plans(plans.append):
        load(data["api_responses"], str(tmp_path))
    assert "".join(plans).count("parseJson") == 1


def test_hot_page_readers_are_aggregated_hourly_except_in_transition_hours(spark):
    requests_df = spark.range(48 * 3600).selectExpr(
        "1L AS page_id",
        "timestamp_seconds(id) AS ts",
        "DATE'1970-01-01' AS dt",
        "'A' AS source",
    )
    transitions_df = spark.sql("SELECT 1L AS page_id, timestamp_seconds(5000) AS ts")
    assert (
        revisions.count_readers_by_hour(requests_df, transitions_df).count()
        == 47 + 3600
    )


def test_view_totals_match_above_and_below_broadcast_limit(data):
    hourly_df = referrals.filter_hourly_article_views(data["hourly_views"])
    pages_df = materialize(hourly_df.select(referrals.PAGE_DAY).distinct().limit(5))
    broadcast_result = collect_sorted_rows(
        referrals.sum_views_for_pages(hourly_df, pages_df)
    )
    assert len(broadcast_result) == 5
    with session_settings(data.spark, TINY_LIMITS):
        assert (
            collect_sorted_rows(referrals.sum_views_for_pages(hourly_df, pages_df))
            == broadcast_result
        )


def test_top_pages_limit_is_applied_before_shuffle(data):
    plan = get_executed_plan(
        trends.get_weekly_top_pages(data["referral_history"], data["page_info"])
    )
    assert "row_number(), 10, Partial" in plan
