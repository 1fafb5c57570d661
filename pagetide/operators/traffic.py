"""Audits and summaries of the request log, including long-tail traffic below the thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import end_of_day, partition_day
from pagetide.functions.platforms import Rules, is_lookalike, referrer_prefilter
from pagetide.operators import referrals
from pagetide.operators.referrals import IS_VIEW, PAGE_DAY, REFERRAL_KEY
from pagetide.policy import PRIVACY_FLOOR, RETENTION_THRESHOLD, SITE_FAMILY

CANDIDATE_THRESHOLDS = (20, 100, 500, 1000)


def compute_filter_funnel(
    requests: DataFrame, rules: Rules, family: str = SITE_FAMILY
) -> DataFrame:
    """Count daily requests by the first extract filter they fail, or `referred` if all pass."""
    filters = {
        **referrals.build_article_view_filters(family),
        "not_external": referrals.is_external(),
        "no_pattern": referrer_prefilter(F.col("referer"), rules),
    }
    failure = F.coalesce(
        *(F.when(~cond.eqNullSafe(True), name) for name, cond in filters.items())
    )
    # Only parse the URL for requests that passed every filter.
    labelled = requests.select(
        partition_day().alias("dt"), failure.alias("failed"), "referer"
    )
    labelled = labelled.withColumn(
        "referer", F.expr("if(failed IS NULL, referer, NULL)")
    )
    outcome_expr = """
        CASE WHEN failed IS NOT NULL THEN failed
             WHEN host = '' THEN 'no_host'
             WHEN source IS NULL THEN 'no_source'
             ELSE 'referred' END"""
    return (
        referrals.with_platform(labelled, rules)
        .groupBy("dt", F.expr(outcome_expr).alias("outcome"))
        .agg(F.expr("count(*) AS requests"))
        .withColumn("share", F.expr("requests / sum(requests) OVER (PARTITION BY dt)"))
    )


def audit_hosts(eligible: DataFrame, rules: Rules) -> DataFrame:
    """Compare the referrer prefilter with the platform host rules for each host either accepts."""
    passes_prefilter = F.coalesce(
        referrer_prefilter(F.col("referer"), rules), F.lit(False)
    )
    return (
        referrals.with_platform(eligible.withColumn("passes", passes_prefilter), rules)
        .filter("passes OR source IS NOT NULL")
        .groupBy("host", "source")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(NOT passes) AS screened_out"),
        )
        .withColumn("lookalike", is_lookalike(F.col("host"), rules))
    )


def compute_device_mix(counts: DataFrame) -> DataFrame:
    """Aggregate unthresholded page counts into daily traffic by platform, language and device."""
    return (
        counts.groupBy("dt", "lang", "source")
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("sum(sviews_desktop) AS sviews_desktop"),
            F.expr("sum(sviews_mobile) AS sviews_mobile"),
            F.expr("sum(requests - sviews_desktop - sviews_mobile) AS other_access"),
            F.expr("count(page_id) AS pages"),
        )
        .selectExpr(
            "*",
            "try_divide(sviews_mobile, sviews_desktop + sviews_mobile) AS mobile_share",
        )
    )


def compute_referral_share(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the platform-referred share of views and the top platform per viewed page-day."""
    per_page = (
        counts.withColumn("sviews", F.expr("sviews_desktop + sviews_mobile"))
        .filter("sviews > 0")
        .groupBy(*PAGE_DAY)
        .agg(
            F.expr("sum(sviews) AS referred"),
            F.expr("min(struct(-sviews, source)).source AS top_source"),
        )
    )
    return totals.join(per_page, PAGE_DAY, "left").selectExpr(
        *PAGE_DAY,
        "total_views",
        "coalesce(referred, 0) AS sviews",
        "top_source",
        "try_divide(coalesce(referred, 0), total_views) AS share",
    )


def find_hourly_undercounts(article_views: DataFrame, totals: DataFrame) -> DataFrame:
    """Return page-days whose upstream total is missing or lower than the request log count."""
    log_counts = (
        article_views.filter("page_id IS NOT NULL")
        .groupBy(*PAGE_DAY)
        .agg(F.expr("count(*) AS logged"))
    )
    return (
        log_counts.join(totals, PAGE_DAY, "left")
        .filter("total_views IS NULL OR total_views < logged")
        .selectExpr(
            "*",
            "logged - coalesce(total_views, 0) AS shortfall",
            "if(total_views IS NULL, 'missing', 'short') AS finding",
        )
    )


def evaluate_thresholds(
    counts: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the rows, pages and views that each candidate threshold would keep, per language."""
    # Pages at or below every threshold only affect the denominator, so group them under a null ID.
    page_id = F.when(F.col("requests") > min(thresholds), F.col("page_id"))
    per_page = (
        counts.withColumns(
            {"page_id": page_id, "sviews": F.expr("sviews_desktop + sviews_mobile")}
        )
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("lang", "threshold", "page_id")
        .agg(
            F.expr("count_if(requests > threshold) AS retained"),
            F.expr("count_if(sviews > threshold) AS published"),
            F.expr("sum(if(sviews > threshold, sviews, 0)) AS views"),
            F.expr("sum(sviews) AS all_views"),
        )
    )
    return per_page.groupBy("lang", "threshold").agg(
        F.expr("sum(retained) AS retained_rows"),
        F.expr("sum(published) AS published_rows"),
        F.expr("count_if(published > 0 AND page_id IS NOT NULL) AS published_pages"),
        F.expr("sum(views) AS published_views"),
        F.expr("try_divide(sum(views), sum(all_views)) AS view_share"),
    )


def compute_late_arrival_impact(
    referred: DataFrame,
    threshold: int = RETENTION_THRESHOLD,
    privacy_floor: int = PRIVACY_FLOOR,
) -> DataFrame:
    """Return the retained counts that a midnight run would understate due to late-arriving data."""
    on_time = F.col("requests") - F.col("late_requests")
    newly_published = (F.col("sviews") > privacy_floor) & (
        F.col("sviews_on_time") <= privacy_floor
    )
    counts = (
        referred.withColumn("late", F.col("loaded_at") > end_of_day("dt"))
        .groupBy(*REFERRAL_KEY)
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(late) AS late_requests"),
            F.expr(f"count_if({IS_VIEW}) AS sviews"),
            F.expr(f"count_if({IS_VIEW} AND NOT late) AS sviews_on_time"),
        )
    )
    return (
        referrals.retention_threshold(counts, threshold)
        .filter("late_requests > 0")
        .withColumns(
            {"newly_retained": on_time <= threshold, "newly_published": newly_published}
        )
    )
