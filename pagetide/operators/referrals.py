"""Aggregate the request log into daily views per platform and article.

The log is by far the largest input, so it is scanned once, classified without a join, and partially
aggregated before any shuffle. Even a popular article shuffles only one row per key and task.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.columns import prevent_inlining
from pagetide.functions.dates import partition_day
from pagetide.functions.platforms import (
    Rules,
    classify_platform,
    referrer_host,
    referrer_prefilter,
)
from pagetide.operators.skew import prefilter
from pagetide.policy import RETENTION_THRESHOLD, SITE_FAMILY
from pagetide.storage import Materialize, materialize

PAGE_DAY = ["dt", "lang", "page_id"]
REFERRAL_KEY = ["dt", "source", "lang", "page_id"]

# Only these two access methods count as platform views. Requests with other methods still count
# towards the retention threshold.
IS_DESKTOP = "access_method = 'desktop'"
IS_MOBILE = "access_method = 'mobile web'"
IS_VIEW = f"({IS_DESKTOP} OR {IS_MOBILE})"


def build_article_view_filters(family: str = SITE_FAMILY) -> dict[str, Column]:
    """Return the predicates that identify a human article view, keyed by rejection reason."""
    in_family = F.col("normalized_host.project_class") == family
    return {
        "not_pageview": F.col("is_pageview"),
        "other_project": in_family & F.expr("normalized_host.project IS NOT NULL"),
        "other_namespace": F.expr("namespace_id = 0"),
        "not_user": F.expr("agent_type = 'user'"),
    }


def is_external() -> Column:
    """Return a predicate for requests referred by an external site other than a search engine."""
    return F.expr("referer_class = 'external'")


def filter_article_views(
    requests: DataFrame, langs: Sequence[str] | None = None, family: str = SITE_FAMILY
) -> DataFrame:
    """Filter to human article views from any referrer, and add `dt` and `lang`."""
    views = requests.filter(
        reduce(and_, build_article_view_filters(family).values())
    ).withColumns({"dt": partition_day(), "lang": F.col("normalized_host.project")})
    return filter_languages(views, langs)


def filter_eligible_requests(
    requests: DataFrame, langs: Sequence[str] | None = None, family: str = SITE_FAMILY
) -> DataFrame:
    """Filter to article views referred by an external site."""
    return filter_article_views(requests, langs, family).filter(is_external())


def filter_languages(df: DataFrame, langs: Sequence[str] | None) -> DataFrame:
    """Filter to the given languages, or return all rows if `langs` is None."""
    return df if langs is None else df.filter(F.col("lang").isin(list(langs)))


def with_platform(requests: DataFrame, rules: Rules) -> DataFrame:
    """Add the referrer's `host` (empty if there is none) and `source` (null if no rule matches)."""
    with_host = requests.withColumn(
        "host", prevent_inlining(referrer_host(F.col("referer")))
    )
    return with_host.withColumn("source", classify_platform(F.col("host"), rules))


def referred_requests(
    requests: DataFrame,
    rules: Rules,
    langs: Sequence[str] | None = None,
    family: str = SITE_FAMILY,
) -> DataFrame:
    """Return article views referred by a social platform. Supports batch and streaming input."""
    eligible = filter_eligible_requests(requests, langs, family)
    candidates = eligible.filter(referrer_prefilter(F.col("referer"), rules))
    return with_platform(candidates, rules).filter("source IS NOT NULL")


def count_by_device(referrals: DataFrame) -> DataFrame:
    """Count total requests, desktop views and mobile web views per day, platform and page."""
    return referrals.groupBy(*REFERRAL_KEY).agg(
        F.expr("count(*) AS requests"),
        F.expr(f"count_if({IS_DESKTOP}) AS sviews_desktop"),
        F.expr(f"count_if({IS_MOBILE}) AS sviews_mobile"),
    )


def retention_threshold(
    counts: DataFrame, threshold: int = RETENTION_THRESHOLD
) -> DataFrame:
    """Keep the rows eligible for storage: those with strictly more requests than `threshold`."""
    return counts.filter(F.col("requests") > threshold)


def get_distinct_pages(df: DataFrame) -> DataFrame:
    """Return the distinct `(lang, page_id)` pairs across all days and platforms."""
    return df.select("lang", "page_id").distinct()


def filter_hourly_article_views(
    hourly: DataFrame, langs: Sequence[str] | None = None, family: str = SITE_FAMILY
) -> DataFrame:
    """Filter hourly counts to human article views, and derive `lang` from `project`."""
    project, suffix = F.col("project"), f".{family}"
    project_filter = (
        project.endswith(suffix)
        if langs is None
        else project.isin([lang + suffix for lang in langs])
    )
    return (
        hourly.filter(project_filter)
        .filter("page_id IS NOT NULL AND namespace_id = 0 AND agent_type = 'user'")
        .select(
            partition_day().alias("dt"),
            F.left(project, F.length(project) - len(suffix)).alias("lang"),
            "page_id",
            "hour",
            "view_count",
        )
    )


def sum_views_for_pages(hourly_articles: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute `total_views` for the given page-days only."""
    totals = sum_daily_views(prefilter(hourly_articles, pages, PAGE_DAY))
    return totals.join(pages, PAGE_DAY, "left_semi")


def sum_daily_views(hourly_articles: DataFrame) -> DataFrame:
    """Sum each page's views per day across all referrers."""
    return hourly_articles.groupBy(*PAGE_DAY).agg(
        F.expr("sum(view_count) AS total_views")
    )


def attach_total_views(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Join the page's daily total onto each platform's count, leaving null if it is missing."""
    return counts.join(totals, PAGE_DAY, "left")


def build_daily_referrals(
    requests: DataFrame,
    hourly: DataFrame,
    rules: Rules,
    langs: Sequence[str] | None = None,
    threshold: int = RETENTION_THRESHOLD,
    family: str = SITE_FAMILY,
    materialize_fn: Materialize = materialize,
) -> DataFrame:
    """Build daily table rows for every day in `requests`. `materialize_fn` persists the counts."""
    counts = count_by_device(referred_requests(requests, rules, langs, family))
    retained = materialize_fn(retention_threshold(counts, threshold))
    totals = sum_views_for_pages(
        filter_hourly_article_views(hourly, langs, family), retained
    )
    return attach_total_views(retained, totals).selectExpr(
        "source",
        "lang",
        "page_id",
        "sviews_desktop",
        "sviews_mobile",
        "total_views",
        "year(dt) AS year",
        "month(dt) AS month",
        "day(dt) AS day",
    )
