"""Changes in an article's watcher counts after its first report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import utc_date
from pagetide.operators.bootstrap import Bootstrap, estimate_metrics
from pagetide.operators.report import with_page_defaults
from pagetide.policy import STUDY_LANG, WATCHER_FLOOR

METRICS = ("watchers", "visitingwatchers")


def with_current_watchers(
    baseline: DataFrame, pages: DataFrame, lang: str = STUDY_LANG
) -> DataFrame:
    """Add current watcher counts to each baseline page, or nulls if it is not in the lookup."""
    current_counts = pages.filter(F.col("lang") == lang).selectExpr(
        "page_id",
        "watchers AS current_watchers",
        "visitingwatchers AS current_visitingwatchers",
    )
    return baseline.join(current_counts, "page_id", "left")


def watcher_deltas(
    baseline: DataFrame, pages: DataFrame, lang: str = STUDY_LANG
) -> DataFrame:
    """Compute current minus baseline watcher counts for each page.

    Suppressed counts are stored as 0, so a page that crosses the suppression threshold appears to
    change by 30 or more. `crosses_limit` flags those pages.
    """
    return with_current_watchers(baseline, pages, lang).selectExpr(
        "*",
        "current_watchers - watchers AS watchers_delta",
        "current_visitingwatchers - visitingwatchers AS visitingwatchers_delta",
        "(watchers = 0) != (current_watchers = 0) AS crosses_limit",
    )


def estimate_watcher_change(
    deltas: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Estimate the mean change in watchers and visiting watchers, with confidence intervals."""
    changes = deltas.selectExpr(
        "watchers_delta AS watchers", "visitingwatchers_delta AS visitingwatchers"
    )
    return estimate_metrics(changes, changes.columns, bootstrap)


def compare_growth_to_controls(
    start: DataFrame, end: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compare daily watcher growth of newly listed pages and controls, per metric and language.

    `start` and `end` are page snapshots, and `listings` holds each page's listing dates (`dt`).
    Cases were first listed between their two snapshots; controls were never listed. Cases are
    compared with controls in the same language and size bucket. Results are aggregated across
    buckets, so no pairwise matching is needed.
    """
    page_key = ["lang", "page_id"]
    first_listed = listings.groupBy(*page_key).agg(F.min("dt").alias("first_listed"))
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            size_bucket(F.col(f"start.{metric}")).alias("band"),
            F.expr(
                f"(end.{metric} - start.{metric}) / datediff(end.dt, start.dt) AS growth"
            ),
        )
        for metric in METRICS
    ]
    is_case = "first_listed >= start.dt AND first_listed < end.dt"
    is_control = "first_listed IS NULL"
    bucket_stats = (
        _select_watcher_snapshot(start, "start")
        .join(_select_watcher_snapshot(end, "end"), page_key)
        .filter("end.dt > start.dt")
        .join(first_listed, page_key, "left")
        .select("*", F.inline(F.array(*metric_structs)))
        .groupBy("metric", "lang", "band")
        .agg(
            F.expr(f"count_if({is_case}) AS cases"),
            F.expr(f"count_if({is_control}) AS controls"),
            F.expr(f"sum(growth) FILTER (WHERE {is_case}) AS case_sum"),
            F.expr(f"avg(growth) FILTER (WHERE {is_control}) AS peer_mean"),
        )
        .withColumn("matched", F.expr("if(controls > 0, cases, 0)"))
    )
    return (
        bucket_stats.groupBy("metric", "lang")
        .agg(
            F.expr("sum(cases) AS listed_pages"),
            F.expr("sum(matched) AS matched_pages"),
            F.expr("sum(controls) AS control_pages"),
            F.expr(
                "try_divide(sum(if(matched > 0, case_sum, 0)), sum(matched)) AS listed_growth"
            ),
            F.expr(
                "try_divide(sum(matched * peer_mean), sum(matched)) AS control_growth"
            ),
        )
        .withColumn("difference", F.col("listed_growth") - F.col("control_growth"))
    )


def size_bucket(count: Column) -> Column:
    """Return a log2 bucket: 0 below the suppression threshold, then 1 at 30, 2 at 60, and so on."""
    multiples = F.call_function("div", count, F.lit(WATCHER_FLOOR))
    return F.when(count < WATCHER_FLOOR, 0).otherwise(F.length(F.bin(multiples)))


def _select_watcher_snapshot(pages: DataFrame, alias: str) -> DataFrame:
    """Select the fetch date and watcher counts as a struct for pages that existed at fetch time."""
    snapshot = F.struct(utc_date("fetched_at").alias("dt"), *METRICS).alias(alias)
    return (
        with_page_defaults(pages)
        .filter("page_title != '--'")
        .select("lang", "page_id", snapshot)
    )
