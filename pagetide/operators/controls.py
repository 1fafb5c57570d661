"""Compare reported articles with their own prior activity and with never-reported controls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.bootstrap import Bootstrap, estimate_metrics
from pagetide.operators.report import stored_views
from pagetide.operators.revisions import daily_edits
from pagetide.operators.skew import prefilter
from pagetide.policy import PRIVACY_FLOOR, STUDY_DAYS, STUDY_LANG
from pagetide.storage import materialize

METRICS = ("edits", "reverts")


def get_page_traffic(daily: DataFrame, lang: str = STUDY_LANG) -> DataFrame:
    """Return one language's stored views per day, platform and page, whether published or not."""
    return (
        stored_views(daily).filter(F.col("lang") == lang).filter("page_id IS NOT NULL")
    )


def first_day_above(threshold: int) -> Column:
    """Return an aggregate expression for the first day a platform's views exceed `threshold`."""
    return F.min(F.when(F.col("sviews") > threshold, F.col("dt")))


def sum_activity(
    cases: DataFrame, activity: DataFrame, **sums: tuple[str, int, int]
) -> DataFrame:
    """Add windowed sums of the page's daily `edits` and other metrics to each `(page_id, dt)` case.

    Each keyword maps an output column to `(metric, start, end)`, with inclusive day offsets. Cases
    and daily counts share one window partition per page, whose size is bounded by the date range.
    """
    timeline = cases.unionByName(activity, allowMissingColumns=True)
    page_window = Window.partitionBy("page_id").orderBy(F.unix_date("dt"))
    totals = {
        name: F.coalesce(
            F.sum(metric).over(page_window.rangeBetween(start, end)), F.lit(0)
        )
        for name, (metric, start, end) in sums.items()
    }
    return (
        timeline.withColumns(totals)
        .filter("edits IS NULL")
        .select(*cases.columns, *sums)
    )


def add_pre_post_activity(
    cases: DataFrame,
    revisions: DataFrame,
    metrics: Sequence[str] = METRICS,
    days: int = STUDY_DAYS,
) -> DataFrame:
    """Add `<metric>_before` and `<metric>_after` totals, counting the case date as after."""
    sums = {}
    for metric in metrics:
        sums[f"{metric}_before"] = (metric, -days, -1)
        sums[f"{metric}_after"] = (metric, 0, days - 1)
    return sum_activity(
        cases, daily_edits(prefilter(revisions, cases, ["page_id"])), **sums
    )


def estimate_paired_change(
    cohort: DataFrame, revisions: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Estimate the mean within-page change in edits and reverts, with confidence intervals.

    Pairing removes the between-page variance that makes separate before and after intervals wide.
    Both periods are calendar windows of equal length, so no anchor revision biases the comparison.
    """
    pre_post = add_pre_post_activity(
        cohort.withColumnRenamed("first_date", "dt"), revisions
    )
    changes = pre_post.selectExpr(
        *(f"{name}_after - {name}_before AS {name}" for name in METRICS)
    )
    return estimate_metrics(changes, METRICS, bootstrap)


def estimate_threshold_diff_in_diff(
    traffic: DataFrame, revisions: DataFrame, bandwidth: int = 100
) -> DataFrame:
    """Estimate difference-in-differences for pages peaking just above and below the threshold."""
    index_day = F.coalesce(
        first_day_above(PRIVACY_FLOOR), first_day_above(PRIVACY_FLOOR - bandwidth)
    )
    cases = materialize(
        traffic.groupBy("page_id")
        .agg(F.max("sviews").alias("peak"), index_day.alias("dt"))
        .filter(
            F.col("peak").between(
                PRIVACY_FLOOR - bandwidth + 1, PRIVACY_FLOOR + bandwidth
            )
        )
        .select("page_id", "dt", (F.col("peak") > PRIVACY_FLOOR).alias("listed"))
    )
    metric_aggregates = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.expr("count_if(listed) AS listed_pages"),
            F.expr("count_if(NOT listed) AS control_pages"),
            F.expr(f"avg({metric}_before) FILTER (WHERE listed) AS listed_before"),
            F.expr(f"avg({metric}_after) FILTER (WHERE listed) AS listed_after"),
            F.expr(f"avg({metric}_before) FILTER (WHERE NOT listed) AS control_before"),
            F.expr(f"avg({metric}_after) FILTER (WHERE NOT listed) AS control_after"),
        )
        for metric in METRICS
    ]
    diff_in_diff_expr = (
        "(listed_after - listed_before) - (control_after - control_before)"
    )
    return (
        add_pre_post_activity(cases, revisions)
        .agg(F.array(*metric_aggregates).alias("metrics"))
        .select(F.inline("metrics"))
        .withColumn("difference", F.expr(diff_in_diff_expr))
    )


def match_controls(traffic: DataFrame, revisions: DataFrame) -> DataFrame:
    """Match each listed page to its nearest never-listed neighbour by prior edit count.

    Controls must have traffic on the page's first listing day. To avoid pairwise comparisons,
    candidates are deduplicated by day and edit count, keeping the lowest page id, and each count is
    compared only with its neighbours in sorted order.
    """
    cases = materialize(
        traffic.groupBy("page_id")
        .agg(
            first_day_above(PRIVACY_FLOOR).alias("first_date"),
            F.collect_set("dt").alias("days"),
        )
        .selectExpr(
            "page_id",
            "first_date IS NOT NULL AS listed",
            "explode(if(first_date IS NULL, days, array(first_date))) AS dt",
        )
    )
    pages = materialize(add_pre_post_activity(cases, revisions, ["edits"]))
    candidate = (
        "min(if(listed, NULL, struct(page_id, edits_before, edits_after))) AS candidate"
    )
    # Window partitions stay small: k distinct counts require at least k * (k - 1) / 2 edits.
    ascending_window = Window.partitionBy("dt").orderBy("edits_before")
    descending_window = Window.partitionBy("dt").orderBy(F.desc("edits_before"))
    nearest_control = """
        least(
            nvl2(below, struct(edits_before - below.edits_before AS gap, below AS page), NULL),
            nvl2(above, struct(above.edits_before - edits_before AS gap, above AS page), NULL)
        ).page AS control"""
    controls = (
        pages.groupBy("dt", "edits_before")
        .agg(F.expr(candidate))
        .withColumns(
            {
                "below": F.last("candidate", ignorenulls=True).over(ascending_window),
                "above": F.last("candidate", ignorenulls=True).over(descending_window),
            }
        )
        .selectExpr("dt", "edits_before", nearest_control)
    )
    return (
        pages.filter("listed")
        .join(controls, ["dt", "edits_before"])
        .selectExpr(
            "page_id",
            "dt AS first_date",
            "edits_before",
            "edits_after",
            "control.page_id AS control_page_id",
            "control.edits_before AS control_edits_before",
            "control.edits_after AS control_edits_after",
        )
    )
