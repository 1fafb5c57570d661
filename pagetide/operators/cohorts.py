"""Build and validate study cohorts: reported articles, first report dates and watcher counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import cohort_date


def filter_valid_cohort(raw_cohort: DataFrame) -> DataFrame:
    """Return rows with a `page_id` and a valid `YYYY_MM_DD` `first_date`, parsed as a date."""
    parsed = raw_cohort.select(
        "page_id", cohort_date(F.col("first_date")).alias("first_date")
    )
    return parsed.filter("page_id IS NOT NULL AND first_date IS NOT NULL")


def rejected_cohort(raw_cohort: DataFrame) -> DataFrame:
    """Return the rows rejected by `filter_valid_cohort`, with their original values."""
    return raw_cohort.filter(
        F.col("page_id").isNull() | cohort_date(F.col("first_date")).isNull()
    )


def check_study_inputs(raw_cohort: DataFrame, baseline: DataFrame) -> DataFrame:
    """Label each page in the cohort or watcher baseline with its first failed check, or `ok`."""
    cohort = raw_cohort.select(
        "page_id",
        cohort_date(F.col("first_date")).alias("first_date"),
        F.lit(True).alias("in_cohort"),
    )
    status_expr = """
        CASE WHEN in_cohort IS NULL THEN 'not_in_cohort'
             WHEN first_date IS NULL THEN 'bad_date'
             WHEN in_baseline IS NULL THEN 'no_baseline'
             WHEN watchers IS NULL OR visitingwatchers IS NULL THEN 'no_counts'
             ELSE 'ok' END AS status"""
    watcher_counts = baseline.withColumn("in_baseline", F.lit(True))
    return cohort.join(watcher_counts, "page_id", "full").selectExpr(
        "page_id", "first_date", "watchers", "visitingwatchers", status_expr
    )


def get_first_appearances(reports: DataFrame) -> DataFrame:
    """Return each page's first and last report dates, days reported and first-day top platform."""
    return (
        reports.filter("page_id IS NOT NULL")
        .groupBy("lang", "page_id")
        .agg(
            F.expr("min(dt) AS first_date"),
            F.expr("max(dt) AS last_date"),
            F.expr("bigint(size(collect_set(dt))) AS report_days"),
            F.expr("min(struct(dt, -sviews, source)).source AS first_source"),
        )
    )


def get_baseline_watchers(report_lines: DataFrame) -> DataFrame:
    """Return each reported page's watcher counts exactly as recorded in its first report line."""
    return (
        report_lines.filter("page_id IS NOT NULL")
        .groupBy("lang", "page_id")
        .agg(
            F.expr(
                "min(struct(dt, source, line_no, watchers, visitingwatchers)) AS line"
            )
        )
        .selectExpr(
            "lang",
            "page_id",
            "line.dt AS first_date",
            "line.watchers",
            "line.visitingwatchers",
        )
    )
