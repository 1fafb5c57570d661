"""Build publishable reports from the daily table: filter, rank, mask and render."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions import formats
from pagetide.functions.columns import explode_matching_labels
from pagetide.functions.dates import partition_day
from pagetide.operators.referrals import filter_languages
from pagetide.operators.skew import Slicing, prefilter
from pagetide.policy import PRIVACY_FLOOR, WATCHER_FLOOR, check_privacy_threshold
from pagetide.storage import materialize

# A series has at most one row per day, so its window partition is bounded by the number of days.
SERIES_KEY = ["source", "lang", "page_id"]
REPORT_KEY = ["dt", "lang"]
RANK_ORDER = ["-sviews", "source", "page_id IS NULL", "page_id"]

SECTION_ROWS = 5_000


def stored_views(daily: DataFrame, *extra_cols: str) -> DataFrame:
    """Select daily views, deriving `dt` and `sviews` (a platform's desktop plus mobile views)."""
    return daily.select(
        partition_day().alias("dt"),
        *SERIES_KEY,
        F.expr("sviews_desktop + sviews_mobile AS sviews"),
        "total_views",
        *extra_cols,
    )


def apply_privacy_filter(
    daily: DataFrame, langs: Sequence[str] | None = None, threshold: int = PRIVACY_FLOOR
) -> DataFrame:
    """Keep the publishable rows: those with strictly more views than `threshold`."""
    check_privacy_threshold(threshold)
    return filter_languages(stored_views(daily), langs).filter(
        F.col("sviews") > threshold
    )


def get_listings(daily: DataFrame, langs: Sequence[str] | None = None) -> DataFrame:
    """Return the publishable rows with a non-null `page_id`."""
    return apply_privacy_filter(daily, langs).filter("page_id IS NOT NULL")


def lag_one_day(column: str) -> Column:
    """Return the series' value of `column` on the previous calendar day, or null if missing."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("dt")
    is_consecutive = F.lag("dt").over(window) == F.date_sub("dt", 1)
    return F.when(is_consecutive, F.lag(column).over(window))


def with_previous_day_views(publishable: DataFrame) -> DataFrame:
    """Add `sviewsyesterday`, which is 0 unless the previous day was also publishable.

    Using only publishable rows prevents a suppressed count from leaking in the next day's report.
    """
    previous_views = F.when(F.col("page_id").isNotNull(), lag_one_day("sviews"))
    return publishable.withColumn(
        "sviewsyesterday", F.coalesce(previous_views, F.lit(0))
    )


def with_page_defaults(pages: DataFrame) -> DataFrame:
    """Fill hidden watcher counts with 0 and the titles of deleted pages with `--`."""
    return pages.fillna({"watchers": 0, "visitingwatchers": 0, "page_title": "--"})


def enrich_metadata(df: DataFrame, page_info: DataFrame) -> DataFrame:
    """Add each page's watcher counts and title. Pages missing from the lookup get nulls."""
    metadata = with_page_defaults(page_info).select(
        "lang", "page_id", "watchers", "visitingwatchers", "page_title"
    )
    return df.join(metadata, ["lang", "page_id"], "left")


def build_daily_report(
    daily: DataFrame,
    page_info: DataFrame,
    langs: Sequence[str] | None = None,
    threshold: int = PRIVACY_FLOOR,
) -> DataFrame:
    """Return the publishable rows enriched with the previous day's views and page metadata."""
    publishable = apply_privacy_filter(daily, langs, threshold)
    metadata = prefilter(page_info, publishable, ["lang", "page_id"])
    return enrich_metadata(with_previous_day_views(publishable), metadata).select(
        *REPORT_KEY,
        "source",
        "page_id",
        "sviews",
        "sviewsyesterday",
        "total_views",
        "watchers",
        "visitingwatchers",
        "page_title",
    )


def rank_report(report: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add `rank` within each daily report by descending views, without gaps or ties."""
    return Slicing(report, REPORT_KEY, [*RANK_ORDER, *tie_breakers]).row_numbers(
        report, "rank"
    )


def mask_censored(report: DataFrame, threshold: int = PRIVACY_FLOOR) -> DataFrame:
    """Format the three counts subject to suppression as text, replacing 0 with a label."""
    thresholds = {
        "sviewsyesterday": threshold,
        "watchers": WATCHER_FLOOR,
        "visitingwatchers": WATCHER_FLOOR,
    }
    return report.withColumns(
        {
            name: formats.format_masked_count(F.col(name), limit)
            for name, limit in thresholds.items()
        }
    )


def build_report_entries(
    report: DataFrame, threshold: int = PRIVACY_FLOOR, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Rank and mask report rows for display.

    The input is usually parsed from text, so it is materialized first to avoid reparsing.
    """
    return mask_censored(
        rank_report(materialize(report), tie_breakers), threshold
    ).select(
        *REPORT_KEY,
        "rank",
        "source",
        "page_id",
        "page_title",
        "sviews",
        "sviewsyesterday",
        "total_views",
        "watchers",
        "visitingwatchers",
    )


def render_sections(
    entries: DataFrame, reports: DataFrame, section_rows: int = SECTION_ROWS
) -> DataFrame:
    """Render the page for each `(dt, lang)` in `reports` as numbered sections to join by newlines.

    Sections hold a bounded number of entries, so a long report is rendered in parallel. The first
    begins with the header and the last ends with the footer, even when there are no entries.
    """
    bodies = (
        entries.withColumn("row", formats.format_report_row())
        .groupBy(*REPORT_KEY, F.expr(f"(rank - 1) div {section_rows}").alias("section"))
        .agg(
            F.count("*").alias("n_rows"),
            _concat_ordered_lines("row", "rank").alias("body"),
        )
    )
    # Ranks have no gaps, so the last section is the one that holds the last entry.
    entry_counts = entries.groupBy(*REPORT_KEY).agg(F.count("*").alias("entries"))
    is_last = F.col("section") * section_rows + F.col("n_rows") == F.col("entries")
    text = F.concat_ws(
        "\n",
        F.when(F.col("section") == 0, formats.format_page_header(F.col("dt"))),
        "body",
        F.when(is_last, formats.PAGE_FOOTER),
    )
    last_section = F.expr(f"greatest(entries - 1, 0) div {section_rows}")
    return (
        reports.join(entry_counts, REPORT_KEY, "left")
        .fillna({"entries": 0})
        .withColumn("section", F.explode(F.sequence(F.lit(0), last_section)))
        .join(bodies, [*REPORT_KEY, "section"], "left")
        .fillna({"n_rows": 0})
        .select(*REPORT_KEY, "section", "n_rows", text.alias("text"))
    )


def render_reports(sections: DataFrame) -> DataFrame:
    """Return one row per report with its edit summary and full page text, ready to post."""
    return (
        sections.groupBy(*REPORT_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _concat_ordered_lines("text", "section").alias("page_text"),
        )
        .select(
            *REPORT_KEY,
            "n_rows",
            formats.format_page_summary(F.col("dt")).alias("summary"),
            "page_text",
        )
    )


def find_privacy_violations(
    lines: DataFrame, threshold: int = PRIVACY_FLOOR
) -> DataFrame:
    """Return one row per published report line and violated rule, omitting the view counts."""
    entry_key = [*REPORT_KEY, "source", "page_id"]
    # Join back on the unique line number so heavily duplicated entries cannot skew the join.
    first_lines = lines.groupBy(*entry_key).agg(F.min("line_no").alias("line_no"))
    findings = {
        "low_views": F.col("sviews") <= threshold,
        "low_previous": F.col("sviewsyesterday").between(1, threshold),
        "over_total": F.col("sviews") > F.col("total_views"),
        "repeated": F.col("is_first").isNull(),
    }
    return lines.join(
        first_lines.selectExpr("line_no", "true AS is_first"), "line_no", "left"
    ).select("line_no", explode_matching_labels(findings).alias("finding"), *entry_key)


def _concat_ordered_lines(text_col: str, sort_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(sort_col, text_col)))[text_col], "\n"
    )
