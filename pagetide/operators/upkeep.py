"""Operational checks for scheduling the daily jobs and finding data to reprocess or refetch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import end_of_day, midnight, seconds_between
from pagetide.operators.referrals import REFERRAL_KEY, get_distinct_pages
from pagetide.operators.report import REPORT_KEY, stored_views
from pagetide.operators.skew import Slicing
from pagetide.policy import PRIVACY_FLOOR
from pagetide.storage import materialize

# Maximum number of pages per MediaWiki API request.
PAGES_PER_FETCH = 50


def compute_load_completeness(requests: DataFrame) -> DataFrame:
    """Compute the cumulative share of each day's referred requests loaded N hours after day end."""
    lag_hours = F.greatest(
        F.ceil(seconds_between(end_of_day("dt"), "loaded_at") / 3600), F.lit(0)
    )
    day_window = Window.partitionBy("dt")
    cumulative_requests = F.sum("requests").over(day_window.orderBy("hours_after"))
    return (
        requests.groupBy("dt", lag_hours.alias("hours_after"))
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "loaded_share", cumulative_requests / F.sum("requests").over(day_window)
        )
    )


def detect_table_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return rows whose counts differ between two versions of the daily table for the same days.

    `changes_report` flags rows that exceed the privacy threshold in either version.
    """
    counts = F.struct("sviews", "sviews_mobile", "total_views")
    stored_counts, recomputed_counts = (
        stored_views(df, "sviews_mobile").select(
            F.struct(*REFERRAL_KEY).alias("key"), counts.alias(name)
        )
        for name, df in (("stored", stored), ("fresh", recomputed))
    )
    return (
        stored_counts.join(recomputed_counts, "key", "full")
        .filter("NOT stored <=> fresh")
        .selectExpr(
            "key.*",
            """CASE WHEN stored IS NULL THEN 'missing'
                    WHEN fresh IS NULL THEN 'obsolete'
                    ELSE 'changed' END AS finding""",
            "stored.sviews AS stored_sviews",
            "fresh.sviews AS fresh_sviews",
            f"greatest(stored.sviews, fresh.sviews) > {PRIVACY_FLOOR} AS changes_report",
        )
    )


def find_previous_day_mismatches(
    report_rows: DataFrame, report_keys: DataFrame
) -> DataFrame:
    """Find report entries whose previous-day views do not match the previous day's report.

    `report_keys` holds the `(dt, lang)` of every report and is used to skip reports that have no
    predecessor. Duplicate entries within a report are compared using their maximum counts.
    """
    # Unpivot each row into two: its previous-day count (`claimed`), and its own count keyed on
    # the next day (`published`) for comparison with the next report.
    unpivoted = report_rows.filter("page_id IS NOT NULL").selectExpr(
        "source",
        "lang",
        "page_id",
        "stack(2, dt, sviewsyesterday, 0L, dt + 1, NULL, sviews) AS (dt, claimed, published)",
    )
    next_day_keys = report_keys.withColumn("dt", F.date_add("dt", 1))
    return (
        unpivoted.groupBy(*REFERRAL_KEY)
        .agg(F.expr("max(claimed) AS claimed"), F.expr("max(published) AS published"))
        .filter("claimed != published")
        .join(next_day_keys, REPORT_KEY, "left_semi")
        .selectExpr(
            *REFERRAL_KEY,
            """CASE WHEN claimed = 0 THEN 'withheld_but_published'
                    WHEN published = 0 THEN 'never_published'
                    ELSE 'other_count' END AS finding""",
        )
    )


def build_lookup_fetch_batches(
    listings: DataFrame, page_info: DataFrame, batch_size: int = PAGES_PER_FETCH
) -> DataFrame:
    """Build API request batches for pages that have not been fetched since their last listing.

    `page_ids` holds each batch's IDs in ascending order, pipe-delimited as the API expects.
    """
    joined = listings.join(page_info, ["lang", "page_id"], "left")
    is_current = F.coalesce(F.col("fetched_at") >= midnight("dt"), F.lit(False))
    pages_to_fetch = materialize(get_distinct_pages(joined.filter(~is_current)))
    return (
        Slicing(pages_to_fetch, ["lang"], ["page_id"])
        .row_numbers(pages_to_fetch, "place")
        .groupBy("lang", F.ceil(F.col("place") / batch_size).alias("batch_no"))
        .agg(
            F.expr("count(*) AS pages"),
            F.expr(
                "array_join(CAST(sort_array(collect_list(page_id)) AS ARRAY<STRING>), '|') page_ids"
            ),
        )
    )
