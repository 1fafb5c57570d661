"""Build an SCD Type 2 history of each page's title and watcher counts from multiple sources."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pagetide.functions.dates import end_of_day, midnight
from pagetide.operators.report import with_page_defaults
from pagetide.operators.skew import Slicing

PAGE_KEY = ["lang", "page_id"]
TRACKED_COLUMNS = ["page_title", "watchers", "visitingwatchers"]
# Ordered from lowest to highest priority.
ORIGINS = ("report", "lookup", "response")


def build_observations(
    report_rows: DataFrame, page_info: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return one row per page and `seen_at`, with the tracked values (`shows`) and their `origin`.

    Report rows are timestamped at the end of their day and used only if all three values are set.
    Observations with the same timestamp are deduplicated by origin priority, then by latest write.
    """
    complete_rows = report_rows.dropna(subset=["page_id", *TRACKED_COLUMNS])
    fetched_at, zero = F.col("fetched_at"), F.lit(0)
    observations = (
        _to_observations(
            complete_rows, "report", end_of_day("dt"), F.col("line_no"), zero
        )
        .unionByName(_to_observations(page_info, "lookup", fetched_at, zero, zero))
        .unionByName(
            _to_observations(
                entries,
                "response",
                fetched_at,
                F.col("response_id"),
                F.col("page_place"),
            )
        )
    )
    return (
        observations.groupBy(*PAGE_KEY, "seen_at")
        .agg(F.expr("max(struct(trust, record, place, origin, shows)) AS best"))
        .select(*PAGE_KEY, "seen_at", "best.origin", "best.shows")
    )


def build_page_versions(observations: DataFrame) -> DataFrame:
    """Collapse a page's consecutive observations with identical values into one version row.

    `valid_to` is exclusive, and null for the current version. Only a version's first and last
    observations are needed, and both are detected from adjacent rows, so skewed pages can be
    processed in slices. `observations` is scanned more than once and should be materialized.
    """
    slicing = Slicing(observations, PAGE_KEY, ["seen_at"])
    boundaries = slicing.with_neighbours(
        observations, 1, _flag_version_boundaries
    ).filter("starts OR ends")
    versions = slicing.with_neighbours(
        slicing.reusable(boundaries), 1, _add_version_end
    ).filter("starts")
    return versions.selectExpr(
        *PAGE_KEY,
        "seen_at AS valid_from",
        "last.next_at AS valid_to",
        "last.seen_at AS last_seen",
        "shows.*",
        "origin",
    )


def get_versions_as_of(versions: DataFrame, day: Column) -> DataFrame:
    """Return each page's version as of 00:00 UTC on `day`, omitting pages first seen later."""
    as_of = midnight(day)
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return versions.filter((F.col("valid_from") <= as_of) & still_valid)


def _to_observations(
    rows: DataFrame, origin: str, seen_at: Column, record_id: Column, position: Column
) -> DataFrame:
    return with_page_defaults(rows).select(
        *PAGE_KEY,
        seen_at.alias("seen_at"),
        F.lit(ORIGINS.index(origin)).alias("trust"),
        record_id.alias("record"),
        position.alias("place"),
        F.lit(origin).alias("origin"),
        F.struct(*TRACKED_COLUMNS).alias("shows"),
    )


def _flag_version_boundaries(rows: DataFrame, in_time: WindowSpec) -> DataFrame:
    return rows.withColumns(
        {
            "starts": ~F.lag("shows").over(in_time).eqNullSafe(F.col("shows")),
            "ends": ~F.lead("shows").over(in_time).eqNullSafe(F.col("shows")),
            "next_at": F.lead("seen_at").over(in_time),
        }
    )


def _add_version_end(limits: DataFrame, in_time: WindowSpec) -> DataFrame:
    timestamps = F.struct("seen_at", "next_at")
    next_timestamps = F.lead(timestamps).over(in_time)
    return limits.withColumn(
        "last", F.when(F.col("ends"), timestamps).otherwise(next_timestamps)
    )
