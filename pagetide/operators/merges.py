"""Compute the upserts that merge newly fetched rows into a stored table.

Each function returns only the rows to insert or update, so merges are idempotent: merging the same
input again writes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.skew import prefilter


def get_page_upserts(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return fetched pages that are missing from the lookup or have a strictly later `fetched_at`."""
    join_keys = ["lang", "page_id"]
    existing = prefilter(stored, fetched, join_keys).selectExpr(
        *join_keys, "fetched_at AS stored_at"
    )
    return (
        fetched.join(existing, join_keys, "left")
        .filter("stored_at IS NULL OR fetched_at > stored_at")
        .selectExpr(
            *stored.columns, "if(stored_at IS NULL, 'inserted', 'updated') AS outcome"
        )
    )


def get_revision_upserts(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return fetched revisions that are new or whose hash was hidden, restored or replaced.

    Updates preserve the stored `page_id` and `ts`.
    """
    existing = prefilter(stored, fetched, ["rev_id"]).selectExpr(
        "rev_id", "struct(page_id, ts, sha1) AS stored"
    )
    return (
        fetched.join(existing, "rev_id", "left")
        .filter("stored IS NULL OR NOT (sha1 <=> stored.sha1)")
        .selectExpr(
            "rev_id",
            "coalesce(stored.page_id, page_id) AS page_id",
            "coalesce(stored.ts, ts) AS ts",
            "sha1",
            "if(stored IS NULL, 'inserted', 'updated') AS outcome",
        )
    )


def get_cohort_upserts(cohort: DataFrame, reports: DataFrame, origin: str) -> DataFrame:
    """Return reported pages that are new to the cohort or appear before their `first_date`."""
    first_dates = (
        reports.filter("page_id IS NOT NULL")
        .groupBy("page_id")
        .agg(F.min("dt").alias("first_date"))
    )
    return (
        first_dates.join(
            cohort.selectExpr("page_id", "first_date AS known"), "page_id", "left"
        )
        .filter("known IS NULL OR first_date < known")
        .select("page_id", "first_date", F.lit(origin).alias("origin"))
    )
