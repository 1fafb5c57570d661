"""Upsert jobs for the page lookup, revision and cohort tables.

Merges are safe to interrupt or retry at any point; see `pagetide.sources.versioned`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.jobs import loads
from pagetide.operators import cohorts, merges
from pagetide.operators.report import with_page_defaults
from pagetide.policy import STUDY_LANG
from pagetide.sources.schemas import TABLE_SCHEMAS
from pagetide.sources.versioned import KeyedTable

LOOKUP_KEY = ["lang", "page_id"]
LOOKUP_SCHEMA = """
    lang STRING, page_id BIGINT, page_title STRING, watchers BIGINT, visitingwatchers BIGINT,
    fetched_at TIMESTAMP"""
COHORT_SCHEMA = "page_id BIGINT, first_date DATE, origin STRING"


def page_lookup(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Return the page lookup table at `path`, seeding it from `initial` if it is new."""
    table = KeyedTable(spark, path, LOOKUP_SCHEMA, LOOKUP_KEY)
    if initial is not None and table.is_new():
        table.upsert(with_page_defaults(initial))
    return table


def revision_table(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Return the revision table at `path`, seeding it from `initial` if it is new."""
    table = KeyedTable(spark, path, TABLE_SCHEMAS["page_revisions"], ["rev_id"])
    if initial is not None and table.is_new():
        table.upsert(initial.distinct())
    return table


def get_or_create_cohort_table(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Return the cohort table at `path`, seeding it from the raw rows in `initial` if it is new.

    Seed rows with an invalid date are written to `path/rejected`.
    """
    table = KeyedTable(spark, path, COHORT_SCHEMA, ["page_id"])
    if initial is not None and table.is_new():
        rejected_table = KeyedTable(
            spark, f"{path}/rejected", TABLE_SCHEMAS["study_cohort"], ["page_id"]
        )
        rejected_table.upsert(cohorts.rejected_cohort(initial), version=0)
        table.upsert(
            cohorts.filter_valid_cohort(initial).withColumn("origin", F.lit("cohort"))
        )
    return table


def merge_page_info(
    lookup: KeyedTable, api_responses: DataFrame, run_folder: str
) -> DataFrame:
    """Upsert each page's latest response unless the existing lookup row is at least as recent.

    Returns the merged lookup with each page's `outcome`. The fetched pages, rejected responses and
    changes are written to `run_folder`.
    """
    fetched = loads.load_page_info(api_responses, run_folder)
    return _apply_changes(
        lookup, merges.get_page_upserts(lookup.read(), fetched), LOOKUP_KEY, run_folder
    )


def merge_revisions(
    table: KeyedTable, api_responses: DataFrame, run_folder: str, lang: str = STUDY_LANG
) -> DataFrame:
    """Upsert fetched revisions, inserting new ones and updating the hashes of existing ones.

    Returns the merged table with each revision's `outcome`. The fetched revisions, rejected
    responses and changes are written to `run_folder`.
    """
    fetched = loads.load_revisions(api_responses, run_folder, lang)
    return _apply_changes(
        table,
        merges.get_revision_upserts(table.read(), fetched),
        ["rev_id"],
        run_folder,
    )


def merge_appearances(cohort: KeyedTable, reports: DataFrame, origin: str) -> None:
    """Upsert `(page_id, dt)` report rows into the cohort, keeping each page's earliest date."""
    cohort.upsert(merges.get_cohort_upserts(cohort.read(), reports, origin))


def _apply_changes(
    table: KeyedTable, changes: DataFrame, key_cols: Sequence[str], run_folder: str
) -> DataFrame:
    changes = storage.save(changes, f"{run_folder}/changes")
    table.upsert(changes)
    outcomes = table.read().join(
        changes.select(*key_cols, "outcome"), list(key_cols), "left"
    )
    return outcomes.fillna({"outcome": "kept"})
