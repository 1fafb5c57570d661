"""Queries that load or upsert raw report lines, dumps and API responses into tables."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs import loads, upserts
from pagetide.operators.referrals import filter_languages
from pagetide.operators.report import get_listings
from pagetide.operators.revisions import slice_by_page
from pagetide.plans.dataset import Dataset
from pagetide.policy import STUDY_LANG
from pagetide.sources import responses
from pagetide.sources.tables import read_table
from pagetide.storage import create_temp_folder


def report_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of historical report files as typed rows."""
    lines = read_table(spark, data_dir, "report_lines")
    return loads.load_report_lines(lines, create_temp_folder(spark, "report-lines"))


def restriction_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page protection SQL dumps as one typed row per tuple."""
    lines = read_table(spark, data_dir, "restriction_dump")
    return loads.load_restriction_dump(lines, create_temp_folder(spark, "dumps"))


def page_info_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and watcher counts from its latest stored API response."""
    api_responses = read_table(spark, data_dir, "api_responses")
    return loads.load_page_info(api_responses, create_temp_folder(spark, "page-info"))


def page_info_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert API responses into the page lookup and return it with each page's merge outcome."""
    data = Dataset(spark, data_dir)
    lookup = upserts.page_lookup(
        spark, create_temp_folder(spark, "lookup"), data["page_info"]
    )
    return upserts.merge_page_info(
        lookup, data["api_responses"], create_temp_folder(spark, "merge")
    )


def page_info_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each page's known title and watcher counts, with validity intervals."""
    data = Dataset(spark, data_dir)
    output_dir = create_temp_folder(spark, "page-history")
    return loads.load_page_history(
        data["report_lines"], data["page_info"], data["api_responses"], output_dir
    )


def revision_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten paginated revision responses into one numbered history per article."""
    api_responses = read_table(spark, data_dir, "api_responses")
    revisions = loads.load_revisions(
        api_responses, create_temp_folder(spark, "fetched-revisions")
    )
    numbered = slice_by_page(revisions).row_numbers(revisions, "rev_no")
    return numbered.select("rev_id", "page_id", "rev_no", "ts", "sha1")


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched revisions and return the revision table with each row's merge outcome."""
    data = Dataset(spark, data_dir)
    table = upserts.revision_table(
        spark, create_temp_folder(spark, "revisions"), data["page_revisions"]
    )
    return upserts.merge_revisions(
        table, data["api_responses"], create_temp_folder(spark, "merge")
    )


def revision_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete revision fetches that must be retried before a study uses them."""
    data = Dataset(spark, data_dir)
    revision_responses = responses.filter_revision_responses(data["api_responses"])
    return responses.find_pagination_gaps(
        responses.parse_bodies(revision_responses), data["page_revisions"]
    )


def cohort_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's first and last appearance dates in historical report files."""
    lines = read_table(spark, data_dir, "report_lines")
    return loads.build_cohort(lines, f"{create_temp_folder(spark, 'cohort')}/files")


def watchers_at_first_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's watcher counts from the first report file that lists it."""
    lines = read_table(spark, data_dir, "report_lines")
    return loads.build_watcher_baseline(
        lines, f"{create_temp_folder(spark, 'baseline')}/files"
    )


def cohort_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later reports into the study cohort, keeping each article's earliest date."""
    data = Dataset(spark, data_dir)
    cohort = upserts.get_or_create_cohort_table(
        spark, create_temp_folder(spark, "cohort"), data["study_cohort"]
    )
    upserts.merge_appearances(
        cohort, get_listings(data["referral_history"], [STUDY_LANG]), "history"
    )
    upserts.merge_appearances(
        cohort, filter_languages(data.report_rows(), [STUDY_LANG]), "export"
    )
    return cohort.read()
