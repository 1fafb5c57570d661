"""The daily stages (extract, export, render), run individually, in sequence or as a backfill.

Every stage is idempotent and overwrites only the requested days. By default, a stage processes
yesterday for all languages.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.arguments import Day, Days, Langs, day_range, parse_days, parse_langs
from pagetide.functions.platforms import PUBLIC_PLATFORMS, Rules
from pagetide.operators import referrals, report
from pagetide.policy import (
    PRIVACY_FLOOR,
    RETENTION_THRESHOLD,
    SITE_FAMILY,
    STUDY_LANG,
    check_privacy_threshold,
)
from pagetide.sources import report_files
from pagetide.sources.daily_table import DailyTable
from pagetide.sources.ledger import RunLedger
from pagetide.sources.tables import read_rules, read_table, filter_days

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrafficInputs:
    """Inputs to the extract stage: the request log, hourly view totals and platform rules."""

    requests: DataFrame
    hourly_views: DataFrame
    rules: Rules = PUBLIC_PLATFORMS
    family: str = SITE_FAMILY

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, family: str = SITE_FAMILY
    ) -> "TrafficInputs":
        """Read the three input tables from `data_dir`."""
        requests = read_table(spark, data_dir, "request_log")
        hourly_views = read_table(spark, data_dir, "hourly_views")
        return cls(requests, hourly_views, read_rules(spark, data_dir), family)


@dataclass(frozen=True)
class RenderedReports:
    """Ranked, masked report `entries`, and their pages as numbered `sections` of bounded size."""

    entries: DataFrame
    sections: DataFrame

    def pages(self) -> DataFrame:
        """Return each full page as a single string, with its edit summary."""
        return report.render_reports(self.sections)


def extract_days(
    inputs: TrafficInputs,
    table: DailyTable,
    days: Days = None,
    langs: Langs = None,
    retention_threshold: int = RETENTION_THRESHOLD,
) -> None:
    """Aggregate referrals for the given days into the daily table, creating it if needed.

    Each day's partition is fully overwritten, so rerunning with fewer languages removes the others.
    """
    days = parse_days(days)
    with storage.scratch(table.spark) as checkpoint:
        referrals_df = referrals.build_daily_referrals(
            filter_days(inputs.requests, days),
            filter_days(inputs.hourly_views, days),
            inputs.rules,
            parse_langs(langs),
            retention_threshold,
            inputs.family,
            checkpoint,
        )
        table.overwrite_days(referrals_df, days)
    log.info("extracted %d days into %s", len(days), table.name)


def export_reports(
    daily_df: DataFrame,
    page_info: DataFrame,
    folder: str,
    days: Days = None,
    langs: Langs = None,
    privacy_threshold: int = PRIVACY_FLOOR,
) -> None:
    """Write the publishable rows of the daily table as report files into an existing folder."""
    spark, days, langs = daily_df.sparkSession, parse_days(days), parse_langs(langs)
    check_privacy_threshold(privacy_threshold)
    storage.require_folder(spark, folder)

    with_lookback_df = filter_days(
        daily_df, {*days, *(day - timedelta(days=1) for day in days)}
    )
    report_df = report.build_daily_report(
        with_lookback_df, page_info, langs, privacy_threshold
    )
    report_df = storage.materialize(report_df.filter(F.col("dt").isin(days)))
    if langs is None:
        # Include previously exported reports so that their stale files are emptied.
        report_keys = set(
            product(days, _collect_languages(with_lookback_df) or {STUDY_LANG})
        )
        report_keys |= report_files.list_exported_reports(spark, folder, days)
    else:
        report_keys = set(product(days, langs))
    report_files.write_report_tsv(
        report_df, report_files.create_report_keys_df(spark, report_keys), folder
    )
    log.info("exported %d reports to %s", len(report_keys), folder)


def render_report_files(
    spark: SparkSession,
    report_folder: str,
    page_folder: str,
    days: Days = None,
    langs: Langs = None,
    privacy_threshold: int = PRIVACY_FLOOR,
) -> RenderedReports:
    """Render the exported reports as text files without publishing them.

    Raises FileNotFoundError if a report was never exported, since it would otherwise look like a
    day with no traffic.
    """
    days, langs = parse_days(days), parse_langs(langs)
    check_privacy_threshold(privacy_threshold)
    exported_keys = report_files.list_exported_reports(spark, report_folder, days)
    report_keys = exported_keys if langs is None else set(product(days, langs))
    missing_days = {day for day, _ in report_keys - exported_keys} | (
        set(days) - {day for day, _ in exported_keys}
    )
    if missing_days:
        raise FileNotFoundError(
            f"{report_folder} lacks a report for {min(missing_days)}"
        )

    report_df = referrals.filter_languages(
        report_files.read_report_tsv(spark, report_folder, days), langs
    )
    entries = storage.materialize(
        report.build_report_entries(report_df, privacy_threshold)
    )
    return _write_pages(
        entries, report_files.create_report_keys_df(spark, report_keys), page_folder
    )


def render_report_lines(
    lines_df: DataFrame, folder: str, days: Days = None
) -> RenderedReports:
    """Render raw report lines to `folder/pages` without publishing them.

    Use `report_files.read_report_files` to load `lines_df` from any path. Malformed lines are
    skipped and written to `folder/rejected`.
    """
    days = parse_days(days)
    lines_df = lines_df.filter(F.col("report_date").isin(days))
    report_files.write_rejected(
        report_files.filter_rejected_lines(lines_df), f"{folder}/rejected", days
    )
    entries = report.build_report_entries(
        report_files.parse_valid_lines(lines_df), tie_breakers=["line_no"]
    )
    return _write_pages(
        entries, report_files.get_distinct_report_keys(lines_df), f"{folder}/pages"
    )


def run_daily(
    inputs: TrafficInputs,
    page_info: DataFrame,
    table: DailyTable,
    folder: str,
    days: Days = None,
    langs: Langs = None,
    retention_threshold: int = RETENTION_THRESHOLD,
    privacy_threshold: int = PRIVACY_FLOOR,
    redo: bool = False,
) -> DataFrame:
    """Extract the given days, export them to `folder/reports` and render them to `folder/pages`.

    Completed stages are recorded in `folder/ledger`, so calling this again resumes an interrupted
    run. `redo` reprocesses completed days to pick up late-arriving requests or new settings. Also
    include the following day if it is already published, since it shows the previous day's counts.
    Without `redo`, a day completed with different languages or thresholds raises an error.

    Returns the entries of the pages rendered by this call (empty if all days were already done).
    """
    spark = table.spark
    days = parse_days(days)
    langs = parse_langs(langs)
    check_privacy_threshold(privacy_threshold)
    storage.require_folder(spark, folder)
    report_folder = storage.make_folder(spark, f"{folder}/reports")
    page_folder = f"{folder}/pages"
    extract_settings = _build_extract_settings(inputs, langs, retention_threshold)
    publish_settings = {"privacy_threshold": privacy_threshold}
    ledger = RunLedger(
        spark,
        f"{folder}/ledger",
        extract=extract_settings,
        export=publish_settings,
        render=publish_settings,
    )

    if pending_days := days if redo else ledger.pending("extract", days):
        extract_days(inputs, table, pending_days, langs, retention_threshold)
        ledger.record("extract", pending_days)
    if pending_days := ledger.pending("export", days, after="extract"):
        export_reports(
            table.read(),
            page_info,
            report_folder,
            pending_days,
            langs,
            privacy_threshold,
        )
        ledger.record("export", pending_days)
    if pending_days := ledger.pending("render", days, after="export"):
        rendered = render_report_files(
            spark, report_folder, page_folder, pending_days, langs, privacy_threshold
        )
        ledger.record("render", pending_days)
        return rendered.entries
    return report.build_report_entries(
        report_files.read_report_tsv(spark, report_folder, [])
    )


def backfill(
    inputs: TrafficInputs,
    table: DailyTable,
    ledger_path: str,
    first: Day,
    last: Day,
    langs: Langs = None,
    retention_threshold: int = RETENTION_THRESHOLD,
    days_per_step: int = 7,
    stop_after: int | None = None,
) -> list[date]:
    """Extract the pending days in a range, oldest first, and return those completed by this run.

    Days are written and recorded in batches, so an interruption loses at most one batch.
    `stop_after` limits the number of days processed, to split a long backfill across several runs.
    """
    days = day_range(first, last)
    langs = parse_langs(langs)
    extract_settings = _build_extract_settings(inputs, langs, retention_threshold)
    ledger = RunLedger(table.spark, ledger_path, extract=extract_settings)
    pending_days = ledger.pending("extract", days)[:stop_after]
    for batch in batched(pending_days, days_per_step):
        extract_days(inputs, table, batch, langs, retention_threshold)
        ledger.record("extract", batch)
    return pending_days


def _build_extract_settings(
    inputs: TrafficInputs, langs: Langs, retention_threshold: int
) -> dict:
    return {
        "family": inputs.family,
        "langs": langs and sorted(langs),
        "retention_threshold": retention_threshold,
    }


def _write_pages(
    entries: DataFrame, reports: DataFrame, folder: str
) -> RenderedReports:
    sections = storage.materialize(report.render_sections(entries, reports))
    report_files.write_pages(sections, folder)
    return RenderedReports(entries, sections)


def _collect_languages(daily_df: DataFrame) -> set[str]:
    return {row.lang for row in daily_df.select("lang").distinct().collect()}
