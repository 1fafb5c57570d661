"""Import flat report files into the report lines table and render a page for each.

The output folder must already exist. Its `report_lines.parquet` can replace the input table of the
same name in any job, and `pages` contains the rendered pages. Nothing is published to the wiki.
Reimporting a file overwrites only its own day and language. Dates and paths are validated before
anything is written.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.arguments import Day, parse_days
from pagetide.operators import report
from pagetide.policy import STUDY_LANG
from pagetide.sources import report_files
from pagetide.sources.report_archive import (
    LineTable,
    list_archive_files,
    resolve_report_path,
)
from pagetide.sources.report_files import ReportKey

log = logging.getLogger(__name__)


def import_archive(spark: SparkSession, archive: str, folder: str) -> DataFrame:
    """Import every `LANG/...YYYY_MM_DD.tsv` in an archive and return all stored lines."""
    return _import_files(spark, list_archive_files(spark, archive), folder)


def import_file(
    spark: SparkSession,
    path: str,
    folder: str,
    lang: str = STUDY_LANG,
    day: Day | None = None,
) -> DataFrame:
    """Import one file as the report for `day` (default: yesterday) and return all stored lines."""
    (day,) = parse_days(day)
    return _import_files(spark, {(day, lang): resolve_report_path(spark, path)}, folder)


def _import_files(
    spark: SparkSession, files: Mapping[ReportKey, str], folder: str
) -> DataFrame:
    storage.require_folder(spark, folder)
    table = LineTable(spark, folder)
    if not files:
        log.warning("there are no report files to import")
        return table.read()
    with storage.scratch(spark) as checkpoint:
        lines_df = table.numbered_lines(files, checkpoint)
        ranked_df = checkpoint(
            report.rank_report(
                checkpoint(report_files.parse_valid_lines(lines_df)), ["line_no"]
            )
        )
        classified_df = lines_df.withColumn(
            "status", report_files.classify_line(F.col("line"))
        ).join(ranked_df.select("line_no", "rank"), "line_no", "left")
        report_keys_df = report_files.create_report_keys_df(spark, files)
        sections_df = report.render_sections(
            report.mask_censored(ranked_df), report_keys_df
        )
        storage.run_concurrently(
            spark,
            lambda: table.replace(classified_df, files),
            lambda: report_files.write_pages(sections_df, f"{folder}/pages"),
        )
    log.info("imported %d report files into %s", len(files), folder)
    return table.read()
