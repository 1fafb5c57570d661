"""Queries that run the daily jobs over all input dates and return their stored output."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import partition_day
from pagetide.jobs import daily
from pagetide.sources.daily_table import DailyTable
from pagetide.sources.ledger import RunLedger
from pagetide.sources.report_files import read_report_tsv
from pagetide.sources.schemas import TABLE_SCHEMAS
from pagetide.sources.tables import (
    list_distinct_days,
    get_table_date_range,
    read_table,
    list_table_days,
)
from pagetide.storage import create_temp_folder

BACKFILL_THRESHOLD = 20
FIRST_SLOT_DAYS = 3


def daily_referral_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table of views per platform and article from the full request log."""
    inputs = daily.TrafficInputs.read(spark, data_dir)
    with _temp_daily_table(spark) as table:
        daily.extract_days(
            inputs, table, list_table_days(spark, data_dir, "request_log")
        )
    return _read_stored_rows(table)


def daily_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export report files for every day in the stored daily table and read them back."""
    history, page_info = (
        read_table(spark, data_dir, t) for t in ("referral_history", "page_info")
    )
    days = list_table_days(spark, data_dir, "referral_history")
    output_dir = create_temp_folder(spark, "reports")
    daily.export_reports(history, page_info, output_dir, days)
    return read_report_tsv(spark, output_dir, days)


def report_page_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each historical report as a wiki page with an edit summary."""
    lines = read_table(spark, data_dir, "report_lines")
    days = [row.report_date for row in lines.select("report_date").distinct().collect()]
    pages = daily.render_report_lines(
        lines, create_temp_folder(spark, "pages"), days
    ).pages()
    return pages.withColumnRenamed("dt", "report_date")


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages for the request log's dates and return the ranked, masked entries."""
    inputs = daily.TrafficInputs.read(spark, data_dir)
    page_info = read_table(spark, data_dir, "page_info")
    days = list_table_days(spark, data_dir, "request_log")
    output_dir = create_temp_folder(spark, "daily-run")
    with _temp_daily_table(
        spark, read_table(spark, data_dir, "referral_history")
    ) as table:
        return daily.run_daily(inputs, page_info, table, output_dir, days)


def referral_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after rerunning English for the log's dates and the preceding day."""
    inputs = daily.TrafficInputs.read(spark, data_dir)
    with _temp_daily_table(
        spark, read_table(spark, data_dir, "referral_history")
    ) as table:
        if days := get_table_date_range(spark, data_dir, "request_log"):
            daily.extract_days(
                inputs, table, [days[0] - timedelta(days=1), *days], langs="en"
            )
    return _read_stored_rows(table)


def referral_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after three days, resume it, and return each day's totals and run number."""
    inputs = daily.TrafficInputs.read(spark, data_dir)
    ledger_dir = create_temp_folder(spark, "ledger")
    with _temp_daily_table(spark) as table:
        if days := get_table_date_range(spark, data_dir, "request_log"):
            for stop_after in (FIRST_SLOT_DAYS, None):
                daily.backfill(
                    inputs,
                    table,
                    ledger_dir,
                    days[0],
                    days[-1],
                    retention_threshold=BACKFILL_THRESHOLD,
                    stop_after=stop_after,
                )
    daily_stats = (
        _read_stored_rows(table)
        .groupBy(partition_day().alias("dt"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sum(sviews_desktop) AS sviews_desktop"),
            F.expr("sum(sviews_mobile) AS sviews_mobile"),
            F.expr("count_if(total_views IS NULL) AS without_total"),
        )
    )
    completed_days = RunLedger(spark, ledger_dir).entries().select("dt", "run_no")
    return completed_days.join(daily_stats, "dt", "left").fillna(0)


@contextmanager
def _temp_daily_table(
    spark: SparkSession, history: DataFrame | None = None
) -> Iterator[DailyTable]:
    """Yield a daily table in a temporary directory and drop its catalog entry on exit."""
    table = DailyTable(
        spark, f"pagetide_daily_{uuid.uuid4().hex}", create_temp_folder(spark, "daily")
    )
    table.create()
    try:
        if history is not None:
            table.overwrite_days(history, list_distinct_days(history))
        yield table
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table.name})


def _read_stored_rows(table: DailyTable) -> DataFrame:
    return table.spark.read.schema(TABLE_SCHEMAS["referral_history"]).parquet(
        table.location
    )
