"""Run the daily jobs, the studies or any named query from a scheduler or a shell."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.arguments import day_range, parse_day, yesterday
from pagetide.functions.dates import Span
from pagetide.jobs import archive, daily, evaluation, loads, studies
from pagetide.operators.bootstrap import Bootstrap
from pagetide.plans.catalog import QUERIES
from pagetide.plans.dataset import Dataset
from pagetide.policy import (
    PRIVACY_FLOOR,
    RETENTION_THRESHOLD,
    SITE_FAMILY,
    STUDY_DAYS,
    STUDY_LANG,
    ProtectionScope,
)
from pagetide.session import get_session
from pagetide.sources.daily_table import DailyTable
from pagetide.sources.dumps import read_sql_dump
from pagetide.sources.report_files import read_report_files
from pagetide.storage import save

OPTIONS = {
    "data": {"required": True, "help": "folder of input tables"},
    "folder": {"required": True, "help": "output folder"},
    "reports": {"required": True, "help": "folder of exported report files"},
    "file": {"required": True, "help": "tab-separated report file"},
    "archive": {
        "required": True,
        "help": "folder of report files, LANG/...YYYY_MM_DD.tsv",
    },
    "histories": {
        "required": True,
        "help": "tab-separated history file, or a folder of them",
    },
    "table": {"required": True, "help": "name of the daily table"},
    "location": {"help": "folder of the daily table (default: in the warehouse)"},
    "day": {"type": parse_day, "help": "first day, as YYYY-MM-DD (default: yesterday)"},
    "last-day": {"type": parse_day, "help": "last day (default: the first)"},
    "langs": {"nargs": "+", "help": "languages (default: all)"},
    "lang": {"default": STUDY_LANG, "help": "language of the wiki"},
    "family": {"default": SITE_FAMILY, "help": "site family whose views are counted"},
    "retention-threshold": {
        "type": int,
        "default": RETENTION_THRESHOLD,
        "help": "store above this",
    },
    "privacy-threshold": {
        "type": int,
        "default": PRIVACY_FLOOR,
        "help": "publish above this",
    },
    "redo": {"action": "store_true", "help": "start finished days over"},
    "ledger": {"required": True, "help": "folder that records the finished days"},
    "stop-after": {"type": int, "help": "end this run after so many days"},
    "cohort": {"help": "cohort file (default: the study_cohort table)"},
    "baseline": {"help": "baseline file (default: the watcher_baseline table)"},
    "dumps": {
        "nargs": 2,
        "help": "start and end dump files (default: the restriction_dump table)",
    },
    "wiki": {
        "default": ProtectionScope.wiki_db,
        "help": "wiki named in the change log",
    },
    "start": {
        "type": parse_day,
        "default": ProtectionScope.start,
        "help": "day of the start dump",
    },
    "end": {
        "type": parse_day,
        "default": ProtectionScope.end,
        "help": "day of the end dump",
    },
    "window-days": {
        "type": int,
        "default": STUDY_DAYS,
        "help": "days on either side of a report",
    },
    "alpha": {
        "type": float,
        "default": Bootstrap.alpha,
        "help": "intervals cover 1 - alpha",
    },
    "resamples": {
        "type": int,
        "default": Bootstrap.resamples,
        "help": "bootstrap resamples",
    },
    "seed": {"type": int, "default": Bootstrap.seed, "help": "bootstrap seed"},
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "output": {"help": "save the result as Parquet in this new folder"},
}


def extract(spark: SparkSession, args: Namespace) -> None:
    """Aggregate referrals for the given days into the daily table."""
    daily.extract_days(
        _read_inputs(spark, args),
        _table(spark, args),
        _parse_day_range(args),
        args.langs,
        args.retention_threshold,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export publishable counts for the given days as report files."""
    daily_df = _table(spark, args).read()
    page_info = Dataset(spark, args.data)["page_info"]
    daily.export_reports(
        daily_df,
        page_info,
        args.folder,
        _parse_day_range(args),
        args.langs,
        args.privacy_threshold,
    )


def render(spark: SparkSession, args: Namespace) -> None:
    """Render report files for the given days as wiki pages."""
    daily.render_report_files(
        spark,
        args.reports,
        args.folder,
        _parse_day_range(args),
        args.langs,
        args.privacy_threshold,
    )


def render_file(spark: SparkSession, args: Namespace) -> None:
    """Render a report file at any path as the wiki page for the given day and language."""
    day = args.day or yesterday()
    daily.render_report_lines(
        read_report_files(spark, args.file, args.lang, day), args.folder, day
    )


def import_archive(spark: SparkSession, args: Namespace) -> None:
    """Import an archive of report files and render a page for each."""
    archive.import_archive(spark, args.archive, args.folder)


def import_file(spark: SparkSession, args: Namespace) -> None:
    """Import one report file for the given day and language, and render its page."""
    archive.import_file(spark, args.file, args.folder, args.lang, args.day)


def run(spark: SparkSession, args: Namespace) -> None:
    """Extract, export and render the given days, resuming any interrupted run."""
    daily.run_daily(
        _read_inputs(spark, args),
        Dataset(spark, args.data)["page_info"],
        _table(spark, args),
        args.folder,
        _parse_day_range(args),
        args.langs,
        args.retention_threshold,
        args.privacy_threshold,
        args.redo,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Extract the pending days in a date range, oldest first."""
    days = _parse_day_range(args)
    daily.backfill(
        _read_inputs(spark, args),
        _table(spark, args),
        args.ledger,
        days[0],
        days[-1],
        args.langs,
        args.retention_threshold,
        stop_after=args.stop_after,
    )


def edit_study(spark: SparkSession, args: Namespace) -> None:
    """Estimate edits and reverts before and after articles were first reported."""
    dataset = Dataset(spark, args.data)
    cohort = args.cohort or dataset["study_cohort"]
    window = Span(days=args.window_days)
    result_df = studies.edit_study(
        cohort, dataset["page_revisions"], args.folder, window, _build_bootstrap(args)
    )
    result_df.show(truncate=False)


def protection_study(spark: SparkSession, args: Namespace) -> None:
    """Count the articles whose protections changed after they were first reported."""
    dataset = Dataset(spark, args.data)
    scope = ProtectionScope(args.wiki, args.start, args.end)
    cohort = args.cohort or dataset["study_cohort"]
    dump_df = _read_dump_lines(dataset, args)
    changes_df = dataset["restriction_changes"]
    studies.protection_study(cohort, dump_df, changes_df, args.folder, scope).show(
        truncate=False
    )


def watcher_study(spark: SparkSession, args: Namespace) -> None:
    """Estimate the change in watchers since articles were first reported."""
    dataset = Dataset(spark, args.data)
    baseline = args.baseline or dataset["watcher_baseline"]
    responses_df = dataset["api_responses"]
    result_df = studies.watcher_study(
        baseline, responses_df, args.folder, args.lang, _build_bootstrap(args)
    )
    result_df.show(truncate=False)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Run all three studies on previously reported articles, resuming any interrupted run."""
    inputs = evaluation.StudyInputs.read(spark, args.data)
    scope = ProtectionScope(args.wiki, args.start, args.end)
    evaluation.evaluate_reports(inputs, args.folder, args.seed, args.lang, scope).show(
        truncate=60
    )


def export_histories(spark: SparkSession, args: Namespace) -> None:
    """Export the edit study's anchors and revision histories as TSV files."""
    dataset = Dataset(spark, args.data)
    cohort = args.cohort or dataset["study_cohort"]
    window = Span(days=args.window_days)
    studies.export_study_files(cohort, dataset["page_revisions"], args.folder, window)


def count_histories(spark: SparkSession, args: Namespace) -> None:
    """Count edits and reverts per article using only saved history files."""
    _output_result(studies.count_saved_histories(spark, args.histories), args)


def export_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Export the reported articles' protections from each dump, with one column per type."""
    dataset = Dataset(spark, args.data)
    cohort = args.cohort or dataset["study_cohort"]
    studies.export_snapshots(cohort, _read_dump_lines(dataset, args), args.folder).show(
        truncate=60
    )


def page_history(spark: SparkSession, args: Namespace) -> None:
    """Load the history of each page's title and watcher counts, with validity intervals."""
    dataset = Dataset(spark, args.data)
    tables = dataset["report_lines"], dataset["page_info"], dataset["api_responses"]
    loads.load_page_history(*tables, args.folder).show(truncate=60)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows."""
    _output_result(QUERIES[args.name](spark, args.data), args)


_DAY_OPTIONS = ("day", "last-day", "langs")
_EXTRACT_OPTIONS = (
    "data",
    "table",
    "location",
    *_DAY_OPTIONS,
    "family",
    "retention-threshold",
)
_BOOTSTRAP_OPTIONS = ("alpha", "resamples", "seed")
COMMANDS = {
    extract: _EXTRACT_OPTIONS,
    export: ("data", "table", "location", "folder", *_DAY_OPTIONS, "privacy-threshold"),
    render: ("reports", "folder", *_DAY_OPTIONS, "privacy-threshold"),
    render_file: ("file", "folder", "day", "lang"),
    import_archive: ("archive", "folder"),
    import_file: ("file", "folder", "day", "lang"),
    run: (*_EXTRACT_OPTIONS, "folder", "privacy-threshold", "redo"),
    backfill: (*_EXTRACT_OPTIONS, "ledger", "stop-after"),
    edit_study: ("data", "folder", "cohort", "window-days", *_BOOTSTRAP_OPTIONS),
    protection_study: ("data", "folder", "cohort", "dumps", "wiki", "start", "end"),
    watcher_study: ("data", "folder", "baseline", "lang", *_BOOTSTRAP_OPTIONS),
    evaluate: ("data", "folder", "seed", "lang", "wiki", "start", "end"),
    export_histories: ("data", "folder", "cohort", "window-days"),
    count_histories: ("histories", "output"),
    export_snapshots: ("data", "folder", "cohort", "dumps", "start", "end"),
    page_history: ("data", "folder"),
    query: ("data", "name", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start Spark and run the chosen command."""
    parser = ArgumentParser(prog="pagetide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    args.command(get_session(), args)


def _read_inputs(spark: SparkSession, args: Namespace) -> daily.TrafficInputs:
    return daily.TrafficInputs.read(spark, args.data, args.family)


def _table(spark: SparkSession, args: Namespace) -> DailyTable:
    return DailyTable(spark, args.table, args.location)


def _parse_day_range(args: Namespace) -> list[date]:
    first_day = args.day or yesterday()
    return day_range(first_day, args.last_day or first_day)


def _build_bootstrap(args: Namespace) -> Bootstrap:
    return Bootstrap(args.alpha, args.resamples, args.seed)


def _read_dump_lines(dataset: Dataset, args: Namespace) -> DataFrame:
    if args.dumps:
        return read_sql_dump(
            dataset.spark, {args.start: args.dumps[0], args.end: args.dumps[1]}
        )
    return dataset["restriction_dump"]


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    (save(result_df, args.output) if args.output else result_df).show(truncate=60)
