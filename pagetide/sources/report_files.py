"""Report files: tab-separated, one folder per day and language, `dt=2020-04-01/lang=en`."""

from collections.abc import Collection, Sequence
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.skew import Slicing
from pagetide.storage import glob, replace_partitions

ReportKey = tuple[date, str]

FIELDS = {
    "source": "STRING",
    "page_id": "BIGINT",
    "sviews": "BIGINT",
    "sviewsyesterday": "BIGINT",
    "total_views": "BIGINT",
    "watchers": "BIGINT",
    "visitingwatchers": "BIGINT",
    "page_title": "STRING",
}
FILE_KEY = ["dt", "lang"]
HEADER_LINE = "\t".join(FIELDS)

# Escape quotes by doubling them and disable whitespace trimming, so titles round-trip unchanged.
TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "extension": "tsv",
}

# Older exports wrote integers as floats, such as 45.0.
_NUMBER_PATTERN = r"(?:[0-9]{1,18}(?:\.0)?)"
_VALID_LINE_PATTERN = rf"\A[^\t]+\t{_NUMBER_PATTERN}?(?:\t{_NUMBER_PATTERN}){{2}}(?:\t{_NUMBER_PATTERN}?){{3}}\t[^\t]*\z"
# Placeholder that Spark uses in folder names for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_report_files(
    spark: SparkSession, path: str, lang: str, day: date | None = None
) -> DataFrame:
    """Read raw report lines from a file, folder or glob pattern.

    If `day` is omitted, each filename must contain its date, as in `report_2020_04_01.tsv`.
    """
    filename = F.col("_metadata.file_name")
    date_str = F.translate(
        F.regexp_extract(filename, r"\d{4}[-_]\d\d[-_]\d\d", 0), "_", "-"
    )
    date_error = F.raise_error(
        F.concat(F.lit("no date in the name of the report file "), filename)
    )
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_no"),
        (
            F.lit(day) if day else F.coalesce(date_str.try_cast("date"), date_error)
        ).alias("report_date"),
        F.lit(lang).alias("lang"),
        F.col("value").alias("line"),
    )


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Parse report lines into typed rows dated by `dt`, dropping headers and malformed lines."""
    _, *numeric_fields, _ = FIELDS
    return (
        lines_df.filter(F.col("line").rlike(_VALID_LINE_PATTERN))
        .withColumn("fields", F.split("line", "\t"))
        .select(
            "line_no",
            F.col("report_date").alias("dt"),
            "lang",
            F.expr("fields[0] AS source"),
            *(
                F.expr(
                    f"bigint(nullif(substring_index(fields[{index}], '.', 1), '')) AS {name}"
                )
                for index, name in enumerate(numeric_fields, start=1)
            ),
            _unquote(F.expr("element_at(fields, -1)")).alias("page_title"),
        )
    )


def filter_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed non-header lines with their rejection `reason`."""
    reason_sql = f"""
        CASE WHEN line = '' THEN 'blank'
             WHEN size(fields) != {len(FIELDS)} THEN 'field_count'
             WHEN '' IN (fields[0], fields[2], fields[3]) THEN 'missing_value'
             ELSE 'bad_number' END AS reason"""
    rejected_df = lines_df.filter(
        ~F.col("line").rlike(_VALID_LINE_PATTERN) & (F.col("line") != HEADER_LINE)
    )
    return rejected_df.withColumn("fields", F.split("line", "\t")).selectExpr(
        *lines_df.columns, reason_sql
    )


def classify_line(line: Column) -> Column:
    """Classify a raw line as `header`, `accepted` or `rejected`."""
    status = F.when(line == HEADER_LINE, "header").when(
        line.rlike(_VALID_LINE_PATTERN), "accepted"
    )
    return status.otherwise("rejected")


def write_rejected(rejected_df: DataFrame, folder: str, days: Sequence[date]) -> None:
    """Overwrite the rejected lines for `days`, clearing partitions that no longer have any."""
    spark = rejected_df.sparkSession
    for partition_path in glob(
        spark, f"{folder}/report_date={{{','.join(map(str, days))}}}"
    ):
        rejected_df.drop("report_date").limit(0).write.parquet(
            partition_path, mode="overwrite"
        )
    replace_partitions(rejected_df, folder, ["report_date"])


def get_distinct_report_keys(lines_df: DataFrame) -> DataFrame:
    """Return the distinct `(dt, lang)` keys of the lines, including reports with no entries."""
    return lines_df.selectExpr("report_date AS dt", "lang").distinct()


def write_report_tsv(df: DataFrame, report_keys_df: DataFrame, folder: str) -> None:
    """Overwrite the TSV files for each `(dt, lang)` in `report_keys_df`.

    Each report is one file, or several with a header each if it is too large for one task. Empty
    reports get a header-only file. `df` is scanned more than once and should be materialized.
    """
    entries_df = df.select(*FILE_KEY, *FIELDS)
    partitioned_df = Slicing(entries_df, FILE_KEY, ["source", "page_id"]).distribute(
        entries_df
    )
    _dynamic_overwrite_writer(partitioned_df).options(**TSV_OPTIONS).csv(
        folder, header=True
    )
    empty_reports_df = report_keys_df.join(
        df.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti"
    )
    headers_df = empty_reports_df.select(
        *FILE_KEY, *(F.lit(name).alias(name) for name in FIELDS)
    )
    _dynamic_overwrite_writer(headers_df).options(**TSV_OPTIONS).csv(folder)


def read_report_tsv(
    spark: SparkSession, folder: str, days: Sequence[date]
) -> DataFrame:
    """Read the TSV reports for the given days."""
    fields_ddl = ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())
    reader = spark.read.schema(f"{fields_ddl}, dt DATE, lang STRING").options(
        **TSV_OPTIONS
    )
    df = reader.option("basePath", folder).csv(
        _glob_day_partitions(spark, folder, days), header=True, multiLine=True
    )
    return df.fillna({"lang": ""}).select(*FILE_KEY, *FIELDS)


def list_exported_reports(
    spark: SparkSession, folder: str, days: Sequence[date]
) -> set[ReportKey]:
    """Return the keys of the reports already exported for the given days."""
    report_keys = set()
    for path in _glob_day_partitions(spark, folder, days, "/lang=*"):
        day, lang = map(partition_value, path.split("/")[-2:])
        report_keys.add((date.fromisoformat(day), lang))
    return report_keys


def partition_value(folder_name: str) -> str:
    """Parse the value from a partition folder name, such as `en` from `lang=en`."""
    value = folder_name.partition("=")[2]
    return "" if value == _EMPTY_PARTITION else unquote(value)


def create_report_keys_df(
    spark: SparkSession, report_keys: Collection[ReportKey]
) -> DataFrame:
    """Create a DataFrame with one `(dt, lang)` row per report key."""
    days = pa.array([day for day, _ in report_keys], pa.date32())
    langs = pa.array([lang for _, lang in report_keys], pa.string())
    return spark.createDataFrame(pa.table([days, langs], FILE_KEY))


def write_pages(sections_df: DataFrame, folder: str) -> None:
    """Overwrite each report's rendered page with a single UTF-8 text file.

    The write task streams rendered sections to its file and never holds the whole page in memory.
    """
    num_partitions = sections_df.sparkSession.sparkContext.defaultParallelism
    sorted_df = sections_df.repartition(num_partitions, *FILE_KEY).sortWithinPartitions(
        *FILE_KEY, "section"
    )
    _dynamic_overwrite_writer(sorted_df.select(*FILE_KEY, "text")).text(folder)


def _glob_day_partitions(
    spark: SparkSession, folder: str, days: Sequence[date], suffix: str = ""
) -> list[str]:
    return glob(spark, f"{folder}/dt={{{','.join(map(str, days))}}}{suffix}")


def _dynamic_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.partitionBy(*FILE_KEY).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).when(field != "", field)
