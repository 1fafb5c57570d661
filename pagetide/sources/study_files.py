"""TSV readers and writers for study files: cohorts, watcher baselines and results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DecimalType, LongType, StringType, StructType

from pagetide.functions.dates import iso_timestamp
from pagetide.sources.report_files import TSV_OPTIONS

# Reading the counts as decimals also accepts whole numbers written as floats, such as 45.0.
BASELINE_COUNT_TYPES = {
    "watchers": DecimalType(19),
    "visitingwatchers": DecimalType(19),
}

ANCHOR_COLUMN_TYPES = {
    "revid_two_weeks_prior": "BIGINT",
    "revdate_two_weeks_prior": "STRING",
    "revid_two_weeks_later": "BIGINT",
    "revdate_two_weeks_later": "STRING",
}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}


def read_cohort_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless TSV of page ids and first report dates. Dates stay strings until validated.

    Each non-blank line becomes one row, regardless of quoting. A line that does not start with a
    page id gets a null id and the raw line as its date, so it is rejected downstream.
    """
    page_id, first_date = (
        F.regexp_replace(
            F.split_part("value", F.lit("\t"), F.lit(position)), r'\A"(.*)"\z', "$1"
        )
        for position in (1, 2)
    )
    page_id = page_id.try_cast("bigint")
    first_date = F.nvl2(page_id, F.nullif(first_date, F.lit("")), "value")
    lines_df = spark.read.text(path).filter("trim(value) != ''")
    return lines_df.select(page_id.alias("page_id"), first_date.alias("first_date"))


def read_watchers_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read page ids from the unnamed first column and the two watcher counts by column name.

    Any other columns are ignored.
    """
    _, *column_names = spark.read.options(**TSV_OPTIONS).csv(path, header=True).columns
    schema = StructType().add("page_id", LongType())
    for name in column_names:
        schema.add(name, BASELINE_COUNT_TYPES.get(name, StringType()))
    df = spark.read.schema(schema).options(**TSV_OPTIONS).csv(path, header=True)
    count_cols = (
        F.col(name).try_cast("bigint").alias(name) for name in BASELINE_COUNT_TYPES
    )
    return df.select("page_id", *count_cols)


def write_cohort_tsv(
    cohort_df: DataFrame, folder: str, per: Sequence[str] = ("lang",)
) -> None:
    """Write a cohort in the `read_cohort_tsv` format, partitioned by the `per` columns."""
    _tsv_writer(cohort_df.select(*per, "page_id", _format_first_date()), per).csv(
        folder
    )


def write_watchers_tsv(
    baseline_df: DataFrame, folder: str, per: Sequence[str] = ("lang",)
) -> None:
    """Write a baseline in the `read_watchers_tsv` format, partitioned by the `per` columns."""
    output_df = baseline_df.select(
        *per, F.col("page_id").alias(""), "watchers", "visitingwatchers"
    )
    _tsv_writer(output_df, per).csv(folder, header=True)


def write_study_tsv(table: DataFrame, folder: str, **options: str) -> None:
    """Write a study table to new TSV files with a header, serializing nested columns as JSON."""
    nested = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    flat_df = table.withColumns(
        {name: F.to_json(name, {"timeZone": "UTC"}) for name in nested}
    )
    flat_df.write.options(**TSV_OPTIONS, **options, timeZone="UTC").csv(
        folder, header=True
    )


def write_anchor_tsv(anchors_df: DataFrame, folder: str, *extra_cols: Column) -> None:
    """Write one row per page: `row_no` as an unnamed column, the page and its two anchors."""
    page_cols = (
        F.col("row_no").alias(""),
        F.col("page_id").alias("pageid"),
        _format_first_date(),
    )
    write_study_tsv(
        anchors_df.select(*page_cols, *ANCHOR_COLUMN_TYPES, *extra_cols),
        folder,
        **_TIMESTAMP_OPTIONS,
    )


def write_history_tsv(histories_df: DataFrame, folder: str) -> None:
    """Write the anchor TSV with each page's full revision history in a `rev_history` column.

    The value is a JSON array of three parallel arrays: revision ids, timestamps and hashes. For a
    page with no history, it contains three nulls.
    """
    json_options = {"timeZone": "UTC", **_TIMESTAMP_OPTIONS}
    json_arrays = (
        F.coalesce(F.to_json(f"history.{field}", json_options), F.lit("null"))
        for field in ("rev_id", "ts", "sha1")
    )
    history_json = F.concat(F.lit("["), F.concat_ws(",", *json_arrays), F.lit("]"))
    write_anchor_tsv(histories_df, folder, history_json.alias("rev_history"))


def read_history_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read history TSVs, leaving dates as strings and parsing `history` into an array of structs.

    Fails fast on malformed rows, which would otherwise look like pages with no history.
    """
    anchor_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in ANCHOR_COLUMN_TYPES.items()
    )
    schema = f"row_no BIGINT, page_id BIGINT, first_date STRING, {anchor_ddl}, rev_history STRING"
    df = (
        spark.read.schema(schema)
        .options(**TSV_OPTIONS)
        .csv(path, header=True, mode="FAILFAST")
    )
    history_arrays = F.from_json(
        "rev_history", "ARRAY<ARRAY<STRING>>", {"mode": "FAILFAST"}
    )
    fields = (
        F.col("lists")[i].alias(name) for i, name in enumerate(("rev_id", "ts", "sha1"))
    )
    history = F.transform(
        F.arrays_zip(*fields),
        lambda revision: F.struct(
            revision["rev_id"].cast("bigint").alias("rev_id"),
            iso_timestamp(revision["ts"]).alias("ts"),
            revision["sha1"].alias("sha1"),
        ),
    )
    parsed_df = df.withColumn("lists", history_arrays).withColumn("history", history)
    return parsed_df.drop("rev_history", "lists")


def _format_first_date() -> Column:
    return F.date_format("first_date", "yyyy_MM_dd").alias("first_date")


def _tsv_writer(df: DataFrame, per: Sequence[str]) -> DataFrameWriter:
    return df.hint("rebalance", *per).write.partitionBy(*per).options(**TSV_OPTIONS)
