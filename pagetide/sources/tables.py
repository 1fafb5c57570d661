"""Readers for the input tables, with helpers to list and filter their daily partitions."""

from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.arguments import day_range
from pagetide.functions.platforms import Rule, Rules
from pagetide.sources.schemas import TABLE_SCHEMAS
from pagetide.storage import glob

MAX_RULES = 10_000


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a partitioned directory."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_rules(spark: SparkSession, folder: str) -> Rules:
    """Collect the platform rules to the driver in order of precedence.

    The rules are configuration rather than data. They are compiled into the request log scan so
    that requests can be classified without a join.
    """
    rules = (
        read_table(spark, folder, "platform_rules")
        .orderBy("rule_no")
        .take(MAX_RULES + 1)
    )
    if len(rules) > MAX_RULES:
        raise ValueError(f"platform_rules holds more than {MAX_RULES} rules")
    return [Rule(rule.match_kind, rule.pattern, rule.source) for rule in rules]


def filter_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to the given days with a predicate that allows `year/month/day` partition pruning."""
    predicate = F.lit(False)
    for (year, month), month_days in groupby(
        sorted(days), lambda day: (day.year, day.month)
    ):
        in_month = (F.col("year") == year) & (F.col("month") == month)
        predicate |= in_month & F.col("day").isin([day.day for day in month_days])
    return df.filter(predicate)


def list_distinct_days(df: DataFrame) -> list[date]:
    """Return the distinct dates in a `year/month/day` table, in ascending order."""
    return sorted(
        date(*row) for row in df.select("year", "month", "day").distinct().collect()
    )


def list_table_days(spark: SparkSession, folder: str, table_name: str) -> list[date]:
    """Return an input table's distinct dates, avoiding a full scan if it is partitioned by day.

    Dates are parsed from the partition paths, and one row is read from each partition because it
    may be empty. Falls back to `list_distinct_days` if the table has no daily partitions.
    """
    df = read_table(spark, folder, table_name)
    partition_paths = glob(
        spark, f"{table_path(folder, table_name)}/year=*/month=*/day=*"
    )
    if not partition_paths:
        return list_distinct_days(df)
    partition_days = sorted(set(map(day_of_partition, partition_paths)))
    # `take` stops at the first non-empty file, whereas `isEmpty` opens every file.
    return [
        day for day in partition_days if filter_days(df, [day]).select("day").take(1)
    ]


def day_of_partition(path: str) -> date:
    """Parse the date from a partition path such as `.../year=2020/month=5/day=28`."""
    return date(*(int(segment.partition("=")[2]) for segment in path.split("/")[-3:]))


def get_table_date_range(
    spark: SparkSession, folder: str, table_name: str
) -> list[date]:
    """Return every date from an input table's first day through its last, or [] if it is empty."""
    days = list_table_days(spark, folder, table_name)
    return day_range(days[0], days[-1]) if days else []
