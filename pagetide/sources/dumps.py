"""Parse SQL dumps of page protections with regular expressions. The SQL is never executed."""

import re
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.columns import prevent_inlining
from pagetide.functions.dates import compact_timestamp
from pagetide.operators.skew import Slicing
from pagetide.sources.schemas import TABLE_SCHEMAS
from pagetide.storage import materialize

INSERT_PREFIX = "INSERT INTO `page_restrictions` VALUES "

# Possessive quantifiers let lines of thousands of tuples match without backtracking or recursion.
_STRING_PATTERN = r"'[^'\\]*(?:\\(?s:.)[^'\\]*)*+'"
_FIELD_PATTERN = f"{_STRING_PATTERN}|-?[0-9]+|NULL"
_FIELDS_PER_TUPLE = 7


def read_sql_dump(spark: SparkSession, paths: Mapping[date, str]) -> DataFrame:
    """Read each snapshot's plain or gzipped files as lines, with `line_no` in file order.

    A gzip file is read by a single task, so its lines are materialized in a splittable form first.
    """
    snapshot_dfs = [
        spark.read.text(path).select(
            F.lit(day).alias("snapshot_date"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
        for day, path in paths.items()
    ]
    if not snapshot_dfs:
        return spark.createDataFrame([], TABLE_SCHEMAS["restriction_dump"])
    lines_df = materialize(
        reduce(DataFrame.union, snapshot_dfs).withColumn("all_dumps", F.lit(0))
    )
    slicing = Slicing(
        lines_df, ["all_dumps"], ["snapshot_date", "file", "block", "place"]
    )
    # Lines can be megabytes long, so sort only their positions.
    line_numbers_df = slicing.row_numbers(lines_df.drop("line"), "line_no")
    numbered_df = lines_df.join(line_numbers_df, ["snapshot_date", "place"])
    return numbered_df.select("line_no", "snapshot_date", "line")


def dump_tuples(lines_df: DataFrame) -> DataFrame:
    """Parse valid INSERT lines into one typed row per tuple. Null `expires_at` means no expiry."""
    line = F.col("line")
    fields, width = F.col("fields"), _FIELDS_PER_TUPLE
    tuples_sql = f"transform(sequence(1, size(values), {width}), at -> slice(values, at, {width}))"
    return (
        lines_df.filter(line.startswith(INSERT_PREFIX) & _is_well_formed(line))
        .withColumn("values", prevent_inlining(_find_all(line, _FIELD_PATTERN)))
        .selectExpr(
            "snapshot_date", "line_no", f"posexplode({tuples_sql}) AS (place, fields)"
        )
        .select(
            "snapshot_date",
            "line_no",
            F.expr("place + 1 AS tuple_no"),
            F.expr("bigint(fields[0]) AS pr_page"),
            _parse_string_literal(fields[1]).alias("pr_type"),
            _parse_string_literal(fields[2]).alias("pr_level"),
            F.expr("bigint(fields[3]) AS pr_cascade"),
            F.expr("bigint(nullif(fields[4], 'NULL')) AS pr_user"),
            _parse_string_literal(fields[5]).alias("pr_expiry"),
            F.expr("bigint(fields[6]) AS pr_id"),
        )
        .withColumn("expires_at", compact_timestamp(F.col("pr_expiry")))
    )


def filter_rejected_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Return the table's truncated or otherwise malformed INSERT lines, which yield no tuples."""
    line = F.col("line")
    return lines_df.filter(line.startswith(INSERT_PREFIX) & ~_is_well_formed(line))


def _is_well_formed(line: Column) -> Column:
    """Check that a line is a valid INSERT statement whose integers all fit in a BIGINT.

    Up to 18 digits always fit in 64 bits, so only lines with longer numbers need a range check.
    """
    long_numbers = _find_all(
        F.regexp_replace(line, _STRING_PATTERN, ""), "-?[0-9]{19,}"
    )
    all_in_range = F.forall(
        long_numbers, lambda number: number.try_cast("bigint").isNotNull()
    )
    return line.rlike(_build_insert_pattern("-?[0-9]{1,18}+")) | (
        line.rlike(_build_insert_pattern("-?[0-9]+")) & all_in_range
    )


def _build_insert_pattern(int_pattern: str) -> str:
    tuple_pattern = rf"\({int_pattern},{_STRING_PATTERN},{_STRING_PATTERN},{int_pattern},(?:NULL|{int_pattern}),(?:{_STRING_PATTERN}|NULL),{int_pattern}\)"
    return rf"\A{re.escape(INSERT_PREFIX)}{tuple_pattern}(?:,{tuple_pattern})*+;\z"


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _parse_string_literal(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.regexp_replace(unquoted, r"(?s)\\(.)", "$1")
    return F.when(field.contains("\\"), unescaped).when(field != "NULL", unquoted)
