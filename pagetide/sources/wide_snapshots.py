"""Protection snapshots in wide format: one table per dump, a row per page and a column per type.

A protection type can be any string, but column names are case-insensitive and disallow some
characters. Each column is therefore named `level_` plus the type, with every byte outside a-z and
0-9 escaped as `_` and two hex digits: `level_edit` for 'edit', `level__45dit` for 'Edit'.
"""

import re
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.operators.protections import pivot_snapshot_by_type

LEVEL_COLUMN_PREFIX = "level_"
UNPIVOTED_SCHEMA = "snapshot_date DATE, page_id BIGINT, pr_type STRING, pr_level STRING"


def column_of(pr_type: str) -> str:
    """Encode a protection type as a column name."""
    return LEVEL_COLUMN_PREFIX + re.sub(
        "[^a-z0-9]", lambda match: "_" + match[0].encode().hex("_"), pr_type
    )


def parse_protection_type(col_name: str) -> str:
    """Decode the protection type from a level column's name."""
    return re.sub(
        "(?:_[0-9a-f]{2})+",
        lambda match: bytes.fromhex(match[0].replace("_", "")).decode(),
        col_name.removeprefix(LEVEL_COLUMN_PREFIX),
    )


def write_wide_snapshots(levels_df: DataFrame, folder: str) -> None:
    """Pivot each dump on its protection types and write a new table such as `folder/2020-03-01`.

    `levels_df` is rescanned for each dump, so it should be stored partitioned by `snapshot_date`.
    Fails if a dump has more types than `spark.sql.pivotMaxValues` allows.
    """
    for (snapshot_date,) in levels_df.select("snapshot_date").distinct().collect():
        wide_df = pivot_snapshot_by_type(
            levels_df.filter(F.col("snapshot_date") == snapshot_date)
        )
        key_cols = wide_df.columns[:2]
        pr_types = wide_df.columns[2:]
        renamed_df = wide_df.toDF(*key_cols, *map(column_of, pr_types))
        storage.save(renamed_df.drop("snapshot_date"), f"{folder}/{snapshot_date}")


def read_unpivoted_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read and unpivot the saved snapshots. The level is null where a page lacks the type."""
    paths = storage.glob(spark, f"{storage.escape_glob(folder)}/????-??-??")
    dfs = [_unpivot_snapshot(spark, path) for path in paths]
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else spark.createDataFrame([], UNPIVOTED_SCHEMA)
    )


def _unpivot_snapshot(spark: SparkSession, path: str) -> DataFrame:
    wide_df = spark.read.parquet(path)
    snapshot_date = date.fromisoformat(path.rpartition("/")[2])
    structs = [
        F.struct(
            F.lit(parse_protection_type(col_name)).alias("pr_type"),
            F.col(col_name).alias("pr_level"),
        )
        for col_name in wide_df.columns
        if col_name.startswith(LEVEL_COLUMN_PREFIX)
    ]
    return wide_df.select(
        F.lit(snapshot_date).alias("snapshot_date"),
        "page_id",
        F.inline(F.array(*structs)),
    )
