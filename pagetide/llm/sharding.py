"""Assign rows to size-balanced shards, keeping each group in a single shard.

Group sizes are aggregated, then bin-packed with best-fit decreasing. The packing is planned on the
histogram of group sizes (see `bins`) and joined back on each group's rank within its size, so it
matches a sequential pass exactly without any task seeing all groups. Ranks and slots are numbered
in slices, so neither a common size nor a very large group skews the work onto a single task.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.bins import BinAssignment, best_fit_decreasing, find_min_capacity
from pagetide.llm.corpus import steps
from pagetide.operators.skew import Slicing
from pagetide.storage import Materialize, materialize

# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 16

_SLICE_ROWS = 500
_RANKS_PER_KEY = 1 << 16


def document_size(text: Column) -> Column:
    """Return a document's size in bytes, including row overhead. Null text counts as empty."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard), both numbered consecutively from 0.

    Pass either `capacity`, to use as few shards of that size as best-fit decreasing allows, or
    `shards`, to balance rows across that many shards. Rows with the same `group_key` are co-located
    even if they exceed the capacity, and null keys form one group. A null or negative `size` counts
    as 0. Slot order is pseudorandom and depends only on the rows, and duplicate rows get separate
    slots. Groups of equal size are packed in key order. Other columns are preserved, and empty
    input produces empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    row_struct = F.struct("*").withField("shard", F.lit(0)).withField("slot", F.lit(0))
    with steps(df.sparkSession) as materialize_step:
        keyed_df = materialize_step(
            df.select(
                row_struct.alias("row"),
                F.struct(group_key.alias("key")).alias("group"),
                F.greatest(size.cast("long"), F.lit(0)).alias("size"),
                F.xxhash64(F.struct("*").cast("string")).alias("draw"),
                F.monotonically_increasing_id().alias("copy"),
            )
        )
        group_sizes_df = materialize_step(
            keyed_df.groupBy("group").agg(F.sum("size").alias("size"))
        )
        assignments_df = materialize_step(
            _assign_groups_to_shards(group_sizes_df, capacity, shards, materialize_step)
        )
        sharded_df = materialize(
            keyed_df.join(assignments_df, "group").drop("group", "size")
        )
        slicing = Slicing(sharded_df, ["shard"], ["draw", "copy"], _SLICE_ROWS)
    numbered_df = slicing.row_numbers(sharded_df, "number")
    row_struct = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - 1)
    )
    return numbered_df.select(row_struct.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with files and rows ordered by `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(folder, partitionBy="shard")


def _assign_groups_to_shards(
    group_sizes_df: DataFrame,
    capacity: int | None,
    shards: int | None,
    materialize_step: Materialize,
) -> DataFrame:
    """Return the `shard` assigned to each `group`."""
    histogram = [tuple(row) for row in group_sizes_df.groupBy("size").count().collect()]
    assignments = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    schema = pa.schema(dict.fromkeys(BinAssignment._fields, pa.int64()))
    plan_df = group_sizes_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [assignment._asdict() for assignment in assignments], schema
        )
    )
    # Add a rank bucket to the join key so that a size shared by many shards is not a hot key.
    rank_buckets_sql = f"sequence(first div {_RANKS_PER_KEY}, (first + count - 1) div {_RANKS_PER_KEY})"
    ranked_df = Slicing(group_sizes_df, ["size"], ["group"], _SLICE_ROWS).row_numbers(
        group_sizes_df, "rank"
    )
    return (
        materialize_step(
            ranked_df.withColumn("ranks", F.expr(f"(rank - 1) div {_RANKS_PER_KEY}"))
        )
        .join(
            plan_df.withColumn("ranks", F.explode(F.expr(rank_buckets_sql))),
            ["size", "ranks"],
        )
        .filter("rank > first AND rank <= first + count")
        .select("group", F.col("bin").cast("int").alias("shard"))
    )
