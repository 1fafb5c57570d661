"""Shared helpers for corpus operators: checkpointing, row keys and labelled sampling.

Documents are any DataFrame with `doc_id` and `text`. Both may contain duplicates or nulls, so rows
are identified by `ROW_KEY`, and rows with the same key are treated identically. Operators that
return the documents preserve their other columns, unless a result column has the same name.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.columns import prevent_inlining
from pagetide.operators.skew import get_first_n_rows
from pagetide.session import session_settings
from pagetide.sources.tables import table_path
from pagetide.storage import Materialize, scratch

ROW_KEY = ["doc_id", "text_hash"]

ResultColumnsFn = Callable[[Column], Mapping[str, Column]]

_STEP_SETTINGS = {
    # A checkpoint is never recomputed, so its shuffle files can be deleted once it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows can be very large, so the writer must check the row group size from the first row.
    "parquet.page.size.row.check.min": "1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` without enforcing a schema."""
    return spark.read.parquet(table_path(folder, name))


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a function that checkpoints DataFrames to the shared work folder.

    Checkpoints last until the context exits, so losing an executor only recomputes the current
    step. Aggregates are always checkpointed before being joined back, because Spark's skew join
    optimization only applies when both sides of the join are shuffled.
    """
    with session_settings(spark, _STEP_SETTINGS), scratch(spark) as checkpoint:
        yield checkpoint


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and `text` for every row."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, F.xxhash64("text").alias("text_hash"), "text")


def with_derived_columns(
    df: DataFrame, expr: Column, derive_columns: ResultColumnsFn
) -> DataFrame:
    """Add columns derived from an expensive expression, preventing filters from reevaluating it."""
    temp_name = unique_column_name(df, "computed")
    with_temp = df.withColumn(temp_name, prevent_inlining(expr))
    return with_temp.withColumns(derive_columns(F.col(temp_name))).drop(temp_name)


def with_joined_results(
    docs: DataFrame,
    results: DataFrame,
    build_expr: Callable[[Column], Column],
    derive_columns: ResultColumnsFn,
) -> DataFrame:
    """Left join `results` on `ROW_KEY`, then apply `with_derived_columns`.

    `build_expr` receives the matching result row as a struct, which is null if there is no match.
    `results` must have at most one row per `ROW_KEY`.
    """
    temp_name = unique_column_name(docs, "found")
    result_col = F.col(temp_name)
    join_condition = F.col("doc_id").eqNullSafe(result_col.doc_id) & (
        F.xxhash64("text") == result_col.text_hash
    )
    joined = docs.join(
        results.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return with_derived_columns(joined, build_expr(result_col), derive_columns).drop(
        temp_name
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled ids and return their documents' `text` and boolean `label`.

    Ids are sampled by hash, and `limit` caps the broadcast size. Null labels are ignored, and an
    id with conflicting labels is treated as positive (1).
    """
    deduplicated_labels = (
        labels.select("doc_id", (F.col(label_col).cast("int") == 1).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sampled_labels = get_first_n_rows(deduplicated_labels, ["draw", "doc_id"], limit)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
