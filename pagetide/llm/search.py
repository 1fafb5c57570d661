"""Exact top-k inner product search over a forest of M-trees stored as a table of pages.

Vectors are hash-partitioned into trees of bounded size, and queries into blocks of bounded size.
Each (tree, block) pair is searched independently. Each query's hits are then merged with a window
rank that keeps only k rows per task before the shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm import mtree
from pagetide.llm.arrays import owners, from_list_array
from pagetide.llm.corpus import steps
from pagetide.storage import materialize

SCALE = 1024
PAGE_SIZE = 64
TREE_ROWS = 8192
BLOCK_QUERIES = 2048

# Below this squared norm, every inner product fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_PAGES_SCHEMA = (
    "tree long, page long, largest_square long, vectors array<long>, "
    "parent_distances array<double>, radii array<double>, vec_ids array<long>, children array<long>"
)


def quantize(embeddings_df: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return `vec_id` and an integer `vector`, computed as floor(`embedding` * `scale`).

    A row is dropped if its id, its embedding or any component is null, if any component is not
    finite, or if its norm is large enough that its scores could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings_df.select(F.col("vec_id").cast("long"), scaled.alias("scaled"))
        .filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .select("vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("vector"))
    )


def build_index(
    vectors_df: DataFrame, tree_rows: int = TREE_ROWS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build an index with one row per tree page. It can be saved as Parquet and searched later."""
    if page_size < 2 or tree_rows < 1:
        raise ValueError(
            "a page must hold at least two entries, and a tree at least one"
        )

    def build_tree_pages(rows: pa.Table) -> pa.Table:
        pages, max_squared_norm = mtree.build_tree(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), page_size
        )
        columns = {
            name: pa.array(values, pa.list_(pa.from_numpy_dtype(values[0].dtype)))
            for name in mtree.Page._fields
            for values in [[getattr(page, name).ravel() for page in pages]]
        }
        tree_ids, max_squared_norms = (
            np.full(len(pages), value)
            for value in (rows["tree"][0].as_py(), max_squared_norm)
        )
        return pa.table(
            {
                "tree": tree_ids,
                "page": np.arange(len(pages)),
                "largest_square": max_squared_norms,
                **columns,
            }
        )

    with steps(vectors_df.sparkSession) as materialize_step:
        partitioned_df, _ = _assign_partitions(
            materialize_step(_with_row_id(vectors_df)), tree_rows, "tree"
        )
        return materialize(
            partitioned_df.groupBy("tree").applyInArrow(build_tree_pages, _PAGES_SCHEMA)
        )


def top_k(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to k best matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries_df` must have `vec_id` and `vector`. A query never matches its own id, and ties are
    broken by ascending id. Shorter vectors are zero-padded. Duplicate index rows are returned as
    separate matches. Queries are deduplicated, and distinct queries that share an id are ranked
    together. Extra columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    max_tree_id = index_df.agg(F.max("tree")).first()[0] or 0
    distinct_queries_df = materialize(
        _with_row_id(queries_df.select("vec_id", "vector").distinct())
    )
    partitioned_df, num_blocks = _assign_partitions(
        distinct_queries_df, block_queries, "block"
    )
    grouped_pages = index_df.withColumn("block", _explode_range(num_blocks)).groupBy(
        "tree", "block"
    )
    grouped_queries = partitioned_df.withColumn(
        "tree", _explode_range(max_tree_id + 1)
    ).groupBy("tree", "block")

    def search_cogroup(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_tree(tree, query_block, k)

    hits_df = grouped_pages.cogroup(grouped_queries).applyInArrow(
        search_cogroup, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _with_row_id(vectors_df: DataFrame) -> DataFrame:
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("vector").cast("array<long>")
    return vectors_df.select(
        vec_id, vector, F.monotonically_increasing_id().alias("row")
    )


def _assign_partitions(
    df: DataFrame, rows_per_partition: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with partition ids, and the partition count. Hashing `row` spreads duplicates."""
    num_partitions = df.count() // rows_per_partition + 1
    return (
        df.withColumn(partition_col, F.pmod(F.xxhash64("row"), F.lit(num_partitions))),
        num_partitions,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest, or padded or truncated to `width`."""
    values, offsets = from_list_array(vectors)
    max_length = int(np.diff(offsets).max())
    row_indices = owners(offsets)
    matrix = np.zeros((len(vectors), max(max_length, width or 0)), np.int64)
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = (
        values.to_numpy()
    )
    return matrix[:, :width]


def _search_tree(tree: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    columns = ["query_id", "vec_id", "score"]
    if not len(tree) or not len(query_block):
        return pa.schema(dict.fromkeys(columns, pa.int64())).empty_table()
    pages = []
    for page_fields in zip(
        *tree.sort_by("page").select(list(mtree.Page._fields)).columns, strict=True
    ):
        page = mtree.Page(*(field.values.to_numpy() for field in page_fields))
        pages.append(page._replace(vectors=page.vectors.reshape(len(page.radii), -1)))
    query_ids = query_block["vec_id"].to_numpy()
    query_vectors = _to_padded_matrix(query_block["vector"], pages[0].vectors.shape[1])
    hits = mtree.search(
        pages, tree["largest_square"][0].as_py(), query_ids, query_vectors, k
    )
    return pa.table([query_ids[hits.queries], hits.vec_ids, hits.scores], columns)
