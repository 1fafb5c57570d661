"""Window functions and joins that stay parallel on skewed data.

A plain window sends each group to one task, which fails for hot keys such as the language with most
report rows or the article with a third of all revisions. `Slicing` detects these groups by sampling
and range-partitions each into slices along its sort order. Windows then run per slice, and the
state needed from other slices (a running total, a few boundary rows) is propagated separately.

Sampling only determines the split points. Results are exact for any split points, and when no group
is skewed the plan falls back to a plain window or join.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagetide.storage import materialize

# Session configs: the minimum slice size that justifies a task, and the maximum keys to broadcast.
SLICE_ROWS_CONF = "spark.pagetide.sliceRows"
BROADCAST_KEYS_CONF = "spark.pagetide.broadcastKeys"
DEFAULTS = {SLICE_ROWS_CONF: 100_000, BROADCAST_KEYS_CONF: 1_000_000}

# Slice size scales with the input to stay within this limit, which bounds the broadcast size.
MAX_SPLIT_POINTS = 20_000
SAMPLES_PER_SLICE = 20
BOUND_SAMPLES = 500
NUMBERING_BUCKETS = 16_384


class _SplitPoints(NamedTuple):
    points: DataFrame
    most_per_group: int
    has_large_ties: bool


class Slicing:
    """Range-partition the skewed groups of a DataFrame into slices.

    `df` is counted and sampled once, on construction. It may be the data to be processed, or any
    DataFrame that is cheaper to scan and has the same skewed groups. `order_by` holds SQL
    expressions that sort ascending with nulls first. `slice_rows` overrides the session config, for
    rows that are unusually large or expensive to process.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_rows: int = 0,
    ):
        self._keys = list(keys)
        self._order = [F.expr(expr) for expr in order_by]
        # Structs give null-safe key equality and lexicographic comparison of sort keys.
        self._group = F.struct(*keys)
        self._position = F.struct(
            *(expr.alias(f"term_{i}") for i, expr in enumerate(self._order))
        )
        self._total = df.count()
        self._slice_rows = max(
            slice_rows or _get_int_conf(df, SLICE_ROWS_CONF),
            self._total // MAX_SPLIT_POINTS,
        )
        self._cuts = self._choose_cuts(df) if self._total > self._slice_rows else None

    def row_numbers(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        with_offsets, window = self._with_carries(df, {output_col: (F.sum, F.lit(1))})
        row_num = F.row_number().over(window).cast("long") + F.coalesce(
            output_col, F.lit(0)
        )
        return with_offsets.select(*df.columns, row_num.alias(output_col))

    def running(
        self,
        df: DataFrame,
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima within each group, including the current row and its ties.

        `sums` and `maxima` map each output column name to the input column to aggregate.
        """
        sums, maxima = sums or {}, maxima or {}
        aggs = {name: (F.sum, F.col(col)) for name, col in sums.items()}
        aggs |= {name: (F.max, F.col(col)) for name, col in maxima.items()}
        with_prefix_aggs, window = self._with_carries(df, aggs)
        running_sums = [
            (F.zeroifnull(F.sum(col).over(window)) + F.coalesce(name, F.lit(0))).alias(
                name
            )
            for name, col in sums.items()
        ]
        running_maxima = [
            F.greatest(F.max(col).over(window), name).alias(name)
            for name, col in maxima.items()
        ]
        return with_prefix_aggs.select(*df.columns, *running_sums, *running_maxima)

    def with_neighbours(
        self,
        df: DataFrame,
        overlap: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Apply a window `transform` that reads at most `overlap` preceding or following rows.

        Rows that tie in the sort order must be duplicates, and are deduplicated. `within` adds
        partition columns to the window. Each slice is padded with `overlap` rows from either side.
        """
        df = self.thin_copies(df)
        if self._cuts is None:
            group_window = self._window(*within)
            return transform(self._first_copies(df, group_window), group_window)
        sliced = self._sliced(df)
        slice_window = self._window(*within, "_slice")
        full_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_num = F.row_number().over(slice_window)
        slice_size = F.count("*").over(full_frame)
        boundary_rows = (
            self._first_copies(sliced.filter("_large"), slice_window)
            .withColumn(
                "_at_edge", (row_num <= overlap) | (row_num > slice_size - overlap)
            )
            .filter("_at_edge")
        )
        # A group has at most 2 * overlap boundary rows per slice, so this window is bounded.
        nearby_slices = F.collect_set("_slice").over(
            self._window(*within).rowsBetween(-overlap, overlap)
        )
        padding = boundary_rows.withColumn("_near", nearby_slices).selectExpr(
            *df.columns,
            "explode(array_remove(_near, _slice)) AS _slice",
            "false AS _own",
        )
        padded = sliced.selectExpr(*df.columns, "_slice", "true AS _own").unionByName(
            padding
        )
        transformed = transform(self._first_copies(padded, slice_window), slice_window)
        return transformed.filter("_own").drop("_slice", "_own")

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join to a lookup with few rows per key, salting skewed keys by slice.

        Adaptive query execution (AQE) does not split a skewed join whose other side is an aggregate
        on the same key, nor one whose output is grouped by that key. Salting handles both cases.
        """
        if self._cuts is None:
            return df.join(lookup, self._keys, how)
        salted_lookup = self._with_cuts(lookup).selectExpr(
            *lookup.columns,
            "explode(sequence(0, coalesce(array_size(_cuts), 0))) AS _slice",
        )
        joined = self._sliced(df).join(salted_lookup, [*self._keys, "_slice"], how)
        return joined.drop("_slice", "_large")

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition and sort for writing, splitting only skewed groups across partitions."""
        # Fix the partition count, or AQE would coalesce all small files into one write task.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, self._total // self._slice_rows)
        if self._cuts is None:
            repartitioned = df.repartition(num_partitions, *self._keys)
        else:
            repartitioned = self._sliced(df).repartition(
                num_partitions, *self._keys, "_slice"
            )
        return repartitioned.sortWithinPartitions(*self._keys, *self._order).select(
            df.columns
        )

    def thin_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate if duplicates could overflow a slice, since ties cannot be split.

        This costs an extra partial aggregate and shuffle, so it is skipped otherwise.
        """
        return df.distinct() if self._cuts and self._cuts.has_large_ties else df

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if any group is split, as sliced windows read it twice."""
        return df if self._cuts is None else materialize(df)

    def _choose_cuts(self, df: DataFrame) -> _SplitPoints | None:
        step = min(SAMPLES_PER_SLICE, self._slice_rows)
        # The sample has at most about MAX_SPLIT_POINTS * SAMPLES_PER_SLICE rows for any input size.
        split_points = (
            df.select(self._group.alias("_group"), self._position.alias("_cut"))
            .sample(step / self._slice_rows, seed=0)
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY _group ORDER BY _cut) AS _place"
            )
            .filter(F.col("_place") % step == 0)
            .groupBy("_group")
            .agg(
                F.expr("sort_array(collect_set(_cut)) AS _cuts"),
                F.expr("count(*) > size(collect_set(_cut)) AS _tied"),
            )
        )
        arrow_table = split_points.toArrow()
        if arrow_table.num_rows == 0:
            return None
        return _SplitPoints(
            points=df.sparkSession.createDataFrame(
                arrow_table, split_points.schema
            ).drop("_tied"),
            most_per_group=max(map(len, arrow_table["_cuts"])),
            has_large_ties=any(arrow_table["_tied"].to_pylist()),
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_group", self._group)
        return keyed.join(F.broadcast(self._cuts.points), "_group", "left")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the count of group split points at or before the row, by binary search."""
        sliced = self._with_cuts(df).withColumns(
            {"_at": self._position, "_slice": F.lit(0)}
        )
        for bit in reversed(range(self._cuts.most_per_group.bit_length())):
            index = f"_slice + {1 << bit}"
            sliced = sliced.withColumn(
                "_slice",
                F.expr(f"if(try_element_at(_cuts, {index}) <= _at, {index}, _slice)"),
            )
        return sliced.selectExpr(*df.columns, "_slice", "_cuts IS NOT NULL AS _large")

    def _with_carries(
        self, df: DataFrame, aggs: Mapping[str, tuple[Callable[..., Column], Column]]
    ) -> tuple[DataFrame, WindowSpec]:
        """Return `df` with aggregates over the group's preceding slices, and the window to use."""
        if self._cuts is None:
            return df.withColumns(dict.fromkeys(aggs, F.lit(None))), self._window()
        sliced = self._sliced(df).withColumn("_group", self._group)
        slice_keys = ["_group", "_slice"]
        group_window = Window.partitionBy("_group").orderBy("_slice")
        preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
        # One row per slice of a skewed group, so the split point limit also bounds this broadcast.
        prefix_aggs = (
            sliced.filter("_large")
            .groupBy(*slice_keys)
            .agg(*(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items()))
            .withColumns(
                {
                    name: agg_fn(name).over(preceding)
                    for name, (agg_fn, _) in aggs.items()
                }
            )
        )
        return sliced.join(F.broadcast(prefix_aggs), slice_keys, "left"), self._window(
            "_slice"
        )

    def _first_copies(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        is_first = F.rank().over(window) == F.row_number().over(window)
        return df.withColumn("_first", is_first).filter("_first").drop("_first")

    def _window(self, *within: str) -> WindowSpec:
        return Window.partitionBy(*self._keys, *within).orderBy(*self._order)


def prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `df` to the keys in `lookup` with a broadcast semi join, before any shuffle.

    If `lookup` is too large to broadcast, `df` is returned unchanged, so callers must still join
    with `lookup` after aggregating. A shuffle join here would send a hot key's raw rows to one task.
    """
    if lookup.count() > _get_int_conf(df, BROADCAST_KEYS_CONF):
        return df
    return df.join(F.broadcast(lookup.select(*keys)), list(keys), "left_semi")


def get_first_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in ascending order.

    A plain limit sends the first `n` rows of every partition to one task, which is most of the table
    when `n` is large. To avoid that, sampling estimates an upper bound just past the n-th row and
    rows above it are filtered out. The full input is used if fewer than `n` rows remain.
    """
    if df.count() > 2 * max(n, _get_int_conf(df, SLICE_ROWS_CONF)):
        sort_key = F.struct(*order_by)
        sampled = df.sample(min(1.0, BOUND_SAMPLES / (1.25 * n)), seed=0)
        bound = (
            sampled.orderBy(*order_by)
            .limit(BOUND_SAMPLES)
            .select(F.max(sort_key))
            .scalar()
        )
        candidates = materialize(df.filter(sort_key <= bound))
        if candidates.count() >= n:
            df = candidates
    return df.orderBy(*order_by).limit(n)


def add_row_numbers(df: DataFrame, unique_key: str, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers in an arbitrary but deterministic order.

    Rows are numbered within hash buckets, so only the bucket sizes go through a single task.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(unique_key), F.lit(NUMBERING_BUCKETS))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    offsets = sizes.selectExpr(
        "_bucket", "sum(_size) OVER (ORDER BY _bucket) - _size AS _start"
    )
    bucket_row_num = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(unique_key)
    )
    row_num = (F.col("_start") + bucket_row_num - 1).alias(output_col)
    return bucketed.join(F.broadcast(offsets), "_bucket").select(row_num, *df.columns)


def _get_int_conf(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(DEFAULTS[key])))
