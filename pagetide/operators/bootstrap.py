"""Percentile bootstrap confidence intervals for means, for any number of groups at once.

Sampling n rows with replacement gives multinomial counts over the distinct values. Rows are
therefore pre-aggregated into value counts, so the cost of a resample scales with the number of
distinct values rather than rows. The value counts are hash-partitioned into blocks of bounded size.
Every block derives the same allocation of the n draws across blocks from the group's seed, then
samples its own share, so no task needs a whole group and each resample still has exactly n rows. A
group's samples do not depend on any other group's values.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.columns import create_values_df
from pagetide.functions.formats import format_estimates
from pagetide.operators.skew import Slicing
from pagetide.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Bootstrap:
    """Settings for `1 - alpha` confidence intervals, reproducible regardless of row order."""

    alpha: float = 0.01
    resamples: int = 1000
    seed: int = 42
    values_per_block: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(f"alpha must lie between 0 and 1, not {self.alpha}")
        if self.resamples < 1:
            raise ValueError(f"at least one resample is needed, not {self.resamples}")


def bootstrap_mean_ci(
    values: DataFrame, keys: Sequence[str], settings: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return each group's count (`pages`), `mean` of `value` and confidence interval (`lo`, `hi`).

    Null values are sampled but excluded from means. Resamples containing only nulls are ignored.
    """
    counts = materialize(
        values.groupBy(*keys, F.expr("double(value)").alias("value")).agg(
            F.count("*").alias("rows")
        )
    )
    point_estimates = counts.groupBy(*keys).agg(
        F.expr("sum(if(value IS NULL, 0, rows)) AS pages"),
        F.expr(
            "sum(value * rows) / sum(rows) FILTER (WHERE value IS NOT NULL) AS mean"
        ),
    )
    intervals = (
        _compute_resample_means(counts, keys, settings)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("mean")).alias("means"))
        .select(
            *keys,
            _order_statistic(settings.alpha / 2).alias("lo"),
            _order_statistic(1 - settings.alpha / 2).alias("hi"),
        )
    )
    return point_estimates.join(intervals, list(keys), "left").withColumn(
        "estimate", format_estimates(F.col("mean"), F.col("lo"), F.col("hi"))
    )


def estimate_metrics(
    df: DataFrame, metrics: Sequence[str], settings: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return one row per metric with its mean and confidence interval, even for empty input."""
    values = df.unpivot([], list(metrics), "metric", "value")
    metric_names = create_values_df(df.sparkSession, "metric", metrics)
    estimates = bootstrap_mean_ci(values, ["metric"], settings)
    return metric_names.join(estimates, "metric", "left").fillna({"pages": 0})


def _compute_resample_means(
    counts: DataFrame, keys: Sequence[str], settings: Bootstrap
) -> DataFrame:
    block_counts = counts.groupBy(*keys).agg(
        F.ceil(F.count("*") / settings.values_per_block).alias("n")
    )
    with_block_count = Slicing(counts, keys, ["value"]).join(counts, block_counts)
    bucketed = with_block_count.withColumn(
        "block", F.pmod(F.xxhash64("value"), F.col("n"))
    )
    blocks = bucketed.groupBy(*keys, "block").agg(
        F.expr("sort_array(collect_list(struct(value, rows))) AS tally")
    )
    block_layouts = (
        bucketed.groupBy(*keys, "block")
        .agg(F.expr("sum(rows) AS rows"))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(block, rows))) AS layout"))
        .selectExpr(
            *keys,
            "layout.rows AS block_rows",
            "posexplode(layout.block) AS (place, block)",
        )
    )
    n_resamples = settings.resamples

    @F.pandas_udf("total ARRAY<DOUBLE>, known ARRAY<BIGINT>")
    def resample(*columns: pd.Series) -> pd.DataFrame:
        results = [
            resample_block(*block, n_resamples) for block in zip(*columns, strict=True)
        ]
        return pd.DataFrame(results, columns=["total", "known"])

    seed = F.xxhash64(F.lit(settings.seed), *keys)
    # Sum the block totals in sorted order so the floating-point result is deterministic.
    total_expr = (
        "aggregate(sort_array(collect_list(part.total)), 0D, (sum, part) -> sum + part)"
    )
    return (
        blocks.join(block_layouts, [*keys, "block"])
        .select(
            *keys,
            resample(seed, "block_rows", "place", "tally.value", "tally.rows").alias(
                "drawn"
            ),
        )
        .selectExpr(
            *keys,
            "posexplode(arrays_zip(drawn.total, drawn.known)) AS (resample, part)",
        )
        .groupBy(*keys, "resample")
        .agg(F.expr(f"try_divide({total_expr}, sum(part.known)) AS mean"))
    )


def resample_block(
    seed: int,
    block_sizes: np.ndarray,
    block_index: int,
    values: np.ndarray,
    value_counts: np.ndarray,
    n_resamples: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the non-null values drawn from one block in each resample."""
    entropy = int(seed) % 2**64
    n = block_sizes.sum()
    allocation = np.random.default_rng(entropy).multinomial(
        n, block_sizes / n, n_resamples
    )
    block_rng = np.random.default_rng(
        np.random.SeedSequence(entropy, spawn_key=[int(block_index)])
    )
    draws = block_rng.multinomial(
        allocation[:, block_index], value_counts / value_counts.sum()
    )
    not_null = ~np.isnan(values)
    return (draws[:, not_null] * values[not_null]).sum(axis=1), draws[:, not_null].sum(
        axis=1
    )


def _order_statistic(quantile: float) -> Column:
    count = F.size("means")
    return F.get("means", F.least(F.floor(count * quantile).cast("int"), count - 1))
