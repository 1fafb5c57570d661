"""General-purpose column helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so it is not inlined into downstream filters and branches.

    Catalyst pushes a filter below a projection by copying the projected expression into it, once
    per reference. It does not push filters through a generator, so a regular expression or JSON
    parse wrapped in one is evaluated once per row.
    """
    return F.explode(F.array(expr))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Emit one row per label whose condition is true, dropping rows with no match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use as a denominator."""
    return df.select(F.count("*")).scalar()


def create_values_df(
    spark: SparkSession, column_name: str, values: Sequence[object]
) -> DataFrame:
    """Create one row per literal value, for joins that must retain categories with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column_name)
    )
