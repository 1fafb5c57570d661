"""Exact medians, survival curves and AUC, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.skew import Slicing
from pagetide.storage import materialize


def weighted_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact `median` from one row per distinct value and its frequency.

    For an even number of values, the median is the mean of the middle two.
    """
    cumulative = Slicing(df, keys, [value_col]).running(
        df, sums={"through": weight_col}
    )
    group_sizes = df.groupBy(*keys).agg(F.sum(weight_col).alias("size"))
    # Keep the middle values: those with at most half of the group's weight on either side.
    return (
        cumulative.join(group_sizes, list(keys))
        .filter(f"2 * (through - {weight_col}) <= size AND 2 * through >= size")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def estimate_survival_curve(durations: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate from `days` observed and `event` (false if censored).

    The unpartitioned windows only process one row per distinct duration.
    """
    days_window = Window.orderBy("days")
    at_risk_window = days_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        durations.groupBy("days")
        .agg(
            F.expr("count_if(event) AS events"),
            F.expr("count_if(NOT event) AS censored"),
        )
        .withColumn("at_risk", F.expr("sum(events + censored)").over(at_risk_window))
        .withColumn(
            "surviving", F.product(F.expr("1 - events / at_risk")).over(days_window)
        )
    )


def compute_auc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Compute exact ROC AUC: the probability a positive outscores a negative (ties count half)."""
    score_counts = materialize(
        df.groupBy(score_col)
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn("everything", F.lit(0))
    )
    slicing = Slicing(score_counts, ["everything"], [score_col])
    return slicing.running(score_counts, sums={"not_above": "negatives"}).selectExpr(
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        """try_divide(
            sum(positives * (not_above - negatives / 2)), double(sum(positives)) * sum(negatives)
        ) AS auc""",
    )
