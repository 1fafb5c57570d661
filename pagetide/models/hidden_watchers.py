"""Estimate hidden watcher counts with a log-normal model left-censored at the reporting threshold.

The likelihood for each language depends only on four sufficient statistics, aggregated in Spark.
Maximizing it reduces to one monotone equation per language (Cohen, "Simplified Estimators for the
Normal Distribution When Samples Are Singly Censored or Truncated", Technometrics 1959), which
bisection solves without an initial guess.
"""

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.policy import WATCHER_FLOOR

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_hidden_watchers(
    page_info: DataFrame, threshold: int = WATCHER_FLOOR
) -> DataFrame:
    """Estimate `mu` and `sigma` of log watchers and the mean hidden count for each language."""

    @F.pandas_udf("mu DOUBLE, sigma DOUBLE, hidden_mean DOUBLE")
    def fit(
        censored_ratio: pd.Series, mean: pd.Series, variance: pd.Series
    ) -> pd.DataFrame:
        estimates = [
            (
                fit_censored_lognormal(*stats, threshold)
                if stats[-1] > 0
                else (None, None, None)
            )
            for stats in zip(censored_ratio, mean, variance, strict=True)
        ]
        return pd.DataFrame(estimates, columns=["mu", "sigma", "hidden_mean"])

    return (
        page_info.where("page_title IS NOT NULL")
        .select(
            "lang",
            F.when(F.col("watchers") >= threshold, F.log("watchers")).alias("shown"),
        )
        .groupBy("lang")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count(*) - count(shown) AS hidden_pages"),
            F.expr("avg(shown) AS mean"),
            F.expr("if(min(shown) < max(shown), var_pop(shown), 0) AS variance"),
        )
        .withColumn(
            "hidden_per_shown", F.expr("try_divide(hidden_pages, pages - hidden_pages)")
        )
        .withColumn("fit", fit("hidden_per_shown", "mean", "variance"))
        .select("lang", "pages", "hidden_pages", "fit.*")
    )


def fit_censored_lognormal(
    censored_ratio: float, mean: float, variance: float, threshold: float
) -> tuple[float, float, float]:
    """Return maximum-likelihood estimates of mu, sigma and the mean below `threshold`.

    `censored_ratio` is the number of censored values per observed value. `mean` and `variance`
    describe the logs of the observed values.

    Bisection solves for `z`, the standardized log threshold. For a given `z`, the likelihood
    equation for mu gives `scaled_gap`, the distance from the threshold to the observed mean in
    sigmas. The equation for sigma then determines which half of the interval contains the root.
    """
    gap = mean - math.log(threshold)
    low, high = -gap / math.sqrt(variance) - 1, 40.0
    for _ in range(200):
        z = (low + high) / 2
        correction = censored_ratio * _inverse_mills_ratio(z)
        scaled_gap = correction - z
        if (
            scaled_gap > 0
            and variance * (scaled_gap / gap) ** 2 + correction * scaled_gap > 1
        ):
            low = z
        else:
            high = z
    sigma = gap / scaled_gap
    hidden_mean = threshold * _inverse_mills_ratio(z) / _inverse_mills_ratio(z - sigma)
    return mean - sigma * correction, sigma, hidden_mean


def _inverse_mills_ratio(z: float) -> float:
    """Return the ratio of the standard normal PDF to its CDF at `z`."""
    if z < -35:
        # The PDF and CDF both underflow in the far left tail, so use the asymptotic series.
        return -z - 1 / z + 2 / z**3 - 10 / z**5
    return math.sqrt(2 / math.pi) * math.exp(-z * z / 2) / math.erfc(-z / math.sqrt(2))
