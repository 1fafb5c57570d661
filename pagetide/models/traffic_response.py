"""Fixed-effects Poisson regression of daily edits and reverts on each platform's traffic.

Each daily count is Poisson with mean exp(b . x) times an article fixed effect. For each platform, x
holds log2(views / retention threshold), floored at 0. The optimal fixed effect for any b has a
closed form, which leaves a multinomial likelihood for the distribution of an article's events over
days (Hausman, Hall and Griliches, Econometrica 1984). An L2 penalty of |b|^2 / 2 makes the optimum
unique.

Days without stored traffic all have x = 0, so only their count is needed. Each article is
aggregated into one row, whose size is bounded by the date range. Each Newton iteration is then a
single scan that shuffles only a few partial sums per task.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import partition_day
from pagetide.operators.controls import METRICS, get_page_traffic
from pagetide.operators.revisions import daily_edits
from pagetide.operators.skew import prefilter
from pagetide.policy import RETENTION_THRESHOLD
from pagetide.storage import Materialize, scratch

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = "metric STRING, source STRING, events BIGINT, doubling_ratio DOUBLE"
# Each iteration aggregates a matrix that grows quadratically with the number of platforms.
MAX_SOURCES = 1_000
MAX_SCANS = 200
# Relative changes in the objective below this tolerance are treated as rounding error.
NUMERICAL_TOLERANCE = 1e-13

# Per metric: the log-likelihood, its gradient and its information matrix.
LikelihoodTerms = tuple[np.ndarray, np.ndarray, np.ndarray]


def estimate_traffic_response(daily: DataFrame, revisions: DataFrame) -> DataFrame:
    """Estimate the rate ratio for a doubling of views, per metric and platform.

    Covers every English article in the daily table over the table's full date range. `events` is
    the metric's total over those articles and days. With no events, `doubling_ratio` is 1.
    """
    spark = daily.sparkSession
    traffic = get_page_traffic(daily)
    sources = sorted(
        name for (name,) in traffic.select("source").distinct().take(MAX_SOURCES + 1)
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"the daily table holds more than {MAX_SOURCES} platforms")
    if not sources:
        return spark.createDataFrame([], RESULT_SCHEMA)
    start, end = daily.agg(F.min(partition_day()), F.max(partition_day())).first()
    with scratch(spark) as persist:
        pages = persist(
            _build_page_features(traffic, revisions, sources, start, end, persist)
        )
        events = pages.agg(*(F.zeroifnull(F.sum(metric)) for metric in METRICS)).first()
        compute_terms = partial(
            _compute_likelihood_terms, pages, (end - start).days + 1
        )
        ratios = np.exp(
            _maximise_likelihood(compute_terms, np.zeros((len(METRICS), len(sources))))
        )
    columns = {
        "metric": np.repeat(METRICS, len(sources)),
        "source": sources * len(METRICS),
        "events": np.repeat(events, len(sources)),
        "doubling_ratio": ratios.ravel(),
    }
    return spark.createDataFrame(pa.table(columns), RESULT_SCHEMA)


def _build_page_features(
    traffic: DataFrame,
    revisions: DataFrame,
    sources: Sequence[str],
    start: date,
    end: date,
    persist: Materialize,
) -> DataFrame:
    """Return each page's metric totals and a `days` array of `x` and counts for days with traffic.

    Pages without edits are dropped: their fixed effect is 0, so they add nothing to the likelihood.
    """
    doublings = F.log2(F.greatest(F.col("sviews") / RETENTION_THRESHOLD, F.lit(1.0)))
    x = [
        F.sum(F.when(F.col("source") == source, doublings).otherwise(0.0))
        for source in sources
    ]
    exposure = traffic.groupBy("page_id", "dt").agg(F.array(*x).alias("x"))
    page_ids = persist(traffic.select("page_id").distinct())
    activity = daily_edits(prefilter(revisions, page_ids, ["page_id"]))
    traffic_day = F.when(F.col("x").isNotNull(), F.struct("x", *METRICS))
    return (
        exposure.join(
            activity.filter(F.col("dt").between(start, end)), ["page_id", "dt"], "full"
        )
        .fillna(0, list(METRICS))
        .groupBy("page_id")
        .agg(
            F.collect_list(traffic_day).alias("days"),
            *(F.sum(m).alias(m) for m in METRICS),
        )
        .filter("size(days) > 0 AND edits > 0")
    )


def _maximise_likelihood(
    compute_terms: Callable[[np.ndarray], LikelihoodTerms], b: np.ndarray
) -> np.ndarray:
    """Maximise the penalised log-likelihood using Newton's method with step halving."""
    step, best_objective = np.zeros_like(b), -np.inf
    for _ in range(MAX_SCANS):
        candidate = b + step
        log_likelihood, gradient, information = compute_terms(candidate)
        objective = log_likelihood.sum() - (candidate**2).sum() / 2
        tolerance = NUMERICAL_TOLERANCE * (1 + abs(objective))
        if objective < best_objective - tolerance:
            step /= 2
            continue
        b = candidate
        best_objective = objective
        penalised_grad = gradient - candidate
        step = np.linalg.solve(
            information + np.eye(b.shape[1]), penalised_grad[..., None]
        )[..., 0]
        if (penalised_grad * step).sum() < tolerance:
            return b + step
        step /= max(1.0, np.abs(step).max())
    raise ArithmeticError(f"the fit did not converge in {MAX_SCANS} scans")


def _compute_likelihood_terms(
    pages: DataFrame, n_days: int, b: np.ndarray
) -> LikelihoodTerms:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fits = zip(METRICS, b, strict=True)
            terms = np.concatenate(
                [_compute_batch_terms(batch, n_days, *fit) for fit in fits]
            )
            yield pa.record_batch({"place": np.arange(len(terms)), "term": terms})

    totals = (
        pages.mapInArrow(sum_batches, "place BIGINT, term DOUBLE")
        .groupBy("place")
        .sum("term")
    )
    n_metrics, k = b.shape
    sums = np.zeros((n_metrics, 1 + k + k * k))
    indices, terms = totals.toArrow().columns
    sums.flat[indices.to_numpy()] = terms.to_numpy()
    return sums[:, 0], sums[:, 1 : 1 + k], sums[:, 1 + k :].reshape(n_metrics, k, k)


def _compute_batch_terms(
    pages: pa.RecordBatch, n_days: int, metric: str, b: np.ndarray
) -> np.ndarray:
    """Return a batch's flattened log-likelihood, gradient and information matrix for one metric."""
    days = pages["days"].flatten()
    sizes = pages["days"].value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    page_index = np.repeat(np.arange(len(sizes)), sizes)
    x = days.field("x").flatten().to_numpy().reshape(-1, len(b))
    counts = days.field(metric).to_numpy()
    totals = pages[metric].to_numpy()

    log_rates = x @ b
    with np.errstate(divide="ignore"):
        log_no_traffic_days = np.log(n_days - sizes.astype(float))
    log_normalisers = np.logaddexp(
        np.logaddexp.reduceat(log_rates, offsets), log_no_traffic_days
    )
    log_probs = log_rates - log_normalisers[page_index]
    no_traffic_counts = totals - np.add.reduceat(counts, offsets)
    log_likelihood = counts @ log_probs - no_traffic_counts @ log_normalisers

    probs = np.exp(log_probs)
    expected = totals[page_index] * probs
    mean_x = np.add.reduceat(probs[:, None] * x, offsets)
    information = (x.T * expected) @ x - (mean_x.T * totals) @ mean_x
    return np.concatenate(
        [[log_likelihood], (counts - expected) @ x, information.ravel()]
    )
