"""Estimate the effect of being reported on edits and reverts using regression discontinuity.

Traffic alone determines whether an article is reported, so no control page has the same traffic as
a listed page. Only the discontinuity at the threshold can be estimated: activity from a page's peak
day onwards is regressed on that day's traffic on each side of the threshold, controlling for
watchers, edit protection and prior activity. Spark aggregates the normal equations; only that small
system is solved on the driver.

Watcher counts come from the current lookup, and a page may have been listed before its peak day.
Any effect the report already had by then is absorbed by the covariates.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.states import is_protecting
from pagetide.operators.controls import METRICS, add_pre_post_activity
from pagetide.operators.protections import with_edit_level
from pagetide.policy import PRIVACY_FLOOR, WATCHER_FLOOR
from pagetide.storage import materialize

# Both estimates use every page. The second downweights pages far from the threshold, where the
# linear fit is less reliable.
WEIGHTS = {"all_pages": "1D", "near_threshold": "1 / (1 + pow(traffic, 4))"}
Z_99 = 2.5758293035489

TERMS = {
    "listed": "double(listed)",
    "constant": "1D",
    "traffic": "traffic",
    "traffic_if_listed": "if(listed, traffic, 0)",
    "watchers": f"ln(greatest(watchers / {WATCHER_FLOOR}, 1))",
    "protected": "double(protected)",
    "edits_before": "double(edits_before)",
    "reverts_before": "double(reverts_before)",
}


def build_study_pages(
    traffic: DataFrame,
    revisions: DataFrame,
    page_info: DataFrame,
    initial_protections: DataFrame,
    protection_changes: DataFrame,
) -> DataFrame:
    """Return one wiki's pages, listed or not, on their peak day with the prior day's protection."""
    cases = materialize(
        traffic.groupBy("lang", "page_id")
        .agg(F.expr("min(struct(-sviews, dt, sviews)) AS peak"))
        .join(page_info, ["lang", "page_id"], "left")
        .selectExpr(
            "page_id",
            "peak.dt",
            f"peak.sviews > {PRIVACY_FLOOR} AS listed",
            f"ln(greatest(peak.sviews, 1) / {PRIVACY_FLOOR}) AS traffic",
            "watchers",
        )
    )
    prior_day_cases = add_pre_post_activity(cases, revisions).withColumn(
        "dt", F.date_sub("dt", 1)
    )
    return with_edit_level(
        prior_day_cases, initial_protections, protection_changes
    ).withColumns(
        {"dt": F.date_add("dt", 1), "protected": is_protecting(F.col("edit_level"))}
    )


def estimate_listing_effect(pages: DataFrame) -> DataFrame:
    """Estimate the two-week `effect` per page for each `weighting` and metric.

    Each estimate has a robust 99% confidence interval. `unadjusted` is the simple
    difference-in-differences estimate for the same pages. The effect is null when the data cannot
    identify it separately from the covariates.
    """
    design = materialize(
        pages.withColumn("x", F.expr(f"array({', '.join(TERMS.values())})"))
    )
    estimates = [
        _fit_weighted_regression(
            design.withColumn("weight", F.expr(weight))
        ).selectExpr(f"'{name}' AS weighting", "*")
        for name, weight in WEIGHTS.items()
    ]
    return reduce(DataFrame.union, estimates)


def _fit_weighted_regression(design: DataFrame) -> DataFrame:
    moments = _weighted_moments(design)
    gram = moments[:, : len(TERMS)]
    cross_products = moments[:, len(TERMS) :]
    gram_inverse = np.linalg.pinv(gram, rcond=1e-12, hermitian=True)
    is_identified = bool(np.isclose((gram_inverse @ gram)[0, 0], 1))
    influence = F.col("weight") * _linear_predictor(gram_inverse[0])
    residual_dof = F.count("*") - len(TERMS)

    estimates = []
    for metric, coefficients in zip(
        METRICS, (gram_inverse @ cross_products).T, strict=True
    ):
        residual = F.col(f"{metric}_after") - _linear_predictor(coefficients)
        variance = F.sum((influence * residual) ** 2) * F.try_divide(
            F.count("*"), residual_dof
        )
        change = f"avg({metric}_after - {metric}_before) FILTER"
        is_estimable = (residual_dof > 0) & is_identified
        estimates.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.expr("count_if(listed) AS listed_pages"),
                F.expr("count_if(NOT listed) AS control_pages"),
                F.expr(
                    f"{change} (WHERE listed) - {change} (WHERE NOT listed) AS unadjusted"
                ),
                F.when(is_estimable, float(coefficients[0])).alias("effect"),
                F.when(is_estimable, F.sqrt(variance)).alias("std_error"),
            )
        )
    margin = F.col("std_error") * Z_99
    return (
        design.agg(F.array(*estimates).alias("estimates"))
        .select(F.inline("estimates"))
        .withColumns({"lo": F.col("effect") - margin, "hi": F.col("effect") + margin})
    )


def _weighted_moments(design: DataFrame) -> np.ndarray:
    """Return the weighted cross products X'WX and X'WY, concatenated column-wise."""
    terms = [f"x[{i}]" for i in range(len(TERMS))]
    factors = [*terms, *(f"{metric}_after" for metric in METRICS)]
    sums = ", ".join(
        f"zeroifnull(sum(weight * {a} * {b}))" for a in terms for b in factors
    )
    return np.reshape(
        design.selectExpr(f"array({sums})").first()[0], (len(terms), len(factors))
    )


def _linear_predictor(coefficients: np.ndarray) -> Column:
    products = (F.col("x")[i] * float(value) for i, value in enumerate(coefficients))
    return sum(products)
