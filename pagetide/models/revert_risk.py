"""Score each listed article's risk of a revert in the next week to prioritise the patrol queue."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import utc_date
from pagetide.models.training import (
    fit_and_save,
    logistic_regression,
    report_evaluation,
)
from pagetide.operators.controls import sum_activity
from pagetide.operators.report import get_listings
from pagetide.operators.revisions import with_reverts
from pagetide.operators.skew import prefilter
from pagetide.operators.statistics import compute_auc
from pagetide.operators.trends import last_day
from pagetide.policy import STUDY_LANG
from pagetide.storage import materialize

HORIZON_DAYS = 7
LOOK_BACK_DAYS = (3, 14, 90)


def score_revert_risk(
    daily: DataFrame, revisions: DataFrame, output_dir: str, lang: str = STUDY_LANG
) -> DataFrame:
    """Score the listed page-days in the table's last week using logistic regression.

    Training cases end two weeks before the table does, so all their labels are known before the
    first scored day. Saves the `model` and its AUC `evaluation` in `output_dir`.
    """
    cases = materialize(
        get_listings(daily, [lang])
        .groupBy("page_id", "dt")
        .agg(F.expr("sum(sviews) AS sviews"), F.expr("count(*) AS sources"))
        .withColumn("days_left", F.datediff(last_day(daily), "dt"))
    )
    lookback_specs = {
        f"{metric}_{days}": (metric, 1 - days, 0)
        for metric in ("edits", "repeats")
        for days in LOOK_BACK_DAYS
    }
    feature_columns = ["sviews", "sources", *lookback_specs]
    activity = _aggregate_daily_activity(prefilter(revisions, cases, ["page_id"]))
    examples = materialize(
        sum_activity(
            cases, activity, coming=("reverts", 1, HORIZON_DAYS), **lookback_specs
        )
        .withColumns({name: F.log1p(name) for name in feature_columns})
        .withColumn("reverted", F.col("coming") > 0)
    )
    training_data = examples.filter(F.col("days_left") >= 2 * HORIZON_DAYS).selectExpr(
        *feature_columns, "double(reverted) AS label"
    )
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        logistic_regression("risk", regularisation=0.01),
    ]
    model = fit_and_save(Pipeline(stages=stages), training_data, output_dir)
    held_out_data = examples.filter(F.col("days_left") < HORIZON_DAYS)
    predictions = model.transform(held_out_data).select(
        "dt", "page_id", "reverted", "risk"
    )
    report_evaluation(compute_auc(predictions, "risk", "reverted"), output_dir)
    return predictions


def _aggregate_daily_activity(revisions: DataFrame) -> DataFrame:
    """Count `edits`, `reverts` and `repeats` (edits matching earlier content) per page and day.

    Whether an edit is a revert can depend on a revision with a lower id but a later timestamp.
    Repeats depend only on timestamps, so features use them instead to avoid leaking future data.
    """
    versions = (
        with_reverts(revisions)
        .groupBy("page_id", "sha1", utc_date("ts").alias("dt"))
        .agg(F.expr("count(*) AS edits"), F.expr("count(undone) AS reverts"))
        .withColumn("is_new", F.expr("dt = min(dt) OVER (PARTITION BY page_id, sha1)"))
    )
    return versions.groupBy("page_id", "dt").agg(
        F.expr("sum(edits) AS edits"),
        F.expr("sum(reverts) AS reverts"),
        F.expr("sum(if(sha1 IS NULL, 0, edits - int(is_new))) AS repeats"),
    )
