"""Helpers for fitting and saving models and reporting held-out evaluation metrics."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.functions.columns import create_values_df

log = logging.getLogger(__name__)


def logistic_regression(
    output_column: str, regularisation: float
) -> GeneralizedLinearRegression:
    """Create a binomial GLM estimator that predicts a probability.

    Its solver, iteratively reweighted least squares (IRLS), needs a tenth of the passes of L-BFGS.
    """
    return GeneralizedLinearRegression(
        family="binomial",
        predictionCol=output_column,
        regParam=regularisation,
        tol=1e-3,
    )


def fit_and_save(
    pipeline: Pipeline, examples: DataFrame, output_dir: str
) -> PipelineModel:
    """Fit on feature columns and a `label`, save to `output_dir/model`, and return the saved model.

    Two pseudo-observations with all-zero features, labelled 0 and 1, provide Laplace smoothing.
    They keep the fit defined when the training data is empty or has only one label value.
    """
    labels = create_values_df(examples.sparkSession, "label", [0.0, 1.0])
    zeros = {
        name: F.lit(0).cast(dtype) for name, dtype in examples.dtypes if name != "label"
    }
    pipeline.fit(examples.unionByName(labels.withColumns(zeros))).save(
        f"{output_dir}/model"
    )
    return PipelineModel.load(f"{output_dir}/model")


def report_evaluation(metrics: DataFrame, output_dir: str) -> None:
    """Save a one-row table of held-out metrics to `output_dir/evaluation` and log it."""
    saved_metrics = storage.save(metrics, f"{output_dir}/evaluation")
    log.info(
        "held-out evaluation of %s: %s", output_dir, saved_metrics.first().asDict()
    )
