"""Predict whether each listing stays listed the next day and how many views it receives.

Both models train on the daily table excluding its last week, which is held out for scoring.
Features use only the listing date and the preceding seven days.
"""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import TargetEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.models.training import (
    fit_and_save,
    logistic_regression,
    report_evaluation,
)
from pagetide.operators.report import SERIES_KEY, stored_views
from pagetide.operators.trends import last_day
from pagetide.policy import PRIVACY_FLOOR, RETENTION_THRESHOLD
from pagetide.storage import materialize

HELD_OUT_DAYS = 7
REGULARISATION = 1e-3
# Target encoding shrinks each platform's mean towards the global mean, weighted as this many rows.
PLATFORM_SMOOTHING = 20.0
# Cap predicted growth so a model trained on very little history cannot extrapolate without limit.
MAX_GROWTH = 1000.0

FEATURES = {
    "margin": f"ln(sviews / {PRIVACY_FLOOR})",
    "narrow_margin": f"ln(least(sviews / {PRIVACY_FLOOR}, 2))",
    "growth": "ln(sviews / day_before)",
    "swing": "abs(ln(sviews / day_before))",
    "two_day_growth": "ln(sviews / two_days_before)",
    "week_level": "week_log_excess / 7",
    "below_peak": "ln(week_peak / sviews)",
    "stored_share": "stored_days / 7",
    "is_steady": "double(stored_days = 7)",
    "is_new": f"double(day_before = {RETENTION_THRESHOLD})",
}


def build_next_day_examples(daily: DataFrame) -> DataFrame:
    """Build features and `actual` next-day views for listings whose next day the table covers.

    Missing days are imputed with the retention threshold, and lower counts are clipped to it.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("dt"))
    lookback_window = series_window.rangeBetween(-7, -1)
    log_excess = F.expr(f"ln(greatest(sviews / {RETENTION_THRESHOLD}, 1))")

    def get_views_at_offset(offset: int) -> Column:
        stored_views = F.max("sviews").over(series_window.rangeBetween(offset, offset))
        return F.greatest(stored_views, F.lit(RETENTION_THRESHOLD))

    window_columns = {
        "actual": get_views_at_offset(1),
        "day_before": get_views_at_offset(-1),
        "two_days_before": get_views_at_offset(-2),
        "week_log_excess": F.zeroifnull(F.sum(log_excess).over(lookback_window)),
        "week_peak": F.greatest("sviews", F.max("sviews").over(lookback_window)),
        "stored_days": F.count("*").over(lookback_window),
    }
    return (
        stored_views(daily)
        .filter("page_id IS NOT NULL")
        .withColumns(window_columns)
        .withColumn("days_left", F.datediff(last_day(daily), "dt"))
        .filter(f"sviews > {PRIVACY_FLOOR} AND days_left > 0")
        .selectExpr(
            "dt",
            *SERIES_KEY,
            "sviews",
            "actual",
            "pmod(hash(source), 1000000) AS platform",
            f"days_left <= {HELD_OUT_DAYS} AS held_out",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
        )
    )


def predict_listed_next(daily: DataFrame, output_dir: str) -> DataFrame:
    """Predict the probability that each held-out listing is listed again the next day.

    Uses logistic regression. Saves the `model` in `output_dir`, with an `evaluation` comparing its
    mean squared error to a baseline that always predicts the training set's positive rate.
    """
    examples = materialize(build_next_day_examples(daily))
    examples = examples.withColumn(
        "label", (F.col("actual") > PRIVACY_FLOOR).cast("double")
    )
    estimator = logistic_regression("probability", REGULARISATION)
    predictions = _score_held_out(estimator, examples, output_dir)
    base_rate = examples.filter("NOT held_out").select(F.avg("label")).scalar()
    metrics = predictions.withColumn("usual", base_rate).selectExpr(
        "count(*) AS listings",
        "avg(pow(probability - label, 2)) AS squared_error",
        "avg(pow(usual - label, 2)) AS baseline_squared_error",
    )
    report_evaluation(metrics, output_dir)
    return predictions.selectExpr(
        "dt", *SERIES_KEY, "label = 1 AS listed_next", "probability"
    )


def forecast_views(daily: DataFrame, output_dir: str) -> DataFrame:
    """Forecast next-day views for each held-out listing using linear regression on log growth.

    Saves the `model` in `output_dir`, with an `evaluation` comparing its mean absolute log error to
    a baseline that forecasts no change.
    """
    examples = materialize(build_next_day_examples(daily))
    examples = examples.withColumn("label", F.expr("ln(actual / sviews)"))
    estimator = LinearRegression(regParam=REGULARISATION)
    growth = F.least(F.exp("prediction"), F.lit(MAX_GROWTH))
    forecast = F.greatest(F.col("sviews") * growth, F.lit(RETENTION_THRESHOLD))
    predictions = _score_held_out(estimator, examples, output_dir).withColumn(
        "forecast", forecast
    )
    metrics = predictions.selectExpr(
        "count(*) AS listings",
        "avg(abs(ln(forecast / actual))) AS log_error",
        "avg(abs(label)) AS baseline_log_error",
    )
    report_evaluation(metrics, output_dir)
    return predictions.select("dt", *SERIES_KEY, "sviews", "actual", "forecast")


def _score_held_out(
    estimator: Estimator, examples: DataFrame, output_dir: str
) -> DataFrame:
    stages = [
        TargetEncoder(
            inputCol="platform",
            outputCol="platform_mean",
            targetType="continuous",
            smoothing=PLATFORM_SMOOTHING,
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=[*FEATURES, "platform_mean"], outputCol="features"),
        estimator,
    ]
    training_data = examples.filter("NOT held_out").select(
        *FEATURES, "platform", "label"
    )
    model = fit_and_save(Pipeline(stages=stages), training_data, output_dir)
    return model.transform(examples.filter("held_out"))
