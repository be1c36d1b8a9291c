"""Test whether hourly news sentiment predicts a coin's price direction in the next hour."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import times
from tidings.learning import holdout
from tidings.sources import storage


def _feature_columns() -> list[Column]:
    """Return the features known when the hour ends: the mean score, raw and shrunk for low article counts."""
    score, n = F.col("avg_score"), F.col("n_articles")
    return [score, score * n / (n + 1)]


def predict_price_direction(
    hourly_df: DataFrame, returns_df: DataFrame, root: str, held_out_days: int = 3
) -> DataFrame:
    """Predict the probability that the next hour closes higher, per coin and hour of the latest days.

    Trains a logistic regression on the earlier days only. Coefficients are constrained to be
    non-negative so that a small sample cannot make positive news predict a drop. The model is saved
    under ``root`` with its ROC AUC and that of the raw hourly score as a baseline.
    """
    examples_df = storage.materialize(_build_examples(hourly_df, returns_df))
    latest_days_df = (
        examples_df.select("day").distinct().orderBy(F.desc("day")).limit(held_out_days)
    )
    is_held_out = F.col("day") >= F.lit(
        latest_days_df.agg(F.min("day")).first()[0]
    ).cast("date")
    model = _fit_logistic_regression(examples_df.filter(~is_held_out))
    model.save(storage.join_path(root, "model"))
    holdout_df = examples_df.filter(is_held_out)
    predictions_df = holdout_df.select(
        "symbol", "hour_start", "avg_score", "went_up", _chance(model).alias("p_up")
    )
    metrics = {
        "auc": area_under_roc(predictions_df, "p_up"),
        "auc_of_score": area_under_roc(predictions_df, "avg_score"),
    }
    holdout.report(hourly_df.sparkSession, root, metrics)
    return predictions_df


def _build_examples(hourly_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Build one labeled example per coin and hour that has news and a known next-hour return."""
    next_hour = times.to_window_index("hour_start", times.HOUR) + 1
    joined_df = hourly_df.withColumn("hour", next_hour).join(
        returns_df, ["symbol", "hour"]
    )
    return joined_df.select(
        "symbol",
        "hour_start",
        "avg_score",
        (F.col("price_return") > 0).alias("went_up"),
        F.array(*_feature_columns()).alias("evidence"),
        times.to_utc_date("hour_start").alias("day"),
    )


def _fit_logistic_regression(train_df: DataFrame) -> LogisticRegressionModel:
    n_features = len(_feature_columns())
    # One synthetic example per class, with matching sentiment, keeps the fit well-defined on any data.
    classes_df = train_df.sparkSession.range(2, numPartitions=1)
    prior_df = classes_df.select(
        F.array_repeat(F.col("id") - 0.5, n_features), F.col("id") == 1
    )
    lower_bounds = Matrices.dense(1, n_features, [0.0] * n_features)
    estimator = LogisticRegression(
        regParam=0.01, maxIter=20, tol=1e-4, lowerBoundsOnCoefficients=lower_bounds
    )
    examples_df = train_df.select("evidence", "went_up").union(prior_df)
    label = F.col("went_up").cast("double").alias("label")
    return estimator.fit(
        examples_df.select(array_to_vector("evidence").alias("features"), label)
    )


def _chance(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression.

    ``model.transform`` would serialize the training summary, and with it the session, to the
    executors. That fails once ``observe`` has been used in the session.
    """
    weighted_features = (
        F.col("evidence")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))


def area_under_roc(predictions_df: DataFrame, score_col: str) -> float | None:
    """Return the ROC AUC of ``score_col`` against ``went_up``, or None unless both classes are present."""
    if predictions_df.select("went_up").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
    return evaluator.evaluate(
        predictions_df.withColumn("label", F.col("went_up").cast("double"))
    )
