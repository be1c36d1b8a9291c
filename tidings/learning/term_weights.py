"""A small linear model fitted to the sentiment scores in the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import text
from tidings.functions.nulls import all_not_null
from tidings.learning import holdout
from tidings.operators.lookups import join_skewed
from tidings.sources import storage

INTERCEPT = "(intercept)"

# Ridge penalty, expressed as the article count at which a weight is shrunk by half.
_PRIOR_ARTICLES = 5


def fit_term_weights(
    archive: DataFrame, root: str, min_articles: int = 5, n_passes: int = 8
) -> DataFrame:
    """Fit an intercept and a weight for each headline term in at least ``min_articles`` training rows.

    A headline's predicted score is the intercept plus the weights of its distinct terms, fitted by
    ridge regression. The weights stay distributed throughout, so vocabulary size is not limited.
    The holdout error is saved under ``root``.
    """
    cells = storage.materialize(
        archive.filter(all_not_null("id", "title"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            holdout.is_held_out().alias("is_held_out"),
            F.col("sentiment_score").cast("double").alias("label"),
            "title",
        )
        .withColumn(
            "term",
            F.explode(F.array_append(F.array_distinct(text.terms("title")), INTERCEPT)),
        )
        .drop("title")
    )
    train_df = cells.filter(~F.col("is_held_out"))
    is_intercept = F.col("term") == INTERCEPT
    label_mean = (
        train_df.filter(is_intercept)
        .agg(F.coalesce(F.avg("label"), F.lit(0.0)))
        .first()[0]
    )
    intercept_df = archive.sparkSession.range(0, 1, 1, 1).select(
        F.lit(INTERCEPT), F.lit(None).cast("double")
    )
    residual = F.coalesce(F.sum(F.col("label") - label_mean), F.lit(0.0))
    terms = (
        train_df.select("term", "label")
        .union(intercept_df)
        .groupBy("term")
        .agg(F.count("label").alias("n_articles"), residual.alias("residual"))
        .filter(is_intercept | (F.col("n_articles") >= min_articles))
    )
    fitted_df = _solve_conjugate_gradient(train_df, terms, n_passes)
    weights_df = fitted_df.select(
        "term",
        "n_articles",
        (F.col("weight") + label_mean * is_intercept.cast("int")).alias("weight"),
    )
    _report(cells.filter("is_held_out"), weights_df, root)
    return weights_df


def _solve_conjugate_gradient(
    cells: DataFrame, terms: DataFrame, n_passes: int
) -> DataFrame:
    """Solve the normal equations, preconditioned by term count. Each pass is a join and two aggregations.

    The intercept is in every row and common words are in many, so these skewed keys bypass the shuffle.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioner = F.col("n_articles") + _PRIOR_ARTICLES
    checkpointer = storage.IterationCheckpointer()
    state_df = terms.withColumns(
        {"weight": F.lit(0.0), "direction": residual / preconditioner}
    )
    for _ in range(n_passes):
        grouped_by_row = _with_term_values(cells, state_df, "direction").groupBy("row")
        matvec_df = (
            grouped_by_row.agg(
                F.sum(direction).alias("image"), F.collect_list("term").alias("terms")
            )
            .select(F.explode("terms").alias("term"), "image")
            .groupBy("term")
            .agg(F.sum(matvec).alias("image"))
        )
        regularized = F.coalesce(matvec, F.lit(0.0)) + _PRIOR_ARTICLES * direction
        state_df = checkpointer.advance(
            state_df.join(matvec_df, "term", "left").withColumn("image", regularized)
        )
        residual_norm_sq, curvature, cross_term, matvec_norm_sq = state_df.agg(
            F.sum(residual * residual / preconditioner),
            F.sum(direction * matvec),
            F.sum(residual * matvec / preconditioner),
            F.sum(matvec * matvec / preconditioner),
        ).first()
        if residual_norm_sq < 1e-18:
            break
        alpha = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * alpha * cross_term + alpha * alpha * matvec_norm_sq
        ) / residual_norm_sq
        state_df = state_df.withColumns(
            {
                "weight": F.col("weight") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        state_df = state_df.withColumn(
            "direction", residual / preconditioner + beta * direction
        ).drop("image")
    return state_df


def _with_term_values(cells: DataFrame, terms: DataFrame, value: str) -> DataFrame:
    return join_skewed(
        cells, terms.select("term", "n_articles", value), "term", "n_articles"
    )


def _report(holdout_df: DataFrame, weights_df: DataFrame, root: str) -> None:
    predictions_df = (
        _with_term_values(holdout_df, weights_df, "weight")
        .groupBy("row", "label")
        .agg(F.sum("weight").alias("prediction"))
    )
    metrics_df = predictions_df.agg(
        F.count("*").alias("n_articles"),
        F.avg(F.pow(F.col("prediction") - F.col("label"), 2)).alias(
            "mean_squared_error"
        ),
        F.var_pop("label").alias("score_variance"),
    )
    holdout.report(holdout_df.sparkSession, root, metrics_df.first().asDict())
