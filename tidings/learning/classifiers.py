"""Sentiment and relevance text classifiers trained on reader ratings.

Both are naive Bayes models over binary term features. They train in a single pass and perform at
least as well as logistic regression on these short texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import settings
from tidings.functions import text
from tidings.learning import holdout
from tidings.operators import articles
from tidings.operators.articles import SelectionConfig
from tidings.sources import storage

# Number of feature hashing buckets. Hashing bounds the model size without dropping any features.
N_BUCKETS = 1 << 20

_TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
_NEGATION_PATTERN = (
    r"(?:\b(?:not|no|never|cannot|hardly|without|neither|nor)|n['’]t)"
    r"\s+(\w+)(?:\s+(\w+))?(?:\s+(\w+))?"
)
_CONCESSION_PATTERN = r"\b(\w+) but\b"


def _features(title: Column, summary: Column) -> Column:
    """Extract an article's terms, prefixing those that are negated, precede "but" or are in the title."""

    def extract_terms(content: Column) -> Column:
        negated = F.regexp_replace(
            F.lower(content), _NEGATION_PATTERN, "not_$1 not_$2 not_$3"
        )
        return F.regexp_extract_all(
            F.regexp_replace(negated, _CONCESSION_PATTERN, "though_$1 but"),
            F.lit(_TOKEN_PATTERN),
            0,
        )

    title_terms = F.transform(
        extract_terms(title), lambda term: F.concat(F.lit("title:"), term)
    )
    return F.concat(title_terms, extract_terms(text.article_text(title, summary)))


def _with_features(df: DataFrame) -> DataFrame:
    features = _features(text.null_to_empty("title"), text.null_to_empty("summary"))
    buckets = F.transform(
        features,
        lambda feature: F.pmod(F.hash(feature), F.lit(N_BUCKETS)).cast("string"),
    )
    return df.withColumn("_terms", buckets)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model that predicts a probability per class index from title and summary."""

    model: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, classes: Sequence
    ) -> "TextClassifier":
        """Train on the rows whose ``label_col`` value is in ``classes``."""
        label = (F.array_position(F.lit(list(classes)), F.col(label_col)) - 1).alias(
            "_label"
        )
        labeled_df = _with_features(
            train_df.filter(F.col(label_col).isin(*classes))
        ).select("_terms", label)
        # One featureless example per class smooths the prior and keeps unseen classes possible.
        prior_df = train_df.sparkSession.range(len(classes), numPartitions=1).select(
            F.array(F.lit("")), "id"
        )
        stages = [
            CountVectorizer(
                inputCol="_terms",
                outputCol="_features",
                minDF=2,
                binary=True,
                vocabSize=N_BUCKETS + 1,
            ),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_label",
                probabilityCol="_probabilities",
                rawPredictionCol="",
                predictionCol="",
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(storage.materialize(labeled_df).union(prior_df))
        )

    @classmethod
    def load(cls, root: str, n_classes: int | None = None) -> "TextClassifier":
        """Load the classifier from ``root``. Raises if it is unreadable or does not match ``n_classes``."""
        try:
            model = PipelineModel.load(storage.join_path(root, "model"))
        except (Py4JJavaError, PySparkException, ValueError) as exc:
            raise ValueError(f"no readable model under {root}") from exc
        if n_classes not in (None, model.stages[-1].numClasses):
            raise ValueError(
                f"the model under {root} does not tell {n_classes} classes apart"
            )
        return cls(model)

    def save(self, root: str) -> None:
        """Save the classifier under ``root``. An existing model is never overwritten."""
        self.model.save(storage.join_path(root, "model"))

    def with_probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of class probabilities. Supports batch and streaming DataFrames."""
        predictions_df = self.model.transform(_with_features(df))
        return predictions_df.select(
            *df.columns, vector_to_array("_probabilities").alias(output_col)
        )


@dataclass(frozen=True)
class LearnedScorer:
    """A sentiment classifier usable in any scoring job. The score is P(bullish) - P(bearish)."""

    classifier: TextClassifier

    def judge(self, articles_df: DataFrame) -> DataFrame:
        """Add ``sentiment_score``, the predicted ``sentiment`` and its probability as ``confidence``."""
        probabilities = F.col("_chances")
        argmax_position = F.array_position(
            probabilities, F.array_max(probabilities)
        ).cast("int")
        output_columns = {
            "sentiment_score": (probabilities[0] - probabilities[1]).cast("float"),
            "sentiment": F.element_at(F.lit(list(settings.LABELS)), argmax_position),
            "confidence": F.array_max(probabilities),
        }
        return (
            self.classifier.with_probabilities(articles_df, "_chances")
            .withColumns(output_columns)
            .drop("_chances")
        )


@dataclass(frozen=True)
class LearnedSelection(SelectionConfig):
    """A collector selection config that filters with a relevance classifier instead of keywords."""

    classifier: TextClassifier = field(kw_only=True)

    def with_probability(self, entries_df: DataFrame) -> DataFrame:
        """Add ``p_relevant`` and ``predicted``, which is true when ``p_relevant`` is at least 0.5."""
        scored_df = self.classifier.with_probabilities(entries_df, "p_relevant")
        probability = F.col("p_relevant")[1]
        return scored_df.withColumns(
            {"p_relevant": probability, "predicted": probability >= 0.5}
        )

    def relevant(self, entries_df: DataFrame) -> DataFrame:
        relevant_df = (
            self.with_probability(entries_df)
            .filter("predicted")
            .select(*entries_df.columns)
        )
        return relevant_df.withColumn("id", text.article_id())


def _accuracy(prediction_col: str, label_col: str) -> Column:
    return F.avg((F.col(prediction_col) == F.col(label_col)).cast("int"))


def train_sentiment_classifier(ratings: DataFrame, root: str) -> DataFrame:
    """Train on reader ratings, save the model and accuracy under ``root``, and return holdout predictions."""
    classifier = TextClassifier.fit(
        ratings.filter(~holdout.is_held_out()), "rating", settings.LABELS
    )
    classifier.save(root)
    scored_df = LearnedScorer(classifier).judge(ratings.filter(holdout.is_held_out()))
    predictions_df = storage.materialize(
        scored_df.select(
            "rating_id", "rating", F.col("sentiment").alias("predicted"), "confidence"
        )
    )
    metrics_df = predictions_df.agg(
        F.count("rating").alias("n_rated"),
        _accuracy("predicted", "rating").alias("accuracy"),
    )
    holdout.report(ratings.sparkSession, root, metrics_df.first().asDict())
    return predictions_df


def train_relevance_classifier(
    ratings: DataFrame, root: str, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Train on reader relevance labels, save the model, and compare it with the keyword baseline."""
    classifier = TextClassifier.fit(
        ratings.filter(~holdout.is_held_out()), "relevant", (False, True)
    )
    classifier.save(root)
    holdout_df = articles.with_search_text(ratings.filter(holdout.is_held_out()))
    keyword_match = text.contains_any(F.col("searched"), keywords).alias(
        "keyword_match"
    )
    scored_df = LearnedSelection(classifier=classifier).with_probability(holdout_df)
    predictions_df = storage.materialize(
        scored_df.select(
            "rating_id", "relevant", keyword_match, "p_relevant", "predicted"
        )
    )
    metrics_df = predictions_df.agg(
        F.count("relevant").alias("n_judged"),
        _accuracy("predicted", "relevant").alias("accuracy"),
        _accuracy("keyword_match", "relevant").alias("keyword_accuracy"),
    )
    holdout.report(ratings.sparkSession, root, metrics_df.first().asDict())
    return predictions_df
