"""Run streaming inference on the topic with the trained models, alongside the rule-based scorer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidings import settings
from tidings.learning.classifiers import LearnedScorer, LearnedSelection, TextClassifier
from tidings.operators import messages
from tidings.operators.scoring import Scorer
from tidings.streaming.job import TriggerInterval, StreamJob

PREDICTIONS_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, id string, p_relevant double, predicted string, "
    "confidence double, rule_score float, rule_sentiment string"
)


@dataclass(frozen=True)
class Jury:
    """Bundles the relevance and sentiment models with a rule-based baseline scorer."""

    relevance: TextClassifier
    sentiment: TextClassifier
    rules: Scorer

    @classmethod
    def load(
        cls, relevance_model_path: str, sentiment_model_path: str, rule_scorer: Scorer
    ) -> "Jury":
        """Load both saved models. Raises if either is missing, unreadable or the wrong model type."""
        relevance_model = TextClassifier.load(relevance_model_path, n_classes=2)
        return cls(
            relevance_model,
            TextClassifier.load(sentiment_model_path, len(settings.LABELS)),
            rule_scorer,
        )

    def judge(self, raw_df: DataFrame) -> DataFrame:
        """Return one ``PREDICTIONS_SCHEMA`` row per message in a batch or stream, even if malformed."""
        rule_scored_df = self.rules.judge(
            messages.decode(raw_df, ["id", "title", "summary"])
        ).withColumnsRenamed(
            {"sentiment_score": "rule_score", "sentiment": "rule_sentiment"}
        )
        relevance_df = LearnedSelection(classifier=self.relevance).with_probability(
            rule_scored_df
        )
        predictions_df = (
            LearnedScorer(self.sentiment)
            .judge(relevance_df)
            .withColumn("predicted", F.col("sentiment"))
        )
        return predictions_df.select(*StructType.fromDDL(PREDICTIONS_SCHEMA).names)


@dataclass(frozen=True)
class PredictionWriter(StreamJob):
    """Appends the predictions for each message to a Parquet directory, exactly once."""

    name = "learned_labels"

    def start(
        self,
        raw_df: DataFrame,
        models: Jury,
        every: TriggerInterval = settings.WRITE_INTERVAL,
    ) -> StreamingQuery:
        """Start the query on a stream of topic messages."""
        return self._start_files(models.judge(raw_df), every)

    def read(self) -> DataFrame:
        """Read the predictions written so far."""
        return self.spark.read.schema(PREDICTIONS_SCHEMA).parquet(self.output)

    def agreement(self) -> DataFrame:
        """Return the model's agreement rate with the rules, per rule label and overall (null label)."""
        labels_match = (
            (F.col("predicted") == F.col("rule_sentiment")).cast("int").alias("agrees")
        )
        label_rollup = (
            self.read().select("rule_sentiment", labels_match).rollup("rule_sentiment")
        )
        return label_rollup.agg(
            F.count("*").alias("n_messages"), F.avg("agrees").alias("agreement")
        )
