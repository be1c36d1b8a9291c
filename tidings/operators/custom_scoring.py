"""Score articles with a user-defined Python function."""

import importlib
import math
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import text
from tidings.functions.valence import WORD, Thresholds
from tidings.operators.scoring import with_sentiment
from tidings.sources import shipping, storage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TextScorer = Callable[[str], float]
ScorerSetup = Callable[..., TextScorer]


def _try_score(score_fn: TextScorer, content: str) -> float | None:
    try:
        return float(score_fn(content)) if content else 0.0
    except Exception:
        return None


@dataclass(frozen=True)
class CustomScorer:
    """Applies a user-defined text scoring function as an Arrow UDF.

    ``setup`` runs once per task and returns the scoring function; if ``setup`` raises, the job fails.
    If the scoring function raises or does not return a number, only that row is affected: it scores 0
    and has ``failed`` set. Empty text scores 0 without calling the function.

    ``files`` lists the scorer's data files, at any Hadoop-readable URI. Spark distributes them, and
    ``setup`` receives a local path for each: the file, or the extracted directory of a zip or tar archive.
    """

    setup: ScorerSetup
    thresholds: Thresholds = Thresholds()
    files: Sequence[str] = ()

    def judge(self, articles: DataFrame) -> DataFrame:
        """Add ``sentiment_score``, ``sentiment`` and ``failed``."""
        setup = self.setup
        file_names = [
            shipping.distribute_file(articles.sparkSession, path) for path in self.files
        ]

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_fn = setup(*map(SparkFiles.get, file_names))
            for batch in batches:
                scores = [
                    _try_score(score_fn, content) for content in batch.to_pylist()
                ]
                yield pa.array(scores, pa.float64(), from_pandas=True)

        # Mark the UDF non-deterministic so that a downstream filter on the score does not re-evaluate it.
        scored = articles.withColumn(
            "_score", score_batches.asNondeterministic()(text.article_text())
        )
        filled = scored.withColumns(
            {
                "failed": F.col("_score").isNull(),
                "_score": F.coalesce("_score", F.lit(0.0)),
            }
        )
        return with_sentiment(filled, "_score", self.thresholds)


def setup_vader() -> TextScorer:
    """Build a scorer that returns the VADER compound score. Requires ``vaderSentiment`` on the executors."""
    vader = importlib.import_module("vaderSentiment.vaderSentiment")
    analyzer = vader.SentimentIntensityAnalyzer()
    return lambda content: analyzer.polarity_scores(content)["compound"]


def word_balance(*paths: str) -> TextScorer:
    """Build a simple example scorer from a lexicon's Parquet files.

    The score is (positive - negative) / (positive + negative), using word counts. The scorer raises
    if the text contains no sentiment words.
    """
    polarities = {}
    for path in paths:
        entries = pq.read_table(path, filters=[("kind", "=", WORD)]).to_pydict()
        polarities.update(
            (token, math.copysign(1, value))
            for token, value in zip(entries["token"], entries["value"])
        )

    def score_text(content: str) -> float:
        matched_polarities = [
            polarities[word]
            for word in re.findall("[a-z]+", content.lower())
            if word in polarities
        ]
        return sum(matched_polarities) / len(matched_polarities)

    return score_text


def word_balance_scorer(lexicon: DataFrame) -> CustomScorer:
    """Create a :func:`word_balance` scorer, staging the lexicon in shared storage for the executors."""
    spark = lexicon.sparkSession
    staging_path = storage.new_staging_path(spark, "words")
    lexicon.write.parquet(staging_path)
    return CustomScorer(
        word_balance, files=storage.find(spark, staging_path, "*.parquet")
    )
