"""Queries for sentiment scoring and for evaluating the scorer and its lexicon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators import (
    articles,
    custom_scoring,
    evaluation,
    lexicon,
    messages,
    propagation,
    stories,
    timeseries,
)
from tidings.operators.phrases import Phrasebook
from tidings.operators.scoring import RuleScorer
from tidings.sources import lists, storage, tables
from tidings.sources.datasets import Catalog


def rule_scorer(catalog: Catalog) -> RuleScorer:
    """Create a rule-based scorer from the catalog's lexicon."""
    return RuleScorer(catalog.table("lexicon"))


def _first_relevant_sightings(catalog: Catalog) -> DataFrame:
    """Return each article's first relevant sighting, pruned to the columns a time series needs."""
    sightings = articles.select_candidates(catalog.texts("feed_entries"))
    collected_at = F.col("fetched_at").alias("collected_at")
    return articles.first_per_id(
        sightings.select(
            "id", *schemas.ENTRY_POSITION_COLUMNS, "title", "summary", collected_at
        )
    )


def feeds_to_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feed entries, then save and return the article count and mean score per five-minute window and label."""
    catalog = Catalog(spark, data_dir)
    series = timeseries.window_sentiment(
        rule_scorer(catalog).judge(_first_relevant_sightings(catalog))
    )
    return tables.save(series, storage.new_staging_path(spark, "windows"))


def story_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time series deduplicated by story, so retitled or syndicated articles count once."""
    catalog = Catalog(spark, data_dir)
    clusters = stories.story_clusters(catalog.table("feed_entries"))
    first_sightings = stories.first_per_story(
        _first_relevant_sightings(catalog), clusters
    )
    series = timeseries.window_sentiment(rule_scorer(catalog).judge(first_sightings))
    return series.withColumnRenamed("n_articles", "n_stories")


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment score and label of every rated article."""
    catalog = Catalog(spark, data_dir)
    scored = rule_scorer(catalog).judge(catalog.texts("rated_articles"))
    return scored.select("rating_id", "sentiment_score", "sentiment")


def word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sentiment word in each rated article, with its rule-adjusted valence."""
    catalog = Catalog(spark, data_dir)
    with_valences = rule_scorer(catalog).with_valences(catalog.texts("rated_articles"))
    return with_valences.select("rating_id", F.inline("valences")).drop("value")


def score_with_custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score topic messages with a custom Python scorer based on the balance of positive and negative words."""
    catalog = Catalog(spark, data_dir)
    scorer = custom_scoring.word_balance_scorer(catalog.table("lexicon"))
    scored = scorer.judge(
        messages.decode(catalog.texts("news_messages"), ["title", "summary"])
    )
    return scored.select(
        *schemas.PARTITION_OFFSET_COLUMNS, "sentiment_score", "sentiment", "failed"
    )


def score_phrases_and_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score topic messages using the default emoji and phrase lists, and count the matches per message."""
    catalog = Catalog(spark, data_dir)
    phrasebook = Phrasebook(
        lists.create_entry_list(spark, lists.DEFAULT_EMOJI, schemas.EMOJI_SCHEMA),
        lists.create_entry_list(spark, lists.DEFAULT_PHRASES, schemas.PHRASES_SCHEMA),
    )
    scorer = RuleScorer(catalog.table("lexicon"), phrasebook=phrasebook)
    scored = scorer.judge(
        messages.decode(catalog.texts("news_messages"), ["title", "summary"])
    )
    return scored.select(
        *schemas.PARTITION_OFFSET_COLUMNS,
        "n_emoji",
        "n_phrases",
        "sentiment_score",
        "sentiment"
    )


def apply_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending edits to the lexicon, save the result as a new table and return it."""
    catalog = Catalog(spark, data_dir)
    edited_lexicon = lexicon.apply_edits(
        catalog.table("lexicon"), catalog.table("lexicon_edits")
    )
    return tables.save(edited_lexicon, storage.new_staging_path(spark, "lexicon"))


def rescore_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose score would change under the pending lexicon edits."""
    catalog = Catalog(spark, data_dir)
    current_lexicon = catalog.table("lexicon")
    edited_lexicon = lexicon.apply_edits(
        current_lexicon, catalog.table("lexicon_edits")
    )
    return lexicon.changed_scores(
        catalog.texts("news_messages"), current_lexicon, edited_lexicon
    )


def lexicon_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sentiment word's contribution to message scores and how often its polarity is flipped."""
    catalog = Catalog(spark, data_dir)
    decoded = messages.decode(catalog.texts("news_messages"), ["title", "summary"])
    return lexicon.word_impact(decoded, catalog.table("lexicon"))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary words with the reader ratings of the articles that contain them."""
    catalog = Catalog(spark, data_dir)
    return lexicon.lexicon_gaps(
        catalog.texts("rated_articles"), catalog.table("lexicon")
    )


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose valences for out-of-vocabulary words based on co-occurrence in archived headlines."""
    catalog = Catalog(spark, data_dir)
    return propagation.expand_lexicon(
        catalog.table("sentiment_archive"), catalog.table("lexicon")
    )


def text_choice_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how labels change when the input text is shortened, extended or stripped of markup."""
    catalog = Catalog(spark, data_dir)
    return evaluation.text_choice_effect(
        catalog.texts("feed_entries"), rule_scorer(catalog)
    )


def scorer_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the rule-based scorer's labels against reader ratings."""
    catalog = Catalog(spark, data_dir)
    return evaluation.confusion_matrix(
        catalog.texts("rated_articles"), rule_scorer(catalog)
    )


def reader_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-rater agreement among readers of the same article, as a benchmark for any scorer."""
    return evaluation.reader_agreement(Catalog(spark, data_dir).table("rated_articles"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label counts and agreement with reader ratings at each neutral-band threshold."""
    catalog = Catalog(spark, data_dir)
    return evaluation.threshold_sweep(
        catalog.texts("rated_articles"), rule_scorer(catalog)
    )
