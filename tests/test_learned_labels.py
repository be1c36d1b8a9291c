"""Tests for applying saved classifiers to the streaming topic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, data_dir, collect_sorted_rows
from tests.test_streaming import delete_last_commit
from tidings import cli, schemas
from tidings.learning import classifiers
from tidings.operators import messages
from tidings.plans.sentiment import rule_scorer
from tidings.sources.datasets import Catalog
from tidings.streaming.labels import Jury, PredictionWriter


@pytest.fixture(scope="module")
def catalog(spark):
    return Catalog(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("models")
    ratings = Catalog(spark, data_dir("sf0.1")).texts("rated_articles")
    classifiers.train_relevance_classifier(ratings, str(model_dir / "relevance"))
    classifiers.train_sentiment_classifier(ratings, str(model_dir / "sentiment"))
    return str(model_dir / "relevance"), str(model_dir / "sentiment")


@pytest.fixture(scope="module")
def verdicts(catalog, models):
    return (
        Jury.load(*models, rule_scorer(catalog))
        .judge(catalog.table("news_messages"))
        .checkpoint()
    )


def test_models_classify_unambiguous_articles(catalog, verdicts):
    joined_df = verdicts.join(
        messages.decode(catalog.table("news_messages"), ["title"]),
        list(schemas.PARTITION_OFFSET_COLUMNS),
    )

    def conditional_rate(row_filter, condition):
        return F.avg(F.when(row_filter, condition.cast("int")))

    is_relevant = F.col("p_relevant") >= 0.5
    agreement, on_topic_rate, off_topic_rate = joined_df.agg(
        conditional_rate(
            F.abs("rule_score") >= 0.8, F.col("predicted") == F.col("rule_sentiment")
        ),
        conditional_rate(F.col("title").rlike("(?i)bitcoin"), is_relevant),
        conditional_rate(
            F.col("title").rlike("(?i)city council|school board"), is_relevant
        ),
    ).first()
    assert agreement >= 0.8 and on_topic_rate >= 0.9 and off_topic_rate <= 0.3
    assert (
        verdicts.drop("id").dropna().count() == catalog.table("news_messages").count()
    )


def test_streaming_predictions_match_batch_across_restarts(
    spark, tmp_path, catalog, models, verdicts, capsys
):
    topic_dir = tmp_path / "topic"
    job = PredictionWriter(spark, str(tmp_path))
    messages_table = pq.read_table(catalog.dataset("news_messages").path)
    command = [
        "label",
        "--once",
        "--start",
        "earliest",
        "--root",
        job.root,
        "--topic",
        str(topic_dir),
    ]
    command += ["--relevance-model", models[0], "--sentiment-model", models[1]]
    topic_dir.mkdir()
    for name, batch in (
        ("first", messages_table[:500]),
        ("second", messages_table[500:]),
    ):
        pq.write_table(batch, topic_dir / f"{name}.parquet")
        cli.main([*command, "--lexicon", catalog.dataset("lexicon").path])
        delete_last_commit(job)
    expected = collect_sorted_rows(verdicts)
    assert_same_rows(collect_sorted_rows(job.read()), expected)
    agreement = sum(row[4] == row[7] for row in expected) / len(expected)
    assert collect_sorted_rows(job.agreement())[0] == (
        None,
        len(expected),
        pytest.approx(agreement),
    )
    assert "agreement" in capsys.readouterr().out


def test_missing_unreadable_and_swapped_models_are_rejected(tmp_path, models, scorer):
    (tmp_path / "broken" / "model" / "metadata").mkdir(parents=True)
    (tmp_path / "broken" / "model" / "metadata" / "part-00000").write_text(
        "not a model"
    )
    for relevance_path in (str(tmp_path / "gone"), str(tmp_path / "broken"), models[1]):
        with pytest.raises(ValueError, match="model under"):
            Jury.load(relevance_path, models[1], scorer)
