"""Tests for column pruning and predicate pushdown."""

import re

import pytest

from tests.support import data_dir, get_physical_plan
from tidings.plans import collection, history, markets, sentiment, topic

EXPECTED_SCAN_COLUMNS = {
    history.window_sentiment: {"sentiment", "sentiment_score", "collected_at"},
    history.source_bias: {"source", "sentiment_score", "collected_at"},
    markets.coin_sentiment: {"title", "sentiment", "sentiment_score", "collected_at"},
    topic.decode_messages: {"msg_partition", "msg_offset", "msg_value"},
    topic.republished_articles: {"msg_value", "msg_time"},
    sentiment.score_articles: {"rating_id", "title", "summary"},
    sentiment.reader_agreement: {"id", "rating"},
    collection.approx_top_terms: {"title", "summary"},
}


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("query", EXPECTED_SCAN_COLUMNS)
def test_unused_columns_are_pruned(spark, query):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, data_dir("sf0.1")))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == EXPECTED_SCAN_COLUMNS[query]


@pytest.mark.parametrize(
    "query",
    [
        history.window_sentiment,
        history.source_bias,
        history.top_headlines,
        markets.coin_sentiment,
    ],
)
def test_null_timestamp_filter_is_pushed_down(spark, query):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", get_physical_plan(query(spark, data_dir("sf0.1")))
    )
    assert "IsNotNull(collected_at)" in pushed_filters
