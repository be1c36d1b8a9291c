"""Run the collector as a batch job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators import articles, messages
from tidings.operators.articles import SelectionConfig
from tidings.sources.storage import materialize
from tidings.sources.tables import Table
from tidings.sources.topics import Topic


def publish_articles(
    entries_df: DataFrame, topic: Topic, selection: SelectionConfig = SelectionConfig()
) -> None:
    """Publish one message per relevant article in the feed entries."""
    topic.publish(
        messages.encode(
            articles.as_articles(articles.first_sightings(entries_df, selection))
        )
    )


def publish_unsent(
    entries_df: DataFrame,
    topic: Topic,
    sent_log: Table,
    selection: SelectionConfig = SelectionConfig(),
) -> DataFrame:
    """Publish the relevant articles not yet in ``sent_log``, record their ids, and return them.

    Delivery is at-least-once: ids are recorded only after all messages are published. If a run
    fails between the two steps, the next run publishes those articles again.
    """
    unsent_df = articles.exclude_sent(
        articles.first_sightings(entries_df, selection), sent_log.read()
    )
    outgoing_df = materialize(articles.as_articles(unsent_df))
    topic.publish(messages.encode(outgoing_df))
    sent_log.append(outgoing_df.select("id", F.current_timestamp().alias("sent_at")))
    return outgoing_df
