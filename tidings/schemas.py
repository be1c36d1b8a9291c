"""Spark DDL schemas for the service's tables and messages. Schema inference is never used."""

FEEDS_SCHEMA = "feed_pos bigint, source string"

SNAPSHOTS_SCHEMA = (
    "poll_id bigint, feed_pos bigint, source string, body string, error string, "
    "fetched_at timestamp"
)

ENTRIES_SCHEMA = (
    "poll_id bigint, feed_pos bigint, entry_pos bigint, source string, title string, "
    "summary string, link string, published string, fetched_at timestamp"
)

# Composite key of a feed entry occurrence. Also defines the collector's processing order.
ENTRY_POSITION_COLUMNS = ("poll_id", "feed_pos", "entry_pos")

# Fields of an article message. All values are strings.
ARTICLE_COLUMNS = (
    "id",
    "title",
    "summary",
    "link",
    "source",
    "published_at",
    "collected_at",
)

MESSAGES_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, topic string, msg_key binary, msg_value binary, "
    "msg_time timestamp"
)

# Identifies a message within its topic.
PARTITION_OFFSET_COLUMNS = ("msg_partition", "msg_offset")

SENT_IDS_SCHEMA = "id string, sent_at timestamp"

ARCHIVE_SCHEMA = (
    "id string, title string, source string, sentiment string, sentiment_score float, "
    "collected_at timestamp"
)
ARCHIVE_COLUMNS = (
    "id",
    "title",
    "source",
    "sentiment",
    "sentiment_score",
    "collected_at",
)

# Scored messages with partition, offset, batch ID and high-water mark (max collected_at before that batch).
SCORED_LOG_SCHEMA = f"msg_partition bigint, msg_offset bigint, {ARCHIVE_SCHEMA}, batch_id bigint, high_water timestamp"

MONITOR_COLUMNS = ("collected_at", "sentiment", "sentiment_score", "title", "source")

WINDOWS_SCHEMA = (
    "window_start timestamp, window_end timestamp, sentiment string, n_articles bigint, "
    "avg_score double"
)

LEXICON_SCHEMA = "token string, kind string, value double"

PHRASES_SCHEMA = "phrase string, kind string, value double"

EMOJI_SCHEMA = "emoji string, words string"

LEXICON_EDITS_SCHEMA = "edit_id bigint, token string, kind string, value double"

RATINGS_SCHEMA = (
    "rating_id bigint, id string, title string, summary string, source string, rating string, "
    "relevant boolean"
)

ALIASES_SCHEMA = "alias string, symbol string"

TICKS_SCHEMA = "tick_id bigint, symbol string, price double, tick_time timestamp"
