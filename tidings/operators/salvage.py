"""Parse feeds leniently, recovering malformed entries.

``feeds.parse_entries`` returns complete entries unchanged. This parser also recovers partial entries
and sanitises fields for display, so its titles and links, and therefore ids, can differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import feed_xml, html, nesting, urls
from tidings.functions.binding import let, with_pushdown_barrier

# Lowercase candidate tags for each field, in priority order.
TITLE_TAGS = ("title", "dc:title")
SUMMARY_TAGS = ("description", "summary", "content:encoded", "content")
DATE_TAGS = ("pubdate", "published", "dc:date", "updated")
_FIELD_TAGS = (*TITLE_TAGS, *SUMMARY_TAGS, *DATE_TAGS, "link", "guid")

# An unclosed field ends at a sibling or namespace-prefixed tag; an unclosed entry ends at a structural tag.
_SIBLING_TAGS = (
    *_FIELD_TAGS,
    *feed_xml.ENTRY_TAGS,
    "id",
    "category",
    "author",
    "comments",
    "enclosure",
)
_ROOT_TAGS = tuple(name.lower() for name in feed_xml.ROOT_TAGS)
_STRUCTURAL_TAGS = (*_ROOT_TAGS, "channel", *feed_xml.ENTRY_TAGS)

# CDATA sections and comments match only if closed before the next opens; unclosed CDATA markers are removed later.
_CLOSED_CDATA = r"<!\[CDATA\[(?:[^\]<]++|\](?!\]>)|<(?!!\[CDATA\[))*+\]\]>"
_CLOSED_COMMENT = r"<!--(?:[^<-]++|-(?!->)|<(?!!--))*+-->"
_DIALECT = feed_xml.Dialect(f"{_CLOSED_CDATA}|{_CLOSED_COMMENT}", ignores_case=True)

_CONTROL = r"[\x00-\x08\x0B\x0C\x0E-\x1F]++"
_TRUNCATED_MARKUP = r"(?:<[^<>]*+|&#?\w*+)\z"
_STRAY_CDATA = rf"({_CLOSED_CDATA})|<!\[CDATA\["
_LAST_WORD = r"(?<!\S)\S++\z"
_WEB_LINK = r"https?://\S++"


def salvage_entries(snapshots: DataFrame) -> DataFrame:
    """Extract and sanitise every entry with a recoverable title, summary or link.

    Handles truncated or unclosed entries, incorrectly cased tags, unescaped HTML, and links that are
    appended to the title or given only as a permalink GUID. Control characters are removed, and only
    an entry's direct children are treated as fields. Titles become plain text, summaries safe HTML,
    and links absolute URLs. Truncated links and dates are dropped, since a partial value would be
    misleading. ``is_complete`` indicates whether the entry was properly closed.
    """
    decoded_df = _with_fields(_entries(snapshots))
    return (
        with_pushdown_barrier(decoded_df, "clean", _sanitise_fields())
        .select(
            *schemas.ENTRY_POSITION_COLUMNS,
            "source",
            "clean.*",
            "published",
            "fetched_at",
            "is_complete",
        )
        .dropna(how="all", subset=["title", "summary", "link"])
    )


def _attribute(token: Column, name: str) -> Column:
    return html.attribute(feed_xml.opening_tag(token), name)


def _split_entries(tokens: Column) -> Column:
    """Split tokens by ``entry``, flagging each as closed (``is_complete``) or truncated at EOF (``is_cut``)."""

    def with_next_position(tags: Column) -> Column:
        return F.transform(
            tags, lambda tag, index: tag.withField("next", F.get(tags, index + 1)["at"])
        )

    def slice_entry(span: Column) -> Column:
        end = F.coalesce(span["end"] + 1, span["next"])
        return F.struct(
            feed_xml.between(tokens, span["at"], F.coalesce(end, F.size(tokens))).alias(
                "entry"
            ),
            span["end"].isNotNull().alias("is_complete"),
            end.isNull().alias("is_cut"),
        )

    structural_tags = let(feed_xml.tags(tokens, _STRUCTURAL_TAGS), with_next_position)
    entry_tags = F.filter(
        structural_tags, lambda tag: tag["name"].isin(*feed_xml.ENTRY_TAGS)
    )
    return F.transform(nesting.outermost_spans(nesting.spans(entry_tags)), slice_entry)


def _entries(snapshots: DataFrame) -> DataFrame:
    """Return one row per complete or partial entry, with the ``base`` URL for resolving relative links."""
    fetch_columns = ("poll_id", "feed_pos", "source", "fetched_at")

    def get_xml_base(*names: str) -> Column:
        return _attribute(
            F.get(F.filter("tokens", lambda token: token["name"].isin(*names)), 0),
            "xml:base",
        )

    tokenised_df = with_pushdown_barrier(
        snapshots, "tokens", _DIALECT.tokens(F.regexp_replace("body", _CONTROL, ""))
    )
    entries = (
        tokenised_df.withColumn(
            "bases", F.array(get_xml_base(*_ROOT_TAGS), get_xml_base("channel"))
        )
        .select(
            *fetch_columns,
            "bases",
            F.posexplode(_split_entries(F.col("tokens"))).alias("entry_pos", "found"),
        )
        .select(*fetch_columns, "bases", F.col("entry_pos").cast("long"), "found.*")
    )
    base_urls = F.array_compact(
        F.array_append("bases", _attribute(F.col("entry")[0], "xml:base"))
    )
    return with_pushdown_barrier(
        entries, "base", F.aggregate(base_urls, F.col("source"), urls.resolve_url)
    ).drop("bases")


def _is_field(token: Column) -> Column:
    link_rel = F.coalesce(
        F.when(token["name"] == "link", _attribute(token, "rel")), F.lit("alternate")
    )
    return token["name"].isin(*_FIELD_TAGS) & (F.lower(link_rel) == "alternate")


def _read(name: Column, span: Column) -> Column:
    """Return a child element's opening ``token``, raw ``text`` and ``is_whole`` flag (false if truncated)."""
    entry = F.col("entry")

    def is_terminator(tag: Column) -> Column:
        return (tag["at"] > span["at"]) & (
            tag["name"].isin(*_SIBLING_TAGS) | tag["name"].contains(":")
        )

    def read_up_to(end: Column) -> Column:
        is_intact = end.isNotNull() | ~F.col("is_cut")
        text = feed_xml.content(
            entry, span.withField("end", F.coalesce(end, F.size(entry)))
        )
        trimmed = let(
            text,
            lambda raw: F.btrim(
                _strip_truncated_markup(raw, is_intact), F.lit(feed_xml.ASCII_SPACE)
            ),
        )
        return F.struct(
            entry[span["at"]].alias("token"),
            trimmed.alias("text"),
            is_intact.alias("is_whole"),
        )

    return let(
        F.coalesce(
            span["end"], F.get(F.filter(feed_xml.tags(entry), is_terminator), 0)["at"]
        ),
        read_up_to,
    )


def _strip_truncated_markup(text: Column, is_intact: Column) -> Column:
    """Remove any trailing partial tag or entity from truncated text."""
    return F.when(is_intact, text).otherwise(
        F.regexp_replace(text, _TRUNCATED_MARKUP, "")
    )


def _with_fields(entries: DataFrame) -> DataFrame:
    """Add each entry's fields as decoded text, with flags for whether its title and summary are intact."""
    fields = F.col("fields")

    def first_non_empty(*names: str) -> Column:
        return F.coalesce(
            *(F.when(fields[name]["text"] != "", fields[name]) for name in names)
        )

    def get_text_if_intact(field: Column) -> Column:
        return F.when(field["is_whole"], field["text"])

    guid = fields["guid"]
    is_permalink = ~F.lower(_attribute(guid["token"], "isPermaLink")).eqNullSafe(
        "false"
    )
    text_columns = {
        "title": first_non_empty(*TITLE_TAGS)["text"],
        "summary": first_non_empty(*SUMMARY_TAGS)["text"],
        "link": F.coalesce(
            _attribute(fields["link"]["token"], "href"),
            get_text_if_intact(first_non_empty("link")),
            F.when(
                guid["text"].rlike("(?i)^https?://") & is_permalink,
                get_text_if_intact(guid),
            ),
        ),
        "published": get_text_if_intact(first_non_empty(*DATE_TAGS)),
    }
    intact_flags = {
        "whole_title": first_non_empty(*TITLE_TAGS)["is_whole"],
        "whole_summary": first_non_empty(*SUMMARY_TAGS)["is_whole"],
    }
    children = F.transform_values(feed_xml.children(F.col("entry"), _is_field), _read)
    raw_df = with_pushdown_barrier(entries, "fields", children).withColumns(
        text_columns | intact_flags
    )
    # Unescaped tags in the content are preserved.
    return raw_df.withColumns(
        {
            name: feed_xml.decoded_text(F.regexp_replace(name, _STRAY_CDATA, "$1"))
            for name in text_columns
        }
    )


def _sanitise_fields() -> Column:
    """Sanitise the title, summary and link for display, recovering a missing link from the end of the title."""
    last_word = F.when(
        F.col("link").isNull(), F.regexp_extract("title", _LAST_WORD, 0)
    ).otherwise("")

    def sanitise(trailing_url: Column) -> Column:
        link = F.coalesce(
            "link", F.when((trailing_url != "") & F.col("whole_title"), trailing_url)
        )
        return F.struct(
            html.plain_text(
                F.left("title", F.length("title") - F.length(trailing_url))
            ).alias("title"),
            html.sanitised(
                _strip_truncated_markup(F.col("summary"), F.col("whole_summary")),
                F.col("base"),
            ).alias("summary"),
            urls.resolve_web_url(F.col("base"), link).alias("link"),
        )

    return let(F.regexp_extract(last_word, _WEB_LINK, 0), sanitise)
