"""Parse fetched feed documents into sightings: one row per entry per fetch."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import feed_xml
from tidings.functions.text import null_to_empty

TEXT_FIELDS = ("title", "summary", "link", "published")
ENTRY_COLUMNS = (*schemas.ENTRY_POSITION_COLUMNS, "source", *TEXT_FIELDS, "fetched_at")

# Child elements that hold the fields of an RSS item or an Atom entry.
_FIELD_TAGS = (
    "title",
    "description",
    "summary",
    "content",
    "link",
    "pubDate",
    "published",
)


def entry_count(body: Column | str = "body") -> Column:
    """Count the entries :func:`parse_entries` would find in a document, without decoding them."""
    document = F.col(body) if isinstance(body, str) else body
    return F.size(feed_xml.entries(document)).cast("long")


def parse_entries(snapshots: DataFrame) -> DataFrame:
    """Parse the complete entries of RSS and Atom documents, numbered from 0 in document order.

    Fields are read only from an entry's direct children; missing and empty fields are null. A
    truncated document yields the entries before the truncation, and a non-feed document yields none.
    Supports batch and streaming DataFrames and requires no shuffle.
    """
    fetch_cols = ("poll_id", "feed_pos", "source", "fetched_at")
    entries, *projections = _build_parse_expressions()
    exploded = snapshots.select(*fetch_cols, entries).withColumn(
        "entry_pos", F.col("entry_pos").cast("long")
    )
    return reduce(DataFrame.withColumns, projections, exploded).select(*ENTRY_COLUMNS)


@cache
def _build_parse_expressions() -> tuple[Column, *tuple[dict[str, Column], ...]]:
    """Build expressions for entries, child elements, raw fields and decoded fields. Cached across batches."""
    entry = F.col("entry")
    children = F.col("children")
    is_atom = entry[0]["name"] == "entry"

    def is_field(token: Column) -> Column:
        is_atom_link = is_atom & (token["name"] == "link")
        relation = F.coalesce(
            F.when(is_atom_link, feed_xml.attribute(token, "rel")), F.lit("alternate")
        )
        return token["name"].isin(*_FIELD_TAGS) & (relation == "alternate")

    def get_child_content(name: str) -> Column:
        return feed_xml.content(entry, children[name])

    href = feed_xml.attribute(F.get(entry, children["link"]["at"]), "href")
    raw_fields = {
        "title": get_child_content("title"),
        "summary": F.when(is_atom, get_child_content("summary")).otherwise(
            get_child_content("description")
        ),
        "content": F.when(is_atom, get_child_content("content")),
        "link": F.when(is_atom, href).otherwise(get_child_content("link")),
        "published": F.when(is_atom, get_child_content("published")).otherwise(
            get_child_content("pubDate")
        ),
    }
    decoded_fields = {name: feed_xml.decoded_text(F.col(name)) for name in TEXT_FIELDS}
    decoded_fields["summary"] = F.coalesce(
        decoded_fields["summary"], feed_xml.decoded_text(F.col("content"))
    )
    entries = F.posexplode(feed_xml.entries(F.col("body"))).alias("entry_pos", "entry")
    return (
        entries,
        {"children": feed_xml.children(entry, is_field)},
        raw_fields,
        decoded_fields,
    )


def with_defaults(entries: DataFrame) -> DataFrame:
    """Replace a null title, summary, link or publication date with an empty string."""
    return entries.withColumns({name: null_to_empty(name) for name in TEXT_FIELDS})


def union_sightings(entries_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Union entry tables or streams, filling in defaults and tagging each row with its ``origin``."""
    tagged = (
        entries.select(F.lit(origin).alias("origin"), *ENTRY_COLUMNS)
        for origin, entries in entries_by_origin.items()
    )
    return with_defaults(reduce(DataFrame.unionByName, tagged))
