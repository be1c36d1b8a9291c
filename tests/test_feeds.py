"""Tests for feed fetching and parsing. All documents are synthetic, and many are deliberately malformed."""

import email
import gzip
import io
import random
import time
from functools import reduce
from urllib.parse import urljoin
from urllib.response import addinfourl
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    data_dir,
    append_parquet_file,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.functions import urls
from tidings.operators import feeds, salvage
from tidings.plans import collection
from tidings.sources import datasets, fetch, lists

SOURCE = "https://news.example/feeds/all.xml"


def make_rss_feed(items):
    return f'<?xml version="1.0"?>\n<rss version="2.0"><channel><title>Wire</title>{items}</channel></rss>'


def make_atom_feed(entries):
    return f'<feed xmlns="urn:example"><title>Wire</title><link rel="self" href="x"/>{entries}</feed>'


def parse_feed_bodies(spark, reader, bodies, columns=feeds.TEXT_FIELDS):
    snapshots_df = make_df(
        spark,
        [(n, 0, SOURCE, body, None, START) for n, body in enumerate(bodies)],
        schemas.SNAPSHOTS_SCHEMA,
    )
    parsed_rows = collect_sorted_rows(
        reader(snapshots_df), "poll_id", "entry_pos", *columns
    )
    return [[row[2:] for row in parsed_rows if row[0] == n] for n in range(len(bodies))]


def title_only_entry(title):
    return (title, None, None, None)


# Synthetic feed documents, some deliberately malformed, paired with their expected entries.
PARSE_CASES = {
    "all RSS fields": (
        make_rss_feed(
            "<item><title>A &amp; B</title><link>l</link><description><![CDATA[<p>&amp;</p>]]></description>"
            "<pubDate>d</pubDate></item>"
        ),
        [("A & B", "<p>&amp;</p>", "l", "d")],
    ),
    "entities are decoded once": (
        make_rss_feed(
            "<item><title>&amp;lt; &#38;lt; &amp;#65; &#x1F680;&#8217; "
            "Q&A &nbsp; &#0; &#xD800; &#;</title></item>"
        ),
        [title_only_entry("&lt; &lt; &#65; 🚀’ Q&A &nbsp; &#0; &#xD800; &#;")],
    ),
    "text mixed with CDATA": (
        make_rss_feed(
            "<item><title> a <![CDATA[]]]]><![CDATA[>]]>&lt; </title></item>"
        ),
        [title_only_entry("a ]]><")],
    ),
    "only ASCII space is trimmed": (
        make_rss_feed("<item><title>\n\t\xa0x&#32;</title></item>"),
        [title_only_entry("\xa0x")],
    ),
    "empty fields and items": (
        make_rss_feed(
            "<item><title/><link></link><description> </description></item>"
            "<item/><item a='>'><title>t</title></item>"
        ),
        [title_only_entry(None), title_only_entry(None), title_only_entry("t")],
    ),
    "prefixed and nested elements": (
        make_rss_feed(
            "<item><media:title>no</media:title><source><title>no</title></source><titles>no</titles>"
            '<title xmlns="urn:x">yes</title></item><x:item><title>no</title></x:item>'
        ),
        [title_only_entry("yes")],
    ),
    "tags inside CDATA and comments": (
        make_rss_feed(
            "<!-- <item><title>no</title></item> --><item><description><![CDATA[</item><title>no</title>]]>"
            "</description><!-- <title>no</title> --><title>yes</title></item>"
        ),
        [("yes", "</item><title>no</title>", None, None)],
    ),
    "cut off": (
        make_rss_feed("<item><title>a</title></item><item><title>b</title></item>")[
            :-22
        ],
        [title_only_entry("a")],
    ),
    "cut off inside CDATA": (
        "<rss><item><title>a</title></item><item><title><![CDATA[</title></item>",
        [title_only_entry("a")],
    ),
    "Atom links": (
        make_atom_feed(
            """<entry><link rel="replies" href="no"/><link href='a?x&amp;y' rel='alternate'/>"""
            """<link href="no"/></entry>"""
            """<entry><link title=' rel="x"' hreflang="no" href="b"></link><published>d</published></entry>"""
            """<entry><link rel="self" href="no"/><updated>no</updated></entry>"""
        ),
        [(None, None, "a?x&y", None), (None, None, "b", "d"), title_only_entry(None)],
    ),
    "Atom content stands in for the summary": (
        make_atom_feed(
            "<entry><content>no</content><summary>s</summary></entry>"
            "<entry><summary/><content>c</content></entry>"
        ),
        [(None, "s", None, None), (None, "c", None, None)],
    ),
    "a long field": (
        make_rss_feed(f"<item><title>{'x&amp;]' * 50_000}</title></item>"),
        [title_only_entry("x&]" * 50_000)],
    ),
    "no feed": ("<!DOCTYPE html><html><item><title>no</title></item></html>", []),
    "no items": (make_rss_feed(""), []),
    "empty": ("", []),
    "null": (None, []),
}

RECOVERY_CASES = {
    "cut inside the summary": (
        "<rss><item><title>a</title><link>/a</link><description>&lt;p&gt;half&lt;/p&gt;&lt;a hr",
        [("a", "<p>half</p>", "https://news.example/a", False)],
    ),
    "cut inside the link": (
        "<rss><item><title>a</title><link>https://news.exa",
        [("a", None, None, False)],
    ),
    "cut before any field": ("<rss><item><category>News</category><tit", []),
    "unclosed items and fields": (
        make_rss_feed(
            "<ITEM><Title>a<link>../a</link><item><title><![CDATA[b</title></item>"
            "<item><title><![CDATA[c]]></title></item>"
        ),
        [
            ("a", None, "https://news.example/a", False),
            ("b", None, None, True),
            ("c", None, None, True),
        ],
    ),
    "markup and entities in titles": (
        make_rss_feed(
            "<item><title>&lt;b&gt;Q&A&nbsp;&eacute;&lt;/b&gt;</title></item>"
        ),
        [("Q&A é", None, None, True)],
    ),
    "control characters and inline tags inside words": (
        make_rss_feed(
            "<item><title>Spo\x08nsored: <b>Bit</b>coin<br>up</title><link>java\x01script:x()</link></item>"
        ),
        [("Sponsored: Bitcoin up", None, None, True)],
    ),
    "unescaped, unsafe HTML": (
        make_rss_feed(
            '<item><description><p onclick="x()">hi<script>x()</script> '
            '<a href="b.html">b</a></p></description></item>'
        ),
        [
            (
                None,
                '<p>hi <a href="https://news.example/feeds/b.html">b</a></p>',
                None,
                True,
            )
        ],
    ),
    "links elsewhere": (
        make_rss_feed(
            "<item><title>ahttps://x.example/a</title></item><item><guid>https://x.example/b</guid></item>"
            "<item><title>c</title><link>javascript:x()</link></item>"
        ),
        [
            ("a", None, "https://x.example/a", True),
            (None, None, "https://x.example/b", True),
            ("c", None, None, True),
        ],
    ),
    "a declared base": (
        '<feed xml:base="https://b.example/x/"><entry xml:base="y/">'
        '<link rel="self" href="s"/><link href="z"/></entry></feed>',
        [(None, None, "https://b.example/x/y/z", True)],
    ),
    "an unquoted base that ends in a slash": (
        make_rss_feed(
            "<item xml:base=../2025/><link>a</link></item>"
            "<item><link rel=self href=no /><link>b</link></item>"
        ),
        [
            (None, None, "https://news.example/2025/a", True),
            (None, None, "https://news.example/feeds/b", True),
        ],
    ),
    "a tag that is closed only in a later field": (
        make_rss_feed(
            "<item><title><b>a</title><link>/a</link><description>d</b></description></item>"
        ),
        [("a", "d</b>", "https://news.example/a", True)],
    ),
    "unclosed fields before others": (
        make_rss_feed(
            "<item><title>Q&A<dc:creator>no</dc:creator><link>/a<description>d<item><title>b</item>"
        ),
        [("Q&A", "d", "https://news.example/a", False), ("b", None, None, True)],
    ),
    "no feed": ("<html><body>Not found</body></html>", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def parsed(spark):
    return dict(
        zip(
            PARSE_CASES,
            parse_feed_bodies(
                spark, feeds.parse_entries, [body for body, _ in PARSE_CASES.values()]
            ),
        )
    )


@pytest.fixture(scope="module")
def salvaged(spark):
    bodies = [body for body, _ in RECOVERY_CASES.values()]
    return dict(
        zip(
            RECOVERY_CASES,
            parse_feed_bodies(
                spark,
                salvage.salvage_entries,
                bodies,
                ("title", "summary", "link", "is_complete"),
            ),
        )
    )


@pytest.mark.parametrize("case", PARSE_CASES)
def test_parses_expected_entries(parsed, case):
    assert parsed[case] == PARSE_CASES[case][1]


@pytest.mark.parametrize("case", RECOVERY_CASES)
def test_recovers_expected_entries(salvaged, case):
    assert salvaged[case] == RECOVERY_CASES[case][1]


def test_entries_round_trip_through_xml(spark):
    rng = random.Random(3)
    parts = [
        "a",
        " b ",
        "&",
        "<",
        ">",
        "&amp;",
        "&#65;",
        "]]>",
        "<item>",
        "</title>",
        "'",
        '"',
        "é🚀",
        "<!--",
    ]
    entries = [
        tuple(f"x{''.join(rng.choices(parts, k=6))}x" for _ in range(4))
        for _ in range(200)
    ]

    def encode_text(value):
        return rng.choice(
            [escape(value), f"<![CDATA[{value.replace(']]>', ']]]]><![CDATA[>')}]]>"]
        )

    rss_template = "<item><title>{}</title><description>{}</description><link>{}</link><pubDate>{}</pubDate></item>"
    atom_template = "<entry><title>{}</title><summary>{}</summary><link href={}/><published>{}</published></entry>"
    bodies = [
        make_rss_feed(
            "".join(rss_template.format(*map(encode_text, entry)) for entry in entries)
        ),
        make_atom_feed(
            "".join(
                atom_template.format(
                    encode_text(title),
                    encode_text(summary),
                    quoteattr(link),
                    encode_text(published),
                )
                for title, summary, link, published in entries
            )
        ),
    ]
    assert parse_feed_bodies(spark, feeds.parse_entries, bodies) == [entries, entries]


@pytest.mark.parametrize("reader", [feeds.parse_entries, salvage.salvage_entries])
def test_ignores_nested_fields_at_any_depth(spark, reader):
    wrong_title = "<title>Wrong</title>"
    nested_fragments = [
        *(
            reduce(lambda inner, n: f"<x:g{n}>{inner}</x:g{n}>", range(n), wrong_title)
            for n in (31, 32, 5000)
        ),
        "<x:g>" * 5000 + wrong_title + "</x:g>" * 5000,
        f"<x:g><x:g/>{wrong_title}</x:g>",
        f"<x:g><x:g>a</x:g>{wrong_title}</x:g>",
        f"<x:list><item>{wrong_title}</item></x:list>",
        f"<x:g a='/>'>{wrong_title}</x:g>",
        f"<?note {wrong_title} ?>",
    ]
    bodies = [
        make_rss_feed(f"<item>{fragment}<title>Right</title></item>")
        for fragment in nested_fragments
    ]
    assert parse_feed_bodies(spark, reader, bodies, ["title"]) == [[("Right",)]] * len(
        bodies
    )


def test_parser_matches_elementtree_on_well_formed_feeds(spark):
    rng = random.Random(8)
    fields = ("title", "description", "link", "pubDate")

    def generate_children(depth):
        field_elements = [
            f"<{name}>v{rng.randrange(999)}</{name}>"
            for name in rng.sample(fields, rng.randrange(5))
        ]
        container_tags = rng.choices(
            ["group", "item", "source"], k=rng.randrange(depth + 1)
        )
        parts = [
            *field_elements,
            "<group/>",
            *(
                f"<{name}>{generate_children(depth - 1)}</{name}>"
                for name in container_tags
            ),
        ]
        return "\n".join(rng.sample(parts, len(parts)))

    bodies = [
        make_rss_feed(
            "".join(f"<item>{generate_children(4)}</item>" for _ in range(n % 5))
        )
        for n in range(60)
    ]
    assert parse_feed_bodies(spark, feeds.parse_entries, bodies) == [
        [
            tuple(map(item.findtext, fields))
            for item in ElementTree.fromstring(body).findall("channel/item")
        ]
        for body in bodies
    ]


def test_parsing_avoids_python_udfs_and_shuffles(spark):
    snapshots_df = make_df(
        spark,
        [(0, 0, SOURCE, make_rss_feed(""), None, START)],
        schemas.SNAPSHOTS_SCHEMA,
    ).checkpoint()
    plan = get_physical_plan(feeds.parse_entries(snapshots_df))
    assert "Python" not in plan and "Exchange" not in plan


def test_resolve_url_matches_urljoin(spark):
    bases = [
        "https://a.example/b/c/d;p?q#f",
        "https://a.example",
        "https://a.example/b/",
    ]
    hrefs = (
        "g ./g g/ /g //g.example/x ?y g?y#s #s . ./ .. ../g ../../../g "
        "/./g g. ..g ./../g g/./h g/../h g?y/../x http://x.example/"
    ).split()
    pairs = [(base, href) for base in bases for href in hrefs]
    resolved_df = make_df(spark, pairs, "base string, address string").withColumn(
        "resolved", urls.resolve_url(F.col("base"), F.col("address"))
    )
    assert collect_sorted_rows(resolved_df) == sorted(
        (base, href, urljoin(base, href)) for base, href in pairs
    )


def test_fetch_failures_are_isolated_per_feed(spark, tmp_path):
    contents = {
        "plain": "é\r\n".encode(),
        "empty": b"",
        "latin": '<?xml version="1.0" encoding="ISO-8859-1"?>é'.encode("latin-1"),
        "packed": gzip.compress(b"unpacked"),
        "large": b"x" * 101,
        "bomb": gzip.compress(b"x" * 5000),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    feed_urls = [(tmp_path / name).as_uri() for name in (*contents, "missing")] + [
        "not an address"
    ]
    policy = fetch.FetchPolicy(max_bytes=100, schemes=("file",))
    fetched_rows = collect_sorted_rows(
        fetch.fetch_feeds(lists.create_feed_list(spark, feed_urls), policy),
        "feed_pos",
        "body",
        "error",
        "fetched_at",
    )
    assert [body for _, body, _, _ in fetched_rows] == [
        "é\r\n",
        "",
        contents["latin"].decode("latin-1"),
        "unpacked",
        *[None] * 4,
    ]
    assert all(
        (body is None) != (error is None) and fetched_at
        for _, body, error, fetched_at in fetched_rows
    )


def test_download_rejects_file_urls_by_default(tmp_path):
    (tmp_path / "feed").write_text("x")
    with pytest.raises(ValueError):
        fetch.download((tmp_path / "feed").as_uri(), fetch.FetchPolicy())


def test_download_raises_on_timeout(tmp_path):
    (tmp_path / "feed").write_text("x")
    with pytest.raises(TimeoutError):
        fetch.download(
            (tmp_path / "feed").as_uri(),
            fetch.FetchPolicy(timeout_seconds=0, schemes=("file",)),
        )


def test_reads_feed_list_from_text_file(spark, tmp_path):
    path = tmp_path / "feeds.txt"
    path.write_text(
        "# wires\nhttps://b.example/rss\n\n  https://a.example/rss  # slow\n"
    )
    assert collect_sorted_rows(lists.read_feed_list(spark, str(path))) == [
        (0, "https://b.example/rss"),
        (1, "https://a.example/rss"),
    ]


def test_forgiving_reader_recovers_more_sample_entries_without_unsafe_content(spark):
    dataset_dir = data_dir("sf0.01")
    parsed_df = collection.parse_feed_documents(spark, dataset_dir).dropna(
        subset="title"
    )
    recovered_df = collection.salvage_and_sanitise_feeds(spark, dataset_dir)
    recovered_keys = set(
        collect_sorted_rows(recovered_df, *schemas.ENTRY_POSITION_COLUMNS)
    )
    assert (
        set(collect_sorted_rows(parsed_df, *schemas.ENTRY_POSITION_COLUMNS))
        < recovered_keys
    )
    assert recovered_df.filter(
        F.col("summary").rlike(r"(?i)<script|<[^>]*\son\w+=|javascript:")
    ).isEmpty()
    assert recovered_df.filter(~F.col("link").rlike("(?i)^https?://")).isEmpty()


# Synthetic feeds designed to cause stack overflows or excessive parse times.
ADVERSARIAL_FEEDS = {
    "attributes": make_atom_feed(
        f"<entry><link {' '.join(f'a{n}="x"' for n in range(50_000))} href='/a'/></entry>"
    ),
    "unclosed tags": make_rss_feed(f"<item>{'<br>x' * 160_000}<link>/a</link></item>"),
    "different unclosed tags": make_rss_feed(
        f"<item>{''.join(f'<t{n}>x' for n in range(50_000))}<link>/a</link></item>"
    ),
    "inline image": make_rss_feed(
        f"<item><description><img src=data:image/png;base64,{'A' * 50_000}></description>"
        "<link>/a</link></item>"
    ),
    "unclosed comments": make_rss_feed(
        f"<item><link>/a</link></item>{'<!-- x' * 50_000}"
    ),
    "unfinished tags": make_rss_feed(
        f"<item><link>/a</link><description>{'<a b' * 50_000}</description></item>"
    ),
    "stray closing tags": make_rss_feed(
        f"<item>{''.join(f'<t{n}></z>' for n in range(40_000))}<link>/a</link></item>"
    ),
    "unbalanced quotes": make_rss_feed(
        "<item>" + "<a b='<c d=\"" * 50_000 + "<link>/a</link></item>"
    ),
    "unfinished instructions": make_rss_feed(
        f"<item>{'<?x ' * 50_000}<link>/a</link></item>"
    ),
}


@pytest.mark.parametrize(
    "reader, link",
    [(feeds.parse_entries, "/a"), (salvage.salvage_entries, "https://news.example/a")],
)
def test_parses_adversarial_feeds_within_time_limit(spark, reader, link):
    bodies = [
        *ADVERSARIAL_FEEDS.values(),
        make_rss_feed("<item><link>/a</link></item>"),
    ]
    start_time = time.monotonic()
    assert parse_feed_bodies(spark, reader, bodies, ["link"]) == [[(link,)]] * len(
        bodies
    )
    assert time.monotonic() - start_time < 60


def test_forgiving_reader_parses_adversarial_links_and_many_entries_within_time_limit(
    spark,
):
    whitespace = " " * 800_000
    repeated_schemes = "http://" * 160_000 + " x"
    start_time = time.monotonic()
    bodies = [
        make_rss_feed(f"<item><link>/a{whitespace}b</link></item>"),
        make_rss_feed(f"<item><title>{repeated_schemes}</title></item>"),
        make_rss_feed(f"<item><link>{'/x' * 50_000}{'/..' * 50_000}/a</link></item>"),
        make_rss_feed(f"<item xml:base='/{'x' * 400_000}/y'><link>../a</link></item>"),
        make_rss_feed(f"{'<item>' * 30_000}<link>/a</link>"),
    ]
    assert parse_feed_bodies(
        spark, salvage.salvage_entries, bodies, ["title", "link"]
    ) == [
        [(None, f"https://news.example/a{whitespace}b")],
        [(repeated_schemes, None)],
        *[[(None, "https://news.example/a")]] * 3,
    ]
    assert time.monotonic() - start_time < 60


def test_resolves_nested_xml_base_across_feed_channel_and_entry(spark):
    body = '<rss xml:base="/a/"><channel xml:base="b/"><item xml:base="c/"><link>d</link></item>'
    assert parse_feed_bodies(spark, salvage.salvage_entries, [body], ["link"]) == [
        [("https://news.example/a/b/c/d",)]
    ]


def test_deduplicates_snapshots_in_one_scan_without_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = [(n, 0, SOURCE, f"body {n}", None, START) for n in (2, 1, 2, 2, 3)]
    for file_rows in (rows[:3], rows[3:]):
        append_parquet_file(tmp_path, file_rows, schemas.SNAPSHOTS_SCHEMA)
    dataset = datasets.Dataset(spark, str(tmp_path), schemas.SNAPSHOTS_SCHEMA)
    key_columns = ["poll_id", "feed_pos"]
    plan = get_physical_plan(dataset.read_distinct(key_columns))
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan
    assert collect_sorted_rows(dataset.read_distinct(key_columns)) == sorted(set(rows))
    monkeypatch.setattr(datasets, "BROADCAST_KEYS", 0)
    assert collect_sorted_rows(dataset.read_distinct(key_columns)) == sorted(set(rows))


def test_download_returns_full_document_or_raises_on_truncation(tmp_path, monkeypatch):
    policy = fetch.FetchPolicy(schemes=("file",))
    path = tmp_path / "feed"
    text = "news " * 8_000_000
    path.write_bytes(gzip.compress(text.encode()) + gzip.compress(b"and more"))
    assert fetch.download(path.as_uri(), policy) == text + "and more"
    path.write_bytes(path.read_bytes()[:5000])
    with pytest.raises(EOFError):
        fetch.download(path.as_uri(), policy)
    truncated_response = addinfourl(
        io.BytesIO(b"<rss>"), email.message_from_string("Content-Length: 900"), SOURCE
    )
    monkeypatch.setattr(fetch, "urlopen", lambda *args, **kwargs: truncated_response)
    with pytest.raises(EOFError, match="5 of 900"):
        fetch.download(SOURCE, fetch.FetchPolicy())
