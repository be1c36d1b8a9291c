"""Fetch feeds on the executors."""

import codecs
import gzip
import io
import re
import sys
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEADERS = {"User-Agent": "tidings feed collector", "Accept-Encoding": "gzip"}
_XML_ENCODING_PATTERN = re.compile(rb"""<\?xml[^>]*encoding=["']([\w.-]+)["']""")
_CHUNK_BYTES = 1 << 16
_DOCUMENTS_PER_BATCH = 64

_FETCH_RESULT_SCHEMA = pa.schema(
    [
        ("feed_pos", pa.int64()),
        ("source", pa.string()),
        ("body", pa.string()),
        ("error", pa.string()),
        ("fetched_at", pa.timestamp("us", "UTC")),
    ]
)


@dataclass(frozen=True)
class FetchPolicy:
    """Limits for a single fetch. Exceeding a limit fails the fetch; documents are never truncated.

    Size is unlimited unless ``max_bytes`` is set, which caps both the downloaded and decompressed size.
    The ``file`` scheme is excluded by default so that a feed list cannot read executors' local files.
    """

    timeout_seconds: float = 10.0
    max_bytes: int | None = None
    schemes: tuple[str, ...] = ("http", "https")
    connections_per_task: int = 8


def decode_document(content: bytes, charset: str | None = None) -> str:
    """Decode a document as UTF-8 if valid, otherwise with its declared encoding, falling back to cp1252."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", errors="replace")
    encoding_match = _XML_ENCODING_PATTERN.match(content)
    for encoding in filter(
        None, ("utf-8", charset, encoding_match and encoding_match[1].decode())
    ):
        try:
            return content.decode(encoding)
        except (UnicodeError, LookupError):
            continue
    return content.decode("cp1252", errors="replace")


def download(url: str | None, policy: FetchPolicy) -> str:
    """Download and decode the document at ``url``. Raise if it is truncated or violates the policy."""
    if not url or urlsplit(url).scheme not in policy.schemes:
        raise ValueError(f"not an address that may be fetched: {url}")
    deadline = time.monotonic() + policy.timeout_seconds
    with urlopen(
        Request(url, headers=_HEADERS), timeout=policy.timeout_seconds
    ) as response:
        content = _read_all(response, policy, deadline)
        content_length = response.headers.get("Content-Length", "")
        charset = response.headers.get_content_charset()
    if content_length.strip().isdigit() and len(content) < int(content_length):
        raise EOFError(f"cut off after {len(content)} of {content_length} bytes")
    if content.startswith(b"\x1f\x8b"):
        content = _read_all(
            gzip.GzipFile(fileobj=io.BytesIO(content)), policy, deadline
        )
    return decode_document(content, charset)


def _read_all(source: io.BufferedIOBase, policy: FetchPolicy, deadline: float) -> bytes:
    content = bytearray()
    while chunk := source.read1(_CHUNK_BYTES):
        content += chunk
        if time.monotonic() > deadline:
            raise TimeoutError(f"not complete after {policy.timeout_seconds} s")
        if policy.max_bytes is not None and len(content) > policy.max_bytes:
            raise ValueError(f"larger than {policy.max_bytes} bytes")
    return bytes(content)


def _fetch_feed(feed: dict, policy: FetchPolicy) -> dict:
    try:
        result = {"body": download(feed["url"], policy)}
    except Exception as exc:
        result = {"error": f"{type(exc).__name__}: {exc}"}
    return {**feed, **result, "fetched_at": datetime.now(timezone.utc)}


def fetch_feeds(
    feeds: DataFrame, policy: FetchPolicy = FetchPolicy(), url: Column | str = "source"
) -> DataFrame:
    """Fetch each feed in ``feeds`` and return its ``body`` or ``error`` along with ``fetched_at``.

    ``url`` is the column to fetch from; override it for feeds served through a mirror. Failures are
    isolated per feed. Every action fetches the feeds again, so materialize the result before using it.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.connections_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
                    feed_rows = batch.slice(offset, _DOCUMENTS_PER_BATCH).to_pylist()
                    results = pool.map(
                        lambda feed: _fetch_feed(feed, policy), feed_rows
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(results), _FETCH_RESULT_SCHEMA
                    )

    num_tasks = feeds.sparkSession.sparkContext.defaultParallelism
    url_col = F.col(url) if isinstance(url, str) else url
    return (
        feeds.select(F.col("feed_pos").cast("long"), "source", url_col.alias("url"))
        .repartition(num_tasks, "feed_pos")
        .mapInArrow(
            fetch_partition,
            "feed_pos bigint, source string, body string, error string, fetched_at timestamp",
        )
    )
