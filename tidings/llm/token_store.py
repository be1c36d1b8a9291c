"""Compressed token ID storage: independently decodable blocks sharing one corpus-wide Huffman code.

A store is a directory with two Parquet tables, so it works on any file system and Spark's commit
protocol makes the write tolerant of executor loss.

- ``code``: a single row with the code ``lengths`` of all token IDs as bytes and the checkpoint
  ``interval``. It is written last and marks the store as complete.
- ``blocks``: partitioned into shards numbered in stream order. Each block holds whole documents and
  has their ``doc_ids`` and ``sizes``, its ``start`` and ``end`` in the token stream, the encoded
  ``payload``, and ``checkpoints``, the bit offsets of every ``interval``-th token.
"""

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.frames import text_or_empty
from tidings.llm.huffman import HuffmanCode, code_lengths
from tidings.llm.tokenization import get_encoder
from tidings.operators.sequences import with_running_sum
from tidings.sources import storage

_CODE_SCHEMA = "lengths binary, interval int"
_BLOCKS_SCHEMA = (
    "start bigint, end bigint, doc_ids array<bigint>, sizes array<bigint>, "
    "checkpoints array<bigint>, payload binary"
)


@dataclass(frozen=True)
class TokenFormat:
    """Store settings: end-of-document ID, maximum code length, and tokens per block and per checkpoint."""

    end_id: int = 2
    max_bits: int = 20
    block_ids: int = 1 << 18
    interval: int = 256


def tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    token_format: TokenFormat = TokenFormat(),
    by_id: bool = True,
) -> None:
    """Tokenize each row's ``text``, append the end-of-document ID, and write a new store at ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file readable by the driver. Documents are stably sorted by
    ascending ``doc_id``, nulls first. With ``by_id=False`` they stay in input order, which preserves an
    earlier shuffle. Null or empty text yields only the end-of-document ID, and long text is not truncated.
    Duplicate rows are all written, and other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    if by_id:
        # Break ties by position so that a heavily skewed doc_id is spread across tasks.
        indexed_df = texts_df.withColumn("position", F.monotonically_increasing_id())
        texts_df = indexed_df.orderBy("doc_id", "position").drop("position")
    with storage.temporary_staging_dirs(spark):
        tokenized_df = storage.materialize(
            _tokenize_to_blocks(texts_df, tokenizer_json, token_format)
        )
        code = HuffmanCode(
            code_lengths(_count_token_ids(tokenized_df), token_format.max_bits)
        )
        blocks_df = _encode_blocks(tokenized_df, code, token_format.interval)
        writer = blocks_df.write.option("compression", "none").partitionBy("shard")
        writer.parquet(storage.join_path(path, "blocks"))
    header_df = spark.range(0, 1, 1, 1).select(
        F.lit(code.lengths.tobytes()).alias("lengths"),
        F.lit(token_format.interval).alias("interval"),
    )
    header_df.write.parquet(storage.join_path(path, "code"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids``."""

    def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return workers.as_lists(ids.astype(np.int32), offsets)

    return _decode_documents(spark, path, "ids array<int>", to_id_lists)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_tokens`, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1])), pa.int64()
        )

    return _decode_documents(spark, path, "ids_crc32 bigint", compute_checksums)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the range ``[start, end)`` of the token stream as chunks, each with its ``start`` and ``ids``.

    Only overlapping blocks are read, and only their overlapping checkpoint intervals are decoded.
    """
    code, interval = _read_huffman_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            lo = max(start - block["start"], 0)
            hi = min(end, block["end"]) - block["start"]
            checkpoints = np.array(
                block["checkpoints"][lo // interval : -(-hi // interval)]
            )
            n_skipped = lo // interval * interval
            ids = code.decode(block["payload"], checkpoints, interval, hi - n_skipped)[
                lo - n_skipped :
            ]
            yield pa.record_batch(
                {"start": [block["start"] + lo], "ids": [ids.astype(np.int32)]}
            )

    blocks_df = _read_blocks(spark, path).filter(
        (F.col("end") > start) & (F.col("start") < end) & (start < end)
    )
    return workers.map_batches(blocks_df, decode, "start bigint, ids array<int>")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _tokenize_to_blocks(
    texts_df: DataFrame, tokenizer_json: str, token_format: TokenFormat
) -> DataFrame:
    """Tokenize into blocks of zstd-compressed ``ids``, each with its ``offset`` in its ``shard`` (partition)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(tokenizer_json)
        compressor = zstandard.ZstdCompressor(level=1)
        n_written = 0
        dtype = (
            "<u2" if max(encoder.n_ids - 1, token_format.end_id) < 1 << 16 else "<u4"
        )
        for batch in workers.limit_batch_bytes(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], token_format.end_id).astype(dtype)
            sizes = np.diff(offsets) + 1
            offsets = workers.sizes_to_offsets(sizes)
            for start, end in workers.split_by_size(sizes, token_format.block_ids):
                block = {
                    "offset": [n_written + offsets[start]],
                    "n_ids": [offsets[end] - offsets[start]],
                    "doc_ids": workers.as_lists(
                        batch["doc_id"][start:end], np.array([0, end - start])
                    ),
                    "sizes": [sizes[start:end]],
                    "ids": [
                        compressor.compress(
                            ids[offsets[start] : offsets[end]].tobytes()
                        )
                    ],
                }
                yield pa.record_batch(block)
            n_written += len(ids)

    schema = "offset bigint, n_ids bigint, doc_ids array<bigint>, sizes array<bigint>, ids binary"
    return workers.map_batches(texts_df, tokenize, schema).withColumn(
        "shard", F.spark_partition_id()
    )


def _unpack_ids(compressed: bytes, n_ids: int) -> np.ndarray:
    content = zstandard.decompress(compressed)
    return np.frombuffer(content, f"<u{len(content) // n_ids}")


def _count_token_ids(tokenized_df: DataFrame) -> np.ndarray:
    """Count each token ID's occurrences in the corpus. Tasks pre-aggregate to one row per distinct ID."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for block in _iter_rows(batches):
            block_counts = np.bincount(
                _unpack_ids(block["ids"], block["n_ids"]), minlength=len(counts)
            )
            counts = block_counts + np.pad(counts, (0, len(block_counts) - len(counts)))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_df = workers.map_batches(
        tokenized_df.select("ids", "n_ids"), count_partition, "id bigint, count bigint"
    )
    totals = partial_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["count"].to_numpy()
    return counts


def _encode_blocks(
    tokenized_df: DataFrame, code: HuffmanCode, interval: int
) -> DataFrame:
    shard_sizes_df = tokenized_df.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_ends_df = with_running_sum(
        shard_sizes_df, [], ["shard"], "end", F.col("size")
    )
    shard_starts_df = shard_ends_df.select(
        "shard", (F.col("end") - F.col("size")).alias("shard_start")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(
                _iter_rows([batch.select(["start", "end", "ids"])])
            ):
                payload, checkpoints = code.encode(
                    _unpack_ids(block["ids"], block["end"] - block["start"]), interval
                )
                encoded = (
                    batch.slice(i, 1)
                    .drop_columns("ids")
                    .append_column("checkpoints", pa.array([checkpoints]))
                )
                yield encoded.append_column("payload", pa.array([payload]))

    start = F.col("shard_start") + F.col("offset")
    # The broadcast is bounded: it has one row per task that wrote a shard.
    positioned_df = tokenized_df.join(F.broadcast(shard_starts_df), "shard").select(
        F.format_string("%06d", "shard").alias("shard"),
        start.alias("start"),
        (start + F.col("n_ids")).alias("end"),
        "doc_ids",
        "sizes",
        "ids",
    )
    return workers.map_batches(positioned_df, encode, f"shard string, {_BLOCKS_SCHEMA}")


def _read_huffman_code(spark: SparkSession, path: str) -> tuple[HuffmanCode, int]:
    lengths, interval = (
        spark.read.schema(_CODE_SCHEMA).parquet(storage.join_path(path, "code")).first()
    )
    return HuffmanCode(np.frombuffer(lengths, np.uint8)), interval


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(storage.join_path(path, "blocks"))
        .drop("shard")
    )


def _decode_documents(
    spark: SparkSession,
    path: str,
    column_ddl: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    """Decode one row per stored document, with an extra column built from its token IDs."""
    code, interval = _read_huffman_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            offsets = workers.sizes_to_offsets(block["sizes"])
            ids = code.decode(
                block["payload"], np.array(block["checkpoints"]), interval, offsets[-1]
            )
            metadata = [
                pa.array(block["doc_ids"], pa.int64()),
                block["start"] + offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [*metadata, build_column(ids, offsets)],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
    return workers.map_batches(_read_blocks(spark, path), decode, schema)
