"""Detect benchmark items in documents using SimHash fingerprints of item-sized sliding windows.

1. Items of equal size are hashed into groups of a few dozen (the ``shelf`` column). A window has as many
   shingles as the group's items. It is fingerprinted only if it shares enough shingles with the group to
   reach the threshold, a prefilter that skips clean text without losing matches. The SimHash bit weights
   are updated incrementally as the window slides, so this takes linear time.
2. Fingerprints are split into blocks. Two fingerprints within the Hamming radius differ by only a few bits
   in at least one block, so an equi-join on bit-flipped variants of the group's blocks finds all such pairs.
3. Candidates are verified by the weighted Jaccard similarity of their full sets of hashed shingles.

Words are lowercased runs of letters and digits, or single letters in scripts written without spaces.
Shingles are down-weighted by the number of items that contain them, so question templates contribute
little. A shingle that is absent from the item gets full weight.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.binding import let, with_pushdown_barrier
from tidings.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    get_shuffle_partitions,
    unique_column_name,
    text_or_empty,
)
from tidings.operators.lookups import join_skewed
from tidings.sources.storage import materialize

# Thai, Lao, Tibetan, Myanmar, Khmer, Japanese kana and Han characters.
_UNSPACED_SCRIPTS = r"฀-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_WORD_PATTERN = (
    rf"(?:[a-z0-9]++|[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]])++|[\p{{L}}\p{{N}}]"
)

# Weights are integers so that sums are exact in any order. A shingle's *code* is its 64-bit hash with
# its weight packed into the lowest seven bits.
_FULL_WEIGHT, _WEIGHT_MASK = 64, 127

_CHUNK_KEY = ("document", "shelf", "offset")


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. At similarity 0.8, fingerprints differ in 19 of their 126 bits on average.

    The default radius gives 96% recall for windows exactly at that threshold, and 99.9% at 0.86.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 26
    n_blocks: int = 9
    block_bits: int = 14
    shelf_items: int = 64
    broadcast_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("need a threshold in (0, 1] and at least one word")
        if not (0 < self.block_bits < 32 and 0 < self.n_bits <= 128):
            raise ValueError("a block has 1 to 31 bits, and a fingerprint at most 128")

    @property
    def n_bits(self) -> int:
        """Fingerprint length in bits."""
        return self.n_blocks * self.block_bits

    def flips(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius // n_blocks`` bits of a block."""
        return [
            sum(1 << bit for bit in bits)
            for n_bits in range(self.radius // self.n_blocks + 1)
            for bits in combinations(range(self.block_bits), n_bits)
        ]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return matching ``doc_id`` and ``item_id`` pairs with the best window's ``similarity`` and ``first_word``.

    ``docs`` requires ``doc_id`` and ``text``, and ``benchmark`` requires ``item_id`` and ``text``; other
    columns are ignored. An item shorter than a shingle is treated as one narrower shingle, so it matches
    wherever all its words appear consecutively. Texts without words and empty inputs produce no matches.
    Duplicate rows count once, and similarity ties go to the earliest window. Runtime is linear in document
    length. A long item is compared with every window near an occurrence, which takes seconds at 5,000 words.
    """
    best_match = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliness"))
    ).alias("best")
    return (
        _find_matching_windows(docs, benchmark, config)
        .groupBy(F.col("document.doc_id").alias("doc_id"), "item_id")
        .agg(best_match)
        .select(
            "doc_id",
            "item_id",
            "best.similarity",
            (-F.col("best.earliness")).alias("first_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the matched ``item_ids`` and best ``similarity``.

    Rows with the same id, including null, share one result. See :func:`find_benchmark_matches`.
    """
    matches = (
        _find_matching_windows(docs, benchmark, config)
        .groupBy(F.col("document.doc_id").alias("leaked"))
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    flagged = docs.select("doc_id").join(
        matches, F.col("doc_id").eqNullSafe(F.col("leaked")), "left"
    )
    return flagged.select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns. Each row is evaluated on its own text."""
    key_col = unique_column_name(docs, "_leaked")
    contaminated = materialize(
        _find_matching_windows(docs, benchmark, config)
        .select(F.col("document").alias(key_col))
        .distinct()
    )
    contaminated = broadcast_if_small(
        contaminated, contaminated.count(), config.broadcast_rows
    )
    return docs.join(contaminated, _document_key() == F.col(key_col), "left_anti")


def simhash(codes: Column, config: MatchConfig) -> Column:
    """Compute the SimHash fingerprint of an array of shingle codes, as an array of blocks."""

    def add_feature(bit_weights: Column, feature: Column) -> Column:
        return F.transform(
            bit_weights, lambda total, bit: total + _signed_bit_weight(feature, bit)
        )

    return F.aggregate(
        _simhash_features(codes),
        _zero_bit_weights(config),
        add_feature,
        lambda bit_weights: _blocks(bit_weights, config),
    )


def join_similar_fingerprints(
    windows: DataFrame, items: DataFrame, config: MatchConfig, n_items: int
) -> DataFrame:
    """Join windows to items in the same ``shelf`` within the Hamming radius, emitting each pair once.

    ``windows`` requires a ``fingerprint``, and ``items`` requires an ``item`` key and an ``item_fingerprint``.
    """
    flip_masks = config.flips()
    mask_array = F.split(F.lit(",".join(map(str, flip_masks))), ",").cast("array<int>")
    item_blocks = items.select(
        "item", "shelf", F.posexplode("item_fingerprint").alias("block", "value")
    )
    variants = item_blocks.withColumn("flip", F.explode(mask_array))
    flipped_value = F.col("value").bitwiseXOR(F.col("flip"))
    index = variants.select(
        F.xxhash64("shelf", "block", flipped_value).alias("bucket"), "item"
    )
    window_blocks = windows.select(
        "*", F.posexplode("fingerprint").alias("block", "value")
    )
    pairs = (
        window_blocks.withColumn("bucket", F.xxhash64("shelf", "block", "value"))
        .join(
            broadcast_if_small(
                index,
                n_items * config.n_blocks * len(flip_masks),
                config.broadcast_rows,
            ),
            "bucket",
        )
        .join(
            broadcast_if_small(
                items.select("item", "item_fingerprint"), n_items, config.broadcast_rows
            ),
            "item",
        )
    )

    def is_first_match_within_radius(distances: Column) -> Column:
        block_matches = F.transform(
            distances, lambda distance: distance <= config.radius // config.n_blocks
        )
        return (_array_sum(distances) <= config.radius) & (
            F.array_position(block_matches, True) == F.col("block") + 1
        )

    block_distances = F.zip_with(
        "fingerprint",
        "item_fingerprint",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    return pairs.filter(let(block_distances, is_first_match_within_radius)).select(
        *windows.columns, "item"
    )


def _simhash_features(codes: Column) -> Column:
    def to_feature(code: Column) -> Column:
        hash_halves = F.xxhash64(code).alias("low"), F.xxhash64(code, code).alias(
            "high"
        )
        return F.struct(*hash_halves, code.bitwiseAND(_WEIGHT_MASK).alias("weight"))

    return F.transform(codes, to_feature)


def _signed_bit_weight(feature: Column, bit: Column) -> Column:
    is_set = (
        F.when(bit < 64, F.getbit(feature["low"], bit)).otherwise(
            F.getbit(feature["high"], bit - 64)
        )
        > 0
    )
    return F.when(is_set, feature["weight"]).otherwise(-feature["weight"])


def _zero_bit_weights(config: MatchConfig) -> Column:
    return F.array_repeat(F.lit(0).cast("long"), config.n_bits)


def _blocks(bit_weights: Column, config: MatchConfig) -> Column:
    def pack_block(start: Column) -> Column:
        block_weights = F.slice(bit_weights, start, config.block_bits)
        return F.aggregate(
            block_weights,
            F.lit(0),
            lambda acc, weight: 2 * acc + (weight > 0).cast("int"),
        )

    return F.transform(
        F.sequence(F.lit(1), F.lit(config.n_bits), F.lit(config.block_bits)), pack_block
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _total_weight(codes: Column) -> Column:
    return F.aggregate(
        codes,
        F.lit(0).cast("long"),
        lambda acc, code: acc + code.bitwiseAND(_WEIGHT_MASK),
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("content"))


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _shingle_key(position: Column, width: Column, config: MatchConfig) -> Column:
    """Hash the shingle at ``position`` in ``words``, with the weight bits cleared."""
    words = (
        F.when(width > i, F.get("words", position + i))
        for i in range(config.shingle_words)
    )
    return F.xxhash64(width, *words).bitwiseAND(~_WEIGHT_MASK)


def _shingle_keys(
    first: Column, n_keys: Column, width: Column, config: MatchConfig
) -> Column:
    last = F.least(first + n_keys - 1, F.size("words") - width)
    return F.transform(
        F.sequence(first, last), lambda position: _shingle_key(position, width, config)
    )


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct ``item`` with its group (``shelf``), distinct codes, total weight and fingerprint."""
    tokenized = with_pushdown_barrier(
        benchmark.select("item_id", "text"), "words", _words()
    ).filter(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(config.shingle_words))
    keys = F.posexplode(_shingle_keys(F.lit(0), F.size("words"), width, config)).alias(
        "at", "key"
    )
    hashed = tokenized.withColumns({"content": F.xxhash64("words"), "width": width})
    shingles = hashed.select("item_id", "content", "width", keys).distinct()
    weight = F.ceil(_FULL_WEIGHT / (1 + F.log(F.count_distinct("content"))))
    weights = shingles.groupBy("key").agg(
        weight.alias("weight"), F.count("*").alias("load")
    )
    encoded = (
        join_skewed(shingles, weights, "key", "load")
        .groupBy("item_id", "content", "width")
        .agg(F.collect_list(F.col("key") + F.col("weight")).alias("codes"))
    )
    with_shape = materialize(
        encoded.withColumn("shape", F.struct("width", F.size("codes").alias("size")))
    )
    items = join_skewed(
        with_shape, with_shape.groupBy("shape").count(), "shape", "count"
    )
    group_number = F.pmod("content", F.ceil(F.col("count") / config.shelf_items))
    return items.select(
        F.xxhash64("item_id", "content").alias("item"),
        "item_id",
        F.col("shape").withField("number", group_number).alias("shelf"),
        F.array_distinct("codes").alias("item_codes"),
        _total_weight(F.array_distinct("codes")).alias("item_weight"),
        simhash(F.col("codes"), config).alias("item_fingerprint"),
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``document``, ``item_id``, ``similarity`` and ``first_word`` for each window that matches an item."""
    items = materialize(_prepare_benchmark_items(benchmark, config))
    n_items, n_shingles = items.agg(
        F.count("*"), F.coalesce(F.sum("shelf.size"), F.lit(0))
    ).first()
    chunks = materialize(
        _with_shingle_codes(
            materialize(_find_candidate_chunks(docs, items, n_shingles, config)),
            docs,
            config,
        )
    )
    similar_pairs = join_similar_fingerprints(
        _fingerprint_windows(chunks, config), items, config, n_items
    )
    candidates = (
        similar_pairs.groupBy(*_CHUNK_KEY, "item")
        .agg(F.collect_list("start").alias("starts"))
        .join(chunks.select(*_CHUNK_KEY, "codes").hint("merge"), list(_CHUNK_KEY))
        .join(
            broadcast_if_small(items.drop("shelf"), n_shingles, config.broadcast_rows),
            "item",
        )
        .withColumn("start", F.explode("starts"))
    )
    # Keep these set operations outside lambdas so that they use codegen and unboxed values.
    window_codes = F.array_distinct(
        F.slice("codes", F.col("start") + 1, F.col("shelf.size"))
    )
    compared = candidates.withColumn("window", window_codes)
    compared = compared.withColumn("shared", F.array_intersect("window", "item_codes"))
    union_weight = (
        F.col("item_weight") + (F.size("window") - F.size("shared")) * _FULL_WEIGHT
    )
    scored = with_pushdown_barrier(
        compared, "similarity", _total_weight(F.col("shared")) / union_weight
    )
    return scored.filter(F.col("similarity") >= config.threshold).select(
        "document",
        "item_id",
        "similarity",
        (F.col("offset") + F.col("start")).alias("first_word"),
    )


def _find_candidate_chunks(
    docs: DataFrame, items: DataFrame, n_shingles: int, config: MatchConfig
) -> DataFrame:
    """Find text chunks that share enough shingles with an item group, with their weighted ``hits``.

    For a window size of n shingles, a chunk covers the windows that start at its first n words, so a
    long document is split into many small chunks. Only hashes and positions are joined, so a benchmark
    that is too large to broadcast shuffles only a few bytes per word.
    """
    min_item_weight = F.min("item_weight").over(Window.partitionBy("shelf"))
    with_required_weight = items.withColumn(
        "needed", F.ceil(min_item_weight * config.threshold - 1e-9)
    )
    code = F.col("code")
    shingle_index = (
        with_required_weight.select(
            "shelf", "needed", F.explode("item_codes").alias("code")
        )
        .distinct()
        .withColumns(
            {
                "key": code.bitwiseAND(~_WEIGHT_MASK),
                "weight": code.bitwiseAND(_WEIGHT_MASK),
            }
        )
    )
    widths = items.agg(F.collect_set("shelf.width")).first()[0]
    window_size = F.col("shelf.size")
    hits = (
        with_pushdown_barrier(
            docs.select(_document_key().alias("document"), "text"), "words", _words()
        )
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words"))))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .select(
            "document",
            "at",
            _shingle_key(F.col("at"), F.col("width"), config).alias("key"),
        )
        .join(
            broadcast_if_small(shingle_index, n_shingles, config.broadcast_rows), "key"
        )
    )
    chunk_offset = F.col("at") - F.col("at") % window_size
    chunk_hits = hits.withColumn(
        "offset", F.explode(F.array(chunk_offset, chunk_offset - window_size))
    ).filter(F.col("offset") >= 0)
    hit = F.struct((F.col("at") - F.col("offset")).alias("at"), "weight")
    return (
        chunk_hits.groupBy(*_CHUNK_KEY, "needed")
        .agg(F.sort_array(F.collect_set(hit)).alias("hits"))
        .filter(_array_sum(F.col("hits.weight")) >= F.col("needed"))
    )


def _with_shingle_codes(
    chunks: DataFrame, docs: DataFrame, config: MatchConfig
) -> DataFrame:
    """Add each chunk's shingle ``codes`` and their weights in the item group (``worth``, 0 for non-hits).

    Only documents with a candidate chunk are tokenized again, once each.
    """

    def zero_pad_hit(hit: Column, index: Column) -> Column:
        gap = hit["at"] - F.coalesce(F.get("hits", index - 1)["at"] + 1, F.lit(0))
        return F.array_append(F.array_repeat(F.lit(0).cast("long"), gap), hit["weight"])

    candidate_docs = broadcast_if_small(
        chunks.select("document"), chunks.count(), config.broadcast_rows
    )
    texts = docs.select(_document_key().alias("document"), "text").join(
        candidate_docs, "document", "left_semi"
    )
    tokenized = texts.dropDuplicates(["document"]).select(
        "document", _words().alias("words")
    )
    keys = _shingle_keys(
        F.col("offset"), 2 * F.col("shelf.size") - 1, F.col("shelf.width"), config
    )
    codes = F.zip_with(
        keys,
        "worth",
        lambda key, weight: key + F.when(weight > 0, weight).otherwise(_FULL_WEIGHT),
    )
    weighted = chunks.withColumn("worth", F.flatten(F.transform("hits", zero_pad_hit)))
    return weighted.join(tokenized.hint("merge"), "document").select(
        *_CHUNK_KEY, "needed", "worth", codes.alias("codes")
    )


def _fingerprint_windows(chunks: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``start`` and ``fingerprint`` of each window with enough hit weight to be a candidate."""
    window_size = F.col("shelf.size")
    zero = F.lit(0).cast("long")

    def make_state(
        bit_weights: Column, hit_weight: Column, candidates: Column
    ) -> Column:
        return F.struct(
            bit_weights.alias("votes"),
            hit_weight.alias("worth"),
            candidates.alias("found"),
        )

    def slide_window(state: Column, position: Column) -> Column:
        def update_bit_weight(total: Column, bit: Column) -> Column:
            outgoing = F.when(
                position >= window_size,
                _signed_bit_weight(F.get("voters", position - window_size), bit),
            ).otherwise(0)
            return total + _signed_bit_weight(F.get("voters", position), bit) - outgoing

        def update_state(bit_weights: Column) -> Column:
            window = F.struct(
                F.greatest(position + 1 - window_size, F.lit(0)).alias("start"),
                _blocks(bit_weights, config).alias("fingerprint"),
            )
            is_candidate = is_complete & (hit_weight >= F.col("needed"))
            candidates = F.when(
                is_candidate, F.array_append(state["found"], window)
            ).otherwise(state["found"])
            return make_state(bit_weights, hit_weight, candidates)

        # A document shorter than the item is treated as a single window.
        is_complete = (position + 1 >= window_size) | (
            (position + 1 == F.size("voters")) & (F.col("offset") == 0)
        )
        hit_weight = (
            state["worth"]
            + F.coalesce(F.get("worth", position), zero)
            - F.coalesce(F.get("worth", position - window_size), zero)
        )
        return let(F.transform(state["votes"], update_bit_weight), update_state)

    initial_state = make_state(
        _zero_bit_weights(config),
        zero,
        F.array().cast("array<struct<start: int, fingerprint: array<int>>>"),
    )
    windows = F.aggregate(
        F.sequence(F.lit(0), F.size("voters") - 1), initial_state, slide_window
    )["found"]
    # Chunks are small but CPU-intensive, so repartition to spread the work evenly.
    repartitioned = chunks.repartition(get_shuffle_partitions(chunks))
    return with_pushdown_barrier(
        repartitioned, "voters", _simhash_features(F.col("codes"))
    ).select(*_CHUNK_KEY, F.inline(windows))
