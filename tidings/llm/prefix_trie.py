"""Build a prefix trie over conversation turns to measure the potential savings from prefix sharing.

Conversations are never collected into a single string or array. Each stored turn gets the fingerprint of
the prefix ending at that turn. A conversation that takes its head from another gets one *splice*, the
quotient of the base's head and its own, which is multiplied by each of its stored prefixes. Prefixes are
grouped into nodes by fingerprint, and the referenced turns are compared to rule out hash collisions.

Subtree metrics need no recursion. From some depth on, a conversation has the minimum ID in every node on
its path, and only there does it contribute nodes and a leaf; before that depth, it contributes saved words.
A node's metrics are therefore sums of per-conversation statistics.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.fingerprints import HashMonoid
from tidings.llm.frames import broadcast_if_small, text_or_empty
from tidings.operators.lookups import join_skewed
from tidings.operators.sequences import BLOCK_COLUMN, partition_by_block
from tidings.sources.storage import materialize

_WORD = r"[^\x20\x09-\x0D]++"

# The IDs of conversations ending at a node are serialized in chunks of at most 2^16 and hashed incrementally.
_CHUNK_BITS = 16
_DIGESTS_PER_BATCH = 10_000

# Maximum number of seeds to try. With the default hashes, the chance of a retry is below one in a million.
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Trie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node_id``.

    Each node has ``node_id``, ``conv_id`` (the minimum among its conversations), ``depth``,
    ``parent_conv_id``, ``n_convs`` and ``n_children``. ``n_leaves`` and ``saved_tokens`` (words saved by
    storing each node's turn once) cover its whole subtree. ``stored_at`` references its last turn.
    """

    nodes: DataFrame
    ends: DataFrame
    monoid: HashMonoid

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        return self.nodes.join(
            _turns_with_references(conversations, self.monoid).distinct(),
            "stored_at",
            "left",
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated IDs ending at each.

        Hashing is sequential, so a single task streams all of a node's chunks, one at a time.
        """
        joined_ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias(
            "ids"
        )
        chunks = self.ends.groupBy(
            "node_id", F.shiftright("conv_id", _CHUNK_BITS).alias("piece")
        ).agg(joined_ids)
        sorted_chunks = chunks.repartition("node_id").sortWithinPartitions(
            "node_id", "piece"
        )
        digests = workers.map_batches(
            sorted_chunks, _compute_digests, "node_id string, ends_sha256 string"
        )
        return self.nodes.join(digests, "node_id", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_trie(
    conversations: DataFrame,
    grafts: DataFrame | None = None,
    monoid: HashMonoid = HashMonoid(),
) -> Trie:
    """Build a trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    ``grafts`` optionally maps a ``conv_id`` to a ``base_id`` and an ``n_head``. The conversation's first
    ``n_head`` turns are then replaced with those stored for the base: all of them if the base is shorter,
    none if it is missing. If a conversation has several grafts, the largest ``(base_id, n_head)`` is used.

    Null turn numbers sort first, and a null role or text is treated as empty. Rows sharing a turn number,
    including duplicates, are separate turns ordered by role and the MD5 of the text. Rows with a null
    ``conv_id`` are dropped, and empty input yields no nodes. Runtime is linear in text and conversation length.
    """
    conversations = conversations.select("conv_id", "turn", "role", "text").dropna(
        subset="conv_id"
    )
    for attempt in range(_MAX_ATTEMPTS):
        seeded_monoid = replace(monoid, seed=monoid.seed + attempt)
        steps = _expand_prefixes(
            *_compute_stored_prefixes(conversations, seeded_monoid),
            grafts,
            seeded_monoid,
        )
        groups = _group_by_prefix(steps)
        shared_steps = _shared_prefix_steps(steps, groups)
        if _is_collision_free(groups, shared_steps, conversations, seeded_monoid):
            ends = steps.filter("is_last").select("conv_id", _node_id())
            return Trie(
                _build_nodes(groups, shared_steps, seeded_monoid), ends, seeded_monoid
            )
    raise RuntimeError(
        f"different prefixes had equal fingerprints with {_MAX_ATTEMPTS} seeds; use more hashes"
    )


def _content_columns() -> tuple[Column, Column]:
    return text_or_empty("role").alias("role"), text_or_empty().alias("text")


def _turn_reference(hashes: list[Column]) -> Column:
    """Build a reference to a stored turn. The hashes distinguish rows that share a turn number."""
    return F.struct(
        "conv_id",
        "turn",
        *(hash_col.alias(f"hash{i}") for i, hash_col in enumerate(hashes)),
    ).alias("stored_at")


def _turns_with_references(conversations: DataFrame, monoid: HashMonoid) -> DataFrame:
    return conversations.select(
        _turn_reference(monoid.hashes(*_content_columns())), *_content_columns()
    )


def _node_id() -> Column:
    return F.col("prefix").cast("string").alias("node_id")


def _compute_stored_prefixes(
    conversations: DataFrame, monoid: HashMonoid
) -> tuple[DataFrame, DataFrame]:
    """Return the stored turns with their ``unit`` and ``prefix`` fingerprints, and the conversation lengths.

    The product is associative, so a conversation too long for one task is processed in blocks. At most one
    conversation continues into each block, so the carry values are few enough to broadcast.
    """
    role, text = _content_columns()
    unit = monoid.of_turn(F.regexp_count(text, F.lit(_WORD)), role, text).alias("unit")
    tiebreakers = (
        role,
        F.unhex(F.md5(text)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    order_by = ["turn", "role", "digest", "row"]
    blocks = partition_by_block(
        materialize(conversations.select("conv_id", "turn", unit, *tiebreakers)),
        ["conv_id"],
        order_by,
    )
    block_window = Window.partitionBy("conv_id", BLOCK_COLUMN).orderBy(*order_by)
    local_prefixes = materialize(
        monoid.with_running_product(blocks, "prefix", F.col("unit"), block_window).drop(
            *order_by[1:]
        )
    )
    conv_window = Window.partitionBy("conv_id").orderBy(BLOCK_COLUMN)
    totals = local_prefixes.groupBy("conv_id", BLOCK_COLUMN).agg(
        F.max("prefix").alias("prefix")
    )
    totals = monoid.with_running_product(totals, "prefix", F.col("prefix"), conv_window)
    totals = materialize(
        totals.select(
            "conv_id",
            BLOCK_COLUMN,
            "prefix.length",
            F.lag("prefix").over(conv_window).alias("carry"),
        )
    )
    carry, prefix = F.col("carry"), F.col("prefix")
    with_carry = local_prefixes.join(
        F.broadcast(totals.dropna(subset="carry")), ["conv_id", BLOCK_COLUMN], "left"
    )
    full_prefix = (
        F.when(carry.isNull(), prefix)
        .otherwise(monoid.product(carry, prefix))
        .alias("prefix")
    )
    stored = with_carry.select(
        "conv_id", full_prefix, "unit", _turn_reference(monoid.hashes_in(F.col("unit")))
    )
    return stored, totals.groupBy("conv_id").agg(F.max("length").alias("n_stored"))


def _build_graft_plans(lengths: DataFrame, grafts: DataFrame | None) -> DataFrame:
    """Count the turns each conversation takes from ``base_id``, the turns it drops, and its final ``n_turns``."""
    if grafts is None:
        grafts = lengths.select(
            "conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("n_head")
        )
    deduped_grafts = grafts.groupBy("conv_id").agg(
        F.max(F.struct("base_id", "n_head")).alias("graft")
    )
    base_lengths = lengths.toDF("base_id", "n_base")
    joined = lengths.join(
        deduped_grafts.select("conv_id", "graft.*"), "conv_id", "left"
    ).join(base_lengths, "base_id", "left")
    n_head = F.greatest("n_head", F.lit(0))
    n_taken = F.least(n_head, F.coalesce("n_base", F.lit(0)))
    n_dropped = F.least(n_head, "n_stored")
    n_turns = F.col("n_stored") + n_taken - n_dropped
    return joined.select(
        "conv_id",
        "base_id",
        n_taken.alias("n_taken"),
        n_dropped.alias("n_dropped"),
        n_turns.alias("n_turns"),
    )


def _expand_prefixes(
    stored: DataFrame, lengths: DataFrame, grafts: DataFrame | None, monoid: HashMonoid
) -> DataFrame:
    """Return every ``prefix`` after grafting, including the empty one, with a reference to its last turn."""

    def prefix_lookup(is_taken: bool, owner_col: str, length: Column) -> Column:
        return F.struct(
            F.lit(is_taken).alias("is_taken"),
            F.col(owner_col).alias("owner"),
            length.alias("length"),
        )

    prefix = F.col("prefix")
    base_lookups = F.transform(
        F.sequence(F.lit(0), "n_taken"),
        lambda length: prefix_lookup(True, "base_id", length),
    )
    lookups = F.inline(
        F.array_append(
            base_lookups, prefix_lookup(False, "conv_id", F.col("n_dropped"))
        )
    )
    keyed_prefixes = stored.withColumnRenamed("conv_id", "owner").withColumn(
        "length", prefix["length"]
    )
    joined = (
        _build_graft_plans(lengths, grafts)
        .select("conv_id", "n_turns", lookups)
        .join(keyed_prefixes, ["owner", "length"], "left")
    )
    heads = materialize(
        joined.withColumn("prefix", F.coalesce(prefix, monoid.identity())).drop("owner")
    )
    new_head, old_head = (
        F.max(F.when(F.col("is_taken") == from_base, prefix))
        for from_base in (True, False)
    )
    head_pairs = heads.groupBy("conv_id", "n_turns").agg(
        new_head.alias("new"), old_head.alias("old")
    )
    splice = monoid.quotient(F.col("new"), F.col("old")).alias("splice")
    splices = head_pairs.select(
        "conv_id", "n_turns", F.col("old.length").alias("n_dropped"), splice
    )
    tails = join_skewed(stored, splices, "conv_id", "n_turns").filter(
        prefix["length"] > F.col("n_dropped")
    )
    spliced = tails.withColumn("prefix", monoid.product(F.col("splice"), prefix))
    columns = (
        "conv_id",
        "prefix",
        "unit.n_words",
        "stored_at",
        (prefix["length"] == F.col("n_turns")).alias("is_last"),
    )
    return materialize(
        heads.filter("is_taken").select(*columns).union(spliced.select(*columns))
    )


def _group_by_prefix(steps: DataFrame) -> DataFrame:
    """Aggregate to one row per ``prefix``, flagging whether all of its last turns have the same hashes."""
    hashes = F.col("stored_at").dropFields("conv_id", "turn")
    groups = steps.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_and("is_last").alias("is_leaf"),
        F.min("n_words").alias("n_words"),
        F.min("stored_at").alias("stored_at"),
        F.min(hashes).eqNullSafe(F.max(hashes)).alias("agrees"),
    )
    return materialize(groups)


def _words_before() -> Column:
    return F.col("prefix.n_words") - F.coalesce("n_words", F.lit(0))


def _shared_prefix_steps(steps: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the steps into nodes shared by several conversations, joined with per-conversation statistics.

    From depth ``leads_from`` on, a conversation has the minimum ID in its nodes, and ``has_leaf`` is true if
    the last of those is a leaf. ``shared_words`` counts the words before that depth, or all words if it is null.
    """
    depth = F.col("prefix.length")
    owned_nodes = groups.select(
        "conv_id",
        depth.alias("leads"),
        "n_convs",
        "is_leaf",
        _words_before().alias("words"),
    )
    last_steps = steps.filter("is_last").select(
        "conv_id", depth.alias("ends"), F.col("prefix.n_words").alias("words")
    )
    conv_stats = (
        owned_nodes.unionByName(last_steps, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            F.min("leads").alias("leads_from"),
            F.min(F.when(F.col("n_convs") == 1, F.col("leads"))).alias("alone_from"),
            F.bool_or("is_leaf").alias("has_leaf"),
            F.min("words").alias("shared_words"),
            (F.max("ends") + 1).alias("n_steps"),
        )
    )
    return join_skewed(steps, conv_stats, "conv_id", "n_steps").filter(
        depth < F.coalesce("alone_from", "n_steps")
    )


def _is_collision_free(
    groups: DataFrame,
    shared_steps: DataFrame,
    conversations: DataFrame,
    monoid: HashMonoid,
) -> bool:
    """Check that the prefixes in each node have the same last turn, which implies equal parent fingerprints."""
    references = materialize(shared_steps.select("stored_at").dropna().distinct())
    turns = _turns_with_references(conversations, monoid).join(
        broadcast_if_small(references, references.count()), "stored_at", "left_semi"
    )
    content = F.struct("role", "text")
    content_checks = turns.groupBy(
        F.col("stored_at").dropFields("conv_id", "turn")
    ).agg((F.min(content) == F.max(content)).alias("agrees"))
    return (
        content_checks.select("agrees")
        .union(groups.select("agrees"))
        .filter(~F.col("agrees"))
        .count()
        == 0
    )


def _build_nodes(
    groups: DataFrame, shared_steps: DataFrame, monoid: HashMonoid
) -> DataFrame:
    """Build the node table. A node with one conversation starts a linear chain, so it needs no aggregation."""
    prefix = F.col("prefix")
    depth = F.col("prefix.length")
    node_stats = shared_steps.groupBy("prefix").agg(
        F.count_if(~F.col("is_last") & (depth + 1 >= F.col("leads_from"))).alias(
            "n_children"
        ),
        F.count_if("has_leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared_words") - _words_before(), F.lit(0))).alias(
            "saved_tokens"
        ),
    )
    last_turn = (
        F.col("stored_at")
        .withField("length", F.lit(1))
        .withField("n_words", F.col("n_words"))
    )
    children = groups.join(node_stats, "prefix", "left").withColumn(
        "parent",
        F.when(depth > 0, monoid.quotient(prefix, last_turn)).otherwise(prefix),
    )
    parents = groups.select("prefix", "conv_id", "n_convs").toDF(
        "parent", "parent_conv_id", "load"
    )
    return join_skewed(children, parents, "parent", "load").select(
        _node_id(),
        "conv_id",
        depth.alias("depth"),
        F.when(depth > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", (~F.col("is_leaf")).cast("long")).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        "stored_at",
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(node_id: str, chunks: Iterator[tuple[str, str]]) -> dict[str, str]:
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(chunks):
            digest.update(f"{',' if i else ''}{ids}".encode())
        return {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    bounded_batches = workers.limit_batch_bytes(batches, "ids")
    rows = (
        row
        for batch in bounded_batches
        for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
    )
    for digests in batched(
        (hash_chunks(*group) for group in groupby(rows, itemgetter(0))),
        _DIGESTS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_pylist(list(digests))
