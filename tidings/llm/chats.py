"""Format conversation logs for training, dropping logs that are prefixes of longer ones.

A chat service often logs the full conversation again after every turn. A rolling hash is computed at
each turn; a log whose final hash matches an intermediate hash of another log is a prefix of that log.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.frames import text_or_empty
from tidings.operators.sequences import with_running_sum


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: opening marker, role, newline, text, closing marker, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, content: Column) -> Column:
        """Escape template markers by inserting a space, so that the content cannot inject a turn."""
        for marker in filter(None, (self.opening, self.closing)):
            first = re.escape(marker[0])
            rest = re.escape(marker[1:])
            content = F.regexp_replace(content, f"({first})(?={rest})", "$1 ")
        return content


def deduplicate_conversations(conversations: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each log that is not a prefix of another, keeping the lowest among duplicates."""
    positioned = _with_positions(
        _turns(conversations).select("conv_id", "turn", "content").distinct()
    )
    hashed = with_running_sum(
        positioned, ["conv_id"], ["position"], "prefix", _turn_hash()
    )
    final_hashes = hashed.groupBy("conv_id").agg(
        F.max_by("prefix", "position").alias("prefix"),
        F.max("position").alias("position"),
    )
    # Subtracting a turn's own term from the rolling hash gives the hash of the preceding prefix.
    proper_prefixes = hashed.select(
        (F.col("prefix") - _turn_hash()).alias("prefix"),
        (F.col("position") - 1).alias("position"),
    ).distinct()
    deduplicated = final_hashes.groupBy("prefix", "position").agg(
        F.min("conv_id").alias("conv_id")
    )
    return deduplicated.join(
        proper_prefixes, ["prefix", "position"], "left_anti"
    ).select("conv_id")


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Deduplicate and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``, the code point ranges (end
    exclusive) of the trained role's messages, including the closing marker. By default a conversation is a
    single row (part 0) and must fit in a task's memory. If ``turns_per_part`` is set, it is split into parts
    of that many turns, which are rendered separately and concatenate in order to the full text.

    Prefixes of longer conversations are dropped, and the lowest id is kept among identical ones. Duplicate
    rows count once, and distinct rows with the same turn number are ordered by content digest. A null turn
    sorts first, a null role becomes ``unknown`` and null text is treated as empty. Rows with a null
    ``conv_id`` and extra columns are ignored. Empty input gives an empty result.
    """
    turns = (
        _turns(conversations)
        .join(deduplicate_conversations(conversations), "conv_id", "left_semi")
        .distinct()
    )
    if turns_per_part is None:
        turns = turns.withColumn("part", F.lit(0).cast("long"))
    else:
        turns = _with_positions(turns).withColumn(
            "part", F.floor((F.col("position") - 1) / turns_per_part)
        )
    header = F.concat(
        F.lit(template.opening), template.defused(F.col("role")), F.lit("\n")
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "content")
    rendered = turns.withColumns({"header": header, "body": body})
    length = F.length("header") + F.length("body") + 1
    with_offsets = rendered.withColumn(
        "end", F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    span = F.struct(
        (F.col("end") - 1 - F.length("body")).alias("start"),
        (F.col("end") - 1).alias("end"),
    )
    sorted_turns = F.array_sort(
        F.collect_list(
            F.struct("end", F.concat("header", "body", F.lit("\n")).alias("text"))
        )
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns["text"], "").alias("text"),
        F.array_sort(
            F.collect_list(F.when(F.col("role") == template.trained_role, span))
        ).alias("loss_spans"),
    )


def _turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    return turns.withColumn(
        "content", F.unhex(F.md5(F.to_json(F.struct("role", "text"))))
    )


def _with_positions(turns: DataFrame) -> DataFrame:
    return with_running_sum(
        turns, ["conv_id"], ["turn", "content"], "position", F.lit(1)
    )


def _turn_hash() -> Column:
    """Return an 80-bit hash of a turn's content and position. Its running sum is the rolling hash."""
    high_bits = F.xxhash64("position", "content").cast("decimal(19,0)")
    return (
        high_bits * 65536 + F.pmod(F.hash("content", "position"), F.lit(65536))
    ).cast("decimal(25,0)")
