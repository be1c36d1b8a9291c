"""Look up words in a table from inside an array expression, without a shuffle."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidings.functions import text

# Maximum number of entries to inline in the query plan.
INLINE_LIMIT = 100_000

_WORDS_PER_BUCKET = 2

# Streaming has no adaptive skew handling, so salt the join key to spread out frequent words.
_N_SALTS = 8


def lookup(buckets: Column, word: Column) -> Column:
    """Return the entry for ``word`` in the buckets from :meth:`WordList.reach`, or null if missing."""
    return F.get(buckets, F.pmod(F.hash(word), F.size(buckets)))[word]


class WordList:
    """A lookup table with one entry per word, such as the lexicon or the coin aliases.

    Tables of up to ``inline_limit`` words are inlined as a literal, so lookups need neither a
    shuffle nor state. Spark scans map literals linearly, so the words are hashed into many
    small maps. Larger tables stay distributed and are joined to the input rows.
    """

    def __init__(
        self,
        table: DataFrame,
        word_col: str,
        entry: Column,
        inline_limit: int = INLINE_LIMIT,
    ) -> None:
        self._table = table.select(F.col(word_col).alias("word"), entry.alias("entry"))
        head = (
            self._table.withColumn("hash", F.hash("word"))
            .limit(inline_limit + 1)
            .toArrow()
        )
        self.is_empty = head.num_rows == 0
        self._literal = (
            self._as_literal(head.to_pylist()) if len(head) <= inline_limit else None
        )

    def _as_literal(self, rows: list[dict]) -> Column:
        buckets = [{} for _ in range(len(rows) // _WORDS_PER_BUCKET + 1)]
        for row in rows:
            buckets[row["hash"] % len(buckets)][row["word"]] = row["entry"]
        entry_type = self._table.schema["entry"].dataType.simpleString()
        return F.from_json(
            F.lit(json.dumps(buckets)), f"array<map<string,{entry_type}>>"
        )

    def reach(self, df: DataFrame, words: Column) -> tuple[DataFrame, Column]:
        """Make the entries for each row's ``words`` available to :func:`lookup`.

        Returns the DataFrame, possibly with helper columns, and the lookup buckets.
        """
        if self._literal is not None:
            return df, self._literal
        if df.isStreaming:
            return self._joined_to_stream(df, words), F.array(
                F.map_from_entries("_entries")
            )
        keyed_df = df.withColumn("_words", text.digest(F.array_join(words, " ")))
        entries_df = (
            keyed_df.select("_words", F.explode(words).alias("word"))
            .distinct()
            .join(self._table, "word")
            .groupBy("_words")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "entry"))).alias(
                    "_entries"
                )
            )
        )
        joined_df = keyed_df.join(entries_df, "_words", "left").select(
            *df.columns, "_entries"
        )
        return joined_df, F.array("_entries")

    def _joined_to_stream(self, df: DataFrame, words: Column) -> DataFrame:
        """Add ``_entries`` to each row using a stream-static join.

        An aggregation would be stateful, so rows are reassembled with ``applyInArrow``. Each group holds
        one input row and its matching entries, regardless of batch size.
        """
        # Carry the original row in one extra record, using its id as a join key that matches no word.
        exploded_words = F.posexplode(
            F.concat(F.array("_id"), F.array_distinct(words))
        ).alias("_at", "_word")
        exploded_df = df.withColumn("_id", F.uuid()).select("*", exploded_words)
        exploded_df = exploded_df.select(
            "_id",
            F.when(F.col("_at") == 0, F.struct(*df.columns)).alias("row"),
            F.col("_word").alias("word"),
            F.pmod(F.hash("_id"), F.lit(_N_SALTS)).alias("salt"),
        )
        salts = F.explode(F.lit(list(range(_N_SALTS)))).alias("salt")
        salted_df = self._table.select(
            "word", F.struct("word", "entry").alias("found"), salts
        )
        joined_df = exploded_df.join(salted_df, ["word", "salt"], "left").dropna(
            how="all", subset=["row", "found"]
        )
        output_schema = joined_df.select(
            "row", F.array("found").alias("_entries")
        ).schema.toNullable()
        arrow_schema = to_arrow_schema(output_schema)

        def reassemble_row(group: pa.Table) -> pa.Table:
            row, entries = (
                group[name].combine_chunks().drop_null() for name in ("row", "found")
            )
            return pa.table(
                [row, pa.ListArray.from_arrays([0, len(entries)], entries)],
                arrow_schema,
            )

        reassembled_df = (
            joined_df.drop("word", "salt")
            .groupBy("_id")
            .applyInArrow(reassemble_row, output_schema)
        )
        return reassembled_df.select("row.*", "_entries")
