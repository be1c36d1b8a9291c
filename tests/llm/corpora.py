"""Synthetic test documents and plain Python reference implementations of the text operations."""

import os
import random
import re

import pyarrow.parquet as pq

from tests.support import data_dir, make_df, collect_sorted_rows, run_sql
from tidings.llm import sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu ver lan mor tis qua zen".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate ``n_words`` random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(spark, texts, source="web"):
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    return make_df(
        spark,
        [
            (doc_id, text, "en", source, text and len(text) or 0)
            for doc_id, text in pairs
        ],
        DOCUMENTS_SCHEMA,
    )


def edge_case_documents(spark):
    """Build documents with nulls in every column, blank and very long texts, a duplicate row and a duplicate id."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \t\n", "en", "web", 3),
        (4, generate_text(60, 4), "en", "web", 1),
        (4, generate_text(60, 4), "en", "web", 1),
        (4, generate_text(60, 5), "en", "books", 1),
        (None, generate_text(60, 6), "en", None, 1),
        (7, generate_text(40_000, 7), "en", "books", 1),
        (8, "x" * 100_000, "en", "web", 1),
        (9, "ǅ İ ß 😀\u00a0\u2028 \x00", "xx", "web", 1),
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def stored(scale: str, table: str = "documents") -> list[dict]:
    """Read a table from the shared test dataset as a list of dicts."""
    return pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet")).to_pylist()


def run_reference_sql(name: str, scale: str = "sf0.01") -> list[tuple]:
    """Run a query's reference SQL in DuckDB on the shared test dataset and return the sorted rows."""
    return collect_sorted_rows(run_sql(sql.load_statement(name), data_dir(scale)))


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int = 5) -> list[tuple]:
    """Return all n-grams of ``n`` consecutive words."""
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
