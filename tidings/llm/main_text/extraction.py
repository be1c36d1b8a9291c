"""Train the tree model on labelled pages, and extract the main text of a crawl with it."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.frames import sample_by_hash, text_or_empty
from tidings.llm.main_text import dom, features
from tidings.llm.main_text.tree_field import FeaturizedForest, TreeField

# A node's states: none, some or all of its blocks belong to the article.
STATES = BOILERPLATE, MIXED, CONTENT = 0, 1, 2

_PAGES_PER_STEP = 25
_BYTES_PER_PASS = 1 << 20


def train(labelled: DataFrame, max_pages: int = 2000) -> TreeField:
    """Fit the model to rows of ``html`` and its main ``text``, with one block on each line.

    At most ``max_pages`` rows, chosen by hash, are collected, and repeats count once. A null ``text``
    says that the page has no article. Raises if no row has any ``html``.
    """
    pages = labelled.select("html", text_or_empty().alias("text")).filter(
        F.col("html") != ""
    )
    sample = dict.fromkeys(
        map(
            tuple,
            sample_by_hash(pages, F.xxhash64("html", "text"), max_pages).collect(),
        )
    )
    if not sample:
        raise ValueError("there are no labelled pages to learn from")
    return fit(list(sample))


def fit(examples: Sequence[tuple[str, str]]) -> TreeField:
    """The model of pairs of a page and its main text."""
    batches = [
        _build_training_data(some) for some in batched(examples, _PAGES_PER_STEP)
    ]
    return TreeField.fit(batches, len(features.NODE_KINDS), len(STATES))


def extract_main_text(
    pages: DataFrame, model: TreeField, threshold: float = 0.5
) -> DataFrame:
    """Add to rows with ``html`` the ``text`` of the blocks that are content with at least that chance.

    Character references are decoded, white space within a block becomes one space, and the blocks are
    joined by line breaks in page order. A null or empty page, or one without an article, gives "". Every
    row is judged by itself, so repeated rows agree and an empty table stays empty. A column called ``text``
    is replaced, and others pass through. A long page is read whole, at about a kilobyte for each block.
    """
    workers.ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pieces = workers.limit_batch_bytes(
                [pa.record_batch({"html": batch})], "html", _BYTES_PER_PASS
            )
            texts = (
                extract_text_batch(piece["html"].to_pylist(), model, threshold)
                for piece in pieces
            )
            yield pa.concat_arrays([pa.array(some, pa.string()) for some in texts])

    # Marked non-deterministic so that each later use of the text does not run it again.
    return pages.withColumn("text", extract.asNondeterministic()(text_or_empty("html")))


def extract_text_batch(
    pages: Sequence[str], model: TreeField, threshold: float = 0.5
) -> list[str]:
    """The main text of each of a task's pages."""
    trees = list(map(dom.parse, pages))
    chances = iter(model.marginals(features.observe(trees))[0][:, CONTENT].tolist())
    return [
        "\n".join(
            node.text
            for node, chance in zip(tree, chances)
            if node.text and chance >= threshold
        )
        for tree in trees
    ]


def _build_training_data(
    examples: Sequence[tuple[str, str]],
) -> tuple[FeaturizedForest, np.ndarray]:
    trees = [dom.parse(page) for page, _ in examples]
    lines = [set(text.split("\n")) for _, text in examples]
    observed = features.observe(trees)
    is_block = observed.kinds == features.BLOCK
    is_kept = np.array(
        [node.text in kept for tree, kept in zip(trees, lines) for node in tree]
    )
    any_kept, any_dropped = (
        observed.forest.gathered(is_block & side, np.logical_or)
        for side in (is_kept, ~is_kept)
    )
    return observed, np.where(
        any_kept, np.where(any_dropped, MIXED, CONTENT), BOILERPLATE
    )
