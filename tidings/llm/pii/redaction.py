"""Train the span classifier, and find or redact personal data in whole texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    sigmoid,
    threshold_for_precision,
)
from tidings.llm.frames import unique_column_name, text_or_empty
from tidings.llm.pii import candidates
from tidings.llm.pii.candidates import PII_KINDS, Span

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double, certain: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "certain": pa.bool_(),
    }
)
_CANDIDATES_PER_PASS = 2048
_CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class SpanModel:
    """Trees, the scaling of their margins, and the probability from which each kind is redacted."""

    trees: BoostedTrees
    scaling: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The calibrated chance that each described candidate is personal data."""
        slope, intercept = self.scaling
        return sigmoid(slope * self.trees.margins(rows) + intercept)


def train(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 30_000
) -> SpanModel:
    """Fit the model to rows with a ``text`` and all its true ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` of their candidates, chosen by hash, are collected. Those of one
    text in four are kept from the trees; they set the scaling, and the thresholds for ``precision``.
    Raises if either part has no true span.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = pa.schema(
            {"key": pa.int64(), "features": pa.list_(pa.float32()), "label": pa.bool_()}
        )
        for batch in workers.limit_batch_bytes(batches):
            for key, text, spans in zip(*batch.to_pydict().values()):
                true = {
                    Span(span["kind"], span["start"], span["end"])
                    for span in spans or ()
                    if span
                }
                proposed = candidates.find_candidate_spans(text)
                rows = [
                    list(map(float, candidates.features(text, span)))
                    for span in proposed
                ]
                yield pa.record_batch(
                    [[key] * len(rows), rows, [span in true for span in proposed]],
                    layout,
                )

    texts = examples.select(
        F.xxhash64("text").alias("key"), text_or_empty().alias("text"), "spans"
    )
    described = workers.map_batches(
        texts, describe, "key bigint, features array<float>, label boolean"
    )
    sample = described.orderBy("key", "features").limit(max_candidates).toArrow()
    labels = sample["label"].to_numpy()
    held = sample["key"].to_numpy() % _CALIBRATION_SHARE == 0
    if not (labels[held].any() and labels[~held].any()):
        raise ValueError("the examples have too few spans to learn from")
    rows = pc.list_flatten(sample["features"]).to_numpy().reshape(len(labels), -1)
    trees = BoostedTrees.fit(rows[~held], labels[~held])
    scaling = fit_platt_scaling(trees.margins(rows[held]), labels[held])
    chances = SpanModel(trees, scaling, {}).probabilities(rows[held])
    kinds = rows[held, 0]
    thresholds = {
        kind: threshold_for_precision(
            chances[kinds == at], labels[held][kinds == at], precision
        )
        for at, kind in enumerate(PII_KINDS)
    }
    return SpanModel(trees, scaling, thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add to rows with a ``text`` its ``spans``, in order of start and kind.

    Well-formed values are always among them, marked ``certain``. The model adds the likeliest
    candidates that reach their kind's threshold and overlap no other span.

    A null or empty text has no spans. Every row is judged by itself. A column called ``spans`` is
    replaced, and others pass through. An empty table stays empty. A long text is searched whole, in linear
    time and a few times its size in memory.
    """
    workers.ship_package(docs.sparkSession)

    @F.arrow_udf(_SPANS_SCHEMA)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield workers.map_chunks(texts, lambda piece: _detect_spans(piece, model))

    # Marked non-deterministic so that each later use of the spans does not run it again.
    return docs.withColumn("spans", find.asNondeterministic()(text_or_empty()))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """As :func:`find_personal_data`, with each span in ``text`` replaced by its kind, as in ``<EMAIL>``.

    The spans refer to the text as it was. Overlapping spans become one mark, and null stays null.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_masked, texts.to_pylist(), spans.to_pylist()), pa.string())

    name = unique_column_name(docs, "_masked")
    found = detect_pii(docs, model).withColumn(name, masked("text", "spans"))
    return found.withColumn("text", F.col(name)).drop(name)


def _masked(text: str | None, spans: list[dict]) -> str | None:
    pieces, done = [], 0
    for span in spans:
        if span["start"] >= done:
            pieces += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return text and "".join(pieces) + text[done:]


def _detect_spans(texts: pa.Array, model: SpanModel) -> pa.Array:
    searched = pc.indices_nonzero(
        pc.match_substring_regex(texts, candidates.PREFILTER_PATTERN)
    ).to_pylist()
    contents = {at: texts[at].as_py() for at in searched}
    likely = {at: [] for at in searched}
    proposed = (
        (at, span)
        for at, text in contents.items()
        for span in candidates.find_candidate_spans(text)
    )
    for group in batched(proposed, _CANDIDATES_PER_PASS):
        rows = np.array(
            [candidates.features(contents[at], span) for at, span in group], np.float32
        )
        for (at, span), chance in zip(group, model.probabilities(rows).tolist()):
            if chance >= model.thresholds[span.kind]:
                likely[at].append((chance, span))
    found = {at: _select_spans(contents[at], likely[at]) for at in searched}
    return pa.array(
        (found.get(at, []) for at in range(len(texts))), pa.list_(_SPAN_ARROW_TYPE)
    )


def _select_spans(text: str, likely: list[tuple[float, Span]]) -> list[tuple]:
    chosen = {span: (1.0, True) for span in candidates.find_strict_spans(text)}
    taken = np.zeros(len(text), bool)
    for span in chosen:
        taken[span.start : span.end] = True
    for chance, span in sorted(likely, reverse=True):
        if not taken[span.start : span.end].any():
            taken[span.start : span.end] = True
            chosen[span] = (chance, False)
    return [
        (*span, *chosen[span]) for span in sorted(chosen, key=candidates.span_sort_key)
    ]
