"""Generate labelled examples by inserting synthetic PII and hard negatives into unlabelled corpus text."""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.frames import broadcast_if_small, sample_by_hash, text_or_empty
from tidings.llm.pii.candidates import (
    CARD,
    EMAIL,
    IP,
    PHONE,
    PREFILTER_PATTERN,
    extract_digits,
    passes_luhn,
)

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

_CARD_FORMATS = (
    "C###############|C### #### #### ####|C###-####-####-####|C###.####.####.####|3### ###### #####"
    "|C###  ####  ####  ####"
)

# Sentinel kind for non-PII numbers that are formatted like cards but get no computed Luhn check digit.
_NON_PII_KIND = ""

# Each entry is (kind, formats, context prefixes); a kind of None marks a hard negative. Placeholders:
# # is a digit, N a digit from 2 to 9, H up to four hex digits, O an octet, W a word, C a card's first
# digit, Y a year, M a month and D a day. An empty prefix means the value can appear without one.
_VALUE_TEMPLATES = (
    (
        EMAIL,
        "W@W.com|W.W@W.example|W##@W.W.org|W [at] W [dot] com|W(at)W(dot)net|W at W dot org|W @ W.com"
        "|W[at]W.de|Wé@W.fr|W{at}W.W.com",
        "||e-mail:|write to|contact|reach me:",
    ),
    (
        IP,
        "O.O.O.O|O[.]O[.]O[.]O|O dot O dot O dot O|2001:H:H:H:H:H:H:H|2a0#:H::H|fe80::H:H:H",
        "||IP|host|login from|client address",
    ),
    (CARD, _CARD_FORMATS, "||card|Visa|credit card no.|paid with"),
    (
        _NON_PII_KIND,
        f"{_CARD_FORMATS}|{_CARD_FORMATS.replace('C', '#')}",
        "|||order|serial",
    ),
    (
        PHONE,
        "(N##) N##-####|N##-N##-####|N##.N##.####|+1 (N##) N##-####|+N# ## #### ####|+N##########"
        "|0N ## ## ## ##|0N# #### ####|0N##/#######|1-800-N##-####|(0N#) #### ####",
        "||tel.|call|phone:|fax",
    ),
    (
        PHONE,
        "N#########|N##-####|N## N## ####|N## ### ###|0N########|N # # # # # # # # #",
        "tel.|call|phone:|mobile|dial|Telefon",
    ),
    (None, "#.#.#.#|#.##.#.###|##.#.####.#", "version|release|v|section|build"),
    (
        None,
        "Y-M-D|D.M.Y|M/D/Y|Y-M-D M:D:D|M:D:D|Y-Y|Y Y Y|YMD",
        "||on|date|since|until",
    ),
    (
        None,
        "N#########|N######|978-#-###-#####-#|C###############|####-######|N##-N##-####|N###########"
        "|#### #### #### ####",
        "order|invoice|ISBN|serial|tracking id|ref",
    ),
    (
        None,
        "N ### ###|N.###.###|N###.####|0.########|## ## ## ## ##|# # # # # # # #|###.###.###.###"
        "|N#########|N######|1############|N## ### ###|N##-####",
        "|||total|price|scores",
    ),
    (
        None,
        "W@2x.png|W@#.#.#|meet @ #.##|H#######H|W#########|W::W#|#########W|W=H#######HH",
        "|",
    ),
)
_VALUES_PER_TEXT = 3
_CONTEXT_WORDS = 12


def generate_synthetic_examples(
    docs: DataFrame, n_texts: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``n_texts`` rows matching ``EXAMPLES_SCHEMA`` from random excerpts of up to as many documents.

    Words that could be part of real PII are removed from the excerpts, so the span labels are complete.
    """
    sampled_ids = sample_by_hash(
        docs.select("doc_id"), F.xxhash64(F.lit(seed), "doc_id"), n_texts
    )
    texts = docs.join(
        broadcast_if_small(sampled_ids, n_texts), "doc_id", "left_semi"
    ).select(text_or_empty().alias("text"))

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in workers.limit_batch_bytes(batches):
            yield pa.record_batch(
                {
                    "text": [
                        _sample_excerpt(text, seed)
                        for text in batch["text"].to_pylist()
                    ]
                }
            )

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        excerpts = sorted(
            text for batch in batches for text in batch["text"].to_pylist()
        )
        rng = random.Random(seed)
        rows = [
            _generate_example(excerpts[i % len(excerpts)], rng) for i in range(n_texts)
        ]
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    # Add a blank row so that a task runs to generate the examples even if the corpus is empty.
    blank_row = docs.sparkSession.range(0, 1, 1, 1).select(F.lit(""))
    sample = (
        workers.map_batches(texts, extract_excerpts, "text string")
        .orderBy(F.xxhash64("text"))
        .limit(n_texts)
    )
    return workers.map_batches(
        sample.union(blank_row).coalesce(1), generate_examples, EXAMPLES_SCHEMA
    )


def _sample_excerpt(text: str, seed: int) -> str:
    """Return a random excerpt of ``text`` with at most as many words as one example can use."""
    words = text.split()
    n_words = _VALUES_PER_TEXT * _CONTEXT_WORDS
    start = random.Random(f"{seed} {text}").randint(0, max(len(words) - n_words, 0))
    return " ".join(words[start : start + n_words])


def _generate_example(excerpt: str, rng: random.Random) -> dict:
    words = [
        word for word in excerpt.split() if not re.search(PREFILTER_PATTERN, word)
    ] or ["and"]
    text, spans = "", []
    for _ in range(_VALUES_PER_TEXT):
        start = rng.randrange(len(words))
        kind, formats, prefixes = rng.choice(_VALUE_TEMPLATES)
        text += " ".join(
            [
                *words[start : start + rng.randint(1, _CONTEXT_WORDS)],
                rng.choice(prefixes.split("|")),
            ]
        )
        text = text.rstrip() + " "
        value = _fill_template(rng.choice(formats.split("|")), kind, rng)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice([" ", " ", ". ", ", ", ".\n"])
    return {"text": text, "spans": spans}


def _fill_template(template: str, kind: str | None, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randint(2, 9),
        "C": lambda: rng.randint(4, 6),
        "O": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        "Y": lambda: rng.randint(1950, 2039),
        "M": lambda: f"{rng.randint(1, 12):02d}",
        "D": lambda: f"{rng.randint(1, 28):02d}",
    }
    value = "".join(
        str(generators[char]()) if char in generators else char for char in template
    )
    if kind != CARD:
        return value
    return next(
        card
        for digit in string.digits
        if passes_luhn(extract_digits(card := value[:-1] + digit))
    )
