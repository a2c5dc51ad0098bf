"""Credential formats inferred from labelled examples, and the background models they are scored against."""

import re
import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    regexp_count,
    regexp_extract,
    struct,
)

from earshot.functions.draws import uniform
from earshot.llm.automata import (
    ALPHABET,
    END,
    OTHER,
    SYMBOLS,
    Automaton,
    infer_automaton,
    encode_symbols,
)
from earshot.llm.tokens import iter_slices
from earshot.llm.totals import Batches, sum_over_tasks
from earshot.scratch import materialize
from earshot.session import run_concurrently

_PLAIN = re.escape(ALPHABET)
# Delimited or camelCase words with an optional short numeric suffix: identifiers, placeholders, user-chosen passwords.
_WORDS = r"\A(?:[A-Z]?[a-z]{2,15}+(?![a-z])|[A-Z]{2,15}+(?![A-Za-z])|[^A-Za-z0-9])*+[0-9]{0,4}\z"
# Minimum number of examples needed to infer a format, so that a single outlier cannot affect the scan.
_MIN_EXAMPLES = 5
# Approximate character budget per allowed example. Formats with long values are fitted on fewer examples.
_CHARS_PER_EXAMPLE = 256

# Background automaton states: one for the start or an out-of-alphabet character, and one per character class below.
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/_=-")
_CLASS_OF = [
    *(class_id for class_id, chars in enumerate(_CLASSES, 1) for _ in chars),
    0,
    0,
]
_TRANSITIONS = [_CLASS_OF] * (1 + len(_CLASSES))
# Transition probabilities between these states for source code identifiers, in percent.
_NAME_PERCENT = np.array(
    [
        (1, 20, 50, 25, 4),
        (20, 60, 7, 6, 7),
        (10, 2, 77, 5, 6),
        (6, 4, 50, 35, 5),
        (3, 12, 60, 20, 5),
    ]
)


class KeyFormat(NamedTuple):
    """An automaton and the shape of its candidates: segment count, separators (``marks``) and byte length range."""

    automaton: Automaton
    parts: int
    marks: frozenset[str]
    shortest: int
    longest: int


def infer_formats(
    labelled: DataFrame, max_formats: int, max_examples: int, seed: int
) -> list[KeyFormat]:
    """Fit a format to a random sample of each of the largest credential families in ``labelled`` (kind, value).

    Values in a family have the same kind and segment count, and lengths within a factor of two. Values made of words
    are excluded because their grammar would match any identifier.
    """
    trimmed = regexp_extract("value", f"(?s)[{_PLAIN}](?:.*[{_PLAIN}])?", 0).alias(
        "value"
    )
    family = struct(
        "kind", regexp_count("value", lit(f"[{_PLAIN}]+")).alias("parts"), col("octave")
    )
    values = (
        labelled.select("kind", trimmed).filter(~col("value").rlike(_WORDS)).distinct()
    )
    with_length = values.selectExpr(
        "*",
        "octet_length(value) as length",
        "floor(log2(octet_length(value))) as octave",
    )
    examples = materialize(
        with_length.select(family.alias("family"), "value", "length")
    )
    families = examples.groupBy("family").agg(
        count("*").alias("size"), F.min("length"), F.max("length")
    )
    top_families = (
        families.filter(col("size") >= _MIN_EXAMPLES)
        .orderBy(desc("size"), "family")
        .take(max_formats)
    )

    def fit_format(key: Row, size: int, min_length: int, max_length: int) -> KeyFormat:
        n_samples = min(
            max_examples, max_examples * _CHARS_PER_EXAMPLE // max_length + 1
        )
        members = examples.filter(
            col("family")
            == struct(*map(lit, key)).cast(examples.schema["family"].dataType)
        )
        # Downsample before sorting, so the tasks together emit little more than the requested sample.
        rand = uniform("credentials", seed, "value")
        sample = [
            row.value
            for row in members.filter(rand * size < 2 * n_samples + 20)
            .orderBy(rand, "value")
            .take(n_samples)
        ]
        separators = frozenset("".join(sample)) - set(ALPHABET)
        return KeyFormat(
            infer_automaton(sample),
            key.parts,
            separators,
            3 * min_length // 4,
            2 * max_length,
        )

    return run_concurrently(
        labelled.sparkSession, *[partial(fit_format, *row) for row in top_families]
    )


def fit_background_automata(docs: DataFrame) -> list[Automaton]:
    """Return one automaton fitted to the ``text`` column and one for code identifiers, which a prose corpus lacks.

    Both condition only on the previous character's class, so they cannot learn a credential prefix.
    """

    def count_transitions(batches: Batches) -> np.ndarray:
        counts = np.zeros(len(_TRANSITIONS) * SYMBOLS)
        row_offsets = SYMBOLS * np.array(_CLASS_OF, np.int16)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                symbols = encode_symbols(
                    b"\n".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
                )
                counts += np.bincount(
                    row_offsets[symbols[:-1]] + symbols[1:], minlength=len(counts)
                )
        return counts

    counts = sum_over_tasks(
        docs.select("text"), count_transitions, len(_TRANSITIONS) * SYMBOLS
    ).reshape(-1, SYMBOLS)
    # The character after a segment either ends the string or is a separator, so split its count between the two.
    counts[:, END] = counts[:, OTHER] = counts[:, OTHER] / 2
    identifier_counts = 100 * (_NAME_PERCENT / np.bincount(_CLASS_OF))[:, _CLASS_OF]
    return [
        Automaton.from_counts(_TRANSITIONS, counts),
        Automaton.from_counts(_TRANSITIONS, identifier_counts),
    ]
