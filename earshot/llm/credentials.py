"""Secret detection and redaction, using fixed patterns and grammars inferred from labelled credentials.

Any string with the shape of an inferred format is a candidate. It is flagged as a secret if it is far more likely
under that format's automaton than under the background automata. This detects keys in a known format even without
context such as ``token =``. Distinct strings are scored together, once per slice of a few megabytes of text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from earshot.functions.draws import SEED
from earshot.llm.automata import ALPHABET, Automaton, encode_symbols
from earshot.llm.key_formats import KeyFormat, infer_formats, fit_background_automata
from earshot.llm.tokens import iter_slices, substrings, token_spans
from earshot.llm.totals import Batches
from earshot.scratch import materialize

# Fixed patterns, as kind -> (regex, capture group of the secret, minimum secret length).
BASE_PATTERNS = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
INFERRED = "inferred"
PLACEHOLDER = "[SECRET]"

_PLAIN_BYTES = bytes(chr(byte) in ALPHABET for byte in range(256))
_SLICE_BYTES = 2 << 20
# Prefilter: every fixed-pattern match contains a match of this regex, which Arrow evaluates far faster than Python.
_BASE_HINT = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}"

_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A half-open range [start, end) of a text, in code points."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """A scanner holding credential formats, background automata and the log-likelihood ratio threshold in bits.

    Both public methods return column expressions over whole texts: they need no shuffle and do not affect other
    columns or duplicate rows. Runtime is linear in text length, even for a single run of dot-separated segments.
    """

    formats: list[KeyFormat]
    ordinary: list[Automaton]
    min_bits: float

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return all secrets as an array of (kind, start, end), which is empty for null or empty text.

        Spans are sorted by start, with ties in ``BASE_PATTERNS`` order and ``INFERRED`` last. Spans of different
        kinds may overlap; overlapping inferred spans are merged. An assignment's span covers its value or, with
        ``whole_matches``, everything from the name to the end of the value.
        """

        @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
        def secret_spans(texts: pa.Array) -> pa.Array:
            spans_by_row = {
                row: spans for row, _, spans in self._scan(texts, whole_matches)
            }
            return pa.array(
                [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS
            )

        return secret_spans(text)

    def redact(self, text: Column | str) -> Column:
        """Replace each secret, or group of overlapping secrets, with a placeholder. Nulls are preserved."""

        @arrow_udf("string")
        def redacted_if_changed(texts: pa.Array) -> pa.Array:
            redacted = {
                row: _replace(content, spans)
                for row, content, spans in self._scan(texts)
                if spans
            }
            return pa.array(map(redacted.get, range(len(texts))), pa.string())

        return coalesce(redacted_if_changed(text), text)

    def _scan(
        self, texts: pa.Array, whole_matches: bool = False
    ) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield (row index, text, spans) for each text that may contain a secret."""
        row_offset = 0
        for chunk in iter_slices(texts, _SLICE_BYTES):
            key_spans = self._keys(chunk)
            for row in {
                *pc.indices_nonzero(
                    pc.match_substring_regex(chunk, _BASE_HINT)
                ).to_pylist(),
                *key_spans,
            }:
                base_spans = find_base_spans(text := chunk[row].as_py())
                inferred = (
                    _merge_spans(_uncovered_spans(text, key_spans[row], base_spans))
                    if row in key_spans
                    else []
                )
                reported = (
                    find_base_spans(text, whole_matches)
                    if whole_matches and base_spans
                    else base_spans
                )
                yield row_offset + row, text, sorted(
                    reported + inferred, key=lambda span: span.start
                )
            row_offset += len(chunk)

    def _keys(self, texts: pa.Array) -> dict[int, list[np.ndarray]]:
        """Return the start and end byte offsets of keys matching an inferred format, grouped by row index."""
        spans_by_row = defaultdict(list)
        key_chars = set(ALPHABET).union(*[fmt.marks for fmt in self.formats])
        byte_classes = bytes(
            chr(byte) in key_chars if byte < 128 else not max(key_chars).isascii()
            for byte in range(256)
        )
        data, starts, ends, _ = token_spans(texts, byte_classes)
        is_long = ends - starts >= min(
            (fmt.shortest for fmt in self.formats), default=np.inf
        )
        if is_long.any():
            starts, tokens = (
                starts[is_long],
                substrings(data, starts[is_long], ends[is_long]).dictionary_encode(),
            )
            spans_by_token = self._keys_within(tokens.dictionary)
            token_ids = tokens.indices.to_numpy()
            text_starts = np.append(0, np.cumsum(pc.binary_length(texts)))
            has_key = np.isin(token_ids, [*spans_by_token])
            for start, token_id in zip(starts[has_key], token_ids[has_key].tolist()):
                row = int(text_starts.searchsorted(start, "right")) - 1
                spans_by_row[row] += [
                    span + start - text_starts[row] for span in spans_by_token[token_id]
                ]
        return spans_by_row

    def _keys_within(self, tokens: pa.Array) -> dict[int, list[np.ndarray]]:
        """Find key offsets per distinct token. A separator may not be part of a key, so try every segment window."""
        data, starts, ends, counts = token_spans(tokens, _PLAIN_BYTES)
        symbols = encode_symbols(data)
        token_ids = np.repeat(np.arange(len(tokens)), counts)
        spans_by_token = defaultdict(list)
        token_starts = np.append(0, np.cumsum(pc.binary_length(tokens)))
        for automaton, n_segments, _, min_length, max_length in self.formats:
            last_idx = np.arange(n_segments - 1, len(starts))
            first_idx = last_idx - (n_segments - 1)
            lengths = ends[last_idx] - starts[first_idx]
            is_candidate = (
                (token_ids[first_idx] == token_ids[last_idx])
                & (lengths >= min_length)
                & (lengths <= max_length)
            )
            spans = np.stack(
                [starts[first_idx[is_candidate]], ends[last_idx[is_candidate]]]
            )
            background_bits = np.min(
                [model.surprises(symbols, *spans) for model in self.ordinary], axis=0
            )
            is_key = (
                background_bits - automaton.surprises(symbols, *spans) >= self.min_bits
            )
            for token_id, span in zip(
                token_ids[first_idx[is_candidate][is_key]].tolist(), spans.T[is_key]
            ):
                spans_by_token[token_id].append(span - token_starts[token_id])
        return spans_by_token


def fit_scanner(
    docs: DataFrame,
    known_secrets: DataFrame | None = None,
    max_formats: int = 64,
    max_examples: int = 500,
    min_bits: float = 12.0,
    seed: int = SEED,
) -> SecretScanner:
    """Infer credential formats and fit the background automata from the ``text`` column.

    The training data is the fixed-pattern matches, labelled by kind, plus any ``known_secrets`` (kind, value) of any
    length. At most ``max_examples`` distinct values are sampled from each of the ``max_formats`` largest families
    (see ``infer_formats``). Null texts, kinds and values are ignored. With too few examples, as for empty input,
    the scanner uses only the fixed patterns.
    """

    def extract_secrets(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                {"kind": span.kind, "value": text[span.start : span.end]}
                for text in batch["text"]
                .filter(pc.match_substring_regex(batch["text"], _BASE_HINT))
                .to_pylist()
                for span in find_base_spans(text)
            ]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("kind", pa.string()), ("value", pa.string())])
            )

    matches = materialize(
        docs.select("text").mapInArrow(extract_secrets, "kind string, value string")
    )
    # Hex digits are case-insensitive, so each hex key is also an example of the uppercase format.
    uppercase_hex = matches.filter("kind = 'hex'").selectExpr(
        "'HEX' as kind", "upper(value) as value"
    )
    labelled = matches.unionByName(uppercase_hex)
    if known_secrets is not None:
        labelled = labelled.unionByName(known_secrets.select("kind", "value").dropna())
    return SecretScanner(
        infer_formats(labelled, max_formats, max_examples, seed),
        fit_background_automata(docs),
        min_bits,
    )


def find_base_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each fixed pattern's leftmost non-overlapping matches that meet its minimum length, in pattern order."""
    return [
        Span(kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if match.end(group) - match.start(group) >= min_length
    ]


def _uncovered_spans(
    text: str, byte_spans: list[np.ndarray], base_spans: list[Span]
) -> list[Span]:
    """Convert byte offsets to code point spans, dropping those fully covered by fixed-pattern matches."""
    char_starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    is_covered = np.zeros(len(text), bool)
    for span in base_spans:
        is_covered[span.start : span.end] = True
    spans = (
        Span(INFERRED, *bounds)
        for bounds in char_starts.searchsorted(byte_spans).tolist()
    )
    return [span for span in spans if not is_covered[span.start : span.end].all()]


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged = []
    for span in sorted(spans):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _replace(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], PLACEHOLDER]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
