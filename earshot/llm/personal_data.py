"""Detect personal data (PII) with regexes and bootstrapped context patterns, using only built-in Spark functions.

A single pass over the texts extracts candidate mentions: runs of letters, digits and punctuation that contain a digit,
an at sign or an underscore. Every base regex match lies within a mention. Mentions with such a match are the seeds,
and the words around each mention form lexical patterns such as ``call me _``. Bootstrapping then finds mentions in the
same contexts as the seeds, e.g. a phone number without its country code or an email address without its at sign.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    forall,
    get,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from earshot.llm.bootstrapping import BootstrapConfig, BootstrapResult
from earshot.llm.expressions import let, prefix_sums, stretch
from earshot.operators.hot_keys import join_evenly
from earshot.scratch import materialize


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def passes_luhn(digits: Column) -> Column:
        terms = transform(split(reverse(digits), "").cast("array<int>"), luhn_term)
        return length(digits).between(16, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_digits(value), passes_luhn)


# The regex and match validator for each kind of PII. Possessive quantifiers and lookbehinds do not affect the matches;
# they keep matching linear-time and prevent stack overflows on long inputs.
BASE_PATTERNS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(8, 15),
    ),
}

# Matches a mention. It may include spaces and parentheses between digits, and start with a parenthesised area code.
_MENTION = (
    r"(?<![A-Za-z0-9._%+@-])(?:\((?=[0-9]++\)[ .-]*+[0-9]))?[A-Za-z.%+-]*+(?=[0-9@_])"
    r"(?:[0-9][ ().-]*+(?=[0-9])|[A-Za-z0-9._%+@-])++"
)
_MENTION_HINT = "[0-9@_]"
# The shortest possible base regex match is five characters long.
_MIN_LENGTH = 5
_TRIM_CHARS = ".-"

# Context windows for lexical patterns, as (words before, words after), taken from _CONTEXT_CHARS characters per side.
_CONTEXTS = ((1, 0), (2, 0), (1, 1), (0, 2))
_CONTEXT_CHARS = 64
_WORD = r"[\p{L}\p{M}]+"

_SPANS = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class PersonalData:
    """The materialised mentions of a corpus and the result of bootstrapping from them."""

    mentions: DataFrame
    learnt: BootstrapResult

    def spans(self) -> DataFrame:
        """Return the doc_id and ``spans`` (is_inferred, kind, start, end, confidence) of each row in the corpus.

        Offsets are in code points and ends are exclusive. Regex spans come first, sorted by kind in ``BASE_PATTERNS``
        order and then by start; different kinds may overlap. Inferred spans follow, sorted by start, and never overlap
        another span.
        """

        def make_span(
            order: Column, is_inferred: bool, span: Column, confidence: Column
        ) -> Column:
            content = struct(
                lit(is_inferred).alias("is_inferred"),
                *_fields(span),
                confidence.alias("confidence")
            )
            return struct(
                order.alias("order"),
                span.start.alias("start"),
                content.alias("content"),
            )

        kinds = lit(list(BASE_PATTERNS))
        base_spans = transform(
            "base",
            lambda s: make_span(array_position(kinds, s.kind), False, s, lit(1.0)),
        )
        inferred_span = make_span(
            size(kinds) + 1, True, struct("kind", "start", "end"), col("confidence")
        )
        exploded = self.mentions.select(
            "row_no", "doc_id", explode_outer(base_spans).alias("span")
        )
        all_spans = exploded.union(
            self._inferred().select("row_no", "doc_id", inferred_span)
        )
        doc_spans = all_spans.groupBy("row_no", "doc_id").agg(
            sort_array(collect_list("span")).alias("spans")
        )
        return doc_spans.select("doc_id", col("spans.content").alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each mention containing PII in the scanned ``docs`` with a placeholder such as [EMAIL].

        All rows are preserved. Other columns and null texts are unchanged.
        """
        span_cols = ["struct(doc_id, text_hash) as key", "start", "end"]
        base_mentions = self.mentions.filter("size(base) > 0").selectExpr(
            *span_cols, "base[0].kind as kind"
        )
        grouped = base_mentions.union(
            self._inferred().selectExpr(*span_cols, "kind")
        ).groupBy("key")
        spans = materialize(
            grouped.agg(
                sort_array(collect_set(struct("start", "end", "kind"))).alias("marks")
            )
        )
        join_key = struct("doc_id", xxhash64("text").alias("text_hash"))
        joined = docs.select(join_key.alias("key"), struct("*").alias("doc")).join(
            spans, "key", "left"
        )
        text = when(isnull("marks"), col("doc.text")).otherwise(
            let(split("doc.text", ""), _redact_spans)
        )
        return joined.select(col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )

    def _inferred(self) -> DataFrame:
        return join_evenly(
            self.mentions.filter("size(base) = 0").drop("patterns"),
            self.learnt.instances,
            "instance",
        )


def find_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> PersonalData:
    """Scan the full ``text`` of each row in ``docs`` (doc_id, text) and bootstrap patterns from all mentions.

    ``known_values`` (kind, value) adds seeds of any kind, such as customer numbers; their mentions are reported as
    inferred, with confidence 1. Null and empty texts have no spans. Every row is scanned and reported, including
    duplicates and rows with a null id. Other columns are ignored, and empty input yields no rows.
    """
    text = col("text")
    value = col("value")
    origin = col("origin")
    trim_chars = lit(_TRIM_CHARS)
    keyed = docs.selectExpr(
        "monotonically_increasing_id() as row_no",
        "doc_id",
        "xxhash64(text) as text_hash",
        "text",
    )
    candidates = keyed.select(
        "*", inline_outer(when(text.rlike(_MENTION_HINT), _extract_mentions(text)))
    )
    mentions = materialize(
        candidates.select(
            "row_no",
            "doc_id",
            "text_hash",
            _normalize_instance(value).alias("instance"),
            (origin + length(value) - length(ltrim(value, trim_chars))).alias("start"),
            (origin + length(rtrim(value, trim_chars))).alias("end"),
            when(value.isNotNull(), _find_base_spans(value, origin)).alias("base"),
            _lexical_patterns(col("before"), col("after")).alias("patterns"),
        )
    )
    cooccurrences = mentions.select(explode("patterns").alias("pattern"), "instance")
    seeds = mentions.selectExpr("instance", "get(base, 0).kind as kind")
    if known_values is None:
        return PersonalData(mentions, config.learn(cooccurrences, seeds))
    known_seeds = known_values.select(
        _normalize_instance(col("value")).alias("instance"), "kind"
    ).dropna()
    known_instances = known_seeds.groupBy("instance").agg(
        F.min("kind").alias("kind"), lit(1.0).alias("confidence")
    )
    patterns, instances = config.learn(cooccurrences, seeds.union(known_seeds))
    return PersonalData(
        mentions,
        BootstrapResult(patterns, materialize(instances.unionByName(known_instances))),
    )


def _normalize_instance(value: Column) -> Column:
    return lower(btrim(value, lit(_TRIM_CHARS)))


def _fields(span: Column) -> list[Column]:
    return [span[name].alias(name) for name in ("kind", "start", "end")]


def _matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, value), with the gaps ``before`` and ``after`` each."""

    def with_offsets(values: Column, gaps: Column) -> Column:
        def make_match(end: Column, index: Column) -> Column:
            context = gaps[index].alias("before"), gaps[index + 1].alias("after")
            return struct(
                (end - length(values[index])).alias("start"),
                values[index].alias("value"),
                *context
            )

        return transform(
            prefix_sums(transform(values, lambda v, i: length(gaps[i]) + length(v))),
            make_match,
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda values: let(
            split(text, pattern), lambda gaps: with_offsets(values, gaps)
        ),
    )


def _extract_mentions(text: Column) -> Column:
    """Extract mentions as (origin, value), with the context words ``before`` and ``after`` each, nearest first."""

    def tokenize(
        substring_fn: Callable[[Column, Column], Column], gap: Column
    ) -> Column:
        return regexp_extract_all(
            lower(substring_fn(gap, lit(_CONTEXT_CHARS))), lit(_WORD), 0
        )

    def with_context(match: Column) -> Column:
        words = reverse(tokenize(right, match.before)).alias("before"), tokenize(
            left, match.after
        ).alias("after")
        return struct(match.start.alias("origin"), match.value.alias("value"), *words)

    candidates = F.filter(
        _matches(text, _MENTION), lambda match: length(match.value) >= _MIN_LENGTH
    )
    return transform(candidates, with_context)


def _find_base_spans(value: Column, start: Column) -> Column:
    """Return the valid base regex matches in a mention, ordered by kind, with offsets into the full text."""

    def find_spans(
        kind: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        def to_span(match: Column) -> Column:
            return struct(
                lit(kind),
                start + match.start,
                start + match.start + length(match.value),
            )

        valid = F.filter(_matches(value, pattern), lambda match: is_valid(match.value))
        return when(
            value.rlike(pattern), transform(valid, to_span).cast(_SPANS)
        ).otherwise(array().cast(_SPANS))

    return concat(*[find_spans(kind, *rule) for kind, rule in BASE_PATTERNS.items()])


def _lexical_patterns(before: Column, after: Column) -> Column:
    """Build a pattern for each context window that has enough words, replacing the mention with an underscore."""

    def build_pattern(n_before: int, n_after: int) -> Column:
        words = [
            *[before[i] for i in reversed(range(n_before))],
            lit("_"),
            *[after[i] for i in range(n_after)],
        ]
        return when(
            (size(before) >= n_before) & (size(after) >= n_after),
            concat_ws(" ", *words),
        )

    return array_compact(array(*[build_pattern(*context) for context in _CONTEXTS]))


def _redact_spans(letters: Column) -> Column:
    """Rebuild a text from its characters, with placeholders for the sorted, disjoint spans in the ``marks`` column."""

    def redact_segment(index: Column) -> Column:
        span = get("marks", index)
        start = coalesce(get("marks", index - 1).end, lit(0))
        end = coalesce(span.start, size(letters))
        preceding_text = when(
            start < end, array_join(stretch(letters, start, end - 1), "")
        )
        return concat_ws(
            "", preceding_text, concat(lit("["), upper(span.kind), lit("]"))
        )

    return array_join(transform(sequence(lit(0), size("marks")), redact_segment), "")
