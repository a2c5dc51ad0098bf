"""Dictionary-based word segmentation for text written without spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from earshot.functions.text import terms, words
from earshot.operators.hot_keys import join_evenly
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import get_parallelism

# A short prefix at each position is used to look up candidate word lengths. For each length, the lexicon is joined on
# the full substring, capped at the window size; the rare longer words are verified afterwards.
_KEY_LETTERS, _WINDOW_LETTERS = 3, 16

# Number of characters segmented per task, and number of window start positions per text chunk.
_TASK_LETTERS, _PIECE_PLACES = 2_000_000, 32

# Matches an out-of-vocabulary token: a run of Han characters, of other letters, or of digits.
_UNKNOWN_WORD = r"\p{IsHan}+|[\p{L}\p{M}&&[^\p{IsHan}]]+|[0-9]+"


def segment(texts: DataFrame, text: str, word_counts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its ``words``, using the frequency ``n`` of each ``token`` in spaced text.

    The other columns must form a unique key. Every possible word start is joined to the lexicon, which may be of
    any size. The word sequence that covers the most characters is chosen, with ties broken by fewest words and then
    by highest likelihood. Matching is case-sensitive. Whitespace and commas are always delimiters.
    Out-of-vocabulary spans are split only where the script changes.
    """
    key = [column for column in texts.columns if column != text]
    n_chars = texts.agg(zeroifnull(F.sum(F.length(text)))).first()[0]
    n_partitions = max(
        1 + n_chars // _TASK_LETTERS, get_parallelism(texts.sparkSession)
    )
    cleaned = texts.repartition(n_partitions, *key).select(
        *key, array_join(terms(text), " ").alias("text")
    )
    is_full_match = f"word.size <= {_WINDOW_LETTERS} or word.hash = xxhash64(slice(letters, word.start + 1, word.size))"
    verified_words = expr(f"filter(coalesce(found, array()), word -> {is_full_match})")
    return (
        cleaned.join(_find_candidate_words(cleaned, key, word_counts), key, "left")
        .withColumn("letters", split("text", ""))
        .withColumn("cuts", _find_word_boundaries(verified_words, F.length("text")))
        .select(*key, words(_insert_spaces(col("letters"), col("cuts"))).alias("words"))
    )


def _find_candidate_words(
    texts: DataFrame, key: list[str], word_counts: DataFrame
) -> DataFrame:
    """Collect each text's candidate words into ``found``, sorted by start, with their log frequency as ``weight``."""
    counts = (
        word_counts.filter("token != ''").groupBy("token").agg(F.sum("n").alias("n"))
    )
    lexicon, prefix_lengths = materialize_with_aggregates(
        counts.selectExpr(
            f"left(token, {_KEY_LETTERS}) as head",
            f"left(token, {_WINDOW_LETTERS}) as opening",
            "length(token) as size",
            "ln(n) as weight",
            "xxhash64(split(token, '')) as hash",
        ),
        "collect_set(length(head))",
    )
    prefixes = array_distinct(
        array(*[left("window", lit(size)) for size in prefix_lengths or [1]])
    )
    lengths_by_prefix = materialize(
        lexicon.groupBy("head").agg(collect_set(F.length("opening")).alias("lengths"))
    )
    substrings = (
        join_evenly(
            _build_text_windows(texts, key).withColumn("head", explode(prefixes)),
            lengths_by_prefix,
            "head",
        )
        .selectExpr(*key, "start", "window", "explode(lengths) as n")
        .filter("n <= length(window)")
        .selectExpr(*key, "start", "left(window, n) as opening")
    )
    return (
        join_evenly(materialize(substrings), lexicon.drop("head"), "opening")
        .groupBy(*key)
        .agg(
            expr("sort_array(collect_list(struct(start, size, weight, hash))) as found")
        )
    )


def _build_text_windows(texts: DataFrame, key: list[str]) -> DataFrame:
    """Return the sliding character ``window`` at each ``start`` offset of each text.

    Windows are taken from short chunks because ``substr`` scans from the beginning of the string.
    """
    chunk_expr = f"array_join(slice(letters, first + 1, {_PIECE_PLACES + _WINDOW_LETTERS - 1}), '')"
    chunks_expr = f"transform(sequence(0, size(letters) - 1, {_PIECE_PLACES}), first -> {chunk_expr})"
    offsets_expr = (
        f"explode(sequence(0, least(length(piece), {_PIECE_PLACES}) - 1)) as k"
    )
    return (
        texts.filter("text != ''")
        .withColumn("letters", split("text", ""))
        .selectExpr(*key, f"posexplode({chunks_expr}) as (piece_no, piece)")
        .selectExpr("*", offsets_expr)
        .selectExpr(
            *key,
            f"piece_no * {_PIECE_PLACES} + k start",
            f"substr(piece, k + 1, {_WINDOW_LETTERS}) window",
        )
    )


def _find_word_boundaries(candidates: Column, length: Column) -> Column:
    """Return the boundary offsets: 0, the start and end of each word on the Viterbi path, and the text length.

    At each word, paths that end at or before its start are pruned to the best one. Paths that end later are kept.
    """

    def build_path(*values: Column) -> Column:
        field_names = "covered", "brevity", "weight", "end", "cuts"
        return struct(*[value.alias(name) for value, name in zip(values, field_names)])

    def update_paths(paths: Column, word: Column) -> Column:
        def extend_path(best_path: Column) -> Column:
            end = word.start + word.size
            score = (
                best_path.covered + word.size,
                best_path.brevity - 1,
                best_path.weight + word.weight,
            )
            return array(
                best_path,
                build_path(
                    *score, end, concat_ws(" ", best_path.cuts, word.start, end)
                ),
            )

        best_predecessor = array(
            array_max(F.filter(paths, lambda path: path.end <= word.start))
        )
        return concat(
            F.filter(paths, lambda path: path.end > word.start),
            transform(best_predecessor, extend_path)[0],
        )

    # Boundaries are accumulated in a string, which Spark copies much faster than an array.
    best_path = array_max(
        aggregate(
            candidates, array(build_path(*map(lit, [0, 0, 0.0, 0, "0"]))), update_paths
        )
    )
    return split(concat_ws(" ", best_path.cuts, length), " ").cast("array<int>")


def _insert_spaces(chars: Column, boundaries: Column) -> Column:
    def extract_span(end: Column, index: Column) -> Column:
        span = array_join(
            F.slice(chars, boundaries[index] + 1, end - boundaries[index]), ""
        )
        return when(
            index % 2 == 0, regexp_replace(span, _UNKNOWN_WORD, " $0 ")
        ).otherwise(span)

    return array_join(
        transform(F.slice(boundaries, 2, F.size(boundaries)), extract_span), " "
    )
