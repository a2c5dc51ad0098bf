"""Collocation extraction: find frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from earshot.llm.phrase_counts import MEMORY_BYTES, phrase_counts
from earshot.operators.hot_keys import join_evenly
from earshot.operators.ordering import top_per_group
from earshot.scratch import materialize

_PHRASE = ["lang", "phrase"]


def score_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    nested_percent: int = 100,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Score the phrases in ``docs`` (lang, text) per language, returning lang, phrase, a, l, r, n and score.

    Candidates have 2 to ``max_words`` words and occur ``a`` >= ``min_count`` times among the language's ``n`` words.
    Each two-way split gives parts that occur ``l`` and ``r`` times, and scores floor(1000 * a * n / (l * r)) in exact
    arithmetic. The lowest-scoring split is used, with ties going to the earliest. A candidate is dropped if it is
    nested in a longer one that has at least ``nested_percent`` of its count.

    See ``phrase_counts`` for tokenization and the handling of nulls, duplicate rows and extra columns. Texts may be
    empty or of any length. A language without candidates produces no rows, and neither does empty input.
    """
    counts = phrase_counts(docs, max_words, min_count, memory_bytes)
    candidates = counts.filter("size >= 2")
    parts = candidates.selectExpr(
        *_PHRASE, "size", "f as a", "explode(sequence(1, size - 1)) as cut"
    ).selectExpr(
        *_PHRASE,
        "a",
        "cut",
        "stack(2, true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - size))"
        " as (is_first, part)",
    )
    splits = (
        join_evenly(
            parts, counts.selectExpr("lang", "phrase as part", "f"), ["lang", "part"]
        )
        .groupBy(*_PHRASE, "a", "cut")
        .agg(
            expr("max(f) filter (where is_first) as l"),
            expr("max(f) filter (where not is_first) as r"),
        )
    )
    word_totals = materialize(counts.filter("size = 0").selectExpr("lang", "f as n"))
    min_score_splits = (
        join_evenly(splits, word_totals, "lang", sketched=candidates)
        .withColumn(
            "score",
            expr("cast(a as decimal(19)) * n * 1000 div (cast(l as decimal(19)) * r)"),
        )
        .groupBy(*_PHRASE, "a", "n")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
    )
    # Checking one-word extensions is enough: a longer phrase is never more frequent than the extension it contains.
    nested = "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) as phrase"
    extensions = (
        counts.filter("size >= 3")
        .selectExpr("lang", nested, "f")
        .groupBy(*_PHRASE)
        .agg(F.max("f").alias("host"))
    )
    non_nested = min_score_splits.join(extensions, _PHRASE, "left").filter(
        f"host is null or 100 * host < {int(nested_percent)} * a"
    )
    return materialize(
        non_nested.select(*_PHRASE, "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top collocations per language by score (desc), count (desc) and phrase, with a 1-based ``rank``."""
    ranked = top_per_group(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], limit, "rank"
    )
    return ranked.select(
        "lang", col("rank").cast("bigint"), *scored.drop("lang").columns
    )
