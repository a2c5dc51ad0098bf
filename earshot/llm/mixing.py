"""Weighted source mixing by Pareto order sampling (Rosén, 1997), using only built-in Spark functions.

Each document first gets one guaranteed copy for every time its whole source fits in the target. To fill the remainder,
documents are ranked by random odds divided by their inclusion odds, and those ranked first get one extra copy. The
sample size is fixed in words, so a source deviates from its target by at most half of the document at the cutoff.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from earshot.functions.draws import SEED, uniform
from earshot.operators.hot_keys import join_evenly
from earshot.scratch import materialize

_ADDED_COLUMNS = ("size", "source_size", "target", "copies")

# Digits per integer rank and bits per digit. Each source's cutoff rank is found by radix selection.
_DIGITS, _DIGIT_BITS = 3, 14


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Callable[[Column], Column] = log1p,
    seed: int = SEED,
) -> DataFrame:
    """Add size, source_size, target and the number of sampled copies to ``docs`` (doc_id, source).

    A budget of ``share`` times the total ``size`` is split across sources by ``weights`` (source, weight). Each target
    is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight. Inclusion odds are
    proportional to ``priority`` of a document's size, which by default favours full documents over snippets.

    Null is treated as a regular source. Sources without a positive weight and documents of size 0 or null get no
    copies. Duplicate rows all count; they tie in rank, as do equal-sized rows with null ids, and tied rows are sampled
    together. Sampling hashes the id, so reruns are deterministic. Existing columns with the four output names are
    overwritten, all others are preserved, and empty input returns no rows. Only partial aggregates are grouped by
    source, so a source can be arbitrarily large.
    """
    doc_struct = struct(
        *[
            docs[f"`{name}`"]
            for name in docs.columns
            if name.lower() not in _ADDED_COLUMNS
        ]
    )
    sized_docs = docs.select(
        doc_struct.alias("doc"),
        "doc_id",
        "source",
        greatest(size, lit(0)).alias("size"),
    )
    sizes = materialize(
        sized_docs.drop("doc").withColumn("priority", priority(col("size")))
    )
    quotas = _compute_quotas(sizes, weights, share, max_copies)

    draw = uniform("mixing", seed, "doc_id", "size")
    odds_ratio = try_divide(
        draw / (1 - draw), col("odds_per_priority") * priority(col("size"))
    )
    # The cutoff is near an odds ratio of 1, where this monotonic transform has the best resolution.
    rank = floor(
        odds_ratio / (1 + odds_ratio) * float(2 ** (_DIGITS * _DIGIT_BITS) - 1)
    )
    ranked = _join_by_source(sizes.filter("size > 0"), quotas).select(
        "source", "size", rank.alias("rank")
    )
    sampling_plan = materialize(
        _join_by_source(quotas, _find_cutoff_ranks(ranked, quotas))
    )

    extra_copy = when(rank <= col("last_rank"), 1).otherwise(0)
    copies = when(col("size") > 0, col("certain") + extra_copy).otherwise(0).cast("int")
    return (
        _join_by_source(sized_docs, sampling_plan)
        .withColumn("copies", copies)
        .select("doc.*", *_ADDED_COLUMNS)
    )


def explode_copies(allocations: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, with a zero-based index in ``copy``."""
    df = allocations.drop("copy")
    return df.select(
        "*",
        explode(F.slice(sequence(lit(0), "copies"), 1, col("copies"))).alias("copy"),
    )


def _join_by_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``lookup`` on a null-safe source key, spreading hot keys across tasks if it cannot be broadcast."""
    join_key = expr("coalesce(concat('=', string(source)), '')")
    keyed_lookup = lookup.withColumn("source_name", join_key).drop("source")
    return join_evenly(
        df.withColumn("source_name", join_key), keyed_lookup, "source_name", "left"
    ).drop("source_name")


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, guaranteed copies, remaining word budget and inclusion odds."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        expr("try_divide(sum(size * priority), sum(size))").alias("priority"),
    )
    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = _join_by_source(totals, materialize(max_weights))
    sources = materialize(
        weighted.withColumns(
            {
                "weight": expr("greatest(weight, 0d)"),
                "most": col("source_size") * max_copies,
            }
        )
    )
    return materialize(
        sources.withColumn(
            "target",
            least(col("most"), col("weight") * _words_per_weight(sources, share)),
        )
        .withColumn(
            "certain", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", expr("greatest(target - certain * source_size, 0d)"))
        .withColumn(
            "odds_per_priority",
            expr("try_divide(rest, (source_size - rest) * priority)"),
        )
        .drop("weight", "most", "priority")
    )


def _find_cutoff_ranks(ranked: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative document size is closest to its remaining word budget.

    Each pass sums sizes by the next digit of the rank and selects the digit at which the budget is exhausted.
    """
    cutoffs = quotas.selectExpr("source", "rest", "0L as head")
    cumulative_window = Window.partitionBy("source").orderBy("digits")
    for shift in reversed(range(0, _DIGITS * _DIGIT_BITS, _DIGIT_BITS)):
        cutoffs = materialize(
            _join_by_source(ranked, cutoffs.select("source", "rest", "head"))
            .filter(shiftright("rank", shift + _DIGIT_BITS) == col("head"))
            .groupBy("source", "rest", shiftright("rank", shift).alias("digits"))
            .agg(F.sum("size").alias("words"))
            .withColumn(
                "rest",
                col("rest") - (F.sum("words").over(cumulative_window) - col("words")),
            )
            .filter("rest >= 0")
            .groupBy("source")
            .agg(
                F.max("digits").alias("head"),
                F.min("rest").alias("rest"),
                max_by("words", "digits").alias("words"),
            )
        )
    return cutoffs.selectExpr(
        "source", "if(words / 2 <= rest, head, head - 1) as last_rank"
    )


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Compute words per unit of weight by water-filling: raise the rate until uncapped sources use up the budget."""
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("most") <= col("weight") * rate)
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return rate
        rate = max(rate, (share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped
