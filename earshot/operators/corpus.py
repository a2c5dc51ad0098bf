"""Build word embedding training examples from tokenised sentences (``id``, ``tokens``)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sqrt,
)

from earshot.functions.draws import SEED, lot, uniform
from earshot.functions.lists import collect_ordered_list
from earshot.functions.matrices import from_matrix, to_matrix
from earshot.operators.hot_keys import join_evenly
from earshot.operators.ordering import with_running_aggregates, with_position
from earshot.scratch import materialize
from earshot.session import repartition_by_key

# Negative samples are drawn in proportion to word count raised to this power.
NOISE_POWER = 0.75

# Maximum vocabulary size for broadcasting the cumulative weights (8 bytes per word).
_BROADCAST_WORDS = 4_000_000


def word_counts(sentences: DataFrame, min_count: int) -> DataFrame:
    """Return each token that occurs at least ``min_count`` times, with its count ``n``."""
    counts = (
        sentences.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def vocabulary(sentences: DataFrame, min_count: int = 5) -> DataFrame:
    """Return ``word_counts`` with a zero-based ``token_index`` in descending order of count."""
    return with_position(
        word_counts(sentences, min_count), [desc("n"), "token"], "token_index"
    )


def word_occurrences(sentences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return one row per occurrence of a vocabulary word, with its ``pos`` in the unfiltered sentence."""
    return join_evenly(
        sentences.selectExpr("id", "posexplode(tokens) as (pos, token)"), vocab, "token"
    )


def keep_probability(vocab: DataFrame, threshold: float = 0.001) -> Column:
    """Return the word2vec subsampling probability of keeping a word, which decreases with its count ``n``."""
    ratio = threshold * (vocab.agg(F.sum("n")).first()[0] or 0) / col("n")
    return least(lit(1.0), sqrt(ratio) + ratio)


def subsample(
    sentences: DataFrame, vocab: DataFrame, threshold: float = 0.001, seed: int = SEED
) -> DataFrame:
    """Randomly downsample frequent words and return the remaining occurrences."""
    is_sampled = uniform("subsample", seed, "id", "pos") < keep_probability(
        vocab, threshold
    )
    return (
        word_occurrences(sentences, vocab)
        .filter(is_sampled)
        .select("id", "pos", "token")
    )


def count_cooccurrences(
    occurrences: DataFrame, word_col: str, window: int = 5
) -> DataFrame:
    """Count (``n``) each ``centre`` and ``context`` pair at most ``window`` occurrences apart in a sentence.

    The counts are symmetric, so only unordered pairs are counted and shuffled.
    """
    sentence_window = Window.partitionBy("id").orderBy("pos")
    following = array(
        *[
            lead(word_col, offset).over(sentence_window)
            for offset in range(1, window + 1)
        ]
    )
    counts = (
        occurrences.select(col(word_col).alias("own"), following.alias("following"))
        .select("own", explode("following").alias("other"))
        .filter("other is not null")
        .groupBy(least("own", "other").alias("a"), greatest("own", "other").alias("b"))
        .count()
    )
    ordered_pairs = "if(a = b, array(array(a, a)), array(array(a, b), array(b, a)))"
    return counts.selectExpr(
        f"explode({ordered_pairs}) as pair", "if(a = b, 2, 1) * count as n"
    ).selectExpr("pair[0] as centre", "pair[1] as context", "n")


def with_negative_samples(
    pairs: DataFrame,
    vocab: DataFrame,
    num_negatives: int,
    seed: int = SEED,
    broadcast_words: int = _BROADCAST_WORDS,
) -> DataFrame:
    """Return each ``centre`` and ``context`` pair with ``negatives``: word indices sampled by smoothed frequency.

    Uses inverse transform sampling: each random point selects the word whose cumulative weight range contains it.
    """
    weights = vocab.selectExpr(
        "token_index", f"bigint(1024 * pow(n, {NOISE_POWER}d)) as weight"
    )
    vocab_size, total_weight = weights.selectExpr(
        "count(*)", "coalesce(sum(weight), 1)"
    ).first()
    points = ", ".join(
        f"pmod(xxhash64(key, {i}), {total_weight}L)" for i in range(num_negatives)
    )
    keyed = repartition_by_key(pairs, "centre", "context").withColumn(
        "key", lot("noise", seed, "centre", "context")
    )
    samples = keyed.selectExpr("centre", "context", f"array({points}) as points")
    if vocab_size > broadcast_words:
        return _lookup_words_by_range_join(samples, weights, total_weight // vocab_size)
    cumulative_weights = np.cumsum(
        weights.toArrow().sort_by("token_index")["weight"].to_numpy()
    )
    broadcast_weights = pairs.sparkSession.sparkContext.broadcast(cumulative_weights)

    @arrow_udf("array<bigint>")
    def lookup_words(points: pa.Array) -> pa.Array:
        return from_matrix(
            np.searchsorted(
                broadcast_weights.value, to_matrix(points, np.int64), side="right"
            )
        )

    return samples.select(
        "centre", "context", lookup_words("points").alias("negatives")
    )


def _lookup_words_by_range_join(
    samples: DataFrame, weights: DataFrame, bin_size: int
) -> DataFrame:
    """Map sampled points to words with a binned range join. Equal-width bins spread the points evenly, avoiding skew."""
    ranges = with_running_aggregates(
        weights, [], ["token_index"], {"upto": col("weight")}
    ).selectExpr(
        "*",
        f"explode(sequence((upto - weight) div {bin_size}, (upto - 1) div {bin_size})) as stretch",
    )
    return (
        samples.selectExpr(
            "centre", "context", "posexplode(points) as (draw_no, point)"
        )
        .withColumn("stretch", expr(f"point div {bin_size}"))
        .join(materialize(ranges), "stretch")
        .filter("point >= upto - weight and point < upto")
        .groupBy("centre", "context")
        .agg(collect_ordered_list("token_index", "draw_no").alias("negatives"))
    )
