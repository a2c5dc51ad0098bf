"""Operations on word embeddings (``token`` and ``vec`` columns). A word is known if it has a nonzero vector."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_remove,
    array_repeat,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    lit,
    nanvl,
    raise_error,
    transform,
    when,
    zip_with,
)

from earshot.functions.lists import collect_ordered_list
from earshot.functions.text import terms
from earshot.functions.vectors import is_nonzero, norm, l2_normalize
from earshot.operators.hot_keys import join_evenly
from earshot.operators.nearest import best_matches
from earshot.scratch import materialize
from earshot.session import repartition_by_key, spread

QUESTION_COLUMNS = ["word_a", "word_b", "word_c"]


def get_known_words(vectors: DataFrame) -> DataFrame:
    """Return the words that have a nonzero vector."""
    return vectors.filter(is_nonzero("vec")).select("token", "vec")


def find_closest_words(
    vectors: DataFrame, k: int, query_tokens: Sequence[str] | None = None
) -> DataFrame:
    """Find the ``k`` nearest neighbours by cosine, self included, of every word or only of ``query_tokens``."""
    words = vectors.selectExpr("token as id", "vec")
    queries = (
        words
        if query_tokens is None
        else words.filter(col("id").isin(list(query_tokens)))
    )
    return best_matches(queries, words, k, "cosine").selectExpr(
        "query_id as token", "place", "match_id as neighbour", "rounded as cosine"
    )


def with_analogy_guesses(questions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``guesses``, the four words closest to c + b - a, to each analogy question 'a is to b as c is to ?'.

    Four guesses guarantee at least one word that is not in the question. Guesses are null if a word is unknown.
    """
    words = materialize(
        spread(get_known_words(vectors)).withColumn("vec", l2_normalize("vec"))
    )
    keyed = questions.withColumn("query_id", concat_ws(" ", *QUESTION_COLUMNS))
    targets = keyed.select("query_id", *QUESTION_COLUMNS).distinct()
    for column in QUESTION_COLUMNS:
        targets = targets.join(words.toDF(column, f"{column}_vec"), column)
    target_expr = (
        "transform(word_c_vec, (c, k) -> c + word_b_vec[k] - word_a_vec[k]) as vec"
    )
    matches = best_matches(
        materialize(targets.selectExpr("query_id as id", target_expr)),
        words.toDF("id", "vec"),
        4,
    )
    guesses = materialize(
        matches.groupBy("query_id").agg(
            collect_ordered_list("match_id", "place").alias("guesses")
        )
    )
    return keyed.join(guesses, "query_id", "left").drop("query_id")


def get_first_valid_guess(allowed: Column | None = None) -> Column:
    """Return the top guess, excluding the question's words other than ``allowed``."""
    excluded = array(*QUESTION_COLUMNS)
    return get(
        array_except(
            "guesses", excluded if allowed is None else array_remove(excluded, allowed)
        ),
        0,
    )


def embed_texts(
    texts: DataFrame, text_column: str, vectors: DataFrame, size: int = 400
) -> DataFrame:
    """Replace ``text_column`` with ``n_known`` and ``embedding``, the L2-normalized sum of its word vectors.

    The other columns must uniquely identify a row. If the sum's norm is zero or NaN, a uniform unit vector is used.
    """
    key = [column for column in texts.columns if column != text_column]
    token = explode_outer(terms(text_column)).alias("token")
    # If the vectors are small enough to broadcast, this is the only shuffle, and no vectors are shuffled.
    words = repartition_by_key(texts, *key).select(*key, token)
    grouped = join_evenly(
        words, get_known_words(vectors), "token", "left", texts.select(token)
    ).groupBy(*key)
    return grouped.agg(collect_list("vec").alias("vectors")).select(
        *key,
        F.size("vectors").alias("n_known"),
        _sum_and_normalize("vectors", size).alias("embedding"),
    )


def _sum_and_normalize(vectors_column: str, size: int) -> Column:
    """Return the L2-normalized sum of an array of vectors with ``size`` elements each."""

    def add(acc: Column, vector: Column) -> Column:
        total = zip_with(acc, vector, lambda a, b: a + b)
        return when(F.size(vector) == size, total).otherwise(
            raise_error(f"word vectors must have {size} elements")
        )

    def normalize(total: Column) -> Column:
        def divide_by_norm(l2_norm: Column) -> Column:
            normalized = when(
                nanvl(l2_norm, lit(0.0)) > 0, transform(total, lambda x: x / l2_norm)
            )
            return normalized.otherwise(array_repeat(lit(1 / math.sqrt(size)), size))

        return transform(array(norm(total)), divide_by_norm)[0]

    return aggregate(vectors_column, array_repeat(lit(0.0), size), add, normalize)
