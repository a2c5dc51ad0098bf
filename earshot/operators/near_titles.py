"""Approximate title matching with measured recall, avoiding an all-pairs comparison within each category."""

import math
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from earshot.functions.draws import SEED, lot
from earshot.operators.hot_keys import join_evenly
from earshot.operators.matching import find_top_k_titles
from earshot.operators.ordering import top_per_group
from earshot.operators.title_index import TitleIndex
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import run_concurrently

# The initial search depth as a multiple of k, and the maximum factor by which the depth grows per round.
_FIRST_DEPTH, _MOST_DEEPENING = 3, 8


class NearTitlesResult(NamedTuple):
    """The ``matches`` (id, match_id, place, score), with quality and cost metrics in ``figures``."""

    matches: DataFrame
    figures: dict[str, Any]


def find_near_titles(
    titles: DataFrame,
    vectors: DataFrame,
    k: int,
    min_recall: float = 0.93,
    sample_size: int = 200,
    seed: int = SEED,
) -> NearTitlesResult:
    """Find the approximate top ``k`` other titles for each (``category``, ``id``, ``words``), with exact greedy scores.

    Searches a ``TitleIndex`` by iterative deepening. A title is done once its top k is proven exact. A category is done
    once a random sample of ``sample_size`` of its titles reaches ``min_recall`` against separately computed exact
    results. Recall is the number of matches scoring at least as high as the last exact match, divided by the number of
    exact matches. The depth therefore adapts to the vocabulary, with no assumptions about the word vectors' structure.
    """
    index, depth, completed, n_scored = (
        TitleIndex.of(titles, vectors),
        _FIRST_DEPTH * k,
        [],
        0,
    )
    thresholds, results = run_concurrently(
        titles.sparkSession,
        lambda: _compute_exact_thresholds(index, k, sample_size, seed),
        lambda: index.search(k, depth),
    )
    while True:
        evaluated = results.join(thresholds, "id", "left").withColumn(
            "n_hits", expr("size(filter(scores, s -> s >= bar))")
        )
        evaluated, n_newly_scored = materialize_with_aggregates(
            evaluated, "coalesce(sum(n_scored), 0)"
        )
        all_results = reduce(DataFrame.unionByName, completed, evaluated)
        n_scored = n_scored + n_newly_scored
        category_recalls, lowest_recall = materialize_with_aggregates(
            _compute_category_recalls(all_results, min_recall),
            "min(recall) filter (where is_short)",
        )
        if lowest_recall is None:
            break
        flagged = join_evenly(
            evaluated, category_recalls.select("category", "is_short"), "category"
        )
        completed.append(flagged.filter("is_proven or not is_short").drop("is_short"))
        depth = _estimate_next_depth(depth, lowest_recall, min_recall)
        results = index.search(
            k, depth, flagged.filter("is_short and not is_proven").select("id")
        )

    metrics = category_recalls.selectExpr(
        "try_divide(sum(recall * n_titles), sum(n_titles)) as sampled_recall",
        "min(recall) as lowest_category_recall",
        "coalesce(sum(n_titles), 0) as n_titles",
        "coalesce(sum(n_proven), 0) as n_proven",
        f"try_divide({n_scored}d, sum(pow(n_titles, 2))) as share_of_pairs_scored",
    ).first()
    exploded = all_results.selectExpr(
        "id", "scores", "posexplode(match_ids) as (pos, match_id)"
    )
    matches = exploded.selectExpr(
        "id", "match_id", "pos + 1 as place", "scores[pos] as score"
    )
    return NearTitlesResult(
        matches, {**metrics.asDict(), "n_scored": n_scored, "depth": depth}
    )


def _estimate_next_depth(depth: int, recall: float, min_recall: float) -> int:
    """Estimate the depth at which the miss rate falls to half the allowed rate, assuming exponential decay."""
    target_log_miss_rate = math.log(
        max((1 - min_recall) / 2, (1 - recall) ** _MOST_DEEPENING)
    )
    return math.ceil(
        depth
        * (target_log_miss_rate / math.log1p(-recall) if recall else _MOST_DEEPENING)
    )


def _compute_exact_thresholds(
    index: TitleIndex, k: int, sample_size: int, seed: int
) -> DataFrame:
    """Compute the exact top-k size (``n_wanted``) and lowest score (``bar``) for a sample of each category's titles."""
    sample = top_per_group(
        index.titles, ["category"], [lot("recall", seed, "id"), "id"], sample_size
    ).drop("place")
    combined = sample.withColumn("is_probe", lit(True)).union(
        index.titles.withColumn("is_probe", lit(False))
    )
    cells = combined.selectExpr(
        "category as cell",
        "id",
        "id as rank",
        "words",
        "is_probe",
        "not is_probe as is_candidate",
    )
    non_self_matches = F.slice(
        F.filter("matches", lambda match: match.id != col("id")), 1, k
    )
    exact_scores = find_top_k_titles(cells, index.vectors, k + 1).select(
        "id", non_self_matches.rounded.alias("scores")
    )
    return materialize(
        exact_scores.selectExpr(
            "id", "size(scores) as n_wanted", "array_min(scores) as bar"
        )
    )


def _compute_category_recalls(results: DataFrame, min_recall: float) -> DataFrame:
    category_recalls = results.groupBy("category").agg(
        expr("coalesce(try_divide(sum(n_hits), sum(n_wanted)), 1d) as recall"),
        count("*").alias("n_titles"),
        count_if("is_proven").alias("n_proven"),
    )
    return category_recalls.withColumn(
        "is_short", expr(f"recall < {min_recall}d and n_proven < n_titles")
    )
