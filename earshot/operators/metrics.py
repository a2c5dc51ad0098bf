"""Exact evaluation metrics. Ranking metrics expect a ``score`` and a binary ``label`` (1 or 0)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    size,
    sqrt,
    try_divide,
)

from earshot.functions.scores import improvement_percent
from earshot.operators.ordering import with_running_aggregates, top_per_group


def compute_rating_errors(
    scored: DataFrame, constant: float | None = None
) -> DataFrame:
    """Return one row comparing the RMSE of ``prediction`` to a baseline that predicts the mean rating or ``constant``.

    ``rmse`` averages the squared errors over all rated rows, ``rmse_matched`` only over those with a prediction.
    """
    baseline = (
        "stddev_pop(rating)"
        if constant is None
        else f"sqrt(avg(pow(rating - {constant}d, 2)))"
    )
    errors = scored.selectExpr(
        "count(rating) as n_test",
        "count(prediction) as n_matched",
        "sqrt(try_divide(sum(pow(prediction - rating, 2)), count(rating))) as rmse",
        "sqrt(avg(pow(prediction - rating, 2))) as rmse_matched",
        f"{baseline} as baseline_rmse",
    )
    return errors.withColumn(
        "improvement_pct", improvement_percent(col("baseline_rmse"), col("rmse"))
    )


def compute_threshold_counts(
    scored: DataFrame, score_column: str = "score", group: Sequence[str] = ()
) -> DataFrame:
    """Count the positives and negatives at each distinct score, and cumulatively at or above it, without binning."""
    counts = scored.groupBy(*group, col(score_column).alias("threshold")).agg(
        expr("count_if(label = 1) as positives"),
        expr("count_if(label = 0) as negatives"),
    )
    running_sums = {
        "point_no": lit(1),
        "true_pos": col("positives"),
        "false_pos": col("negatives"),
    }
    totals = {"all_positives": "true_pos", "all_negatives": "false_pos"}
    return with_running_aggregates(
        counts, group, [desc("threshold")], running_sums, totals=totals
    )


def compute_pr_roc_curves(threshold_counts: DataFrame) -> DataFrame:
    """Compute PR and ROC curves from ``compute_threshold_counts`` output: a starting point, then one per score."""
    rates = threshold_counts.selectExpr(
        "point_no",
        "threshold",
        "true_pos",
        "false_pos",
        "true_pos / (true_pos + false_pos) as precision_value",
        "try_divide(true_pos, all_positives) as recall",
        "try_divide(false_pos, all_negatives) as false_pos_rate",
    )
    return rates.union(
        threshold_counts.sparkSession.sql(
            "values (0L, double(null), 0L, 0L, 1d, 0d, 0d)"
        )
    )


def compute_roc_auc(
    threshold_counts: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Compute the area under the ROC curve from ``compute_threshold_counts`` output.

    This is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half.
    """
    concordant = "sum(negatives * (true_pos - positives / 2))"
    n_pairs = "double(sum(positives)) * sum(negatives)"
    return threshold_counts.groupBy(*group).agg(
        expr("coalesce(sum(positives), 0) as n_positive"),
        expr("coalesce(sum(negatives), 0) as n_negative"),
        expr(f"try_divide({concordant}, {n_pairs}) as auc"),
    )


def compute_precision_at_k(scored: DataFrame, k: int = 10) -> DataFrame:
    """Compute each user's precision and average precision over their ``k`` highest-scoring songs.

    Precision divides by ``k`` even if the user has fewer songs. Average precision is null without positives.
    """
    order = [desc("score"), "song_id"]
    running_window = (
        Window.partitionBy("user_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    top_k_stats = (
        top_per_group(scored, ["user_id"], order, k)
        .withColumn("found", F.sum("label").over(running_window))
        .groupBy("user_id")
        .agg(
            F.sum("label").alias("hits"),
            expr("sum(label * found / place) as precisions"),
        )
    )
    totals = scored.groupBy("user_id").agg(
        count("*").alias("n_pairs"), F.sum("label").alias("n_positive")
    )
    return totals.join(top_k_stats, "user_id").selectExpr(
        *totals.columns,
        f"hits / {k} as precision_at_{k}",
        f"try_divide(precisions, least(n_positive, {k})) as average_precision_at_{k}",
    )


def accuracy(is_correct: Column) -> list[Column]:
    """Return aggregate expressions for accuracy and its binomial standard error."""
    correct_rate = avg(is_correct.cast("double"))
    std_error = sqrt(try_divide(correct_rate * (1 - correct_rate), count("*")))
    return [correct_rate.alias("accuracy"), std_error.alias("accuracy_error")]


def is_in_top_k(scores: Column, label: Column, k: int) -> Column:
    """Return whether the score at index ``label`` is among the top ``k`` of ``scores``. Ties go to the lower index."""
    label_score = get(scores, label)
    return (
        size(
            F.filter(
                scores,
                lambda score, i: (score > label_score)
                | ((score == label_score) & (i < label)),
            )
        )
        < k
    )
