"""Score transformations for ratings and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, try_divide

# Compare scores at this precision so that floating-point summation order cannot affect tie-breaking.
DECIMALS = 6


def sigmoid(x: Column) -> Column:
    """Compute the logistic function."""
    return 1 / (1 + exp(-x))


def heard_probability(prediction: Column, steepness: float, power: float) -> Column:
    """Estimate the probability that a song was heard: 1 at the model's target of 1, decaying on both sides."""
    return F.round(
        2 - 2 * sigmoid(steepness * F.pow(F.abs(prediction - 1), power)), DECIMALS
    )


def improvement_percent(baseline: Column, error: Column) -> Column:
    """Compute the percentage reduction in error relative to the baseline."""
    return try_divide(100 * (baseline - error), baseline)
