"""Double-precision vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def unrolled_dot(left: str, right: str, size: int, start: int = 0) -> Column:
    """Compute the dot product of ``size`` elements from ``start``, unrolled to stay in whole-stage codegen."""
    if size > 64:
        return dot(F.slice(left, start + 1, size), F.slice(right, start + 1, size))
    return expr(
        " + ".join(f"{left}[{k}] * {right}[{k}]" for k in range(start, start + size))
    )


def elementwise_sum(vector: str, size: int) -> Column:
    """Sum arrays element-wise across rows, with partial aggregation before the shuffle."""
    return expr("array(" + ", ".join(f"sum({vector}[{k}])" for k in range(size)) + ")")


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def is_nonzero(vector: Column | str) -> Column:
    """Check whether the vector has any nonzero element."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit length, or return null for a zero vector."""
    norms = array_repeat(norm(vector), F.size(vector))
    return when(
        is_nonzero(vector), zip_with(vector, norms, lambda x, l2_norm: x / l2_norm)
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute cosine similarity, or return null if either input is a zero vector."""
    return try_divide(dot(left, right), norm(left) * norm(right))
