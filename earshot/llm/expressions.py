"""Helpers for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate each reference."""
    return transform(array(value), body)[0]


def stretch(items: Column, first: Column, last: Column) -> Column:
    """Return items ``first`` to ``last`` inclusive, null past the end. Spark's ``slice`` would copy the whole array."""
    return transform(sequence(first, last), lambda index: get(items, index))


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    The stride doubles at each step, so the cost is O(n log n). Appending one sum at a time would be quadratic.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, index: x + coalesce(get(acc, index - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")), values, scan_step
        )

    return let(numbers.cast("array<int>"), scan)
