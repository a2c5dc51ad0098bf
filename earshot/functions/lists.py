"""Column expressions for collecting and interleaving ordered arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    sort_array,
    struct,
    transform,
)


def collect_ordered_list(value_col: str, *order_by: Column | str) -> Column:
    """Aggregate a column into an array in ascending ``order_by`` order. Use only on groups of bounded size."""
    return sort_array(
        collect_list(struct(*order_by, col(value_col).alias("entry")))
    ).getField("entry")


def ids_or_empty(ids: Column | str) -> Column:
    """Coalesce a null id array to an empty array."""
    return coalesce(ids, expr("cast(array() as array<bigint>)"))


def interleave(*arrays: Column | str) -> Column:
    """Merge id arrays in round-robin order and remove duplicates. Null arrays are treated as empty."""
    zipped = arrays_zip(
        *[ids_or_empty(array).alias(f"queue_{n}") for n, array in enumerate(arrays)]
    )
    ids_by_position = transform(
        zipped,
        lambda entry: F.array(*[entry[f"queue_{n}"] for n in range(len(arrays))]),
    )
    return array_distinct(array_compact(flatten(ids_by_position)))
