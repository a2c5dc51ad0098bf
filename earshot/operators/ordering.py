"""Skew-tolerant row numbering, running aggregates and top-N per group.

A window function processes each group in a single task. These operators range-partition the sorted rows instead,
so a large group spans many tasks, and then add the group's partial results from the preceding partitions.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    last,
    lit,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from earshot.functions.scans import SegmentedScan
from earshot.scratch import materialize
from earshot.session import repartition_by_key, estimate_size_bytes

Order = Sequence[Column | str]

# Up to this limit Spark keeps only each group's top rows before the shuffle (WindowGroupLimit).
_WINDOW_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"

_NUMBERS_PER_ROW = 10_000

# Broadcast threshold for the materialized size of a scan's cross-partition corrections.
_BROADCAST_BYTES = 8 << 20


def with_position(
    rows: DataFrame, order_by: Order, name: str = "position"
) -> DataFrame:
    """Add a consecutive, 0-based global row number. ``order_by`` must not produce ties."""
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() as _range",
            "monotonically_increasing_id() as _serial",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_preceding = 0
    for partition_id, min_row_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding - min_row_id
        n_preceding += n_rows
    position = expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn(name, position).drop("_range", "_serial")


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running integer ``sums`` and forward-filled ``latest`` non-null values within each group.

    ``group_by`` may be empty, and ``order_by`` must not produce ties. ``totals`` adds further columns, each holding
    the group total of one of the sums. The rows are shuffled once, and task memory is independent of both
    partition size and group size.
    """
    latest, totals = latest or {}, totals or {}
    ordered = rows.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    scanned = ordered.select(
        "*", _scan_partition(rows, group_by, sums, latest, totals).alias("_local")
    )
    segment_id_expr = (
        "shiftleft(bigint(spark_partition_id()), 38) + _local._piece as _piece"
    )
    partitioned = materialize(scanned.selectExpr("*", segment_id_expr))

    # A group has at most one open segment per partition, so these windows are small.
    group_window = Window.partitionBy(struct(col("_local._ends_open_piece"), *group_by))
    preceding_window = group_window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    correction = struct(
        *[F.sum(f"_local.{name}").over(preceding_window).alias(name) for name in sums],
        *[
            last(f"_local.{name}", ignorenulls=True).over(preceding_window).alias(name)
            for name in latest
        ],
        *[
            F.sum(f"_local.{name}").over(group_window).alias(total_name)
            for total_name, name in totals.items()
        ],
    )
    corrections = materialize(
        partitioned.filter("_local._ends_open_piece").select(
            "_piece", correction.alias("_open")
        )
    )
    # Above the threshold, rows are shuffled by segment. This causes no skew, as no segment exceeds a partition.
    if estimate_size_bytes(corrections) <= _BROADCAST_BYTES:
        corrections = broadcast(corrections)
    output_cols = {
        name: col(f"_local.{name}") + zeroifnull(f"_open.{name}") for name in sums
    }
    output_cols |= {
        name: coalesce(f"_open.{name}", f"_local.{name}") for name in totals
    }
    output_cols |= {
        name: coalesce(f"_local.{name}", f"_open.{name}") for name in latest
    }
    return (
        partitioned.join(corrections, "_piece", "left")
        .withColumns(output_cols)
        .drop("_local", *corrections.columns)
    )


def _scan_partition(
    rows: DataFrame,
    group_by: Sequence[str],
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
    totals: Mapping[str, str],
) -> Column:
    """Compute running aggregates within one sorted partition, avoiding the second shuffle a window would need."""
    value_cols = [
        *[zeroifnull(value.cast("bigint")).alias(name) for name, value in sums.items()],
        *[value.alias(name) for name, value in latest.items()],
    ]
    extra_cols = [
        *[expr(f"0L as {name}") for name in [*totals, "_piece"]],
        expr("true as _ends_open_piece"),
    ]
    scan = SegmentedScan(list(sums), list(latest), dict(totals))

    @arrow_udf(rows.select(*value_cols, *extra_cols).schema.simpleString())
    def segmented_scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return scan.over(batches)

    return segmented_scan(
        struct(
            xxhash64(lit(0), *map(isnull, group_by), *group_by).alias("_group"),
            *value_cols,
        )
    )


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1."""
    if limit <= int(rows.sparkSession.conf.get(_WINDOW_LIMIT)):
        ranked = rows.withColumn(
            name, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        ranked = with_running_aggregates(rows, group_by, order_by, {name: lit(1)})
    return ranked.filter(f"{name} <= {limit}").withColumn(name, col(name).cast("int"))


def first_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group. Unlike ``dropDuplicates``, this defines which row is kept."""
    return top_per_group(rows, group_by, order_by, 1, "_place").drop("_place")


def repeat_rows(rows: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 0.

    Long sequences are split into chunks that are repartitioned across all tasks before being exploded.
    """
    chunks = rows.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {_NUMBERS_PER_ROW})) as _start"
    )
    index_expr = f"explode(sequence(_start, least(_start + {_NUMBERS_PER_ROW}, {count_col}) - 1)) as {name}"
    return repartition_by_key(chunks, *chunks.columns).selectExpr(
        *rows.columns, index_expr
    )
