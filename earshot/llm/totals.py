"""Tree aggregation of fixed-size per-task arrays, avoiding a single-reducer bottleneck."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_BLOCK_CELLS = 1 << 13
_BRANCHES = 64
_FAN_IN = 256
_SCHEMA = "branch int, block int, cells binary"

Batches = Iterator[pa.RecordBatch]


def sum_over_tasks(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``aggregate_partition`` to each partition and return the float32 sum of the ``size``-element results.

    Arrays are shuffled in blocks, skipping all-zero blocks. They are summed first within at most 64 branches of
    tasks and then across branches, so only the final sum is collected to the driver.
    """

    def serialize_blocks(sums: dict[tuple[int, int], np.ndarray]) -> Batches:
        for (branch, block), values in sums.items():
            key_arrays = [pa.array([key], pa.int32()) for key in (branch, block)]
            yield pa.record_batch(
                [*key_arrays, [values.astype(np.float32).tobytes()]],
                ["branch", "block", "cells"],
            )

    def compute_partials(batches: Batches) -> Batches:
        values = aggregate_partition(batches).ravel()
        branch = TaskContext.get().partitionId() // _FAN_IN % _BRANCHES
        blocks = enumerate(np.split(values, range(_BLOCK_CELLS, size, _BLOCK_CELLS)))
        yield from serialize_blocks(
            {(branch, block): chunk for block, chunk in blocks if chunk.any()}
        )

    def sum_blocks(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[0, block] = sums.get((0, block), 0) + np.frombuffer(
                    values.as_buffer(), np.float32
                ).astype(float)
        yield from serialize_blocks(sums)

    subtotals = (
        df.mapInArrow(compute_partials, _SCHEMA)
        .repartition("branch", "block")
        .mapInArrow(sum_blocks, _SCHEMA)
    )
    total = np.zeros(size, np.float32)
    for _, block, values in (
        subtotals.repartition("block").mapInArrow(sum_blocks, _SCHEMA).collect()
    ):
        total[block * _BLOCK_CELLS : (block + 1) * _BLOCK_CELLS] = np.frombuffer(
            values, np.float32
        )
    return total
