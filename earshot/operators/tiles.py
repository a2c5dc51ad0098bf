"""Partitioning of within-group pairwise comparisons into tiles of bounded size and similar cost."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from earshot.operators.hot_keys import join_evenly
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import get_parallelism

TILE_KEY = ["cell", "probe_slice", "candidate_slice"]

# Minimum number of comparisons that justifies a separate task.
_MIN_COMPARISONS = 100_000
_MAX_TASKS = 200_000


class Tiles(NamedTuple):
    """Rows partitioned by ``TILE_KEY``. ``is_split`` is true if any probe's candidates span multiple tiles."""

    rows: DataFrame
    is_split: bool


def partition_into_tiles(
    df: DataFrame, key_cols: Sequence[str], max_probes: int, max_candidates: int
) -> Tiles:
    """Co-locate each probe with each candidate of its ``cell`` in exactly one tile.

    The input needs ``key_cols``, the flags ``is_probe`` and ``is_candidate``, and a string or integer ``cell``. Each
    cell's probes and candidates are salted into slices according to its size, and a tile pairs one probe slice with
    one candidate slice. In the output, rows where ``is_probe`` is false are candidates.
    """
    df = materialize(df)
    cell_sizes = df.groupBy("cell").agg(
        count_if("is_probe").alias("p"), count_if("is_candidate").alias("c")
    )
    cell_sizes, comparisons, min_tiles, max_cell_candidates = (
        materialize_with_aggregates(
            cell_sizes.filter("p > 0 and c > 0"),
            "coalesce(sum(double(p) * c), 0)",
            f"coalesce(sum(ceil(p / {max_probes}) * ceil(c / {max_candidates})), 0)",
            "coalesce(max(c), 0)",
        )
    )
    target_cost = max(
        comparisons / (2 * get_parallelism(df.sparkSession)), _MIN_COMPARISONS
    )
    slice_counts = cell_sizes.selectExpr(
        "*", f"ceil(c / {max_candidates}) as candidate_slices"
    ).selectExpr(
        "cell",
        "candidate_slices",
        f"ceil(greatest(p / {max_probes}, least(p, p / {target_cost}d * c / candidate_slices))) as probe_slices",
    )
    joined = join_evenly(df, slice_counts, "cell")
    data_cols = [
        name for name in df.columns if name not in ("is_probe", "is_candidate")
    ]

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        return joined.filter(f"is_{side}").selectExpr(
            *data_cols,
            f"{side == 'probe'} as is_probe",
            f"pmod(xxhash64({', '.join(key_cols)}), {side}_slices) as {side}_slice",
            f"explode(sequence(0L, {other_side}_slices - 1)) as {other_side}_slice",
        )

    # Use twice as many tasks as tiles so that two tiles rarely hash to the same partition.
    n_tasks = min(
        2 * max(min_tiles, int(comparisons / target_cost), 1),
        _MAX_TASKS,
        2 + int(comparisons / _MIN_COMPARISONS),
    )
    tiled = salt_and_replicate("probe", "candidate").unionByName(
        salt_and_replicate("candidate", "probe")
    )
    return Tiles(
        tiled.repartition(n_tasks, *TILE_KEY), max_cell_candidates > max_candidates
    )
