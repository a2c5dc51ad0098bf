"""Tests for row positions and running aggregates when a skewed group spans many range partitions."""

import mmap
import tracemalloc
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    last,
    lit,
    spark_partition_id,
    when,
)

from earshot.functions import scans
from earshot.operators import ordering
from earshot.operators.descent import init_model
from earshot.operators.ids import IdMaps
from earshot.operators.ordering import (
    repeat_rows,
    with_running_aggregates,
    top_per_group,
    with_position,
)
from earshot.operators.ratings import rescale_per_user
from earshot.operators.tiles import TILE_KEY, partition_into_tiles
from tests.brute_force import grouped
from tests.support import create_dataframe, rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

MEMBERS = [
    ("hot" if n % 2 else (None, f"small {n % 14}")[n % 4 // 2], n, n * 37 % 101)
    for n in range(400)
]
SCHEMA = "team string, id long, points long"


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_positions_are_consecutive(spark):
    positions_df = with_position(
        create_dataframe(spark, MEMBERS, SCHEMA), [desc("points"), "id"]
    ).select("position", "id")
    assert collect_sorted_tuples(positions_df) == list(
        enumerate(
            member_id
            for _, member_id, _ in sorted(MEMBERS, key=lambda member: -member[2])
        )
    )


def test_positions_and_running_aggregates_handle_empty_input(spark):
    empty_df = create_dataframe(spark, [], SCHEMA)
    assert (
        rows(with_position(empty_df, ["id"]))
        == rows(with_running_aggregates(empty_df, ["team"], ["id"], {"n": lit(1)}))
        == []
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_running_totals_carry_across_range_partitions(spark, capsys, group):
    sparse_points = when(col("id") % 97 == 1, col("points"))
    sums = {"total": col("points"), "n": lit(1)}
    result_df = with_running_aggregates(
        create_dataframe(spark, MEMBERS, SCHEMA),
        group,
        ["id"],
        sums,
        {"last": sparse_points},
        {"size": "n"},
    )
    expected = []
    for group_members in grouped(MEMBERS, 0).values() if group else [MEMBERS]:
        for (_, member_id, _), total in zip(
            group_members, accumulate(points for _, _, points in group_members)
        ):
            last_non_null = [
                None,
                *(
                    points
                    for _, other_id, points in group_members
                    if other_id <= member_id and other_id % 97 == 1
                ),
            ][-1]
            expected.append((member_id, total, last_non_null, len(group_members)))
    assert collect_sorted_tuples(
        result_df.select("id", "total", "last", "size")
    ) == sorted(expected)
    plan = get_executed_plan(result_df, capsys)
    streamed_side_plan = plan[: plan.index("BroadcastExchange")]
    assert (
        "SinglePartition" not in plan
        and "FileScan" in streamed_side_plan
        and "Exchange" not in streamed_side_plan
    )


@pytest.mark.parametrize(
    "batch_rows, look_ahead, broadcast_bytes",
    [(1, 1, 1 << 20), (7, 20, 0), (64, 3, 1 << 20)],
)
def test_segmented_scan_matches_window_functions_across_batch_boundaries(
    spark, configure, monkeypatch, batch_rows, look_ahead, broadcast_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    monkeypatch.setattr(scans, "LOOK_AHEAD_ROWS", look_ahead)
    monkeypatch.setattr(ordering, "_BROADCAST_BYTES", broadcast_bytes)
    team_expr = "if(id % 3 = 0, null, floor(sqrt(id))) as team"
    note_expr = "if(id % 41 = 5, string(id), null) as note"
    members_df = spark.range(0, 1500, 1, 4).selectExpr(
        team_expr, "id", "id % 7 - 2 as points", note_expr
    )
    result_df = with_running_aggregates(
        members_df,
        ["team"],
        ["id"],
        {"sum": col("points")},
        {"last": col("note")},
        {"total": "sum"},
    )
    team_window = Window.partitionBy("team")
    running_columns = F.sum("points").over(team_window.orderBy("id")), last(
        "note", True
    ).over(team_window.orderBy("id"))
    expected_df = members_df.select(
        "id", *running_columns, F.sum("points").over(team_window)
    )
    assert collect_sorted_tuples(
        result_df.select("id", "sum", "last", "total")
    ) == collect_sorted_tuples(expected_df.toDF("id", "sum", "last", "total"))


@pytest.mark.parametrize("group_rows", [7, 10**9])
def test_segmented_scan_memory_stays_bounded_when_partition_grows_tenfold(group_rows):
    def measure_peak_bytes(n_rows):
        id_batches = (
            np.arange(start, start + 10_000) for start in range(0, n_rows, 10_000)
        )
        batches = (
            pa.StructArray.from_arrays([ids // group_rows, ids], ["_group", "n"])
            for ids in id_batches
        )
        baseline_bytes = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            output_batches = scans.SegmentedScan(["n"], [], {"total": "n"}).over(
                batches
            )
            return (
                max(pa.total_allocated_bytes() - baseline_bytes for _ in output_batches)
                + tracemalloc.get_traced_memory()[1]
            )
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(3_000_000) < min(
        1.1 * measure_peak_bytes(300_000), 20 << 20
    )


def test_top_per_group_matches_above_and_below_window_group_limit_threshold(
    spark, configure, capsys
):
    members_df = create_dataframe(spark, MEMBERS, SCHEMA)
    order_by = [desc("points"), "id"]
    group_limit_df = top_per_group(members_df, ["team"], order_by, 90)
    assert "Partial" in get_executed_plan(group_limit_df, capsys)
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert collect_sorted_tuples(
        top_per_group(members_df, ["team"], order_by, 90)
    ) == collect_sorted_tuples(group_limit_df)


def test_repeat_rows_spreads_large_expansions_across_partitions(spark):
    repeated_df = repeat_rows(
        create_dataframe(spark, [(1, 0), (2, 3), (3, 70_001)], "id long, n long"),
        "n",
        "copy",
    )
    grouped_by_id = repeated_df.withColumn("task", spark_partition_id()).groupBy("id")
    small_stats, large_stats = collect_sorted_tuples(
        grouped_by_id.agg(count_distinct("copy"), F.max("copy"), count_distinct("task"))
    )
    assert (
        small_stats == (2, 3, 2, 1)
        and large_stats[:3] == (3, 70_001, 70_000)
        and large_stats[3] > 1
    )


def test_each_probe_candidate_pair_in_a_cell_appears_in_exactly_one_bounded_tile(spark):
    members = [(n % 5 // 4, n, n % 3 > 0, n % 2 > 0) for n in range(400)]
    schema = "cell int, id long, is_probe boolean, is_candidate boolean"
    tiles = partition_into_tiles(
        create_dataframe(spark, members, schema), ["id"], 40, 40
    )
    tile_groups = grouped(rows(tiles.rows), *TILE_KEY).values()
    actual_pairs = [
        (a["id"], b["id"])
        for tile in tile_groups
        for a in tile
        if a["is_probe"]
        for b in tile
        if not b["is_probe"]
    ]
    assert sorted(actual_pairs) == [
        (a[1], b[1]) for a in members if a[2] for b in members if b[3] and a[0] == b[0]
    ]
    assert tiles.is_split and max(map(len, tile_groups)) < 120


def _predict_with_initial_model(pairs):
    return init_model(IdMaps.of(pairs), 2).predict(pairs)


@pytest.mark.parametrize(
    "hot, cold, operator",
    [
        ("user_id", "song_id", rescale_per_user),
        ("song_id", "user_id", lambda pairs: IdMaps.of(pairs).encode(pairs)),
        ("song_id", "user_id", _predict_with_initial_model),
    ],
)
def test_adaptive_execution_splits_skewed_partitions_in_plain_joins(
    spark, configure, capsys, hot, cold, operator
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    pairs_df = spark.range(0, 8000, 1, 8).selectExpr(
        f"if(id % 10 = 0, id, 0) as {hot}", f"id as {cold}", "2d as rating"
    )
    assert "skew=true" in get_executed_plan(operator(pairs_df), capsys)


@pytest.mark.skipif(
    not Path("/proc/self/statm").exists(), reason="needs the memory figures of Linux"
)
def test_worker_memory_stays_bounded_when_partition_grows_tenfold(
    spark, configure, monkeypatch, tmp_path
):
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    class MemoryTrackingScan(scans.SegmentedScan):
        def over(self, batches):
            peak_rss = baseline_rss = get_rss_bytes()
            for output_batch in super().over(batches):
                peak_rss = max(peak_rss, get_rss_bytes())
                (tmp_path / "growth").write_text(str(peak_rss - baseline_rss))
                yield output_batch

    def measure_rss_growth(n_rows):
        members_df = spark.range(n_rows).selectExpr(
            "id", "if(id % 3 = 0, 0, id div 10) as team"
        )
        counts_df = with_running_aggregates(
            members_df, ["team"], ["id"], {"place": lit(1)}, totals={"size": "place"}
        )
        assert (
            counts_df.filter("place = size").selectExpr("sum(size)").first()[0]
            == n_rows
        )
        return int((tmp_path / "growth").read_text())

    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(ordering, "SegmentedScan", MemoryTrackingScan)
    # The larger partition's input alone is 48 MB, so buffering it would exceed the 16 MiB margin.
    assert measure_rss_growth(300_000) + (16 << 20) > measure_rss_growth(3_000_000)
