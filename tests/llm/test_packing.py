"""Tests that sequence packing preserves the documents' token ids exactly and adds little padding."""

import os
import zlib
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import cutting_stock
from earshot.llm.cutting_plans import plan_with_cuts
from earshot.llm.cutting_stock import plan_patterns, solve_relaxation
from earshot.llm.packing import assemble_sequences, place_chunks
from tests.brute_force import grouped
from tests.llm.support import documents
from tests.support import create_dataframe, rows, collect_sorted_tuples

FRAGMENTS = [
    *"aJé.,!'|<=) \n\t1Σİß😀\xa0̸̌\x1c",
    "'s",
    "Word",
    "ING",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def test_lp_relaxation_reaches_textbook_optimum():
    patterns, amounts = solve_relaxation(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100
    )
    assert amounts.sum() == pytest.approx(
        452.25
    ) and amounts @ patterns == pytest.approx([211, 395, 610, 97])


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins for this input.
    plan = plan_patterns(
        np.array([23, 26, 27, 51]), np.array([12_000, 6000, 6000, 6000]), 100
    )
    assert sum(bins for _, bins in plan) == 9000


@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11), max_size=15
    )
)
@settings(deadline=None, database=None)
def test_plan_packs_every_item_exactly_once(demand):
    lengths = np.array(list(demand), int)
    counts = np.array(list(demand.values()), int)
    plan = plan_patterns(lengths, counts, 40)
    assert all(pattern @ lengths <= 40 and bins > 0 for pattern, bins in plan)
    assert (
        sum((pattern * bins for pattern, bins in plan), 0 * counts).tolist()
        == counts.tolist()
    )


@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
@settings(deadline=None, database=None)
def test_optimal_bin_count_is_between_lp_bound_and_plan(items):
    def count_next_fit_bins(ordered_items):
        loads = accumulate(
            ordered_items, lambda load, item: load + item if load + item <= 20 else item
        )
        return sum(load == item for load, item in zip(loads, ordered_items))

    histogram = np.unique(items, return_counts=True)
    optimal_bins = min(map(count_next_fit_bins, set(permutations(items))))
    planned_bins = sum(bins for _, bins in plan_patterns(*histogram, 20))
    assert (
        solve_relaxation(*histogram, 20)[1].sum() - 0.01
        <= optimal_bins
        <= planned_bins
        <= optimal_bins + 1
    )


def test_logs_when_solver_stops_before_convergence(monkeypatch, caplog):
    monkeypatch.setattr(cutting_stock, "_MAX_PRICINGS", 1)
    solve_relaxation(
        np.array([23, 26, 27, 51]), np.array([12_000, 6000, 6000, 6000]), 100
    )
    assert "more bins than needed" in caplog.text


@pytest.mark.parametrize(
    "length", ["1", "5 + id % 26", "if(id % 50 = 0, 1 + id * 7 % 2048, 1 + id % 37)"]
)
def test_fill_rate_is_high_for_empty_short_and_mixed_texts(spark, length):
    placed_df = place_chunks(
        spark.range(204_800).selectExpr(
            "id as doc_id", "0L as start", f"bigint({length}) as length"
        )
    )
    sequence_lengths_df = (
        placed_df.groupBy("sequence_id").sum("length").toDF("sequence_id", "fill")
    )
    mean_length, max_length = sequence_lengths_df.selectExpr(
        "avg(fill)", "max(fill)"
    ).first()
    assert 0.99 * 2048 < mean_length and max_length <= 2048


def test_power_of_two_length_sequence_is_not_padded(spark):
    schema = "sequence_id long, offset long, length long, doc_id long, start long, ids binary"
    placed_df = create_dataframe(
        spark,
        [(length, 0, length, 1, 0, bytes(4 * length)) for length in (8, 9)],
        schema,
    )
    assert collect_sorted_tuples(
        assemble_sequences(placed_df, 7).selectExpr("sequence_id", "length(ids) div 4")
    ) == [(8, 8), (9, 2048)]


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, start long, length long, serial string, piece string, offset string"
    chunks_df = create_dataframe(
        spark, [(1, 0, 6, "a", "b", "old"), (2, 0, 4, "c", "d", "old")], schema
    )
    assert collect_sorted_tuples(place_chunks(chunks_df, capacity=10)) == [
        (1, 0, 6, "a", "b", 0, 0),
        (2, 0, 4, "c", "d", 0, 6),
    ]
    with pytest.raises(ValueError, match="from 1 to 5"):
        place_chunks(chunks_df, capacity=5)


@pytest.mark.parametrize(
    "lengths",
    [[1100], [700], [41], [690, 1400, 2048], range(1025, 2049), range(1050, 1150)],
)
def test_splits_lengths_that_pack_poorly(lengths):
    plan, cuts = plan_with_cuts(dict.fromkeys(lengths, 10**6), 2048, 256, 0.01)
    assert 10**6 * sum(lengths) > 0.985 * 2048 * sum(bins for _, bins in plan.patterns)
    assert all(
        sum(parts) == length and len(parts) <= 3 for length, parts in cuts.items()
    )


@pytest.mark.parametrize(
    "histogram",
    [{}, {1100: 1}, {1100: 2}, {1100: 10**6, 948: 10**6}, {2048: 10**6, 1100: 500}],
)
def test_does_not_split_when_savings_are_negligible(histogram):
    assert not plan_with_cuts(histogram, 2048, 256, 0.01)[1]


@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**9), max_size=8
    )
)
@settings(deadline=None, database=None)
def test_padding_is_bounded_for_any_histogram(histogram):
    plan, _ = plan_with_cuts(histogram, 60, 256, 0.01)
    n_tokens = sum(length * count for length, count in histogram.items())
    assert plan.rooms @ plan.demand == n_tokens and plan.lengths.min(initial=1) > 0
    assert sum(bins for _, bins in plan.patterns) <= n_tokens / (0.99 * 60) + len(
        plan.patterns
    )
