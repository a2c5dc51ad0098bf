"""Tests for token hashing against a string-based reference, and for summing arrays across tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.tokens import shingles, iter_slices
from earshot.llm.totals import sum_over_tasks
from tests.llm.support import shingle_set

PIECES = st.sampled_from(
    ["a", "A", "é", "É", "\x00", "abcdefgh", " ", "\n", "\x0b", "\xa0"]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=14).map("".join), max_size=8)


@given(TEXTS, st.integers(1, 5), st.sampled_from([1, 1500, 1 << 20]))
@settings(deadline=None, database=None, max_examples=300)
def test_hashes_match_if_and_only_if_shingles_match(texts, width, slice_bytes):
    slices = iter_slices(pa.array(texts, pa.string()), slice_bytes)
    hash_sets = [
        set(row.tolist())
        for text_slice in slices
        for row in shingles(text_slice, width).rows()
    ]
    reference_sets = [shingle_set(text, width) for text in texts]
    assert [[len(a & b) for a in hash_sets] for b in hash_sets] == [
        [len(a & b) for a in reference_sets] for b in reference_sets
    ]


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    words = [
        "a" * 40,
        *["a" * n + "b" + "a" * (39 - n) for n in range(40)],
        "a" * 8 + "c" * 8,
        "c" * 8 + "a" * 8,
    ]
    assert len(set(shingles(pa.array(words), 1).values.tolist())) == len(words)


def test_sums_arrays_across_tasks(spark):
    def count_ids(batches):
        return sum(
            (np.bincount(batch["id"], minlength=30_000) for batch in batches),
            np.zeros(30_000),
        )

    ids_df = spark.range(0, 100, 1, 5).selectExpr("id % 2 * 29999 as id")
    assert sum_over_tasks(ids_df, count_ids, 30_000).tolist() == [50, *[0] * 29_998, 50]
