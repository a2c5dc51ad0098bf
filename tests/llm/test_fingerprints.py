"""Tests for MinHash fingerprints against the exact Jaccard similarity of shingle sets."""

import numpy as np
import pyarrow as pa
import pytest
from earshot.llm.fingerprints import (
    Fingerprinter,
    as_hex,
    bin_minima,
    densify,
    probe_sequences,
)
from earshot.llm.tokens import shingles
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    jaccard,
    create_edge_case_documents,
    generate_words,
    shingle_set,
)
from tests.support import create_dataframe, collect_sorted_tuples


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = create_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = pairs_df.select(
        "n",
        fingerprinter.fingerprint("a").alias("a"),
        fingerprinter.fingerprint("b").alias("b"),
    )
    return np.array(
        [
            value
            for _, value in collect_sorted_tuples(
                fingerprints_df.select(
                    "n", fingerprinter.likeness(fingerprints_df.a, fingerprints_df.b)
                )
            )
        ]
    )


@pytest.mark.parametrize("length, bits", [(24, 4), (2000, 4), (2000, 1)])
def test_similarity_estimate_is_unbiased_with_many_empty_bins_or_few_bits(
    spark, length, bits
):
    prefix_length = 3 * length // 4
    pairs = [
        (
            generate_words(n, length),
            generate_words(n, prefix_length)
            + generate_words(-n, length - prefix_length, 5000),
        )
        for n in range(1, 61)
    ]
    pairs = [tuple(map(" ".join, pair)) for pair in pairs]
    expected = [
        jaccard(shingle_set(left, 5), shingle_set(right, 5)) for left, right in pairs
    ]
    errors = compute_similarities(spark, pairs, Fingerprinter(bits=bits)) - expected
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.2


def test_densify_copies_first_non_empty_bin_in_probe_sequence():
    minima = bin_minima(shingles(pa.array(["a", "a b c d e f g", ""]), 1), 64)
    probes = probe_sequences(64)
    empty_sentinel = np.iinfo(np.uint64).max
    expected = [
        [
            next(
                (
                    row[n]
                    for n in (bin_index, *probe_sequence)
                    if row[n] != empty_sentinel
                ),
                empty_sentinel,
            )
            for bin_index, probe_sequence in enumerate(probes)
        ]
        for row in minima.tolist()
    ]
    assert densify(minima, probes).tolist() == expected


def test_similarity_of_equivalent_unrelated_and_long_texts(spark):
    second_half_replaced = LONG_TEXT[: len(LONG_TEXT) // 2] + " ".join(
        generate_words(1, 100_000)
    )
    pairs = [
        (None, " "),
        ("A  b", "a b"),
        ("", "word"),
        ("one text", "another"),
        (LONG_TEXT, second_half_replaced),
    ]
    similarities = compute_similarities(spark, pairs)
    assert (
        similarities[:2].tolist() == [1, 1]
        and similarities[2:4].max() < 0.06
        and 0.2 < similarities[4] < 0.45
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    digest = as_hex(Fingerprinter().fingerprint("text")).alias("digest")
    actual = collect_sorted_tuples(
        create_edge_case_documents(spark).select("doc_id", digest)
    )
    digests_by_id = dict(actual)
    assert len(actual) == len(EDGE_CASE_ROWS) and {
        len(value) for _, value in actual
    } == {256}
    assert (
        digests_by_id[1]
        == digests_by_id[2]
        == digests_by_id[3]
        != digests_by_id[4]
        != digests_by_id[5]
        == digests_by_id[6]
    )
    assert not collect_sorted_tuples(documents(spark, []).select(digest))
