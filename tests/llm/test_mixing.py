"""Tests for source mixing: targets against hand-computed values, and the documents sampled to meet them."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from earshot.functions.draws import SEED, uniform
from earshot.llm.mixing import allocate_copies, explode_copies, word_count
from tests.brute_force import grouped
from tests.llm.support import EDGE_CASE_ROWS, create_edge_case_documents
from tests.support import create_dataframe, rows, collect_sorted_tuples

WEIGHTS_SCHEMA = "source string, weight int"


def test_sampling_is_priority_weighted_and_deterministic(spark, as_if_large):
    docs_df = spark.range(0, 8000, 1, 4).selectExpr(
        "id as doc_id", "'hot' as source", "if(id % 2 = 0, 10, 40) as words"
    )
    weights_df = create_dataframe(spark, [("hot", 1)], WEIGHTS_SCHEMA)

    def collect_sample(df):
        allocated_df = allocate_copies(
            df, weights_df, col("words"), share=0.44, priority=lambda size: size
        )
        return collect_sorted_tuples(
            explode_copies(allocated_df).select("doc_id", "size")
        )

    sample = collect_sample(docs_df)
    size_counts = Counter(size for _, size in sample)
    assert abs(sum(size for _, size in sample) - 88_000) <= 20
    assert [size_counts[10] / 4000, size_counts[40] / 4000] == pytest.approx(
        [0.2, 0.5], abs=0.02
    )
    assert collect_sample(docs_df.repartition(3)) == sample


def test_preserves_extra_columns_on_edge_case_rows(spark):
    weights_df = create_dataframe(
        spark,
        [("a", 1), ("a", 1), ("b", 0), (None, 1), ("absent", 5), ("c", None)],
        WEIGHTS_SCHEMA,
    )
    allocated_df = allocate_copies(
        create_edge_case_documents(spark), weights_df, word_count("text"), share=9
    )
    assert allocated_df.count() == len(EDGE_CASE_ROWS)
    actual = collect_sorted_tuples(
        explode_copies(allocated_df).select(
            "doc_id", "copy", "size", "target", "rank", "doc"
        )
    )
    duplicate_rows = [(6, copy, 9, 54, "clash", "clash") for copy in (0, 0, 1, 1, 2, 2)]
    assert actual == duplicate_rows + [
        (7, copy, 200_000, 600_000, "clash", "clash") for copy in range(3)
    ]


def test_radix_selection_matches_sort_based_pareto_sampling(spark):
    docs_df = spark.range(3000).selectExpr(
        "id as doc_id", "string(id % 3) as source", "1 + id * id % 97 as size"
    )
    allocated_df = allocate_copies(
        docs_df,
        create_dataframe(spark, [("0", 1), ("1", 2), ("2", 5)], WEIGHTS_SCHEMA),
        col("size"),
    )
    for source_docs in grouped(
        rows(
            allocated_df.withColumn("draw", uniform("mixing", SEED, "doc_id", "size"))
        ),
        "source",
    ).values():
        full_copies, remaining_budget = divmod(
            source_docs[0]["target"], source_docs[0]["source_size"]
        )
        for doc in sorted(
            source_docs,
            key=lambda doc: doc["draw"] / (1 - doc["draw"]) / math.log1p(doc["size"]),
        ):
            assert doc["copies"] == full_copies + (doc["size"] / 2 <= remaining_budget)
            remaining_budget -= doc["size"]
