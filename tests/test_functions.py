"""Unit tests for column expressions on hand-picked inputs."""

from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, struct

from earshot.functions import parsing, text, vectors
from earshot.functions.lists import interleave
from earshot.functions.times import upload_time_columns
from earshot.operators.metrics import (
    compute_precision_at_k,
    compute_rating_errors,
    compute_roc_auc,
    compute_threshold_counts,
)
from earshot.session import create_small_dataframe
from tests.support import create_dataframe, rows, collect_sorted_tuples


def apply_column_function(spark, function, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [
        row["result"] for row in rows(df.select(function(col("value")).alias("result")))
    ]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            parsing.to_integer,
            {
                "-07": -7,
                str(2**63 - 1): 2**63 - 1,
                **dict.fromkeys([str(2**63), "+1", "1\n", "١"]),
            },
        ),
        (
            parsing.to_number,
            {
                "1e-2": 0.01,
                "-.5": -0.5,
                "2.": 2.0,
                "1e999": None,
                "NaN": None,
                "1f": None,
                " 1": None,
            },
        ),
        (text.words, {" a\vb　c,d ": ["a", "b　c,d"], "": [], None: []}),
        (text.terms, {"a,,b， c": ["a", "b，", "c"]}),
        (text.tags, {"a,, b,": ["a", "", " b", ""], "": [""], None: None}),
        (text.without_separators, {"a\r\nb|c\r|\n": "abc\r\n"}),
        (
            text.search_term,
            {
                "Song (live) (x) [y]": "Song (live)",
                "A (b": "A (b",
                ") it's (": ") its",
                None: None,
            },
        ),
        (
            text.page_words,
            {"<script>a<b</SCRIPT>Ü1b&amp;<!-- > c -->d < e": ["Ü", "b", "d", "e"]},
        ),
    ],
)
def test_text_function(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_csv_fields_returns_null_for_malformed_lines(spark):
    cases = {
        'a"b,"c,""d""",': ['a"b', 'c,"d"', ""],
        '"a': None,
        '"a"b': None,
        '"a" ,b': None,
        "": [""],
    }
    assert apply_column_function(
        spark, lambda line: parsing.csv_fields(line, ","), cases
    ) == list(cases.values())


@pytest.mark.parametrize("separator", ",| ")
def test_csv_lines_round_trip(spark, separator):
    values = [
        "".join(chars)
        for chars in product(["", '"', ",", "|", " ", "\\", "\0", "\n"], repeat=2)
    ]
    df = create_small_dataframe(
        spark, list(product(values, values)), "a string, b string"
    )
    parsed_df = df.withColumn(
        "fields", parsing.csv_fields(parsing.csv_line(df.dtypes, separator), separator)
    )
    assert all(row["fields"] == [row["a"], row["b"]] for row in rows(parsed_df))


def test_vector_arithmetic(spark):
    schema = "a array<float>, b array<float>, zero array<float>"
    df = create_small_dataframe(spark, [([3.0, 4.0], [4.0, 3.0], [0.0, 0.0])], schema)
    result_df = df.select(
        vectors.dot("a", "b"),
        vectors.unrolled_dot("a", "b", 1, start=1),
        vectors.unrolled_dot("a", "b", 100),
        vectors.cosine("a", "b"),
        vectors.l2_normalize("a"),
        vectors.cosine("a", "zero"),
        vectors.l2_normalize("zero"),
    )
    assert tuple(result_df.first()) == (24, 12, 24, 0.96, [0.6, 0.8], None, None)


def test_interleave_merges_round_robin_and_deduplicates(spark):
    arrays_df = create_small_dataframe(
        spark,
        [([1, 2, 3], None, [2, 4])],
        "a array<long>, b array<long>, c array<long>",
    )
    assert arrays_df.select(interleave("a", "b", "c")).first()[0] == [1, 2, 4, 3]


def test_upload_time_columns_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    (actual,) = apply_column_function(
        spark, lambda millis: struct(*upload_time_columns(millis)), [-1], "long"
    )
    assert list(actual.values()) == [
        datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC),
        2,
        23,
        1969,
    ]


def test_ranking_metrics_handle_ties_and_no_positives(spark):
    cases = [(1, 1, 0.9, 1), (1, 2, 0.5, 0), (1, 3, 0.5, 1), (2, 1, 0.1, 0)]
    scored_df = create_dataframe(
        spark, cases, "user_id long, song_id long, score double, label int"
    )
    assert collect_sorted_tuples(
        compute_roc_auc(compute_threshold_counts(scored_df))
    ) == [(2, 2, 3.5 / 4)]
    assert collect_sorted_tuples(
        compute_roc_auc(compute_threshold_counts(scored_df.filter("label = 0")))
    ) == [(0, 2, None)]
    assert collect_sorted_tuples(compute_precision_at_k(scored_df, 2)) == [
        (1, 3, 2, 0.5, 0.5),
        (2, 1, 0, 0.0, None),
    ]


def test_rating_errors_handle_all_null_predictions(spark):
    scored_df = create_dataframe(
        spark, [(1.0, None)], "rating double, prediction double"
    )
    assert collect_sorted_tuples(compute_rating_errors(scored_df, constant=0.5)) == [
        (1, 0, None, None, 0.5, None)
    ]
