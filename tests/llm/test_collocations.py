"""Tests for phrase counts and collocations against brute-force n-gram counting."""

import os
import random
import re
import string
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import collocations as module
from earshot.llm.collocations import score_collocations, top_collocations
from earshot.llm.phrase_counts import (
    _merge_leaves,
    _build_suffix_batch,
    group_cells,
    phrase_counts,
    plan_groups,
)
from earshot.llm.suffix_trees import Suffixes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_edge_case_documents,
    generate_words,
    capture_shuffles,
)
from tests.support import create_dataframe, collect_sorted_tuples

TEXTS_SCHEMA = "lang string, text string"


def brute_force_ngram_counts(docs, max_words, min_count):
    counts = Counter()
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for lang, text in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(lowercase_table)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start:end]) for end in ends
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def brute_force_collocations(docs, min_count, nested_percent=100):
    counts = brute_force_ngram_counts(docs, 5, min_count)
    scored = []
    padded_phrases = [
        (lang, f" {' '.join(words)} ", count)
        for (lang, *words), count in counts.items()
        if len(words) > 1
    ]
    for lang, phrase, phrase_count in padded_phrases:
        enclosing_counts = [
            freq
            for other_lang, other_phrase, freq in padded_phrases
            if other_lang == lang and phrase != other_phrase and phrase in other_phrase
        ]
        if all(100 * freq < nested_percent * phrase_count for freq in enclosing_counts):
            words, n_tokens = phrase[1:-1].split(" "), counts[lang,]
            splits = [
                (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left_count, right_count = min(
                (
                    1000 * phrase_count * n_tokens // (left_count * right_count),
                    k,
                    left_count,
                    right_count,
                )
                for k, left_count, right_count in splits
            )
            scored.append(
                (
                    lang,
                    phrase[1:-1],
                    phrase_count,
                    left_count,
                    right_count,
                    n_tokens,
                    score,
                )
            )
    return sorted(scored)


def build_skewed_corpus():
    """Build a corpus with boilerplate in a third of the texts, one heavily repeated word and varied separators."""
    rng, docs = random.Random(3), []
    separators = [" "] * 30 + [
        "  ",
        "\t",
        " \t ",
        ". ",
        ",",
        ";",
        ":",
        "!?",
        "\r\n",
        "\v",
        "\f",
        " ",
        "-",
        "\0",
    ]
    for doc_index in range(300):
        words = [
            rng.choice([word, word.title(), "É", "é"])
            for word in generate_words(doc_index, doc_index % 90, 25)
        ]
        text = "".join(word + rng.choice(separators) for word in words)
        boilerplate = "all rights of this page are reserved" * (doc_index % 3 == 0)
        docs.append(
            (rng.choice(["en", "en", "en", "d e", "", "und", None]), text + boilerplate)
        )
    return [*docs, ("en", "ha " * 3000), ("en", None), ("fr", ""), ("fr", " ,. ")]


@pytest.mark.parametrize(
    "memory_bytes, max_words", [(20_000, 5), (20_000, 1), (1 << 27, 3)]
)
def test_counts_are_independent_of_memory_budget(
    spark, as_if_large, memory_bytes, max_words
):
    docs = build_skewed_corpus()
    actual_df = phrase_counts(
        create_dataframe(spark, docs, TEXTS_SCHEMA).repartition(5, "text"),
        max_words,
        3,
        memory_bytes,
    )
    expected = brute_force_ngram_counts(docs, max_words, 3).items()
    assert collect_sorted_tuples(actual_df) == sorted(
        (lang, " ".join(words), len(words), freq) for (lang, *words), freq in expected
    )


def test_frequent_prefixes_are_extended_until_groups_fit_memory_budget(spark):
    texts = [text for _, text in build_skewed_corpus() if text]
    plan = plan_groups(
        create_dataframe(spark, [("en", text) for text in texts], TEXTS_SCHEMA),
        5,
        20_000,
    )
    groups = _build_suffix_batch(Suffixes("en", pa.array(texts), 5), plan).to_pylist()
    assert len(plan) == 5 and {group["shared_depth"] for group in groups} == {
        0,
        1,
        2,
        3,
        4,
    }
    assert len({group["group_no"] for group in groups}) == len(groups) > 50
    assert (
        max(3 * len(group["suffixes"]) + 32 * len(group["totals"]) for group in groups)
        <= 20_000
    )


def test_groups_are_packed_close_to_capacity():
    loads = np.random.default_rng(0).pareto(1, 5000)
    first_group_ids, group_counts = group_cells(loads, 100, 7, can_extend=True)
    group_loads = np.bincount(
        first_group_ids[group_counts > 0] - 7, loads[group_counts > 0]
    )
    assert (
        (group_counts == (loads <= 100)).all()
        and group_loads.max() <= 100
        and group_loads.mean() > 80
    )


def test_duplicate_suffixes_across_tasks_merge_into_one_leaf():
    batch = pa.record_batch(
        {"suffixes": [b"a b\nb\n"], "totals": [np.array([2**31, 1], "<u4").tobytes()]}
    )
    leaves = _merge_leaves(iter([batch] * 100), memory_bytes=100)
    assert dict(zip(leaves.suffixes.to_pylist(), leaves.totals)) == {
        b"a b\n": 100 * 2**31,
        b"b\n": 100,
    }


@pytest.mark.parametrize("nested_percent", [100, 60])
def test_scores_nested_phrase_filtering_and_ranks_match_brute_force(
    spark, as_if_large, nested_percent
):
    docs = build_skewed_corpus()
    scored_df = score_collocations(
        create_dataframe(spark, docs, TEXTS_SCHEMA),
        min_count=6,
        nested_percent=nested_percent,
    )
    expected = brute_force_collocations(docs, 6, nested_percent)
    assert collect_sorted_tuples(scored_df) == expected and not any(
        row[1] == "this page" for row in expected
    )
    sorted_rows = sorted(
        (row for row in expected if row[0] == "en"),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    expected_top = [
        ("en", rank, *row[1:]) for rank, row in enumerate(sorted_rows[:20], 1)
    ]
    assert (
        collect_sorted_tuples(top_collocations(scored_df, 20).filter("lang = 'en'"))
        == expected_top
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    n_tokens = 9 * 10**14
    phrase_count = 10**13
    left_count = 3 * 10**13
    right_count = 3 * 10**13
    counts = [
        ("en", "", 0, n_tokens),
        ("en", "a", 1, left_count),
        ("en", "b", 1, right_count),
        ("en", "c", 1, right_count + 1),
    ]
    counts += [("en", "a b", 2, phrase_count), ("en", "a c", 2, phrase_count)]
    schema = "lang string, phrase string, size int, f long"
    monkeypatch.setattr(
        module, "phrase_counts", lambda *_: create_dataframe(spark, counts, schema)
    )
    assert collect_sorted_tuples(
        score_collocations(None).select("phrase", "score")
    ) == [("a b", 10_000), ("a c", 9_999)]


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = brute_force_collocations(
        [(lang, text) for _, text, lang, *_ in EDGE_CASE_ROWS], 100
    )
    assert (
        collect_sorted_tuples(score_collocations(create_edge_case_documents(spark)))
        == expected
        and expected
    )
    duplicate_counts_df = (
        phrase_counts(create_edge_case_documents(spark).filter("doc_id = 6"), 5, 2)
        .filter("size in (0, 5)")
        .select("phrase", "f")
    )
    assert collect_sorted_tuples(duplicate_counts_df)[:2] == [
        ("", 18),
        ("\0 of some seven words", 2),
    ]
    assert not collect_sorted_tuples(
        top_collocations(
            score_collocations(create_dataframe(spark, [], DOCUMENTS_SCHEMA)), 2000
        )
    )


def test_runs_without_package_installed_on_workers(larger_dir, tmp_path):
    bootstrap_code = f"import sys; sys.path.insert(0, {str(Path(__file__).parents[2])!r}); import runpy; "
    command = [
        sys.executable,
        "-c",
        bootstrap_code + "runpy.run_module('earshot.llm', run_name='__main__')",
        "top_collocations",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [*command, "--data-dir", larger_dir, "--out-dir", "out"],
        cwd=tmp_path,
        env=environment,
        check=True,
    )
    assert list(tmp_path.glob("out/results/top_collocations/part-*"))


def test_larger_corpus_increases_partition_count_not_size(spark, monkeypatch):
    def get_partition_sizes(n_texts):
        shuffle_stats = capture_shuffles(monkeypatch, phrase_counts.__module__)
        texts_df = create_dataframe(
            spark,
            [("en", " ".join(generate_words(n, 100))) for n in range(n_texts)],
            TEXTS_SCHEMA,
        )
        phrase_counts(texts_df.coalesce(1), 5, 3, 200_000)
        (suffix_shuffle,) = [
            shuffle for shuffle in shuffle_stats if "suffixes" in shuffle.columns
        ]
        return suffix_shuffle.sizes

    small_corpus_sizes = get_partition_sizes(400)
    large_corpus_sizes = get_partition_sizes(1600)
    assert len(large_corpus_sizes) >= 3 * len(small_corpus_sizes) and max(
        large_corpus_sizes
    ) < 1.5 * max(small_corpus_sizes)
