"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from itertools import combinations

import duckdb

from earshot.scratch import materialize
from tests.support import create_dataframe, collect_shuffle_stats

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key node label score size rank copies doc piece serial target offset kept digest weight value".split()
SECRET_NAMES = ["password", "passwd", "secret", "token", "api_?key"]


def generate_words(seed, length, vocabulary=3000):
    """Return a list of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(length))
    return [
        "".join(random.Random(word_id).choices("ghiklmnoprstu", k=2 + word_id % 9))
        for word_id in word_ids
    ]


LONG_TEXT = " ".join(generate_words(0, 200_000))

# Nulls, blank and very long texts, ties, a duplicate row, and an ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n", "en", "a", 3),
    (4, "one", None, "b", 3),
    (5, "Twin text, é 😀 \x00 of some seven words", "en", "b", 37),
    (6, "twin  text, é 😀 \x00 of some seven WORDS", "en", None, None),
    (6, "twin  text, é 😀 \x00 of some seven WORDS", "en", None, None),
    (7, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (8, "x" * 50_000, "en", "c", 50_000),
    (8, "the same id with another text", "en", "c", 29),
    (None, "a text without an id", "en", "c", 20),
]


def documents(spark, texts):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_dataframe(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )


def create_edge_case_documents(spark):
    """Create a DataFrame of the edge-case rows, with extra columns that collide with internal column names."""
    return create_dataframe(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).selectExpr(
        "*", *[f"'clash' as `{name}`" for name in CONFLICTING_COLUMNS]
    )


def shingle_set(text, shingle_size):
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts_by_id, shingle_size, threshold_percent):
    """Compare all pairs of texts and return (ID, shingle count, component ID, is kept) for each text."""
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts_by_id.items()
    }

    def is_near_duplicate(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    component_ids = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingle_sets
    )


def plain_secrets(text):
    """Match the fixed secret patterns using unoptimised regexes and return (kind, start, end) sorted by start."""
    name_pattern = "|".join(
        re.sub("[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", name)
        for name in SECRET_NAMES
    )
    assignment_pattern = f"""(?:{name_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *m.span(1))
        for kind, pattern, min_length in rules
        for m in re.finditer(pattern, text)
        if len(m[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(query, **tables):
    """Run a DuckDB query and return the sorted rows. ``tables`` maps view names to Parquet paths."""
    connection = duckdb.connect()
    for name, path in tables.items():
        connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
    return sorted(connection.sql(query).fetchall())


def capture_shuffles(monkeypatch, module_name):
    """Patch a module's ``materialize`` and return a list that collects the shuffle stats of each later call."""
    shuffle_stats = []

    def materialize_spy(df):
        shuffle_stats.extend(collect_shuffle_stats(df))
        return materialize(df)

    monkeypatch.setattr(f"{module_name}.materialize", materialize_spy)
    return shuffle_stats
