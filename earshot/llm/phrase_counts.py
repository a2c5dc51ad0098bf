"""Exact counts of all frequent phrases, using a vertically partitioned word-level suffix tree.

The suffix tree of a corpus is too large for a single task. As in ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011),
it is partitioned into subtrees by word prefix. A prefix whose subtree would exceed the memory budget is extended one
word at a time, and small subtrees are bin-packed into groups up to the budget. Each group is built independently, and
a phrase's count is the sum of the leaf counts below its node. Only the few nodes above the prefixes are shared and
need to be aggregated across groups.

Prefixes are sized and assigned by hash bucket (cell), so the plan size is bounded regardless of vocabulary size.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from earshot.llm.suffix_trees import Leaves, Suffixes, pack_suffixes
from earshot.llm.tokens import cut, iter_slices
from earshot.llm.totals import Batches, sum_over_tasks
from earshot.scratch import materialize, short_lived_shuffles
from earshot.session import get_parallelism, estimate_size_bytes

MEMORY_BYTES = 128 << 20
UNKNOWN_LANGUAGE = "und"

_SLICE_BYTES = 2 << 20
# The plan has at most 2**22 buckets (32 MB) per depth.
_MIN_CELL_BITS, _MAX_CELL_BITS = 14, 22
# A tree is about 64 times the size of the stored text, and each group should have about 64 buckets.
_CELLS_PER_BUDGET_OF_TEXT = 4096
_GROUPS_PER_TASK, _MAX_TASKS = 4, 1 << 17
_TOTAL = np.dtype("<u4")
_SUFFIX_BATCH_SCHEMA = (
    "group_no int, lang string, shared_depth int, suffixes binary, totals binary"
)
_NODE_SCHEMA = "lang string, size int, phrase binary, f bigint"


class PrefixLevel(NamedTuple):
    """Each bucket's first group id and group count at one prefix length. A count of 0 marks an extended bucket."""

    firsts: np.ndarray
    counts: np.ndarray


def phrase_counts(
    docs: DataFrame, max_words: int, min_count: int, memory_bytes: int = MEMORY_BYTES
) -> DataFrame:
    """Return (lang, phrase, size, f) for each phrase of up to ``max_words`` words with frequency >= ``min_count``.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, then into words on spaces
    and tabs. Occurrences may overlap but never cross segments. The empty phrase (size 0) holds the total word count.
    A null ``text`` is treated as empty and a null ``lang`` as 'und'. Rows are not deduplicated, and other columns are
    ignored.
    """
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        "text",
    )
    plan = plan_groups(texts, max_words, memory_bytes)
    n_tasks = min(
        max(
            _count_groups(plan) // _GROUPS_PER_TASK, get_parallelism(docs.sparkSession)
        ),
        _MAX_TASKS,
    )
    # Broadcast plain tuples: unlike task closures, broadcast variables do not serialise class definitions.
    plan_bc = docs.sparkSession.sparkContext.broadcast(list(map(tuple, plan)))

    def build_suffix_batches(batches: Batches) -> Batches:
        levels = list(map(PrefixLevel._make, plan_bc.value))
        return (
            _build_suffix_batch(suffixes, levels)
            for suffixes in _iter_suffixes(batches, max_words)
        )

    def build_subtree(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, lang, shared_depth = key
        for depth, phrases, counts in _merge_leaves(batches, memory_bytes).nodes(
            min_count, shared_depth.as_py()
        ):
            columns = {
                "lang": pa.repeat(lang, len(counts)),
                "size": np.full(len(counts), depth, np.int32),
            }
            yield pa.record_batch(
                {**columns, "phrase": phrases.cast(pa.binary()), "f": counts}
            )

    # Groups are equally sized, so round-robin assignment gives balanced tasks whose size is independent of corpus size.
    shuffled = texts.mapInArrow(
        build_suffix_batches, _SUFFIX_BATCH_SCHEMA
    ).repartitionById(n_tasks, col("group_no"))
    nodes = shuffled.groupBy("group_no", "lang", "shared_depth").applyInArrow(
        build_subtree, _NODE_SCHEMA
    )
    totals = nodes.groupBy(
        "lang", col("phrase").cast("string").alias("phrase"), "size"
    ).agg(F.sum("f").alias("f"))
    with short_lived_shuffles(docs.sparkSession):
        return materialize(totals.filter(col("f") >= min_count))


def plan_groups(
    texts: DataFrame, max_words: int, memory_bytes: int
) -> list[PrefixLevel]:
    """Assign prefix buckets to groups, making one pass over ``texts`` (lang, text) per prefix length."""
    target_bits = math.log2(
        1 + estimate_size_bytes(texts) * _CELLS_PER_BUDGET_OF_TEXT // memory_bytes
    )
    n_buckets = 1 << min(max(math.ceil(target_bits), _MIN_CELL_BITS), _MAX_CELL_BITS)
    plan = []
    while not plan or not plan[-1].counts.all():
        loads = _next_level_loads(texts, plan, n_buckets, max_words)
        if not plan:
            # Lower the budget for a small corpus so that every core still gets a few groups.
            memory_bytes = min(
                memory_bytes,
                max(
                    loads.sum() / (2 * get_parallelism(texts.sparkSession)),
                    _SLICE_BYTES,
                ),
            )
        plan.append(
            group_cells(
                loads,
                memory_bytes,
                _count_groups(plan),
                can_extend=len(plan) + 1 < max_words,
            )
        )
    return plan


def _count_groups(plan: Sequence[PrefixLevel]) -> int:
    return int((plan[-1].firsts + plan[-1].counts).max()) if plan else 0


def group_cells(
    loads: np.ndarray, budget: float, start_id: int, can_extend: bool
) -> PrefixLevel:
    """Pack buckets into groups in descending order of load, with group ids starting at ``start_id``.

    A bucket that exceeds the budget has its prefixes extended. At the maximum depth it is split across several groups
    instead; identical suffixes still go to the same group, but they merge into a single leaf.
    """
    is_oversized = loads > budget
    counts = np.where(
        is_oversized, 0 if can_extend else np.ceil(loads / budget), 1
    ).astype(np.int32)
    first_ids = (
        start_id + np.cumsum(counts * is_oversized) - counts * is_oversized
    ).astype(np.int32)
    packable = np.argsort(-loads, kind="stable")[np.count_nonzero(is_oversized) :]
    cum_loads = np.append(0, np.cumsum(loads[packable]))
    start = 0
    group_id = start_id + counts[is_oversized].sum()
    while start < len(packable):
        end = max(
            cum_loads.searchsorted(cum_loads[start] + budget, "right") - 1, start + 1
        )
        first_ids[packable[start:end]], start, group_id = group_id, end, group_id + 1
    return PrefixLevel(first_ids, counts)


def _iter_suffixes(batches: Batches, max_words: int) -> Iterator[Suffixes]:
    """Yield the suffixes of all texts in single-language slices of a few megabytes."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        rows_by_lang = np.split(
            np.argsort(langs.indices, kind="stable"),
            np.cumsum(np.bincount(langs.indices)),
        )
        for lang, rows in zip(langs.dictionary.to_pylist(), rows_by_lang):
            for texts in iter_slices(batch["text"].take(rows), _SLICE_BYTES):
                if len((suffixes := Suffixes(lang, texts, max_words)).numbers):
                    yield suffixes


def _cells(prefix_hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (prefix_hashes & np.uint64(n_buckets - 1)).view(np.int64)


def _next_level_loads(
    texts: DataFrame, plan: Sequence[PrefixLevel], n_buckets: int, max_words: int
) -> np.ndarray:
    """Estimate memory per bucket at the next prefix length, counting only suffixes not yet assigned to a group."""
    is_extended_bc = texts.sparkSession.sparkContext.broadcast(
        [level.counts == 0 for level in plan]
    )

    def estimate_loads(batches: Batches) -> np.ndarray:
        loads = np.zeros(n_buckets, np.int64)
        for suffixes in _iter_suffixes(batches, max_words):
            indices = suffixes.numbers
            prefix_hashes = suffixes.extended(suffixes.roots(indices), indices, 0)
            for depth, is_extended in enumerate(is_extended_bc.value, 1):
                is_unassigned = is_extended[_cells(prefix_hashes, n_buckets)]
                indices = indices[is_unassigned]
                prefix_hashes = suffixes.extended(
                    prefix_hashes[is_unassigned], indices, depth
                )
            np.add.at(loads, _cells(prefix_hashes, n_buckets), suffixes.memory(indices))
        return loads

    return sum_over_tasks(texts, estimate_loads, n_buckets).astype(float)


def _build_suffix_batch(
    suffixes: Suffixes, plan: Sequence[PrefixLevel]
) -> pa.RecordBatch:
    """Pack the distinct suffixes and their occurrence counts into one row per target group."""
    distinct_suffixes, totals, indices = suffixes.different()
    sort_keys = np.empty(len(indices), np.int64)
    depths = np.empty(len(indices), np.int32)
    unassigned = np.arange(len(indices))
    prefix_hashes = suffixes.roots(indices)
    for depth, level in enumerate(plan):
        prefix_hashes = suffixes.extended(prefix_hashes, indices[unassigned], depth)
        buckets = _cells(prefix_hashes, len(level.counts))
        group_counts = level.counts[buckets]
        group_ids = level.firsts[buckets] + (
            (prefix_hashes >> np.uint64(32)).view(np.int64) * group_counts >> 32
        )
        # Keep suffixes with the same prefix adjacent within each group to improve shuffle compression.
        sort_keys[unassigned], depths[unassigned] = (
            group_ids << _MAX_CELL_BITS | buckets,
            depth,
        )
        unassigned = unassigned[group_counts == 0]
        prefix_hashes = prefix_hashes[group_counts == 0]
    order = np.argsort(sort_keys)
    group_ids = sort_keys[order] >> _MAX_CELL_BITS
    bounds = np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
    return pa.record_batch(
        {
            "group_no": group_ids[bounds[:-1]].astype(np.int32),
            "lang": pa.repeat(suffixes.lang, len(bounds) - 1),
            "shared_depth": depths[order[bounds[:-1]]],
            "suffixes": pack_suffixes(distinct_suffixes.take(order), bounds).cast(
                pa.binary()
            ),
            "totals": cut(totals[order].astype(_TOTAL), _TOTAL.itemsize * bounds).cast(
                pa.binary()
            ),
        }
    )


def _merge_leaves(batches: Batches, memory_bytes: int) -> Leaves:
    """Merge a group's leaves incrementally, since every map task may emit the same frequent suffix."""
    parts, unmerged_bytes = [], 0
    for batch in batches:
        suffixes, totals = (
            b"".join(batch[name].to_pylist()) for name in ("suffixes", "totals")
        )
        if unmerged_bytes > memory_bytes // 4:
            parts, unmerged_bytes = [Leaves.merge(parts)], 0
        parts.append(Leaves.unpack(suffixes, np.frombuffer(totals, _TOTAL)))
        unmerged_bytes += len(suffixes)
    return Leaves.merge(parts)
