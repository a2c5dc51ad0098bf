"""Iterative training on a sparse bipartite graph with a vector per vertex, such as user and song latent factors.

The pairs are partitioned once into a 2D grid of shards, left ids by row and right ids by column, and never reshuffled.
Each vector is therefore needed in only one row or column, by about sqrt(n_shards) shards. A cell skewed by a hot user
or song is salted into several shards. The vectors are partitioned into blocks. Each step takes two shuffles: each block
sends the shards of its row or column the vectors they need, and each shard returns one partial sum per vector. Neither
the pairs nor the model are ever collected in one place. A step's shuffle files are deleted once its result is
checkpointed, so disk usage does not grow with the number of steps. In a large graph, blocks are not reshuffled either.

Shards and blocks are RDD partitions that hold numpy arrays. Joining DataFrames would shuffle a vector per pair in
every step, and grouping them into the same blocks spends more time on planning each step than on computing it.
"""

import logging
import math
import pickle
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import nullcontext
from functools import partial
from operator import itemgetter
from types import SimpleNamespace as Record
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from earshot import folders
from earshot.functions.matrices import to_contiguous_array, from_matrix, to_matrix
from earshot.operators.shards import LEFT, RIGHT, UpdateRule, Shard
from earshot.scratch import get_checkpoint_dir
from earshot.session import run_concurrently, get_parallelism, create_small_dataframe
from earshot.sources.epochs import StepStore, TrainingCheckpoint

log = logging.getLogger(__name__)

SHARD_PAIRS = 1_000_000

# Sizes in vector elements: the minimum that justifies a task, the maximum per block, and the maximum sent to a shard.
_MIN_TASK_NUMBERS = 1_000_000
_BLOCK_NUMBERS = 4_000_000
_SHARD_NUMBERS = 32_000_000

_CHECKPOINT_STEPS = 10

# Approximate number of vector elements allowed in shuffle files before a checkpoint is forced.
_SHUFFLED_NUMBERS = 128_000_000
# The currently open graphs, which share that shuffle budget.
_OPEN_GRAPHS: set["PairGraph"] = set()
# Steps that exceed the budget run one at a time to limit disk usage. Each has enough tasks for many cores anyway.
_LARGE_STEP = threading.Lock()

# Up to this many vector elements per step, including the blocks in the shuffle is faster than caching them.
_RIDING_NUMBERS = 10_000_000

# Number of large summaries that one task merges in the tree aggregation.
_TREE_FAN_IN = 32

# A record keyed by shard or block number, which is also its partition index.
KeyedRecord = tuple[int, Record]


class TrainingProgress(NamedTuple):
    """The blocks at a checkpoint and the cost of each step so far."""

    blocks: RDD
    costs: np.ndarray


class _Layout(NamedTuple):
    """Partitioning scheme: the grid shape (rows, columns), the total shard count and each side's block numbers."""

    grid: tuple[int, int]
    n_shards: int
    blocks: tuple[range, range]

    @classmethod
    def fitting(
        cls,
        n_pairs: int,
        n_left: int,
        n_right: int,
        width: int,
        shard_pairs: int,
        n_cores: int,
    ) -> "_Layout":
        """Choose a layout with enough cells and blocks to bound task memory and use the available cores."""
        # Per side, a shard receives at most one vector per pair, and at most one per id in its row or column.
        max_vectors = max(_SHARD_NUMBERS // (2 * width), 1)
        min_cells = min(
            math.ceil(n_pairs / max_vectors),
            math.ceil(n_left / max_vectors) * math.ceil(n_right / max_vectors),
        )
        n_cells = max(
            math.ceil(n_pairs / shard_pairs),
            min_cells,
            min(n_cores, n_pairs * width // _MIN_TASK_NUMBERS),
            2,
        )
        # At worst, left vectors are replicated to every column and right ones to every row. Minimise that total.
        n_columns = min(
            max(round(math.sqrt(n_cells * n_right / max(n_left, 1))), 1), n_cells
        )
        n_rows = math.ceil(n_cells / n_columns)
        if n_cells <= n_cores < n_rows * n_columns:
            # Rounding up would add a second wave of tasks to every step.
            n_columns = max(
                count for count in range(1, n_columns) if n_cells % count == 0
            )
            n_rows = n_cells // n_columns

        def count_blocks(n_vectors: int, n_replicas: int) -> int:
            parallelism = min(
                math.ceil(
                    min(n_vectors * n_replicas, n_pairs) * width / _MIN_TASK_NUMBERS
                ),
                n_cells // 2,
                n_cores,
            )
            return max(math.ceil(n_vectors * width / _BLOCK_NUMBERS), parallelism, 1)

        n_left_blocks = count_blocks(n_left, n_columns)
        n_right_blocks = count_blocks(n_right, n_rows)
        return cls(
            (n_rows, n_columns),
            n_rows * n_columns,
            (
                range(n_left_blocks),
                range(n_left_blocks, n_left_blocks + n_right_blocks),
            ),
        )

    @property
    def n_blocks(self) -> int:
        """Total number of blocks across both sides."""
        return self.blocks[RIGHT].stop

    def copies(self, n_pairs: int, n_left: int, n_right: int) -> int:
        """Return an upper bound on the total number of vector copies that the shards request."""
        n_rows, n_columns = self.grid
        return min(n_left * n_columns, n_pairs) + min(n_right * n_rows, n_pairs)

    def relays(self, side: int) -> list[range]:
        """Return the target blocks on the other side for each shard that relays this side's small summary."""
        target_blocks = self.blocks[1 - side]
        n_relays = min(math.isqrt(len(target_blocks)), self.n_shards)
        return [target_blocks[shard::n_relays] for shard in range(n_relays)]

    def block_of(self, side: int, id_column: str) -> str:
        """Return a SQL expression that maps an id to its block number."""
        return f"{self.blocks[side].start} + {_build_hash_range_expr(side, id_column, len(self.blocks[side]))}"

    def cell_of(self, left_column: str, right_column: str) -> str:
        """Return a SQL expression that maps a pair to its grid cell."""
        n_rows, n_columns = self.grid
        return f"int({_build_hash_range_expr(LEFT, left_column, n_rows)} * {n_columns} + {_build_hash_range_expr(RIGHT, right_column, n_columns)})"


def _build_hash_range_expr(side: int, id_column: str, n_ranges: int) -> str:
    """Build a SQL expression that assigns an id to one of ``n_ranges`` equal hash ranges.

    Blocks and the grid are range-partitioned on the same hash, so each block overlaps few rows or columns.
    """
    return f"shiftright(shiftrightunsigned(xxhash64({id_column}, {side}), 32) * {n_ranges}, 32)"


class PairGraph:
    """Pairs (left id, right id, value) partitioned for iteration, with the initial (id, vector) rows of both sides.

    Pairs must be distinct, and both ids of a pair must have a vector. Vectors without pairs are never updated.
    ``width`` is the maximum number of elements sent per vector. Use as a context manager to release the cached RDDs.
    """

    def __init__(
        self,
        pairs: DataFrame,
        left: DataFrame,
        right: DataFrame,
        width: int,
        shard_pairs: int = SHARD_PAIRS,
    ):
        self._spark = pairs.sparkSession
        self._width = width
        self._schema = "side bigint, id {}, vector {}".format(
            *[data_type for _, data_type in left.dtypes]
        )
        get_checkpoint_dir(self._spark)
        counts = run_concurrently(self._spark, pairs.count, left.count, right.count)
        layout = _Layout.fitting(
            *counts, width, shard_pairs, get_parallelism(self._spark)
        )
        (self._layout, shards), blocks = run_concurrently(
            self._spark,
            partial(_shards, pairs, counts[0], layout),
            partial(_build_vector_blocks, left, right, layout),
        )
        self._named_shards = shards.partitionBy(self._layout.n_shards)
        self._shards = self._named_shards.mapValues(_drop_ids).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._start = self._routed(blocks).persist(StorageLevel.MEMORY_AND_DISK)
        # Each vector copy is sent to a shard and returned as partial sums. Its block is also shuffled both ways.
        self._step_numbers = (
            2 * width * (self._layout.copies(*counts) + sum(counts[1:]))
        )
        self._summarised = self._start
        self._broadcasts: list[Broadcast] = []
        self._shuffled: list[RDD] = []
        self._staying: list[RDD] = []
        if self._step_numbers > _RIDING_NUMBERS:
            self._settle()

    def __enter__(self) -> "PairGraph":
        _OPEN_GRAPHS.add(self)
        return self

    def __exit__(self, *_: object) -> None:
        _OPEN_GRAPHS.discard(self)
        for cached in (
            self._shards,
            self._start,
            self._summarised,
            *self._broadcasts,
            *self._staying,
        ):
            cached.unpersist()
        for rdd in (self._start, self._shards):
            rdd.cleanShuffleDependencies()

    def run(
        self,
        rule: UpdateRule,
        steps: int,
        resume_from: Sequence[DataFrame] | None = None,
        first_step: int = 0,
        every: int = _CHECKPOINT_STEPS,
    ) -> Iterator[TrainingProgress]:
        """Apply the update rule iteratively, yielding a checkpoint at intervals of ``every`` steps and at the end.

        ``resume_from`` overrides the initial left and right vectors, e.g. with those of an earlier checkpoint. The step
        numbers passed to the rule start at ``first_step``. Each checkpoint replaces the previous one, so only the
        latest ``TrainingProgress`` of a run can be read.
        """
        if steps < 1:
            raise ValueError("at least one step is needed")
        blocks = (
            self._start
            if resume_from is None
            else self._routed(_build_vector_blocks(*resume_from, self._layout))
        )
        all_steps = range(first_step, first_step + steps)
        for n_completed in range(0, steps, every):
            interval_steps = all_steps[n_completed : n_completed + every]
            steps_per_batch = max(
                _SHUFFLED_NUMBERS
                // max(len(_OPEN_GRAPHS) * self._step_numbers, self._step_numbers, 1),
                1,
            )
            for offset in range(0, len(interval_steps), steps_per_batch):
                with (
                    _LARGE_STEP
                    if self._step_numbers > _SHUFFLED_NUMBERS
                    else nullcontext()
                ):
                    blocks, block_costs = self._advanced(
                        blocks, rule, interval_steps[offset : offset + steps_per_batch]
                    )
            with np.errstate(all="ignore"):
                costs = (
                    np.sum(block_costs, axis=0)
                    if block_costs
                    else np.zeros(n_completed + len(interval_steps))
                )
            yield TrainingProgress(blocks, costs)

    def finish(
        self,
        rule: UpdateRule,
        steps: int,
        store: StepStore | None,
        every: int = _CHECKPOINT_STEPS,
    ) -> TrainingProgress:
        """Run to completion. If a store is given, resume from its latest checkpoint and save intermediate ones."""
        settings = (rule, self._width)
        previous_costs = []
        resume_from = None
        if store and (checkpoint := store.latest(settings, steps)):
            previous_costs = checkpoint.costs
            resume_from = [
                checkpoint.parameters.filter(f"side = {side}").select("id", "vector")
                for side in (LEFT, RIGHT)
            ]
            log.info("going on after %d saved steps of %s", len(previous_costs), rule)
        for progress in self.run(
            rule, steps - len(previous_costs), resume_from, len(previous_costs), every
        ):
            costs = previous_costs + progress.costs.tolist()
            if store and len(costs) < steps:
                store.save(settings, TrainingCheckpoint(self.vectors(progress), costs))
        return TrainingProgress(progress.blocks, np.array(costs))

    def vectors(self, progress: TrainingProgress) -> DataFrame:
        """Return the vectors at a checkpoint as rows of ``side``, ``id`` and ``vector``."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for side, ids, vectors in map(
                    pickle.loads, batch["packed"].to_pylist()
                ):
                    yield pa.record_batch(
                        {
                            "side": np.full(len(ids), side),
                            "id": ids,
                            "vector": from_matrix(vectors),
                        }
                    )

        packed = progress.blocks.map(
            lambda block: [pickle.dumps((block.side, block.ids, block.vectors))]
        )
        return self._spark.createDataFrame(packed, "packed binary").mapInArrow(
            unpack_blocks, self._schema
        )

    def _settle(self) -> None:
        """Materialize the cached blocks and shards, then delete their shuffle files.

        Spark reruns those shuffles only if a cached partition is lost.
        """
        cached_rdds = self._start, self._shards
        run_concurrently(self._spark, *[rdd._jrdd.count for rdd in cached_rdds])
        for rdd in cached_rdds:
            rdd.cleanShuffleDependencies(blocking=True)

    def _routed(self, blocks: RDD) -> RDD:
        blocks_and_requests = blocks.union(
            self._named_shards.flatMap(_emit_vector_requests)
        ).partitionBy(self._layout.n_blocks)
        return _drop_keys(blocks_and_requests).mapPartitions(
            _with_routes, preservesPartitioning=True
        )

    def _advanced(
        self, previous_blocks: RDD, rule: UpdateRule, steps: range
    ) -> tuple[RDD, list]:
        """Run the given steps and return the checkpointed blocks and their per-block costs.

        Intermediate shuffle files, cached data and the previous checkpoint are cleaned up.
        """
        blocks = self._after(previous_blocks, rule, steps).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        blocks.checkpoint()
        block_costs = blocks.map(lambda block: block.costs).collect()
        while self._shuffled:
            self._shuffled.pop().cleanShuffleDependencies(blocking=True)
        for resources in (self._broadcasts, self._staying):
            while resources:
                resources.pop().unpersist()
        blocks.unpersist()
        if previous_checkpoint := previous_blocks.getCheckpointFile():
            filesystem, path = folders.locate(self._spark, previous_checkpoint)
            filesystem.delete(path, True)
        return blocks, block_costs

    def _after(self, blocks: RDD, rule: UpdateRule, steps: range) -> RDD:
        """Return an unevaluated RDD of the blocks after the given steps."""
        layout = self._layout
        shuffle_blocks = self._step_numbers <= _RIDING_NUMBERS
        for step in steps:
            summaries = (
                self._merged_summaries(blocks, rule, step)
                if rule.has_large_summary
                else None
            )
            vectors = blocks.flatMap(
                partial(
                    _emit_vectors,
                    rule=rule,
                    step=step,
                    layout=layout,
                    rides=shuffle_blocks,
                )
            )
            # The RDDs are co-partitioned, so their union puts a shard and its vectors in the same task.
            shards_and_vectors = self._shards.union(
                vectors.partitionBy(layout.n_shards)
            ).values()
            sums = shards_and_vectors.mapPartitions(
                partial(_emit_partial_sums, rule=rule, step=step)
            ).partitionBy(layout.n_blocks)
            blocks_and_sums = (
                _drop_keys(sums) if shuffle_blocks else _drop_keys(sums).union(blocks)
            )
            blocks = blocks_and_sums.mapPartitions(
                partial(_update_block, rule=rule, merged=summaries),
                preservesPartitioning=True,
            )
            self._shuffled.append(sums)
            if not shuffle_blocks:
                self._staying.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        return blocks

    def _merged_summaries(self, blocks: RDD, rule: UpdateRule, step: int) -> Broadcast:
        """Tree-aggregate and broadcast each side's summary. This materializes the blocks and leaves them cached."""

        def merge(acc: dict, other: dict) -> dict:
            return acc | {
                side: rule.combine(acc[side], summary) if side in acc else summary
                for side, summary in other.items()
            }

        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        summaries = blocks.map(
            lambda block: {block.side: rule.summary(block.side, block.vectors, step)}
        )
        merged = summaries.treeAggregate(
            {}, merge, merge, math.ceil(math.log(self._layout.n_blocks, _TREE_FAN_IN))
        )
        if self._summarised is not blocks:
            self._summarised.unpersist()
        self._summarised = blocks
        self._broadcasts.append(self._spark.sparkContext.broadcast(merged))
        return self._broadcasts[-1]


def _drop_keys(keyed_rdd: RDD) -> RDD:
    """Drop the keys but preserve the partitioner, so that a later union is partition-aware."""
    return keyed_rdd.map(itemgetter(1), preservesPartitioning=True)


def _pack_record(number: int, **fields: object) -> pa.Table:
    """Pickle a whole shard or block into one value, so that it passes from Arrow to an RDD without row conversion."""
    return pa.table(
        {"packed": [pickle.dumps((number, Record(number=number, **fields)))]}
    )


def _assign_shards(
    pairs: DataFrame, n_pairs: int, layout: _Layout
) -> tuple[int, DataFrame]:
    """Return the shard count and the pairs with a ``shard`` column: their grid cell, salted if the cell is skewed."""
    sharded_pairs = pairs.toDF("id_0", "id_1", "value").selectExpr(
        "*", f"{layout.cell_of('id_0', 'id_1')} as shard"
    )
    required_salts = F.round(F.count("*") / (max(n_pairs, 1) / layout.n_shards)).cast(
        "int"
    )
    n_shards, skewed_cells = layout.n_shards, []
    for cell, n_salts in sorted(
        sharded_pairs.groupBy("shard")
        .agg(required_salts.alias("parts"))
        .filter("parts > 1")
        .collect()
    ):
        skewed_cells.append((cell, n_salts, n_shards - 1))
        n_shards += n_salts - 1
    if not skewed_cells:
        return n_shards, sharded_pairs
    salt_lookup = broadcast(
        create_small_dataframe(
            pairs.sparkSession, skewed_cells, "shard int, parts int, after int"
        )
    )
    salted_shard = expr(
        "coalesce(after + nullif(pmod(hash(id_0, id_1), parts), 0), shard)"
    )
    return n_shards, sharded_pairs.join(salt_lookup, "shard", "left").withColumn(
        "shard", salted_shard
    ).select(sharded_pairs.columns)


def _shards(pairs: DataFrame, n_pairs: int, layout: _Layout) -> tuple[_Layout, RDD]:
    """Return the final layout and its shards. Each shard indexes its ids by block, matching its stacked vectors."""

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        ids_by_block = {}
        endpoints = []
        for side in (LEFT, RIGHT):
            side_ids = table.select([f"block_{side}", f"id_{side}"]).rename_columns(
                ["block", "id"]
            )
            distinct_ids = side_ids.group_by(
                ["block", "id"], use_threads=False
            ).aggregate([])
            blocks, ids = distinct_ids.sort_by(
                [("block", "ascending"), ("id", "ascending")]
            ).columns
            endpoints.append(pc.index_in(side_ids["id"], ids).to_numpy())
            for block, offset, count in zip(
                *np.unique(blocks, return_index=True, return_counts=True)
            ):
                ids_by_block[int(block)] = to_contiguous_array(
                    ids.take(np.arange(offset, offset + count))
                )
        order_by_right = np.argsort(endpoints[RIGHT], kind="stable").astype(np.int32)
        fields = {
            "wanted": ids_by_block,
            "ends": endpoints,
            "values": table["value"].to_numpy(),
            "order_by_right": order_by_right,
        }
        yield from _pack_record(
            table["shard"][0].as_py(), kind="pairs", **fields
        ).to_batches()

    n_shards, sharded_pairs = _assign_shards(pairs, n_pairs, layout)
    packed = (
        sharded_pairs.repartitionById(n_shards, col("shard"))
        .selectExpr(
            "*",
            *[
                f"{layout.block_of(side, f'id_{side}')} as block_{side}"
                for side in (LEFT, RIGHT)
            ],
        )
        .sortWithinPartitions("block_0", "id_0", "id_1")
        .mapInArrow(pack_shard, "packed binary")
    )
    return layout._replace(n_shards=n_shards), packed.rdd.map(
        lambda row: pickle.loads(row.packed)
    )


def _build_vector_blocks(left: DataFrame, right: DataFrame, layout: _Layout) -> RDD:
    """Hash-partition the vectors of both sides into blocks."""

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        (side, block_id), table = (part.as_py() for part in key), table.sort_by("id")
        ids = to_contiguous_array(table["id"])
        vectors = to_matrix(table["vector"], None)
        return _pack_record(
            block_id,
            kind="block",
            side=side,
            ids=ids,
            vectors=vectors,
            routes={},
            costs=[],
        )

    left, right = (
        vectors.toDF("id", "vector").selectExpr(
            "*", f"{side} as side", f"{layout.block_of(side, 'id')} as block"
        )
        for side, vectors in enumerate((left, right))
    )
    packed = (
        left.union(right)
        .groupBy("side", "block")
        .applyInArrow(pack_block, "packed binary")
    )
    return packed.rdd.map(lambda row: pickle.loads(row.packed))


def _drop_ids(pairs: Record) -> Record:
    """Drop a shard's ids. Training steps use positional indices, so ids are only needed to build routing tables."""
    return Record(
        **{name: field for name, field in vars(pairs).items() if name != "wanted"}
    )


def _emit_vector_requests(shard: KeyedRecord) -> Iterator[KeyedRecord]:
    shard_id, pairs = shard
    return (
        (block, Record(kind="request", shard=shard_id, ids=ids))
        for block, ids in pairs.wanted.items()
    )


def _with_routes(records: Iterable[Record]) -> Iterator[Record]:
    """Set a block's routing table, ``routes``, which maps each shard to the row indices of its requested vectors."""
    records = list(records)
    blocks, requests = (
        [record for record in records if record.kind == kind]
        for kind in ("block", "request")
    )
    if requests:
        requested_ids = pa.chunked_array([request.ids for request in requests])
        if (
            not blocks
            or (row_indices := pc.index_in(requested_ids, blocks[0].ids)).null_count
        ):
            raise ValueError("a pair names an id that has no vector")
        routes = np.split(
            row_indices.to_numpy(),
            np.cumsum([len(request.ids) for request in requests]),
        )
        blocks[0].routes = {
            request.shard: route for request, route in zip(requests, routes)
        }
    yield from blocks


def _emit_vectors(
    block: Record, rule: UpdateRule, step: int, layout: _Layout, rides: bool = True
) -> Iterator[KeyedRecord]:
    block_metadata = {
        "side": block.side,
        "block": block.number,
        "block_size": len(block.vectors),
    }
    outgoing_vectors = rule.needed(block.side, block.vectors, step)
    for shard, row_indices in block.routes.items():
        yield shard, Record(
            kind="vectors",
            rows=row_indices,
            vectors=outgoing_vectors.take(row_indices, axis=0),
            **block_metadata,
        )
    if rides:
        # Shuffle the block itself through one of the shards, so that no per-step state has to be cached.
        yield block.number, block
    with np.errstate(all="ignore"):
        summary = (
            None
            if rule.has_large_summary
            else rule.summary(block.side, block.vectors, step)
        )
    if summary is not None:
        for shard, target_blocks in enumerate(layout.relays(block.side)):
            yield shard, Record(
                kind="summary", side=block.side, summary=summary, served=target_blocks
            )


def _emit_partial_sums(
    records: Iterable[Record], rule: UpdateRule, step: int
) -> Iterator[KeyedRecord]:
    """Emit partial sums to each block that sent vectors. The first few shards also merge and relay small summaries."""
    pairs, messages, summaries = None, [], {}
    for record in records:
        match record.kind:
            case "pairs":
                pairs = record
            case "vectors":
                messages.append(record)
            case "block":
                yield record.number, record
            case "summary" if record.side in summaries:
                summaries[record.side].summary = rule.combine(
                    summaries[record.side].summary, record.summary
                )
            case "summary":
                summaries[record.side] = record
    yield from (
        (block, summary) for summary in summaries.values() for block in summary.served
    )
    if pairs is None:
        return

    messages.sort(key=lambda message: message.block)
    messages_by_side = [
        [message for message in messages if message.side == side]
        for side in (LEFT, RIGHT)
    ]
    # Pop the vectors from the messages and free them before emitting the sums, so a task holds only one copy.
    vectors = tuple(
        np.concatenate([vars(message).pop("vectors") for message in side_messages])
        for side_messages in messages_by_side
    )
    endpoints = tuple(indices.astype(np.intp) for indices in pairs.ends)
    with np.errstate(all="ignore"):
        *sums, cost = rule.pair_sums(
            Shard(vectors, endpoints, pairs.values, pairs.order_by_right), step
        )
    del vectors, endpoints
    yield messages[0].block, Record(kind="cost", cost=cost)
    for side_messages, side_sums in zip(messages_by_side, sums):
        if side_sums is not None:
            for message, end in zip(
                side_messages,
                np.cumsum([len(message.rows) for message in side_messages]),
            ):
                partial_sums = side_sums[end - len(message.rows) : end]
                yield message.block, Record(
                    kind="sums",
                    rows=message.rows,
                    sums=partial_sums,
                    block_size=message.block_size,
                )


def _update_block(
    records: Iterable[Record], rule: UpdateRule, merged: Broadcast | None
) -> Iterator[Record]:
    """Accumulate the shards' partial sums as they arrive, then update the block's vectors that have pairs."""
    block = None
    other_side_summary = None
    sums = None
    has_pairs = None
    cost = 0.0
    with np.errstate(all="ignore"):
        for record in records:
            match record.kind:
                case "block":
                    block = record
                case "summary":
                    other_side_summary = record.summary
                case "cost":
                    cost += record.cost
                case "sums":
                    partial_sums = rule.expanded(record.sums)
                    if sums is None:
                        sums = np.zeros(
                            (record.block_size, partial_sums.shape[1]),
                            partial_sums.dtype,
                        )
                        has_pairs = np.zeros((record.block_size, 1), bool)
                    sums[record.rows] += partial_sums
                    has_pairs[record.rows] = True
        if block is None:
            return
        if merged is not None:
            other_side_summary = merged.value.get(1 - block.side)
        block.costs.append(cost + rule.block_cost(block.vectors, other_side_summary))
        if sums is not None:
            block.vectors = np.where(
                has_pairs,
                rule.update(block.vectors, sums, other_side_summary),
                block.vectors,
            )
    yield block
