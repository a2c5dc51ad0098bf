"""Exact top-k similarity search between two sets of vectors, each given as rows of ``id`` and ``vec``.

Results have ``query_id``, ``place`` (1-based rank), ``match_id``, ``score`` and ``rounded``. Matches are ranked by
rounded score, with ties broken by the smallest ``match_id``.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_set, desc, explode, expr

from earshot.functions.matrices import to_lists
from earshot.functions.vectors import is_nonzero, norm
from earshot.operators.candidates import CandidateBlock, Measure, prepare_vectors
from earshot.operators.clusters import (
    SAMPLE_PER_CLUSTER,
    fit_centroids,
    split_into_batches,
    with_nearest_centroid,
)
from earshot.operators.leaderboard import TOLERANCE, get_matches_type
from earshot.operators.ordering import top_per_group, with_position
from earshot.operators.tiles import TILE_KEY, partition_into_tiles
from earshot.scratch import materialize
from earshot.session import repartition_by_key, spread

# Maximum size of the vector data that is broadcast or held by one side of a tile.
BLOCK_BYTES = 32 << 20
_TILE_QUERIES = 50_000

# Number of cones (clusters by direction) per block, and the maximum size of their training sample in blocks.
_CONES_PER_BLOCK, _SAMPLE_BLOCKS = 8, 4


def best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: Measure = "dot",
    excluded: DataFrame | None = None,
    skip_self: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by dot product, its sigmoid, or cosine similarity.

    Candidates are sorted by descending norm and split into blocks. Only the first block is broadcast. A dot product
    is bounded by the product of the norms, so a query's scores in the first block determine which later blocks can
    be pruned; it is shuffled only to the rest. Norms give no bound on cosine similarity, so for that measure
    candidates that exceed one block are clustered by direction instead. Cosine similarity is undefined for zero
    vectors, so they are dropped under that measure.

    ``excluded`` lists pairs of ``query_id`` and ``match_id`` that must not be returned.
    """
    queries = filter_valid_vectors(queries, measure).withColumnRenamed("id", "query_id")
    candidates = filter_valid_vectors(candidates, measure)
    n_candidates, block_rows = get_count_and_block_rows(candidates, block_bytes)
    if n_candidates <= block_rows:
        blocks, max_norms = (
            candidates.selectExpr("id as match_id", "vec", "0 as cell"),
            [],
        )
    elif measure == "cosine":
        n_cones = 1 + min(
            _CONES_PER_BLOCK * n_candidates // block_rows,
            _SAMPLE_BLOCKS * block_rows // SAMPLE_PER_CLUSTER,
        )
        search = partial(
            search_cells,
            k=k,
            measure=measure,
            skip_self=skip_self,
            block_rows=block_rows,
        )
        return _search_cones(
            queries,
            candidates,
            fit_centroids(candidates, n_cones, measure),
            excluded,
            search,
            k,
        )
    else:
        blocks, max_norms = _assign_blocks_by_norm(candidates, block_rows)
    block_exclusions = (
        None if excluded is None else _group_exclusions_by_block(excluded, blocks)
    )
    max_copies = k + 1 if excluded is None else None
    first_block = CandidateBlock(
        blocks.filter("cell = 0").drop("cell").toArrow(), measure, max_copies
    )
    broadcast_block = queries.sparkSession.sparkContext.broadcast(first_block)

    def search_first_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's matches in the first block and ``reach``, the number of further blocks it must probe."""
        for batch in batches:
            matches, required_norms = broadcast_block.value.search(batch, k, skip_self)
            n_remaining_blocks = np.searchsorted(
                -np.array(max_norms), -required_norms, side="right"
            )
            columns = {
                "query_id": batch["query_id"],
                "matches": matches,
                "reach": n_remaining_blocks,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "vec": pc.if_else(n_remaining_blocks > 0, batch["vec"], None),
                }
            )

    schema = (
        f"{_build_matches_schema(queries, blocks)}, reach bigint, vec array<double>"
    )
    if block_exclusions is None:
        initial_matches = spread(queries).mapInArrow(search_first_block, schema)
    else:
        queries_with_exclusions = repartition_by_key(queries, "query_id").join(
            block_exclusions.filter("cell = 0"), "query_id", "left"
        )
        initial_matches = queries_with_exclusions.mapInArrow(search_first_block, schema)
    if not max_norms:
        return _explode_final_matches(initial_matches)
    initial_matches = materialize(initial_matches)
    completed = initial_matches.filter("reach = 0")
    pending = initial_matches.filter("reach > 0")
    probes = pending.selectExpr(
        "query_id",
        "vec",
        f"get(matches, {k - 1}).rounded as bar",
        "explode(sequence(1, int(reach))) as cell",
    )
    if block_exclusions is not None:
        probes = probes.join(block_exclusions, ["query_id", "cell"], "left")
    extra_matches = search_cells(
        probes, blocks.filter("cell > 0"), k, measure, skip_self, block_rows
    )
    return _explode_final_matches(completed).unionByName(
        merge_top_k_matches(
            pending.select(extra_matches.columns).unionByName(extra_matches), k
        )
    )


def _explode_final_matches(final_matches: DataFrame) -> DataFrame:
    """Explode match arrays into ranked rows. The arrays are already final, so no shuffle is needed."""
    return final_matches.selectExpr("query_id", "posexplode(matches)").selectExpr(
        "query_id", "pos + 1 as place", "col.*"
    )


def filter_valid_vectors(vectors: DataFrame, measure: Measure) -> DataFrame:
    """Keep the vectors for which the measure is defined and cast them to double precision."""
    valid_vectors = (
        vectors.filter(is_nonzero("vec")) if measure == "cosine" else vectors
    )
    return valid_vectors.selectExpr("id", "cast(vec as array<double>) as vec")


def get_count_and_block_rows(vectors: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return the vector count and the number of rows (vector plus id) that fit in a block."""
    n_vectors, max_row_bytes = vectors.selectExpr(
        "count(*)", "max(8 * size(vec) + octet_length(string(id)))"
    ).first()
    return n_vectors, max(1, block_bytes // (max_row_bytes or 1))


def search_cells(
    visits: DataFrame,
    members: DataFrame,
    k: int,
    measure: Measure,
    skip_self: bool,
    block_rows: int,
) -> DataFrame:
    """For each (``query_id``, ``cell``) probe in ``visits``, list the cell's top members, identified by ``match_id``.

    If ``visits`` has a ``bar`` column (a rounded score threshold), members scoring below it are omitted.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        max_copies = None if "skip" in tile.column_names else k + 1
        block = CandidateBlock(
            _select_tile_side(tile.select(["match_id", "vec", "is_probe"]), False),
            measure,
            max_copies,
        )
        queries = _select_tile_side(tile, True)
        matches, _ = block.search(queries, k, skip_self)
        return pa.table({"query_id": queries["query_id"], "matches": matches})

    combined = visits.selectExpr(
        "*", "true as is_probe", "false as is_candidate"
    ).unionByName(
        members.selectExpr("*", "false as is_probe", "true as is_candidate"),
        allowMissingColumns=True,
    )
    tiles = partition_into_tiles(
        combined, ["query_id", "match_id"], min(block_rows, _TILE_QUERIES), block_rows
    )
    return tiles.rows.groupBy(*TILE_KEY).applyInArrow(
        search_tile, _build_matches_schema(visits, members)
    )


def _select_tile_side(tile: pa.Table, is_probe: bool) -> pa.Table:
    """Return a tile's probe or candidate rows, as a zero-copy slice when they are contiguous (the usual case)."""
    mask = pc.equal(tile["is_probe"], is_probe)
    indices = np.flatnonzero(mask)
    return (
        tile.slice(indices[0], len(indices))
        if indices.size and indices[-1] - indices[0] < len(indices)
        else tile.filter(mask)
    )


def merge_top_k_matches(cell_matches: DataFrame, k: int) -> DataFrame:
    """Merge per-cell match arrays into each query's overall top ``k``."""
    exploded = cell_matches.selectExpr("query_id", "inline(matches)")
    top_k = top_per_group(exploded, ["query_id"], [desc("rounded"), "match_id"], k)
    return top_k.select("query_id", "place", "match_id", "score", "rounded")


def _build_matches_schema(queries: DataFrame, members: DataFrame) -> str:
    return f"query_id {dict(queries.dtypes)['query_id']}, matches {get_matches_type(members.select('match_id'))}"


def _search_cones(
    queries: DataFrame,
    candidates: DataFrame,
    centroids: np.ndarray,
    excluded: DataFrame | None,
    search: Callable[[DataFrame, DataFrame], DataFrame],
    k: int,
) -> DataFrame:
    """Search each query's nearest cone, then only the cones whose similarity upper bound reaches its k-th score."""
    members = materialize(
        with_nearest_centroid(candidates.toDF("match_id", "vec"), centroids, "cosine")
    )
    min_cosines = (
        members.groupBy("cell").agg(F.min("closeness").alias("closeness")).toArrow()
    )
    radii = (
        np.bincount(
            min_cosines["cell"],
            np.arccos(np.clip(min_cosines["closeness"], -1, 1)),
            len(centroids),
        )
        + TOLERANCE
    )

    def probe_cones(visits: DataFrame) -> DataFrame:
        if excluded is not None:
            visits = visits.join(
                _group_exclusions_by_block(excluded, members),
                ["query_id", "cell"],
                "left",
            )
        return search(visits, members.drop("closeness"))

    @arrow_udf("array<bigint>")
    def select_cones(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        chunks = []
        for batch in split_into_batches(
            np.column_stack([thresholds, prepare_vectors(vectors, "cosine")]), centroids
        ):
            min_angles = np.maximum(
                np.arccos(np.clip(batch[:, 1:] @ centroids.T, -1, 1)) - radii, 0
            )
            probe_mask = np.cos(min_angles) >= batch[:, :1] - TOLERANCE
            chunks.append(to_lists(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)))
        return pa.concat_arrays(chunks)

    initial_probes = materialize(
        with_nearest_centroid(spread(queries), centroids, "cosine").drop("closeness")
    )
    initial_matches = materialize(probe_cones(initial_probes))
    thresholds = initial_matches.groupBy("query_id").agg(
        expr(f"max(get(matches, {k - 1}).rounded) as bar")
    )
    cone_ids = select_cones("vec", expr("coalesce(bar, -1d)"))
    extra_probes = initial_probes.join(thresholds, "query_id", "left").withColumn(
        "other", explode(cone_ids)
    )
    extra_matches = probe_cones(
        extra_probes.filter("other != cell").selectExpr(
            "query_id", "vec", "bar", "other as cell"
        )
    )
    return merge_top_k_matches(initial_matches.unionByName(extra_matches), k)


def _assign_blocks_by_norm(
    candidates: DataFrame, block_rows: int
) -> tuple[DataFrame, list[float]]:
    """Return the candidates with their block index as ``cell``, and the maximum norm of each block after the first."""
    with_norms = candidates.withColumn("length", norm("vec"))
    blocks = with_position(with_norms, [desc("length"), "id"]).selectExpr(
        "id as match_id", "vec", "length", f"int(position div {block_rows}) as cell"
    )
    max_norms = sorted(
        blocks.filter("cell > 0").groupBy("cell").max("length").collect()
    )
    return blocks.drop("length"), [max_norm for _, max_norm in max_norms]


def _group_exclusions_by_block(excluded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Collect each query's excluded candidates into one array per block, so no array exceeds the block size."""
    return (
        excluded.join(blocks, "match_id")
        .groupBy("query_id", "cell")
        .agg(collect_set("match_id").alias("skip"))
    )
