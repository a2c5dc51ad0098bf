"""Hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Both searches are exact. Positives come from rows with the anchor's label, and negatives from the vector length
classes that can reach one of the anchor's score bands. In both cases anchors and candidates are partitioned into salted
tiles of bounded size, where length buckets with sorted coordinate lists select the pairs to verify. Each tile emits
only its top-k rows per band, so skewed labels or duplicate vectors do not cause a row explosion.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    struct,
    transform,
)

from earshot.functions.lists import collect_ordered_list
from earshot.functions.matrices import to_contiguous_array
from earshot.llm.length_buckets import (
    HIGHEST,
    LOWEST,
    Anchors,
    BandTopK,
    length_buckets,
)
from earshot.operators.ordering import top_per_group
from earshot.operators.tiles import TILE_KEY, partition_into_tiles
from earshot.scratch import materialize, materialize_with_aggregates

_MAX_EXACT_DOUBLE_INT = 2**53
_CLASSES_PER_DOUBLING = 4
_ROUNDING_TOLERANCE = 1e-9


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    band_percent: tuple[int, int] = (50, 95),
    focus_size: int = 4,
    tile_rows: int = 8192,
) -> DataFrame:
    """Mine contrastive training triplets: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``df`` has an ``id``, a ``label`` and an integer ``vector``; other columns are used only by ``is_anchor``. Rows are
    scored by inner product with the anchor and ranked by descending score, then ascending id. An anchor's positives
    are the top ``n_positives`` other rows with its label. Each positive gets the top ``n_negatives`` rows with a
    different label whose scores are within ``band_percent`` (inclusive) of its own, ranked from 1. If fewer rows
    qualify, all are returned, so a positive with a negative score produces no rows.

    Rows with a null id, label, vector or vector element are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Shorter vectors are zero-padded. Empty input produces no rows. Raises ``ValueError`` if vector norms are
    so large that scores could overflow 64 bits.
    """
    low, high = band_percent
    if not 0 <= low <= high <= 100 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "the band must lie within 0 to 100 percent, and lists need at least one entry"
        )
    valid_rows, width, score_bound, classes = materialize_with_aggregates(
        _filter_valid_rows(df, is_anchor),
        "greatest(max(size(vector)), 1)",
        f"coalesce(max(length) * max(length) filter (where is_anchor), 0) * (1 + {_ROUNDING_TOLERANCE}d)",
        "collect_set(length_class)",
    )
    if score_bound >= HIGHEST:
        raise ValueError(
            "the vectors are too long for their inner products to be exact"
        )
    search = _TileSearch(
        width,
        np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64,
        focus_size,
        tile_rows,
    )
    anchors = valid_rows.filter("is_anchor")

    unbanded = anchors.selectExpr(
        "*", "label as cell", f"array({LOWEST}L) as lows", f"array({HIGHEST}L) as highs"
    )
    positives = search.best(
        unbanded, valid_rows.withColumn("cell", col("label")), n_positives, "id"
    )
    grouped = positives.groupBy("id").agg(
        collect_ordered_list("match", "place"), collect_ordered_list("score", "place")
    )
    positives_by_anchor = materialize(
        grouped.toDF("id", "positive_ids", "positive_scores")
    )

    min_class = _length_class(
        expr(
            f"greatest(array_min(lows), 0) * (1 - {_ROUNDING_TOLERANCE}d) / greatest(length, 1)"
        )
    )
    candidate_classes = F.filter(
        lit(sorted(classes)).cast("array<bigint>"),
        lambda length_class: length_class >= min_class,
    )
    banded = (
        anchors.join(positives_by_anchor, "id")
        .withColumns(
            {
                "lows": _percent_of_positives(low, ceil),
                "highs": _percent_of_positives(high, floor),
            }
        )
        .withColumn("cell", explode(candidate_classes))
    )
    negatives = search.best(
        banded, valid_rows.withColumn("cell", col("length_class")), n_negatives, "label"
    )
    return negatives.join(positives_by_anchor, "id").selectExpr(
        "id as anchor_id",
        "positive_ids[band] as positive_id",
        "place as rank",
        "match as negative_id",
        "positive_scores[band] as positive_score",
        "score as negative_score",
    )


def _filter_valid_rows(df: DataFrame, is_anchor: Column) -> DataFrame:
    content = struct(
        col("vector").cast("array<bigint>").alias("vector"),
        col("label").cast("string").alias("label"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    return (
        df.filter(
            "id is not null and label is not null and forall(vector, x -> x is not null)"
        )
        .groupBy(col("id").cast("bigint").alias("id"))
        .agg(F.max(content).alias("content"))
        .select("id", "content.*")
        .withColumn(
            "length",
            expr("sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))"),
        )
        .withColumn("length_class", _length_class(col("length")))
    )


def _length_class(norm: Column) -> Column:
    """Map a vector norm to one of at most a few hundred log-scale classes, increasing with the norm."""
    return floor(_CLASSES_PER_DOUBLING * log2(1 + norm))


def _percent_of_positives(percent: int, round_fn: Callable[[Column], Column]) -> Column:
    thresholds = transform(
        "positive_scores",
        lambda score: round_fn(score.cast("decimal(19)") * percent / 100),
    )
    return thresholds.cast("array<bigint>")


@dataclass(frozen=True)
class _TileSearch:
    """Tiled top-k inner product search. ``dtype`` is the fastest type that represents all scores exactly."""

    width: int
    dtype: type
    focus_size: int
    tile_rows: int

    def best(
        self, anchors: DataFrame, candidates: DataFrame, k: int, exclusion_col: str
    ) -> DataFrame:
        """Return the top ``k`` candidates per anchor and band that share its cell but differ in ``exclusion_col``.

        ``anchors`` holds the band bounds in ``lows`` and ``highs``. The result has id, band, match, score and place.
        """

        def search_tile(tile: pa.Table) -> pa.Table:
            tile_candidates = tile.filter(pc.invert(tile["is_probe"])).sort_by("id")
            return self._leaders(
                tile.filter(tile["is_probe"]), tile_candidates, k, exclusion_col
            )

        common_cols = ["cell", "id", "label", "vector"]
        probes = anchors.selectExpr(*common_cols, "lows", "highs", "true as is_probe")
        combined = probes.unionByName(
            candidates.selectExpr(*common_cols, "false as is_probe"),
            allowMissingColumns=True,
        )
        tiles = partition_into_tiles(
            combined.withColumn("is_candidate", ~col("is_probe")),
            ["id"],
            *[self.tile_rows] * 2,
        )
        matches = tiles.rows.groupBy(*TILE_KEY).applyInArrow(
            search_tile, "id bigint, band int, match bigint, score bigint"
        )
        return top_per_group(matches, ["id", "band"], [desc("score"), "match"], k)

    def _leaders(
        self, probes: pa.Table, candidates: pa.Table, k: int, exclusion_col: str
    ) -> pa.Table:
        anchors = Anchors(
            _to_padded_matrix(probes["vector"], self.width, self.dtype(0)),
            self.focus_size,
        )
        n_bands = pc.max(pc.list_value_length(probes["lows"])).as_py() or 1
        lows = _to_padded_matrix(probes["lows"], n_bands, HIGHEST)
        highs = _to_padded_matrix(probes["highs"], n_bands, LOWEST)
        bands = [BandTopK(low, high, k) for low, high in zip(lows.T, highs.T)]
        ids = candidates["id"].to_numpy()
        categories = candidates[exclusion_col].unique()
        probe_codes, candidate_codes = (
            pc.index_in(side[exclusion_col], categories).fill_null(-1).to_numpy()
            for side in (probes, candidates)
        )

        for bucket in length_buckets(
            _to_padded_matrix(candidates["vector"], self.width, self.dtype(0))
        ):
            for probe_idx, candidate_idx, scores in bucket.search(
                anchors, np.min([band.floors() for band in bands], axis=0)
            ):
                differs = probe_codes[probe_idx] != candidate_codes[candidate_idx]
                for band in bands:
                    band.offer(
                        probe_idx[differs], ids[candidate_idx[differs]], scores[differs]
                    )

        def build_band_table(
            band_idx: int,
            probe_idx: np.ndarray,
            matches: np.ndarray,
            scores: np.ndarray,
        ) -> pa.Table:
            key_cols = {
                "id": probes["id"].take(probe_idx),
                "band": np.full(len(probe_idx), band_idx, np.int32),
            }
            return pa.table({**key_cols, "match": matches, "score": scores})

        return pa.concat_tables(
            [
                build_band_table(band_idx, *band.entries())
                for band_idx, band in enumerate(bands)
            ]
        )


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: float
) -> np.ndarray:
    lists = to_contiguous_array(lists)
    matrix = np.full((len(lists), width), fill_value)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix
