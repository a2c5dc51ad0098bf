"""An inverted index that maps words, via their nearest neighbours, to the titles containing them.

A title has one posting for each of its in-vocabulary words. Postings are numbered by category and word and split into
fixed-size pages, so a very frequent word simply spans many pages. A word's search list is its own postings, followed by
those of the category's other words in descending cosine similarity. A search scans the lists of a title's words to a
given depth and scores every retrieved title exactly. An unseen title can score at most the sum of the cosines at which
the scans stopped, which is the threshold in the threshold algorithm (Fagin, Lotem and Naor, 2001).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    expr,
    posexplode,
)

from earshot.functions.lists import collect_ordered_list
from earshot.functions.matrices import to_contiguous_array, concat_ranges
from earshot.functions.pairings import greedy_totals
from earshot.operators.candidates import prepare_vectors
from earshot.operators.clusters import split_into_batches
from earshot.operators.hot_keys import join_evenly
from earshot.operators.leaderboard import (
    TOLERANCE,
    TopKBuffer,
    find_top_k_candidates,
    get_matches_type,
)
from earshot.operators.matching import Words, score_title_pairs, cogroup_with_vectors
from earshot.operators.meaning import get_known_words
from earshot.operators.ordering import with_position
from earshot.operators.tiles import TILE_KEY, partition_into_tiles
from earshot.scratch import materialize

POSTINGS_PER_PAGE = 20_000

_TILE_WORDS = 2_000
_TILE_NEIGHBOURS = 20_000
_TILE_VISITS = 16_000
# Approximate number of words per batch of queries. A batch shares one cosine matrix against its candidates' words.
_BATCH_WORDS = 256
# A page with a vocabulary this small uses one matrix for all queries, which are then batched by postings scanned.
_SMALL_LEXICON, _BATCH_READS = 4_000, 200_000
_WORD_KEY = ["category", "token"]


@dataclass(frozen=True)
class TitleIndex:
    """The ``titles`` with their known words, their postings (``cards``), and each category's ``words`` with vectors.

    A category's word is identified by the offset of its first posting, ``word``, and ``uses`` is its posting count.
    """

    titles: DataFrame
    cards: DataFrame
    words: DataFrame
    vectors: DataFrame
    page_cards: int

    @classmethod
    def of(
        cls, titles: DataFrame, vectors: DataFrame, page_size: int = POSTINGS_PER_PAGE
    ) -> "TitleIndex":
        """Index all titles (``category``, ``id``, ``words``) that have at least one in-vocabulary word.

        A word's postings are sorted by their titles' most frequent other words, so similar titles are adjacent.
        """
        occurrences = titles.select(
            "category", "id", posexplode("words").alias("pos", "token")
        )
        counts = materialize(
            occurrences.groupBy(*_WORD_KEY)
            .count()
            .join(get_known_words(vectors), "token", "left_semi")
        )
        by_frequency = array_distinct(collect_ordered_list("token", -col("count")))
        by_title = join_evenly(occurrences, counts, _WORD_KEY).groupBy("category", "id")
        indexed = materialize(
            by_title.agg(
                collect_ordered_list("token", "pos").alias("words"),
                by_frequency.alias("commonest"),
            )
        )
        postings = indexed.selectExpr(
            "* except (commonest)",
            "slice(commonest, 1, 5) theme",
            "explode(commonest) token",
        )
        numbered = with_position(postings, [*_WORD_KEY, "theme", "id"], "card_no").drop(
            "theme"
        )
        word_ranges = numbered.groupBy(*_WORD_KEY).agg(
            F.min("card_no").alias("word"), count("*").alias("uses")
        )
        words = materialize(word_ranges.join(get_known_words(vectors), "token"))
        return cls(
            indexed.drop("commonest"),
            join_evenly(numbered, words.drop("vec"), _WORD_KEY),
            words,
            vectors,
            page_size,
        )

    def search(
        self, k: int, depth: int, query_ids: DataFrame | None = None
    ) -> DataFrame:
        """Scan ``depth`` postings per word for every title, or only for titles whose ``id`` is in ``query_ids``.

        Each row has the title's ``category`` and ``id``, the ``match_ids`` and ``scores`` of the top ``k`` other titles
        retrieved, the pair count ``n_scored``, and ``is_proven``, true if the threshold rules out any better match.
        """
        postings, query_words = self.cards, self.words
        if query_ids is not None:
            postings = materialize(postings.join(query_ids, "id", "left_semi"))
            query_words = query_words.join(postings.select("word").distinct(), "word")
        candidates = self.cards.selectExpr(
            "category",
            "id",
            "words",
            f"card_no div {self.page_cards} as cell",
            "card_no",
        )
        combined = self._visits(
            postings, self._lists(query_words, depth), depth
        ).unionByName(candidates, allowMissingColumns=True)
        flagged = combined.selectExpr(
            "*", "card_no is null as is_probe", "card_no is not null as is_candidate"
        )
        keys = self.titles.select("category", "id")
        fields = [
            *map(" ".join, keys.dtypes),
            "bound double, n_scored bigint",
            f"matches {get_matches_type(keys[['id']])}",
        ]
        pages = cogroup_with_vectors(
            partition_into_tiles(flagged, ["id"], _TILE_VISITS, self.page_cards),
            self.vectors,
        )

        matches_expr = "sort_array(transform(flatten(collect_list(matches)), m -> struct(-m.rounded as loss, m.id))) as met"
        # A title retrieved from several pages takes the score of its first occurrence in the sorted matches.
        scores_expr = "transform(array(met.id), ids -> transform(match_ids, m -> 0d - met[array_position(ids, m) - 1].loss))"
        return (
            pages.applyInArrow(
                lambda tile, vocabulary: _search_page(tile, vocabulary, k),
                ", ".join(fields),
            )
            .groupBy(*keys.columns)
            .agg(
                expr(matches_expr),
                F.sum("bound").alias("bound"),
                F.sum("n_scored").alias("n_scored"),
            )
            .selectExpr("*", f"slice(array_distinct(met.id), 1, {k}) as match_ids")
            .withColumn("scores", expr(scores_expr)[0])
            .selectExpr(
                *keys.columns,
                "match_ids",
                "scores",
                "n_scored",
                f"coalesce(get(scores, {k - 1}), double('-inf')) >= bound - {TOLERANCE / 2}d as is_proven",
            )
        )

    def _lists(self, query_words: DataFrame, depth: int) -> DataFrame:
        """Build each query ``word``'s search list, up to the first posting beyond ``depth``.

        Each row has a ``neighbour``, its ``uses`` and ``cosine``, and the number of preceding postings, ``before``.
        """

        def prepare_side(words: DataFrame, is_probe: bool) -> DataFrame:
            flags = f"{is_probe} as is_probe", f"{not is_probe} as is_candidate"
            return words.selectExpr("category as cell", "word", "uses", "vec", *flags)

        combined = prepare_side(query_words, True).union(
            prepare_side(self.words, False)
        )
        tiles = partition_into_tiles(combined, ["word"], _TILE_WORDS, _TILE_NEIGHBOURS)
        schema = "word bigint, neighbour bigint, uses bigint, cosine double"
        neighbours = tiles.rows.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: _find_closest_words(tile, depth), schema
        )
        window = Window.partitionBy("word").orderBy(
            expr("neighbour != word"), desc("cosine"), "neighbour"
        )
        offset = F.sum("uses").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("uses")
        return materialize(
            neighbours.withColumn("before", offset).filter(col("before") <= depth)
        )

    def _visits(
        self, postings: DataFrame, search_lists: DataFrame, depth: int
    ) -> DataFrame:
        """Return the pages (``cell``) and ``spans`` to scan for each posting, and its contribution to ``bound``."""
        query_cols = ["category", "id", "words"]
        cosine_at_depth = F.max(
            expr(f"if(before + uses > {depth}, greatest(cosine, 0d), double('-inf'))")
        )
        own_ranges = join_evenly(
            postings,
            search_lists.groupBy("word").agg(cosine_at_depth.alias("frontier")),
            "word",
        ).selectExpr(
            *query_cols,
            "frontier * (size(words) - size(array_remove(words, token))) as bound",
            # If a word has more postings than the depth allows, scan those around the title's own posting.
            f"greatest(least(card_no - {depth // 2}, word + uses - {depth}), word) as start",
            f"least(uses, {depth}) as size",
        )
        neighbour_ranges = search_lists.filter(
            f"neighbour != word and before < {depth}"
        ).selectExpr(
            "word", "neighbour as start", f"least(uses, {depth} - before) as size"
        )
        by_page = (
            self._on_pages(neighbour_ranges)
            .groupBy("word", "cell")
            .agg(collect_list("span").alias("spans"))
        )
        neighbour_scans = join_evenly(postings, by_page, "word").selectExpr(
            *query_cols, "cell", "spans", "0d as bound"
        )
        return neighbour_scans.union(
            self._on_pages(own_ranges).selectExpr(
                *query_cols, "cell", "array(span)", "bound"
            )
        )

    def _on_pages(self, ranges: DataFrame) -> DataFrame:
        """Split each range of ``size`` postings from ``start`` into one ``span`` per page (``cell``) it overlaps."""
        page_size = self.page_cards
        start = f"greatest(start - cell * {page_size}, 0)"
        end = f"least(start + size - cell * {page_size}, {page_size})"
        pages_expr = f"explode(sequence(start div {page_size}, (start + size - 1) div {page_size})) as cell"
        return ranges.selectExpr("*", pages_expr).selectExpr(
            "*", f"struct(int({start}) first, int({end}) end) as span"
        )


def _split_probes_and_candidates(
    tile: pa.Table, sort_col: str
) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["is_probe"]).sort_by(sort_col), tile.filter(
        pc.invert(tile["is_probe"])
    ).sort_by(sort_col)


def _find_closest_words(tile: pa.Table, depth: int) -> pa.Table:
    """Return each probe's nearest words in the tile, until their cumulative posting count exceeds ``depth``."""
    probes, candidates = _split_probes_and_candidates(tile, "word")
    probe_vecs = prepare_vectors(probes["vec"], "cosine")
    candidate_vecs = prepare_vectors(candidates["vec"], "cosine")
    counts = candidates["uses"].to_numpy()
    n_nearest = min(depth + 1, len(candidates))
    results = []
    for batch in split_into_batches(np.arange(len(probe_vecs)), candidate_vecs):
        cosines = probe_vecs[batch] @ candidate_vecs.T
        nearest = np.argpartition(cosines, -n_nearest)[:, -n_nearest:]
        nearest = np.take_along_axis(
            nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1)), 1
        )
        rows, ranks = np.nonzero(
            np.cumsum(counts[nearest], axis=1) - counts[nearest] <= depth
        )
        selected = nearest[rows, ranks]
        word_ids = {
            "word": probes["word"].take(batch[rows]),
            "neighbour": candidates["word"].take(selected),
        }
        results.append(
            pa.table(
                {
                    **word_ids,
                    "uses": counts[selected],
                    "cosine": cosines[rows, selected],
                }
            )
        )
    return pa.concat_tables(results)


def _search_page(tile: pa.Table, vocabulary: pa.Table, k: int) -> pa.Table:
    """Score the titles that each query retrieves from one page, and keep the top ``k`` per query."""
    scans, postings = _split_probes_and_candidates(tile, "id")
    query_ids, first_scans, scan_to_query = np.unique(
        scans["id"], return_index=True, return_inverse=True
    )
    title_ids, first_postings, posting_to_title = np.unique(
        postings["id"], return_index=True, return_inverse=True
    )
    queries = scans.select(["category", "id", "words"]).take(first_scans)
    titles = postings.take(first_postings)
    offset_to_title = posting_to_title[np.argsort(postings["card_no"])]
    spans = to_contiguous_array(scans["spans"])
    span_to_query = scan_to_query[spans.value_parent_indices()]
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("first", "end"))
    query_words = Words.look_up(queries, vocabulary["token"])
    title_words = Words.look_up(titles, vocabulary["token"])
    vectors = prepare_vectors(vocabulary["vec"], "cosine")
    matches = []
    n_scored = []
    if len(vectors) <= min(_SMALL_LEXICON, len(query_words.flat)):
        all_cosines = vectors @ vectors.T
        batch_ids = np.cumsum(np.bincount(span_to_query, ends - starts)) // _BATCH_READS
    else:
        all_cosines = None
        batch_ids = query_words.starts // _BATCH_WORDS

    for batch in np.split(
        np.arange(len(queries)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        span_slice = slice(*span_to_query.searchsorted([batch[0], batch[-1] + 1]))
        sizes = ends[span_slice] - starts[span_slice]
        pair_keys = np.sort(
            np.repeat(span_to_query[span_slice] - batch[0], sizes) * len(titles)
            + offset_to_title[concat_ranges(starts[span_slice], sizes)]
        )
        rows, title_indices = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(titles)
        )
        if all_cosines is not None:
            scores = score_title_pairs(
                greedy_totals,
                all_cosines,
                query_words,
                title_words,
                batch[0] + rows,
                title_indices,
            )
        else:
            unique_titles, columns = np.unique(title_indices, return_inverse=True)
            (left, left_words), (right, right_words) = query_words.narrowed(
                batch
            ), title_words.narrowed(unique_titles)
            scores = score_title_pairs(
                greedy_totals,
                vectors[left] @ vectors[right].T,
                left_words,
                right_words,
                rows,
                columns,
            )
        # Take k + 1 candidates because one of them may be the query itself.
        top_k = TopKBuffer(len(batch), k)
        selected = find_top_k_candidates(rows, scores, k + 1)
        selected = selected[
            query_ids[batch][rows[selected]] != title_ids[title_indices[selected]]
        ]
        top_k.enter(rows[selected], title_indices[selected], scores[selected])
        matches.append(top_k.to_arrow(titles.select(["id"])))
        n_scored.append(np.bincount(rows, minlength=len(batch)))
    stats = {
        "bound": np.bincount(scan_to_query, scans["bound"]),
        "n_scored": np.concatenate(n_scored),
    }
    keys = {name: queries[name] for name in ("category", "id")}
    return pa.table({**keys, **stats, "matches": pa.concat_arrays(matches)})
