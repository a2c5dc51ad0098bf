"""Near-duplicate document clustering with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node, indexed by each of its (coordinate, value) pairs.
2. Prefix filtering: two nodes that collide on at least T of K coordinates must share one of their K - T + 1 rarest
   postings. Only those posting lists are merged. Long lists caused by boilerplate are skipped, and a pair's
   collisions are counted from the two signatures instead.
3. Skip merging: a few pivots from each list are compared with its other entries, then removed from the list. Pairs
   above the threshold are verified on their full shingle sets and their clusters are merged. Later iterations skip
   same-cluster pairs and single-cluster lists. Each iteration uses 16 times as many pivots as the previous one.

A group of a million near-duplicates therefore costs a few million comparisons, yet any two nodes that share a list
are either compared or end up in the same cluster. Nothing is capped, and no edges or clusters are collected to the
driver. Rows for a hot shingle set, posting, pivot or cluster are spread across all tasks to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from earshot.llm.components import connected_components
from earshot.llm.minhash import Resemblance
from earshot.operators.bloom import bloom_prefilter
from earshot.operators.hot_keys import join_evenly
from earshot.operators.ordering import first_per_group
from earshot.scratch import (
    materialize,
    materialize_with_aggregates,
    short_lived_shuffles,
)
from earshot.session import repartition_by_key

_INITIAL_PIVOTS = 2.0
_PIVOT_GROWTH = 16
_TILE_ENTRIES = 256


def find_duplicate_clusters(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id in the row's connected component, and kept flags that document.
    Null, empty and blank texts have no shingles and never match. Long texts are not truncated.
    Duplicate rows get identical results; rows that share only an id are separate documents. Null ids sort last.
    Other columns are ignored, and empty input returns no rows.
    """
    return _with_representatives(docs, resemblance).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id as component_id",
        "key <=> leader as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Return the full row that ``find_duplicate_clusters`` keeps for each cluster. Duplicate rows appear once."""
    representatives = (
        _with_representatives(docs, resemblance)
        .filter("key <=> leader")
        .select("key")
        .distinct()
    )
    return _lookup_content(
        materialize(representatives), docs.select(_key(), struct("*").alias("doc"))
    ).select("doc.*")


def _key() -> Column:
    """Build a sortable key that identifies documents even when ids are null or duplicated."""
    return expr(
        "struct(doc_id is null as lacks_id, doc_id, xxhash64(text) as text_hash) as key"
    )


def _lookup_content(wanted: DataFrame, content: DataFrame) -> DataFrame:
    """Join each key in ``wanted`` to one content row. Flat keys let the deduplication and join share a shuffle."""
    join_keys = {"id_hash": xxhash64("key.doc_id"), "text_hash": col("key.text_hash")}
    wanted, content = (
        df.withColumns(join_keys).drop("key") for df in (wanted, content)
    )
    return first_per_group(content, list(join_keys), ["id_hash"]).join(
        wanted, list(join_keys)
    )


def _with_representatives(docs: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Return each row's key, n_shingles and cluster representative (``leader``, the smallest key in the cluster)."""
    keyed = docs.select(_key(), "text")
    with short_lived_shuffles(docs.sparkSession):
        sketches = materialize(resemblance.sketch(keyed))
        nodes = _build_nodes(sketches)
        indexed = _with_prefixes(nodes, resemblance)
        texts = _lookup_content(
            indexed, bloom_prefilter(keyed, indexed.select("key"), indexed.count())
        ).select("node", "text")
        clusters = _cluster_posting_lists(indexed, materialize(texts), resemblance)
        members = materialize(
            _with_cluster_labels(nodes.select("node", "digest", "key"), clusters)
        )
        min_keys = materialize(
            members.groupBy("label").agg(F.min("key").alias("leader"))
        )
        representatives = materialize(
            join_evenly(members, min_keys, "label").select("digest", "leader")
        )
    rows = join_evenly(
        sketches.select("key", "n_shingles", "digest"),
        representatives,
        "digest",
        "left",
    )
    return rows.select("key", "n_shingles", coalesce("leader", "key").alias("leader"))


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets, keeping the smallest key, and assign each a unique pseudorandom node id."""
    unique_sketches = first_per_group(
        sketches.filter("n_shingles > 0"), ["digest"], ["key"]
    )
    # xxhash64 is one-to-one on a single long, so the ids stay unique.
    node_id = xxhash64(monotonically_increasing_id())
    return materialize(unique_sketches.withColumn("node", node_id))


def _with_prefixes(nodes: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Return nodes with enough shared postings to match, adding the rarest as ``prefix``, sorted by frequency.

    Postings unique to one node are the rarest of all. They count toward the prefix length but are not stored.
    """
    entries = nodes.select(explode("postings").alias("posting"), "node")
    counts = materialize(entries.groupBy("posting").count().filter("count > 1"))
    # Sampling one random posting per node is enough to detect hot keys.
    sampled_postings = nodes.selectExpr(
        "postings[int(pmod(node, size(postings)))] as posting"
    )
    prefixes = (
        join_evenly(entries, counts, "posting", sketched=sampled_postings)
        .groupBy("node")
        .agg(sort_array(collect_list(struct("count", "posting"))).alias("lists"))
        .withColumn("places", size("lists") - resemblance.min_collisions + 1)
        .filter("places > 0")
        .selectExpr("node", "slice(lists.posting, 1, places) as prefix")
    )
    sketch_cols = [
        column.alias(name) for name, column in resemblance.compared_columns().items()
    ]
    return materialize(nodes.select("node", "key", *sketch_cols).join(prefixes, "node"))


def _with_cluster_labels(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each node's cluster label, defaulting to the node id for unclustered nodes."""
    return (
        rows.join(clusters, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _cluster_posting_lists(
    indexed: DataFrame, texts: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Return (node, root) for every node connected to a smaller node, directly or transitively."""
    entries = indexed.selectExpr("explode(prefix) as posting", "node", "node as label")
    clusters = indexed.selectExpr("node", "node as root").limit(0)
    num_pivots = _INITIAL_PIVOTS
    while (entries := _choose_pivots(entries, num_pivots)) is not None:
        pairs = materialize(
            _colliding_pairs(entries.join(indexed.drop("key"), "node"), resemblance)
        )
        text_pairs = join_evenly(pairs, texts, "node").join(
            texts.toDF("other_node", "other_text"), "other_node"
        )
        edges, num_edges = materialize_with_aggregates(
            resemblance.confirm(text_pairs).select("label", "other_label"), "count(*)"
        )
        if num_edges:
            clusters = _merge_clusters(clusters, connected_components(edges))
        entries = materialize(
            _with_cluster_labels(
                entries.filter("not is_pivot").select("posting", "node"), clusters
            )
        )
        num_pivots *= _PIVOT_GROWTH
    return clusters


def _choose_pivots(entries: DataFrame, num_pivots: float) -> DataFrame | None:
    """Return entries of multi-cluster posting lists with about ``num_pivots`` flagged per list, or None if none remain.

    Pivots are the smallest nodes outside the list's largest cluster, whose members need no comparison with each other.
    """
    sizes = entries.groupBy("posting", "label").count()
    stats = sizes.groupBy("posting").agg(
        F.sum("count").alias("total"), F.max(struct("count", "label")).alias("top")
    )
    active_lists = stats.selectExpr(
        "posting", "total", "total - top.count as others", "top.label as largest"
    )
    active_lists, num_lists = materialize_with_aggregates(
        active_lists.filter("others > 0"), "count(*)"
    )
    if not num_lists:
        return None
    return join_evenly(entries, active_lists, "posting").selectExpr(
        *entries.columns,
        f"label != largest and node / {2.0**64}d + 0.5d <= {num_pivots}d / others as is_pivot",
        f"ceil(least({num_pivots}d, others) / {_TILE_ENTRIES}) as rows",
        f"ceil(total / {_TILE_ENTRIES}) as columns",
    )


def _colliding_pairs(entries: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Generate candidate pairs between pivots and entries from other clusters.

    Long posting lists are split into tiles. To avoid duplicates, a pair is emitted only for its rarest shared posting.
    """
    tile_keys = ["posting", "row", "column"]
    node_cols = entries.drop("posting", "is_pivot", "rows", "columns").columns
    pivots = entries.filter("is_pivot").selectExpr(
        "posting",
        *node_cols,
        "pmod(node, rows) as row",
        "explode(sequence(0L, columns - 1)) as column",
    )
    others = entries.selectExpr(
        "posting",
        "is_pivot",
        *[f"{name} as other_{name}" for name in node_cols],
        "pmod(node, columns) as column",
        "explode(sequence(0L, rows - 1)) as row",
    )
    return (
        repartition_by_key(pivots, *tile_keys)
        .join(repartition_by_key(others, *tile_keys), tile_keys)
        .filter("label != other_label and (not is_pivot or node < other_node)")
        .filter(
            when(
                resemblance.may_link("other_"),
                expr("posting = array_intersect(prefix, other_prefix)[0]"),
            )
        )
        .select("node", "label", "other_node", "other_label")
    )


def _merge_clusters(clusters: DataFrame, merged: DataFrame) -> DataFrame:
    """Update cluster assignments with ``merged``, which maps former roots and singleton nodes to their new roots."""
    remapped = join_evenly(clusters, merged.toDF("root", "new_root"), "root", "left")
    return materialize(
        remapped.selectExpr("node", "coalesce(new_root, root) as root").unionByName(
            merged
        )
    )
