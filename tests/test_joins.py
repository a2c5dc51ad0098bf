"""Tests for skewed, bucketed and Bloom-filtered joins with adaptive skew join handling disabled."""

from statistics import median

import pytest
from pyspark.sql.functions import expr

from earshot.operators import feeds
from earshot.operators.affinity import affinity_samples
from earshot.operators.bloom import anti_join, apply_bloom_filter
from earshot.operators.categories import tag_similarity
from earshot.operators.corpus import word_occurrences
from earshot.operators.descent import init_model
from earshot.operators.factors import FactorModel
from earshot.operators.hot_keys import find_heavy_hitters, join_evenly
from earshot.operators.ids import IdMaps
from earshot.operators.lookups import PartitionedLookup
from earshot.operators.meaning import embed_texts
from earshot.operators.negatives import sample_uniform_negatives
from earshot.operators.ratings import (
    estimate_audience_sizes,
    profile_ratings,
    rescale_per_user,
)
from earshot.operators.related import audit_lists, build_tag_lists
from earshot.operators.splits import sample_active_users, user_holdout
from earshot.operators.tiles import partition_into_tiles
from earshot.scratch import materialize
from earshot.sources.models import load_factors, save_factors
from tests.support import (
    create_dataframe,
    get_plan_nodes,
    collect_shuffle_stats,
    collect_sorted_tuples,
)

SIZE = 12_000


@pytest.fixture(autouse=True)
def without_skew_handling(as_if_large, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one third of the rows have key 0."""
    return spark.range(0, SIZE, 1, 4).selectExpr("id", "if(id % 3 = 0, 0, id) as key")


def has_balanced_shuffles(df):
    """Return whether the plan has large shuffles and none has a partition over twice its median partition size."""
    large_shuffle_sizes = [
        shuffle.sizes
        for shuffle in collect_shuffle_stats(df)
        if shuffle.n_rows > SIZE / 10
    ]
    return bool(large_shuffle_sizes) and all(
        max(sizes) <= 2 * median(sizes) for sizes in large_shuffle_sizes
    )


def test_find_heavy_hitters_returns_only_frequent_keys(spark):
    keys_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, null, if(id % 50 < 3, id % 50 div 2, id)) as key"
    )
    heavy_hitters = find_heavy_hitters(keys_df, "key", 0.01)
    assert list(heavy_hitters) == [0, 1] and heavy_hitters == pytest.approx(
        {0: 5333, 1: 2667}, rel=0.05
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_join_evenly_matches_plain_join(spark, how, broadcast_bytes):
    word_expr = "case when id % 3 = 0 then 'hot' when id % 5 = 0 then 'unknown' when id % 4 > 0 then string(id % 300) end"
    left_df = spark.range(3000).selectExpr(
        "id % 2 as part", f"{word_expr} as word", "id"
    )
    lookup_rows = [
        (n % 2, word, n)
        for n, word in enumerate(["hot", "hot", "hot", None, *map(str, range(200))])
    ]
    lookup_df = create_dataframe(
        spark, lookup_rows, "part int, word string, entry long"
    )
    join_keys = ["part", "word"]
    assert collect_sorted_tuples(
        join_evenly(left_df, lookup_df, join_keys, how, None, broadcast_bytes)
    ) == collect_sorted_tuples(left_df.join(lookup_df, join_keys, how))


def test_join_evenly_balances_shuffles_where_plain_join_is_skewed(spark, skewed):
    left_df = skewed.withColumn("note", expr("md5(string(id))"))
    lookup_df = spark.range(SIZE).toDF("key")
    assert not has_balanced_shuffles(
        left_df.join(lookup_df, "key")
    ) and has_balanced_shuffles(join_evenly(left_df, lookup_df, "key"))


def test_feeds_handle_track_skew(spark, skewed):
    seeds_df = skewed.selectExpr(
        "md5(string(id)) as user_id", "1 as place", "key as track_id"
    )
    queues_df = spark.range(SIZE).selectExpr("id as track_id", "array(id + 1) as queue")
    tracks_df = spark.range(SIZE + 1).selectExpr(
        "id", *[f"string(id) as {name}" for name in feeds.DISPLAY_COLUMNS]
    )
    feed_df = feeds.build_feed_rows(seeds_df, queues_df, tracks_df)
    assert (
        has_balanced_shuffles(feed_df)
        and feed_df.filter("track_title = seed_track_id + 1").count() == SIZE
    )
    assert has_balanced_shuffles(
        feeds.with_feed(
            seeds_df.selectExpr("user_id", "array(track_id) as seed_tracks"), queues_df
        )
    )


def test_word_occurrences_and_text_embeddings_handle_token_skew(spark, skewed):
    texts_df = skewed.selectExpr("md5(string(id)) as id", "string(key) as text")
    vectors_df = spark.range(SIZE).selectExpr(
        "string(id) as token", "array(1f, float(id)) as vec"
    )
    assert has_balanced_shuffles(
        word_occurrences(texts_df.selectExpr("id", "array(text) as tokens"), vectors_df)
    )
    embedded_df = embed_texts(texts_df, "text", vectors_df, size=2)
    assert (
        has_balanced_shuffles(embedded_df)
        and embedded_df.filter("embedding = array(1d, 0d)").count() == SIZE / 3
    )


def test_tag_lists_and_tag_similarity_handle_tag_skew(spark, skewed):
    tracks_df = skewed.selectExpr(
        "id", "1L as category", "string(key) as track_tags", "-id as play_count"
    )
    sources_df = tracks_df.selectExpr(
        "category as cat_id", "id as track_id", "id as track_rank", "track_tags"
    )
    lists_df = build_tag_lists(sources_df, tracks_df, per_tag=2)
    assert (
        has_balanced_shuffles(lists_df)
        and lists_df.filter("similar_tracks = array(0L, 3L)").count() == SIZE / 3 - 2
    )
    vectors_df = spark.range(SIZE).selectExpr(
        "string(id) as token", "array(1f, float(id)) as vec"
    )
    categories_df = create_dataframe(
        spark, [(1, "0", None)], "id long, category_name string, topic_of long"
    )
    similarity_df = tag_similarity(tracks_df, categories_df, vectors_df)
    assert (
        has_balanced_shuffles(similarity_df)
        and similarity_df.filter("closeness > 0.99").count() == SIZE / 3
    )


def test_audit_lists_handles_skew_on_unknown_track(spark, skewed):
    lists_df = skewed.selectExpr(
        "'tag' as list_kind",
        "1L as cat_id",
        "id + 1 as track_id",
        "array(key) similar_tracks",
    )
    audit_df = audit_lists(lists_df, spark.range(1, SIZE + 1))
    assert has_balanced_shuffles(audit_df) and collect_sorted_tuples(audit_df) == [
        ("tag", 1, SIZE, 0, 0, SIZE, SIZE / 3)
    ]


def test_rating_operators_handle_user_and_song_skew(spark, skewed):
    rescaled_df = rescale_per_user(
        skewed.selectExpr(
            "key as user_id", "md5(string(id)) as song_id", "id + 1d as rating"
        )
    )
    assert (
        has_balanced_shuffles(rescaled_df)
        and rescaled_df.filter("scaled_rating = 5").count() == 2 * SIZE / 3 + 1
    )
    artists_df = spark.range(SIZE).selectExpr(
        "id as song_id", "least(id, 1) as artist_id"
    )
    audiences_df = estimate_audience_sizes(
        skewed.selectExpr("xxhash64(id) as user_id", "key as song_id"), artists_df
    )
    assert has_balanced_shuffles(audiences_df) and collect_sorted_tuples(
        audiences_df.drop("n_users")
    ) == [(0, SIZE / 3), (1, 2 * SIZE / 3)]


def test_affinity_samples_handle_announcer_skew(spark, skewed):
    tracks_df = skewed.selectExpr(
        "xxhash64(id) as id",
        "key as announcer_id",
        "id % 7 as category",
        "id as created_at",
    )
    positives_df = affinity_samples(tracks_df, min_tracks=1).filter("label = 1")
    assert (
        has_balanced_shuffles(positives_df)
        and positives_df.filter("split_name = 'train'").count() == SIZE / 3 - 1
    )


def test_tiling_handles_cell_skew_with_too_many_cells_to_broadcast(spark, skewed):
    df = skewed.selectExpr(
        "md5(string(id)) as id",
        "key as cell",
        "key > 0 or id = 0 is_probe",
        "true is_candidate",
    )
    tiled_df = partition_into_tiles(df, ["id"], 100, 100).rows
    (partition_sizes,) = [
        shuffle.sizes
        for shuffle in collect_shuffle_stats(tiled_df)
        if shuffle.n_rows == SIZE
    ]
    assert (
        max(partition_sizes) <= 2 * median(partition_sizes)
        and tiled_df.filter("cell = 0 and is_probe").count() == SIZE / 3 / 100
    )


def test_scoring_does_not_shuffle_saved_model(spark, skewed, tmp_path):
    pairs_df = skewed.selectExpr(
        "id as user_id", "key as song_id", "md5(string(id)) as note"
    )
    model = init_model(IdMaps.of(pairs_df.filter("user_id > 1")), 3)
    save_factors(str(tmp_path / "it's a model"), model)
    scored_df = load_factors(spark, str(tmp_path / "it's a model")).predict(pairs_df)
    assert has_balanced_shuffles(scored_df) and [
        "note" in shuffle.columns for shuffle in collect_shuffle_stats(scored_df)
    ] == [True, True]
    assert (
        collect_sorted_tuples(scored_df)
        == collect_sorted_tuples(model.predict(pairs_df))
        and not spark.catalog.listTables()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(0, 200_000, 20).selectExpr("int(id) as id")
    filtered_df = apply_bloom_filter(spark.range(200_000), members_df, 16 * 10_000)
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert n_true_positives == 10_000 and n_false_positives < 0.003 * 190_000


@pytest.mark.parametrize("filter_bytes", [1, 256, 1 << 20])
def test_anti_join_is_exact_with_or_without_bloom_filter(spark, filter_bytes):
    left_df = create_dataframe(
        spark,
        [(n % 150, (None, "a", "b")[n % 3], 0) for n in range(300)],
        "user int, song string, n int",
    )
    right_df = spark.range(0, 9000, 2).selectExpr(
        "id div 3 as user", "array(null, 'a', 'b')[int(id % 3)] as song"
    )
    join_keys = ["user", "song"]
    assert collect_sorted_tuples(
        anti_join(left_df, right_df, join_keys, filter_bytes)
    ) == collect_sorted_tuples(left_df.join(right_df, join_keys, "left_anti"))
    assert (
        collect_sorted_tuples(
            anti_join(left_df.limit(0), right_df, join_keys, filter_bytes)
        )
        == []
    )


def test_negative_sampling_for_user_subset_shuffles_few_observed_pairs(spark):
    pairs_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "id div 25 as user_id", "id * 7 % 501 as song_id"
    )
    split_df = materialize(user_holdout(pairs_df))
    held_out_df = split_df.filter("split_name = 'test'").join(
        sample_active_users(split_df, 100, 20), "user_id", "left_semi"
    )
    negatives_df = sample_uniform_negatives(materialize(held_out_df), split_df)
    assert sum(shuffle.n_rows for shuffle in collect_shuffle_stats(negatives_df)) < 2000
    assert (
        450 < negatives_df.count() < 500
        and negatives_df.join(pairs_df, ["user_id", "song_id"]).isEmpty()
    )


def test_join_evenly_supports_binary_keys_and_map_columns(spark, skewed):
    left_df = skewed.selectExpr(
        "unhex(md5(string(key))) as key",
        "md5(string(id)) as note",
        "struct(map(1, id)) as extra",
    )
    joined_df = join_evenly(
        left_df,
        spark.range(SIZE).selectExpr("unhex(md5(string(id))) as key", "id as partner"),
        "key",
    )
    assert has_balanced_shuffles(joined_df) and collect_sorted_tuples(
        joined_df.selectExpr("count(*)", "count_if(partner = 0)")
    ) == [(SIZE, SIZE / 3)]


@pytest.mark.parametrize("n_rows", [5_000, 50_000])
def test_partitioned_lookup_scan_stays_bounded_when_table_grows_tenfold(spark, n_rows):
    table_df = materialize(
        spark.range(n_rows).selectExpr("id as key", "md5(string(id)) as note")
    )
    lookup = PartitionedLookup(table_df, "key", 16 << 10)
    keys_df = create_dataframe(spark, [(3,), (3,), (77,), (-1,), (None,)], "key int")
    joined_df = keys_df.join(lookup.rows_for(keys_df), "key", "left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        keys_df.join(table_df, "key", "left")
    )
    scans = [
        node for node in get_plan_nodes(joined_df) if node.nodeName().startswith("Scan")
    ]
    assert (
        0 < sum(scan.metrics().apply("numOutputRows").value() for scan in scans) < 1600
    )
    assert (
        max(shuffle.n_rows for shuffle in collect_shuffle_stats(joined_df)) <= 5
        and lookup.rows_for(keys_df.limit(0)).isEmpty()
    )


def test_partitioned_lookup_on_empty_table_returns_no_rows(spark):
    assert (
        PartitionedLookup(create_dataframe(spark, [], "key long, note string"), "key")
        .rows_for(spark.range(3))
        .isEmpty()
    )


def test_profile_ratings_scales_partition_count_with_input_size(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(
        "earshot.operators.ratings._PROFILE_TASK_ROWS", 500, raising=False
    )
    profile_df = profile_ratings(
        skewed.selectExpr("key as user_id", "id as song_id", "2d as rating")
    )
    assert collect_sorted_tuples(profile_df.select("n_pairs", "max_user_rows")) == [
        (SIZE, SIZE / 3)
    ]
    assert (
        f", {1 + SIZE // 500}), REPARTITION_BY_NUM"
        in profile_df._jdf.queryExecution().executedPlan().toString()
    )


def test_factor_vectors_shuffled_with_pairs_compress_well(spark):
    pairs_df = spark.range(0, SIZE, 1, 4).selectExpr(
        "id as user_id", "id % 20 as song_id"
    )
    ids_df = pairs_df.selectExpr(
        "stack(2, 'user', user_id, 'song', song_id) as (side, id)"
    ).distinct()
    factors_df = ids_df.selectExpr(
        "*", "transform(sequence(1, 15), k -> xxhash64(side, id, k) / 1e19) as factors"
    )
    shuffles = collect_shuffle_stats(
        FactorModel(materialize(factors_df), 15).predict(pairs_df)
    )
    (pair_factor_shuffle,) = [
        shuffle
        for shuffle in shuffles
        if all(name in shuffle.columns for name in ("user_id", "song_id", "factors"))
    ]
    assert (
        pair_factor_shuffle.n_rows == SIZE
        and sum(pair_factor_shuffle.sizes) < SIZE * 15 * 8 / 3
    )
