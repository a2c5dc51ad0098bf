"""Tests for catalogue, crawl and text jobs on small tables with hand-computed expected results and output files."""

import json
from datetime import UTC, datetime

import pytest

from earshot.plans import catalogue, content, crawl, publishing, words
from tests.support import (
    file_lines,
    report,
    collect_sorted_tuples,
    write_tables,
    read_part_file_lines,
)

VECTORS = [
    ("sun", [1, 0, 0]),
    ("moon", [0, 1, 0]),
    ("dawn", [4, 3, 0]),
    ("dusk", [1, 1, 0]),
]
VECTORS += [("dark", [-3, -4, 0]), ("far", [0, 0, 1]), ("nil", [0, 0, 0])]

TRACKS = [
    {
        "id": 1,
        "category": 1,
        "track_tags": "dawn,far",
        "announcer_id": 7,
        "play_count": 5,
        "subordinated_album_id": 9,
    },
    {
        "id": 2,
        "category": 1,
        "track_tags": "dawn,far",
        "announcer_id": 7,
        "track_title": "a\r\nb",
        "created_at": 0,
    },
    {
        "id": 3,
        "category": 2,
        "track_tags": "dusk",
        "play_count": 9,
        "subordinated_album_id": 9,
        "created_at": 10**15,
    },
    {
        "id": 4,
        "category": 2,
        "track_tags": "far",
        "track_intro": "moon",
        "subordinated_album_id": 9,
    },
    {
        "id": 5,
        "category": 2,
        "track_tags": "dark",
        "announcer_id": 8,
        "created_at": 1_467_590_399_000,
    },
    {
        "id": 6,
        "category": 1,
        "track_tags": "",
        "track_title": "nil Sun",
        "play_count": 5,
    },
    {"id": 7, "category": 3, "track_tags": "sun"},
    {"id": 8, "play_count": 7, "subordinated_album_id": 9},
]

ANALOGIES = [
    ": heading",
    "Sun dawn moon dusk",
    "sun dawn moon far",
    "sun dawn nil dusk",
    "sun sun far",
    "two words",
]


def record(track_id, title, play_count=""):
    return "|".join([track_id, "track", title, *[""] * 11, play_count, *[""] * 16])


def similarity_list_file(kind, *lines, folder="base"):
    return file_lines(
        "lists", f"{folder}/audio_track_similarity_cat_1_{kind}.csv", *lines
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    crawled_lines = [
        record("1", '"a|""b"""', "None"),
        record("1", "again"),
        record("9", " \\", "12"),
    ]
    crawled_lines += [record("x", ""), "", "3|4"]
    headlines = [
        "published,outlet,link,title",
        'd,o,l,"Sun, ""moon"" "',
        "too,short",
        "d,o,l,",
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        tracks=TRACKS,
        word_vectors=VECTORS,
        categories=[(1, "sun nil"), (2, "moon"), (3, "far", 1, "sun"), (4, "unused")],
        pages=[
            (1, None, "<p>Día&amp;Night</p><script>x<y</script><!-- no -->2B < c"),
            (2, None, None),
        ],
        file_lines=[
            *file_lines("catalogue", "crawl", *crawled_lines),
            *file_lines("headlines", "b", *headlines[:2]),
            *file_lines("headlines", "a", *headlines),
            *file_lines("analogies", "q", *ANALOGIES),
            *similarity_list_file("match", "1 2 99 1 3 4", "1 8", "50"),
            *similarity_list_file("tag", "1 3 5 6 7"),
            *similarity_list_file("album", "1 8", folder="back_up"),
        ],
    )


def test_category_prediction_uses_tags_then_falls_back_to_text(spark, tables, tmp_path):
    expected = [
        (1, 1, 1, 0.8, "tags"),
        (2, 1, 1, 0.8, "tags"),
        (3, 2, 1, 0.707107, "tags"),
        (4, 2, 2, 1.0, "text"),
    ]
    expected += [(5, 2, 1, -0.6, "text"), (6, 1, -1, None, "none")]
    assert (
        collect_sorted_tuples(content.category_prediction(spark, tables, str(tmp_path)))
        == expected
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/category_predictions"))
        == expected
    )
    assert collect_sorted_tuples(content.category_accuracy(spark, tables)) == [
        (6, 3, 1, 0.5, pytest.approx((9 / 216) ** 0.5))
    ]


def test_tag_report_compares_tags_with_their_track_category(spark, tables):
    expected = [
        (1, "sun nil", 3, 2, 0.8, 0.8, 0.8),
        (2, "moon", 3, 3, -0.030964, 0.707107, -0.8),
    ]
    assert collect_sorted_tuples(content.tag_category_report(spark, tables)) == expected


def test_catalogue_profile_includes_tracks_with_null_category(spark, tables):
    expected = [
        (None, None, 1, 0, 0, 8, 8),
        (1, "sun nil", 3, 2, 1, 1, 6),
        (2, "moon", 3, 3, 1, 3, 5),
    ]
    assert collect_sorted_tuples(catalogue.catalogue_profile(spark, tables)) == [
        *expected,
        (3, "far", 1, 1, 0, 7, 7),
    ]


def test_top_tracks_are_grouped_by_full_tag_string_and_ranked_by_play_count(
    spark, tables
):
    top_tracks_df = catalogue.top_tracks_per_tag(spark, tables, k=1).select(
        "track_tags", "place", "id"
    )
    assert collect_sorted_tuples(top_tracks_df) == [
        ("dark", 1, 5),
        ("dawn,far", 1, 1),
        ("dusk", 1, 3),
        ("far", 1, 4),
        ("sun", 1, 7),
    ]


def test_upload_times_use_utc_regardless_of_session_time_zone(spark, configure, tables):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert collect_sorted_tuples(
        catalogue.upload_calendar_features(spark, tables).filter("id in (1, 2, 3, 5)")
    ) == [
        (1, None, None, None, None),
        (2, datetime(1970, 1, 1, tzinfo=UTC), 3, 0, 1970),
        (3, None, None, None, None),
        (5, datetime(2016, 7, 3, 23, 59, 59, tzinfo=UTC), 6, 23, 2016),
    ]


def test_related_tracks_blend_interleaves_published_lists(spark, tables):
    assert collect_sorted_tuples(publishing.related_tracks_blend(spark, tables)) == [
        (1, 1, [2, 3, 5, 4, 6, 7]),
        (1, 50, []),
    ]


def test_text_corpus_has_one_line_per_stored_and_crawled_track(spark, tables, tmp_path):
    for _ in range(2):
        actual = collect_sorted_tuples(
            words.text_corpus_build(spark, tables, str(tmp_path))
        )
    expected_crawled = [("crawled", 1, 'a|"b"    '), ("crawled", 9, " \\    ")]
    assert actual[:4] == [
        *expected_crawled,
        ("stored", 1, " dawn,far   "),
        ("stored", 2, "a  b dawn,far   "),
    ]
    assert (
        sorted(read_part_file_lines(tmp_path / "text_corpus"))
        == sorted(line for _, _, line in actual)
        and len(actual) == 10
    )


def test_page_corpus_strips_html_markup(spark, tables, tmp_path):
    assert collect_sorted_tuples(
        words.page_corpus_build(spark, tables, str(tmp_path))
    ) == [(1, "día night b c", 4), (2, "", 0)]
    assert sorted(read_part_file_lines(tmp_path / "page_corpus")) == [
        "",
        "día night b c",
    ]
    assert report(tmp_path, "page_corpus_size") == {"n_pages": 2}


def test_analogy_answers_exclude_query_words(spark, tables):
    answers_df = words.analogy_answers(spark, tables).select("line_no", "answer")
    assert collect_sorted_tuples(answers_df) == [
        (1, "dusk"),
        (2, "dusk"),
        (3, "unknown"),
        (4, "dark"),
    ]
    assert collect_sorted_tuples(words.analogy_accuracy(spark, tables)) == [
        (2, 3, 1, 0.5)
    ]


def test_rare_words_are_dropped_before_building_skipgram_windows(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, tracks=[(1, "", "b a rare a a", "a,a", "A a"), (2, "", "b b b b")]
    )
    assert collect_sorted_tuples(
        words.corpus_vocabulary(spark, tables_dir, tables_dir)
    ) == [("a", 6, 0), ("b", 5, 1)]
    assert read_part_file_lines(tmp_path / "vocabulary") == ["a 6", "b 5"]
    assert collect_sorted_tuples(words.skipgram_pairs(spark, tables_dir)) == [
        ("a", "a", 30),
        ("a", "b", 5),
        ("b", "a", 5),
        ("b", "b", 12),
    ]


def test_category_upsert_applies_second_batch_to_result_of_first(
    spark, tables, tmp_path
):
    def upsert_batch(file_name, edits):
        (tmp_path / file_name).write_text(edits)
        categories_df = catalogue.category_upsert(
            spark, tables, str(tmp_path), str(tmp_path / file_name)
        )
        rejected_df = spark.read.parquet(f"{tmp_path}/category_edits_refused").select(
            "line_text"
        )
        return collect_sorted_tuples(categories_df.filter("id > 3")), [
            line for (line,) in collect_sorted_tuples(rejected_df)
        ]

    first_result = upsert_batch(
        "first", "5|early|rename\n5|five|new\n6|six|new\n4|taken|new\n"
    )
    assert first_result == (
        [(4, "unused", False), (5, "five", True), (6, "six", True)],
        ["4|taken|new", "5|early|rename"],
    )
    second_result = upsert_batch(
        "second", "5|renamed|rename\n6|again|new\n4|four|rename\n7|x|drop\n"
    )
    assert second_result == (
        [(4, "four", False), (5, "renamed", True), (6, "six", True)],
        ["6|again|new", "7|x|drop"],
    )


def make_response_rows(endpoint, *bodies):
    return [
        (response_id, None, endpoint, "", body)
        for response_id, body in enumerate(bodies)
    ]


def test_album_records_fill_missing_fields_with_na(spark, tmp_path):
    data = [
        {"trackId": 7, "title": "a, b", "albumTitle": "", "isPaid": False, "uid": None}
    ]
    bodies = [json.dumps({"ret": return_code, "data": data}) for return_code in (0, 1)]
    tables_dir = write_tables(
        tmp_path, api_responses=make_response_rows("album", *bodies)
    )
    expected = (0, 0, "7", "NA", "a, b", "", "NA", "NA", "NA", "False", *["NA"] * 5)
    assert collect_sorted_tuples(
        crawl.album_responses_flatten(spark, tables_dir, tables_dir)
    ) == [expected]
    assert read_part_file_lines(tmp_path / "album_files") == [
        '7,NA,"a, b",,NA,NA,NA,False,NA,NA,NA,NA,NA'
    ]


def test_search_terms_strip_one_annotation_per_bracket_type(spark, tmp_path):
    song_variants = [("s", "Song (live) (x) [y]", "O'Neil [duo]"), ("s", "song", "A")]
    song_variants += [("t", None, "B"), ("t", "A (b", None)]
    plays = [
        {"song_id": song_id, "title": title, "artist_name": artist}
        for song_id, title, artist in song_variants
    ]
    tables_dir = write_tables(tmp_path, song_plays=plays)
    terms_df = crawl.song_search_terms(spark, tables_dir, tables_dir)
    assert collect_sorted_tuples(terms_df) == [
        ("s", "Song (live)", "ONeil"),
        ("t", "A (b", None),
    ]
    assert sorted(read_part_file_lines(tmp_path / "song_ids")) == ["s", "t"]
