"""Edge-case rows for every table. All rows, including the malformed JSON and text, are synthetic test data."""

import json
from datetime import UTC, datetime

from earshot.sources.tables import SCHEMAS
from tests.support import file_lines, stored, write_tables

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NOON = datetime(2016, 8, 1, 12, tzinfo=UTC)


def _pad_vector(*values):
    return [*values, *[0.0] * (400 - len(values))]


def _build_catalogue_line(track_id, title="t", duration="1.5", source="1", fields=31):
    values = [
        track_id,
        "track",
        title,
        "",
        "None",
        "None",
        *[""] * 7,
        duration,
        *["7"] * 14,
        source,
        "+5",
        "1e3",
    ]
    return "|".join((values + ["extra"])[:fields])


def _build_lines():
    vector_tail = " ".join(["1e-2"] * 399)
    match_file_template = "audio_track_similarity_cat_{}_match.csv"
    return [
        *file_lines(
            "triplets",
            "odd/ratings.txt",
            f"\v{LARGEST}\f{LARGEST} 4.5 extra\r",
            f"{LARGEST + 1} 1 1",
            *[
                "1 2 nan",
                "1 2 1e999",
                "1 2 1d",
                "1 2 0x1p3",
                "+1 2 3",
                "1.0 2 3",
                "-7 -7 .5",
                "1 2",
                "",
            ],
        ),
        *file_lines(
            "links",
            "odd/links.csv",
            'lone,"a, ""b""",back\\,say "hi", ,,,,',
            "lone,second line,,,,,,,",
            '"open,1,2,3,4,5,6,7,8',
            '"shut"x,1,2,3,4,5,6,7,8',
            '"",1,2,3,4,5,6,7,8',
            '"with ""space"" ",1,2,3,4,5,6,7,""',
        ),
        *file_lines(
            "catalogue",
            "odd/tracks.csv",
            _build_catalogue_line("-1", '"a|""b"""', "inf", "3000000000"),
            _build_catalogue_line("-1", "later"),
            _build_catalogue_line('"-2"', " back\\ ", "2e1"),
            _build_catalogue_line(" -3"),
            _build_catalogue_line("-4", fields=30),
            _build_catalogue_line("-5", fields=32),
            _build_catalogue_line("-6", '"' + '""' * 20_000 + '"'),
        ),
        *file_lines(
            "titles",
            "odd/titles.seg",
            "- 1 2 ， a　b\tc ， cut",
            "-12，later",
            "-13，",
            "-14",
            "\t-15，x",
        ),
        *file_lines(
            "headlines",
            "odd/news.csv",
            "a,b,c,d",
            ",,,",
            'a,b,c,"east, ""north"" "',
            "a,b,c,east south",
            "a,b",
        ),
        *file_lines(
            "searches", "odd/sentences.txt", "north east east", " \t", "nothing-known"
        ),
        *file_lines(
            "vectors",
            "odd/vectors.txt",
            f"twice 1 {vector_tail}",
            f"twice 2. {vector_tail}",
            f"twice n/a {vector_tail}",
        ),
        *file_lines(
            "analogies",
            "odd/questions.txt",
            ": heading",
            "EAST North twin north",
            "east east north north",
            "east north nil east",
            "east north south nil",
            "east north south east extra",
            "",
        ),
        *file_lines(
            "category_edits",
            "odd/edits.txt",
            *[
                "-9|early|rename",
                "-9|born|new",
                "-9|again|new",
                "-9||rename",
                "1|taken|new",
                " 2|x|rename",
                "2|x|new ",
            ],
        ),
        *file_lines(
            "logs",
            "odd/run-step10.log",
            "Debug: epoch 0 the total cost function is 1e3 \r",
            "retry: New model config, rank = 3.",
            "Debug: epoch 1 the total cost function is inf",
        ),
        *file_lines(
            "logs",
            "odd/run-step9.log",
            "Debug: epoch 0 the total cost function is 5",
            "New model config, rank = 2, lambda = 0.5, num_iterations = 5, alpha = 1e-05.",
            "Debug: epoch 1 the total cost function is two words",
        ),
        *file_lines(
            "logs", "odd/run.log", "Debug: epoch 0 the total cost function is 5"
        ),
        *file_lines(
            "lists",
            f"odd/a/{match_file_template.format(-1)}",
            "-1 -2 -1 404404 -2 -3\r",
            "-2 -1",
            "-2 -3",
            "-3 x",
            " ",
            "1-2",
        ),
        *file_lines("lists", f"odd/b/{match_file_template.format(-1)}", "-2"),
        *file_lines("lists", f"odd/b/{match_file_template.format(5)}", "-1 -3 -4"),
        *file_lines(
            "lists", f"odd/back_up_old/{match_file_template.format(5)}", "-4 -1"
        ),
        *file_lines("lists", f"odd/x{match_file_template.format(5)}", "-4 -1"),
    ]


def _build_responses():
    track = {
        "id": -1,
        "track_title": "a\r|\nb\r\nc",
        "announcer": None,
        "updated_at": None,
        "new": [1],
    }
    bodies = [
        (
            "tracks",
            json.dumps(
                {
                    "tracks": [
                        track,
                        None,
                        {**track, "kind": "later"},
                        {"id": -99, "duration": 3},
                    ]
                }
            ),
        ),
        ("tracks", json.dumps({"tracks": [track]}) + " trailing"),
        ("tracks", json.dumps({"tracks": [track]})[:-1]),
        ("tracks", "{'tracks': [{'id': 1}]}"),
        ("tracks", json.dumps([{"tracks": [track]}])),
        ("tracks", ""),
        ("tracks", None),
        (
            "album",
            json.dumps(
                {
                    "ret": 0,
                    "data": [{"trackId": 2**63, "title": "", "isPaid": True}, {}],
                }
            ),
        ),
        ("album", json.dumps({"data": [{"trackId": 1}]})),
        ("search_a", json.dumps({"tracks": {"items": [{"name": "n", "artists": []}]}})),
        ("search_b", "null"),
    ]
    return [
        (-1 - index, NOON, endpoint, "odd", body)
        for index, (endpoint, body) in enumerate(bodies)
    ]


def _build_tracks():
    defaults = {"category": 1, "announcer_id": -1, "subordinated_album_id": -1}
    return [
        {
            **defaults,
            "id": -1,
            "track_title": "east\vnorth east",
            "track_tags": "east,,east",
            "created_at": -1,
        },
        {
            **defaults,
            "id": -2,
            "track_title": "twin nil",
            "track_tags": "east",
            "play_count": SMALLEST,
        },
        {
            **defaults,
            "id": -3,
            "track_title": "south",
            "track_tags": "north south",
            "created_at": LARGEST,
        },
        {
            **defaults,
            "id": -4,
            "track_tags": "",
            "play_count": LARGEST,
            "created_at": -62_135_596_800_001,
        },
        {
            **defaults,
            "id": -5,
            "track_title": ' "q" | \\ \r\n# 🎧\0 ',
            "track_tags": " ",
            "kind": '"',
            "duration": 1e-300,
        },
        {
            **defaults,
            "id": -6,
            "track_title": "north south east " * 20,
            "track_intro": "east " * 3000,
        },
        {
            "id": -7,
            "category": -5,
            "track_title": "east",
            "created_at": 253_402_300_799_999,
        },
        {"id": SMALLEST},
    ]


def build_edge_case_rows():
    """Return the edge-case rows to append, keyed by table name."""
    return {
        "star_ratings": [
            (LARGEST, LARGEST, 5.0),
            (LARGEST, LARGEST, 2.0),
            (SMALLEST, -7, 4.0),
            (-7, -7, None),
        ],
        "starter_factors": [
            ("user", LARGEST, [-1.0] * 15),
            ("user", -7, [0.0] * 15),
            ("song", LARGEST, [0.0078125] + [0.0] * 14),
            ("song", -7, [0.0] * 15),
        ],
        "song_attributes": [
            (-7, None, None, -1),
            (-8, None, -1, -4),
            (-9, None, -1, -7),
        ],
        "genres": [
            (-1, -2, 2, "loop"),
            (-2, -1, 2, "loop"),
            (-3, -1, 1, "root with a parent"),
            *[(genre, genre + 1, 3, "deep") for genre in range(-7, -3)],
        ],
        "song_plays": [
            {
                "user_id": "",
                "song_id": "lone",
                "rating": 0.0,
                "title": "It's (live) (x)\t[y]",
                "artist_name": ") a (",
            },
            {
                "user_id": "🎧",
                "song_id": 'with "space" ',
                "rating": 2.0,
                "title": "A (b",
                "artist_name": "[c]\n",
            },
            {"user_id": "～", "song_id": "unrated", "rating": None},
            {"user_id": "Case", "song_id": "lone", "rating": 1.0},
            {"user_id": "case\n", "song_id": "lone", "rating": 3.0},
        ],
        "tracks": _build_tracks(),
        "categories": [
            (-8, "nil", None, None),
            (-10, "unknown word", 1, "two words"),
            (-11, "no word", 1, None),
        ],
        "word_vectors": [
            ("east", _pad_vector(1.0)),
            ("twin", _pad_vector(2.0)),
            ("north", _pad_vector(0.0, 1.0)),
            ("south", _pad_vector(0.0, -1.0)),
            ("nil", _pad_vector()),
        ],
        "affinity_log": [
            *[("odd", track, 0, NOON) for track in (-1, -1, -2, 404404, 505505)],
            ("ODD", -2, 0, NOON),
            ("odd", -3, 1, NOON),
            (None, None, None, None),
        ],
        "mood_clips": [
            (-1, "only \v", bytes(7500)),
            (-2, " ", bytes(7500)),
            (-3, "short", b"x"),
            (-4, None, None),
        ],
        "api_responses": _build_responses(),
        "file_lines": _build_lines(),
        "pages": [
            (-1, None, None),
            (
                -2,
                None,
                "A<!-- <b> -->b<SCRIPT x>if(a<b)'</p>'</ScRiPt >c&amp;d &e f; <scripts>G</scripts> 1x2 < Ü",
            ),
            (-3, None, "<style>open <!-- never <i>closed"),
        ],
    }


def copy_with_edge_case_rows(source_dir, target_dir):
    """Copy all input tables to ``target_dir``, appending the edge-case rows."""
    edge_case_rows = build_edge_case_rows()
    return write_tables(
        target_dir,
        **{
            name: stored(source_dir, name) + edge_case_rows.get(name, [])
            for name in SCHEMAS
        },
    )
