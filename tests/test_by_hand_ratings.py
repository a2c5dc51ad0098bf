"""Tests for rating and ranking jobs on small tables with hand-computed expected results and reports."""

import pytest

from earshot.plans import sampling
from tests.support import file_lines, report, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write input tables with a starter model that has no factors for user 3 or song 4.

    The model scores songs 3 (liked), 2 and 1 (liked) for user 1, and song 2 for user 2.
    """
    plays = [("a", "x", 5), ("a", "x", 3), ("a", "y", 0), ("a", "w", 2)]
    plays += [("B", "x", 1), ("B", "z", None), ("c", "y", None)]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        star_ratings=[
            (1, 1, 4),
            (1, 2, 1),
            (1, 3, 2),
            (1, 3, 5),
            (2, 1, 3),
            (2, 3, None),
            (3, 3, 4),
            (-6, 4, 2),
        ],
        starter_factors=[
            ("user", 1, [1]),
            ("user", 2, [2]),
            *[("song", song_id, [song_id]) for song_id in (1, 2, 3)],
        ],
        song_plays=plays,
        file_lines=file_lines(
            "links",
            "links",
            "y,,,,,,,,",
            "y,,,,,,,,",
            "x,,,,,,,,",
            "z,short",
            "absent,,,,,,,,",
        ),
    )


def test_bucket_split_assigns_non_negative_buckets_to_negative_id_sums(
    spark, tables, tmp_path
):
    actual = collect_sorted_tuples(
        sampling.bucket_split(spark, tables, str(tmp_path)).filter("song_id > 2")
    )
    assert actual == [
        (-6, 4, 2, 8, "test"),
        (1, 3, 5, 4, "train"),
        (3, 3, 4, 6, "validation"),
    ]
    assert report(tmp_path, "bucket_sizes") == {"train": 4, "validation": 1, "test": 1}
