"""Read and write track similarity lists as text files and published tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    substring_index,
)

from earshot.functions.parsing import to_integer
from earshot.session import repartition_by_key
from earshot.sources.keyed_table import KeyedTable
from earshot.sources.output import Output
from earshot.sources.text_formats import parse_id_lists

LIST_KINDS = ("match", "album", "tag")
LIST_KEY = ["cat_id", "track_id"]
LIST_COLUMNS = [*LIST_KEY, "track_rank", "similar_tracks"]
_LIST_SCHEMA = (
    "cat_id bigint, track_id bigint, track_rank bigint, similar_tracks array<bigint>"
)

# Path suffixes that encode list kind and category, for files delivered by other teams and by write_list_files.
_DELIVERED_FILE_PATTERN = (
    r"\Aaudio_track_similarity_cat_(-?[0-9]+)_(album|tag|match)\.csv\z"
)
_PART_FILE_PATTERN = r"\A(album|tag|match)_list_files/cat_id=(-?[0-9]+)/part-[^/]+\z"
_BACKUP_MARKER = "back_up"


def parse_list_files(lines: DataFrame) -> DataFrame:
    """Parse all list files except backups, adding ``list_kind``, ``cat_id`` and ``track_rank``."""

    def extract_from_path(delivered_group: int, part_group: int) -> Column:
        delivered_match = regexp_extract(
            substring_index("file_path", "/", -1),
            _DELIVERED_FILE_PATTERN,
            delivered_group,
        )
        return concat(
            delivered_match,
            regexp_extract(
                substring_index("file_path", "/", -3), _PART_FILE_PATTERN, part_group
            ),
        )

    with_metadata = lines.filter(
        ~col("file_path").contains(_BACKUP_MARKER)
    ).withColumns(
        {
            "list_kind": extract_from_path(2, 1),
            "cat_id": to_integer(extract_from_path(1, 2)),
            "track_rank": col("line_no"),
        }
    )
    return parse_id_lists(with_metadata.filter("cat_id is not null"))


def write_list_files(output: Output, kind: str, lists: DataFrame) -> None:
    """Write one list file per category, sorted so that line numbers encode the ranks.

    Only the category partitions present in ``lists`` are overwritten. Each file has one line per source track in
    its category, so the caller is responsible for limiting the number of source tracks.
    """
    line = expr("array_join(concat(array(track_id), similar_tracks), ' ')")
    sorted_lists = repartition_by_key(lists, "cat_id").sortWithinPartitions(
        "cat_id", "track_rank"
    )
    writer = sorted_lists.select("cat_id", line.alias("line")).write.partitionBy(
        "cat_id"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(
        output.path(f"{kind}_list_files")
    )


def get_similarity_table(output: Output, kind: str) -> KeyedTable:
    """Return the published table for one list kind."""
    return KeyedTable(
        output.spark, output.path(f"similarity_{kind}"), _LIST_SCHEMA, LIST_KEY
    )


def union_list_kinds(lists: Sequence[DataFrame]) -> DataFrame:
    """Union one DataFrame per kind, given in ``LIST_KINDS`` order, adding a ``list_kind`` column."""
    labelled = [
        df.select(lit(kind).alias("list_kind"), *LIST_COLUMNS)
        for kind, df in zip(LIST_KINDS, lists)
    ]
    return reduce(DataFrame.unionByName, labelled)


def read_published(output: Output) -> DataFrame:
    """Read the published lists of all kinds."""
    return union_list_kinds(
        [get_similarity_table(output, kind).read() for kind in LIST_KINDS]
    )
