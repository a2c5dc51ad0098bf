"""Read text files as numbered lines (``file_path``, ``line_no``, ``line_text``), the input schema of all parsers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from earshot.operators.ordering import first_per_group
from earshot.scratch import materialize
from earshot.session import spread
from earshot.sources.tables import read_table

LINE_KEY = ["file_path", "line_no"]


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read only ``line_text`` from a file, glob or directory tree, for formats where line order does not matter."""
    return spark.read.schema("line_text string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, glob or directory tree, numbered from 0 within each file.

    Large files are read in parallel splits. A line's number is its position within its split plus the line counts
    of the file's preceding splits.
    """
    lines = materialize(
        read_text(spark, path).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start as split",
            "monotonically_increasing_id() as serial",
            "line_text",
        )
    )
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(F.min("serial").alias("start"), count("*").alias("size"))
        .selectExpr(
            "*",
            "sum(size) over (partition by file_path order by split) - size - start as shift",
        )
    )
    return lines.join(split_offsets, ["file_path", "split"]).selectExpr(
        "file_path", "serial + shift as line_no", "line_text"
    )


def load_input_lines(
    spark: SparkSession, data_dir: str, kind: str, files: str | None = None
) -> DataFrame:
    """Load lines from ``files``, defaulting to those of the given kind in the ``file_lines`` table."""
    if files:
        return read_lines(spark, files)
    return spread(
        read_table(spark, data_dir, "file_lines")
        .filter(col("file_kind") == kind)
        .drop("file_kind")
    )


def keep_first_valid_lines(parsed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate valid lines by key, keeping the first (primary-key insert semantics)."""
    return first_per_group(parsed.filter("is_good"), key, LINE_KEY)


def keep_last_valid_lines(parsed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate valid lines by key, keeping the last (upsert semantics)."""
    return first_per_group(
        parsed.filter("is_good"), key, [desc(column) for column in LINE_KEY]
    )


def get_rejected_lines(
    parsed: DataFrame, accepted: DataFrame, conflict_reason: str = "repeated key"
) -> DataFrame:
    """Return the lines not in ``accepted`` with a reason: 'bad line' if invalid, otherwise ``conflict_reason``."""
    reason = when(col("is_good"), conflict_reason).otherwise("bad line")
    return parsed.join(accepted, LINE_KEY, "left_anti").select(
        *LINE_KEY, "line_text", reason.alias("reason")
    )
