"""Jobs that maintain the stored catalogue and its categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from earshot.functions.text import one_line
from earshot.functions.times import upload_time_columns
from earshot.operators.categories import effective_edits
from earshot.operators.ordering import top_per_group
from earshot.operators.related import get_popularity_order
from earshot.scratch import materialize
from earshot.session import spread
from earshot.sources.backups import read_copy, resume_copy
from earshot.sources.keyed_table import KeyedTable
from earshot.sources.lines import (
    load_input_lines,
    keep_last_valid_lines,
    read_text,
    get_rejected_lines,
)
from earshot.sources.output import Output
from earshot.sources.tables import CATALOGUE_COLUMNS, read_table
from earshot.sources.text_formats import parse_catalogue, parse_category_edits


def write_catalogue_files(output: Output, name: str, tracks: DataFrame) -> str:
    """Write tracks as pipe-delimited files with one record per line, and return the output directory."""
    text_cols = {
        column: one_line(column)
        for column, data_type in CATALOGUE_COLUMNS.items()
        if data_type == "string"
    }
    return output.delimited(
        name, tracks.select(*CATALOGUE_COLUMNS).withColumns(text_cols), "|"
    )


def catalogue_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include_untagged: bool = False,
) -> DataFrame:
    """Export the tagged tracks as pipe-delimited files with one record per line, and read them back."""
    tracks = read_table(spark, data_dir, "tracks")
    export_tracks = tracks if include_untagged else tracks.filter("track_tags != ''")
    export_dir = write_catalogue_files(
        Output(spark, out_dir), "catalogue_export", spread(export_tracks)
    )
    return parse_catalogue(read_text(spark, export_dir)).select(*CATALOGUE_COLUMNS)


def catalogue_backup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 16,
    stop_after: int | None = None,
) -> DataFrame:
    """Update the catalogue backup in separately committed batches, and return the backup.

    ``stop_after`` limits the number of batches in this run; the next run resumes from there, as it does after a crash.
    """
    tracks = read_table(spark, data_dir, "tracks")
    backup_dir = Output(spark, out_dir).path("catalogue_backup")
    resume_copy(tracks, "id", backup_dir, batches, stop_after)
    return read_copy(tracks, backup_dir)


def catalogue_backup_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Exercise backup recovery with a partial run, a resumed run and a no-op run."""
    resolved_dir = Output(spark, out_dir).folder
    catalogue_backup(spark, data_dir, resolved_dir, batches=3, stop_after=1)
    catalogue_backup(spark, data_dir, resolved_dir, batches=2)
    return catalogue_backup(spark, data_dir, resolved_dir)


def category_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Upsert new and renamed categories from files into the stored category table, and save the rejected lines.

    The first run seeds the table from the input table. Each batch is validated against the previous batch's result.
    """
    categories = read_table(spark, data_dir, "categories").select("id", "category_name")
    edits = materialize(
        parse_category_edits(load_input_lines(spark, data_dir, "category_edits", files))
    )
    output = Output(spark, out_dir)
    table = KeyedTable(
        spark, output.path("categories"), "id bigint, category_name string", ["id"]
    )
    table.upsert(categories, version=0)
    accepted_edits = materialize(effective_edits(table.read(), edits))
    output.table(
        "category_edits_refused",
        get_rejected_lines(edits, accepted_edits, "id taken or unknown"),
    )
    table.upsert(
        keep_last_valid_lines(accepted_edits, ["id"]).select("id", "category_name")
    )
    flagged = table.read().join(
        categories.selectExpr("id", "true as is_old"), "id", "left"
    )
    return flagged.selectExpr("id", "category_name", "is_old is null as is_new")


def catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's name, track and uploader counts, and track id range."""
    counts = (
        read_table(spark, data_dir, "tracks")
        .groupBy("category")
        .agg(
            count("*").alias("n_tracks"),
            expr("count_if(track_tags != '') as n_tagged"),
            count_distinct("announcer_id").alias("n_announcers"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    names = read_table(spark, data_dir, "categories").selectExpr(
        "id as category", "category_name"
    )
    return counts.join(names, "category", "left").select(
        *names.columns, *counts.columns[1:]
    )


def top_tracks_per_tag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most played tracks per category and full tag string, with their media links."""
    tagged = read_table(spark, data_dir, "tracks").filter(
        "category is not null and track_tags != ''"
    )
    return top_per_group(
        tagged, ["category", "track_tags"], get_popularity_order(), k
    ).select(
        "category",
        "track_tags",
        "place",
        "id",
        "track_title",
        "play_url_64",
        "download_url",
    )


def upload_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each track's upload time with its weekday, hour and year in UTC."""
    return read_table(spark, data_dir, "tracks").select(
        "id", *upload_time_columns(col("created_at"))
    )
