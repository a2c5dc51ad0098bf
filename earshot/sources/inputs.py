"""Loaders for job inputs that can come from more than one source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, monotonically_increasing_id

from earshot import folders
from earshot.functions.text import PROSE_COLUMNS, terms
from earshot.operators.factors import FactorModel
from earshot.scratch import materialize
from earshot.session import spread
from earshot.sources.database import read_database
from earshot.sources.lines import (
    keep_first_valid_lines,
    load_input_lines,
    keep_last_valid_lines,
    read_lines,
    read_text,
)
from earshot.sources.models import load_factors, load_model, get_step_path
from earshot.sources.output import Output
from earshot.sources.similarity import (
    LIST_COLUMNS,
    LIST_KEY,
    parse_list_files,
    read_published,
    get_similarity_table,
)
from earshot.sources.tables import SCHEMAS, read_table, get_table_path
from earshot.sources.text_formats import parse_segmented, parse_triplets


def load_input_triplets(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Load held-out ratings from triplet ``files``, defaulting to the triplet files in the ``file_lines`` table."""
    lines = (
        read_text(spark, files)
        if files
        else load_input_lines(spark, data_dir, "triplets")
    )
    return (
        parse_triplets(lines).filter("is_good").select("user_id", "song_id", "rating")
    )


def load_input_ratings(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load ratings from triplet ``files``, a database table or the input table, in that order of precedence.

    A ``dbtable`` entry in ``jdbc_options`` overrides ``table``. The JDBC read is range-partitioned by artist.
    """
    if files:
        return load_input_triplets(spark, data_dir, files)
    if jdbc_options:
        options = dict(jdbc_options)
        return read_database(
            spark, options, options.pop("dbtable", table), "artist_vendor_id"
        )
    return read_table(spark, data_dir, table)


def load_input_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    step: int | None = None,
) -> FactorModel:
    """Load the model in ``model_dir``, or one ``step`` of the training chain there. Defaults to the starter model."""
    if model_dir:
        return load_factors(
            spark, model_dir if step is None else get_step_path(model_dir, step)
        )
    if step:
        raise ValueError(f"step {step} needs the folder in which the steps are saved")
    if not folders.exists(spark, get_table_path(data_dir, "starter_factors")):
        raise FileNotFoundError(f"there is no starter model in {data_dir}")
    return FactorModel.from_table(read_table(spark, data_dir, "starter_factors"))


def load_input_vectors(
    spark: SparkSession, data_dir: str, vectors_dir: str | None = None
) -> DataFrame:
    """Load trained word vectors from ``vectors_dir``, defaulting to the input table."""
    if vectors_dir:
        return load_model(spark, vectors_dir)[0].select("token", "vec")
    return read_table(spark, data_dir, "word_vectors")


def load_input_tracks(
    spark: SparkSession,
    data_dir: str,
    table: str = "tracks",
    title_files: str | None = None,
) -> DataFrame:
    """Load a track table with the catalogue schema, filling missing columns with nulls.

    If a track appears in the segmented ``title_files``, the words of its last valid line replace its title.
    """
    tracks = spark.read.schema(SCHEMAS["tracks"]).parquet(
        get_table_path(data_dir, table)
    )
    if not title_files:
        return tracks
    segmented = keep_last_valid_lines(
        parse_segmented(read_lines(spark, title_files)), ["track_id"]
    )
    joined = tracks.join(
        materialize(
            segmented.selectExpr("track_id as id", "array_join(words, ' ') as cut")
        ),
        "id",
        "left",
    )
    return joined.withColumn("track_title", coalesce("cut", "track_title")).drop("cut")


def load_input_sentences(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Load sentences as ``id`` and ``tokens`` from the lines of corpus ``files``, defaulting to each track's text."""
    if files:
        lines = read_text(spark, files).withColumn("id", monotonically_increasing_id())
        return materialize(lines.select("id", terms("line_text").alias("tokens")))
    texts = read_table(spark, data_dir, "tracks").select(
        "id", concat_ws(" ", *PROSE_COLUMNS).alias("text")
    )
    return spread(texts).select("id", terms("text").alias("tokens"))


def load_input_lists(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Load lists from ``published_dir`` if given, otherwise from the list files (first valid line per key)."""
    if published_dir:
        return read_published(_open_existing_output(spark, published_dir))
    lists = keep_first_valid_lines(
        parse_list_files(load_input_lines(spark, data_dir, "lists")),
        ["list_kind", *LIST_KEY],
    )
    return materialize(lists.select("list_kind", *LIST_COLUMNS))


def load_input_match_lists(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Load match lists from ``published_dir`` if given, otherwise from the list files (last valid line per key)."""
    if published_dir:
        return get_similarity_table(
            _open_existing_output(spark, published_dir), "match"
        ).read()
    parsed = parse_list_files(load_input_lines(spark, data_dir, "lists"))
    return keep_last_valid_lines(parsed.filter("list_kind = 'match'"), LIST_KEY).select(
        *LIST_COLUMNS
    )


def _open_existing_output(spark: SparkSession, folder: str) -> Output:
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"nothing is published at {folder}")
    return Output(spark, folder)
