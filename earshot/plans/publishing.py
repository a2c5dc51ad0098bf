"""Jobs that publish related-track lists as tables and build listener feeds from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, flatten, lit

from earshot.functions.lists import collect_ordered_list
from earshot.operators import feeds
from earshot.operators.bloom import anti_join
from earshot.operators.related import (
    POOL_SIZE,
    audit_lists,
    blend_lists,
    match_lists,
    get_most_played,
)
from earshot.plans.related import title_match_lists
from earshot.plans.words import learn_word_model, text_segmentation
from earshot.scratch import materialize_with_aggregates
from earshot.session import run_concurrently
from earshot.sources.epochs import get_progress_path
from earshot.sources.inputs import (
    load_input_lists,
    load_input_match_lists,
    load_input_vectors,
)
from earshot.sources.lines import (
    keep_first_valid_lines,
    load_input_lines,
    keep_last_valid_lines,
    get_rejected_lines,
)
from earshot.sources.models import is_saved
from earshot.sources.output import Output, require_unique
from earshot.sources.similarity import (
    LIST_COLUMNS,
    LIST_KEY,
    LIST_KINDS,
    parse_list_files,
    read_published,
    get_similarity_table,
)
from earshot.sources.tables import read_table


def similarity_tables_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    category: int | None = None,
) -> DataFrame:
    """Load the list files in a directory tree into the three similarity tables, optionally for one category only.

    The load is insert-only: a line is rejected if its key duplicates one from an earlier line or a previous run.
    """
    parsed = parse_list_files(load_input_lines(spark, data_dir, "lists", files))
    output = Output(spark, out_dir)
    if category is not None:
        parsed = parsed.filter(col("cat_id") == category)
    parsed, n_lines, n_bad = materialize_with_aggregates(
        parsed, "count(*)", "count_if(not is_good)"
    )
    key_cols = ["list_kind", *LIST_KEY]
    new_rows = anti_join(
        keep_first_valid_lines(parsed, key_cols), read_published(output), key_cols
    )
    new_rows, n_published = materialize_with_aggregates(new_rows, "count(*)")

    def insert_lists(kind: str) -> None:
        get_similarity_table(output, kind).upsert(
            new_rows.filter(col("list_kind") == kind).select(*LIST_COLUMNS)
        )

    write_rejected = partial(
        output.table,
        "list_lines_refused",
        get_rejected_lines(parsed, new_rows, "key violation"),
    )
    run_concurrently(
        spark, write_rejected, *[partial(insert_lists, kind) for kind in LIST_KINDS]
    )
    output.report(
        "publication",
        n_published=n_published,
        n_key_violations=n_lines - n_bad - n_published,
        n_bad=n_bad,
    )
    return read_published(output)


def similarity_match_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Upsert match list files into the published match table.

    Files are applied in path order. The first directory is committed as the base load, followed by all updates.
    """
    parsed = parse_list_files(load_input_lines(spark, data_dir, "lists", files)).filter(
        "list_kind = 'match'"
    )
    parsed, first_path = materialize_with_aggregates(
        parsed.drop("line_text"), "coalesce(min(file_path), '')"
    )
    is_base = col("file_path").startswith(first_path[: first_path.rfind("/") + 1])
    table = get_similarity_table(Output(spark, out_dir), "match")
    for batch in (parsed.filter(is_base), parsed.filter(~is_base)):
        table.upsert(keep_last_valid_lines(batch, LIST_KEY).select(*LIST_COLUMNS))
    merged = table.read()
    require_unique(merged, LIST_KEY)
    return merged


def related_tracks_blend(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Blend each track's published match, album and tag lists into one list of related tracks."""
    return blend_lists(
        load_input_lists(spark, data_dir, published_dir),
        read_table(spark, data_dir, "tracks"),
        LIST_KINDS,
    )


def similarity_tables_audit(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Count the published lists per kind and category, and the referenced ids missing from the catalogue."""
    counts = audit_lists(
        load_input_lists(spark, data_dir, published_dir),
        read_table(spark, data_dir, "tracks"),
    )
    categories = read_table(spark, data_dir, "categories").selectExpr(
        "id as cat_id", "category_name"
    )
    return counts.join(categories, "cat_id", "left").select(
        "list_kind", *categories.columns, *counts.columns[2:]
    )


def _build_feeds(spark: SparkSession, data_dir: str, lists: DataFrame) -> DataFrame:
    tracks = read_table(spark, data_dir, "tracks")
    seed_tracks = feeds.latest_views(
        feeds.valid_views(read_table(spark, data_dir, "affinity_log"))
    )
    return feeds.build_feed_rows(
        seed_tracks, feeds.build_track_queues(lists, tracks), tracks
    )


def history_recommendations(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Build each listener's feed by interleaving the published matches of their three most recently viewed tracks."""
    return _build_feeds(
        spark, data_dir, load_input_match_lists(spark, data_dir, published_dir)
    )


def catalogue_to_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full content pipeline: build the title match lists, publish them and write each listener's feed.

    A rerun with the same ``out_dir`` resumes after the last completed stage.
    """
    output = Output(spark, out_dir)

    def build_match_lists() -> DataFrame:
        top_tracks = get_most_played(
            read_table(spark, data_dir, "tracks"), POOL_SIZE, ["track_title"]
        )
        return match_lists(top_tracks, read_table(spark, data_dir, "word_vectors"))

    table = get_similarity_table(output, "match")
    table.upsert(output.stage("match_lists", build_match_lists), version=0)
    return output.stage("feeds", lambda: _build_feeds(spark, data_dir, table.read()))


def raw_text_to_match_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the content pipeline on unsegmented text: segment it, train word vectors, match titles and publish.

    The result has one row per word and one per list. Other jobs can use ``word_model`` and ``segmented_title``
    under ``out_dir`` as their ``vectors_dir`` and ``title_files``. A rerun with the same ``out_dir`` resumes after
    the last completed stage.
    """
    output = Output(spark, out_dir)
    paths = {
        "vectors_dir": output.path("word_model"),
        "title_files": output.path("segmented_title"),
    }
    segmented = output.stage(
        "segmented_text", lambda: text_segmentation(spark, data_dir, output.folder)
    )
    if not is_saved(spark, paths["vectors_dir"]):
        ordered_words = collect_ordered_list(
            "words", array_position(lit(["title", "tags", "intro"]), col("field"))
        )
        sentences = segmented.groupBy("id").agg(flatten(ordered_words).alias("tokens"))
        learn_word_model(
            output, sentences, progress_dir=get_progress_path(out_dir, "word_model")
        )
    match_titles = partial(
        title_match_lists,
        spark,
        data_dir,
        output.folder,
        tracks_table="unspaced_tracks",
        **paths
    )
    table = get_similarity_table(output, "match")
    table.upsert(output.stage("match_lists", match_titles), version=0)

    titles = segmented.filter("field = 'title'").selectExpr(
        "id as track_id", "words as title_words"
    )
    lists = table.read().join(titles, "track_id")
    vectors = load_input_vectors(spark, data_dir, paths["vectors_dir"])
    return vectors.selectExpr(
        "'word' as row_kind", "token as row_key", "vec"
    ).unionByName(
        lists.selectExpr(
            "'list' as row_kind",
            "string(track_id) as row_key",
            "cat_id",
            "track_rank",
            "title_words",
            "similar_tracks",
        ),
        allowMissingColumns=True,
    )
