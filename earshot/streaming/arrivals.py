"""Streaming Parquet file sources, and writers that upsert micro-batches into keyed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from earshot import folders
from earshot.sources.keyed_table import KeyedTable
from earshot.sources.output import Output
from earshot.sources.tables import SCHEMAS, get_table_path

# Process a backlog in about _BATCHES micro-batches, or more if they would exceed _BATCH_BYTES each.
_BATCHES = 3
_BATCH_BYTES = 256 << 30
_FILE_PATH_COLUMN = "_metadata.file_path"


def get_table_glob(data_dir: str, table_name: str) -> str:
    """Return an input table's path as a glob, since a streaming source only accepts a single file in that form."""
    return get_table_path(data_dir, f"{{{table_name}}}")


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output: Output,
    inbox: str | None,
) -> DataFrame:
    """Stream Parquet files with the table's schema from ``inbox``, or from the stored table if no inbox is given.

    Files are read in place. However, Spark never splits a file across micro-batches, so a file that makes up more than
    half of the backlog on the first run is rewritten as smaller chunks, which are read instead.
    """
    source_path = inbox or get_table_glob(data_dir, table_name)
    schema = SCHEMAS[table_name]
    chunks_path = output.path(f"{table_name}_pieces")
    backlog_bytes, oversized_file = (
        spark.read.load(source_path, "binaryFile")
        .selectExpr(
            "sum(length)",
            f"if(2 * max(length) > sum(length), max_by({_FILE_PATH_COLUMN}, length), null)",
        )
        .first()
    )
    if not folders.exists(spark, f"{chunks_path}.json"):
        if oversized_file:
            oversized_df = (
                spark.read.schema(schema)
                .parquet(source_path)
                .filter(col(_FILE_PATH_COLUMN) == oversized_file)
            )
            oversized_df.write.option(
                "maxRecordsPerFile", -(-oversized_df.count() // _BATCHES)
            ).parquet(chunks_path, "overwrite")
        folders.commit_json(spark, f"{chunks_path}.json", {"cut_file": oversized_file})

    max_bytes = (
        min(backlog_bytes // _BATCHES + 1, _BATCH_BYTES)
        if backlog_bytes
        else _BATCH_BYTES
    )
    source_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(source_path)
    )
    if not (
        chunked_file := folders.read_json(spark, f"{chunks_path}.json")["cut_file"]
    ):
        return source_df
    chunks_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(chunks_path)
    )
    return source_df.filter(col(_FILE_PATH_COLUMN) != chunked_file).union(chunks_df)


def build_upsert_writer(
    changes_df: DataFrame,
    table: KeyedTable,
    upsert_fn: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch of changed rows into a table, using the batch ID as the version.

    Pass ``upsert_fn`` to replace ``table.upsert`` when rows need further processing first. The checkpoint (offsets and
    state) is stored next to the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            (upsert_fn or table.upsert)(batch_df, batch_id)
        else:
            # A batch replayed after a restart must still be evaluated, or its state store updates would be lost.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = changes_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}_progress"
    )
    return writer.foreachBatch(process_batch)


def run_streams(trigger_interval: str | None, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until caught up, or indefinitely at ``trigger_interval`` (e.g. '1 minute').

    If any query fails, the others are stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        queries.extend(writer.trigger(**trigger).start() for writer in writers)
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
