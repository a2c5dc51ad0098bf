"""Parquet directories stored with their schema and, if they have a join key, their bucketing metadata.

Spark can join a bucketed table on its key without a shuffle, but it reads the bucket spec from a catalog, and the
session catalog is lost when the session ends. The layout is therefore saved in a sidecar file and registered in the
catalog only long enough to create a DataFrame. Other readers see plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot import folders
from earshot.session import get_shuffle_partitions

_LAYOUT_FILE = "_layout.json"


def write_table(rows: DataFrame, folder: str, bucket_by: str | None = None) -> None:
    """Write a DataFrame to a new directory. With ``bucket_by``, write one sorted file per shuffle partition."""
    spark = rows.sparkSession
    layout = {"schema": rows.schema.toNullable().jsonValue()}
    if bucket_by:
        n_buckets = min(
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = (
            rows.repartition(n_buckets, bucket_by)
            .write.bucketBy(n_buckets, bucket_by)
            .sortBy(bucket_by)
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=_to_absolute_path(spark, folder)
            )
        layout |= {"bucket_by": bucket_by, "buckets": n_buckets}
    else:
        rows.write.parquet(folder)
    folders.write_json(spark, f"{folder}/{_LAYOUT_FILE}", layout)


def open_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table written by ``write_table`` in any session, restoring its bucketing metadata."""
    layout = folders.read_json(spark, f"{folder}/{_LAYOUT_FILE}")
    schema = StructType.fromJson(layout["schema"])
    if "bucket_by" not in layout:
        return spark.read.schema(schema).parquet(folder)
    location = (
        _to_absolute_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    bucket_spec = "CLUSTERED BY (`{bucket_by}`) SORTED BY (`{bucket_by}`) INTO {buckets:d} BUCKETS".format(
        **layout
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def _to_absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    filesystem, hadoop_path = folders.locate(spark, folder)
    return filesystem.makeQualified(hadoop_path).toString()


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and DataFrames are unaffected."""
    table_name = f"earshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
