"""Read and write headerless binary files of fixed-length records."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from earshot import folders
from earshot.session import get_parallelism


def write_records(records: DataFrame, folder: str) -> int:
    """Write a single binary column to a new directory, one file per partition, and return the row count.

    Spark's built-in writers all add record framing. Each task writes to a hidden temporary file and then renames
    it, so a retry overwrites the previous attempt and readers never see a partial file.
    """
    uri = folders.create_new_folder(records.sparkSession, folder).replace(
        "s3a://", "s3://"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        n_written = 0
        with filesystem.open_output_stream(temp_path) as stream:
            for batch in batches:
                stream.write(b"".join(batch.column(0).to_pylist()))
                n_written += len(batch)
        filesystem.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.bin"
        )
        yield pa.record_batch({"written": [n_written]})

    counts = records.mapInArrow(write_partition, "written bigint")
    return counts.selectExpr("coalesce(sum(written), 0)").first()[0]


def read_records(spark: SparkSession, folder: str, record_length: int) -> DataFrame:
    """Read a directory's files in parallel splits into a ``record`` column. Raise ValueError on a truncated file."""
    files = spark.read.format("binaryFile").load(folder)
    n_files, truncated_path = files.selectExpr(
        "count(*)", f"min(path) filter (where length % {record_length} != 0)"
    ).first()
    if truncated_path:
        raise ValueError(
            f"the size of {truncated_path} is no multiple of the record length {record_length}"
        )
    records = (
        spark.sparkContext.binaryRecords(folder, record_length)
        if n_files
        else spark.sparkContext.emptyRDD()
    )
    df = spark.createDataFrame(records.map(lambda record: (record,)), "record binary")
    return (
        df.repartition(get_parallelism(spark))
        if 0 < records.getNumPartitions() < get_parallelism(spark)
        else df
    )
