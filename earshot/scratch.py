"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from earshot import folders

_RUN_FOLDER = f"earshot-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous shuffle cleanup settings, one for each open ``short_lived_shuffles`` block.
_CLEANUP_BEFORE: dict[SparkSession, list[str]] = {}
_CLEANUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``, enabling checkpointing if needed.

    Only a local session may omit the setting. It then uses a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="earshot-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch directory."""
    return f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This computes it once, truncates its lineage and gives Spark accurate size statistics. As the small side of a
    join, the table is broadcast only if it is under the session's broadcast threshold. Otherwise both sides get a
    plain shuffle, which is the plan shape that adaptive query execution needs to split skewed keys.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block and delete the scratch table on exit."""
    path = new_scratch_path(rows.sparkSession)
    try:
        yield _write_and_reload(rows, path)
    finally:
        filesystem, hadoop_path = folders.locate(rows.sparkSession, path)
        filesystem.delete(hadoop_path, True)


def materialize_with_aggregates(rows: DataFrame, *aggregates: str) -> tuple:
    """Materialize a DataFrame and return it, followed by the values of the given SQL aggregates over it.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 using one leaves the session unserialisable,
    which breaks every Spark ML model that holds a training summary.
    """
    materialized = materialize(rows)
    return materialized, *materialized.selectExpr(*aggregates).first()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files on completion. Use for steps whose results are all materialized.

    Blocks may overlap across threads. The last one to exit restores the session's original setting.
    """
    with _CLEANUP_LOCK:
        _CLEANUP_BEFORE.setdefault(spark, []).append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP, _CLEANUP_BEFORE[spark].pop())
            if not _CLEANUP_BEFORE[spark]:
                del _CLEANUP_BEFORE[spark]


def remove_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch tables. DataFrames that read them cannot be used afterwards."""
    filesystem, hadoop_path = folders.locate(
        spark, f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    )
    filesystem.delete(hadoop_path, True)
