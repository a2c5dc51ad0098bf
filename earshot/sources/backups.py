"""Copy a table in resumable batches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from earshot import folders
from earshot.operators.ordering import with_position

log = logging.getLogger(__name__)


def read_copy(source: DataFrame, target_dir: str) -> DataFrame:
    """Read the rows committed by ``resume_copy``, each with the number of the run that wrote it."""
    empty = source.withColumn("copy_run", lit(0)).limit(0)
    batch_paths = [
        f"{target_dir}/{name}"
        for name in folders.list_complete_subfolders(source.sparkSession, target_dir)
    ]
    return (
        source.sparkSession.read.schema(empty.schema).parquet(*batch_paths)
        if batch_paths
        else empty
    )


def resume_copy(
    source: DataFrame,
    key_col: str,
    target_dir: str,
    n_batches: int,
    stop_after: int | None = None,
) -> int:
    """Append the source rows missing from the target and return the number of rows copied.

    Rows are committed in ``n_batches`` equal-sized key ranges, so an interruption loses at most one batch. Progress
    is derived from the committed data, so no other state is needed. ``stop_after`` limits the batches in this run.
    """
    spark = source.sparkSession
    committed = read_copy(source, target_dir)
    missing = source.join(committed.select(key_col), key_col, "left_anti")
    keys = with_position(missing.select(key_col), [key_col])
    total = keys.count()
    if total == 0:
        log.info("the copy is complete")
        return 0
    run_id = 1 + (committed.agg(F.max("copy_run")).first()[0] or 0)
    batch_size = -(-total // n_batches)
    bounds = sorted(
        keys.filter(
            f"(position + 1) % {batch_size} = 0 or position = {total - 1}"
        ).collect()
    )[:stop_after]
    above_lower_bound = lit(True)
    for batch_id, (end_key, position) in enumerate(
        bounds, len(folders.list_complete_subfolders(spark, target_dir))
    ):
        batch = missing.filter(
            above_lower_bound & (col(key_col) <= end_key)
        ).withColumn("copy_run", lit(run_id))
        batch.write.parquet(f"{target_dir}/batch-{batch_id:09d}", mode="overwrite")
        log.info("run %d has copied %d of %d missing rows", run_id, position + 1, total)
        above_lower_bound = col(key_col) > end_key
    return bounds[-1].position + 1
