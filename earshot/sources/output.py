"""Manage a job's output tables, files and reports."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from earshot import folders
from earshot.functions.parsing import csv_line
from earshot.scratch import new_scratch_path
from earshot.session import run_concurrently
from earshot.sources.bucketed import open_table, write_table

log = logging.getLogger(__name__)


class Output:
    """A job's output directory. Writing to an existing name overwrites it, so reruns never duplicate rows."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.folder}/{name}"

    def new_run(self, name: str) -> str:
        """Return the first unused run directory under ``name``, for files that cannot be replaced atomically."""
        run_dirs = (self.path(f"{name}/run_{run_id:05d}") for run_id in count())
        return next(
            run_dir for run_dir in run_dirs if not folders.exists(self.spark, run_dir)
        )

    def last_run(self, name: str) -> str:
        """Return the latest completed run directory allocated by ``new_run``."""
        if not (runs := folders.list_complete_subfolders(self.spark, self.path(name))):
            raise FileNotFoundError(f"no run has finished in {self.path(name)}")
        return self.path(f"{name}/{runs[-1]}")

    def table(
        self,
        name: str,
        rows: DataFrame,
        unique: Sequence[Sequence[str]] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Write a Parquet table and read it back. Joins on the ``bucket_by`` column will not shuffle it.

        An existing table is replaced only after all rows are written and every key in ``unique`` passes a
        uniqueness check. A failure therefore leaves it intact, and the new rows can safely be derived from it.
        """
        with folders.replacing(self.spark, self.path(name)) as staging_dir:
            write_table(rows, staging_dir, bucket_by)
            run_concurrently(
                self.spark,
                *[
                    partial(require_unique, open_table(self.spark, staging_dir), key)
                    for key in unique
                ],
            )
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run or an earlier one."""
        return open_table(self.spark, self.path(name))

    def has(self, *names: str) -> bool:
        """Return whether all the named tables or directories are fully written."""
        return all(folders.is_complete(self.spark, self.path(name)) for name in names)

    def stage(
        self, name: str, build: Callable[[], DataFrame], **options: Any
    ) -> DataFrame:
        """Reuse a table completed by an earlier run, or build it and write it with ``table``."""
        if self.has(name):
            log.info("%s is already finished", name)
            return self.read(name)
        return self.table(name, build(), **options)

    def delimited(self, name: str, rows: DataFrame, separator: str) -> str:
        """Write headerless UTF-8 CSV files and return their directory."""
        return self.lines(name, rows, csv_line(rows.dtypes, separator))

    def lines(self, name: str, rows: DataFrame, line_col: Column | str) -> str:
        """Write UTF-8 text files with one line per row and return their directory."""
        with folders.replacing(self.spark, self.path(name)) as staging_dir:
            rows.select(line_col).write.text(staging_dir)
        return self.path(name)

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and save them to ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        folders.write_json(self.spark, self.path(f"{name}.json"), metrics)


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ValueError on duplicate keys, since Parquet does not enforce primary keys."""
    duplicate = rows.groupBy(*key).count().filter("count > 1").first()
    if duplicate is not None:
        raise ValueError(f"the key {tuple(key)} is not unique: {duplicate.asDict()}")
