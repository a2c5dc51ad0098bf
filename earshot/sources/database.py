"""Read and write database tables. ``jdbc_options`` holds Spark's JDBC options, such as ``url`` and ``user``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_database(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    table: str,
    partition_col: str,
    n_partitions: int = 32,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a table, or a parenthesised subquery with an alias, in parallel partitions of an integer column.

    ``bounds`` only sets the partition stride: nulls and out-of-range values are read by the first or last partition.
    If it is omitted, the column's minimum and maximum are queried from the database.
    """

    def read_jdbc(**options: object) -> DataFrame:
        return spark.read.format("jdbc").options(**jdbc_options, **options).load()

    if bounds is None:
        min_max = read_jdbc(
            query=f"SELECT MIN({partition_col}) AS lo, MAX({partition_col}) AS hi FROM {table}"
        )
        bounds = tuple(int(value or 0) for value in min_max.first())
    rows = read_jdbc(
        dbtable=table,
        partitionColumn=partition_col,
        lowerBound=bounds[0],
        upperBound=bounds[1],
        numPartitions=n_partitions,
    )
    return rows.select([col(name).alias(name.lower()) for name in rows.columns])


def write_database(
    rows: DataFrame, jdbc_options: Mapping[str, str], table: str
) -> None:
    """Overwrite a database table with the given DataFrame."""
    rows.write.format("jdbc").options(**{**jdbc_options, "dbtable": table}).mode(
        "overwrite"
    ).save()
