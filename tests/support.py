"""Helpers for building small inputs and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.scratch import materialize
from earshot.session import create_small_dataframe
from earshot.sources.tables import SCHEMAS, get_table_path
from earshot.statements import render_statement


def create_dataframe(spark, data, schema):
    """Create a file-backed DataFrame from tuples, so that it is read like real input."""
    return materialize(create_small_dataframe(spark, data, schema))


def rows(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in rows(df)), key=_sort_key)


def get_plan_nodes(df):
    """Execute a DataFrame and return the nodes of its final physical plan."""

    def walk_plan(node):
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.toArrow()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def collect_shuffle_stats(df):
    """Execute a DataFrame and return each shuffle's schema, row count and partition sizes in bytes."""
    stages = [
        node for node in get_plan_nodes(df) if node.nodeName() == "ShuffleQueryStage"
    ]
    return [
        SimpleNamespace(
            columns=stage.schema().toDDL(),
            n_rows=stage.getRuntimeStatistics().rowCount().get(),
            sizes=list(stage.mapStats().get().bytesByPartitionId()),
        )
        for stage in stages
    ]


def stored(data_dir, name):
    """Read an input table's rows without Spark."""
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def write_tables(folder, **tables):
    """Write input tables from tuples or dictionaries; omitted columns are null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, data in tables.items():
        write_parquet_file(get_table_path(str(folder), name), name, data)
    return str(folder)


def write_parquet_file(path, table_name, data):
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in data
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def file_lines(kind, path, *lines):
    """Build the ``file_lines`` table rows for one text file."""
    return [(path, line_number, kind, line) for line_number, line in enumerate(lines)]


def read_part_file_lines(folder):
    """Read the lines of a folder's part files, in order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def report(folder, name):
    """Load a JSON report written by a job."""
    return json.loads((Path(folder) / f"{name}.json").read_text())


def run_sql_statement(data_dir, name):
    """Run one of the library's SQL statements in DuckDB and return the rows as dictionaries."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        if Path(get_table_path(data_dir, table)).exists():
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{get_table_path(data_dir, table)}'"
            )
    result = connection.sql(render_statement(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that both lists have the same rows and columns, ignoring row order and small floating-point differences."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def _normalize_timezone(value):
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and not value.tzinfo
        else value
    )


def _sort_key(value):
    if isinstance(value, dict | list | tuple):
        return 1, [
            _sort_key(item)
            for item in (value.values() if isinstance(value, dict) else value)
        ]
    return (
        (0, 0)
        if value is None
        else (
            1,
            round(value, 5) if isinstance(value, float) else _normalize_timezone(value),
        )
    )


def _is_close(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return _normalize_timezone(found) == _normalize_timezone(wanted)
