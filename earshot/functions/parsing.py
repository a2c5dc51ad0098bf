"""Strict parsing of text fields. Malformed values become null instead of failing the job."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A[-+]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"


def to_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent. A plain cast would also accept 'nan', 'inf' and '1d'."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def to_type(text: Column, data_type: str) -> Column:
    """Parse a field as 'string', 'double', 'bigint' or 'int'."""
    if data_type == "string":
        return text
    return (
        to_number(text)
        if data_type == "double"
        else to_integer(text).try_cast(data_type)
    )


def csv_fields(line: Column, separator: str) -> Column:
    """Split a CSV line into fields, or return null if a quote is unclosed or text follows a closing quote.

    ``from_csv`` repairs such lines and pads short ones, so it cannot detect malformed records.
    """
    escaped_sep = re.escape(separator)
    field = rf'("(?:[^"]++|"")*+"|(?!")[^{escaped_sep}]*+)'
    raw_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(field + escaped_sep), 1
    )
    return when(~line.contains('"'), split(line, escaped_sep, -1)).when(
        line.rlike(rf"\A{field}(?:{escaped_sep}{field})*+\z"),
        transform(raw_fields, _unquote),
    )


def csv_line(columns: Sequence[tuple[str, str]], separator: str) -> Column:
    """Serialize (name, type) columns to a CSV line that ``csv_fields`` can parse. Nulls become empty fields.

    Unlike Spark's CSV writer, this preserves every character, including NUL.
    """
    template = """if({0} rlike '["\\r\\n{1}]', concat('"', replace({0}, '"', '""'), '"'), {0})"""
    exprs = [
        template.format(name, separator) if dtype == "string" else f"string({name})"
        for name, dtype in columns
    ]
    return expr(f"array_join(array({', '.join(exprs)}), '{separator}', '')")


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
