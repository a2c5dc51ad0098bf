"""Parse learning curves from the logs of chained training runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, regexp_extract, struct, when

from earshot.functions.parsing import to_integer, to_number
from earshot.operators.ordering import with_running_aggregates

# Patterns that identify log file names, per-epoch cost lines and settings lines.
_FILE_NAME_PATTERN = r"(?s)\A(.*)-step([0-9]+)\.log\z"
_COST_LINE_PATTERN = r"\ADebug: epoch ([0-9]+) the total cost function is (\S+)\s*\z"
_SETTINGS_MARKER = "New model config"


def _extract_setting(name: str) -> Column:
    return regexp_extract("line_text", rf"{name} = ([^\s,]*?)\.?(?:[\s,]|\z)", 1)


def parse_learning_curves(lines: DataFrame) -> DataFrame:
    """Return one row per logged cost, with forward-filled settings and ``run_epoch`` counted across steps."""
    is_cost = col("line_text").rlike(_COST_LINE_PATTERN)
    is_settings = col("line_text").contains(_SETTINGS_MARKER)
    settings = struct(
        to_integer(_extract_setting("rank")).alias("factor_rank"),
        to_number(_extract_setting("lambda")).alias("reg_lambda"),
        to_number(_extract_setting("alpha")).alias("alpha"),
    )
    events = lines.filter(
        col("file_path").rlike(_FILE_NAME_PATTERN) & (is_cost | is_settings)
    ).select(
        "file_path",
        "line_no",
        regexp_extract("file_path", _FILE_NAME_PATTERN, 1).alias("run_name"),
        to_integer(regexp_extract("file_path", _FILE_NAME_PATTERN, 2)).alias("step"),
        to_integer(regexp_extract("line_text", _COST_LINE_PATTERN, 1)).alias("epoch"),
        to_number(regexp_extract("line_text", _COST_LINE_PATTERN, 2)).alias("cost"),
        when(is_settings, settings).alias("settings"),
    )
    filled_events = with_running_aggregates(
        events,
        ["run_name"],
        ["step", "line_no", "file_path"],
        sums={"costs_so_far": isnull("settings").cast("int")},
        latest={"in_force": col("settings")},
    )
    return filled_events.filter("settings is null").selectExpr(
        "file_path",
        "line_no",
        "run_name",
        "step",
        "epoch",
        "costs_so_far - 1 as run_epoch",
        "cost",
        "in_force.*",
    )
