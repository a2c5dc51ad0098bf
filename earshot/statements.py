"""Reference SQL, in DuckDB's dialect, that defines each job's expected output for tests.

Each statement is stored in the ``sql`` directory next to its job. A ``{{name}}`` placeholder inlines another
statement as a subquery.
"""

import re
from importlib.resources import files


def render_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    for package in ("earshot.plans", "earshot.streaming"):
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{render_statement(match[1])})",
                sql_file.read_text("utf-8"),
            )
    raise KeyError(f"there is no statement named {name}")
