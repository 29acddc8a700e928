"""Helpers for building column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as one JSON string and constant-folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prevent_filter_pushdown(expr: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive column. Must wrap the entire expression.

    Spark pushes a filter below a projection by inlining the expression once per reference. Filters on a
    generator's output are not pushed down.
    """
    return F.explode(F.array(expr))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a daylight saving gap.
    """
    return F.timestamp_add(
        "HOUR",
        F.hour(timestamp),
        as_column(timestamp).cast("date").cast("timestamp_ntz"),
    )
