"""Strict numeric parsing of user-entered answers.

A plain cast is too lenient: it accepts ``5d``, ``NaN`` and ``Infinity``, and one NaN propagates through a sum.
The expressions are SQL strings because jobs apply them to many columns at once, and building each one
through the ``Column`` API would take longer than running a small job.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtally.functions.basics import quoted
from voxtally.functions.text import WHITE_SPACE, WHITE_SPACE_CLASS

# Types that can be inferred for a cell, ordered from narrowest to widest.
CELL_TYPES = ("empty", "bigint", "double", "string")

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _cast_string_sql(column: str) -> str:
    return f"string({quoted(column)})"


def _trim_sql(cell: str) -> str:
    return f"btrim({cell}, '{WHITE_SPACE}')"


def _matches_pattern_sql(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A(?>{WHITE_SPACE_CLASS}*{pattern}{WHITE_SPACE_CLASS}*)\z'"


def to_number_sql(cell: str) -> str:
    """Return the SQL equivalent of ``to_number`` for a string-typed SQL expression."""
    double_sql = f"double({_trim_sql(cell)})"
    # Fast path: nearly every answer is a single digit, which needs no regex match.
    return f"""CASE
        WHEN octet_length({cell}) = 1 THEN try_cast({cell} AS int)
        WHEN {_matches_pattern_sql(cell, _DECIMAL_PATTERN)} AND abs({double_sql}) < double('inf') THEN {double_sql}
    END"""


def to_number(column: str) -> Column:
    """Parse a finite decimal number such as ``05``, ``+4``, ``.5`` or ``1e0``; return null otherwise."""
    return F.expr(to_number_sql(_cast_string_sql(column)))


def to_whole_number(column: str) -> Column:
    """Parse an integral value (including ``1.0`` or ``1e3``) as a ``bigint``; return null otherwise.

    Casting to double would lose precision on long IDs. Instead, a nonzero value must have at most 19 significant
    digits and a magnitude between 1 and 1e19, so it can be cast through decimal without rounding.
    """
    cell = _cast_string_sql(column)
    decimal_sql = f"try_cast({_trim_sql(cell)} AS decimal(38, 19))"
    return F.expr(rf"""CASE
        WHEN octet_length({cell}) = 1 OR {cell} RLIKE r'\A[0-9]+\z' THEN try_cast({cell} AS bigint)
        WHEN NOT {_matches_pattern_sql(cell, _DECIMAL_PATTERN)} THEN NULL
        WHEN NOT {cell} RLIKE r'\A[^eE]*[1-9]' THEN 0
        WHEN length(btrim(regexp_replace({cell}, '[eE].*|[^0-9]', ''), '0')) <= 19
            AND abs(double({_trim_sql(cell)})) BETWEEN 1 AND 1e19
            AND {decimal_sql} = try_cast({decimal_sql} AS bigint)
        THEN try_cast({decimal_sql} AS bigint)
    END""")


def _text_array_sql(columns: Iterable[str]) -> str:
    return f"array({', '.join(map(_cast_string_sql, columns))})"


def text_array(columns: Iterable[str]) -> Column:
    """Combine the given columns into an array of strings."""
    return F.expr(_text_array_sql(columns))


def to_numbers(columns: Iterable[str]) -> Column:
    """Apply ``to_number`` to several columns and return the results as an array.

    Repeating the expression per column in a projection would generate a method too large for the JVM to
    compile. Aggregates do not have this problem, and ``to_number_sql`` is faster there.
    """
    return F.expr(
        f"transform({_text_array_sql(columns)}, cell -> {to_number_sql('cell')})"
    )


def cell_type_rank(column: str) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that can represent a cell."""
    cell = _cast_string_sql(column)
    return F.expr(f"""CASE
        WHEN {cell} IS NULL THEN 0
        WHEN {to_number_sql(cell)} IS NULL THEN 3
        WHEN octet_length({cell}) = 1 THEN 1
        WHEN {_matches_pattern_sql(cell, _INTEGER_PATTERN)} AND try_cast({_trim_sql(cell)} AS bigint) IS NOT NULL THEN 1
        ELSE 2
    END""")
