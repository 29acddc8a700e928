"""Reference DuckDB SQL for each exact result, written against views named after the input tables.

The queries share no code with the Spark jobs. They document each job's expected output, and the tests
compare the two implementations. Jobs never execute them.
"""

from functools import cache
from importlib.resources import files
from string import Template

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"

# Literals substituted for the $name placeholders in the SQL templates.
_SQL_LITERALS = {
    "gap": f"'{_WHITESPACE_PATTERN}'",
    "padding": f"'^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$'",
    "numeral": rf"'^(?:{_WHITESPACE_PATTERN})?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?:{_WHITESPACE_PATTERN})?$'",
    "cell_pattern": r"""'(?:"(?:[^"]|"")*(?:"|$)[^,\n]*|[^,\n]*)'""",
    "missing_tokens": (
        "['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', "
        "'#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']"
    ),
}


@cache
def _find_sql_files() -> dict:
    sql_dirs = (
        files(package) / "sql" for package in ("voxtally.plans", "voxtally.streaming")
    )
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def list_expected_results() -> list[str]:
    """Return the names of the results that have a reference query."""
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8").strip()


def with_shared_views(query: str) -> str:
    """Make a query self-contained by prepending the shared views as CTEs and substituting the literals."""
    ctes = ",\n".join(map(_read_sql, ("_responses", "_exports", "_analyses")))
    return Template(
        f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{query}\n)"
    ).safe_substitute(_SQL_LITERALS)


def expected_sql(name: str) -> str:
    """Return the self-contained reference query for the named result."""
    return with_shared_views(_read_sql(name))
