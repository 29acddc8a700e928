"""Parse CSV files stored in a string column, where each file has its own header.

``from_csv`` cannot do this because it expects a single record and a fixed schema. A cell that starts with a
double quote extends to its closing quote and may contain commas, line breaks and doubled quotes. Other quotes,
backslashes and a lone CR are treated literally. Every repeated regex group is possessive, so matching takes
linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtally.functions.basics import ColumnOrName, as_column

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
)


def extract_header_record(file_text: ColumnOrName) -> Column:
    """Return the first record after any byte order mark and empty lines, or an empty string if there is none."""
    return F.regexp_extract(file_text, _RECORD_PATTERN, 1)


def extract_data_records(file_text: ColumnOrName) -> Column:
    """Return the raw text of each record after the header."""
    return F.filter(
        F.regexp_extract_all(file_text, F.lit(_RECORD_PATTERN), 1),
        lambda _, index: index > 0,
    )


def split_raw_cells(record: ColumnOrName) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record),
        F.lit(rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+)'),
        1,
    )


def ends_inside_quotes(cells: Column) -> Column:
    """Check whether a record's last raw cell has an unclosed quote."""
    return F.try_element_at(cells, F.lit(-1)).rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}\z')


def has_unclosed_quote(line: ColumnOrName) -> Column:
    """Check whether a record's first line ends inside a quoted cell. The regex skips runs of non-quote text."""
    return as_column(line).rlike(
        rf'\A(?:[^"]++|(?<=[^,])"|"{_QUOTED_CONTENT_PATTERN}")*+"'
    )


def unquoted(cell: Column) -> Column:
    """Unquote and unescape a raw cell, keeping any text after the closing quote."""
    quoted_pattern = rf'\A"({_QUOTED_CONTENT_PATTERN})"?'
    unescaped = F.replace(
        F.regexp_extract(cell, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(cell, quoted_pattern, "")
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)


def parse_cell_values(record: ColumnOrName) -> Column:
    """Parse a record into cell values, using a plain split as a fast path when it has no quotes."""
    record = as_column(record)
    return F.when(
        record.contains('"'), F.transform(split_raw_cells(record), unquoted)
    ).otherwise(F.split(record, ","))
