"""Read and write CSV files with headers, preserving quotes, line breaks and surrounding whitespace."""

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxtally.errors import DataQualityError, MissingColumnsError
from voxtally.functions.basics import as_column, prevent_filter_pushdown
from voxtally.functions.csv_text import parse_cell_values
from voxtally.functions.numbers import (
    CELL_TYPES,
    cell_type_rank,
    text_array,
    to_number,
    to_whole_number,
)
from voxtally.functions.text import null_if_missing
from voxtally.operators.joins import lookup_join
from voxtally.operators.ranking import with_running_count
from voxtally.session import literal_table
from voxtally.sources.csv_records import read_records
from voxtally.sources.files import require_path, require_replaceable
from voxtally.sources.scratch import materialize

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RELOAD_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # Fail on records with the wrong column count and on files with mismatched headers.
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Defaults to the NUL character, which would then be stripped from quoted cells.
    "charToEscapeQuoteEscaping": '"',
    # With an empty null marker, the reader also parses "" as null. Use a sentinel that no answer contains.
    "nullValue": "\uffff\x00null",
}
# Cap the file size, because each file is read back by a single task.
_RECORDS_PER_FILE = 1_000_000
# Higher compression levels take twice as long for less than 10% additional savings.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_ERROR_COLUMNS = ("file_path", "line_no", "reason")


class CsvTable(NamedTuple):
    """Valid input ``rows``, plus the ``file_path``, ``line_no`` and ``reason`` of each quarantined record."""

    rows: DataFrame
    quarantine: DataFrame


def write_csv(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write a directory of CSV files with headers, overwriting existing output.

    Nulls are written as empty, unquoted cells. With ``compress``, files are gzipped and end in ``.csv.gz``.
    """
    require_replaceable(df.sparkSession, path)
    writer = df.write.options(**_GZIP) if compress else df.write
    writer.mode("overwrite").options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def reload_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output losslessly, preserving ``N/A`` and empty strings. Do not use for other files."""
    require_path(spark, path)
    return spark.read.options(**_RELOAD_OPTIONS).csv(path, schema=schema)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    position_column: str | None = None,
) -> DataFrame:
    """Return the rows from ``load_csv`` in strict mode, where any malformed record is an error."""
    return load_csv(spark, path, types, position_column).rows


def load_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    position_column: str | None = None,
    lenient: bool = False,
) -> CsvTable:
    """Read a raw CSV file or directory, parsing tokens such as ``N/A`` as null. Results do not depend on file size.

    ``types`` maps required columns to their data types. Values that cannot be cast become null, and other
    columns remain strings. If omitted, types are inferred in an extra pass. ``position_column`` prepends
    a column that increases monotonically by file name and then line number.

    Malformed records and mismatched headers are errors. In ``lenient`` mode, columns are instead aligned by
    name across files, short records are padded with nulls, and records with too many cells or an unclosed
    quote are quarantined.
    """
    require_path(spark, path)
    records, files = read_records(spark, path, allow_open_quote=lenient)
    records = _with_headers(records)
    layouts = _parse_header_layouts(records.filter("is_header"))
    headers_match = len(set(layouts.values())) <= 1
    if not (headers_match or lenient):
        raise DataQualityError(f"The files in {path} have different headers")
    names = list(dict.fromkeys(name for layout in layouts.values() for name in layout))
    if missing := set(types or ()) - set(names):
        raise MissingColumnsError(path, missing)

    layout_rows = (
        (key, len(cols), [cols.index(n) if n in cols else None for n in names])
        for key, cols in layouts.items()
    )
    layout_lookup = literal_table(
        spark, layout_rows, layout="string", width="int", places="array<int>"
    )
    data_records = lookup_join(records.filter("NOT is_header"), layout_lookup, "layout")
    aligned_cells = (
        F.col("cells")
        if headers_match
        else F.transform("places", lambda index: F.get("cells", index))
    )
    tokenized = data_records.withColumn(
        "cells", prevent_filter_pushdown(parse_cell_values("record"))
    ).withColumn("reason", _record_error(lenient))
    # Use positional column aliases until the end, because headers may differ only by case.
    aliases = {name: f"column_{index}" for index, name in enumerate(names)}
    parsed = tokenized.withColumn(
        "cells", prevent_filter_pushdown(F.transform(aligned_cells, null_if_missing))
    ).selectExpr(
        *_ERROR_COLUMNS,
        *(
            f"get(cells, {index}) AS {alias}"
            for index, alias in enumerate(aliases.values())
        ),
    )
    if types is None:
        # Parse once and reuse the result for type inference, the valid rows and the quarantine.
        parsed = materialize(parsed)
    error_message = F.format_string(
        "Malformed CSV record (%s) at line %d of %s", "reason", "line_no", "file_path"
    )
    valid = parsed.filter(
        F.isnull("reason")
        if lenient
        else F.assert_true(F.isnull("reason"), error_message).isNull()
    )

    with_position = (
        _with_positions(valid, files)
        if position_column
        else valid.withColumn("position", F.lit(None))
    )
    untyped = with_position.select("position", *aliases.values())
    if types is None:
        typed = _cast_columns(untyped, infer_types(untyped, list(aliases.values())))
    else:
        typed = _cast_columns(
            untyped, {aliases[name]: data_type for name, data_type in types.items()}
        )
    rows = (
        typed.toDF(position_column, *names)
        if position_column
        else typed.drop("position").toDF(*names)
    )
    return CsvTable(rows, parsed.filter("reason IS NOT NULL").select(*_ERROR_COLUMNS))


def column_names(header: Sequence[str]) -> tuple[str, ...]:
    """Return unique column names, using ``Unnamed: <index>`` for empty cells and ``.1``, ``.2`` for duplicates."""
    base_names = [cell or f"Unnamed: {index}" for index, cell in enumerate(header)]
    used_names, names = set(base_names), {}
    for name in base_names:
        if name in names:
            name = next(
                candidate
                for suffix in count(1)
                if (candidate := f"{name}.{suffix}") not in used_names
            )
            used_names.add(name)
        names[name] = None
    return tuple(names)


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) that fits each string column's values."""
    cells = df.select(
        F.posexplode(text_array(columns)).alias("position", "cell")
    ).filter("cell IS NOT NULL")
    max_type_ranks = dict(
        cells.groupBy("position").agg(F.max(cell_type_rank("cell"))).collect()
    )
    return {
        name: CELL_TYPES[max_type_ranks.get(index, -1)]
        for index, name in enumerate(columns)
    }


def _with_headers(records: DataFrame) -> DataFrame:
    """Flag each file's first record as ``is_header`` and fill in ``layout`` for records from large files."""
    header_aggs = F.min("line_no").alias("header_line"), F.sha2(
        F.min_by("record", "line_no"), 256
    ).alias("file_layout")
    large_files = materialize(
        records.filter("leading AND layout IS NULL")
        .groupBy("file_path")
        .agg(*header_aggs)
    )
    is_header = F.expr(
        "leading AND record IS NOT NULL AND (header_line IS NULL OR line_no = header_line)"
    )
    joined = lookup_join(records, large_files, "file_path")
    return joined.withColumns(
        {"is_header": is_header, "layout": F.coalesce("layout", "file_layout")}
    )


def _with_positions(records: DataFrame, files: DataFrame) -> DataFrame:
    """Append ``position``, the global line number across all files sorted by name."""
    line_counts = with_running_count(files, ["file_path"], "lines", "through")
    joined = lookup_join(
        records,
        line_counts.selectExpr("file_path", "through - lines AS lines_before"),
        "file_path",
    )
    return joined.withColumn("position", F.col("lines_before") + F.col("line_no"))


def _parse_header_layouts(headers: DataFrame) -> dict[str, tuple[str, ...]]:
    """Map each distinct header layout to its column names, in order of first appearance."""
    distinct_headers = headers.groupBy("layout", "record").agg(
        F.min("file_path").alias("first")
    )
    sorted_headers = sorted(
        distinct_headers.select(
            "first", "layout", parse_cell_values("record")
        ).collect()
    )
    return {layout: column_names(cells) for _, layout, cells in sorted_headers}


def _record_error(lenient: bool) -> Column:
    reason = F.when(F.isnull("record"), "unclosed_quote").when(
        F.size("cells") > F.col("width"), "too_many_cells"
    )
    return (
        reason
        if lenient
        else reason.when(F.size("cells") < F.col("width"), "too_few_cells")
    )


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    parsers = {"bigint": to_whole_number, "double": to_number}
    return df.withColumns(
        {
            name: (
                parsers[data_type](name)
                if data_type in parsers
                else as_column(name).try_cast(data_type)
            )
            for name, data_type in types.items()
            if data_type != "string"
        }
    )
