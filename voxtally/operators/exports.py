"""Parse CSV exports from field teams, stored one file per row as ``file_id`` and ``csv_text``.

Columns are matched by their full header names, so column order within a file does not matter.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import constant, prevent_filter_pushdown
from voxtally.functions.csv_text import (
    extract_data_records,
    ends_inside_quotes,
    extract_header_record,
    split_raw_cells,
    unquoted,
)
from voxtally.functions.numbers import CELL_TYPES, cell_type_rank
from voxtally.functions.text import null_if_missing
from voxtally.operators.answers import coerce_integer, cast_answer_types
from voxtally.operators.headers import short_names_of
from voxtally.operators.joins import lookup_join
from voxtally.operators.partitions import repartition_for_compute
from voxtally.operators.ranking import top_per_group
from voxtally.questionnaire import HEADERS, REQUIRED_COLUMNS, RESPONSE_ID
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import require_columns

EMPTY = "empty"
REJECTED = "rejected"
ACCEPTED = "accepted"
RECORDS_PER_SLICE = 128


def _with_header(df: DataFrame, record: Column) -> DataFrame:
    """Append ``header``, the column names parsed from a header record, or null if it is missing or malformed."""
    with_cells = df.withColumn("_record", record).withColumn(
        "_cells", split_raw_cells("_record")
    )
    is_well_formed = (F.col("_record") != "") & ~ends_inside_quotes(F.col("_cells"))
    header = F.when(is_well_formed, F.transform("_cells", unquoted))
    return with_cells.withColumn("header", prevent_filter_pushdown(header)).drop(
        "_record", "_cells"
    )


def _record_error(cells: Column) -> Column:
    """Return an error code for an unclosed quote or a ``column_count`` mismatch, or null if the record is valid."""
    return (
        F.when(ends_inside_quotes(cells), "unclosed_quote")
        .when(F.size(cells) < F.col("column_count"), "too_few_cells")
        .when(F.size(cells) > F.col("column_count"), "too_many_cells")
    )


def _parse_cells(cells: Column) -> Column:
    return F.transform(F.transform(cells, unquoted), null_if_missing)


def inspect_headers(files: DataFrame) -> DataFrame:
    """Append each file's ``header`` cells, ``column_count``, ``status`` and ``missing_columns``."""
    require_columns(files, ["file_id", "csv_text"], "the exports")
    required = constant(
        {name: HEADERS[name] for name in sorted(REQUIRED_COLUMNS)}, "map<string,string>"
    )
    missing = F.map_keys(
        F.map_filter(
            required, lambda _, header_name: ~F.array_contains("header", header_name)
        )
    )
    status = (
        F.when(F.isnull("header"), EMPTY)
        .when(F.isnull("missing_columns"), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        _with_header(files, extract_header_record("csv_text"))
        .withColumn("column_count", F.coalesce(F.array_size("header"), F.lit(0)))
        .withColumn("missing_columns", F.nullif(F.array_join(missing, ","), F.lit("")))
        .withColumn("status", status)
    )


def _split_records(inspected: DataFrame, records: Column, *keep_cols: str) -> DataFrame:
    """Explode ``records`` into rows with ``record_no``, the ``record`` text, raw ``cells`` and a ``fault`` code.

    Records are repartitioned in slices before their cells are parsed, so a large file is parsed in parallel.
    """
    exploded = inspected.select(
        "file_id",
        "column_count",
        *keep_cols,
        F.posexplode(records).alias("record_no", "record"),
    )
    repartitioned = repartition_for_compute(
        exploded, "file_id", F.floor(F.col("record_no") / RECORDS_PER_SLICE)
    )
    numbered = repartitioned.withColumn("record_no", F.col("record_no") + 1)
    parsed = numbered.withColumn(
        "cells", prevent_filter_pushdown(split_raw_cells("record"))
    )
    return parsed.withColumn("fault", _record_error(F.col("cells")))


class IngestionResult(NamedTuple):
    """The accepted and quarantined records from loading files.

    ``accepted`` holds the well-formed records from files with all required columns, with types cast and short
    column names. ``quarantine`` holds the rest as ``file_id``, ``record_no``, ``reason`` and raw ``content``;
    ``record_no`` is null when an entire file is quarantined.
    """

    accepted: DataFrame
    quarantine: DataFrame


def load_files(files: DataFrame) -> IngestionResult:
    """Parse the files once and split the result into accepted and quarantined records."""
    expected_headers = constant(list(HEADERS.values()), "array<string>")
    missing_columns_reason = F.concat(F.lit("missing_columns: "), "missing_columns")
    inspected = inspect_headers(files).withColumns(
        {
            "positions": F.transform(
                expected_headers,
                lambda name: (F.array_position("header", name) - 1).cast("int"),
            ),
            "refusal": F.when(F.col("status") == EMPTY, "no_header").otherwise(
                missing_columns_reason
            ),
        }
    )
    # Treat a rejected file as a single record so that it is quarantined whole.
    raw_records = F.when(
        F.isnull("refusal"), extract_data_records("csv_text")
    ).otherwise(F.array("csv_text"))
    records = _split_records(inspected, raw_records, "positions", "refusal")
    validated = records.withColumn("reason", F.coalesce("refusal", "fault"))
    # A missing column has position -1, for which ``get`` returns null.
    selected_cells = F.when(
        F.isnull("reason"),
        F.transform("positions", lambda position: F.get("cells", position)),
    )
    projected = validated.withColumn(
        "answers", _parse_cells(selected_cells)
    ).selectExpr(
        "file_id",
        "IF(refusal IS NULL, record_no, NULL) AS record_no",
        "reason",
        "IF(reason IS NULL, NULL, record) AS content",
        *(f"answers[{index}] AS {name}" for index, name in enumerate(HEADERS)),
    )
    loaded = materialize(cast_answer_types(coerce_integer(projected, RESPONSE_ID)))
    return IngestionResult(
        accepted=loaded.filter("reason IS NULL").drop("reason", "content"),
        quarantine=loaded.filter("reason IS NOT NULL").drop(*HEADERS),
    )


def content_digest() -> Column:
    """Return the SHA-256 digest of ``csv_text``, used to detect files with identical content."""
    return F.unhex(F.sha2(F.coalesce("csv_text", F.lit("")), 256))


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, its column, record and malformed record counts, and the file it duplicates, if any."""
    has_header = F.col("status") != EMPTY

    def get_record_error(record: Column) -> Column:
        # Transforming a one-element array splits the record only once, without holding the whole file's cells.
        return F.transform(F.array(split_raw_cells(record)), _record_error)[0]

    errors = F.transform(extract_data_records("csv_text"), get_record_error)
    validated = inspect_headers(files).withColumn(
        "faults", F.when(has_header, errors).otherwise(F.array())
    )
    summaries = materialize(
        validated.select(
            "file_id",
            "status",
            "column_count",
            F.size("faults").cast("bigint").alias("record_count"),
            F.size(F.array_compact("faults")).cast("bigint").alias("malformed_count"),
            "missing_columns",
            F.when(has_header, content_digest()).alias("digest"),
        )
    )
    digest_counts = summaries.groupBy("digest").agg(
        F.min("file_id").alias("first_id"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        summaries, digest_counts.filter("copies > 1").drop("copies"), "digest"
    )
    duplicate_of = F.when(F.col("first_id") < F.col("file_id"), F.col("first_id"))
    return joined.withColumn("repeat_of", duplicate_of).drop("digest", "first_id")


def _dictionary_entries(headers: DataFrame, *keep_cols: str) -> DataFrame:
    with_names = headers.withColumn(
        "names", short_names_of(headers.sparkSession, "header")
    )
    entries = with_names.select(
        *keep_cols,
        F.posexplode(F.arrays_zip("names", "header")).alias("position", "entry"),
    )
    return entries.selectExpr(
        *keep_cols,
        "position + 1 AS column_no",
        "entry.names AS short_name",
        "entry.header AS original_name",
    )


def file_dictionaries(files: DataFrame) -> DataFrame:
    """Return each file's data dictionary: the ``column_no``, ``short_name`` and ``original_name`` of every column."""
    return _dictionary_entries(
        inspect_headers(files).filter("header IS NOT NULL"), "file_id"
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return the columns whose header differs from the most common header for their short name.

    Files share a small number of layouts, so short names are computed once per layout and only the drifted
    columns are joined back to files.
    """
    require_columns(files, ["file_id", "csv_text"], "the exports")
    file_headers = materialize(
        files.select("file_id", extract_header_record("csv_text").alias("record"))
    )
    layout_hash = F.sha2("record", 256).alias("layout")
    layouts = _with_header(
        file_headers.groupBy("record").count(), F.col("record")
    ).select(layout_hash, "count", "header")
    entries = materialize(_dictionary_entries(layouts, "layout", "count"))

    by_header = entries.groupBy(
        "short_name", F.col("original_name").alias("usual_name")
    )
    header_counts = by_header.agg(F.sum("count").alias("usual_files"))
    most_common = top_per_group(
        header_counts, ["short_name"], [F.desc("usual_files"), "usual_name"], 1
    ).drop("place")
    drifted = lookup_join(entries, most_common, "short_name").filter(
        "original_name <> usual_name"
    )
    return lookup_join(
        file_headers.select("file_id", layout_hash), drifted, "layout", "inner"
    ).select(
        "file_id",
        "short_name",
        "column_no",
        "original_name",
        "usual_name",
        "usual_files",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` and non-null ``value_count`` for each column of each file."""
    inspected = inspect_headers(files).filter("header IS NOT NULL")
    columns = inspected.select(
        "file_id", F.posexplode("header").alias("position", "original_name")
    )
    records = _split_records(inspected, extract_data_records("csv_text")).filter(
        "fault IS NULL"
    )
    values = records.select(
        "file_id", F.posexplode(_parse_cells(F.col("cells"))).alias("position", "value")
    )
    column_stats = values.groupBy("file_id", "position").agg(
        F.max(cell_type_rank("value")).alias("type_rank"),
        F.count("value").alias("value_count"),
    )
    profiles = columns.join(column_stats, ["file_id", "position"], "left").fillna(
        {"type_rank": 0, "value_count": 0}
    )
    inferred_type = F.get(constant(list(CELL_TYPES), "array<string>"), "type_rank")
    return profiles.select(
        "file_id", "original_name", inferred_type.alias("inferred_type"), "value_count"
    )
