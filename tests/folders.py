"""Helpers for writing small test data directories. All data is synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from voxtally.questionnaire import IMPORTANCES, SATISFACTIONS
from voxtally.sources.tables import COLUMN_TYPES, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_response(row_no: int, **overrides) -> dict:
    """Build a complete, valid survey response, with keyword arguments overriding the defaults."""
    return {
        "row_no": row_no,
        "i": row_no,
        "sect": "1",
        "comp_inte_with": "Alder Bank",
        **dict.fromkeys(SATISFACTIONS, "5"),
        **dict.fromkeys(IMPORTANCES, "4"),
        "like_to_reco": "9",
        "chan_of_inte": "Branch",
        "ag": "18-24",
        "regi": "North",
        "submitted_at": datetime(2025, 3, 3, 9, 30),
        "loaded_at": datetime(2025, 3, 3, 10),
        **overrides,
    }


def append_table_file(
    data_dir: Path, table: str, rows: Sequence[Mapping | Sequence]
) -> None:
    """Append a Parquet part file to a table. Rows are dictionaries, or tuples in column order."""
    columns = COLUMN_TYPES[table]
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it, so a running streaming query never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def write_data_folder(
    data_dir: Path, files_per_table: int = 1, **tables: Sequence
) -> str:
    """Write every input table and return the directory path. Tables not passed in are written empty."""
    for table in COLUMN_TYPES:
        for file_no in range(files_per_table):
            append_table_file(
                data_dir, table, tables.get(table, [])[file_no::files_per_table]
            )
    return str(data_dir)
