"""Output tables stored as plain directories of Parquet or CSV files, using Spark's built-in writers.

Tables that later runs depend on get a commit marker, a small JSON file written after the data. A directory
without a marker is left over from a failed write: readers ignore it, and the next write overwrites it.
Concurrent writes to the same location are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxtally.errors import MissingInputError, VoxtallyError
from voxtally.sources import files
from voxtally.sources.csv_files import reload_csv, write_csv
from voxtally.sources.scratch import COMPACT_PARQUET, materialize, scratch_path

COMMIT_MARKER = "_receipt.json"
MAX_TAIL_BATCHES = 8


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory if none was given."""
    return str(output_dir) if output_dir else scratch_path(spark, "output")


def write_table(
    rows: DataFrame, path: str, as_csv: bool = False, compact: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. ``compact`` trades speed for smaller files."""
    if as_csv:
        write_csv(rows, path, compact)
    else:
        files.require_replaceable(rows.sparkSession, path)
        writer = rows.write.options(**COMPACT_PARQUET) if compact else rows.write
        writer.mode("overwrite").parquet(path)
    return _scan(rows.sparkSession, path, rows.schema, as_csv)


def publish(
    rows: DataFrame, output_dir: str | None, name: str, as_csv: bool = False
) -> DataFrame:
    """Overwrite the named table in the output directory and read it back."""
    return write_table(
        rows, f"{resolve_output_dir(rows.sparkSession, output_dir)}/{name}", as_csv
    )


def write_partitioned_tables(
    rows: DataFrame, path: str, partition_col: str, values: Iterable[str]
) -> list[DataFrame]:
    """Overwrite ``path`` in one pass and return a DataFrame for each ``<partition_col>=<value>`` partition."""
    files.require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        partition_col
    ).parquet(path)
    empty_df = rows.drop(partition_col).limit(0)
    partition_dirs = [f"{path}/{partition_col}={value}" for value in values]
    for partition_dir in partition_dirs:
        if not files.exists(rows.sparkSession, partition_dir):
            write_table(empty_df, partition_dir)
    return [
        _scan(rows.sparkSession, partition_dir, empty_df.schema)
        for partition_dir in partition_dirs
    ]


def get_version_dir(path: str, version: int) -> str:
    """Return a version's directory. Versions alternate between two slots, so the previous one stays intact."""
    return f"{path}/slot-{version % 2}"


def _scan(
    spark: SparkSession, path: str, schema: StructType, as_csv: bool = False
) -> DataFrame:
    return (
        reload_csv(spark, path, schema)
        if as_csv
        else spark.read.schema(schema).parquet(path)
    )


def _write_receipt(spark: SparkSession, folder: str, **facts) -> None:
    files.write_bytes(spark, f"{folder}/{COMMIT_MARKER}", json.dumps(facts).encode())


def _read_commit_marker(spark: SparkSession, folder: str) -> dict:
    """Return a directory's commit metadata, or an empty dict if the marker is missing or truncated."""
    try:
        return json.loads(files.read_bytes(spark, f"{folder}/{COMMIT_MARKER}") or b"{}")
    except ValueError:
        return {}


class SnapshotTable:
    """A table that is replaced atomically and stays readable during writes.

    Versions alternate between two subdirectories, so a new snapshot can be computed from the current one, and
    an interrupted write leaves the current one intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def facts(self) -> dict:
        """Return the current version's commit metadata, or an empty dict if nothing has been published."""
        markers = (
            _read_commit_marker(self.spark, self._folder(version)) for version in (0, 1)
        )
        return max(markers, key=lambda marker: marker.get("version", -1))

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid through the next publish, but not the one after."""
        metadata = self.facts()
        if not metadata:
            raise MissingInputError(f"Nothing has been published at {self.path}")
        return _scan(
            self.spark,
            self._folder(metadata["version"]),
            StructType.fromJson(metadata["schema"]),
        )

    def publish(self, rows: DataFrame, compact: bool = False, **facts) -> DataFrame:
        """Commit ``rows`` as a new version, with ``facts`` as extra metadata, and read it back."""
        version = self.facts().get("version", -1) + 1
        version_dir = self._folder(version)
        written_df = write_table(rows, version_dir, compact=compact)
        _write_receipt(
            self.spark,
            version_dir,
            version=version,
            schema=rows.schema.jsonValue(),
            **facts,
        )
        return written_df

    def _folder(self, version: int) -> str:
        return get_version_dir(self.path, version)


class BatchTable:
    """An append-only table of numbered batches. Appends are idempotent per batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def batches(self) -> list[int]:
        """Return the committed batch IDs. Batches are appended in order, so only the last ones need checking."""
        matches = (
            re.fullmatch(r"batch-(\d+)", name)
            for name in files.list_folders(self.spark, self.path)
        )
        batch_ids = sorted(int(match[1]) for match in matches if match)
        while batch_ids and not _read_commit_marker(
            self.spark, self._folder(batch_ids[-1])
        ):
            batch_ids.pop()
        return batch_ids

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch unless it is already committed, and read it back."""
        batch_dir = self._folder(batch)
        if not _read_commit_marker(self.spark, batch_dir):
            write_table(rows, batch_dir)
            _write_receipt(self.spark, batch_dir, schema=rows.schema.jsonValue())
        return _scan(self.spark, batch_dir, rows.schema)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batch_dirs = [self._folder(batch_id) for batch_id in self.batches()]
        if not batch_dirs:
            raise MissingInputError(f"Nothing has been appended to {self.path}")
        schema = StructType.fromJson(
            _read_commit_marker(self.spark, batch_dirs[-1])["schema"]
        )
        return self.spark.read.schema(schema).parquet(*batch_dirs)

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch-{batch:08d}"


class CompactedLog:
    """A log of numbered batches, compacted so that reads scan a bounded number of directories.

    It consists of a base snapshot sorted by ``key`` and a tail of at most ``MAX_TAIL_BATCHES`` batches in rotating
    directories. When the tail is full, ``compact`` merges the base and tail into a new base. Each step is
    committed by a single marker, so a crash at any point does not affect the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._base = SnapshotTable(spark, f"{path}/base")
        self._key = key
        self._compact = compact or (lambda rows: rows)

    def read(self) -> DataFrame:
        """Read the union of the base and tail. The DataFrame stays valid until the next append."""
        base_marker = self._base.facts()
        tail = {
            batch: marker
            for batch, marker in self._recent().items()
            if batch > base_marker.get("through", -1)
        }
        if not tail:
            return self._base.read()
        schema = StructType.fromJson(tail[max(tail)]["schema"])
        tail_df = self.spark.read.schema(schema).parquet(*map(self._folder, tail))
        return self._base.read().unionByName(tail_df) if base_marker else tail_df

    def append(
        self,
        build_fn: Callable[[DataFrame | None], DataFrame],
        batch: int | None = None,
    ) -> DataFrame:
        """Append the batch that ``build_fn`` computes from the existing log (initially None), and read it back.

        ``batch`` defaults to the next batch ID. An already committed batch is read back without being rewritten.
        """
        markers = self._recent()
        if batch in markers:
            return _scan(
                self.spark,
                self._folder(batch),
                StructType.fromJson(markers[batch]["schema"]),
            )
        last_batch = max(markers, default=-1)
        batch = last_batch + 1 if batch is None else batch
        if batch < last_batch:
            raise VoxtallyError(f"Batch {batch} is older than the log at {self.path}")
        if markers and batch - self._base.facts().get("through", -1) > MAX_TAIL_BATCHES:
            self._base.publish(
                self._compact(self.read()).orderBy(self._key), through=last_batch
            )
        batch_df = build_fn(self.read() if markers else None)
        written_df = write_table(batch_df, self._folder(batch))
        _write_receipt(
            self.spark,
            self._folder(batch),
            batch=batch,
            schema=batch_df.schema.jsonValue(),
        )
        return written_df

    def _recent(self) -> dict[int, dict]:
        markers = (
            _read_commit_marker(self.spark, self._folder(slot))
            for slot in range(MAX_TAIL_BATCHES)
        )
        return {marker["batch"]: marker for marker in markers if marker}

    def _folder(self, batch: int) -> str:
        return f"{self.path}/tail-{batch % MAX_TAIL_BATCHES}"


class StageStore:
    """The named tables of one pipeline run, each in its own subdirectory of ``path``.

    A new run is staged alongside the published one and replaces it atomically on publish. Readers therefore
    always see a complete set of tables, and company IDs from different runs are never mixed.
    """

    def __init__(self, spark: SparkSession, location: str, run: dict):
        self.spark = spark
        self.location = location
        self.run_no: int = run["run_no"]
        self.as_csv: bool = run["as_csv"]
        self.path = get_version_dir(location, self.run_no)
        self._run = run
        table_names = files.list_folders(spark, self.path)
        self.attempt = 1 + max(
            (self.receipt(name).get("attempt", 0) for name in table_names), default=0
        )

    @staticmethod
    def _runs(spark: SparkSession, location: str) -> list[dict]:
        """Return the metadata of the runs at ``location``, latest first."""
        markers = filter(
            None,
            (
                _read_commit_marker(spark, get_version_dir(location, slot))
                for slot in (0, 1)
            ),
        )
        return sorted(markers, key=lambda run: -run["run_no"])

    @classmethod
    def published(cls, spark: SparkSession, location: str) -> "StageStore":
        """Open the latest published run."""
        for run in cls._runs(spark, location):
            if run["published"]:
                return cls(spark, location, run)
        raise MissingInputError(f"No run is published at {location}")

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        location: str,
        fingerprint: str = "",
        as_csv: bool = False,
        resume: bool = False,
    ) -> "StageStore":
        """Start a new run. With ``resume``, continue the latest run, whose input ``fingerprint`` must match."""
        runs = cls._runs(spark, location)
        if resume and runs:
            if runs[0]["fingerprint"] != fingerprint:
                raise VoxtallyError(
                    f"The run at {location} cannot be resumed, because its inputs have changed"
                )
            return cls(spark, location, runs[0])
        run_no = 1 + max((run["run_no"] for run in runs if run["published"]), default=0)
        run = dict(
            run_no=run_no,
            run_id=uuid.uuid4().hex,
            fingerprint=fingerprint,
            as_csv=as_csv,
            published=False,
        )
        _write_receipt(spark, get_version_dir(location, run_no), **run)
        return cls(spark, location, run)

    def publish(self) -> None:
        """Mark this run as published, making it visible to readers."""
        if not self._run["published"]:
            self._run["published"] = True
            _write_receipt(self.spark, self.path, **self._run)

    def folder(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.path}/{name}"

    def receipt(self, name: str) -> dict:
        """Return a table's metadata (``attempt``, ``row_count``, ``measure_sum``); empty if uncommitted in this run."""
        marker = _read_commit_marker(self.spark, self.folder(name))
        return marker if marker.get("run_id") == self._run["run_id"] else {}

    def is_finished(self, name: str) -> bool:
        """Return whether this run has committed the table."""
        return bool(self.receipt(name))

    def read(self, name: str) -> DataFrame:
        """Read a committed table, preserving the values and schema it was written with."""
        marker = self.receipt(name)
        if not marker:
            raise MissingInputError(
                f"Table {name} is missing or unfinished in {self.path}"
            )
        return _scan(
            self.spark,
            self.folder(name),
            StructType.fromJson(marker["schema"]),
            self.as_csv,
        )

    def stored_columns(self, name: str) -> list[str]:
        """Return the column names found in a table's data files."""
        table_dir = self.folder(name)
        return (
            reload_csv(self.spark, table_dir)
            if self.as_csv
            else self.spark.read.parquet(table_dir)
        ).columns

    def write(
        self,
        name: str,
        rows: DataFrame,
        measure_col: str | None = None,
        compact: bool = False,
    ) -> None:
        """Overwrite a table, recording its row count and the sum of ``measure_col`` in the same pass."""
        observation = Observation()
        measure_sum = F.sum(measure_col or F.lit(None)).cast("double")
        observed_df = rows.observe(
            observation,
            F.count("*").alias("row_count"),
            measure_sum.alias("measure_sum"),
        )
        write_table(observed_df, self.folder(name), self.as_csv, compact)
        metadata = {
            "run_id": self._run["run_id"],
            "attempt": self.attempt,
            "schema": rows.schema.jsonValue(),
        }
        _write_receipt(self.spark, self.folder(name), **metadata, **observation.get)

    def keep(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        measure_col: str | None = None,
        compact: bool = False,
    ) -> DataFrame:
        """Return a table for downstream stages, reading it if already committed and computing it once otherwise.

        CSV is slow to read back, so a CSV store materializes a scratch copy and defers writing the table
        to a later ``write`` call.
        """
        if not self.is_finished(name):
            if self.as_csv:
                return materialize(build_fn(), compact=compact)
            self.write(name, build_fn(), measure_col, compact)
        return self.read(name)
