"""Exceptions raised for invalid job inputs or results."""

from collections.abc import Iterable


class VoxtallyError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(VoxtallyError, FileNotFoundError):
    """A required file, table or model is missing or incomplete."""


class MissingColumnsError(VoxtallyError, ValueError):
    """A table is missing required columns, all of which are listed in ``columns``."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(
            f"Required columns are missing from {table}: {', '.join(self.columns)}"
        )


class DataQualityError(VoxtallyError, ValueError):
    """The data violates a quality rule that the caller chose to enforce."""
