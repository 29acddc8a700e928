"""Row-level data quality checks: definition, single-pass evaluation and failure reporting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.errors import DataQualityError

logger = logging.getLogger(__name__)

WARN, ERROR = "WARN", "ERROR"


@dataclass(frozen=True, eq=False)
class Check:
    """A condition that every row should meet. A null result counts as a failure."""

    name: str
    passes: Column
    severity: str = ERROR

    @property
    def fails(self) -> Column:
        """A non-null boolean column that is true for failing rows."""
        return ~F.coalesce(self.passes, F.lit(False))


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``check_name``, ``severity``, ``total_rows``, ``failed_rows`` and ``passed``."""
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            F.count("*").alias("total_rows"),
            F.count_if(check.fails).alias("failed_rows"),
        )
        for check in checks
    ]
    aggregated = df.agg(F.array(*result_structs).alias("results"))
    return aggregated.select(F.inline("results")).withColumn(
        "passed", F.col("failed_rows") == 0
    )


def failed_checks(checks: Sequence[Check]) -> Column:
    """Return an array column with the names of the checks that each row fails."""
    return F.array_compact(
        F.array(*(F.when(check.fails, check.name) for check in checks))
    )


def report_failures(results: DataFrame, strict: bool = False) -> list[str]:
    """Log each failed check from ``evaluate_checks`` and return the names of those with ``ERROR`` severity.

    With ``strict``, failed ``ERROR`` checks raise ``DataQualityError``. Failed ``WARN`` checks are only logged.
    """
    errors = []
    for result in results.filter("NOT passed").collect():
        level = logging.ERROR if result.severity == ERROR else logging.WARNING
        logger.log(
            level,
            "Check %s failed on %d of %d rows",
            result.check_name,
            result.failed_rows,
            result.total_rows,
        )
        if result.severity == ERROR:
            errors.append(result.check_name)
    if errors and strict:
        raise DataQualityError("Failed checks: " + ", ".join(errors))
    return errors
