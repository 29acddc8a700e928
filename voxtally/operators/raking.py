"""Raking (iterative proportional fitting): weight a skewed sample to match known population margins.

All rows in a cell, such as an age category within a region, get the same weight. The rows are therefore
aggregated to cell counts once, and the iterations run on that small table only.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from voxtally.operators.joins import lookup_join, with_group_totals
from voxtally.session import literal_table
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import require_columns

SWEEPS = 20
MAX_CELLS_IN_MEMORY = 50_000


def fit_cell_weights(
    df: DataFrame,
    margins: DataFrame,
    columns: Mapping[str, str],
    size: str | None = None,
    sweeps: int = SWEEPS,
    max_cells_in_memory: int = MAX_CELLS_IN_MEMORY,
) -> DataFrame:
    """Fit the per-row ``weight`` for each cell. Across all rows, the weights sum to the sample size.

    ``columns`` maps each string column of ``df`` to the ``margin_of`` value under which ``margins`` lists its
    category populations (``people``). Each sweep rescales to every margin once, in that order. Cells whose
    category is missing from ``margins`` or has zero population are dropped. For pre-aggregated input, ``size``
    names the respondent count column.
    """
    require_columns(df, columns)
    require_columns(
        margins, ["category", "margin_of", "people"], "the population margins"
    )
    cells = df.groupBy(*columns).agg(F.sum(size or F.lit(1)).alias("size"))
    for column, margin in columns.items():
        nonzero_margins = margins.filter(
            (F.col("margin_of") == margin) & (F.col("people") > 0)
        )
        populations = nonzero_margins.select("category", "people").toDF(
            column, f"people_{column}"
        )
        cells = lookup_join(cells, populations, column, "inner")

    collected_cells = cells.orderBy(*columns).take(max_cells_in_memory + 1)
    if len(collected_cells) > max_cells_in_memory:
        return _fit_distributed(materialize(cells), list(columns), sweeps)
    weights = (
        _fit_on_driver(collected_cells, list(columns), sweeps)
        if collected_cells
        else []
    )
    weighted_cells = (
        (*cell[: len(columns)], weight)
        for cell, weight in zip(collected_cells, weights)
    )
    return literal_table(
        df.sparkSession,
        weighted_cells,
        **dict.fromkeys(columns, "string"),
        weight="double",
    )


def _fit_on_driver(
    cells: Sequence[Row], columns: Sequence[str], sweeps: int
) -> list[float]:
    sizes = np.array([cell["size"] for cell in cells], dtype=float)
    margins = []
    for column in columns:
        populations = {cell[column]: cell[f"people_{column}"] for cell in cells}
        codes = {category: code for code, category in enumerate(populations)}
        targets = (
            np.array(list(populations.values()), dtype=float)
            / sum(populations.values())
            * sizes.sum()
        )
        margins.append((np.array([codes[cell[column]] for cell in cells]), targets))
    weights = np.ones(len(cells))
    for category_codes, targets in margins * sweeps:
        weights *= (targets / np.bincount(category_codes, weights * sizes))[
            category_codes
        ]
    return weights.tolist()


def _fit_distributed(
    cells: DataFrame, columns: Sequence[str], sweeps: int
) -> DataFrame:
    sample_size = cells.agg(F.sum("size")).first()[0]
    margins = []
    for column in columns:
        category_population = F.col(f"people_{column}").cast("double")
        total_population = (
            cells.dropDuplicates([column]).agg(F.sum(category_population)).first()[0]
        )
        margins.append((column, category_population / total_population * sample_size))
    cells = cells.withColumn("weight", F.lit(1.0))
    for column, target in margins * sweeps:
        with_totals = with_group_totals(
            cells, [column], F.expr("sum(weight * size) AS reached")
        )
        cells = with_totals.withColumn(
            "weight", F.col("weight") * target / F.col("reached")
        ).drop("reached")
    return cells.select(*columns, "weight")
