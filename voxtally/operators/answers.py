"""Cast, rescale, categorise and split survey answers. None of these transformations shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from voxtally.functions.basics import as_column, prevent_filter_pushdown, quoted
from voxtally.functions.categories import age_category, income_category, nps_category
from voxtally.functions.numbers import to_number_sql, to_numbers, to_whole_number
from voxtally.functions.text import trimmed
from voxtally.questionnaire import (
    AGE,
    CHANNELS,
    INCOME,
    RECOMMENDATION,
    RESPONSE_ID,
    SCALE_MAX_BY_COLUMN,
    SECTOR_CODE,
)
from voxtally.sources.tables import require_columns


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key column, using filters that can be pushed down to the scan."""
    require_columns(df, keys)
    for key in keys:
        df = df.filter(as_column(key).isNotNull())
    return df


def _replace_columns(
    df: DataFrame, columns: Sequence[str], replacements: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *(
            f"{replacements.get(name, quoted(name))} AS {quoted(name)}"
            for name in columns
        )
    )


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)


def numeric_cast_sql(df: DataFrame, columns: Collection[str]) -> dict[str, str]:
    """Return SQL that casts each column to double, or null if not a finite number. Intended for use in aggregates."""
    require_columns(df, columns)

    def build_cast_sql(name: str) -> str:
        if _is_numeric(df, name):
            return f"CASE WHEN abs(double({quoted(name)})) < double('inf') THEN double({quoted(name)}) END"
        return to_number_sql(f"string({quoted(name)})")

    return {name: build_cast_sql(name) for name in columns}


def coerce_numeric(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast columns to double in place. Values that are not finite numbers become null."""
    cast_exprs = numeric_cast_sql(df, columns)
    non_numeric_cols = [name for name in columns if not _is_numeric(df, name)]
    cast_exprs |= {
        name: f"_numbers[{index}]" for index, name in enumerate(non_numeric_cols)
    }
    parsed = (
        df.withColumn("_numbers", to_numbers(non_numeric_cols))
        if non_numeric_cols
        else df
    )
    return _replace_columns(parsed, df.columns, cast_exprs)


def coerce_integer(
    df: DataFrame, column: str, output_col: str | None = None
) -> DataFrame:
    """Cast a column to ``bigint``, in place or as ``output_col``. Non-integer values become null."""
    require_columns(df, [column])
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    value = as_column(column).cast("bigint") if is_integral else to_whole_number(column)
    return df.withColumn(output_col or column, value)


def cast_answer_types(responses: DataFrame) -> DataFrame:
    """Cast the sector code to ``bigint`` and any rating columns present to double."""
    rating_cols = [name for name in SCALE_MAX_BY_COLUMN if name in responses.columns]
    return coerce_numeric(coerce_integer(responses, SECTOR_CODE), rating_cols)


def rescale_percent(
    df: DataFrame, scale_maxima: Mapping[str, float] = SCALE_MAX_BY_COLUMN
) -> DataFrame:
    """Convert ratings to percentages of the scale maximum, without rounding or clamping. Skips missing columns."""
    max_by_column = {
        name: scale_max
        for name, scale_max in scale_maxima.items()
        if name in df.columns
    }
    percentages = {
        name: f"{quoted(name)} / {float(scale_max)}D * 100"
        for name, scale_max in max_by_column.items()
    }
    return _replace_columns(coerce_numeric(df, max_by_column), df.columns, percentages)


def filter_complete_answers(
    df: DataFrame, columns: Sequence[str], scale_max: float, output_col: str
) -> DataFrame:
    """Keep rows where all ``columns`` are numbers from 1 to ``scale_max``, and append the values as an array."""
    require_columns(df, columns)
    parsed = df.withColumn(output_col, prevent_filter_pushdown(to_numbers(columns)))
    return parsed.filter(
        F.forall(output_col, lambda value: value.between(1, scale_max))
    )


def add_nps_category(df: DataFrame, answer_col: str = RECOMMENDATION) -> DataFrame:
    """Append ``nps_category``: promoter, passive or detractor."""
    require_columns(df, [answer_col])
    return df.withColumn("nps_category", nps_category(answer_col))


def add_age_category(df: DataFrame, answer_col: str = AGE) -> DataFrame:
    """Append ``age_category``, null for unknown bands."""
    require_columns(df, [answer_col])
    return df.withColumn("age_category", age_category(answer_col))


def add_income_category(df: DataFrame, answer_col: str = INCOME) -> DataFrame:
    """Append ``income_category``, ``Unknown`` for unknown bands."""
    require_columns(df, [answer_col])
    return df.withColumn("income_category", income_category(answer_col))


def add_categories(responses: DataFrame) -> DataFrame:
    """Append the NPS, age and income categories."""
    return add_income_category(add_age_category(add_nps_category(responses)))


def split_multi_select(
    df: DataFrame, column: str = CHANNELS, keep_cols: Sequence[str] = (RESPONSE_ID,)
) -> DataFrame:
    """Explode a comma-separated answer into one row per trimmed, non-empty item. Preserves duplicates and case."""
    require_columns(df, [*keep_cols, column])
    items = df.select(
        *keep_cols, F.explode(F.transform(F.split(column, ","), trimmed)).alias(column)
    )
    return items.filter(F.col(column) != "")
