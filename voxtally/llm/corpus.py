"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import ColumnOrName, as_column
from voxtally.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(as_column(text), F.lit(""))


def split_into_words(text: ColumnOrName = "text") -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def in_first_fold(n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` falls in the first of ``n_folds`` folds. True for a null ID."""
    return F.crc32(text_or_empty(F.col("doc_id").cast("string"))) % n_folds == 0


def null_safe_key(value: ColumnOrName) -> Column:
    """Build a null-safe join key, so that nulls match each other."""
    return text_or_empty(F.concat(F.lit("="), as_column(value).cast("string")))


def left_join_as_struct(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct and left join ``lookup_df`` on ``key``.

    The struct prevents name collisions with intermediate columns; ``select("row.*")`` restores the input columns.
    """
    return lookup_join(
        df.select(F.struct("*").alias("row"), key.alias("key")), lookup_df, "key"
    )
