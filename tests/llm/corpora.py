"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import table
from voxtally.llm.corpus import WORD_PATTERN

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "É é\xa0x 好 😀\x00\x1c",
    "x" * 300 + " y",
    "x" * 299 + "z y",
]
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = tuple(
    "row key block rank score digest size draw seed words n_words copies _salt a.b".split()
)


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word insertions, deletions and substitutions."""
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2), 3)
    return edited


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = (
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    )
    return table(spark, DOCUMENTS_SCHEMA, full_rows).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
