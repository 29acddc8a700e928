"""Lexicon-based sentiment scoring. Requires no training, but does not handle negation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import constant, prevent_filter_pushdown
from voxtally.functions.text import words
from voxtally.operators.joins import lookup_join
from voxtally.sources.tables import checksum, require_columns

# Lexicons up to this size are inlined in the query plan to avoid a shuffle. Larger ones are joined.
MAX_INLINE_WORDS = 2000


@dataclass(frozen=True, eq=False)
class Lexicon:
    """A table mapping each lowercase ``word`` to a ``polarity`` from -100 (negative) to 100 (positive)."""

    entries: DataFrame

    def __post_init__(self):
        require_columns(self.entries, ["word", "polarity"], "the lexicon")

    @cached_property
    def identity(self) -> str:
        """See ``voxtally.operators.sentiment.SentimentModel``."""
        return f"lexicon-{checksum(self.entries.select('word', 'polarity'))}"

    def score(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Return the ``matched_words`` count, mean ``polarity`` (-1 to 1) and ``label`` for each unique ``key``."""
        return self._totals(df, key, text).selectExpr(
            key,
            "matched_words",
            "coalesce(try_divide(total, matched_words) / 100, 0D) AS polarity",
            "CASE WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative' ELSE 'neutral' END AS label",
        )

    def _totals(self, df: DataFrame, key: str, text: str) -> DataFrame:
        entries = self.entries.select("word", "polarity").dropna()
        if len(inline_entries := entries.take(MAX_INLINE_WORDS + 1)) > MAX_INLINE_WORDS:
            joined = lookup_join(
                df.select(key, F.explode_outer(words(text)).alias("word")),
                entries,
                "word",
            )
            aggregates = F.count("polarity").alias("matched_words"), F.sum(
                "polarity"
            ).alias("total")
            return joined.groupBy(key).agg(*aggregates)
        polarities = dict(inline_entries)
        matched_tokens = F.filter(
            words(F.coalesce(text, F.lit(""))), lambda word: word.isin(*polarities)
        )
        polarity_map = constant(polarities, "map<string,bigint>")
        total = F.aggregate(
            "listed", F.lit(0).cast("long"), lambda acc, word: acc + polarity_map[word]
        )
        matches = df.select(
            key, prevent_filter_pushdown(matched_tokens).alias("listed")
        )
        return matches.select(
            key,
            F.size("listed").cast("long").alias("matched_words"),
            total.alias("total"),
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """See ``voxtally.operators.sentiment.SentimentModel``."""
        return self.score(texts, "text_key", "text").select("text_key", "label")
