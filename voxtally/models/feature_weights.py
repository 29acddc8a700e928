"""Train and apply a linear sentiment model stored as a table of unigram and bigram weights."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.categories import SENTIMENTS
from voxtally.functions.text import words
from voxtally.operators.joins import lookup_join
from voxtally.operators.partitions import repartition_for_compute
from voxtally.sources.files import require_path
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import checksum, require_columns

# Per-class feature weights, in SENTIMENTS order: negative, neutral and positive.
WEIGHT_COLUMNS = ("weight_0", "weight_1", "weight_2")
# Default input length, in words, for weight tables without a ``context_words`` column.
STANDARD_CONTEXT_WORDS = 512
SMOOTHING = 0.1
# Trained weights are fixed-point integers (thousandths), so totals are exact regardless of summation order.
WEIGHT_SCALE = 1000


def _extract_features(df: DataFrame, tokens: Column, *keep_cols: str) -> DataFrame:
    """Return one row per ``feature`` occurrence, where a feature is a unigram or a space-separated bigram."""
    tokenized = df.select(*keep_cols, tokens.alias("words"))
    pairs = tokenized.selectExpr(
        *keep_cols,
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)",
    )
    features = pairs.selectExpr(
        *keep_cols, "explode(array(word, word || ' ' || next)) AS feature"
    )
    return features.filter("feature IS NOT NULL")


@dataclass(frozen=True, eq=False)
class FeatureWeightModel:
    """Predicts the class with the highest total feature weight for each text. Ties resolve to neutral.

    ``context_words`` truncates texts for models with a fixed input length. By default the full text is used.
    """

    weights: DataFrame
    context_words: int | None = None

    def __post_init__(self):
        require_columns(
            self.weights, ["feature", *WEIGHT_COLUMNS], "the sentiment model"
        )

    @classmethod
    def of_table(cls, weights: DataFrame) -> "FeatureWeightModel":
        """Build a model from a weight table, including its input length. A null length disables truncation."""
        if "context_words" not in weights.columns:
            return cls(weights, STANDARD_CONTEXT_WORDS)
        return cls(weights, weights.agg(F.max("context_words")).first()[0])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureWeightModel":
        """Load a model from a Parquet weight table. A missing path raises an error; there is no fallback."""
        require_path(spark, path)
        return cls.of_table(spark.read.parquet(path))

    @cached_property
    def identity(self) -> str:
        """See ``voxtally.operators.sentiment.SentimentModel``."""
        return f"weights-{self.context_words or 'whole'}-{checksum(self.weights.select('feature', *WEIGHT_COLUMNS))}"

    def predict(self, texts: DataFrame) -> DataFrame:
        """See ``voxtally.operators.sentiment.SentimentModel``."""
        tokens = (
            F.slice(words("text"), 1, self.context_words)
            if self.context_words
            else words("text")
        )
        features = _extract_features(texts, tokens, "text_key")
        weighted_features = lookup_join(
            features,
            self.weights.select("feature", *WEIGHT_COLUMNS),
            "feature",
            "inner",
        )
        negative, neutral, positive = (F.sum(name) for name in WEIGHT_COLUMNS)
        label = (
            F.when(negative > F.greatest(neutral, positive), "negative")
            .when(positive > F.greatest(neutral, negative), "positive")
            .otherwise("neutral")
        )
        return weighted_features.groupBy("text_key").agg(label.alias("label"))


def train_feature_weights(
    examples: DataFrame, key: str, text_col: str, label_col: str
) -> DataFrame:
    """Fit a naive Bayes model to texts labelled with one of ``SENTIMENTS`` and return its weight table.

    Training is a single distributed count per feature and class, so neither the examples nor the vocabulary
    need to fit on one machine. Features are deduplicated per unique ``key`` to keep long texts from dominating.
    """
    require_columns(examples, [key, text_col, label_col])
    features = _extract_features(
        repartition_for_compute(examples, key), words(text_col), key, label_col
    ).distinct()
    smoothed_counts = [
        (F.count_if(F.col(label_col) == label) + SMOOTHING).alias(label)
        for label in SENTIMENTS
    ]
    counts = materialize(features.groupBy("feature").agg(*smoothed_counts))
    totals = counts.agg(*map(F.sum, SENTIMENTS)).first()
    weights = (
        F.round(F.log(F.col(label) / F.lit(total)) * WEIGHT_SCALE)
        .cast("int")
        .alias(name)
        for label, total, name in zip(SENTIMENTS, totals, WEIGHT_COLUMNS)
    )
    return counts.select(
        "feature", *weights, F.lit(None).cast("int").alias("context_words")
    )
