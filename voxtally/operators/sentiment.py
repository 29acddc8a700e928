"""Label comments with a three-class sentiment model, running inference once per distinct text."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.errors import MissingInputError
from voxtally.functions.categories import NEUTRAL, sentiment_of_label
from voxtally.functions.text import has_text, text_key, trimmed
from voxtally.operators.joins import add_columns_without_shuffle, lookup_join
from voxtally.operators.partitions import has_file_per_core, repartition_for_compute
from voxtally.questionnaire import COMMENT, SENTIMENT
from voxtally.sources.stores import SnapshotTable
from voxtally.sources.tables import require_columns


class SentimentModel(Protocol):
    """Model interface for the sentiment stage. See ``voxtally.models`` for implementations."""

    @property
    def identity(self) -> str:
        """A path-safe model identifier that changes whenever the predictions could change."""

    def predict(self, texts: DataFrame) -> DataFrame:
        """Return at most one ``(text_key, label)`` row per distinct, non-blank ``(text_key, text)`` input row.

        Missing predictions and labels outside ``SENTIMENT_LABELS`` are treated as neutral.
        """


def distinct_texts(df: DataFrame, column: str = COMMENT) -> DataFrame:
    """Return each distinct trimmed, non-blank ``text`` with its ``response_count``."""
    require_columns(df, [column])
    by_text = df.filter(has_text(column)).groupBy(trimmed(column).alias("text"))
    return by_text.agg(F.count("*").alias("response_count"))


def label_texts(
    texts: DataFrame,
    model: SentimentModel,
    key: Column | None = None,
    skip_repartition: bool = False,
) -> DataFrame:
    """Run the model on distinct texts and return ``text_key`` and ``_sentiment`` for the non-neutral ones.

    Pass ``key`` to reuse an existing short, unique string as the text key. Set ``skip_repartition`` to avoid a
    shuffle before inference when the texts are already distributed across the cores.
    """
    if model is None:
        raise MissingInputError("A sentiment model is required.")
    key = text_key("text") if key is None else key
    keyed = texts.select(key.alias("text_key"), "text")
    predictions = model.predict(
        keyed if skip_repartition else repartition_for_compute(keyed, "text_key")
    )
    sentiments = predictions.select(
        "text_key", sentiment_of_label("label").alias("_sentiment")
    )
    return sentiments.filter(F.col("_sentiment") != NEUTRAL)


def attach_labels(
    df: DataFrame,
    labels: DataFrame,
    column: str = COMMENT,
    output: str = SENTIMENT,
    key: Column | None = None,
) -> DataFrame:
    """Add a sentiment column by joining the output of ``label_texts``, which must use the same ``key``."""
    key = text_key("text_key") if key is None else key
    keyed = df.withColumn("text_key", trimmed(column)).withColumn("text_key", key)
    labelled = lookup_join(keyed, labels, "text_key")
    return labelled.withColumn(output, F.coalesce("_sentiment", F.lit(NEUTRAL))).drop(
        "text_key", "_sentiment"
    )


def add_sentiment(
    df: DataFrame, model: SentimentModel, column: str = COMMENT, output: str = SENTIMENT
) -> DataFrame:
    """Label each row ``POSITIVE``, ``NEGATIVE`` or ``NEUTRAL``. Null and blank comments skip inference."""
    return attach_labels(
        df, label_texts(distinct_texts(df, column), model), column, output
    )


def _fill_missing_sentiments(texts: DataFrame, model: SentimentModel) -> DataFrame:
    """Label distinct texts with a null ``sentiment``, materializing them once to add labels without a reshuffle."""

    def predict_missing(stored: DataFrame) -> DataFrame:
        # Keying by text number shuffles far less data during labelling than a key derived from the text.
        text_id = F.col("text_no").cast("string")
        labels = label_texts(
            stored.filter("sentiment IS NULL"),
            model,
            text_id,
            has_file_per_core(stored),
        )
        return labels.selectExpr("bigint(text_key) AS text_no", "_sentiment")

    labelled = add_columns_without_shuffle(texts, "text_no", predict_missing)
    return labelled.withColumn(
        "sentiment", F.coalesce("sentiment", "_sentiment", F.lit(NEUTRAL))
    ).drop("_sentiment")


def label_comments(responses: DataFrame, model: SentimentModel) -> DataFrame:
    """Label distinct comments as ``label_texts`` does, but materialize them to avoid a second shuffle."""
    texts = distinct_texts(responses).selectExpr("text", "string(NULL) AS sentiment")
    labelled = _fill_missing_sentiments(texts, model).filter(
        F.col("sentiment") != NEUTRAL
    )
    return labelled.select(
        text_key("text").alias("text_key"), F.col("sentiment").alias("_sentiment")
    )


def get_label_store(
    spark: SparkSession, location: str, model: SentimentModel
) -> SnapshotTable:
    """Return the model's label cache table under ``location``. Labels are never shared between models."""
    return SnapshotTable(spark, f"{location}/comment_labels/{model.identity}")


def read_stored_labels(stored_labels: DataFrame) -> DataFrame:
    """Return the cached non-neutral labels of texts still in use, with the ``label_texts`` output schema."""
    active = stored_labels.filter(
        (F.col("response_count") > 0) & (F.col("sentiment") != NEUTRAL)
    )
    return active.select(
        text_key("comment_text").alias("text_key"),
        F.col("sentiment").alias("_sentiment"),
    )


def update_label_store(
    store: SnapshotTable, responses: DataFrame, model: SentimentModel, run: int
) -> DataFrame:
    """Label only uncached comments and refresh the response count of every text.

    The store's columns are ``comment_text``, ``sentiment``, ``scored_in_run`` and ``response_count``. A text that
    no longer occurs keeps its label, with a count of 0.
    """
    counts = distinct_texts(responses)
    if store.facts():
        cached_labels = store.read().selectExpr(
            "comment_text AS text", "sentiment", "scored_in_run"
        )
        texts = counts.join(cached_labels, "text", "full")
    else:
        texts = counts.selectExpr(
            "*", "string(NULL) AS sentiment", "int(NULL) AS scored_in_run"
        )
    scored_in_run = F.when(F.isnull("sentiment"), run).otherwise(F.col("scored_in_run"))
    merged = _fill_missing_sentiments(
        texts.withColumn("scored_in_run", scored_in_run), model
    ).fillna({"response_count": 0})
    snapshot = merged.selectExpr(
        "text AS comment_text", "sentiment", "scored_in_run", "response_count"
    )
    store.publish(snapshot, compact=True, run=run)
    return store.read()
