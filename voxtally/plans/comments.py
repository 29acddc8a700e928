"""Jobs that analyze free-text comments: sentiment classification, label evaluation and topic modelling."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxtally.functions.categories import NEGATIVE, sentiment_of_label
from voxtally.functions.text import has_text, words
from voxtally.models.feature_weights import FeatureWeightModel, train_feature_weights
from voxtally.models.topics import fit_topics
from voxtally.operators.answers import add_nps_category, drop_null_keys
from voxtally.operators.joins import lookup_join, with_group_totals
from voxtally.operators.ranking import top_per_group
from voxtally.operators.sentiment import (
    SentimentModel,
    add_sentiment,
    attach_labels,
    distinct_texts,
    get_label_store,
    label_texts,
    update_label_store,
)
from voxtally.plans.inputs import (
    is_held_out,
    read_raw_responses,
    read_responses_with_sector,
    load_lexicon,
    load_sentiment_model,
    load_pretrained_model,
)
from voxtally.questionnaire import COMMENT, RECOMMENDATION, ROW_NO, SENTIMENT
from voxtally.sources.scratch import materialize, tidy_job
from voxtally.sources.stores import resolve_output_dir, publish
from voxtally.sources.tables import LABELLED_COMMENTS, read_table

logger = logging.getLogger(__name__)


def comment_sentiment_model(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Stage 4: classify each comment as positive, negative or neutral, using ``model`` or the bundled model."""
    comments = read_raw_responses(spark, data_dir, [ROW_NO, COMMENT]).select(
        ROW_NO, COMMENT
    )
    return add_sentiment(comments, model or load_sentiment_model(spark, data_dir)).drop(
        COMMENT
    )


def comment_sentiment_pretrained(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Return each distinct comment with its count and sentiment, using ``model`` or the bundled pretrained model."""
    model = model or load_pretrained_model(spark, data_dir)
    texts = materialize(distinct_texts(read_raw_responses(spark, data_dir)))
    labelled = attach_labels(texts, label_texts(texts, model), "text", "sentiment")
    return labelled.selectExpr("text AS comment_text", "sentiment", "response_count")


def comment_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each comment by the sign of the mean polarity of its lexicon words."""
    scored = load_lexicon(spark, data_dir).score(
        read_raw_responses(spark, data_dir, [ROW_NO, COMMENT]), ROW_NO, COMMENT
    )
    return scored.withColumn(SENTIMENT, sentiment_of_label("label")).drop("label")


def update_comment_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Incrementally label comments missing from this model's label store, and return the full store."""
    model = model or load_sentiment_model(spark, data_dir)
    store = get_label_store(spark, resolve_output_dir(spark, output_dir), model)
    return update_label_store(
        store,
        read_raw_responses(spark, data_dir, [COMMENT]),
        model,
        store.facts().get("run", 0) + 1,
    )


def _read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = read_table(
        spark, data_dir, LABELLED_COMMENTS, ["comment_id", "comment_text", "hand_label"]
    )
    return drop_null_keys(
        comments.withColumn("true_label", sentiment_of_label("hand_label")),
        "true_label",
    )


def sentiment_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for the bundled model and the lexicon against the hand-labelled comments."""
    classifiers = {
        "model": load_sentiment_model(spark, data_dir),
        "lexicon": load_lexicon(spark, data_dir),
    }
    comments = _read_ground_truth(spark, data_dir)
    texts = distinct_texts(comments, "comment_text")
    for name, classifier in classifiers.items():
        comments = attach_labels(
            comments, label_texts(texts, classifier), "comment_text", name
        )
    predictions = comments.unpivot(
        "true_label", list(classifiers), "method", "predicted_label"
    )
    counts = predictions.groupBy("method", "true_label", "predicted_label").agg(
        F.count("*").alias("comment_count")
    )
    true_label_total = F.sum("comment_count").over(
        Window.partitionBy("method", "true_label")
    )
    return counts.withColumn("share_of_true", F.col("comment_count") / true_label_total)


def sentiment_classifier_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model on 80% of the hand-labelled comments and return predictions for all of them.

    The published ``sentiment_model`` table can be loaded with ``FeatureWeightModel.load`` and passed to any job.
    Accuracy on the 20% holdout set is logged and published as ``held_out_accuracy``.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    ground_truth = _read_ground_truth(spark, data_dir).filter(has_text("comment_text"))
    comments = ground_truth.withColumn("held_out", is_held_out("comment_id"))
    weights = train_feature_weights(
        comments.filter("NOT held_out"), "comment_id", "comment_text", "true_label"
    )
    model = FeatureWeightModel(publish(weights, resolved_dir, "sentiment_model"))
    predictions = add_sentiment(comments, model, "comment_text", "predicted_label")
    accuracy = predictions.filter("held_out").selectExpr(
        "count(*) AS comments", "avg(int(predicted_label = true_label)) AS accuracy"
    )
    logger.info(
        "Held out %s comments; accuracy %s",
        *publish(accuracy, resolved_dir, "held_out_accuracy").first()
    )
    return predictions.select("comment_id", "held_out", "true_label", "predicted_label")


def _read_sector_sentiments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read responses that have a sector and a non-blank comment, and add a ``sentiment`` column."""
    responses = read_responses_with_sector(spark, data_dir, [COMMENT, *columns]).filter(
        has_text(COMMENT)
    )
    model = load_sentiment_model(spark, data_dir)
    return add_sentiment(
        responses.select("sector", COMMENT, *columns), model, output="sentiment"
    )


def sentiment_by_nps_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sentiment and NPS category per sector to reveal negative promoters and positive detractors."""
    responses = add_nps_category(
        _read_sector_sentiments(spark, data_dir, RECOMMENDATION)
    )
    counts = responses.groupBy("sector", "nps_category", "sentiment").agg(
        F.count("*").alias("response_count")
    )
    category_total = F.sum("response_count").over(
        Window.partitionBy("sector", "nps_category")
    )
    return counts.withColumn("share", F.col("response_count") / category_total)


def complaint_terms_by_sector(
    spark: SparkSession,
    data_dir: str,
    top: int = 20,
    min_negative: int = 5,
    min_length: int = 4,
) -> DataFrame:
    """Return the top complaint terms per sector, ranked by the share of their comments that are negative.

    Sentiment lexicon words are excluded because they express polarity without identifying the subject.
    """
    terms = F.explode(F.array_distinct(words(COMMENT))).alias("term")
    occurrences = _read_sector_sentiments(spark, data_dir).select(
        "sector", "sentiment", terms
    )
    counts = (
        occurrences.filter(F.length("term") >= min_length)
        .groupBy("sector", "term")
        .agg(
            F.count("*").alias("comment_count"),
            F.count_if(F.col("sentiment") == NEGATIVE).alias("negative_count"),
        )
    )
    lexicon_terms = load_lexicon(spark, data_dir).entries.selectExpr("word AS term")
    candidates = counts.filter(F.col("negative_count") >= min_negative).join(
        lexicon_terms, "term", "left_anti"
    )
    shares = candidates.withColumn(
        "negative_share", F.expr("negative_count / comment_count")
    )
    ranked = top_per_group(
        shares,
        ["sector"],
        [F.desc("negative_share"), F.desc("negative_count"), "term"],
        top,
    )
    return ranked.select(
        "sector", "place", "term", "comment_count", "negative_count", "negative_share"
    )


def comment_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample comments, stratified by sector and sentiment, for manual review of the model's labels.

    Rows are sampled by a seeded hash of the row number, so the result is independent of input partitioning.
    """
    strata = ["sector", "sentiment"]
    responses = materialize(
        _read_sector_sentiments(spark, data_dir, ROW_NO).drop(COMMENT)
    )
    sampled_rows = top_per_group(
        responses, strata, [F.xxhash64(F.lit(seed), ROW_NO), ROW_NO], per_stratum
    )
    numbered = sampled_rows.withColumn(
        "draw_no", F.row_number().over(Window.partitionBy(*strata).orderBy(ROW_NO))
    )
    sample = numbered.join(
        responses.groupBy(*strata).agg(F.count("*").alias("stratum_size")), strata
    )
    comments = read_raw_responses(spark, data_dir).select(ROW_NO, COMMENT)
    return lookup_join(comments, sample, ROW_NO, "inner").select(
        *strata, "draw_no", "stratum_size", ROW_NO, COMMENT
    )


@tidy_job
def comment_topics(
    spark: SparkSession, data_dir: str, topics: int = 12, seed: int = 0
) -> DataFrame:
    """Fit a topic model and return each topic's top words and its share of each sector's comments.

    Every non-blank comment is counted. Comments with no usable tokens are grouped under a null ``topic``.
    """
    comments = read_responses_with_sector(spark, data_dir, [COMMENT]).filter(
        has_text(COMMENT)
    )
    model = fit_topics(comments, "sector", COMMENT, topics, seed)
    text_counts = comments.groupBy("sector", COMMENT).agg(F.count("*").alias("times"))
    texts = materialize(
        text_counts.withColumn("text_no", F.monotonically_increasing_id())
    )
    by_topic = model.assign(texts, "text_no", COMMENT, "sector", "times").groupBy(
        "sector", "topic", "typical_words"
    )
    topic_counts = by_topic.agg(F.sum("times").alias("comment_count"))
    with_totals = with_group_totals(
        topic_counts, ["sector"], F.sum("comment_count").alias("total")
    )
    return with_totals.withColumn("share", F.expr("comment_count / total")).drop(
        "total"
    )
