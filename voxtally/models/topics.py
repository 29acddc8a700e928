"""Unsupervised topic modelling for short texts using a mixture of unigrams (Nigam et al., 2000).

Each short comment is assumed to have a single topic. Expectation-maximisation alternates between soft-assigning
comments to topics and counting each topic's terms. Both steps are joins and aggregations over all comments and
all terms. The counts stay distributed; only one total per topic is collected to the driver.
"""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import constant, prevent_filter_pushdown
from voxtally.functions.text import words
from voxtally.operators.joins import lookup_join
from voxtally.operators.ranking import top_per_group
from voxtally.sources.scratch import materialize

MIN_TERM_LENGTH = 3
TOP_TERMS_PER_TOPIC = 8
# Relevance penalty for terms that are frequent across the whole corpus (Sievert and Shirley, 2014).
COMMON_WORD_DISCOUNT = 0.4
SMOOTHING = 0.05
# Initialise topics almost identically so that the strongest clusters in the corpus separate first.
INITIAL_PERTURBATION = 0.05
TRAINING_STEPS = 15
NO_TERMS = "(no usable words)"


def _extract_terms(text_col: str) -> Column:
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    terms = F.filter(
        words(text_col),
        lambda word: (F.length(word) >= MIN_TERM_LENGTH) & ~word.isin(stop_words),
    )
    return F.sort_array(F.array_distinct(terms))


def _sum_per_topic(sql_template: str, num_topics: int) -> Column:
    """Return an array of per-topic sums of ``sql_template``, where ``{}`` is a placeholder for the topic index."""
    return F.expr(
        f"array({', '.join(f'sum({sql_template.format(topic)})' for topic in range(num_topics))})"
    )


@dataclass(frozen=True, eq=False)
class TopicModel:
    """Fitted topic model. ``terms`` maps each ``term`` to ``evidence``, an array of per-topic log-likelihoods."""

    terms: DataFrame
    typical_words: list[str]

    def assign(
        self, df: DataFrame, key: str, text_col: str, *keep_cols: str
    ) -> DataFrame:
        """Assign a ``topic`` and its ``typical_words`` per unique ``key``. The topic is null if no term is known."""
        occurrences = df.select(
            key, *keep_cols, F.explode_outer(_extract_terms(text_col)).alias("term")
        )
        by_text = lookup_join(occurrences, self.terms, "term").groupBy(key, *keep_cols)
        scored = by_text.agg(
            _sum_per_topic("evidence[{}]", len(self.typical_words)).alias("totals")
        )
        assigned = scored.selectExpr(
            key,
            *keep_cols,
            "int(array_position(totals, array_max(totals))) - 1 AS topic",
        )
        top_terms = F.get(constant(self.typical_words, "array<string>"), "topic")
        return assigned.withColumn(
            "typical_words", F.coalesce(top_terms, F.lit(NO_TERMS))
        )


def fit_topics(
    df: DataFrame, context_col: str, text_col: str, num_topics: int, seed: int = 0
) -> TopicModel:
    """Fit a topic model on all texts.

    During training, ``context_col`` (e.g. the sector) is treated as an extra term to link texts that have few
    words in common. A text that occurs n times has weight 1 + ln n, so stock phrases do not dominate.
    """
    tokenized = df.select(
        context_col, prevent_filter_pushdown(_extract_terms(text_col)).alias("terms")
    ).filter("size(terms) > 0")
    # Terms contain only letters, so the prefixed context token cannot collide with one.
    terms = F.array_append("terms", F.concat_ws("", F.lit("#"), context_col)).alias(
        "terms"
    )
    weighted_texts = tokenized.groupBy(terms).agg(F.expr("1 + ln(count(*)) AS weight"))
    indexed_texts = weighted_texts.withColumn(
        "text_no", F.monotonically_increasing_id()
    )
    occurrences = materialize(
        indexed_texts.selectExpr("text_no", "weight", "explode(terms) AS term")
    )

    noise_sql = f"{INITIAL_PERTURBATION}D * xxhash64(term, {seed}, topic) / pow(2, 63)"
    scored_terms = occurrences.withColumn(
        "evidence",
        F.expr(f"transform(sequence(1, {num_topics}), topic -> {noise_sql})"),
    )
    for _ in range(TRAINING_STEPS):
        counts = materialize(_expected_term_counts(scored_terms, num_topics))
        log_likelihoods = _with_log_likelihoods(counts, num_topics)
        scored_terms = lookup_join(occurrences, log_likelihoods.drop("counts"), "term")
    vocabulary = log_likelihoods.filter(~F.col("term").startswith("#"))
    return TopicModel(vocabulary.drop("counts"), _get_top_terms(vocabulary, num_topics))


def _expected_term_counts(scored_terms: DataFrame, num_topics: int) -> DataFrame:
    """Compute each text's posterior topic probabilities and sum them per term, scaled by the text's weight."""
    texts = scored_terms.groupBy("text_no", "weight").agg(
        _sum_per_topic("evidence[{}]", num_topics).alias("totals"),
        F.collect_list("term").alias("terms"),
    )
    odds = F.expr("transform(totals, total -> exp(total - array_max(totals)))")
    scale = F.expr("weight / aggregate(odds, 0D, (total, each) -> total + each)")
    posteriors = (
        texts.withColumn("odds", odds)
        .withColumn("scale", scale)
        .withColumn("term", F.explode("terms"))
    )
    return posteriors.groupBy("term").agg(
        _sum_per_topic("scale * odds[{}]", num_topics).alias("counts")
    )


def _with_log_likelihoods(counts: DataFrame, num_topics: int) -> DataFrame:
    totals = counts.agg(
        _sum_per_topic(f"counts[{{}}] + {SMOOTHING}", num_topics)
    ).first()[0]
    log_probs = F.zip_with(
        "counts",
        constant(totals, "array<double>"),
        lambda n, total: F.log((n + SMOOTHING) / total),
    )
    return counts.withColumn("evidence", log_probs)


def _get_top_terms(terms: DataFrame, num_topics: int) -> list[str]:
    total_sql = "aggregate(counts, 0D, (total, each) -> total + each)"
    by_topic = terms.selectExpr(
        "term", "counts", "posexplode(evidence) AS (topic, own)"
    ).filter("counts[topic] >= 0.5")
    scored = by_topic.withColumn(
        "relevance", F.expr(f"round(own - {COMMON_WORD_DISCOUNT} * ln({total_sql}), 6)")
    )
    top_terms = top_per_group(
        scored, ["topic"], [F.desc("relevance"), "term"], TOP_TERMS_PER_TOPIC
    )
    rows = sorted(top_terms.select("topic", "place", "term").collect())
    return [
        ", ".join(row.term for row in rows if row.topic == topic)
        for topic in range(num_topics)
    ]
