"""Quality filters with statistically calibrated cutoffs, implemented with native DataFrame operations.

Each rule defines a *signal* from 0 to 1, where higher means lower quality. Cutoffs are calibrated per stratum on
labelled documents, following "Learn then Test" (Angelopoulos et al., 2021): a cutoff is certified if an exact
binomial test bounds its false rejection rate. Stricter cutoffs reject supersets, so each rule's cutoffs form a
single fixed-sequence test. A Bonferroni correction is applied across rules and strata.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.basics import prevent_filter_pushdown
from voxtally.llm.corpus import (
    WORD_PATTERN,
    null_safe_key,
    text_or_empty,
    split_into_words,
)
from voxtally.operators.joins import lookup_join
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import require_columns

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Each rule's signal, as a SQL expression over the output of ``compute_quality_metrics``.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "shouting": "try_divide(n_capitals, word_chars)",
    "repetition": "greatest(try_divide(n_dup_lines, n_lines), try_divide(n_repeat_words, n_words))",
}
# Candidate cutoffs are multiples of 1 / NUM_BINS, fixed independently of the labels.
NUM_BINS = 1000


def compute_quality_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, ``stratum`` and the text metrics used by the quality rules.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by repeated 5-grams.
    ``base_failed`` flags texts that are too short or too repetitive to use.

    Null and empty texts get zero counts and fail. Texts are processed in O(n log n) without truncation. Duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    require_columns(docs, ["doc_id", "text", stratum_col])
    texts = docs.select(
        "doc_id", F.col(stratum_col).alias("stratum"), text_or_empty().alias("text")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = texts.withColumn(
        "words", prevent_filter_pushdown(split_into_words())
    ).withColumn("lines", prevent_filter_pushdown(lines))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
    }
    counts_struct = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    metrics = _with_repeat_starts(tokenized).select(
        "doc_id", "stratum", F.inline(F.array(counts_struct))
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", F.expr(base_failed_sql))


def _with_repeat_starts(tokenized: DataFrame) -> DataFrame:
    """Add ``starts``, the ascending offsets of repeated n-grams. Texts without a duplicate hash skip the sort."""
    starts_sql = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    ngram_sql = ", ".join(f"words[at + {offset}]" for offset in range(REPEAT_WINDOW))
    sorted_ngrams_sql = f"""CASE
        WHEN size(words) <= {REPEAT_WINDOW} THEN array()
        WHEN size(array_distinct(transform({starts_sql}, at -> xxhash64({ngram_sql})))) > size(words) - {REPEAT_WINDOW}
            THEN array()
        ELSE sort_array(transform({starts_sql}, at -> struct(concat_ws(' ', {ngram_sql}) AS text, at)))
    END"""
    repeat_starts_sql = """sort_array(
        filter(windows, (window, i) -> window.text IN (get(windows, i - 1).text, get(windows, i + 1).text)).at
    )"""
    with_ngrams = tokenized.withColumn(
        "windows", prevent_filter_pushdown(F.expr(sorted_ngrams_sql))
    )
    return with_ngrams.withColumn(
        "starts", prevent_filter_pushdown(F.expr(repeat_starts_sql))
    )


def _count_covered_words() -> Column:
    """Count the words covered by repeated n-grams, without double-counting overlaps."""
    span_lengths = F.expr(
        f"transform(starts, (at, i) -> least(get(starts, i + 1) - at, {REPEAT_WINDOW}))"
    )
    return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)


def _bin_signal(signal: str) -> Column:
    return F.ceil(
        F.least(F.greatest(F.expr(signal), F.lit(0.0)), F.lit(1.0)) * NUM_BINS
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
) -> DataFrame:
    """Return a ``cutoff`` per ``stratum`` and ``rule``, with label counts ``n_good``, ``good_lost`` and ``bad_caught``.

    At the given ``confidence``, simultaneously for all strata, the combined rules reject at most a fraction
    ``max_false_rejection`` of the good documents that pass the base rule. This assumes the labelled documents are
    a random holdout that was not used to choose the signals. The certified cutoff with the fewest holdout errors
    is selected, with ties going to the most lenient. A rule gets no cutoff if there are too few labels to certify
    one, or if no certified cutoff rejects more bad documents than good ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values are ignored, and a
    document with conflicting labels is treated as good.
    """
    require_columns(labels, ["doc_id", "quality"], "the labels")
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    bin_by_rule = F.create_map(
        *(
            arg
            for rule, signal in rules.items()
            for arg in (F.lit(rule), _bin_signal(signal))
        )
    )
    holdout = metrics.filter("NOT base_failed").join(doc_labels, "doc_id")
    signals = holdout.select(
        "stratum", "good", F.explode(bin_by_rule).alias("rule", "step")
    )
    by_bin = signals.groupBy("stratum", "rule", "step")
    histogram = materialize(
        by_bin.agg(
            F.expr("count_if(good) AS good"), F.expr("count_if(NOT good) AS bad")
        )
    )
    num_tests = max(histogram.select("stratum", "rule").distinct().count(), 1)

    desc_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    # The midpoint to the next lower observed bin gives the same holdout results and generalizes better.
    cutoff = (
        F.floor((F.col("step") + F.lead("step", default=-1).over(desc_window)) / 2)
        / NUM_BINS
    )
    good_rejected = F.sum("good").over(desc_window)
    bad_rejected = F.sum("bad").over(desc_window)
    candidate = F.struct(
        (bad_rejected - good_rejected).alias("benefit"),
        cutoff.alias("cutoff"),
        good_rejected.alias("good_lost"),
    )
    by_rule = histogram.withColumn("option", candidate).groupBy("stratum", "rule")
    candidates = by_rule.agg(
        F.sum("good").alias("n_good"), F.collect_list("option").alias("options")
    )
    max_rejections = allowed_rejections(
        F.col("n_good"), max_false_rejection / len(rules), (1 - confidence) / num_tests
    )
    best_sql = "array_max(filter(options, option -> option.good_lost <= allowed AND option.benefit > 0)) AS best"
    selected = (
        candidates.withColumn("allowed", prevent_filter_pushdown(max_rejections))
        .selectExpr("*", best_sql)
        .filter("best IS NOT NULL")
    )
    return selected.selectExpr(
        "stratum",
        "rule",
        "best.cutoff",
        "n_good",
        "best.good_lost",
        "best.benefit + best.good_lost AS bad_caught",
    )


def allowed_rejections(trials: Column, rate: float, significance: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if there is none.

    The exact binomial CDF is accumulated in log space.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_max = F.greatest(acc["term"], acc["total"])
        log_cdf = log_max + F.log(
            F.exp(acc["term"] - log_max) + F.exp(acc["total"] - log_max)
        )
        next_log_pmf = acc["term"] + F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        allowed = F.when(log_cdf <= math.log(significance), k).otherwise(acc["allowed"])
        return F.struct(
            next_log_pmf.alias("term"), log_cdf.alias("total"), allowed.alias("allowed")
        )

    sentinel = F.lit(-1).cast("long").alias("allowed")
    initial = F.struct(
        (trials * math.log1p(-rate)).alias("term"),
        F.lit(-math.inf).alias("total"),
        sentinel,
    )
    return F.aggregate(F.sequence(F.lit(0), F.floor(trials * rate)), initial, add_term)[
        "allowed"
    ]


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add ``failed_rules`` (the rules whose signal exceeds the stratum's cutoff) and a ``kept`` flag.

    Null is treated as its own stratum. Only the base rule applies to strata without cutoffs.
    """
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    stratum_cutoffs = cutoffs.groupBy(null_safe_key("stratum").alias("key")).agg(
        cutoff_map
    )
    joined = lookup_join(
        metrics.withColumn("key", null_safe_key("stratum")), stratum_cutoffs, "key"
    )
    violations = (
        F.when(_bin_signal(signal) / NUM_BINS > F.col("cutoffs")[rule], rule)
        for rule, signal in rules.items()
    )
    flagged = joined.withColumn("failed_rules", F.array_compact(F.array(*violations)))
    return flagged.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    ).drop("key", "cutoffs")
