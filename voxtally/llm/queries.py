"""Queries that run each corpus operator over a full table in a data directory, called as ``query(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.errors import MissingInputError
from voxtally.llm import quality_rules, warc
from voxtally.llm.boilerplate import extract_main_text
from voxtally.llm.corpus import in_first_fold, text_or_empty
from voxtally.llm.decontamination import flag_contaminated
from voxtally.llm.jaccard_join import similarity_groups
from voxtally.llm.mixing import SourceMix
from voxtally.llm.substring_dedup import remove_duplicate_spans
from voxtally.llm.suffix_tree import SuffixTree
from voxtally.llm.token_counts import count_tokens
from voxtally.llm.toxicity import ToxicityModel
from voxtally.operators.joins import lookup_join
from voxtally.operators.partitions import ensure_parallelism
from voxtally.sources.scratch import materialize, materialize_result, scratch_path
from voxtally.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table from ``data_dir``."""
    return ensure_parallelism(
        read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), "page_id"
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out one of five folds."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~in_first_fold(TOXICITY_FOLDS)
    )
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with round-robin source weights 5, 2, 1."""
    return SourceMix(read_documents(spark, data_dir), SOURCE_WEIGHTS).report()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, along with its length."""
    texts = extract_main_text(read_pages(spark, data_dir))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_repeated"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 2,048-token context window.

    ``tokenizer_dir`` is a local directory and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise MissingInputError(
            f"Name the folder of {TOKENIZER_FILE}, or set TOKENIZER_DIR"
        )
    tokenizer_uri = f"file:{Path(resolved_dir, TOKENIZER_FILE).absolute()}"
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_uri, by_word=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark passage."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC and summarize each record read back. Revisits use their response's payload size."""

    def write_and_read_back() -> DataFrame:
        archive_dir = scratch_path(spark, "archive")
        id_headers = [warc.PAGE_ID, warc.REFERS_TO_PAGE]
        warc.archive_pages(read_pages(spark, data_dir), archive_dir)
        responses = warc.read_warc(
            spark, archive_dir, "record_type = 'response'", id_headers
        ).selectExpr(
            "bigint(page_id) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
        )
        revisits = warc.read_warc(
            spark, archive_dir, "record_type = 'revisit'", id_headers, payloads=False
        ).selectExpr(
            "bigint(page_id) AS page_id",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
            "record_type",
            "bigint(refers_to_page_id) AS refers_to",
        )
        responses = materialize(responses)
        payload_sizes = responses.select("payload_digest", "payload_bytes").distinct()
        resolved_revisits = lookup_join(
            materialize(revisits), payload_sizes, "payload_digest"
        )
        return responses.unionByName(resolved_revisits, allowMissingColumns=True)

    return materialize_result(spark, write_and_read_back)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, toxic sentence count and first toxic sentence."""
    scores = fit_toxicity_model(spark, data_dir).score(read_documents(spark, data_dir))
    return scores.withColumn("held_out", in_first_fold(TOXICITY_FOLDS)).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(offences) AS n_offences",
        "get(offences, 0).text AS first_offence",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the corpus."""
    scores = SuffixTree().score(
        read_documents(spark, data_dir), ~in_first_fold(LANGUAGE_MODEL_FOLDS)
    )
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its degree in the similarity graph."""
    return similarity_groups(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document duplicates from earlier ones, and a digest of the remaining words."""
    deduplicated = remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(F.col("row.text")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    metrics = materialize(
        quality_rules.compute_quality_metrics(read_documents(spark, data_dir))
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_table(spark, data_dir, "labels")
    )
    return quality_rules.apply_cutoffs(metrics, cutoffs).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )
