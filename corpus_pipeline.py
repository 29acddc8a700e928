"""Five-stage pipeline that turns raw documents into a training mix. Part of ``voxtally.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory containing the labels and benchmark tables. All stages accept an empty DataFrame, process texts of any
length without truncation, and pass extra columns through regardless of their names.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voxtally.llm.decontamination import drop_contaminated
from voxtally.llm.jaccard_join import drop_near_duplicates
from voxtally.llm.mixing import SourceMix
from voxtally.llm.queries import SOURCE_WEIGHTS, fit_toxicity_model, read_documents
from voxtally.llm.substring_dedup import deduplicate_substrings
from voxtally.sources.scratch import materialize_result
from voxtally.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Rows that share an ID are kept or dropped together.
    """
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, and deduplicate identical rows.

    Rows with a null ID or empty text are kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also appear in a document with a smaller ID.

    A document is dropped only if all of its words are removed.
    """
    return deduplicate_substrings(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark.

    Null and empty texts are kept. Rows that share an ID are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, treating null as its own source.

    Each document appears up to three times, with its copies numbered in ``copy_no``.
    """
    return SourceMix(docs, SOURCE_WEIGHTS).documents()


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, run_stages)
