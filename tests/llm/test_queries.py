"""Tests for the predefined queries and the corpus pipeline, on the typical dataset and on edge-case rows."""

import html
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from voxtally.llm import queries, stated_results
from voxtally.sources.scratch import materialize


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archive_round_trip, stated_results.ARCHIVE_ROUND_TRIP_SQL),
        (queries.near_copy_groups, stated_results.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, stated_results.REPEATED_PASSAGES_SQL),
    ],
    ids=["archive", "near copies", "passages"],
)
def test_query_matches_reference_sql(spark, typical_data, query, statement):
    assert_matches_sql(query(spark, typical_data), statement, typical_data)


def test_main_text_matches_article_content(spark, typical_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = run_sql("SELECT page_id, url, html FROM pages", typical_data).fetchall()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(
        queries.page_main_texts(spark, typical_data).drop("n_repeated"), expected
    )


def test_toxicity_generalises_to_held_out_documents(spark, typical_data):
    labels = dict(run_sql("SELECT doc_id, toxic FROM labels", typical_data).fetchall())
    held_out = collect_rows(
        queries.toxicity_scores(spark, typical_data)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    correct = [
        labels[doc_id] == predicted
        for doc_id, predicted in held_out
        if doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, typical_data
):
    held_out = queries.language_model_scores(spark, typical_data).filter("held_out")
    assert held_out.selectExpr("avg(int(score > base_score))").first()[0] > 0.8


def test_quality_rules_reject_low_quality_documents_that_pass_base_rule(
    spark, typical_data
):
    labels = dict(
        run_sql("SELECT doc_id, quality FROM labels", typical_data).fetchall()
    )
    results = collect_rows(
        queries.quality_verdicts(spark, typical_data)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    confusion = Counter(
        (labels[doc_id], is_kept) for doc_id, is_kept in results if doc_id in labels
    )
    assert (
        confusion[0, False] > confusion[0, True]
        and confusion[1, False] <= 0.02 * confusion[1, True]
    )


def test_each_stage_removes_only_its_injected_document(spark, typical_data):
    rng = random.Random(0)
    base_text, second_text, third_text, long_text = (
        " ".join(generate_words(rng, length)) for length in (200, 150, 150, 50_000)
    )
    [(item,)] = run_sql("SELECT min(text) FROM benchmark", typical_data).fetchall()
    passage = " ".join(base_text.split()[40:100])
    # The toxic text is synthetic test data.
    injected = {
        20: "You worthless idiot, you stupid clown.",
        21: f"{base_text} again",
        22: passage,
        23: f"{third_text} {item}",
    }
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS[:4]),
        (10, base_text),
        (11, long_text),
        (None, "no ID"),
        (12, "no source", None, None),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                (10, base_text),
                (13, f"{passage} {second_text}"),
                *injected.items(),
            ],
        )
    )
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, injected):
        result_df = materialize(stage(spark, docs, typical_data))
        assert result_df.dtypes == docs.dtypes
        assert collect_rows(
            docs.select("doc_id").subtract(result_df.select("doc_id"))
        ) == [(dropped_id,)]
        docs = result_df
    assert_same_rows(
        docs.select("doc_id", "text"),
        [*(row[:2] for row in clean_rows), (13, second_text)],
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs, typical_data)
    assert (
        mixed_df.columns == [*docs.columns, "copy_no"]
        and mixed_df.filter("doc_id = 12").count() == 3
    )


def test_stages_accept_an_empty_table(spark, typical_data):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), typical_data).count() == 0


def test_full_pipeline_outputs_at_most_three_copies_per_document(spark, typical_data):
    mixed_rows = collect_rows(
        corpus_pipeline.run(spark, typical_data).select(
            "doc_id", "copy_no", "text", "n_chars"
        )
    )
    assert len({row[:2] for row in mixed_rows}) == len(mixed_rows) > 300
    # The weights of the 20 similarly sized sources sum to 55, so the highest-weighted sources are upsampled about
    # 1.8x and need no third copy.
    assert {1, 2} <= {row[1] for row in mixed_rows} <= {1, 2, 3}
    assert all(len(text) == n_chars for *_, text, n_chars in mixed_rows)
