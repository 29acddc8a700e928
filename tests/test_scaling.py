"""Test the query plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows, table
from voxtally.jobs import JOBS
from voxtally.operators import cooccurrence, ranking
from voxtally.operators.answers import add_nps_category
from voxtally.operators.joins import lookup_join
from voxtally.operators.partitions import ensure_parallelism
from voxtally.operators.scores import net_promoter_scores, score_totals
from voxtally.plans.inputs import COMPANY_KEYS, read_keyed_responses
from voxtally.sources.scratch import materialize

# The JVM interprets methods above this size instead of JIT-compiling them, making a scan about three times slower.
HUGE_METHOD_LIMIT = 8000


def get_query_plan(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_nps_reads_three_columns_and_shuffles_once(spark, typical_data, capsys):
    plan = get_query_plan(
        net_promoter_scores(
            add_nps_category(read_keyed_responses(spark, typical_data)), COMPANY_KEYS
        ),
        capsys,
    )
    assert (
        "ReadSchema: struct<sect:string,comp_inte_with:string,like_to_reco:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(comp_inte_with)]" in plan
    assert plan.count("hashpartitioning(") == 1 and "partial_count" in plan


@pytest.mark.parametrize("columns", [["count_of_promoters"], ["*"]])
def test_scoring_codegen_stays_below_huge_method_limit(
    spark, typical_data, capsys, columns
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    totals_df = score_totals(read_keyed_responses(session, typical_data), *COMPANY_KEYS)
    generated_code = get_query_plan(
        totals_df.filter("sector IS NOT NULL").select(*columns), capsys, "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < HUGE_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    "name",
    [
        "null_counts",
        "numeric_coercion_report",
        "approx_column_profile",
        "sector_league_table",
        "cx_index_hierarchy",
        "attribute_priorities",
        "nps_by_demographics",
        "company_rolling_nps",
        "company_reach_and_loyalty",
        "repeated_response_ids",
        "daily_cleaning_losses",
        "comment_sentiment_lexicon",
    ],
)
def test_job_scans_responses_once_without_python_udfs_or_cross_joins(
    spark, typical_data, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, typical_data), capsys)
    assert plan.count("survey_responses.parquet") == 1
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, typical_data, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        JOBS["sector_league_table"](spark, typical_data), capsys
    )


def test_lookup_join_salts_hot_key_when_it_cannot_broadcast(large_spark):
    skewed_df = large_spark.range(48_000, numPartitions=48).selectExpr(
        "id", "IF(id % 4 > 0, 7, nullif(id, 0)) AS key"
    )
    lookup_df = large_spark.range(1, 30_000).selectExpr(
        "int(id) AS key", "-id AS value"
    )
    joined_df = lookup_join(skewed_df, lookup_df, "key")
    assert_same_rows(
        joined_df,
        collect_rows(
            skewed_df.join(lookup_df, "key", "left").select("id", "key", "value")
        ),
    )
    hot_key_partitions_df = (
        joined_df.select(F.spark_partition_id(), "key", "value")
        .filter("key = 7")
        .distinct()
    )
    assert hot_key_partitions_df.count() > 1


def test_ensure_parallelism_repartitions_only_tables_with_too_few_files(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(100_000 * num_cores).selectExpr("xxhash64(id) AS id")
    multi_file_df = materialize(df)
    single_file_df = materialize(df.coalesce(1))
    assert ensure_parallelism(multi_file_df, "id") is multi_file_df
    assert (ensure_parallelism(single_file_df, "id") is single_file_df) == (
        num_cores < 4
    )


def test_lexicon_sentiment_does_not_shuffle(spark, typical_data, capsys):
    assert "Exchange" not in get_query_plan(
        JOBS["comment_sentiment_lexicon"](spark, typical_data), capsys
    )


def test_ranking_shuffles_once_with_range_partitioning(
    large_spark, capsys, monkeypatch
):
    def assert_single_shuffle_and_materialize(df):
        assert re.findall(r"Exchange (\w+)", get_query_plan(df, capsys, "simple")) == [
            "rangepartitioning"
        ]
        return materialize(df)

    monkeypatch.setattr(ranking, "materialize", assert_single_shuffle_and_materialize)
    df = materialize(
        large_spark.range(60_000).selectExpr(
            "-id AS key", "id DIV 3 AS shared", "2 AS times"
        )
    )
    assert (
        ranking.with_dense_rank(df, ["shared"], "place")
        .filter("place = shared + 1")
        .count()
        == 60_000
    )
    running_count_df = ranking.with_running_count(df, ["key"], "times", "total")
    assert running_count_df.filter("total = 2 * (60000 + key)").count() == 60_000


def test_infrequent_items_are_pruned_before_pair_generation(spark, monkeypatch):
    captured_rows = []
    generate_pairs = cooccurrence._pairs_in_short_lists

    def generate_pairs_spy(df):
        captured_rows.extend(collect_rows(df.select("items")))
        return generate_pairs(df)

    monkeypatch.setattr(cooccurrence, "_pairs_in_short_lists", generate_pairs_spy)
    df = table(spark, "l array<string>", [(["a", "b", f"rare {i}"],) for i in range(3)])
    assert collect_rows(cooccurrence.frequent_pairs(df, "l", 3)) == [
        ("a", "b", 3, 3, 3)
    ]
    assert captured_rows == [(["a", "b"],)] * 3
