"""Tests for company name cleaning, ID assignment and ID stability across runs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.comparison import assert_same_rows, collect_rows, table
from tests.folders import make_response, write_data_folder
from voxtally.errors import MissingColumnsError
from voxtally.operators.companies import (
    add_sector_name,
    attach_company_ids,
    build_company_dimension,
    clean_company_names,
    normalize_names,
    assign_company_ids,
)
from voxtally.operators.registry import merge_into_registry
from voxtally.plans.cleaning import company_sector_names
from voxtally.sources.stores import SnapshotTable
from voxtally.sources.tables import ALIASES, get_table_schema

RESPONSES_SCHEMA = "row_no bigint, comp_inte_with string, sect string"


def test_aliases_match_whole_names_and_are_not_chained(spark):
    aliases_df = table(
        spark,
        "alias_name string, canonical_name string",
        [("OLD", "ALDER"), ("ALDER", "ALDER BANK")],
    )
    names_df = table(
        spark,
        "comp_inte_with string",
        zip([" alder ", "old", "alder  inn", None, "\xa0"]),
    )
    assert_same_rows(
        clean_company_names(names_df, aliases_df),
        zip(["ALDER BANK", "ALDER", "ALDER INN"]),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("aß é\t\n\xa0\x1c\x85,İ", max_size=8), min_size=20, max_size=40)
)
def test_normalization_matches_python_and_is_idempotent(spark, names):
    normalized_df = normalize_names(table(spark, "comp_inte_with string", zip(names)))
    expected = [(" ".join(name.upper().split()),) for name in names if name.strip()]
    assert (
        collect_rows(normalized_df)
        == collect_rows(normalize_names(normalized_df))
        == expected
    )


def test_company_keeps_first_sector_even_if_null(spark):
    responses_df = table(
        spark,
        RESPONSES_SCHEMA,
        [(2, "B", "2"), (1, "B", None), (3, "A", "1.0"), (4, "C", "999")],
    )
    assert_same_rows(
        add_sector_name(build_company_dimension(responses_df)),
        [
            ("COMP_00001", "A", 1, "BANKING"),
            ("COMP_00002", "B", None, None),
            ("COMP_00003", "C", 999, None),
        ],
    )


def test_ids_are_dense_across_partitions_and_not_truncated(large_spark):
    names_df = large_spark.range(200_004).selectExpr(
        "id DIV 2 + 1 AS rank", "format_string('%07d', id DIV 2) AS name"
    )
    with_ids_df = assign_company_ids(names_df, "name")
    assert with_ids_df.filter("bigint(substr(company_id, 6)) <> rank").count() == 0
    assert (
        with_ids_df.filter("company_id IN ('COMP_00001', 'COMP_100002')").count() == 4
    )


def test_unknown_company_fails_even_when_the_id_is_not_used(spark):
    companies_df = table(
        spark, "company_id string, comp_inte_with string", [("COMP_00001", "A")]
    )
    with_ids_df = attach_company_ids(
        table(spark, RESPONSES_SCHEMA, [(1, "A", "1"), (2, "B", "1")]), companies_df
    )
    with pytest.raises(
        PySparkException, match="No company_id found for comp_inte_with 'B'"
    ):
        with_ids_df.count()


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        build_company_dimension(table(spark, "row_no bigint", []))
    assert exc_info.value.columns == ["comp_inte_with", "sect"]


def test_strict_mode_fails_on_fractional_sector_and_preserves_existing_output(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path / "data", survey_responses=[make_response(1, sect="1.5")]
    )
    lenient_rows = collect_rows(company_sector_names(spark, data_dir, tmp_path))
    with pytest.raises(PySparkException, match="Fractional sector code"):
        company_sector_names(spark, data_dir, tmp_path, strict=True)
    assert lenient_rows == [("COMP_00001", "ALDER BANK", None, None)]
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/company_sector_names"))
        == lenient_rows
    )


def test_registry_never_changes_deletes_or_reuses_ids(spark, tmp_path):
    registry = SnapshotTable(spark, str(tmp_path))
    lookup_rows = [
        ("COMP_00002", "m"),
        ("COMP_9", "M"),
        ("COMP_00002", "Z"),
        ("TBD", "Q"),
    ]
    lookup_df = table(spark, "company_id string, company_name string", lookup_rows)

    def merge(*names: str):
        return merge_into_registry(
            registry, table(spark, "company_name string", zip(names)), lookup_df
        )

    assert_same_rows(merge("M"), [("M", "COMP_00002", 1, "kept")])
    assert_same_rows(
        merge("Z", "Z"),
        [("M", "COMP_00002", 0, "dormant"), ("Z", "COMP_00010", 2, "new")],
    )
    assert_same_rows(
        merge("A", "Z"),
        [
            ("A", "COMP_00011", 1, "new"),
            ("M", "COMP_00002", 0, "dormant"),
            ("Z", "COMP_00010", 1, "kept"),
        ],
    )


def test_registry_preserves_ids_longer_than_lookup_format_allows(spark, tmp_path):
    registry = SnapshotTable(spark, str(tmp_path))
    lookup_df = table(
        spark, "company_id string, company_name string", [("COMP_" + "9" * 15, "M")]
    )
    for names in (["Z"], ["A", "Z"]):
        merged_df = merge_into_registry(
            registry, table(spark, "company_name string", zip(names)), lookup_df
        )
    assert ("Z", f"COMP_{10**15}", 1, "kept") in collect_rows(merged_df)


def test_repeated_aliases_are_deduplicated_and_conflicting_aliases_fail(spark):
    names_df = table(spark, "comp_inte_with string", [("aldr",)])
    alias_rows = [("ALDR", "ALDER")] * 2
    assert collect_rows(
        clean_company_names(
            names_df, table(spark, get_table_schema(ALIASES), alias_rows)
        )
    ) == [("ALDER",)]
    with pytest.raises(Exception, match="'ALDR' stands for both 'ALDER' and 'ELDER'"):
        clean_company_names(
            names_df,
            table(spark, get_table_schema(ALIASES), [*alias_rows, ("ALDR", "ELDER")]),
        ).collect()
