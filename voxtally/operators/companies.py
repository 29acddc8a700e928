"""Normalize free-text company names and build the company dimension table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import ColumnOrName
from voxtally.functions.categories import recode, sector_name
from voxtally.functions.numbers import to_number
from voxtally.functions.text import has_text, normalized_name
from voxtally.operators.answers import coerce_integer
from voxtally.operators.joins import fits_broadcast, lookup_join, require_match
from voxtally.operators.ranking import first_per_key, with_dense_rank
from voxtally.questionnaire import (
    COMPANIES_USED,
    COMPANY,
    ROW_NO,
    SECTOR_CODE,
    SECTOR_NAMES,
)
from voxtally.sources.tables import require_columns

ID_PREFIX = "COMP_"
# Map literal lookups are linear scans, so larger alias tables are joined instead.
MAX_INLINE_ALIASES = 256


def normalize_names(df: DataFrame, column: str = COMPANY) -> DataFrame:
    """Drop rows with a null or blank name, then uppercase the remaining names and collapse whitespace."""
    require_columns(df, [column])
    return df.filter(has_text(column)).withColumn(column, normalized_name(column))


def deduplicate_aliases(aliases: DataFrame) -> DataFrame:
    """Deduplicate by ``alias_name``. Fails the job if an alias maps to more than one canonical name."""
    require_columns(aliases, ["alias_name", "canonical_name"], "the aliases")
    # Coalesce a small table to one partition to avoid a shuffle.
    by_alias = (aliases.coalesce(1) if fits_broadcast(aliases) else aliases).groupBy(
        "alias_name"
    )
    min_name = F.min("canonical_name")
    max_name = F.max("canonical_name")
    conflict = F.raise_error(
        F.format_string(
            "Alias '%s' stands for both '%s' and '%s'", "alias_name", min_name, max_name
        )
    )
    return by_alias.agg(
        F.when(min_name != max_name, conflict)
        .otherwise(min_name)
        .alias("canonical_name")
    )


def apply_aliases(
    df: DataFrame, aliases: DataFrame, column: str = COMPANY, flag: str | None = None
) -> DataFrame:
    """Replace each name that matches an ``alias_name`` with its ``canonical_name``. Alias chains are not followed.

    ``flag`` names an optional boolean column that indicates whether an alias was applied.
    """
    alias_lookup = deduplicate_aliases(aliases).toDF(column, "_canonical")
    replaced = lookup_join(df, alias_lookup, column).withColumn(
        column, F.coalesce("_canonical", column)
    )
    if flag:
        replaced = replaced.withColumn(flag, F.col("_canonical").isNotNull())
    return replaced.drop("_canonical")


def clean_company_names(
    df: DataFrame, aliases: DataFrame | None, column: str = COMPANY
) -> DataFrame:
    """Drop rows without a company name and convert the remaining names to their canonical form."""
    normalized = normalize_names(df, column)
    return normalized if aliases is None else apply_aliases(normalized, aliases, column)


def extract_company_mentions(responses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each response's cleaned ``main`` company and the sorted, distinct ``companies`` it mentions."""
    require_columns(responses, [ROW_NO, COMPANY, COMPANIES_USED])
    raw_names = F.concat(
        F.array(COMPANY), F.split(F.coalesce(COMPANIES_USED, F.lit("")), ";")
    )
    names = F.transform(F.filter(raw_names, has_text), normalized_name)
    name_lists = responses.select(
        ROW_NO, has_text(COMPANY).alias("has_main"), names.alias("names")
    )

    alias_lookup = deduplicate_aliases(aliases).dropna()
    if (
        fits_broadcast(alias_lookup)
        and len(rows := alias_lookup.take(MAX_INLINE_ALIASES + 1)) <= MAX_INLINE_ALIASES
    ):
        alias_map = dict(rows)
        canonical = F.transform(
            "names",
            lambda name: F.when(
                name.isin(*alias_map), recode(name, alias_map)
            ).otherwise(name),
        )
        return name_lists.withColumn("names", canonical).select(
            F.when(F.col("has_main"), F.get("names", 0)).alias("main"),
            F.sort_array(F.array_distinct("names")).alias("companies"),
        )
    mentions = name_lists.select(
        ROW_NO, "has_main", F.posexplode_outer("names").alias("position", "name")
    )
    per_response = apply_aliases(mentions, aliases, "name").groupBy(ROW_NO)
    return per_response.agg(
        F.max(
            F.when(F.col("has_main") & (F.col("position") == 0), F.col("name"))
        ).alias("main"),
        F.sort_array(F.collect_set("name")).alias("companies"),
    ).drop(ROW_NO)


def format_company_id(number: ColumnOrName) -> Column:
    """Format a number as a company ID, e.g. 42 as ``COMP_00042``. Numbers over five digits are not truncated."""
    return F.format_string(ID_PREFIX + "%05d", number)


def assign_company_ids(df: DataFrame, name_col: str = COMPANY) -> DataFrame:
    """Append ``company_id``, based on the name's dense rank, to a table with a few rows per company.

    These IDs are not stable keys: adding a name shifts every later ID. Use ``operators.registry`` for
    persistent IDs.
    """
    return with_dense_rank(df, [name_col], "company_id").withColumn(
        "company_id", format_company_id("company_id")
    )


def build_company_dimension(
    responses: DataFrame, order_by: str = ROW_NO, strict: bool = False
) -> DataFrame:
    """Return one row per cleaned company name, with an ID and the sector code from its first response.

    The sector code is null if the first response has no integer code. With ``strict``, a fractional
    code in that response fails the job.
    """
    require_columns(responses, [COMPANY, SECTOR_CODE, order_by])
    is_fractional = to_number(SECTOR_CODE) % 1 != 0
    flagged = responses.select(
        COMPANY, SECTOR_CODE, order_by, is_fractional.alias("_fractional")
    )
    first_responses = first_per_key(
        coerce_integer(flagged, SECTOR_CODE), COMPANY, order_by
    )
    if strict:
        message = F.format_string("Fractional sector code for company '%s'", COMPANY)
        first_responses = first_responses.filter(
            F.assert_true(~F.col("_fractional").eqNullSafe(True), message).isNull()
        )
    return assign_company_ids(first_responses.select(COMPANY, SECTOR_CODE)).select(
        "company_id", COMPANY, SECTOR_CODE
    )


def attach_company_ids(
    responses: DataFrame, companies: DataFrame, name_col: str = COMPANY
) -> DataFrame:
    """Append each response's ``company_id``. Fails the job if a name is missing from the company table."""
    require_columns(responses, [name_col])
    require_columns(companies, [name_col, "company_id"], "the company table")
    return require_match(
        lookup_join(responses, companies.select(name_col, "company_id"), name_col),
        "company_id",
        name_col,
    )


def add_sector_name(
    df: DataFrame, sector_names: Mapping[int, str] = SECTOR_NAMES
) -> DataFrame:
    """Cast the sector code to ``bigint`` and append ``sector_name``, null for unknown codes."""
    return coerce_integer(df, SECTOR_CODE).withColumn(
        "sector_name", sector_name(SECTOR_CODE, sector_names)
    )
