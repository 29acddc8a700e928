"""Validation rules for responses and account sign-ups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.categories import age_category, sector_name
from voxtally.functions.numbers import to_number_sql, to_whole_number
from voxtally.functions.text import has_text, trimmed
from voxtally.operators.answers import coerce_integer, drop_null_keys
from voxtally.operators.joins import lookup_join
from voxtally.operators.quality import ERROR, WARN, Check, failed_checks
from voxtally.questionnaire import (
    AGE,
    COMPANY,
    IMPORTANCE_MAX,
    IMPORTANCES,
    RATING_MAX,
    RESPONSE_ID,
    ROW_NO,
    SATISFACTIONS,
    SCALE_MAX_BY_COLUMN,
    SECTOR_CODE,
)
from voxtally.sources.tables import require_columns

EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z"
PLAUSIBLE_AGES = (0, 120)
SIGNUP_COLUMNS = ("user_id", "email", "age", "signed_up_at")


def _unanswered_or_on_scale(columns: Sequence[str], scale_max: int) -> Column:
    null_or_in_range = (
        f"cell IS NULL OR {to_number_sql('cell')} BETWEEN 1 AND {scale_max}"
    )
    return F.expr(f"forall(array({', '.join(columns)}), cell -> {null_or_in_range})")


def add_rule_violations(responses: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the validation rules that each response fails."""
    require_columns(
        responses,
        [ROW_NO, RESPONSE_ID, COMPANY, SECTOR_CODE, AGE, *SCALE_MAX_BY_COLUMN],
    )
    by_id = drop_null_keys(responses, RESPONSE_ID).groupBy(RESPONSE_ID)
    id_counts = by_id.agg(
        F.min(ROW_NO).alias("_first_row"), F.count("*").alias("times")
    )
    # Join only duplicate IDs so the lookup table stays small relative to the responses.
    joined = lookup_join(
        responses, id_counts.filter("times > 1").drop("times"), RESPONSE_ID
    )
    rules = [
        Check("no_id", F.isnotnull(RESPONSE_ID)),
        Check("repeated_id", F.coalesce("_first_row", ROW_NO) == F.col(ROW_NO)),
        Check("no_company", has_text(COMPANY)),
        Check("unknown_sector", sector_name(to_whole_number(SECTOR_CODE)).isNotNull()),
        Check("bad_rating", _unanswered_or_on_scale(SATISFACTIONS, RATING_MAX)),
        Check("bad_importance", _unanswered_or_on_scale(IMPORTANCES, IMPORTANCE_MAX)),
        Check("unmapped_age", F.isnull(AGE) | age_category(AGE).isNotNull()),
    ]
    return joined.withColumn("broken_rules", failed_checks(rules)).drop("_first_row")


def clean_signups(signups: DataFrame) -> DataFrame:
    """Trim and lowercase emails and cast ages to integers; blank or unparseable values become null."""
    require_columns(signups, SIGNUP_COLUMNS, "the sign-ups")
    email = F.when(has_text("email"), F.lower(trimmed("email")))
    return coerce_integer(signups.withColumn("email", email), "age").select(
        *SIGNUP_COLUMNS
    )


def signup_checks(
    email_pattern: str = EMAIL_PATTERN, age_range: tuple[int, int] = PLAUSIBLE_AGES
) -> list[Check]:
    """Return the checks for cleaned sign-ups. A null ID is an error, as the account is unusable; the rest warn."""
    return [
        Check("no_null_user_ids", F.isnotnull("user_id"), ERROR),
        Check("emails_are_valid", F.col("email").rlike(email_pattern), WARN),
        Check("age_values", F.col("age").between(*age_range), WARN),
    ]
