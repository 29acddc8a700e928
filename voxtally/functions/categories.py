"""Map survey answers to categories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtally.functions.basics import ColumnOrName, as_column, constant
from voxtally.functions.text import collapsed, trimmed
from voxtally.questionnaire import (
    AGE_CATEGORIES,
    INCOME_CATEGORIES,
    SECTOR_NAMES,
    UNKNOWN,
)

PROMOTER, PASSIVE, DETRACTOR = NPS_CATEGORIES = ("promoter", "passive", "detractor")
MIN_PROMOTER_SCORE = 9
MIN_PASSIVE_SCORE = 7
DEFAULT_RECOMMENDATION = 7.0

NEGATIVE, NEUTRAL, POSITIVE = SENTIMENTS = ("NEGATIVE", "NEUTRAL", "POSITIVE")

# Maps the class labels used by models and annotators to canonical sentiments.
SENTIMENT_LABELS = {
    "LABEL_0": NEGATIVE,
    "negative": NEGATIVE,
    "LABEL_1": NEUTRAL,
    "neutral": NEUTRAL,
    "LABEL_2": POSITIVE,
    "positive": POSITIVE,
}


def recode(
    value: ColumnOrName, mapping: Mapping[str, str] | Mapping[int, str]
) -> Column:
    """Look up a value in a small mapping, returning null for unmapped values."""
    return F.try_element_at(
        constant(dict(mapping), "map<string,string>"), as_column(value).cast("string")
    )


def _normalize_range_label(answer: ColumnOrName) -> Column:
    return F.replace(collapsed(answer), F.lit("\N{EN DASH}"), F.lit("-"))


def age_category(
    answer: ColumnOrName, bands: Mapping[str, str] = AGE_CATEGORIES
) -> Column:
    """Map an age band such as ``18-24`` or ``18 - 24`` to its life stage, or null if unmapped."""
    spaced_bands = {
        band.replace("-", " - "): category for band, category in bands.items()
    }
    return recode(_normalize_range_label(answer), {**spaced_bands, **bands})


def income_category(
    answer: ColumnOrName, bands: Mapping[str, str] = INCOME_CATEGORIES
) -> Column:
    """Map an income band to its socioeconomic category, or ``Unknown`` if null or unmapped."""
    return F.coalesce(recode(_normalize_range_label(answer), bands), F.lit(UNKNOWN))


def sector_name(code: ColumnOrName, names: Mapping[int, str] = SECTOR_NAMES) -> Column:
    """Map an integer sector code to its name, or null if unmapped."""
    return recode(code, names)


def sentiment_of_label(label: ColumnOrName) -> Column:
    """Map a class label to its sentiment, or null if unmapped."""
    return recode(label, SENTIMENT_LABELS)


def _extract_first_number(answer: ColumnOrName) -> Column:
    return F.regexp_extract(answer, r"-?[0-9]+(?:\.[0-9]+)?", 0).cast("double")


def _select_by_answer_type(
    answer: ColumnOrName, *, number: Column, label: Column, neither: Column
) -> Column:
    """Branch on whether a likely-to-recommend answer contains a number, is an NPS category label, or neither."""
    return (
        F.when(as_column(answer).rlike("[0-9]"), number)
        .when(F.lower(trimmed(answer)).isin(*NPS_CATEGORIES), label)
        .otherwise(neither)
    )


def _categorize_nps_score(score: Column) -> Column:
    return (
        F.when(score < MIN_PASSIVE_SCORE, DETRACTOR)
        .when(score < MIN_PROMOTER_SCORE, PASSIVE)
        .otherwise(PROMOTER)
    )


def recommendation_basis(answer: ColumnOrName) -> Column:
    """Return the source of an answer's NPS category: a ``number``, a ``label`` or the ``default`` score."""
    return _select_by_answer_type(
        answer, number=F.lit("number"), label=F.lit("label"), neither=F.lit("default")
    )


def recommendation_score(
    answer: ColumnOrName, default: float = DEFAULT_RECOMMENDATION
) -> Column:
    """Return the first number in the answer, null for a category label, or ``default`` otherwise."""
    return _select_by_answer_type(
        answer,
        number=_extract_first_number(answer),
        label=F.lit(None),
        neither=F.lit(default),
    )


def nps_category(
    answer: ColumnOrName, default: float | None = DEFAULT_RECOMMENDATION
) -> Column:
    """Classify an answer as ``promoter`` (>= 9), ``passive`` (>= 7) or ``detractor``, keeping explicit labels.

    Answers with neither a number nor a label use the ``default`` score. Pass None to return null for them.
    """
    return _select_by_answer_type(
        answer,
        number=_categorize_nps_score(_extract_first_number(answer)),
        label=F.lower(trimmed(answer)),
        neither=(
            F.lit(None) if default is None else _categorize_nps_score(F.lit(default))
        ),
    )
