"""Tests for column expressions against hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows, table
from voxtally.functions import categories, numbers, text
from voxtally.functions.basics import truncate_to_hour

EXAMPLES = {
    text.trimmed: {"\xa0 a  b\x1f\n": "a  b", "\x85": "", "\x01a": "\x01a", None: None},
    text.collapsed: {
        " a b ": "a b",
        "a \t\xa0b\n\nc": "a b c",
        "\N{EM SPACE}": "",
        "a  b": "a b",
    },
    text.has_text: {
        "a": True,
        " \xa0\x1c": False,
        "": False,
        "\N{ZERO WIDTH SPACE}": True,
        None: None,
    },
    text.normalized_name: {
        "  xYz  ": "XYZ",
        "straße\n café": "STRASSE CAFÉ",
        "na": "NA",
    },
    text.words: {"Don't, CAFÉ 2go!": ["don", "t", "café", "go"], "...": [], None: None},
    text.null_if_missing: {
        "N/A": None,
        "": None,
        "None": None,
        "none": "none",
        " NA": " NA",
    },
    numbers.to_number: {
        **{"5": 5, "05": 5, "5.": 5, ".5": 0.5, "+4": 4, "1e0": 1, "\xa0-3.5\n": -3.5},
        **dict.fromkeys(
            [
                "5d",
                "4,5",
                "1_0",
                "6/7",
                "NaN",
                "Infinity",
                "1e999",
                "0x5",
                "５",
                "",
                " ",
                ".",
                None,
            ]
        ),
    },
    numbers.to_whole_number: {
        **{
            "632": 632,
            "1.0": 1,
            " 2": 2,
            "1e3": 1000,
            "20e-1": 2,
            "-0.0": 0,
            "0e99999999999": 0,
        },
        **{
            "9007199254740993.0": 2**53 + 1,
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808": -(2**63),
        },
        **dict.fromkeys(
            [
                "1.5",
                "9223372036854775808",
                "1e-999999999",
                "1e999999999",
                "1." + "0" * 40 + "1",
                "x",
            ]
        ),
        **dict.fromkeys(["1.000000000000000001", "", None]),
    },
    numbers.cell_type_rank: {
        None: 0,
        " -7 ": 1,
        "5.0": 2,
        "9" * 20: 2,
        "five": 3,
        " ": 3,
    },
    categories.nps_category: {
        **dict.fromkeys(
            ["10", "9", "11", "9 - Very likely", " Promoter ", ".9"], "promoter"
        ),
        **dict.fromkeys(
            ["8", "7", "8.99", "maybe", "promoters", "９", None], "passive"
        ),
        **dict.fromkeys(
            ["3", "6.9", "-1", "0-10", "1e1", "score-9", "DETRACTOR"], "detractor"
        ),
    },
    categories.recommendation_score: {
        "9/10": 9,
        "score-9": -9,
        "passive": None,
        "Yes": 7,
        None: 7,
    },
    categories.recommendation_basis: {
        "about 8": "number",
        " Passive": "label",
        "": "default",
        None: "default",
    },
    categories.age_category: {
        **dict.fromkeys(["18-24", "18 – 24", " 18\xa0 -  24"], "Young Adults"),
        **dict.fromkeys(["18 -24", "18—24", "below 18", "27", None]),
        "60+": "Seniors",
    },
    categories.income_category: {
        **dict.fromkeys(["Above N1m", "N500,000  – N1m "], "High Income"),
        **dict.fromkeys(["N20,000-N30,000", "above n1m", None], "Unknown"),
    },
    categories.sentiment_of_label: {
        "LABEL_0": "NEGATIVE",
        "positive": "POSITIVE",
        "Positive": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    input_df = table(session, "cell string", zip(EXAMPLES[function])).coalesce(1)
    assert (
        dict(collect_rows(input_df.select("cell", function("cell"))))
        == EXAMPLES[function]
    )


def test_unparseable_recommendation_uses_given_default(spark):
    unparseable = F.lit("maybe")
    result_df = spark.range(1).select(
        categories.nps_category(unparseable, 0),
        categories.nps_category(unparseable, None),
    )
    assert collect_rows(result_df) == [("detractor", None)]


def test_text_keys_are_unique_and_at_most_64_chars(spark):
    long_text_digest = (
        spark.range(1).select(text.text_key(F.lit("x" * 5000))).first()[0]
    )
    texts = ["", "x" * 63, "x" * 64, "x" * 5000, "x" * 5000 + "y", long_text_digest]
    keys = {
        key
        for (key,) in collect_rows(
            table(spark, "t string", zip(texts)).select(text.text_key("t"))
        )
    }
    assert len(keys) == len(texts)
    assert max(map(len, keys)) == 64


def test_truncate_to_hour_ignores_dst_gap_in_session_time_zone(spark):
    timestamps_df = table(
        spark, "at timestamp_ntz", [(datetime(2025, 3, 9, 2, 59, 59),), (None,)]
    )
    assert collect_rows(timestamps_df.select(truncate_to_hour("at"))) == [
        (datetime(2025, 3, 9, 2),),
        (None,),
    ]
