"""Adversarial test tables, far dirtier than production data. All values, including corrupted ones, are synthetic."""

import random
from datetime import datetime, timedelta

from voxtally.questionnaire import (
    AGE_CATEGORIES,
    CLOSED_QUESTIONS,
    HEADERS,
    IMPORTANCES,
    INCOME_CATEGORIES,
    SATISFACTIONS,
)

BLANKS = [None, "", " ", " ", "\t\n", "\x1c\u3000"]
EDGE_CASE_TEXTS = [
    *BLANKS,
    "N/A",
    "None",
    "na",
    " null",
    '"',
    '""',
    'a"b',
    "back\\slash\\",
    "x,y",
    "two\nlines",
    "cr\rcr\r",
    "crlf\r\nhere",
    "#hash",
    "😀",
    "é",
    "é",
    "ALL",
    "no answer",
    "\x01",
    'nul\x00,"',
]
EDGE_CASE_NUMBERS = [
    *BLANKS,
    "05",
    "5.",
    ".5",
    "+4",
    "1e0",
    "-1",
    "-12",
    "0",
    "-0",
    "77",
    "3.5",
    " 6 ",
    "7\n",
    "5d",
    "4,5",
    "1_0",
    "6/7",
    "NaN",
    "Infinity",
    "1e999",
    "0x5",
    "５",
    "-",
    ".",
    "e",
    "5\x01",
    "N/A",
]
SECTORS = [
    "1",
    "1",
    "2",
    "632",
    "1.0",
    " 2",
    "1e0",
    "20e-1",
    "999",
    "0",
    "-3",
    "1.5",
    "1e30",
    "other",
    *BLANKS[:3],
]
RECOMMENDATIONS = [
    *map(str, range(11)),
    " Promoter ",
    "DETRACTOR",
    "passive",
    "promoters",
    "9/10",
    ".9",
    "0-10",
    "1e1",
    "score-9",
    "8.99",
    "6.9",
    "９",
    "maybe",
    *BLANKS[:3],
]
COMPANIES = [
    "alder  bank ",
    "ALDER\nBANK",
    "Alder",
    "Old Alder",
    "Birch Mobile Network",
    "Birch Mobile Netwrok",
    "Birch Mobil Network",
    "Brch Mobil Netwrk",
    "Brch Mobl Ntwrk",
    "Straße Café Ltd",
    "STRASSE CAFÉ LTD",
    "Strasse Cafe Ltd",
    "😀 Smiling Shop",
    "\U0001f642 Smiling Shop",
    "Ａ Smiling Shop",
    "Cedar, Sons & Co",
    'The "Best" Inn',
    "semi;colon stores",
    "a long story " * 30,
    "a long story " * 29 + "a lang story",
    *(f"Corner Shop {number}" for number in range(0, 400, 23)),
    *EDGE_CASE_TEXTS,
]
COMMENTS = [
    "good",
    " good ",
    "GOOD!",
    "not good",
    "not... good",
    "bad",
    "good bad",
    "fine",
    "very slow queue, bad teller",
    "slow teller",
    "trèsmal café",
    "x" * 63,
    "bad " * 15 + "good",
    "fine " * 511 + "not good " * 400,
    *EDGE_CASE_TEXTS,
]
CHANNELS = [
    "Branch",
    "Letter,,Letter, ",
    " mobile  app ,MOBILE APP,Branch",
    ",",
    "a b ,\tc",
    *BLANKS,
]
AGES = [
    *AGE_CATEGORIES,
    "18 – 24",
    "25  -  29",
    "18 -24",
    "30—34",
    "below 18",
    "27",
    *BLANKS[:3],
]
INCOMES = [
    *INCOME_CATEGORIES,
    "N20,000-N30,000",
    " N500,000  – N1m",
    "N/A",
    *BLANKS[:3],
]
REGIONS = [
    "North",
    "North",
    "north ",
    "South",
    "Île  Est",
    "Nowhere",
    "Youth",
    "Empty",
    "N/A",
    *BLANKS[:4],
]
# The first timestamp falls in the North American daylight saving gap.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2),
    datetime(2025, 3, 24),
    datetime(2025, 3, 30, 1),
    datetime(2025, 4, 14),
]


def _generate_answers(rng: random.Random) -> dict:
    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def sample_rating(max_rating: int) -> str | None:
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.1
            else str(rng.randint(1, max_rating))
        )

    companies_used = rng.choices(COMPANIES, k=rng.choice([0, 1, 2, 3, 5] * 8 + [150]))
    return {
        "i": sample_skewed(7, [None, -1, 2**53 - 1, *range(300)]),
        "sect": sample_skewed("1", SECTORS),
        "comp_with_whic": ";".join(name or "" for name in companies_used) or None,
        "comp_inte_with": sample_skewed("Alder Bank", COMPANIES),
        **{name: sample_rating(7) for name in SATISFACTIONS},
        **(
            {name: sample_rating(8) for name in IMPORTANCES}
            if rng.random() < 0.8
            else {"orde_of_impo": sample_rating(1)}
        ),
        "impr_on_cust": sample_skewed("good", COMMENTS),
        **{
            name: sample_skewed("Yes", [" yes", "No", *EDGE_CASE_TEXTS])
            for name in CLOSED_QUESTIONS
        },
        "like_to_reco": rng.choice(RECOMMENDATIONS),
        "chan_of_inte": rng.choice(CHANNELS),
        "ag": rng.choice(AGES),
        "regi": rng.choice(REGIONS),
        "inco": rng.choice(INCOMES),
    }


def _generate_responses(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for row_no in rng.sample(range(-50, 20 * count), count):
        loaded_at = rng.choice(TIMESTAMPS) + timedelta(
            hours=rng.choice([-1, 0, 1, 24, 100])
        )
        delay = timedelta(
            hours=rng.choice([-2, 0, 1, 24, 144, 168]), microseconds=rng.choice([0, 1])
        )
        answers = (
            rng.choice(rows) if rows and rng.random() < 0.1 else _generate_answers(rng)
        )
        submitted_at = None if rng.random() < 0.1 else loaded_at - delay
        rows.append(
            {
                **answers,
                "row_no": row_no,
                "submitted_at": submitted_at,
                "loaded_at": loaded_at,
            }
        )
    return rows


def _generate_csv_text(rng: random.Random) -> str:
    quote_all = rng.random() < 0.3

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = (
            quote_all or text.startswith('"') or any(char in text for char in ",\r\n")
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    columns = list(HEADERS.items())
    columns += rng.choice(
        [
            [],
            [],
            [("ag", "Sector")],
            [("", ""), ("", "???"), ("", "X"), ("", "x"), ("", "ID ")],
        ]
    )
    if rng.random() < 0.4:
        rng.shuffle(columns)
    if rng.random() < 0.3:
        del columns[rng.randrange(len(columns))]
    lines = [",".join(format_field(header) for _, header in columns)]
    for _ in range(rng.choice([0, 3, 8, 8, 150])):
        answers = _generate_answers(rng)
        line = ",".join(format_field(answers.get(name)) for name, _ in columns)
        lines.append(
            rng.choice(
                [line] * 12
                + ["", " ", '""', line + ",extra", line + 'tail"x\ry', "short,row"]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", "\ufeff\n\r\n"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending, ',"open\n'])
    )


def generate_adversarial_tables(seed: int = 1, responses: int = 900) -> dict[str, list]:
    """Generate rows for every input table.

    The data is skewed: one company, one ID and one comment each account for about a third of the responses.
    """
    rng = random.Random(seed)
    texts = [_generate_csv_text(rng) for _ in range(24)] + [
        None,
        "",
        "\ufeff",
        "\n\n",
        '"ID,Sector\n1,2\n',
        "\r",
        "a",
    ]
    texts += rng.choices(texts, k=12)
    ids = [
        None,
        "TBD",
        "COMP_1",
        "COMP_00003\n",
        "COMP_0000900",
        *(f"COMP_{number:05d}" for number in range(45)),
    ]
    subsectors = [
        None,
        "",
        "LENDERS",
        "LENDERS ",
        "lenders",
        "CARRIERS",
        "UNASSIGNED",
        "N/A",
        "INNS, CAMPS",
    ]
    emails = [
        "a@b.example",
        " A@B.Example\n",
        "a@b",
        "a b@c.example",
        "a@b..example",
        "é@b.example",
        *BLANKS,
    ]
    signup_values = (
        [None, 1, 2],
        emails,
        ["30", "30.0", "120", "121", *EDGE_CASE_NUMBERS],
        [None, *TIMESTAMPS],
    )
    labels = [
        "negative",
        "LABEL_0",
        "neutral",
        "LABEL_1",
        "positive",
        "LABEL_2",
        "POSITIVE",
        "",
        None,
    ]
    return {
        "survey_responses": _generate_responses(rng, responses),
        "survey_exports": [
            (50 - index, "file.csv", TIMESTAMPS[0], text)
            for index, text in enumerate(texts)
        ],
        "assigned_companies": [
            tuple(map(rng.choice, (ids, COMPANIES, subsectors))) for _ in range(60)
        ]
        * 2,
        "company_aliases": [
            ("ALDER", "ALDER BANK"),
            ("OLD ALDER", "ALDER"),
            ("na", "NEVER USED"),
            ("", "BLANK"),
            ("ALL", "as Stored "),
        ],
        "sector_subsectors": [("BANKING", "LENDERS")] * 2
        + [("POWER", "CARRIERS"), (None, ""), ("BANKING", None)],
        "labelled_comments": [
            (number, rng.choice(COMMENTS), rng.choice(labels))
            for number in range(-10, 200)
        ],
        "sentiment_lexicon": [
            ("good", 50),
            ("bad", -50),
            ("fine", 0),
            ("slow", -20),
            ("trèsmal", -100),
        ],
        "sentiment_weights": [
            ("good", -5, 0, 5),
            ("bad", 5, 0, -5),
            ("not good", 2**31 - 1, 0, 0),
            ("fine", 0, 1, 0),
            ("slow", 3, 0, 3),
        ],
        "population_margins": [
            *(
                (category, "age", 1000 * rank)
                for rank, category in enumerate(AGE_CATEGORIES.values())
            ),
            ("NORTH", "region", 2**62),
            ("SOUTH", "region", 2**62),
            ("ÎLE EST", "region", 2**60),
            ("EMPTY", "region", 0),
            ("UNSEEN", "region", 5),
            ("NOWHERE", "other", 5),
        ],
        "user_signups": [tuple(map(rng.choice, signup_values)) for _ in range(1500)],
    }
