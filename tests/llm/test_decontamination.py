"""Tests for spaced-seed decontamination, checked against a brute-force comparison of every alignment."""

import random
import re
from itertools import combinations, product

from tests.comparison import assert_same_rows, table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from voxtally.llm.decontamination import (
    SEED_MASKS,
    MIN_ITEM_WORDS,
    MAX_SUBSTITUTIONS,
    WINDOW_SIZE,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_seed_masks_cover_all_substitution_patterns():
    placements = [
        {start + offset for offset, char in enumerate(mask) if char == "#"}
        for mask in SEED_MASKS
        for start in range(WINDOW_SIZE - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(WINDOW_SIZE), MAX_SUBSTITUTIONS):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


def brute_force_overlaps(rows, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    overlaps = {}
    for item_id, item in sorted((item_id, tokenize(text)) for item_id, text in items):
        for doc_id, text in rows if len(item) >= MIN_ITEM_WORDS else []:
            pairs = product(enumerate(tokenize(text)), enumerate(item))
            matches = {
                (pos, pos - item_pos)
                for (pos, word), (item_pos, item_word) in pairs
                if word == item_word
            }
            for start, shift in {
                (pos - offset, shift)
                for pos, shift in matches
                for offset in range(WINDOW_SIZE)
            }:
                if sum(
                    (start + pos, shift) in matches for pos in range(WINDOW_SIZE)
                ) >= min(len(item), WINDOW_SIZE - MAX_SUBSTITUTIONS):
                    overlaps.setdefault((doc_id, start), item_id)
    return [(*window, item_id) for window, item_id in overlaps.items()]


def test_overlaps_match_brute_force(large_spark):
    rng = random.Random(0)
    passages = [
        generate_words(rng, length) for length in (7, 8, 10, 11, 12, 13, 14, 30)
    ] + [["a"] * 15, generate_words(rng, 20, 2)]
    texts = []
    for _ in range(300):
        passage = list(rng.choice(passages))
        for pos in rng.sample(range(len(passage)), rng.randrange(5)):
            passage[pos] = "other"
        separator = rng.choice([" ", ", ", "\n"])
        text = separator.join(
            generate_words(rng, rng.randrange(3))
            + passage
            + generate_words(rng, rng.randrange(3))
        )
        texts.append(rng.choice([str.upper, str.lower])(text))
    texts += [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 50_000) + passages[5])]
    rows = [*enumerate(texts), (None, " ".join(passages[6]))]
    items = [*enumerate(map(" ".join, passages * 2)), (90, None), (91, "")]
    expected = brute_force_overlaps(rows, items)
    assert 80 < len({doc_id for doc_id, *_ in expected}) < 250
    assert_same_rows(
        find_overlaps(
            documents(large_spark, rows), table(large_spark, BENCHMARK_SCHEMA, items)
        ),
        expected,
    )


def test_drops_contaminated_documents_and_preserves_columns(spark):
    item = "What is the name of the longest river that flows through the old town?"
    clean_rows = [
        (2, None),
        (3, "What is the name of the cat?"),
        (3, "What is the name of the cat?"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [(1, item.replace("river", "canal")), (None, item), *clean_rows]
        )
    )
    benchmark = with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, [(7, item)]))
    result_df = drop_contaminated(docs, benchmark).drop("lang", "source", "n_chars")
    assert_same_rows(result_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])
    assert_same_rows(
        flag_contaminated(docs, benchmark).drop("n_windows"),
        [
            (1, True, 7),
            (None, True, 7),
            (2, False, None),
            (3, False, None),
            (3, False, None),
        ],
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a " * 20)]), table(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a " * 20)])
        ).count()
        == 0
    )
