"""Test fuzzy matching, connected components and co-occurrence against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows, collect_rows, table
from voxtally.operators.components import connected_components
from voxtally.operators.cooccurrence import frequent_pairs
from voxtally.operators.near_matches import find_near_matches


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def add_typos(name: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "A", "É", "😀"])
            + name[pos + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("max_block_size", [400, 12])
def test_near_matches_equal_brute_force_pairs(spark, max_block_size):
    rng = random.Random(3)
    base_names = [
        "",
        "AB",
        "AAAAAAAAAAA",
        "ABABABABABABA",
        "ALDER CREDIT UNION",
        "ELDER CREDIT UNION",
        "É😀É😀 CAFÉ 好的",
    ]
    names = sorted(
        {add_typos(base_name, rng) for base_name in base_names for _ in range(70)}
    )
    candidate_pairs = [
        (a, b) for a, b in combinations(names, 2) if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        find_near_matches(
            table(spark, "name string", zip(names)), "name", max_block_size
        ),
        expected,
    )


def test_long_names_are_compared_without_truncation(spark):
    text = "A LONG STORY " * 2000
    names = [text, text + "!", "!" + text[:-1], text[:-4] + "????"]
    assert_same_rows(
        find_near_matches(table(spark, "name string", zip(names)), "name"),
        [(text, names[1], 1), (names[2], text, 2)],
    )


def test_connected_components_handles_large_chain_and_star_graphs(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(200)]
    star = [("s", f"s{i}") for i in range(200)]
    edges_df = table(
        spark,
        "x string, y string",
        chain + star + [("p1", "p2"), ("p2", "p1"), ("q", "q")],
    )
    assignments = collect_rows(connected_components(edges_df, "x", "y"))
    assert sorted(Counter(component for _, component in assignments).values()) == [
        1,
        2,
        201,
        201,
    ]
    assert all(node[0] == component[0] for node, component in assignments)


@pytest.mark.parametrize("short_list", [3, 100])
def test_frequent_pairs_are_exact_for_mixed_list_lengths(spark, short_list):
    rng = random.Random(4)
    sizes = [0, 1, 2, 2, 3, 3] * 150 + [5, 10, 20, 30, 30]
    item_lists = [sorted(map(str, rng.sample(range(40), size))) for size in sizes]
    item_lists += (
        [["x", "y", "z", "zz"]] * 3 + [["u", "v", "w", "x"]] * 2 + [["u", "v"]]
    )
    item_counts = Counter(item for items in item_lists for item in items)
    pair_counts = Counter(
        pair for items in item_lists for pair in combinations(items, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    assert_same_rows(
        frequent_pairs(
            table(spark, "l array<string>", zip(item_lists)), "l", 3, short_list
        ),
        expected,
    )


def test_frequent_pairs_avoids_self_join_of_very_long_list(spark):
    long_list = [f"{i:06d}" for i in range(100_000)]
    df = table(
        spark, "l array<string>", zip([long_list, long_list[1:], long_list[5:7]])
    )
    assert collect_rows(frequent_pairs(df, "l", 3)) == [("000005", "000006", 3, 3, 3)]
