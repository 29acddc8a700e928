"""Tests for reading and writing CSV files and parsing CSV text columns. The malformed files are synthetic."""

import csv
import io
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows, table
from tests.hostile import EDGE_CASE_TEXTS
from voxtally.errors import MissingColumnsError, MissingInputError
from voxtally.functions import csv_text
from voxtally.sources.csv_files import load_csv, read_csv, reload_csv, write_csv


def test_write_csv_round_trips_and_overwrites_existing_output(spark, tmp_path):
    path = f"{tmp_path}/new/folder"
    char_combinations = map("".join, itertools.product('",\n\r \\\x00a', repeat=3))
    rows = [
        (text, i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, *char_combinations, "x" * 200_000])
    ]
    df = table(spark, "first string, number bigint, last string", rows)
    write_csv(df.union(df), path)
    write_csv(df, path)
    assert_same_rows(reload_csv(spark, path, df.schema), rows)


def test_types_are_inferred_after_na_values_become_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,mean.score,note,unused\n1,N/A,"a, ""b""\nc",\nNA,2.5,None,null\n'
    )
    df = read_csv(spark, f"{tmp_path}/a.csv")
    assert df.dtypes == [
        ("id", "bigint"),
        ("mean.score", "double"),
        ("note", "string"),
        ("unused", "string"),
    ]
    assert collect_rows(df) == [(1, None, 'a, "b"\nc', None), (None, 2.5, None, None)]


def test_positions_are_ordered_by_file_name_not_file_size(spark, tmp_path):
    counter = itertools.count()
    for file_no in range(30):
        lines = itertools.islice(counter, 1 + file_no * 7 % 11)
        (tmp_path / f"part {file_no:02d}+%.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in lines)
        )
    df = read_csv(spark, str(tmp_path), {"n": "bigint"}, position_column="position")
    assert [n for _, n in sorted(collect_rows(df))] == list(range(next(counter)))


def test_missing_file_and_missing_columns_raise_errors(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_csv(spark, f"{tmp_path}/a.csv")
    (tmp_path / "a.csv").write_text("b\n1\n")
    with pytest.raises(MissingColumnsError, match="a, c"):
        read_csv(spark, f"{tmp_path}/a.csv", dict.fromkeys("abc", "string"))


@pytest.fixture(params=["one split", "many splits"])
def splitting(request, spark):
    """Return a session that reads each file as one split, or a directory as about 20 splits with tiny Arrow batches."""
    session = spark.newSession()
    if request.param == "many splits":
        session.conf.set("spark.sql.files.minPartitionNum", 20)
        session.conf.set("spark.sql.files.openCostInBytes", 1)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


def test_read_csv_matches_stdlib_regardless_of_splits(splitting, tmp_path):
    rng = random.Random(1)
    raw_cells = [
        "x",
        'a 5" nail',
        '"a,b"',
        '"\n"',
        '"\r\n\n,\n"',
        '"""\n"",\n"tail"',
        '"' + "long\n" * 300 + '"',
    ]
    expected = []
    for name, line_ending in [("a.csv", "\n"), ("b.csv", "\r\n")]:
        lines = [
            ",".join([str(i), *rng.choices(raw_cells, [30] * 6 + [1], k=2)])
            for i in range(200)
        ]
        text = line_ending.join(["", 'n,"b\nc",d', *lines[:9], "", *lines[9:]])
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
        expected += [
            tuple(cells) for cells in csv.reader(io.StringIO(text, newline="")) if cells
        ][1:]
    df = read_csv(splitting, str(tmp_path), {}, position_column="position")
    assert [row[1:] for row in sorted(collect_rows(df))] == expected


def test_mixed_line_endings_stray_quotes_and_duplicate_headers(splitting, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'a,a\n1,North\r\n2,N/A\r\n3,"Best" Bank\n')
    (tmp_path / "2.csv").write_bytes(
        b'\xef\xbb\xbfa,"a"\r\n4,South\n5,"two\r\nlines"\r\n\r\n6,lone\r'
    )
    df = read_csv(splitting, str(tmp_path), position_column="line")
    assert df.dtypes == [("line", "bigint"), ("a", "bigint"), ("a.1", "string")]
    first_file_rows = [(2, 1, "North"), (3, 2, None), (4, 3, "Best Bank")]
    assert_same_rows(
        df,
        [*first_file_rows, (6, 4, "South"), (7, 5, "two\r\nlines"), (10, 6, "lone\r")],
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("b,a\n1,2\n", "different headers"),
        ("a,b\n1,2,3\n", r"too_many_cells\) at line 2 of .*1.csv"),
        ("a,b\n1,2\n1\n", r"too_few_cells\) at line 3"),
        ('a,b\n1,"2\n3,4\n', "ends inside"),
    ],
)
def test_read_fails_on_header_mismatch_or_malformed_record(
    splitting, tmp_path, text, complaint
):
    (tmp_path / "1.csv").write_text(text)
    (tmp_path / "2.csv").write_text("a,b\n1,2\n")
    with pytest.raises(Exception, match=complaint):
        read_csv(splitting, str(tmp_path), {}).count()


def test_short_records_are_padded_when_file_headers_match(splitting, tmp_path):
    (tmp_path / "1.csv").write_text("a,b,c\n1\n\n\n")
    (tmp_path / "2.csv").write_text("\n\n")
    (tmp_path / "3.csv").write_text("a,b,c\n2,x,y\n")
    df = load_csv(splitting, str(tmp_path), position_column="line", lenient=True).rows
    assert_same_rows(df, [(2, 1, None, None), (8, 2, "x", "y")])


def test_only_record_fragments_crossing_a_boundary_are_shuffled(
    spark, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    load_csv(spark, str(tmp_path), {}).rows.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        "NOT begins"
        in plan.partition("Exchange hashpartitioning")[2].partition("FileScan")[0]
    )


def parse_in_spark(spark, texts: list[str]) -> list[list[list[str]]]:
    records = F.concat(
        F.array_remove(F.array(csv_text.extract_header_record("t")), ""),
        csv_text.extract_data_records("t"),
    )
    cells = F.transform(
        records,
        lambda record: F.transform(csv_text.split_raw_cells(record), csv_text.unquoted),
    )
    return [
        parsed
        for (parsed,) in collect_rows(
            table(spark, "t string", zip(texts)).select(cells)
        )
    ]


def test_csv_column_parsing_matches_stdlib(spark):
    rng = random.Random(0)
    fragments = ["a", " ", "\\", ",", '"', '"', "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    expected = [
        list(filter(None, csv.reader(io.StringIO(text, newline="")))) for text in texts
    ]
    assert parse_in_spark(spark, texts) == expected


def test_lone_carriage_return_byte_order_mark_and_huge_cell(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [f"{bom}\na\rb,c\r\r\n{bom}d\r", '"' + 'x"",\n' * 200_000 + '"']
    assert parse_in_spark(spark, texts) == [
        [["a\rb", "c\r"], [f"{bom}d\r"]],
        [['x",\n' * 200_000]],
    ]
