"""Tests for writing and reading WARC files. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource as ds

from tests.comparison import assert_same_rows, collect_rows, table
from tests.llm.corpora import with_conflicting_columns
from voxtally.llm.warc import (
    PAGE_ID,
    REFERS_TO_PAGE,
    archive_pages,
    index_archives,
    read_warc,
    register,
)
from voxtally.llm.warc_format import MalformedArchiveError, encode_record, read_records
from voxtally.llm.warc_source import FilteringWarcReader, WarcReader

PAGES_SCHEMA = "page_id bigint, url string, html string"
PLAIN_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n over\r\nNote: again\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5000\r\n\r\n"
    + b"\r\n" * 2500
    + b"\r\n\r\n",
]


def parse_records(content: bytes, header_filter=lambda headers: True, with_blocks=True):
    return list(
        read_records(
            io.BufferedReader(io.BytesIO(content)),
            0,
            len(content),
            header_filter,
            with_blocks,
        )
    )


def test_pages_round_trip_with_duplicates_as_revisit_records(large_spark, tmp_path):
    nested_warc = b"".join(PLAIN_RECORDS).decode()
    html_100_bytes = "é" * 50
    responses = [
        (1, "http://a/é", html_100_bytes),
        (1, "http://a/é", html_100_bytes),
        (2, None, None),
        (3, "u", ""),
    ]
    responses += [
        (4, "u", "x" * 99),
        (5, "u", "x" * 99),
        (6, "u", nested_warc),
        (7, "u", "long " * 1_000_000),
    ]
    pages_df = table(
        large_spark,
        PAGES_SCHEMA,
        [
            (9, "a\r\nWARC-Type: forged", html_100_bytes),
            (None, "u", nested_warc),
            *responses,
        ],
    )
    archive_pages(with_conflicting_columns(pages_df), f"{tmp_path}/with space")

    records_df = read_warc(
        large_spark, f"{tmp_path}/with space", header_columns=[PAGE_ID, REFERS_TO_PAGE]
    )
    assert records_df.filter("record_type = 'revisit'").count() == 2
    rows = records_df.collect()
    assert_same_rows(
        [
            (
                row.record_type,
                row.page_id,
                row.target_uri,
                bytes(row.payload),
                row.refers_to_page_id,
            )
            for row in rows
        ],
        [
            ("response", str(page_id), url, (html or "").encode(), None)
            for page_id, url, html in responses
        ]
        + [
            ("revisit", "9", "a%0D%0AWARC-Type: forged", b"", "1"),
            ("revisit", None, "u", b"", "6"),
        ],
    )
    payloads = {row.record_id: row.payload for row in rows}
    for row in rows:
        assert (
            row.payload_digest
            == "sha256:"
            + hashlib.sha256(payloads[row.refers_to or row.record_id]).hexdigest()
        )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*/*.warc.gz")
    )


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path, capsys):
    record_types = ("response", "request")
    uris = ("ab", "b", None)
    header_lists = [
        [("WARC-Type", record_type), ("WARC-Target-URI", uri)]
        for record_type in record_types
        for uri in uris
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(encode_record(headers, b"x") for headers in header_lists)
    )
    columns = ["record_type", "target_uri", "offset"]
    unfiltered_df = read_warc(spark, str(tmp_path)).select(columns).cache()
    for condition in [
        "target_uri NOT IN ('b', 'c') AND offset >= 0",
        "target_uri IS NULL OR record_type > 'request'",
        "record_type = 'response' AND target_uri LIKE 'a%'",
    ]:
        pushdown_df = read_warc(spark, str(tmp_path), condition, payloads=False).select(
            columns
        )
        assert_same_rows(pushdown_df, collect_rows(unfiltered_df.filter(condition)))
    pushdown_df.explain()
    assert " Filter " not in capsys.readouterr().out


def test_skipped_payloads_are_not_decompressed():
    corrupt_record = bytearray(
        encode_record([("WARC-Type", "resource")], random.Random(0).randbytes(200_000))
    )
    corrupt_record[100_000:-8] = bytes(len(corrupt_record) - 100_008)
    content = bytes(corrupt_record) + encode_record(
        [("WARC-Type", "response")], b"wanted"
    )
    assert [
        record.block
        for record in parse_records(content, lambda h: h["warc-type"] == "response")
    ] == [b"wanted"]
    assert len(parse_records(content, with_blocks=False)) == 2


@pytest.mark.parametrize(
    "content",
    [
        b"".join(PLAIN_RECORDS),
        b"".join(map(gzip.compress, PLAIN_RECORDS)),
        gzip.compress(b"".join(PLAIN_RECORDS)),
    ],
    ids=["plain", "member per record", "one member"],
)
def test_reads_third_party_archives_unless_truncated(content):
    first, second = parse_records(content)
    assert (first.headers["note"], first.block, second.block) == (
        "folded over, again",
        b"",
        b"\r\n" * 2500,
    )
    assert len(parse_records(content * 2, with_blocks=False)) == 4
    for with_blocks in (True, False):
        with pytest.raises(MalformedArchiveError):
            parse_records(content[:-20], with_blocks=with_blocks)


def test_large_files_are_split_and_failed_write_commits_nothing(spark, tmp_path):
    register(spark)

    def append_records(block_expr: str, num_partitions: int) -> None:
        df = spark.range(300, numPartitions=num_partitions).selectExpr(
            "map('N', string(id)) AS headers", f"{block_expr} AS block"
        )
        df.write.format("warc").mode("append").option("split_bytes", 1000).save(
            str(tmp_path)
        )

    append_records("binary('x')", 1)
    with pytest.raises(Exception, match="lost"):
        append_records("IF(id = 299, raise_error('lost'), binary('y'))", 3)
    reader = WarcReader(
        {"path": str(tmp_path), "partition_bytes": "4000", "header_columns": "N"}, ["n"]
    )
    ids_by_partition = [
        [n for batch in reader.read(partition) for n in batch["n"].to_pylist()]
        for partition in reader.partitions()
    ]
    assert len(ids_by_partition) > 4 and sum(ids_by_partition, []) == list(
        map(str, range(300))
    )


def test_third_party_archives_are_splittable_after_indexing(spark, tmp_path):
    records = PLAIN_RECORDS * 40
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))

    def read_partitions(name: str) -> list[list[dict]]:
        reader = WarcReader(
            {"path": str(tmp_path / name), "partition_bytes": "1000"},
            ["offset", "payload"],
        )
        return [
            [row for batch in reader.read(partition) for row in batch.to_pylist()]
            for partition in reader.partitions()
        ]

    unindexed_partitions = {
        file.name: read_partitions(file.name) for file in tmp_path.iterdir()
    }
    index_archives(spark, str(tmp_path), split_bytes=1000)
    for name, [rows] in unindexed_partitions.items():
        assert len(rows) == len(records) and sum(read_partitions(name), []) == rows
        assert (len(read_partitions(name)) > 4) == (name != "solid.warc.gz")


def test_only_header_filters_are_pushed_down():
    filters = [
        ds.Not(ds.EqualTo(("record_type",), "request")),
        ds.GreaterThan(("offset",), 0),
    ]
    assert (
        list(FilteringWarcReader({"path": "unused"}, []).pushFilters(filters))
        == filters[1:]
    )


def test_empty_table(spark, tmp_path):
    archive_pages(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0
