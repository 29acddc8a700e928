"""Write web pages to WARC archives and read archives as DataFrames."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.llm.corpus import text_or_empty
from voxtally.llm.warc_source import WarcDataSource, write_offset_index
from voxtally.operators.joins import lookup_join
from voxtally.operators.partitions import scan_partition_bytes
from voxtally.sources.files import local_path, qualified_path, require_path
from voxtally.sources.scratch import materialize
from voxtally.sources.shipping import ship_package
from voxtally.sources.tables import require_columns

PAGE_ID = "Page-ID"
REFERS_TO_PAGE = "Refers-To-Page-ID"
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources from the thread's active session, regardless of which session is called.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def _location(spark: SparkSession, path: str) -> str:
    return local_path(spark, path) or qualified_path(spark, path)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    header_columns: Sequence[str] = (),
    payloads: bool = True,
) -> DataFrame:
    """Read the records matching ``where`` from an archive or a directory of archives.

    Filters on ``record_type`` and the other header columns are evaluated before payloads are decoded.
    ``header_columns`` exposes additional headers as columns; missing headers are null. ``payloads=False`` skips
    payload decoding entirely. An empty file or directory returns no rows; a malformed archive fails the read.
    """
    require_path(spark, path)
    register(spark)
    options = {
        "header_columns": ",".join(header_columns),
        "partition_bytes": scan_partition_bytes(spark),
    }
    scan = (
        spark.read.format("warc")
        .options(pushdown=True, payloads=payloads, **options)
        .load(_location(spark, path))
    )
    # The generator blocks pushdown of downstream filters, which would leak into later queries (see WarcDataSource).
    return scan.filter(where).select(F.inline(F.array(F.struct("*"))))


def index_archives(spark: SparkSession, path: str, split_bytes: int = 2**22) -> None:
    """Make externally written archives splittable by indexing a record offset roughly every ``split_bytes``.

    Each file is scanned once and left unmodified. Its offsets are stored in a hidden sidecar file, so the archive
    must not be replaced afterwards. Existing indexes are kept, and a single-member gzip file cannot be split.
    """
    records = read_warc(spark, path, f"offset >= {split_bytes}", payloads=False)
    location = _location(spark, path)
    split_offsets = records.groupBy("path", F.expr(f"offset DIV {split_bytes}")).agg(
        F.min("offset").alias("offset")
    )
    offsets_by_file = split_offsets.groupBy("path").agg(
        F.sort_array(F.collect_list("offset")).alias("offsets")
    )
    offsets_by_file.foreach(
        lambda row: write_offset_index(location, row.path, row.offsets)
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record per row to the directory at ``path``, with UTF-8 encoded ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is written
    as a ``response``, and its duplicates as ``revisit`` records that reference it and store no payload.

    Null HTML becomes an empty payload, and pages are never truncated. A null ``url`` or ``page_id`` omits the
    corresponding header, and null IDs sort last. Duplicate rows are all written, and rows that tie for the
    smallest ID are all responses. Other columns are ignored, and empty input produces an empty directory.
    """
    require_columns(pages, ["page_id", "url", "html"])
    spark = pages.sparkSession
    register(spark)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    by_digest = hashed_pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    canonical_pages = by_digest.agg(
        F.min("page_id").alias("first_page"), F.count("*").alias("n_pages")
    )
    joined = lookup_join(
        hashed_pages,
        materialize(canonical_pages.filter("n_pages > 1").drop("n_pages")),
        "digest",
    )

    is_revisit = F.expr(
        "first_page IS NOT NULL AND page_id IS DISTINCT FROM first_page"
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_page")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        PAGE_ID: F.col("page_id"),
        REFERS_TO_PAGE: F.when(is_revisit, F.col("first_page")),
    }
    entries = (
        part
        for name, value in headers.items()
        for part in (F.lit(name), value.cast("string"))
    )
    http_headers = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    block = F.when(is_revisit, http_headers).otherwise(
        F.concat(http_headers, "payload")
    )
    records = joined.select(
        F.create_map(*entries).alias("headers"), block.alias("block")
    )
    records.write.format("warc").mode("append").save(_location(spark, path))


def _record_id(page_id_col: str) -> Column:
    """Derive a deterministic UUID from the page ID and payload digest, so a revisit can reference its response."""
    hex_digest = F.sha2(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), "digest"), 256
    )
    return F.regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
