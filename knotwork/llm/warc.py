"""Read and write web archives as ``.warc.zst`` files.

Tasks stream files record by record, so memory usage is independent of file size. Paths may be on
any file system that both Spark and PyArrow can access: a shared mount, HDFS or an object store. Pass
them as full URIs; a path without a scheme is assumed to be on a mounted file system.
"""

import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from knotwork.llm.tasks.archives import (
    ArchiveError,
    resolve_path,
    read_archive,
    serialize_record,
    format_sha1_digest,
    write_archive,
)
from knotwork.plans.skew import Salting, lookup_join
from knotwork.plans.snapshots import snapshot

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20

# Default record size limit. The reader rejects larger records as possible decompression bombs.
MAX_RECORD_BYTES = 256 << 20

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int | None) -> DataFrame:
    """Add ``original``, the id of the page whose payload a row duplicates. Payloads are compared by digest only."""
    if min_bytes is None:
        return pages.withColumn("original", expr("bigint(NULL)"))
    hashed = pages.withColumn("content", expr("unhex(sha2(payload, 256))"))
    by_digest = hashed.where(f"length(payload) >= {min_bytes}").groupBy("content")
    id_ranges = by_digest.agg(
        expr("min(page_id) AS smallest"), expr("max(page_id) AS original")
    )
    duplicates = snapshot(id_ranges.where("smallest < original").drop("smallest"))
    return lookup_join(hashed, duplicates, "content", "left").withColumn(
        "original", expr("nullif(original, page_id)")
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    crawl: str = "pages",
    captured_at: datetime | None = None,
    min_revisit_bytes: int | None = 0,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to ``output_dir``, which must not exist yet.

    The payload is the UTF-8 encoded html, or empty if that is null. A null or empty url becomes
    ``about:blank``, and characters that are invalid in a URI are percent-encoded. Rows with a null id are
    skipped, duplicate rows are all written, and other columns are not read. An empty table produces an
    empty directory. Page size is unlimited, but a task holds a few copies of its largest page in memory.

    Each partition is written to a temporary file that is renamed on completion. A retried task
    overwrites the file, so no records are lost or duplicated.

    Args:
        crawl: namespace that makes the record ids, ``<urn:crawl:CRAWL:PAGE_ID>``, unique across archives.
        min_revisit_bytes: minimum payload size to deduplicate. Among identical payloads, only the one with
            the largest id is stored, and the others become revisit records. ``None`` disables deduplication.

    Returns:
        One row per file: its ``path``, ``n_records``, and the ``max_record_bytes`` required to read it.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_page(page: dict) -> bytes:
        headers = {
            "WARC-Type": "response" if page["original"] is None else "revisit",
            "WARC-Record-ID": f"<urn:crawl:{quote(crawl)}:{page['page_id']}>",
            "WARC-Date": warc_date,
            "WARC-Target-URI": quote(
                page["url"] or b"about:blank", _URI_SAFE_CHARACTERS
            ),
            "WARC-Payload-Digest": format_sha1_digest(page["sha1"]),
            "Content-Type": "application/http;msgtype=response",
        }
        if page["original"] is not None:
            headers["WARC-Refers-To"] = f"<urn:crawl:{quote(crawl)}:{page['original']}>"
            headers |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Truncated": "length",
            }
        http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
        return serialize_record(headers, http_head.encode() + page["payload"])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_record_bytes = 0

        def track_max_size(record: bytes) -> bytes:
            nonlocal max_record_bytes
            # Allow for zstd frame overhead, which makes an incompressible record slightly larger.
            max_record_bytes = max(
                max_record_bytes, len(record) + len(record) // 128 + 128
            )
            return record

        records = (
            track_max_size(serialize_page(page))
            for batch in batches
            for page in batch.to_pylist()
        )
        if first_record := next(records, None):
            fs, directory = resolve_path(output_dir)
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
            temp_path = posixpath.join(
                directory, f".{filename}.{uuid.uuid4().hex}.open"
            )
            fs.create_dir(directory)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BATCH_BYTES
            ) as sink:
                n_records = write_archive(chain([first_record], records), sink, level)
            fs.move(temp_path, posixpath.join(directory, filename))
            file_stats = {
                "path": posixpath.join(output_dir, filename),
                "n_records": n_records,
                "max_record_bytes": max_record_bytes,
            }
            yield pa.RecordBatch.from_pylist([file_stats])

    valid_pages = pages.where("page_id IS NOT NULL").selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    prepared_pages = _mark_duplicate_payloads(
        valid_pages, min_revisit_bytes
    ).selectExpr(
        "page_id",
        "original",
        "binary(url) AS url",
        "length(payload) AS n_bytes",
        "unhex(sha1(payload)) AS sha1",
        "if(original IS NULL, payload, X'') AS payload",
    )
    # An empty write creates the output directory, and fails if it already exists.
    valid_pages.limit(0).selectExpr("page_id", "'' AS line").write.partitionBy(
        "page_id"
    ).text(output_dir)
    return snapshot(
        prepared_pages.mapInArrow(
            write_partition, "path string, n_records long, max_record_bytes long"
        )
    ).df


def read_warc(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read every ``.warc.zst`` file under ``input_dir``, validating each record's headers, length and digests.

    A corrupt record, or one larger than ``max_record_bytes``, fails the job. If ``strict`` is false, it instead
    produces a row with only its location and an ``error``. Empty files and directories produce no rows.

    Returns:
        One row per record: the ``path, offset, length`` of its frame; ``record_type, record_id, url,
        refers_to``; ``payload_digest`` and ``payload_bytes``, both of the full payload; ``payload``,
        which is null for revisit records; ``headers`` keyed by lowercase name; ``http_head``; and ``error``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = resolve_path(path)
            with fs.open_input_stream(
                fs_path, compression=None, buffer_size=_BATCH_BYTES
            ) as source:
                for row in read_archive(source, max_record_bytes):
                    if strict and "error" in row:
                        raise ArchiveError(
                            f"{path}, byte {row['offset']}: {row['error']}"
                        )
                    rows.append({"path": path, **row})
                    n_bytes += len(row.get("payload") or b"") + 1024
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    content_length_expr = r"try_cast(regexp_extract(http_head, r'(?im)^content-length:\s*(\d+)') AS bigint)"
    records = files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return records.selectExpr(
        "path",
        "offset",
        "length",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to",
        "headers['warc-payload-digest'] AS payload_digest",
        f"coalesce(length(payload), {content_length_expr}) AS payload_bytes",
        "payload",
        "headers",
        "http_head",
        "error",
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``. Returns null for other formats."""
    return regexp_extract(record_id, r"^<urn:crawl:[^:]*:(-?\d+)>$", 1).try_cast("long")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from the record it refers to, or with null if that record is missing."""
    revisits = records.where("record_type <=> 'revisit'").drop("payload")
    non_revisits = records.where("NOT record_type <=> 'revisit'")
    referenced_ids = snapshot(revisits.select("refers_to").distinct())
    originals = lookup_join(
        non_revisits.selectExpr("record_id AS refers_to", "payload"),
        referenced_ids,
        "refers_to",
        "left_semi",
    )
    salting = Salting.probe(revisits.select("refers_to"))
    payloads = salting.replicate(
        originals.groupBy("refers_to").agg(expr("max(payload) AS payload"))
    ).hint("merge")
    resolved = salting.spread(revisits).join(
        payloads, ["refers_to", *salting.columns], "left"
    )
    return non_revisits.unionByName(resolved.drop(*salting.columns))
