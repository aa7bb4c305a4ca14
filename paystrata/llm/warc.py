"""Read and write web archives in the Zstandard WARC format.

Files are encoded and decoded on executors. Spark handles listing, reading and committing, so any
file system it supports works and retried tasks leave no partial output.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from paystrata import filesystem
from paystrata.llm.frames import stage_table, utf8_bytes, valid_text
from paystrata.llm.warc_format import (
    CorruptArchiveError,
    dictionary_frame,
    skippable_frame_header,
    read_records,
    serialize_record,
)

SUFFIX = ".warc.zst"

_NO_URL = "about:blank"
_UNSAFE = re.compile(r"[\x00-\x20\x7F]")
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DICTIONARY_BYTES = 2**15
_TRAINING_BYTES = 2**20
_BATCH_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 2**28,
    whole_file_bytes: int = 2**26,
) -> DataFrame:
    """Read the ``.warc.zst`` files at a path into a DataFrame with one row per record.

    The columns are ``archive``, ``offset``, ``headers`` (keyed by lowercase name), ``payload`` and
    ``error``. Versions, mandatory fields, lengths, checksums and digests are validated. Corrupt
    data or a record larger than ``max_record_bytes`` fails the job in ``strict`` mode, and
    otherwise produces a row with ``error`` set. Empty files and directories without archives
    produce no rows.

    Spark reads files of up to ``whole_file_bytes``. Larger files are streamed through Arrow's file
    systems instead, so memory usage does not grow with archive size.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    is_small = col("length") <= whole_file_bytes
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select(
        "path", lit(None).cast("binary").alias("content")
    )

    def iter_records(archive: str, content: bytes | None) -> Iterator[dict]:
        with _open(archive) if content is None else io.BytesIO(content) as source:
            for record in read_records(source, max_record_bytes):
                if record.error and strict:
                    raise CorruptArchiveError(
                        f"{archive} at byte {record.offset}: {record.error}"
                    )
                yield {"archive": archive, **record._asdict()}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive, content in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            for row in iter_records(archive.as_py(), content.as_py()):
                rows.append(row)
                n_bytes += len(row["payload"] or b"") + 1024
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return small_files.union(large_files).mapInArrow(
        decode_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**24,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the others as revisit records. Each task trains a compression
    dictionary on its first records and rolls over to a new file after ``archive_bytes``.

    Null html becomes an empty payload. A null URL becomes ``about:blank``, and control characters
    and spaces in URLs are percent-encoded. Pages with a null id and pages tied for the smallest id
    are always responses. Other columns are ignored. Empty input writes a directory with no records.
    """
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for archive in _build_archives(
            (_serialize_page_record(warc_date, **row) for row in rows), archive_bytes
        ):
            # The text writer appends a newline to each row; a skippable frame hides it from readers.
            yield pa.record_batch({"archive": [archive + skippable_frame_header(1)]})

    archives = _with_originals(pages, min_revisit_bytes).mapInArrow(
        encode_partition, "archive binary"
    )
    archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, compression="none")
    for part_file in filesystem.glob_paths(pages.sparkSession, f"{path}/part-*.txt"):
        if not filesystem.rename(
            pages.sparkSession, part_file, part_file[: -len(".txt")] + SUFFIX
        ):
            raise OSError(f"could not give {part_file} its final name")


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per response or revisit from ``read_archives``.

    A revisit takes its payload from a response with the same payload digest, or null if there is
    no match. Payloads are decoded as UTF-8, with invalid bytes replaced by U+FFFD. ``page_id`` is
    null if its header is missing. Corrupt records and other record types are dropped; duplicates
    are kept.
    """
    headers = col("headers")
    captures = records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        valid_text("payload").alias("html"),
        headers["warc-payload-digest"].alias("digest"),
        (headers["warc-type"] == "revisit").alias("is_revisit"),
    )
    captures = stage_table(captures, "warc-captures")
    responses = captures.where("NOT is_revisit")
    revisits = captures.where("is_revisit")
    referenced_responses = responses.join(
        revisits.select("digest").distinct(), "digest", "left_semi"
    )
    # Staging one row per digest and following the join with only a projection lets Spark handle
    # skew by splitting the revisits of a heavily duplicated page across tasks.
    originals = stage_table(
        referenced_responses.select("digest", "html"), "warc-revisited"
    )
    originals = stage_table(
        originals.groupBy("digest").agg(F.min("html").alias("html")), "warc-html"
    )
    resolved_revisits = revisits.drop("html").join(originals, "digest", "left")
    return responses.unionByName(resolved_revisits).select("page_id", "url", "html")


def page_index(records: DataFrame) -> DataFrame:
    """Build a page index from records written by ``write_archives``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, and
    the record's ``archive`` and ``offset``. Size and SHA-256 are computed from the payload that
    was actually read; a revisit uses the payload of the response it refers to.
    """
    headers = col("headers")
    metadata = records.select(
        headers["warc-page-id"].cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
        "archive",
        "offset",
    )
    metadata = stage_table(metadata, "warc-index")
    responses = metadata.where(col("record_type") == "response").select(
        "response",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("response_page"),
    )
    pages = metadata.drop("payload_bytes", "payload_digest")
    resolved = pages.join(
        stage_table(responses.distinct(), "warc-responses"), "response", "left"
    )
    refers_to = when(col("record_type") == "revisit", col("response_page"))
    page_columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return resolved.select(
        *page_columns, refers_to.alias("refers_to"), "archive", "offset"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace each duplicate page's ``payload`` with the record id of its ``original``."""
    pages = pages.select(
        "page_id", valid_text("url"), utf8_bytes("html").alias("payload")
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    duplicate_digests = (
        pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_revisit = coalesce(col("first") < col("page_id"), lit(False))
    return pages.join(
        stage_table(duplicate_digests, "warc-originals"), "digest", "left"
    ).select(
        col("page_id").cast("string"),
        "url",
        "digest",
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("first")).alias("original"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(page_id_column: str) -> Column:
    """Build a name-based UUID from page id and digest, so revisits can derive the original's id."""
    name_hash = md5(concat_ws("/", page_id_column, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_page_record(
    warc_date: str,
    page_id: str | None,
    url: str | None,
    digest: str,
    record_id: str,
    original: str | None,
    payload: bytes | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE.sub(
            lambda match: f"%{ord(match[0]):02X}", url or _NO_URL
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original,
        "Content-Type": "application/http; msgtype=response",
    }
    non_null_headers = {
        name: value for name, value in headers.items() if value is not None
    }
    return serialize_record(non_null_headers, _HTTP_HEADER + (payload or b""))


def _build_archives(records: Iterable[bytes], archive_bytes: int) -> Iterator[bytes]:
    records, samples, n_bytes = iter(records), [], 0
    while n_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None  # too few records to train a dictionary
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    file_header = dictionary_frame(dictionary) if dictionary else b""

    frames = bytearray()
    for record in chain(samples, records):
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield file_header + frames
            frames.clear()
    if frames:
        yield file_header + frames


def _open(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_stream(path, compression=None, buffer_size=2**20)
