import base64
import hashlib
import io
import struct
from itertools import product

import pytest
import zstandard

from paystrata.llm import warc
from paystrata.llm.warc_format import dictionary_frame, read_records, serialize_record
from tests.llm.corpus import sorted_rows, random_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:0>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
VALID_RECORD = serialize_record(HEADERS, b"hello")


def compress_records(*records, dictionary=None):
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join(map(compressor.compress, records))


def read(data, max_record_bytes=2**20):
    return list(read_records(io.BytesIO(data), max_record_bytes))


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    duplicate_html = f"<p>{random_text(0, 50)}\r\n\r\nWARC/1.1 é</p>"
    pages = [
        (n, f"https://example.com/{n}", f"<p>{random_text(n, 80)}</p>")
        for n in range(10, 900)
    ]
    pages += [
        (n, "https://example.com/copy", duplicate_html) for n in (5, 3, 3, 4, None)
    ]
    pages += [(1, None, None), (2, "a b\r\nWARC-Type: x", "")]
    pages += [(6, "", "x" * 99), (7, "u", "x" * 99)]
    pages += [
        (8, "u", "é" * 50),
        (9, "u", "é" * 50),
        (900, "u", random_text(1, 400_000)),
    ]
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "payload", "first"
    )
    warc.write_archives(pages_df.coalesce(2), str(archive_dir), archive_bytes=100_000)
    return pages, archive_dir


@pytest.mark.parametrize("whole_file_bytes", [2**26, 0])
def test_pages_round_trip(spark, written, whole_file_bytes):
    pages, archive_dir = written
    records = warc.read_archives(
        spark, str(archive_dir), whole_file_bytes=whole_file_bytes
    )
    revisits = {4: 3, 5: 3, 9: 8}
    index = warc.page_index(records).drop("archive", "offset")
    assert sorted_rows(index.collect()) == sorted_rows(
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id, _, html in pages
    )


def test_restores_html_for_revisit_records(spark, written):
    pages, archive_dir = written
    restored = warc.restore_pages(warc.read_archives(spark, str(archive_dir))).collect()
    expected = [(page_id, html or "") for page_id, _, html in pages]
    assert sorted_rows((row.page_id, row.html) for row in restored) == sorted_rows(
        expected
    )
    assert {row.url for row in restored if row.page_id == 5} == {
        "https://example.com/copy"
    }


def test_restores_pages_from_third_party_archive(spark, tmp_path):
    def make_warc_record(record_type, url, block=b"", **extra_headers):
        return serialize_record(
            {
                **HEADERS,
                "WARC-Type": record_type,
                "WARC-Target-URI": url,
                **extra_headers,
            },
            block,
        )

    orphan_revisit = make_warc_record(
        "revisit", "b", **{"WARC-Payload-Digest": "sha1:ELSEWHERE"}
    )
    records = compress_records(
        make_warc_record("request", "a"),
        make_warc_record("response", "a", b"caf\xe9"),
        orphan_revisit,
    )
    (tmp_path / "a.warc.zst").write_bytes(records + b"made-up rubbish")
    restored = warc.restore_pages(
        warc.read_archives(spark, str(tmp_path), strict=False)
    )
    assert sorted_rows(restored.collect()) == [
        (None, "a", "caf\ufffd"),
        (None, "b", None),
    ]


def test_archives_are_standard_zstd_with_leading_dictionary_frame(written):
    pages, archive_dir = written
    files = sorted(archive_dir.glob("*.warc.zst"))
    decompressed = b""
    assert len(files) > 2
    for path in files:
        data = path.read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        decompressed += decompressor.stream_reader(data, read_across_frames=True).read()
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
    assert b"WARC-Target-URI: a%20b%0D%0AWARC-Type:%20x\r\n" in decompressed
    assert b"WARC-Target-URI: about:blank\r\n" in decompressed


def test_reads_uncompressed_dictionary_folded_headers_and_base32_digests():
    dictionary = zstandard.train_dictionary(
        2048, [random_text(n, 40).encode() for n in range(200)]
    )
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    headers = {
        **HEADERS,
        "Note": "two\r\n\tlines",
        "WARC-Block-Digest": f"sha1:{digest}",
    }
    dictionary_prefix = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    skippable_frame = struct.pack("<II", 0x184D2A53, 3) + b"abc"
    records = serialize_record(headers, b"hello"), serialize_record(HEADERS, b"")
    first, second = read(
        dictionary_prefix
        + skippable_frame
        + compress_records(*records, dictionary=dictionary)
    )
    assert first.offset == len(dictionary_prefix + skippable_frame)
    assert (first.headers["note"], first.payload, second.payload) == (
        "two lines",
        b"hello",
        b"",
    )


# These records are intentionally corrupt.
@pytest.mark.parametrize(
    ("frame", "complaint"),
    [
        (
            compress_records(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")),
            "no WARC header",
        ),
        (
            compress_records(VALID_RECORD.replace(b"WARC-Date:", b"WARC Date")),
            "no field",
        ),
        (
            compress_records(VALID_RECORD.replace(b"WARC-Date", b"Date")),
            "missing field warc-date",
        ),
        (
            compress_records(VALID_RECORD.replace(b"WARC-Date", b"WARC-Type")),
            "repeated field",
        ),
        (
            compress_records(VALID_RECORD.replace(b"Length: 5", b"Length: 6")),
            "Content-Length",
        ),
        (
            compress_records(VALID_RECORD.replace(b"Length: 5", b"Length: -5")),
            "Content-Length",
        ),
        (compress_records(VALID_RECORD[:-2]), "Content-Length"),
        (compress_records(VALID_RECORD + VALID_RECORD), "Content-Length"),
        (
            compress_records(
                serialize_record({**HEADERS, "WARC-Payload-Digest": "sha256:00"}, b"x")
            ),
            "digest",
        ),
        (compress_records(VALID_RECORD)[:-4] + b"\0\0\0\0", "checksum"),
        (
            compress_records(serialize_record(HEADERS, bytes(2**21))),
            "over 1048576 bytes",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(frame, complaint):
    before, corrupt, after = read(
        compress_records(VALID_RECORD) + frame + compress_records(VALID_RECORD)
    )
    assert complaint in corrupt.error and corrupt.offset == len(
        compress_records(VALID_RECORD)
    )
    assert before.payload == after.payload == b"hello"


def test_reports_frame_truncated_at_any_offset():
    frame = compress_records(VALID_RECORD)
    for end in range(1, len(frame)):
        errors = [record.error for record in read(frame + frame[:end])]
        assert errors == [None, "the file ends inside a frame"]


def test_byte_corruption_never_crashes_reader_or_silently_alters_payload():
    dictionary = zstandard.train_dictionary(
        512, [random_text(n, 40).encode() for n in range(200)]
    )
    original = dictionary_frame(dictionary) + compress_records(
        VALID_RECORD, VALID_RECORD, dictionary=dictionary
    )
    for offset, bit_mask in product(range(len(original)), (1, 4, 32, 128, 255)):
        corrupt = bytearray(original)
        corrupt[offset] ^= bit_mask
        records = read(bytes(corrupt))
        assert records and all(
            record.error or record.payload == b"hello" for record in records
        )


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        compress_records(VALID_RECORD) + b"made-up rubbish"
    )
    with pytest.raises(Exception, match="not a Zstandard frame"):
        warc.read_archives(spark, str(tmp_path)).collect()
    records = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.error for row in records] == [None, "not a Zstandard frame"]


@pytest.mark.parametrize("pages", [[], [(1, "u", "too little for a dictionary")]])
def test_empty_and_single_row_tables_round_trip(spark, tmp_path, pages):
    warc.write_archives(spark.createDataFrame(pages, PAGES_SCHEMA), f"{tmp_path}/out")
    records = warc.read_archives(spark, f"{tmp_path}/out")
    assert (
        warc.page_index(records).count()
        == warc.restore_pages(records).count()
        == len(pages)
    )
