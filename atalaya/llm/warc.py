"""Read and write web archives (WARC 1.1) compressed with a Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame that holds the dictionary. Each record is a
separate frame, which allows random access by offset, while markup and headers shared between
records are stored only once.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atalaya.llm import ragged
from atalaya.llm.runtime import ship_library
from atalaya.operators.joins import lookup_join
from atalaya.sources import filesystem

RECORDS_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, page_id bigint, "
    "url string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)

_EXTENSION = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
# A skippable frame consists of one of sixteen magic numbers followed by length-prefixed data.
_FRAME_HEADER = struct.Struct("<II")
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_SAMPLED_CHARACTERS = 16_384
_MIN_SAMPLES = 8
_MAX_CONCURRENT_RENAMES = 32


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 10_000,
    archive_bytes: int = 16 << 20,
    dictionary_bytes: int = 112_640,
    sample_records: int = 1000,
    level: int = 3,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new directory of archives.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the response
    record and the others as revisit records. Rows tied for the largest id are all responses, and
    null ids sort lowest. A null URL is written as ``about:blank``; control characters and spaces in
    URLs are percent-encoded.

    The dictionary is trained on the prefixes of up to ``sample_records`` records. An archive rolls
    over once it reaches ``records_per_archive`` records or ``archive_bytes`` of compressed records,
    so it fits in a task's memory regardless of page size. Files are written and committed by Spark,
    so a failed or retried task leaves no partial archive.
    """
    spark = pages.sparkSession
    ship_library(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        "page_id",
        F.make_valid_utf8(F.coalesce("url", F.lit(_PLACEHOLDER_URL))).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    dictionary = _train_dictionary(pages, date, dictionary_bytes, sample_records, level)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    dictionary_frame = (
        _FRAME_HEADER.pack(_DICTIONARY, len(compressed_dict)) + compressed_dict
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        frames = (
            compressor.compress(_serialize_record(date, **page))
            for batch in ragged.split_batches_by_size(batches, "payload")
            for page in batch.to_pylist()
        )
        for frame_batch in _batch_frames(frames, records_per_archive, archive_bytes):
            yield pa.record_batch(
                {"archive": [b"".join([dictionary_frame, *frame_batch])]}
            )

    def rename_archive(filename: str) -> None:
        filesystem.rename(
            spark,
            f"{output_dir}/{filename}",
            filename.removesuffix(".txt") + _EXTENSION,
        )

    archives = _mark_revisits(pages, min_revisit_bytes).mapInArrow(
        build_archives, "archive binary"
    )
    # The text writer copies bytes verbatim but requires a line separator after each row. Use an
    # empty skippable frame, which every Zstandard reader ignores.
    writer = archives.select(F.col("archive").cast("string")).write
    separator = _FRAME_HEADER.pack(_SKIPPABLE, 0).decode("ascii")
    writer.option("maxRecordsPerFile", 1).text(output_dir, "none", separator)
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_archive, filesystem.list_data_files(spark, output_dir)))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory written by ``write_warc`` into a DataFrame with ``RECORDS_SCHEMA``.

    ``offset`` is the byte offset of the record's frame in ``archive``. A revisit record has a null
    ``payload``, but carries the original payload's size and digest (Base32 SHA-1) and the original
    page's id in ``refers_to``. A frame or payload checksum mismatch fails the read.
    """
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, record in _iter_frames(memoryview(content.as_buffer())):
                    records.append(
                        {"archive": path, "offset": offset} | _parse_record(record)
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes > ragged.BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{_EXTENSION}")
    return (
        reader.load(input_dir)
        .select("path", "content")
        .mapInArrow(parse_archives, RECORDS_SCHEMA)
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for duplicates, the ``original`` page."""
    pages = pages.select(
        "page_id", "url", F.col("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_duplicate = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return lookup_join(pages, originals.drop("copies"), ["content"], "left").select(
        "page_id",
        "url",
        "payload",
        F.when(is_duplicate, F.col("original")).alias("original"),
    )


def _batch_frames(
    frames: Iterable[bytes], max_frames: int, target_bytes: int
) -> Iterator[list[bytes]]:
    """Yield batches of frames, flushing when one reaches ``max_frames`` or ``target_bytes``."""
    batch, batch_bytes = [], 0
    for frame in frames:
        batch.append(frame)
        batch_bytes += len(frame)
        if len(batch) >= max_frames or batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _train_dictionary(
    pages: DataFrame, date: str, dictionary_bytes: int, sample_records: int, level: int
) -> bytes:
    row_hash = F.xxhash64("page_id", "url")
    html_prefix = (
        F.substring("html", 1, _SAMPLED_CHARACTERS).cast("binary").alias("payload")
    )
    # Downsample to about twice the required rows first to keep the sort small.
    modulus = max(1, pages.count() // (2 * sample_records))
    sampled_pages = pages.where(F.pmod(row_hash, F.lit(modulus)) == 0).select(
        "page_id", "url", html_prefix
    )
    samples = [
        _serialize_record(date, **page.asDict())
        for page in sampled_pages.orderBy(row_hash).take(sample_records)
    ]
    samples += [_serialize_record(date, None, _PLACEHOLDER_URL, b"")] * (
        _MIN_SAMPLES - len(samples)
    )
    dictionary = zstandard.train_dictionary(
        dictionary_bytes, samples, k=200, d=8, split_point=1.0, level=level
    )
    return dictionary.as_bytes()


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: Mapping | None = None,
) -> bytes:
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(fields["Content-Length"])]
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_headers["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    if is_response and (_digest(payload), len(payload)) != (digest, size):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        magic, length = _FRAME_HEADER.unpack_from(archive, start)
        if magic & ~0xF == _SKIPPABLE:
            end = start + _FRAME_HEADER.size + length
            if magic == _DICTIONARY:
                dictionary = zstandard.decompress(archive[end - length : end])
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            frame = decompressor.decompressobj()
            parts = []
            end = start
            while not frame.eof:
                if not (chunk := archive[end : end + 8192]):
                    raise ValueError("the archive ends within a record")
                parts.append(frame.decompress(chunk))
                end += len(chunk) - len(frame.unused_data)
            yield start, b"".join(parts)
        start = end


def _head(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    """Build a deterministic record id, so that revisits and retried tasks can recompute it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_id} {url}').urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
