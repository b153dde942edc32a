"""Round-trip tests for WARC archives. The pages and file corruption are synthetic."""

import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from atalaya.llm import queries
from atalaya.llm.warc import read_warc, write_warc
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    sample,
    table,
    write_corpus,
)
from tests.support import assert_same_rows


def test_stores_each_payload_under_largest_page_id(spark, tmp_path, as_if_large):
    pages = [
        *make_edge_case_documents(),
        (0, "x"),
        (-1, "x"),
        (2, "\r\n\r\nWARC/1.1\r\n"),
        (3, "y"),
        (3, "y"),
    ]
    urls = [None, "", "http://a.test/é b\r\nWARC-Type: x"]
    rows = [(page_id, urls[n % 3], html) for n, (page_id, html) in enumerate(pages)]
    actual_df = queries.archived_pages(spark, write_corpus(tmp_path, pages=rows))
    assert_same_rows(actual_df, brute_force.build_archive_index(pages))


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    pages = sample("pages", "page_id", "url", "html")
    archive_dir = tmp_path / "archives"
    pages += [(-1, "http://a.test/", "tiny"), (-2, "http://a.test/", "tiny")]
    options = {"captured_at": datetime(2025, 1, 2, tzinfo=UTC), "min_revisit_bytes": 5}
    pages_df = table(spark, "pages", pages).coalesce(1)
    write_warc(
        pages_df, str(archive_dir), records_per_archive=20, sample_records=30, **options
    )
    records = read_warc(spark, str(archive_dir)).collect()
    assert_same_rows(
        [(row.page_id, row.url, row.payload.decode()) for row in records], pages
    )
    assert len({record.record_id for record in records}) == len(pages)

    archives = {file.name: file.read_bytes() for file in archive_dir.glob("*.warc.zst")}
    assert len(archives) == -(-len(pages) // 20)
    size_with_dict = size_without_dict = 0
    for record in records:
        archive = archives[record.archive.rpartition("/")[2]]
        magic, dict_size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + dict_size])
        )
        remaining_bytes = archive[record.offset :]
        decompressor = zstandard.ZstdDecompressor(dictionary)
        assert (
            zstandard.get_frame_parameters(remaining_bytes).dict_id
            == dictionary.dict_id()
            != 0
        )
        frame_decoder = decompressor.decompressobj()
        content = frame_decoder.decompress(remaining_bytes)
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"WARC-Date: 2025-01-02T00:00:00Z" in content
        assert content.endswith(record.payload + b"\r\n\r\n")
        assert (
            content
            in decompressor.stream_reader(io.BytesIO(archive), 8192, True).read()
        )
        size_with_dict += len(remaining_bytes) - len(frame_decoder.unused_data)
        size_without_dict += len(zstandard.compress(content))
    assert size_with_dict < 0.8 * size_without_dict


def test_archives_roll_over_at_size_limit_without_splitting_pages(spark, tmp_path):
    pages = [
        (n, "http://a.test/", generate_text(n, 20_000 if n == 5 else 2000))
        for n in range(30)
    ]
    archive_dir = tmp_path / "archives"
    size_limit = 10_000
    write_warc(
        table(spark, "pages", pages).coalesce(1),
        str(archive_dir),
        archive_bytes=size_limit,
    )
    records_df = read_warc(spark, str(archive_dir))
    assert_same_rows(records_df.selectExpr("page_id", "url", "string(payload)"), pages)
    offsets = records_df.toPandas().groupby("archive").offset
    assert 5 < len(offsets) < len(pages)
    assert (offsets.max() - offsets.min() < size_limit).all()


def test_read_fails_on_truncated_archive(spark, tmp_path):
    write_warc(
        table(spark, "pages", [(1, None, "<p>text")]), str(tmp_path / "archives")
    )
    (file,) = tmp_path.glob("archives/*.warc.zst")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / file.name).write_bytes(file.read_bytes()[:-20])
    with pytest.raises(PythonException, match="ends within a record"):
        read_warc(spark, str(tmp_path / "cut")).collect()
