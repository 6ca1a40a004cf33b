"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from pixloom.llm import warc
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_archive_paths_df(spark, path):
    return create_small_dataframe(spark, [(str(path),)], "archive STRING")


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, as_if_large):
    large_html = "é" * 500
    small_html = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        (1, "http://a/1", large_html, 9),
        (None, "u", large_html, 9),
        (9, None, large_html, None),
        (9, None, large_html, None),
    ]
    rows += [
        (2, "u", small_html, None),
        (3, "u", small_html, None),
        (4, "a\r\nWARC-Type: revisit é", fake_header, None),
    ]
    rows += [(5, "", None, None), (6, "u", "", None)]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    records_df = warc.summarize_records(
        warc.read_chunks(
            warc.write_archives(pages_df, str(tmp_path), chunk_bytes=250), 333
        )
    )
    expected = []
    for page_id, _, html, original_id in rows:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_same_rows(records_df.drop("url"), expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_oversized_payload_is_read_in_chunks_with_running_digests(spark, tmp_path):
    html = generate_text(1, 1000) * 600
    archives_df = warc.write_archives(
        create_small_dataframe(spark, [(1, "http://a/", html)], PAGES_SCHEMA),
        str(tmp_path),
    )
    chunks = warc.read_chunks(archives_df).sort("chunk_no").collect()
    payload = b""
    for row in chunks:
        payload += row.chunk
        assert len(row.chunk) <= warc.CHUNK_BYTES
        assert (row.bytes_so_far, row.digest_so_far) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
    assert payload == html.encode()
    assert [row.last for row in chunks] == [False, False, False, True]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-20], lambda data: data.replace(b"<p>", b"<b>")]
)
def test_reads_uncompressed_archive_and_raises_with_filename_when_corrupt(
    spark, tmp_path, damage
):
    warc.write_archives(
        create_small_dataframe(spark, [(1, "http://a/", "<p>" * 20)], PAGES_SCHEMA),
        str(tmp_path),
    )
    uncompressed = gzip.decompress(next(tmp_path.glob("*.warc.gz")).read_bytes())
    (tmp_path / "plain.warc").write_bytes(uncompressed)
    assert (
        warc.read_chunks(make_archive_paths_df(spark, tmp_path / "plain.warc"))
        .collect()[0]
        .chunk
        == b"<p>" * 20
    )
    (tmp_path / "damaged.warc").write_bytes(damage(uncompressed))
    with pytest.raises(PythonException, match="damaged.warc"):
        warc.read_chunks(
            make_archive_paths_df(spark, tmp_path / "damaged.warc")
        ).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    archives_df = warc.write_archives(
        create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert warc.summarize_records(warc.read_chunks(archives_df)).collect() == []
