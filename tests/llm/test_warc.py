"""Tests for writing and reading WARC archives."""

import io
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from laytime.llm import frames, jobs, jobs_sql, warc_format
from laytime.llm.warc import SUFFIX, WarcWriter, read_warc, restore_pages
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import assert_same_rows, records

PAGES = [
    (
        page_id,
        f"http://site.test/{page_id}",
        f"<nav>{generate_text(0)}</nav><p>{generate_text(page_id)}",
    )
    for page_id in range(300)
]


def test_pages_round_trip_across_multiple_archives(spark, tmp_path):
    rows = PAGES + [
        (page_id, "http://hot.test/é", "<p>the same\r\n\r\nWARC/1.1 ü")
        for page_id in range(300, 450)
    ]
    rows += [
        (-1, "http://long.test/", generate_text(1, 300_000) + " " * 400_000),
        (-2, "http://empty.test/", ""),
    ]
    writer = WarcWriter(archive_bytes=20_000, training_bytes=10_000)
    writer.write(
        with_conflicting_columns(table(spark, "pages", rows)).repartition(2),
        f"{tmp_path}/out",
    )
    warc_df = read_warc(spark, f"{tmp_path}/out")
    assert sorted(
        tuple(row.values()) for row in records(restore_pages(warc_df))
    ) == sorted(rows)
    assert Counter(row["refers_to"] for row in records(warc_df)) == {
        None: 303,
        449: 149,
    }
    assert len({row["record_id"] for row in records(warc_df)}) == len(rows)
    assert len(list(tmp_path.glob(f"out/*{SUFFIX}"))) > 4


def test_standard_zstd_decoder_reads_archive_and_individual_records(spark, tmp_path):
    WarcWriter().write(
        table(spark, "pages", PAGES).coalesce(1),
        f"{tmp_path}/out",
        datetime(2024, 5, 1, tzinfo=UTC),
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob(f"out/*{SUFFIX}"))
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decoder = zstandard.ZstdDecompressor(dictionary)
    assert magic == 0x184D2A5D and dictionary.dict_id()

    index = records(read_warc(spark, f"{tmp_path}/out"))
    compressed = [
        content[row["offset"] : row["offset"] + row["stored_bytes"]] for row in index
    ]
    decompressed = [decoder.decompress(frame) for frame in compressed]
    assert decoder.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read() == b"".join(decompressed)
    assert all(
        zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        for frame in compressed
    )
    assert (
        decompressed[0].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"2024-05-01T00:00:00Z" in decompressed[0]
    )
    assert len(content) < 0.7 * sum(
        len(zstandard.compress(record)) for record in decompressed
    )


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_handles_nulls_ties_and_small_payloads(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, None, None), (2, "http://a.test/ b\r\nPage-ID: 9", "")]
    rows += [
        (None, "u", "large"),
        (3, "u", "large"),
        (4, "u", "large"),
        (4, "u", "large"),
        (4, "u", "large"),
    ]
    WarcWriter(min_revisit_bytes=5).write(
        table(spark, "pages", rows), f"{tmp_path}/out"
    )
    warc_df = read_warc(spark, f"{tmp_path}/out").select(
        "page_id", "url", "payload_bytes", "record_type", "refers_to"
    )
    assert Counter(tuple(row.values()) for row in records(warc_df)) == {
        (1, "about:blank", 0, "response", None): 1,
        (2, "http://a.test/%20b%0D%0APage-ID:%209", 0, "response", None): 1,
        (None, "u", 5, "revisit", 4): 1,
        (3, "u", 5, "revisit", 4): 1,
        (4, "u", 5, "revisit", 4): 2,
        (4, "u", 5, "response", None): 1,
    }


def test_writer_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    WarcWriter().write(table(spark, "pages", []), f"{tmp_path}/out")
    assert not records(read_warc(spark, f"{tmp_path}/out"))
    with pytest.raises(AnalysisException, match="already exists"):
        WarcWriter().write(table(spark, "pages", PAGES), f"{tmp_path}/out")


@pytest.mark.parametrize("sizes", [[1], [300], [300, 5], [3_000_000], [40] * 5_000])
def test_dictionary_training_handles_extreme_sample_sizes(sizes):
    samples = [
        warc_format.serialize_record({}, random.Random(size).randbytes(size))
        for size in sizes
    ]
    assert warc_format.train_dictionary(samples, 110 << 10, 3).dict_id()


def test_truncated_frame_or_digest_mismatch_raises(spark, tmp_path):
    # The digest is deliberately wrong.
    record = warc_format.serialize_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": "sha1:" + "A" * 32}, b"text"
    )
    frame = zstandard.compress(record)
    with pytest.raises(ValueError, match="cut off"):
        list(warc_format.iter_record_frames(memoryview(frame[:-3])))
    (tmp_path / f"bad{SUFFIX}").write_bytes(frame)
    with pytest.raises(PythonException, match="does not match its digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{small_dir}/pages.parquet'"
        )
        expected = connection.sql(jobs_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_same_rows(jobs.archived_pages(spark, small_dir).toArrow(), expected)
