"""Write pages to dictionary-compressed WARC files and read them back.

Each task packs its pages into size-bounded archives, each with a compression dictionary trained on its own
first records. Payloads are deduplicated by digest; pages are shuffled only if the table of duplicates is too
large to broadcast. Output goes through Spark's own writer, so any file system that Spark supports works, and
task retries leave no duplicate files.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from laytime.llm import warc_format
from laytime.llm.frames import salted_join, limit_arrow_batches
from laytime.llm.warc_format import Message
from laytime.session import materialize
from laytime.sources.documents import replace_suffix

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)
_BATCH_BYTES = 8 << 20
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WarcWriter:
    """WARC writer settings. An archive is closed after the record that takes it past ``archive_bytes``."""

    min_revisit_bytes: int = 0
    archive_bytes: int = 32 << 20
    training_bytes: int = 2 << 20
    dictionary_bytes: int = 110 << 10
    level: int = 3

    def write(
        self, pages: DataFrame, folder: str, captured_at: datetime | None = None
    ) -> None:
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``, which must not exist.

        The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes``
        are deduplicated: the page with the largest id becomes the response record and the others become
        revisit records. Null ids rank lowest, ties go to the largest URL, and only one of any fully duplicate
        rows becomes the response. A null URL is written as 'about:blank', and spaces and control characters
        in URLs are percent-encoded. Long pages are not truncated. Empty input produces a folder with no records.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        namespace = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder} {date}")

        def build_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            rows = (row for batch in batches for row in batch.to_pylist())
            records = (
                _build_record(row, date, namespace, f"{partition_id} {index}")
                for index, row in enumerate(rows)
            )
            while sample := list(_take_until_size(records, self.training_bytes)):
                yield pa.record_batch(
                    {"archive": pa.array([self._archive(sample, records)], pa.binary())}
                )

        limit_arrow_batches(pages.sparkSession)
        archives_df = (
            self._plan(pages)
            .mapInArrow(build_archives, "archive binary")
            .selectExpr("string(archive)")
        )
        archives_df.write.options(
            maxRecordsPerFile=1, lineSep="\n", compression="none"
        ).text(folder)
        replace_suffix(pages.sparkSession, folder, ".txt", SUFFIX)

    def _archive(
        self, sample: list[bytes], remaining_records: Iterator[bytes]
    ) -> bytes:
        """Build an archive from ``sample``, then append ``remaining_records`` until the size limit is reached.

        Spark's text writer appends a line feed, so the archive ends with the header of a skippable frame
        whose content is that byte.
        """
        dictionary = warc_format.train_dictionary(
            sample, self.dictionary_bytes, self.level
        )
        compress = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True
        ).compress
        compressed_dict = zstandard.ZstdCompressor(
            self.level, write_checksum=True
        ).compress(dictionary.as_bytes())
        initial_frames = [
            warc_format.skippable_frame(compressed_dict, warc_format.DICTIONARY_MAGIC),
            *map(compress, sample),
        ]
        extra_frames = _take_until_size(
            map(compress, remaining_records),
            self.archive_bytes - sum(map(len, initial_frames)),
        )
        return b"".join(
            chain(
                initial_frames, extra_frames, [warc_format.skippable_frame(b"\n")[:-1]]
            )
        )

    def _plan(self, pages: DataFrame) -> DataFrame:
        """Return each page with a ``revisit`` flag and, if its payload is duplicated, the ``original`` page."""
        payload = coalesce(col("html").cast("binary"), lit(b""))
        page = struct(
            col("page_id").cast("bigint").alias("id"),
            col("url").cast("binary").alias("url"),
        )
        hashed_df = pages.select(
            page.alias("page"),
            payload.alias("payload"),
            unhex(sha2(payload, 256)).alias("key"),
        )

        page_counts_df = (
            hashed_df.where(F.length("payload") >= self.min_revisit_bytes)
            .groupBy("key", "page")
            .count()
        )
        payload_groups_df = page_counts_df.groupBy("key").agg(
            F.max("page").alias("original"),
            max_by("count", "page").alias("ties"),
            F.sum("count").alias("uses"),
        )
        duplicates_df = materialize(payload_groups_df.where("uses > 1"))
        row_bytes = 128 + coalesce(F.length("original.url"), lit(0))
        plan_df = salted_join(
            hashed_df,
            duplicates_df,
            ["key"],
            members="uses",
            spread_by="page",
            row_bytes=row_bytes,
            how="left",
        )
        plan_df = plan_df.withColumn(
            "revisit", coalesce(col("page") != col("original"), lit(False))
        )
        if duplicates_df.where("ties > 1").count():
            is_tied = coalesce(~col("revisit") & (col("ties") > 1), lit(False))
            numbered_df = materialize(
                plan_df.where(is_tied).withColumn(
                    "number", monotonically_increasing_id()
                )
            )
            first_per_key_df = materialize(
                numbered_df.groupBy("key").agg(F.min("number").alias("first"))
            )
            resolved_df = numbered_df.join(first_per_key_df, "key").withColumn(
                "revisit", col("number") > col("first")
            )
            plan_df = plan_df.where(~is_tied).unionByName(
                resolved_df.drop("number", "first")
            )
        return plan_df.select("page", "payload", "key", "original", "revisit")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc.zst`` files in ``folder`` as one row per record. Each file is loaded fully into task memory.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit record, ``payload``
    is null and ``refers_to`` is the page id of its response. ``archive``, ``offset`` and ``stored_bytes``
    locate the record's frame. A corrupt frame or a digest mismatch raises an error.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows, buffered_bytes = [], 0
                for offset, length, record in warc_format.iter_record_frames(
                    memoryview(content.as_buffer())
                ):
                    rows.append(
                        _record_to_row(record)
                        | {"archive": path, "offset": offset, "stored_bytes": length}
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files_df.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from ``read_warc`` output, resolving revisits to their responses."""
    responses_df = records.where("record_type = 'response'")
    revisits_df = records.where("record_type = 'revisit'").select(
        "page_id", "url", "record_id", "refers_to_record"
    )
    payloads_df = responses_df.selectExpr("record_id AS refers_to_record", "payload")
    referenced_df = materialize(
        revisits_df.groupBy("refers_to_record")
        .count()
        .join(payloads_df, "refers_to_record", "left")
    )
    resolved_df = salted_join(
        revisits_df,
        referenced_df,
        ["refers_to_record"],
        members="count",
        spread_by="record_id",
        how="left",
    )
    columns = ["page_id", "url", "string(payload) AS html"]
    return responses_df.selectExpr(*columns).union(resolved_df.selectExpr(*columns))


def _take_until_size(chunks: Iterator[bytes], byte_limit: int) -> Iterator[bytes]:
    """Yield chunks until their total size reaches ``byte_limit``. Every consumed chunk is yielded."""
    while byte_limit > 0 and (chunk := next(chunks, None)) is not None:
        byte_limit -= len(chunk)
        yield chunk


def _escape_uri(url: bytes | None) -> str:
    return _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), (url or b"about:blank").decode(errors="replace")
    )


def _build_record(row: dict, date: str, namespace: uuid.UUID, row_id: str) -> bytes:
    """Serialize a row as a WARC response or revisit record.

    For a duplicated payload, the response's record id is derived from the payload hash so other tasks can refer to it.
    """
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    is_revisit = row["revisit"]
    original_id = original and f"<{uuid.uuid5(namespace, row['key']).urn}>"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = Message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    ).to_bytes()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            original_id
            if original and not is_revisit
            else f"<{uuid.uuid5(namespace, row_id).urn}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.digest(payload)}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    return warc_format.serialize_record(headers, block)


def _record_to_row(content: bytes) -> dict:
    record = warc_format.parse_record(content)
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    message = Message.parse(record.body) if is_http else record
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "revisit":
        payload = None
        size = (
            _parse_optional_int(message.headers.get("content-length"))
            if is_http
            else None
        )
    else:
        payload = message.body
        size = len(message.body)
        expected_digest = digest
        digest = warc_format.digest(message.body)
        if (
            algorithm == "sha1"
            and len(expected_digest) == len(digest)
            and expected_digest.upper() != digest
        ):
            raise ValueError(
                f"The payload of record {headers.get('warc-record-id')} does not match its digest."
            )
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
