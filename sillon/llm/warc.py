"""Read and write web pages as Zstandard WARC archives. Each task processes whole files, record by record."""

from __future__ import annotations

import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sillon.llm import warc_format
from sillon.llm.frames import group_count, group_one_per_partition, sanitize_text
from sillon.operators.keys import join_per_key_aggregate
from sillon.shipping import ship_library
from sillon.sources.folders import Location, materialize, resolve_task_file_system

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
    }
)

# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_BYTES = 512
_DICTIONARY_BYTES = 2**15
_DICTIONARY_SAMPLES, _SAMPLE_BYTES = 256, 4096
_BATCH_BYTES = 4 * 2**20


def _record_id(page_id: int | None, digest: str, occurrence: int = 0) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {occurrence}').urn}>"


def _iter_page_records(
    pages: pa.Table, revisits: pa.Table, date: str
) -> Iterator[bytes]:
    """Yield one archive's records in a deterministic order, independent of the shuffle."""
    response_ids = {
        (row["page_id"], row["sha1"]): row["response_id"]
        for row in revisits.to_pylist()
    }
    occurrences = {}
    for page in pages.sort_by(
        [(name, "ascending") for name in ("page_id", "url", "payload")]
    ).to_pylist():
        page_id = page["page_id"]
        payload = page["payload"]
        key = (page_id, hashlib.sha1(payload).digest())
        digest = warc_format.labelled_digest(payload)
        occurrence = occurrences[key] = occurrences.get(key, -1) + 1
        is_revisit = key in response_ids and (
            response_ids[key] != page_id or occurrence > 0
        )
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page_id, digest, occurrence),
            "WARC-Date": date,
            "WARC-Target-URI": quote(page["url"], safe=string.punctuation)
            or "about:blank",
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
        }
        if is_revisit:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = _record_id(response_ids[key], digest)
            fields["Refers-To-Page-ID"] = response_ids[key]
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        block = warc_format.format_message(
            "HTTP/1.1 200 OK", http_fields, b"" if is_revisit else payload
        )
        yield warc_format.format_record(fields, block)


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the format's optional compression dictionary, or return None if there are too few records."""
    samples = [
        record[:_SAMPLE_BYTES]
        for record in records[:: -(-len(records) // _DICTIONARY_SAMPLES)]
    ]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8, f=17)
    except zstandard.ZstdError:
        return None


def _write_archive(folder_uri: str, filename: str, records: list[bytes]) -> pa.Table:
    """Write to a hidden staging file and rename it, so task retries are idempotent and publish only complete files."""
    dictionary = _train_dictionary(records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    file_system, folder = resolve_task_file_system(folder_uri)
    staging_path = f"{folder}/_staging-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        staging_path, compression=None, buffer_size=2**20
    ) as stream:
        if dictionary:
            stream.write(warc_format.format_dictionary_frame(dictionary.as_bytes()))
        for record in records:
            stream.write(compressor.compress(record))
        size = stream.tell()
    file_system.move(staging_path, f"{folder}/{filename}")
    return pa.table(
        {
            "archive": [f"{folder_uri}/{filename}"],
            "records": [len(records)],
            "bytes": [size],
        }
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder and return ``archive, records, bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by digest: the page with the largest id becomes the
    response, and the rest, including duplicates of its row, become revisits. Null ids sort lowest, null html is
    treated as empty, and a null URL becomes ``about:blank``. Empty input produces an empty folder.

    Pages are shuffled once, into archives of about ``archive_bytes`` uncompressed. They are hash-partitioned by id
    and payload, so only rows that match on both are forced into the same archive. Responses are selected using
    only digests, which are partially aggregated before their shuffle.
    """
    folder = Location(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    ship_library(pages.sparkSession)
    folder_uri = folder.uri()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    page_id = F.col("page_id").cast("long")
    payload = sanitize_text("html").cast("binary")
    num_archives = group_count(pages, F.length(payload) + _HEADER_BYTES, archive_bytes)
    archive_id = (
        F.pmod(F.xxhash64(page_id, payload), F.lit(num_archives))
        .cast("int")
        .alias("number")
    )
    df = pages.select(
        archive_id,
        page_id.alias("page_id"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    candidates = df.where(F.length("payload") >= min_revisit_bytes)
    digests = materialize(
        candidates.select("number", "page_id", F.unhex(F.sha1("payload")).alias("sha1"))
    )
    responses = digests.groupBy("sha1").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("pages")
    )
    revisits = join_per_key_aggregate(
        digests, responses.where(F.col("pages") > 1), ["sha1"], "inner"
    )

    def write_group(group: pa.Table, group_revisits: pa.Table) -> pa.Table:
        filename = f"pages-{group['number'][0].as_py():08d}.warc.zst"
        return _write_archive(
            folder_uri, filename, list(_iter_page_records(group, group_revisits, date))
        )

    archives = group_one_per_partition(df, "number", num_archives).cogroup(
        group_one_per_partition(revisits, "number", num_archives)
    )
    return materialize(
        archives.applyInArrow(write_group, "archive string, records long, bytes long")
    )


def _read_archive(
    uri: str, file_size: int, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_task_file_system(uri)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(file_system.open_input_file(path), 2**20) as stream:
        for frame in warc_format.read_frames(stream, file_size, max_record_bytes):
            row = {
                "archive": uri,
                "offset": frame.offset,
                "length": frame.length,
                "problem": frame.problem,
            }
            try:
                rows.append(
                    row
                    if frame.problem
                    else row | warc_format.parse_record(frame.content)._asdict()
                )
            except warc_format.WarcError as error:
                rows.append(row | {"problem": str(error)})
            buffered_bytes += len(frame.content or b"") + _HEADER_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, *, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read the ``*.warc.zst`` files under ``path``, one row per record. Empty folders and files produce no rows.

    Returns each record's ``archive``, ``offset`` and compressed ``length``; all header ``fields``; the extracted
    ``record_type``, ``record_id``, ``url``, ``payload_digest`` (without the algorithm prefix), ``page_id`` and
    ``refers_to``; and ``payload`` and ``payload_bytes``. A revisit's digest and size describe the original payload.

    A corrupt frame, an invalid record or one over ``max_record_bytes`` produces a row with its location and a
    ``problem``, and reading continues with the next record. Files are streamed, so they can be of any size.
    """
    ship_library(spark)
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from _read_archive(file["path"], file["length"], max_record_bytes)

    records = files.select("path", "length").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    fields = F.col("fields")
    return records.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "url": fields["warc-target-uri"],
            "payload_digest": F.substring_index(fields["warc-payload-digest"], ":", -1),
            "page_id": fields["page-id"].try_cast("long"),
            "refers_to": fields["refers-to-page-id"].try_cast("long"),
        }
    )
