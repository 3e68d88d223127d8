"""Reader and writer for web archives (WARC 1.1) with one gzip member per record.

Tasks stream archives through Arrow filesystems to avoid loading a whole archive into memory.
"""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from io import BytesIO
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starload.llm.rows import materialize_for_join, wrap_rows, empty_if_null
from starload.operators.joins import having, lookup
from starload.sources.folder import Folder
from starload.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 16 << 10
BUFFER_BYTES = 2 << 20

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record cannot be decompressed or does not match its headers."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page, and return each ``archive`` with its ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the rest as revisits. Rows that tie on that id are all
    responses. Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and
    a null id is omitted from the headers.

    ``output_dir`` must be new or empty. Each partition writes one archive, which is moved into
    place only once complete. A retried task overwrites its own archive.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    uri = target.create()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first := next(partition_pages, None)) is None:
            return
        fs, path = _file_system(uri)
        name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        temp_name = f"_draft-{uuid4().hex}"
        with fs.open_output_stream(f"{path}/{temp_name}", None, BUFFER_BYTES) as stream:
            for count, page in enumerate(chain([first], partition_pages), 1):
                record = _build_page_record(page, date, f"{name}/{count}")
                stream.write(zlib.compress(record, compression_level, _GZIP_FORMAT))
        fs.move(f"{path}/{temp_name}", f"{path}/{name}")
        yield pa.record_batch({"archive": [f"{uri}/{name}"], "records": [count]})

    rows = wrap_rows(pages, id_column, html_column, url=empty_if_null(url_column))
    rows = rows.withColumn("content", F.unhex(F.sha2("text", 256)))
    originals = (
        rows.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("id").alias("original"), F.max("id").alias("latest"))
        .where("original < latest")
        .drop("latest")
    )
    output_rows = lookup(
        rows, materialize_for_join(originals), "content", skewed=True
    ).selectExpr(
        "doc_id", "url", "binary(text) AS payload", "nullif(original, id) AS original"
    )
    return materialize(
        output_rows.mapInArrow(write_partition, "archive string, records long")
    )


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = 1 << 30,
    streamed: bool = True,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one row per record; see ``RECORD_SCHEMA``.

    Header names are lowercased. ``payload`` is the HTTP body, or the whole block if there are no
    HTTP headers, and ``payload_digest`` is its Base32-encoded SHA-1. Revisit records have a null
    payload and the digest declared in their headers.

    ``problem`` is null if the checksum, framing and all declared digests are valid. A record that
    is corrupt or decompresses to more than ``max_record_bytes`` produces a row with its offset and
    problem, and reading resumes at the next gzip member.

    Disable ``streamed`` for storage only Spark can access; tasks then load whole archives in memory.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with (
                _open(file["path"]) if streamed else BytesIO(file["content"])
            ) as stream:
                for record in read_records(stream, max_record_bytes):
                    yield record | {"archive": file["path"]}

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    archives = files.selectExpr(
        "_metadata.file_path AS path", *([] if streamed else ["content"])
    )
    return archives.mapInArrow(
        lambda batches: _batch_records(read_partition(batches)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit record's payload from its response. Other records are unchanged.

    The join key is the referenced record id, falling back to the declared payload digest if there
    is none. If the response is missing or corrupt, the payload stays null and ``problem`` is set.
    ``records`` is scanned three times, so materialize it first if the archives are remote.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    join_key = F.coalesce(F.col("headers")["warc-refers-to"], "payload_digest")
    revisits = materialize(
        records.where(is_revisit).drop("payload").withColumn("name", join_key)
    )
    response_keys = F.explode(
        F.array(F.col("headers")["warc-record-id"], "payload_digest")
    ).alias("name")
    responses = records.where("record_type = 'response'").select(
        response_keys, "payload"
    )
    revisited = having(
        responses,
        materialize_for_join(revisits.select("name").distinct()),
        "name",
        skewed=True,
    )
    payloads = revisited.groupBy("name").agg(F.min("payload").alias("payload"))
    problem = F.when(F.isnull("payload"), "the revisited response is missing")
    resolved = lookup(revisits, payloads, "name", skewed=True).withColumn(
        "problem", problem
    )
    return records.where(~is_revisit).union(resolved.select(records.columns))


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield the records of one archive in order."""
    reader = _GzipMemberReader(stream)
    while reader.fill():
        offset = reader.offset
        try:
            record = _parse_record(reader.unpack(max_record_bytes))
        except CorruptRecordError as error:
            record = {"problem": str(error)}
        yield record | {"offset": offset}


class _GzipMemberReader:
    """Decompresses a stream's gzip members one at a time, passing small chunks to zlib."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = memoryview(b"")
        self.offset = 0

    def fill(self) -> bool:
        """Refill the buffer if it is empty, and return whether any data remains."""
        self._unread = self._unread or memoryview(self._stream.read(BUFFER_BYTES))
        return bool(self._unread)

    def unpack(self, max_bytes: int) -> bytes:
        start = self.offset
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        chunks = []
        size = 0
        try:
            while not decompressor.eof:
                if not self.fill():
                    raise zlib.error("the archive ends within it")
                compressed = self._unread[:READ_BYTES]
                chunk = decompressor.decompress(compressed)
                if (size := size + len(chunk)) <= max_bytes:
                    chunks.append(chunk)
                self._advance(len(compressed) - len(decompressor.unused_data))
        except zlib.error as error:
            self._find_member(start + 1)
            raise CorruptRecordError(f"broken gzip member: {error}") from error
        if size > max_bytes:
            raise CorruptRecordError(
                f"the record has {size} bytes, more than {max_bytes}"
            )
        return b"".join(chunks)

    def _advance(self, num_bytes: int) -> None:
        self._unread, self.offset = self._unread[num_bytes:], self.offset + num_bytes

    def _find_member(self, offset: int) -> None:
        while True:
            self._stream.seek(offset)
            data = self._stream.read(BUFFER_BYTES)
            magic_index = data.find(_GZIP_MAGIC)
            if magic_index >= 0 or len(data) < len(_GZIP_MAGIC):
                self._unread, self.offset = memoryview(data), offset
                return self._advance(magic_index if magic_index >= 0 else len(data))
            offset += len(data) - len(_GZIP_MAGIC) + 1


def _parse_record(record: bytes) -> dict:
    if not record.startswith(b"WARC/"):
        raise CorruptRecordError("not a WARC record")
    headers, body = _split_headers(record)
    block = body.removesuffix(_BLANK_LINE)
    length_match = re.fullmatch(r"0*([0-9]{1,19})", headers.get("content-length", ""))
    if (
        len(block) == len(body)
        or not length_match
        or int(length_match[1]) != len(block)
    ):
        raise CorruptRecordError("Content-Length does not frame the block")
    _verify_digest(headers, "warc-block-digest", block)

    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else (None, block)
    if headers.get("warc-type") == "revisit":
        payload = None
        digest = headers.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        digest = _sha1(payload)
        if headers.get("warc-payload-digest") != f"sha1:{digest}":
            _verify_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": digest,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the start line, and the body. Repeated fields are joined."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields, body


def _verify_digest(headers: dict[str, str], field: str, data: bytes) -> None:
    if field not in headers:
        return
    algorithm, _, expected = headers[field].lower().replace("-", "").partition(":")
    if algorithm not in _DIGESTS:
        raise CorruptRecordError(f"{field} uses the unknown algorithm {algorithm}")
    digest = hashlib.new(algorithm, data).digest()
    if expected.rstrip("=") not in (
        b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise CorruptRecordError(f"{field} does not match")


def _build_page_record(page: dict, date: str, record_location: str) -> bytes:
    payload = page["payload"]
    digest = f"sha1:{_sha1(page['payload'])}"

    def make_record_id(key: object) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date}/{digest}/{key}').urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    if page["original"] is None:
        block += payload
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": make_record_id(page["doc_id"]),
        }
    else:
        headers = {
            "WARC-Type": "revisit",
            "WARC-Record-ID": make_record_id(record_location),
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
            "Refers-To-Page-ID": page["original"],
        }
    headers |= {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation) or "about:blank",
        "Page-ID": page["doc_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _file_system(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _open(uri: str) -> BinaryIO:
    fs, path = _file_system(uri)
    return fs.open_input_file(path)


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += len(record.get("payload") or b"") + 1024
        if size >= BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
