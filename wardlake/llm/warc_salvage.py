"""Read plain or gzipped WARC archives, recovering the records that follow corrupt data.

A record is valid only if its gzip checksum, version line, headers, length, terminator and block
digest are correct. After a validation failure, the reader scans for the next gzip member or version
line that passes every check. The skipped bytes are reported as a gap, so records and gaps together
account for every byte of a file. Files are distributed across tasks and streamed, never loaded
whole. A large member or record is read twice: once to validate it, and once to yield its contents.
"""

import base64
import hashlib
import io
import logging
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.workers import Batches, Columns, to_column_batches, locate, map_batches

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 22
# Maximum bytes of a gzip member or record to buffer before it has been validated.
_MAX_UNVALIDATED_BYTES = 1 << 24
_READ_BYTES = 1 << 13
_BATCH_BYTES = 1 << 22
_TASK_BYTES = 1 << 27

_log = logging.getLogger(__name__)


class ArchiveEntry(NamedTuple):
    """A byte range of a file: a record, or a gap with the ``problem`` found at its start."""

    offset: int
    length: int
    problem: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    url: str | None = None
    page_id: str | None = None
    refers_to: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


class _SizeLimitError(_CorruptRecordError):
    """Raised when a gzip member or record exceeds the size limit for the current read."""


def read_archives(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: float = math.inf,
    payloads: bool = True,
) -> DataFrame:
    """Read all records and gaps in ``*.warc`` and ``*.warc.gz`` files.

    Each row has the file's ``path`` and the ``ArchiveEntry`` fields. The payload is a record's
    block without its HTTP headers; revisit records have none. A payload must fit in a Spark row
    unless ``payloads`` is false, in which case only its size and SHA-256 are kept. Records in the
    same gzip member share its byte range. Records or members larger than ``max_record_bytes`` are
    reported as gaps. An empty file or directory produces no rows. An archive embedded in a corrupt,
    uncompressed record is indistinguishable from the records that follow it.
    """
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    num_files, total_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    num_tasks = min(
        num_files,
        max(total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism),
    )
    entries = map_batches(
        files_df.select("path").repartition(max(1, num_tasks)),
        partial(_read_files, max_record_bytes, payloads),
        "path string, offset long, length long, problem string, record_type string,"
        " record_id string, url string, page_id string, refers_to string, payload binary,"
        " payload_bytes long, payload_digest string",
    )
    return entries.withColumn("page_id", expr("try_cast(page_id AS long)"))


def quarantine_gaps(entries: DataFrame, log_dir: str) -> DataFrame:
    """Append gaps to a Parquet log and return the records. Persist ``entries`` to avoid a rescan."""
    gaps = entries.filter("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )
    gaps.write.mode("append").parquet(log_dir)
    return entries.filter("problem IS NULL").drop("problem")


def salvage_archive(
    stream: BinaryIO, max_record_bytes: float = math.inf, payloads: bool = True
) -> Iterator[ArchiveEntry]:
    """Yield the records and gaps of a seekable archive in file order."""
    size, offset, gap = stream.seek(0, io.SEEK_END), 0, None
    while offset < size:
        try:
            records, end = _read_validated_records(
                stream, offset, max_record_bytes, payloads
            )
        except _CorruptRecordError as error:
            gap = gap or ArchiveEntry(offset, 0, str(error))
            offset = _find_next_candidate_offset(stream, offset + 1, size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from (
            ArchiveEntry(offset, end - offset, None, *record) for record in records
        )
        offset, gap = end, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _read_files(
    max_record_bytes: float, payloads: bool, batches: Batches
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = locate(path)
        with io.BufferedReader(
            file_system.open_input_file(fs_path), _BATCH_BYTES
        ) as stream:
            for entry in salvage_archive(stream, max_record_bytes, payloads):
                if entry.problem:
                    _log.warning(
                        "%s: quarantined at %d, %d bytes: %s", path, *entry[:3]
                    )
                rows.append((path, *entry))
                buffered_bytes += sum(
                    len(field) for field in rows[-1] if isinstance(field, str | bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield from to_column_batches(rows)
                    rows, buffered_bytes = [], 0
    yield from to_column_batches(rows)


def _find_next_candidate_offset(stream: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        if match := _RECORD_START_PATTERN.search(
            stream.read(_READ_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return size


def _read_validated_records(
    stream: BinaryIO, offset: int, max_bytes: float, payloads: bool
) -> tuple[Iterable[tuple], int]:
    """Validate all records at an offset, then return them with their end offset."""
    try:
        records = list(
            _read_records_at(
                stream, offset, min(max_bytes, _MAX_UNVALIDATED_BYTES), payloads
            )
        )
    except _SizeLimitError:
        for _ in _read_records_at(stream, offset, max_bytes, payloads=False):
            pass
        records = _read_records_at(stream, offset, max_bytes, payloads)
    return records, stream.tell()


def _read_records_at(
    stream: BinaryIO, offset: int, max_bytes: float, payloads: bool
) -> Iterator[tuple]:
    """Yield the uncompressed record or gzip member's records at an offset, advancing the stream."""
    stream.seek(offset)
    is_compressed = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    reader = (
        io.BufferedReader(_GzipMemberReader(stream, max_bytes))
        if is_compressed
        else stream
    )
    yield _read_record(reader, max_bytes, payloads)
    while is_compressed and reader.peek(1):
        yield _read_record(reader, max_bytes, payloads)


class _GzipMemberReader(io.RawIOBase):
    """Incrementally decompresses the gzip member at a stream's current position."""

    def __init__(self, stream: BinaryIO, max_bytes: float) -> None:
        self._stream, self._room = stream, max_bytes
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressor, content = self._inflater, b""
        while not content and not decompressor.eof:
            chunk = decompressor.unconsumed_tail or self._stream.read(_READ_BYTES)
            try:
                content = decompressor.decompress(chunk, len(buffer))
            except zlib.error as error:
                raise _CorruptRecordError("gzip member is corrupt") from error
            if decompressor.eof:
                self._stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
            elif not chunk and not content:
                raise _CorruptRecordError("gzip member is cut off")
        self._room -= len(content)
        if self._room < 0:
            raise _SizeLimitError("gzip member is too large")
        buffer[: len(content)] = content
        return len(content)


def _read_record(stream: BinaryIO, max_bytes: float, payloads: bool) -> tuple:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("version line is missing")
    headers = _read_headers(stream)
    if not headers.keys() >= _REQUIRED_HEADERS:
        raise _CorruptRecordError("required header is missing")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("length is not a number")
    if (length := int(headers["content-length"])) > max_bytes:
        raise _SizeLimitError("record is too large")
    chunks = _read_block_chunks(stream, length, headers.get("warc-block-digest", ""))
    if headers.get("content-type", "").startswith("application/http"):
        chunks = _strip_http_headers(chunks)
    payload_chunks = []
    size = 0
    digest = hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
        if payloads:
            payload_chunks.append(chunk)
    header_names = ("type", "record-id", "target-uri", "page-id", "refers-to")
    metadata = tuple(headers.get(f"warc-{name}") for name in header_names)
    if headers["warc-type"] == "revisit":
        return metadata
    return (
        *metadata,
        b"".join(payload_chunks) if payloads else None,
        size,
        digest.hexdigest(),
    )


def _read_block_chunks(
    stream: BinaryIO, length: int, digest_header: str
) -> Iterator[bytes]:
    """Yield a block in chunks, then validate it. Missing or unsupported digests are ignored."""
    algorithm, _, expected_digest = digest_header.lower().partition(":")
    digest = hashlib.new(algorithm) if algorithm in _DIGESTS else None
    if (
        length > _MAX_UNVALIDATED_BYTES
        and stream.seekable()
        and not _has_block_terminator(stream, length)
    ):
        raise _CorruptRecordError("record doesn't end where its length says")
    while chunk := stream.read(min(length, _BATCH_BYTES)):
        length -= len(chunk)
        if digest:
            digest.update(chunk)
        yield chunk
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("record doesn't end where its length says")
    if digest and not _matches_digest(expected_digest, digest.digest()):
        raise _CorruptRecordError("block digest differs")


def _has_block_terminator(stream: BinaryIO, length: int) -> bool:
    """Look ahead for the block terminator, so that a corrupt length doesn't cause a long read."""
    start = stream.tell()
    stream.seek(min(start + length, stream.seek(0, io.SEEK_END)))
    terminator = stream.read(len(_BLANK_LINE))
    stream.seek(start)
    return terminator == _BLANK_LINE


def _strip_http_headers(chunks: Iterator[bytes]) -> Iterator[bytes]:
    header = b""
    for chunk in chunks:
        # The blank line may span a chunk boundary.
        header, separator, body = (header[1 - len(_BLANK_LINE) :] + chunk).partition(
            _BLANK_LINE
        )
        if separator:
            yield body
            yield from chunks


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate required header indicates a truncated record running into the next one.
        if (
            not colon
            or not text.endswith("\r\n")
            or name in headers
            and name in _REQUIRED_HEADERS
        ):
            raise _CorruptRecordError("header is malformed")
        headers[name] = value.strip()
    return headers


def _matches_digest(expected: str, digest: bytes) -> bool:
    """Return whether a hex- or base32-encoded value matches the digest."""
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
