"""Write web pages to WARC 1.1 archives, deduplicating payloads with revisit records."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2

from wardlake.llm.corpus import stored
from wardlake.llm.words import slice_batches
from wardlake.operators.joins import join_skewed
from wardlake.storage import files
from wardlake.workers import Batches, Columns, locate, map_batches

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``); return ``path`` and ``n_records``.

    Among identical payloads of at least ``min_revisit_bytes``, rows with the lowest id are written
    as responses and the rest as revisits. Null HTML is treated as empty, a null URL becomes a URN,
    and a page with a null id is always a response that no revisit references. Duplicate input rows
    are all written.

    Each record is a separate gzip member. Each task writes one hidden temporary file and then
    renames it, so task retries leave no partial or duplicate archives. ``folder`` must be new or
    empty, and accessible to Arrow from the executors.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    digests = stored(
        payloads.filter(f"length(payload) >= {min_revisit_bytes}").select(
            "page_id", "digest"
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(expr("min(page_id) AS original"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    revisits = stored(
        join_skewed(digests, originals, "digest").filter("page_id > original")
    )
    records = payloads.join(revisits, ["page_id", "digest"], "left")
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    written_files = stored(
        map_batches(
            records.select("page_id", "url", "payload", "digest", "original"),
            partial(
                _write_file,
                files.qualify_path(spark, folder),
                f"{date:%Y-%m-%dT%H:%M:%SZ}",
            ),
            "path string, n_records long",
        )
    )
    files.write_text(spark, files.join(folder, "_SUCCESS"))
    return written_files


def format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    """Build an uncompressed record: a revisit of page ``original`` if set, otherwise a response."""
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (
        payload if original is None else b""
    )
    record_id = _record_id(page_id, digest)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) if url else record_id,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{_record_id(original, digest)}>"
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}/{digest}").urn


def _write_file(folder: str, date: str, batches: Batches) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    file_system, root = locate(folder)
    file_system.create_dir(root)
    temp_path = files.join(root, f".{filename}.{uuid.uuid4().hex}")
    num_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in slice_batches(chain([first_batch], batches), column="payload"):
            for page in batch.to_pylist():
                record = format_record(date, **page)
                stream.write(gzip.compress(record, _COMPRESSION_LEVEL, mtime=0))
            num_records += batch.num_rows
    file_system.move(temp_path, files.join(root, filename))
    yield [files.join(folder, filename)], [num_records]
