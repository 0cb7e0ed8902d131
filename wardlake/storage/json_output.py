"""JSON output with explicit nulls and ISO timestamps."""

import datetime as dt
import json
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import Any

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, struct, to_json

from wardlake.storage import files, tree

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_RECORDS_PER_CHUNK = 1000


def utc_now() -> str:
    """Return the current UTC time in ISO 8601 format, with second precision."""
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")


def write_records(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with JSON Lines files. Use this for output that grows with the data."""
    df.write.mode("overwrite").options(**_JSON_OPTIONS).json(folder)


def write_document(spark: SparkSession, path: str, fields: Mapping[str, Any]) -> None:
    """Write a single JSON object, overwriting any existing file.

    DataFrame values become arrays of records, fetched to the driver one partition at a time.
    This is intended for aggregates; use ``write_records`` or ``write_listing`` for larger output.
    """
    files.write_text(spark, path, _iter_object_chunks(fields))


def write_listing(
    path: str, fields: Mapping[str, Any], records_key: str, df: DataFrame, work_dir: str
) -> None:
    """Like ``write_document``, but add ``df`` as the last field without collecting it.

    Executors write the records as text under ``work_dir``, which must be on the same file system
    as ``path``. A single task then concatenates the part files as bytes, one chunk at a time.
    """
    spark = df.sparkSession
    prefix, _, suffix = "".join(
        _iter_object_chunks({**fields, records_key: []})
    ).rpartition("]")

    def iter_document_chunks(file_system: FileSystem, root: str) -> Iterator[bytes]:
        file_infos = file_system.get_file_info(FileSelector(root))
        part_paths = sorted(
            info.path
            for info in file_infos
            if info.size and info.base_name.startswith("part-")
        )
        yield prefix.encode()
        pending_chunk = b""
        for part_path in part_paths:
            for chunk in tree.read_chunks(file_system, part_path):
                yield pending_chunk
                pending_chunk = chunk
        yield pending_chunk.removesuffix(b",") + f"\n  ]{suffix}".encode()

    def merge_part_files(
        file_system: FileSystem, root: str, file_name: str
    ) -> list[tuple]:
        tree.write_atomically(
            file_system, root, file_name, iter_document_chunks(file_system, root)
        )
        return [(file_name,)]

    staging_dir = files.ManagedFolder(spark, work_dir, "_draft")
    try:
        records_df = df.select(concat(lit("\n    "), _row_to_json()))
        records_df.write.text(staging_dir.path, compression="none", lineSep=",")
        merge_task_df = spark.range(0, 1, 1, 1).selectExpr("'document' AS file_name")
        ((merged_name,),) = tree.map_files(
            merge_task_df, staging_dir.path, merge_part_files, "file_name string"
        ).collect()
        files.move(spark, files.join(staging_dir.path, merged_name), path)
    finally:
        staging_dir.remove()


def _row_to_json() -> Column:
    return to_json(struct("*"), _JSON_OPTIONS)


def _iter_object_chunks(fields: Mapping[str, Any]) -> Iterator[str]:
    yield "{"
    for position, (name, value) in enumerate(fields.items()):
        yield f"{',' if position else ''}\n  {json.dumps(name)}: "
        if isinstance(value, DataFrame):
            yield from _iter_array_chunks(value)
        else:
            yield json.dumps(value, indent=2).replace("\n", "\n  ")
    yield "\n}\n"


def _iter_array_chunks(df: DataFrame) -> Iterator[str]:
    records = df.select(_row_to_json()).toLocalIterator(True)
    yield "["
    separator = ""
    while batch := list(islice(records, _RECORDS_PER_CHUNK)):
        yield separator + ",".join(f"\n    {text}" for (text,) in batch)
        separator = ","
    yield "\n  ]"
