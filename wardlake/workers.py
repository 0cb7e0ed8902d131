"""Python worker utilities for package distribution, Arrow batch processing and file access."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.storage import files
from wardlake.storage.scratch import get_shared_dir

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]

_ROWS_PER_BATCH = 4096

_distribution_lock = threading.Lock()
_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is not installed there."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        temp_dir = files.ManagedFolder(spark, get_shared_dir(spark), "library")
        zip_path = files.join(temp_dir.path, f"{package_dir.name}-modules.zip")
        files.write_bytes(spark, zip_path, [zip_buffer.getvalue()])
        temp_dir.remove_at_exit()
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by an integer key and flat-map ``func`` over the groups. Each must fit in memory.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start], batch[start:end]

    def process_groups(batches: Batches) -> Iterator[tuple]:
        for _, group_slices in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(pa.Table.from_batches(batch for _, batch in group_slices))

    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned_df,
        lambda batches: to_column_batches(process_groups(batches)),
        schema,
    )


def to_column_batches(
    rows: Iterable[tuple], batch_size: int = _ROWS_PER_BATCH
) -> Iterator[Columns]:
    """Transpose rows into columnar batches of up to ``batch_size`` rows."""
    rows = iter(rows)
    while batch := list(islice(rows, batch_size)):
        yield list(zip(*batch, strict=True))


def locate(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a path from ``files.qualify_path`` to an Arrow file system and a path within it.

    Qualified paths are not percent-encoded, so only the scheme and authority are parsed as a URI.
    """
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    authority, _, path = path.removeprefix("//").partition("/")
    scheme = "s3" if scheme == "s3a" else scheme
    file_system, root = FileSystem.from_uri(f"{scheme}://{authority}/")
    return file_system, files.join(root, path)
