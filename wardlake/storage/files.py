"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append names to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether an existing path is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_parquet_footer(spark: SparkSession, path: str) -> bytes | None:
    """Read a Parquet footer without a Spark job. Return None for a folder or non-Parquet file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isDirectory():
        return None
    with closing(file_system.open(hadoop_path)) as stream:

        def read_tail(num_bytes: int) -> bytes:
            stream.seek(max(status.getLen() - num_bytes, 0))
            return bytes(stream.readAllBytes())

        # A Parquet file ends with a 4-byte metadata length and a 4-byte magic number.
        trailer = read_tail(8)
        if not trailer.endswith(b"PAR1"):
            return None
        return read_tail(int.from_bytes(trailer[:4], "little") + 8)


def write_text(spark: SparkSession, path: str, chunks: Iterable[str] = ()) -> None:
    """Create or overwrite a UTF-8 file, holding only one chunk in memory at a time."""
    write_bytes(spark, path, (chunk.encode() for chunk in chunks))


def write_bytes(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Create or overwrite a binary file, holding only one chunk in memory at a time."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        for chunk in chunks:
            stream.write(chunk)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished file to ``target``, overwriting it atomically where supported."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_system.mkdirs(target_path.getParent())
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(source_path),
        file_system.makeQualified(target_path),
        options,
    )


class ManagedFolder:
    """A folder with a unique random name. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._spark = spark

    def remove(self, *subpath_parts: str) -> None:
        """Recursively delete the folder, or only the given subpath."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, join(self.path, *subpath_parts)
        )
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
