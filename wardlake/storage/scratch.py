"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlake.storage.files import ManagedFolder, qualify_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back to truncate its lineage.

    Unlike ``checkpoint()``, Parquet allows column pruning and gives the planner the actual size
    for broadcast decisions, rather than an estimate that compounds with each loop iteration.
    The table is removed no later than application exit.
    """
    spark = df.sparkSession
    temp_dir = ManagedFolder(spark, get_shared_dir(spark), "scratch")
    df.write.parquet(temp_dir.path)
    _register_cleanup(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir.path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so grouping or joining on it needs no shuffle.

    Each task writes one file per bucket, so it should hold few keys. Spark only supports bucketing
    for catalog tables, so the table is briefly registered under a random name.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    temp_dir = ManagedFolder(spark, get_shared_dir(spark), "scratch")
    writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, temp_dir.path))
    try:
        _register_cleanup(temp_dir)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, remove the tables that this thread materialized inside the block."""
    temp_dirs: list[ManagedFolder] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def _register_cleanup(temp_dir: ManagedFolder) -> None:
    if (temp_dirs := _scoped_temp_dirs.get()) is None:
        temp_dir.remove_at_exit()
    else:
        temp_dirs.append(temp_dir)
