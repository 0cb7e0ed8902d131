"""Parquet tables with an explicit schema and a success marker."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last
from pyspark.sql.types import StructType

from wardlake.storage import files

# Limits how much data a merge must rewrite for a single changed row.
MAX_ROWS_PER_FILE = 2_000_000

_SCHEMA_FILE = "_SCHEMA"
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by one column and sorted with nulls last.

    The schema is stored in a sidecar file to avoid schema inference: an empty table keeps its
    columns, and a partition value such as '2024' remains a string.
    """

    spark: SparkSession
    path: str
    sort_by: tuple[str, ...] = ()
    partition_by: str | None = None

    def is_complete(self) -> bool:
        """Return whether a write has completed, based on the success marker."""
        return files.exists(self.spark, files.join(self.path, _SUCCESS_MARKER))

    def schema(self) -> StructType:
        """Read the schema from the sidecar file."""
        if not self.is_complete():
            raise FileNotFoundError(
                f"There is no completely written table at {self.path}"
            )
        schema_json = files.read_text(self.spark, files.join(self.path, _SCHEMA_FILE))
        return StructType.fromJson(json.loads(schema_json))

    def file_schema(self) -> StructType:
        """Return the schema without the partition column, which is encoded in directory names."""
        return StructType(
            [field for field in self.schema() if field.name != self.partition_by]
        )

    def declare(self, schema: StructType) -> None:
        """Write the schema that readers use to the sidecar file."""
        files.write_text(
            self.spark, files.join(self.path, _SCHEMA_FILE), [schema.json()]
        )

    def read(self) -> DataFrame:
        """Read all rows. Filtering on the partition column enables partition pruning."""
        return self.spark.read.schema(self.schema()).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_distributed(self.distribute(df))

    def distribute(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` evenly across write tasks if the table has a sort key.

        Ranges cover both the partition column and the sort key, so a skewed partition is written
        by many tasks.
        """
        return df.repartitionByRange(*self._order()) if self.sort_by else df

    def replace_distributed(self, df: DataFrame) -> None:
        """Overwrite the entire table with a DataFrame already partitioned by ``distribute``."""
        self.writer(df).option("partitionOverwriteMode", "static").save(self.path)
        self.declare(df.schema)
        files.write_text(self.spark, files.join(self.path, _SUCCESS_MARKER))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return an overwrite-mode writer for sorted, Snappy-compressed Parquet files.

        The caller is responsible for writing the success marker.
        """
        sort_cols = self._order()
        writer = (
            (df.sortWithinPartitions(*sort_cols) if sort_cols else df)
            .write.format("parquet")
            .mode("overwrite")
            .option("compression", "snappy")
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        )
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _order(self) -> list[Column]:
        partition_order = [asc(self.partition_by)] if self.partition_by else []
        return partition_order + [asc_nulls_last(name) for name in self.sort_by]
