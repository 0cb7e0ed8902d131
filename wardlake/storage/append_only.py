"""An append-only table that inserts each key once and never updates existing rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlake.functions.names import quoted
from wardlake.storage import files
from wardlake.storage.scratch import materialize
from wardlake.storage.table import Table

_BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table partitioned by batch ID, from 0. Each batch stores only rows with a new ``key``.

    Batches are deduplicated against the table itself. A state store would have to retain every key
    indefinitely, and would shuffle all duplicates of a frequently replayed row to a single task.
    """

    spark: SparkSession
    path: str
    key: str

    def exists(self) -> bool:
        """Check whether the first batch has been committed."""
        return self._batch(0).is_complete()

    def file_schema(self) -> StructType:
        """Return the schema of the data files, without the partition column."""
        return self._batch(0).schema()

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._rows_by_batch().drop(_BATCH_COLUMN)

    def append_unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append and return the rows with new keys. Retrying a committed batch writes nothing.

        ``df`` must be deduplicated and have non-null keys.
        """
        batch = self._batch(batch_id)
        if not batch.is_complete():
            batch.replace(self._unseen(materialize(df), batch_id) if batch_id else df)
        return batch.read()

    def _unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        # When keys increase across batches, the range filter lets Parquet skip earlier files.
        # For small batches, the semi join also avoids shuffling the stored keys.
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        existing_df = (
            self._rows_by_batch()
            .filter(
                (col(_BATCH_COLUMN) < batch_id)
                & col(self.key).between(min_key, max_key)
            )
            .join(df, self.key, "left_semi")
        )
        return df.join(existing_df, self.key, "left_anti").select(
            *map(quoted, df.columns)
        )

    def _rows_by_batch(self) -> DataFrame:
        schema = self.file_schema().add(_BATCH_COLUMN, "long")
        return self.spark.read.schema(schema).parquet(self.path)

    def _batch(self, batch_id: int) -> Table:
        return Table(self.spark, files.join(self.path, f"{_BATCH_COLUMN}={batch_id}"))
