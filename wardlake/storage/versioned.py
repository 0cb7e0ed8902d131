"""A keyed, merge-on-read table stored as a snapshot plus a change set for each later version.

Corrections affect keys across the whole table, so copy-on-write would rewrite nearly every file
for each increment. Instead, each increment writes only its changed rows. Earlier versions are
immutable, which makes writes idempotent: a retry starts from the same state.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.operators.dedup import REPLACED_COLUMN, first_per_key
from wardlake.operators.joins import join_null_safe, union_all
from wardlake.storage import files
from wardlake.storage.table import Table

# Number of versions between compactions into a new snapshot. Version directories older than the
# latest snapshot are no longer read. Changing this value invalidates existing tables.
SNAPSHOT_INTERVAL = 16

_DELETED = "_deleted"
_VERSION = "_version"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one row per ``key`` and sequential versions from 0. Null is a valid key."""

    spark: SparkSession
    path: str
    key: str

    def latest_version(self) -> int | None:
        """Return the latest fully written version, or None if there is none."""
        names = files.list_names(self.spark, self.path)
        for version in sorted(
            (int(name) for name in names if name.isdigit()), reverse=True
        ):
            get_last_written_table = (
                self._changes if version % SNAPSHOT_INTERVAL else self._snapshot
            )
            if get_last_written_table(version).is_complete():
                return version
        return None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        if version is None:
            version = self.latest_version() or 0
        return self._rows_since(version - version % SNAPSHOT_INTERVAL, version)

    def changed_rows(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version`` (1 or later), as originally provided."""
        return self._changes(version).read().filter(~col(_DELETED)).drop(_DELETED)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0."""
        self._snapshot(0).replace(df)

    def upsert(self, version: int, upserts_df: DataFrame) -> None:
        """Write a version that upserts the given rows by key."""
        self._commit(version, upserts_df.withColumn(_DELETED, lit(False)))

    def replace_keys(
        self, version: int, keys_df: DataFrame, upserts_df: DataFrame
    ) -> None:
        """Write a version that replaces the rows for the keys in ``keys_df``.

        Keys must be non-null. Those with no row in ``upserts_df`` are deleted.
        """
        changes_df = keys_df.join(
            upserts_df.withColumn(_DELETED, lit(False)), self.key, "left"
        )
        self._commit(version, changes_df.fillna({_DELETED: True}))

    def _commit(self, version: int, changes_df: DataFrame) -> None:
        self._changes(version).replace(changes_df)
        if version % SNAPSHOT_INTERVAL == 0:
            self._snapshot(version).replace(
                self._rows_since(version - SNAPSHOT_INTERVAL, version)
            )

    def _rows_since(self, snapshot_version: int, version: int) -> DataFrame:
        snapshot_df = self._snapshot(snapshot_version).read()
        if version == snapshot_version:
            return snapshot_df
        changes_df = union_all(
            self._changes(v).read().drop(REPLACED_COLUMN).withColumn(_VERSION, lit(v))
            for v in range(snapshot_version + 1, version + 1)
        )
        latest_df = first_per_key(
            changes_df, self.key, order=f"{_VERSION} DESC"
        ).filter(~col(_DELETED))
        unchanged_df = join_null_safe(
            snapshot_df, changes_df.select(self.key), self.key, "left_anti"
        )
        return union_all([unchanged_df, latest_df.drop(_DELETED, _VERSION)])

    def _snapshot(self, version: int) -> Table:
        return Table(self.spark, files.join(self.path, f"{version:08d}", "snapshot"))

    def _changes(self, version: int) -> Table:
        return Table(self.spark, files.join(self.path, f"{version:08d}", "changes"))
