"""Crash-safe, copy-on-write merges into a table.

Only files containing a changed key are rewritten, with those rows removed; inserted and updated
rows go into new files. All files are staged along with the change set, then moved into place. A
fully staged merge is never lost: the next merge publishes it. The staging directory is inside the
table directory and hidden from readers, so overwriting the table also discards it.

Concurrent writers to the same table are not supported.
"""

import json
import posixpath
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, substring_index
from pyspark.sql.types import StructType

from wardlake.functions.names import quoted
from wardlake.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_null_safe,
    estimate_input_bytes,
    union_all,
)
from wardlake.session import run_concurrently
from wardlake.storage import files
from wardlake.storage.scratch import materialize
from wardlake.storage.table import Table

STAGING_DIR = "_stages"

_CHANGES_DIR = "changes"
# Marker files of a staged merge, in write order. The plan lists the files to move.
_PLAN = "plan"
_PUBLISHED = "published"
_SETTLED = "settled"
_FILE, _NUMBER = "_file", "_file_number"


@dataclass(frozen=True)
class MergeResult:
    """Result of a published merge. ``changes`` includes unsettled changes from interrupted runs."""

    table: "MergeableTable"
    changes: DataFrame
    own_stage: files.ManagedFolder | None

    def settle(self) -> None:
        """Mark the changes as fully applied downstream and remove this merge's staging files."""
        for stage_dir in self.table.stages_without(_SETTLED):
            files.write_text(self.table.spark, files.join(stage_dir, _SETTLED))
        if self.own_stage:
            # Delete the plan before the other markers so a partial cleanup never causes a replay.
            self.own_stage.remove(_PLAN)
            self.own_stage.remove()


class MergeableTable(Table):
    """A table with one row per key that supports upserts and deletes. Null is a valid key."""

    def read(self) -> DataFrame:
        """Read all rows. Raise if a merge is not fully published, since rows may be missing."""
        if self.stages_without(_PUBLISHED):
            raise FileNotFoundError(
                f"A merge into {self.path} is unfinished; run it again"
            )
        return super().read()

    def recover(self) -> DataFrame:
        """Publish any fully staged merges left by interrupted runs, then return all rows."""
        for stage_dir in self.stages_without(_PUBLISHED):
            self._publish(stage_dir)
        return self.read()

    def replace_keys(
        self, key: str, changes_df: DataFrame, upserts_df: DataFrame
    ) -> MergeResult:
        """Replace the rows for the keys in ``changes_df``, deleting keys not in ``upserts_df``.

        ``changes_df`` must be materialized. Its ``is_new`` column flags keys not yet in this table.
        """
        pending_dfs = [
            self._part(stage, _CHANGES_DIR).read()
            for stage in self.stages_without(_SETTLED)
        ]
        stage = None
        if not changes_df.isEmpty():
            stage = files.ManagedFolder(
                self.spark, files.join(self.path, STAGING_DIR), "change"
            )
            self._stage(stage.path, key, changes_df, upserts_df)
            self._publish(stage.path)
        return MergeResult(
            self,
            (
                materialize(union_all([changes_df, *pending_dfs]))
                if pending_dfs
                else changes_df
            ),
            stage,
        )

    def stages_without(self, marker: str) -> list[str]:
        """List the fully written staging directories that lack the given marker."""
        staging_root = files.join(self.path, STAGING_DIR)
        stage_dirs = [
            files.join(staging_root, name)
            for name in files.list_names(self.spark, staging_root)
        ]
        contents = {
            stage_dir: files.list_names(self.spark, stage_dir)
            for stage_dir in stage_dirs
        }
        return [
            stage_dir
            for stage_dir, names in contents.items()
            if _PLAN in names and marker not in names
        ]

    def _stage(
        self, stage_dir: str, key: str, changes_df: DataFrame, upserts_df: DataFrame
    ) -> None:
        existing_df = self.read()
        upserts_df = union_all([existing_df.limit(0), upserts_df])
        upserts_table = Table(
            self.spark, files.join(stage_dir, "added"), self.sort_by, self.partition_by
        )
        replaced_keys_df = materialize(changes_df.filter("NOT is_new").select(key))
        moves, *_ = run_concurrently(
            self.spark,
            [
                partial(
                    self._stage_remainders, stage_dir, existing_df, replaced_keys_df
                ),
                partial(upserts_table.replace, upserts_df),
                partial(self._part(stage_dir, _CHANGES_DIR).replace, changes_df),
            ],
        )
        moves |= {
            f"added/{name}": name for name in self._file_names(upserts_table.read())
        }
        plan = json.dumps({"moves": moves, "schema": upserts_df.schema.jsonValue()})
        files.write_text(self.spark, files.join(stage_dir, "draft"), [plan])
        files.move(
            self.spark, files.join(stage_dir, "draft"), files.join(stage_dir, _PLAN)
        )

    def _stage_remainders(
        self, stage_dir: str, existing_df: DataFrame, keys_df: DataFrame
    ) -> dict[str, str]:
        """Stage each affected file without the given keys; return a staged-to-target path map."""
        (key,), depth = keys_df.columns, 2 if self.partition_by else 1
        with_file_df = existing_df.withColumn(
            _FILE, substring_index("_metadata.file_path", "/", -depth)
        )
        can_broadcast = estimate_input_bytes(keys_df) <= MAX_BROADCAST_BYTES
        keys_df = broadcast(keys_df) if can_broadcast else keys_df
        # Safe to collect: bounded by the table's file list, which Spark holds for any scan.
        matched_df = join_null_safe(
            with_file_df.select(key, _FILE), keys_df, key, "left_semi"
        )
        affected_files = sorted(
            name for (name,) in matched_df.select(_FILE).distinct().collect()
        )
        if not affected_files:
            return {}
        file_numbers = pa.table(
            {_FILE: affected_files, _NUMBER: range(len(affected_files))}
        )
        unchanged_df = (
            join_null_safe(
                with_file_df.filter(col(_FILE).isin(affected_files)),
                keys_df,
                key,
                "left_anti",
            )
            .join(broadcast(self.spark.createDataFrame(file_numbers)), _FILE)
            .select(*map(quoted, self.file_schema().names), _NUMBER)
        )
        # A broadcast join keeps each file's rows colocated and sorted, so no shuffle is needed.
        partitioned_df = (
            unchanged_df
            if can_broadcast
            else unchanged_df.repartition(len(affected_files), _NUMBER)
        )
        unchanged_table = Table(
            self.spark, files.join(stage_dir, "kept"), self.sort_by, _NUMBER
        )
        unchanged_table.writer(partitioned_df).option("maxRecordsPerFile", 0).save(
            unchanged_table.path
        )

        def plan_moves(file_number: int, target: str) -> dict[str, str]:
            partition_dir = f"kept/{_NUMBER}={file_number}"
            path = files.join(stage_dir, partition_dir)
            if not files.exists(self.spark, path):
                unchanged_df.drop(_NUMBER).limit(0).write.parquet(path)
            # An input file split across several tasks produces one part file per task.
            first_part, *other_parts = (
                n for n in files.list_names(self.spark, path) if n[0] not in "._"
            )
            sibling_path = partial(posixpath.join, posixpath.dirname(target))
            targets = {first_part: target} | {
                name: sibling_path(f"{file_number}-{name}") for name in other_parts
            }
            return {
                f"{partition_dir}/{name}": target_path
                for name, target_path in targets.items()
            }

        jobs = [
            partial(plan_moves, *numbered_file)
            for numbered_file in enumerate(affected_files)
        ]
        return dict(
            move
            for moves in run_concurrently(self.spark, jobs)
            for move in moves.items()
        )

    def _publish(self, stage_dir: str) -> None:
        """Move the staged files into place. This operation is idempotent."""
        plan = json.loads(files.read_text(self.spark, files.join(stage_dir, _PLAN)))

        def move_if_exists(source: str, target: str) -> None:
            if files.exists(self.spark, files.join(stage_dir, source)):
                files.move(
                    self.spark,
                    files.join(stage_dir, source),
                    files.join(self.path, target),
                )

        run_concurrently(
            self.spark,
            [partial(move_if_exists, *paths) for paths in plan["moves"].items()],
        )
        self.declare(StructType.fromJson(plan["schema"]))
        files.write_text(self.spark, files.join(stage_dir, _PUBLISHED))

    def _part(self, stage_dir: str, name: str) -> Table:
        return Table(self.spark, files.join(stage_dir, name))

    def _file_names(self, df: DataFrame) -> list[str]:
        depth = 2 if self.partition_by else 1
        return ["/".join(path.split("/")[-depth:]) for path in df.inputFiles()]
