"""Threads of clinical notes and their addenda."""

from pyspark.sql import DataFrame

from wardlake.operators.graph import trace_to_roots
from wardlake.operators.joins import join_skewed, union_all
from wardlake.storage.scratch import materialize


def resolve_addendum_threads(notes: DataFrame) -> DataFrame:
    """Return each note's root note, depth and thread status.

    The status is 'orphaned' if the root is itself an addendum whose parent is missing, 'cycle' if
    the parent links never reach a root, and 'complete' otherwise.
    """
    notes = materialize(
        notes.filter("note_id IS NOT NULL").selectExpr(
            "note_id AS node",
            "is_addendum IS TRUE AS is_addendum",
            "IF(is_addendum, parent_note_id, NULL) AS parent",
        )
    )
    addenda_df = notes.filter("is_addendum")
    edges_df = join_skewed(
        addenda_df, notes.selectExpr("node AS parent"), "parent", "left_semi"
    )
    traced_df = trace_to_roots(edges_df)

    # Most notes are originals, which are their own roots and need no join.
    originals_df = notes.filter("NOT is_addendum").select("node")
    orphans_df = addenda_df.join(traced_df, "node", "left_anti").selectExpr(
        "node", "true AS orphaned"
    )
    roots_df = union_all([originals_df, orphans_df]).selectExpr(
        "*", "node AS root", "0L AS depth"
    )
    descendants_df = join_skewed(
        traced_df, orphans_df.withColumnRenamed("node", "root"), "root", "left"
    )
    return union_all([roots_df, descendants_df]).selectExpr(
        "node AS note_id",
        "root AS root_note_id",
        "depth",
        "CASE WHEN root IS NULL THEN 'cycle' WHEN orphaned THEN 'orphaned' ELSE 'complete' END"
        " AS thread_status",
    )
