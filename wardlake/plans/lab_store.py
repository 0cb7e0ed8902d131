"""Upserts and date-range reads for the year-partitioned lab results table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardlake.cleaning import recipes
from wardlake.functions.dates import timestamp_ntz_literal
from wardlake.operators.joins import join_null_safe
from wardlake.plans import incremental
from wardlake.plans.incremental import DEFAULT_CUTOFF, received_before
from wardlake.plans.refine import ensure_refined
from wardlake.sources.folder import SourceFolder
from wardlake.storage.lake import LAB_RESULTS, Lake

_YEAR_COLUMN = LAB_RESULTS.partition_by


def upsert_lab_results(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert the results received at or after ``cutoff`` into the table of earlier results.

    The table is built first if it is missing. Only files containing a replaced result are
    rewritten, and the patient master is updated if it exists. Returns the stored table with a
    ``change_type`` of 'inserted', 'updated' or 'unchanged'. Rerunning after an interruption
    returns the same result.
    """
    lake = Lake.at(spark, lake_dir)
    is_before_cutoff = received_before(cutoff)
    ensure_refined(
        SourceFolder(spark, source_dir, is_before_cutoff), lake, [LAB_RESULTS]
    )
    recipe, key = recipes.LAB_RESULTS, LAB_RESULTS.key
    merge_result = incremental.merge_delivery(
        lake, SourceFolder(spark, source_dir, ~is_before_cutoff), recipe
    )
    incremental.update_derived_tables(lake, {recipe.dataset.name: merge_result})
    results_df = join_null_safe(
        merge_result.table.read(), incremental.new_keys(merge_result, key), key, "left"
    )
    change_type_sql = (
        "IF(is_new IS NULL, 'unchanged', IF(is_new, 'inserted', 'updated'))"
    )
    return results_df.withColumn("change_type", expr(change_type_sql)).drop("is_new")


def read_lab_results_for_period(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Read the results collected in [``start``, ``end``), building the table if it is missing.

    Spark can't prune year partitions from a date filter, so the year is filtered explicitly too.
    """
    lake = Lake.at(spark, lake_dir)
    ensure_refined(SourceFolder(spark, source_dir), lake, [LAB_RESULTS])
    last_year = (end - dt.timedelta(microseconds=1)).year
    collection_date = col("collection_date")
    return (
        lake.refined(LAB_RESULTS)
        .read()
        .filter(col(_YEAR_COLUMN).between(f"{start.year:04d}", f"{last_year:04d}"))
        .filter(
            (collection_date >= timestamp_ntz_literal(start))
            & (collection_date < timestamp_ntz_literal(end))
        )
    )
