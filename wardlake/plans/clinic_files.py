"""Merge files delivered by external clinics into a lake, with an audit record for each file."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from wardlake.cleaning import recipes
from wardlake.cleaning.cells import ENCODING_FIXES, ISSUE_COUNT_COLUMNS, clean
from wardlake.operators.dedup import first_per_key
from wardlake.operators.joins import union_all
from wardlake.plans.incremental import merge_records, update_derived_tables
from wardlake.plans.refine import ensure_refined
from wardlake.plans.refresh import write_refined_manifest
from wardlake.session import run_concurrently
from wardlake.sources import deliveries, records
from wardlake.sources.catalog import DELIVERED_FILES, LINEAGE_COLUMNS, Dataset
from wardlake.sources.folder import SourceFolder
from wardlake.storage.json_output import utc_now
from wardlake.storage.lake import REFINED_TABLES, Lake
from wardlake.storage.merging import MergeResult
from wardlake.storage.scratch import materialize

LOADED_RECIPES = (
    *recipes.SITE_RECIPES,
    recipes.DIAGNOSES,
    recipes.MEDICATIONS,
    recipes.NOTES,
)

_FROM_CLINIC = "_from_clinic"
_COUNTER_COLUMNS = ("rows_in", "rows_quarantined", "rows_kept", "encoding_fixes")


def load_deliveries_into_lake(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate, clean and merge the delivered files, and return an audit row for each.

    Any missing refined tables are first built from the sources in ``source_dir``.
    """
    sources = SourceFolder(spark, source_dir)
    lake = Lake.at(spark, lake_dir)
    ensure_refined(sources, lake, REFINED_TABLES)
    return load_deliveries(lake, sources.read(DELIVERED_FILES))


def load_deliveries(lake: Lake, versions_df: DataFrame) -> DataFrame:
    """Merge the current file versions into an existing lake and return an audit row per file.

    Among equally complete duplicates, an existing non-clinic row takes precedence, then the earlier
    file, then the earlier record. Loads are therefore order-independent and safe to rerun, for
    example after an interruption.
    """
    loaded_at = lit(utc_now())
    dataset_names = [recipe.dataset.name for recipe in LOADED_RECIPES]
    validation_df = deliveries.validate_required_columns(
        versions_df, *LINEAGE_COLUMNS
    ).filter(col("dataset").isin(dataset_names))
    validation_df = materialize(validation_df)
    accepted_df = validation_df.filter("status = 'ok'")
    # Log accepted files before merging any rows: later loads use this log to identify clinic rows.
    _append_load_log(lake, "accepted", accepted_df.select("dataset", *LINEAGE_COLUMNS))
    current_df = versions_df.join(accepted_df, ["file_path", "row_seq"], "left_semi")
    contents = materialize(first_per_key(current_df, "file_path", order="row_seq"))
    jobs = [partial(_load_dataset, lake, contents, recipe) for recipe in LOADED_RECIPES]
    cleaned_dfs, merge_results = zip(*run_concurrently(lake.spark, jobs), strict=True)
    merges_by_dataset = dict(zip(dataset_names, merge_results, strict=True))
    # No table is derived from notes, so they shouldn't trigger recomputing a patient.
    merges_by_dataset.pop(recipes.NOTES.dataset.name).settle()
    update_derived_tables(lake, merges_by_dataset)

    records_df = union_all(
        df.select("file_path", "record_no", "problem", ENCODING_FIXES)
        for df in cleaned_dfs
    )
    rejected_df = validation_df.filter("status != 'ok'").selectExpr(
        "file_path",
        "concat_ws(': ', status, array_join(missing_columns, ', ')) AS problem",
    )
    quarantine_df = union_all(
        [records_df.dropna(subset="problem").drop(ENCODING_FIXES), rejected_df]
    )
    _append_load_log(
        lake, "quarantine", quarantine_df.withColumn("loaded_at", loaded_at)
    )
    file_metrics_df = records_df.groupBy("file_path").agg(
        expr("count(*) AS rows_in"),
        expr("count(problem) AS rows_quarantined"),
        expr(f"sum({ENCODING_FIXES}) FILTER (WHERE problem IS NULL) AS encoding_fixes"),
    )
    audit_df = materialize(
        validation_df.join(file_metrics_df, "file_path", "left")
        .join(
            _count_retained_rows(lake, accepted_df),
            ["dataset", *LINEAGE_COLUMNS],
            "left",
        )
        .select("file_path", "dataset", "status", *_COUNTER_COLUMNS)
        .fillna(0)
    )
    _append_load_log(lake, "accounts", audit_df.withColumn("loaded_at", loaded_at))
    write_refined_manifest(lake, utc_now())
    return audit_df


def read_load_log(lake: Lake, log_name: str) -> DataFrame:
    """Read the full history of the 'accounts', 'quarantine' or 'accepted' load log."""
    return lake.spark.read.parquet(lake.path("quality", "deliveries", log_name))


def _append_load_log(lake: Lake, log_name: str, df: DataFrame) -> None:
    df.write.mode("append").parquet(lake.path("quality", "deliveries", log_name))


def _load_dataset(
    lake: Lake, contents: DataFrame, recipe: recipes.Recipe
) -> tuple[DataFrame, MergeResult]:
    """Merge the records without a ``problem``; return all cleaned records and the merge result."""
    metadata_cols = ("file_path", "record_no", "problem")
    cleaned_df = materialize(
        clean(
            _parse(contents, recipe.dataset),
            recipe,
            count_issues=True,
            keep=metadata_cols,
        )
    )
    dedup_rule = replace(
        recipe.duplicates,
        tie_breakers=(_FROM_CLINIC, "row_seq", "record_no"),
        unscored=(*recipe.duplicates.unscored, _FROM_CLINIC, "record_no"),
    )
    clinic_files_df = read_load_log(lake, "accepted").filter(
        col("dataset") == recipe.dataset.name
    )
    clinic_files_df = clinic_files_df.selectExpr(
        *LINEAGE_COLUMNS, f"true AS {_FROM_CLINIC}"
    ).distinct()

    def with_tie_breakers(existing_df: DataFrame) -> DataFrame:
        flagged_df = existing_df.join(clinic_files_df, list(LINEAGE_COLUMNS), "left")
        return flagged_df.fillna({_FROM_CLINIC: False}).withColumn(
            "record_no", expr("0L")
        )

    valid_df = cleaned_df.filter("problem IS NULL").drop(
        "file_path", "problem", *ISSUE_COUNT_COLUMNS
    )
    incoming_df = valid_df.withColumn(_FROM_CLINIC, lit(True))
    return cleaned_df, merge_records(
        lake.records(recipe.dataset), incoming_df, dedup_rule, with_tie_breakers
    )


def _parse(contents: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse CSV and JSON files into raw records. Struct columns are always null for CSV."""
    struct_types = {
        f.name: f.dataType for f in dataset.schema if isinstance(f.dataType, StructType)
    }
    csv_df = records.parse_csv_files(contents, dataset).withColumns(
        {name: lit(None).cast(data_type) for name, data_type in struct_types.items()}
    )
    json_df = (
        records.parse_json_files(contents, dataset)
        .select("*", "record.*")
        .drop("record")
    )
    return csv_df.unionByName(json_df).join(contents.drop("content"), "file_path")


def _count_retained_rows(lake: Lake, accepted_df: DataFrame) -> DataFrame:
    """Count the refined rows that originate from each accepted file."""
    site_patients_df = union_all(
        lake.records(recipe.dataset).read() for recipe in recipes.SITE_RECIPES
    )
    patients_df = recipes.PATIENT_DEDUP_RULE.survivors(site_patients_df)
    refined_dfs = [patients_df.withColumnRenamed("source_dataset", "dataset")] + [
        lake.records(recipe.dataset)
        .read()
        .withColumn("dataset", lit(recipe.dataset.name))
        for recipe in LOADED_RECIPES
        if recipe not in recipes.SITE_RECIPES
    ]
    join_keys = ["dataset", *LINEAGE_COLUMNS]
    retained_df = union_all(df.select(join_keys) for df in refined_dfs).join(
        accepted_df, join_keys, "left_semi"
    )
    return retained_df.groupBy(*join_keys).agg(expr("count(*) AS rows_kept"))
