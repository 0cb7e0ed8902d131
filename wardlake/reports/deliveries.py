"""Reports on source files as delivered, before cleaning."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from wardlake.functions.names import quoted
from wardlake.operators.joins import union_all
from wardlake.session import run_concurrently
from wardlake.sources import deliveries
from wardlake.sources.catalog import DELIVERED_FILES, SOURCE_DATASETS, Dataset
from wardlake.sources.folder import SourceFolder
from wardlake.sources.formats import file_format


def discover_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the source file for each dataset in each delivery directory."""
    return deliveries.discover_files(
        SourceFolder(spark, source_dir).delivered(DELIVERED_FILES)
    )


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each source file has the columns required for cleaning."""
    return deliveries.validate_required_columns(
        SourceFolder(spark, source_dir).read(DELIVERED_FILES)
    )


def raw_zone_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find files that changed after ingestion. The raw zone never picks up these changes."""
    return deliveries.detect_content_drift(
        SourceFolder(spark, source_dir).read(DELIVERED_FILES)
    )


def source_load_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute control totals for each loaded dataset, for reconciliation with the source system.

    Returns the file format, row count, non-empty string count and total length in code points.
    """
    sources = SourceFolder(spark, source_dir)

    def compute_totals(dataset: Dataset) -> DataFrame:
        raw_df = sources.delivered(dataset)
        text_cols = list(_text_column_paths(raw_df.schema))
        return raw_df.selectExpr(
            f"'{dataset.name}' AS dataset",
            f"'{file_format(sources.locate(dataset))}' AS file_format",
            "count(*) AS row_count",
            " + ".join(f"count_if({col} != '')" for col in text_cols)
            + " AS text_cells",
            " + ".join(f"coalesce(sum(length({col})), 0)" for col in text_cols)
            + " AS text_length",
        )

    jobs = [partial(compute_totals, dataset) for dataset in SOURCE_DATASETS]
    return union_all(run_concurrently(spark, jobs))


def _text_column_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _text_column_paths(
                field.dataType, f"{prefix}{quoted(field.name)}."
            )
        elif isinstance(field.dataType, StringType):
            yield prefix + quoted(field.name)
