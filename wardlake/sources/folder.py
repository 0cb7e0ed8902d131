"""Locate datasets in a source folder and conform them to their declared schemas."""

from collections.abc import Iterable, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    regexp_replace,
    shiftleft,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wardlake.functions.names import quoted
from wardlake.operators.joins import MAX_BROADCAST_BYTES
from wardlake.session import run_concurrently
from wardlake.sources.catalog import (
    LINEAGE_TYPES,
    REFERENCE_DATASETS,
    SOURCE_DATASETS,
    Dataset,
)
from wardlake.sources.formats import SourceError, file_format, read_dataset
from wardlake.storage import files

# Placeholders that spreadsheets and DataFrame libraries write to CSV for missing values.
CSV_NULL_TOKENS = ("", "#N/A", "<NA>", "-nan")

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_BITS = 33
# Low bits of a derived row_seq that hold the position in the file. The rest hold the file rank.
_POSITION_BITS = 40


class SourceFolder:
    """Datasets stored as ``NAME.csv``, ``NAME.json`` or ``NAME.parquet``, each a file or a folder.

    Lookup tables may also be stored under ``reference/``. If several files share a stem, the last
    in code point order is used. If ``row_filter`` is set, ``read`` returns only matching rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_filter: Column | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._only = row_filter
        self._opened: dict[str, DataFrame] = {}

    def require(self, datasets: Iterable[Dataset]) -> None:
        """Fail fast with ``SourceError`` if a dataset or a required column is missing."""
        run_concurrently(
            self.spark, [partial(self.delivered, dataset) for dataset in datasets]
        )

    def locate(self, dataset: Dataset) -> str:
        """Return the source path of a dataset."""
        path = self._top_level.get(dataset.name)
        if dataset in REFERENCE_DATASETS:
            path = self._lookups.get(dataset.name, path)
        if path is None:
            raise SourceError(
                f"{self.path} holds no CSV, JSON or Parquet dataset {dataset.name}"
            )
        return path

    def delivered(self, dataset: Dataset) -> DataFrame:
        """Return the raw dataset with its values unmodified."""
        if dataset.name not in self._opened:
            self._opened[dataset.name] = read_dataset(
                self.spark, self.locate(dataset), dataset
            )
        return self._opened[dataset.name]

    def read(
        self,
        dataset: Dataset,
        paths: Sequence[str] | None = None,
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read a dataset, or only its files in ``paths``, and prepare it for cleaning.

        Declared columns come first, in lowercase, with missing optional columns set to null. Extra
        columns follow unchanged, then ``row_seq`` and, except in lookup tables, ``received_at``.
        Derived ``row_seq`` values start above the maximum in ``existing_df``.
        """
        df = self.delivered(dataset)
        source_format = file_format(self.locate(dataset))
        if paths is not None:
            df = df.filter(col("_metadata.file_path").isin(*paths))
        if "received_at" not in df.columns and dataset not in REFERENCE_DATASETS:
            df = _with_file_time(df)
        if "row_seq" not in df.columns:
            start_seq = (
                existing_df.selectExpr("coalesce(max(row_seq) + 1, 0)").first()[0]
                if existing_df
                else 0
            )
            df = _with_input_order(
                df, source_format, paths or df.inputFiles(), start_seq
            )
        df = conform_to_schema(df, dataset, from_csv=source_format == "csv")
        return df if self._only is None else df.filter(self._only)

    @cached_property
    def _top_level(self) -> dict[str, str]:
        return self._paths_by_stem(self.path)

    @cached_property
    def _lookups(self) -> dict[str, str]:
        return self._paths_by_stem(files.join(self.path, "reference"))

    def _paths_by_stem(self, folder: str) -> dict[str, str]:
        names = filter(file_format, files.list_names(self.spark, folder))
        return {name.rpartition(".")[0]: files.join(folder, name) for name in names}


def conform_to_schema(df: DataFrame, dataset: Dataset, from_csv: bool) -> DataFrame:
    """Conform a batch or streaming DataFrame to the declared column names, order and types."""
    source_fields = {field.name.lower(): field for field in df.schema}
    declared_types = {field.name.lower(): field.dataType for field in dataset.schema}
    if dataset in SOURCE_DATASETS:
        # Don't cast strings to numbers or dates: cleaning parses them and audits invalid values.
        string_columns = {
            name.lower() for name, dtype in df.dtypes if dtype == "string"
        }
        declared_types |= dict.fromkeys(
            string_columns & declared_types.keys(), StringType()
        )
    extra_types = {
        field.name: field.dataType
        for name, field in source_fields.items()
        if name not in declared_types and name not in LINEAGE_TYPES
    }
    lineage_types = {
        name: data_type
        for name, data_type in LINEAGE_TYPES.items()
        if name in source_fields
    }
    return df.selectExpr(
        *(
            f"{_convert_type_sql(source_fields.get(name.lower()), data_type, from_csv)} AS {quoted(name)}"
            for name, data_type in (
                declared_types | extra_types | lineage_types
            ).items()
        )
    )


def _convert_type_sql(
    field: StructField | None, target_type: DataType, from_csv: bool
) -> str:
    """Build SQL to cast a column to ``target_type``. Structs are read by field name, not cast."""
    if field is None:
        return f"CAST(NULL AS {target_type.simpleString()})"
    expr = quoted(field.name)
    if from_csv and isinstance(field.dataType, StringType):
        expr = f"IF({expr} IN {CSV_NULL_TOKENS}, NULL, {expr})"
    if field.dataType == target_type or isinstance(field.dataType, StructType):
        return expr
    is_temporal = isinstance(
        field.dataType, DateType | TimestampType | TimestampNTZType
    )
    if is_temporal and isinstance(target_type, StringType):
        expr = f"date({expr})"
    return f"try_cast({expr} AS {target_type.simpleString()})"


def _with_file_time(df: DataFrame) -> DataFrame:
    since_epoch = (
        "_metadata.file_modification_time - TIMESTAMP_LTZ '1970-01-01 00:00:00Z'"
    )
    return df.withColumn(
        "received_at", F.expr(f"TIMESTAMP_NTZ '1970-01-01' + ({since_epoch})")
    )


def _with_input_order(
    df: DataFrame, source_format: str, paths: Sequence[str], start_seq: int
) -> DataFrame:
    """Add ``row_seq`` starting at ``start_seq``, ordered by file path, then position in the file.

    A text file split has fewer rows than bytes, so its byte offset plus the task's row number
    preserves the file order. The file list is the one that Spark already holds for the scan.
    """
    row_number = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
    text_position = col("_metadata.file_block_start") + row_number
    position = start_seq + (
        col("_metadata.row_index") if source_format == "parquet" else text_position
    )
    if len(paths) <= 1:
        return df.withColumn("row_seq", position)
    file_ranks = pa.table({"_file": sorted(paths), "_file_rank": range(len(paths))})
    # Normalize the join key: the file list has 'file:///x' but the metadata column has 'file:/x'.
    normalized_uri = regexp_replace("_file", "^([^:]+):/+", "$1:/")
    ranks_df = df.sparkSession.createDataFrame(file_ranks).withColumn(
        "_file", normalized_uri
    )
    if file_ranks.nbytes <= MAX_BROADCAST_BYTES:
        ranks_df = broadcast(ranks_df)
    return (
        df.withColumns({"_place": position, "_file": col("_metadata.file_path")})
        .withColumn("_file", normalized_uri)
        .join(ranks_df, "_file", "left")
        .withColumn("row_seq", shiftleft("_file_rank", _POSITION_BITS) + col("_place"))
        .drop("_file", "_file_rank", "_place")
    )
