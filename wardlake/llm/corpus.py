"""Shared corpus operator helpers for document keys, row wrapping and materialization."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wardlake.session import temporary_settings
from wardlake.storage import files
from wardlake.storage.scratch import materialize, short_lived_scratch

# Composite key that identifies a document even if its id is null or reused for a different text.
DOC_KEY_EXPR = (
    "struct(bigint(doc_id) AS doc_id, xxhash64(string(text)) AS text_hash) AS doc"
)
TEXT = "coalesce(string(text), '') AS text"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and delete its unneeded shuffle files."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def stores_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result, then delete its intermediate outputs."""

    @wraps(compute)
    def wrapper(*args: object) -> DataFrame:
        outer_context = copy_context()
        with short_lived_scratch():
            return outer_context.run(stored, compute(*args))

    return wrapper


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Select ``doc`` and ``text``, nesting all input columns in ``row`` to avoid name conflicts."""
    return documents.selectExpr(DOC_KEY_EXPR, TEXT, "struct(*) AS row")


def unwrap_rows(rows: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Restore the original columns from the ``row`` struct.

    If ``new_text`` is given, replace non-null ``text`` values and recompute ``n_chars`` if present.
    """
    row = col("row")
    row_schema = rows.schema["row"].dataType
    if new_text is not None:
        new_text = when(row.text.isNotNull(), new_text)
        row = row.withField("text", new_text)
        if "n_chars" in row_schema.names:
            row = row.withField(
                "n_chars", length(new_text).cast(row_schema["n_chars"].dataType)
            )
    return rows.select(row.alias("row")).select("row.*")


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst inlines projection expressions into filters and lambdas, where they would be
    re-evaluated for every array element. It never inlines the output of a generator.
    """
    projected_df = rows.selectExpr(
        "*", *(f"{sql} AS _{name}" for name, sql in expressions.items())
    )
    struct_fields = ", ".join(f"_{name} AS {name}" for name in expressions)
    return projected_df.selectExpr(
        *rows.columns, f"inline(array(struct({struct_fields})))"
    )
