"""Text normalization for tables that have no recipe, key or lineage columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlake.functions.text import TextNormalization, with_text_normalization

FIX_COUNT_COLUMN = "encoding_fixes"


def normalize_text_columns(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Normalize the given string columns (all by default) and count encoding fixes per row.

    Other columns pass through, column order is preserved, and unknown names are ignored. The
    count is appended as ``encoding_fixes``, replacing any existing column of that name.
    """
    df = df.drop(FIX_COUNT_COLUMN)
    names_by_alias = {f"c{i}": name for i, name in enumerate(df.columns)}
    normalizers = {
        alias: TextNormalization(alias)
        for alias, (name, dtype) in zip(names_by_alias, df.dtypes, strict=True)
        if dtype == "string" and (columns is None or name in columns)
    }
    output_columns = (
        (normalizers[alias].normalized() if alias in normalizers else col(alias)).alias(
            name
        )
        for alias, name in names_by_alias.items()
    )
    fix_count = sum(
        (normalizer.is_repaired().cast("long") for normalizer in normalizers.values()),
        expr("0L"),
    )
    return with_text_normalization(df.toDF(*names_by_alias), normalizers).select(
        *output_columns, fix_count.alias(FIX_COUNT_COLUMN)
    )
