"""Deduplication that keeps the most complete record per key, or the earliest on a tie.

Each map task deduplicates its own rows before the shuffle, so a hot key holding a third of all
rows, such as null, shuffles only one row per task. Fields from different rows are never combined.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from wardlake.functions.names import quoted
from wardlake.operators.grouping import aggregate_per_id, hash_prefixed_keys
from wardlake.operators.joins import join_null_safe

# Added by ``DeduplicationRule.survivors_with``: the number of input rows with the same key.
COPY_COUNT_COLUMN = "_copies"
# Added by ``DeduplicationRule.improvements``: a struct describing the existing row being replaced.
REPLACED_COLUMN = "_replaced"


def null_cells(columns: Sequence[str]) -> Column:
    """Return the per-row count of nulls in ``columns``."""
    return expr(f"{len(columns)} - {_non_null_count_sql(columns)}")


def first_per_key(df: DataFrame, *keys: str, order: str) -> DataFrame:
    """Return the first row per key, sorted by the SQL ORDER BY expression ``order``.

    Spark plans this filter as a window group limit on both sides of the shuffle, and still prunes
    columns that are unused downstream.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(hash_prefixed_keys(*keys))} ORDER BY {order})"
    return df.selectExpr("*", f"{rank_sql} AS _rank").filter("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class DeduplicationRule:
    """Per ``key``, keep the row with the most non-null values, then the lowest ``tie_breakers``.

    Null keys are treated as equal. ``unscored`` columns don't count toward completeness.
    """

    key: str
    tie_breakers: tuple[str, ...]
    unscored: tuple[str, ...] = ()

    def score(self, df: DataFrame) -> Column:
        """Return each row's completeness score: its number of non-null scored columns."""
        return expr(self._score(df))

    def precedence(self, df: DataFrame) -> Column:
        """Return a sort key that is lowest for the preferred row among duplicates."""
        return expr(
            f"struct(-{self._score(df)} AS emptiness, {', '.join(self.tie_breakers)})"
        )

    def survivors(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to one row per key."""
        order = ", ".join([f"{self._score(df)} DESC", *self.tie_breakers])
        return first_per_key(df, self.key, order=order)

    def survivors_with(self, df: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
        """Deduplicate ``df``, adding each key's input row count and its totals of ``sum_cols``.

        Input audit metrics can then be computed from the result without a second scan.
        """
        records_df = df.drop(*sum_cols)
        payload_sql = ", ".join(
            quoted(name) for name in records_df.columns if name != self.key
        )
        aggregated_df = aggregate_per_id(
            df,
            self.key,
            min_by(expr(f"struct({payload_sql})"), self.precedence(records_df)).alias(
                "_best"
            ),
            count("*").alias(COPY_COUNT_COLUMN),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        select_exprs = [
            name if name == self.key else f"_best.{quoted(name)}"
            for name in records_df.columns
        ]
        return aggregated_df.selectExpr(*select_exprs, COPY_COUNT_COLUMN, *sum_cols)

    def improvements(
        self, incoming_df: DataFrame, existing_df: DataFrame, *tracked_cols: str
    ) -> DataFrame:
        """Return the deduplicated incoming rows that are new or outrank their key's existing row.

        ``REPLACED_COLUMN`` holds the replaced row's ``tracked_cols``, or null for a new key.
        ``incoming_df`` is read twice and should be materialized. If it is small, Spark then
        broadcasts its keys and filters ``existing_df`` without a shuffle.
        """
        matched_df = join_null_safe(
            existing_df, incoming_df.select(self.key), self.key, "left_semi"
        ).select(
            self.key,
            struct(
                self.precedence(existing_df).alias("precedence"), *tracked_cols
            ).alias(REPLACED_COLUMN),
        )
        existing_row = col(REPLACED_COLUMN)
        should_upsert = existing_row.isNull() | (
            self.precedence(incoming_df) < existing_row.precedence
        )
        return join_null_safe(incoming_df, matched_df, self.key, "left").filter(
            should_upsert
        )

    def _score(self, df: DataFrame) -> str:
        return _non_null_count_sql(
            name for name in df.columns if name not in self.unscored
        )


def _non_null_count_sql(columns: Iterable[str]) -> str:
    return (
        "(" + " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns) + ")"
    )
