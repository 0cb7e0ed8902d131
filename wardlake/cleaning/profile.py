"""Data quality profiling that shows how cleaning changes the raw rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from wardlake.cleaning.cells import CellTrace, get_audited_fields
from wardlake.cleaning.recipes import Field, FieldType, Recipe
from wardlake.functions.names import quoted
from wardlake.operators.dedup import DeduplicationRule

# A ``CellTrace`` method that returns a field's column name for one cleaning step.
TraceStep = Callable[[CellTrace, Field], str]


def trace_cells(
    raw: DataFrame, recipe: Recipe, field_names: Sequence[str], **steps: TraceStep
) -> DataFrame:
    """Unpivot the given fields to one row per cell, with a column for each entry in ``steps``.

    Cells are keyed by raw ``column_name`` and ``row_seq``, so replayed rows are deduplicated.
    """
    trace = CellTrace(
        raw, [field for field in recipe.fields if field.name in field_names]
    )
    stack_args = ", ".join(
        f"'{field.path[-1]}', row_seq, "
        + ", ".join(step(trace, field) for step in steps.values())
        for field in trace.fields
    )
    stack_expr = f"stack({len(trace.fields)}, {stack_args}) AS (column_name, row_seq, {', '.join(steps)})"
    return trace.with_encoding_fixes().selectExpr(stack_expr).distinct()


def rejected_dates(raw: DataFrame, recipe: Recipe) -> DataFrame:
    """Return non-null dates that fail to parse, as ``date_text``, deduplicating replayed rows."""
    date_fields = [
        field
        for field in recipe.fields
        if field.kind in (FieldType.DATE, FieldType.DAY_FIRST_DATE)
    ]
    trace = CellTrace(raw, date_fields)
    stack_args = ", ".join(
        f"'{'.'.join(field.path)}', {field.kind is FieldType.DAY_FIRST_DATE},"
        f" IF({trace.parsed(field)} IS NULL, string({trace.normalized(field)}), NULL)"
        for field in date_fields
    )
    return (
        trace.rows.selectExpr(
            f"'{recipe.dataset.name}' AS dataset",
            "row_seq",
            "received_at",
            f"stack({len(date_fields)}, {stack_args}) AS (column_name, day_first, date_text)",
        )
        .filter("date_text IS NOT NULL")
        .distinct()
    )


def column_profile(raw: DataFrame, recipe: Recipe) -> DataFrame:
    """Count each raw column's nulls (by cause) and encoding fixes in a single scan."""
    trace = CellTrace(raw, get_audited_fields(raw, recipe))

    def build_field_metrics(field: Field) -> Column:
        raw_col, normalized_col, parsed_col, fixed_col = (
            quoted(step(field))
            for step in (
                trace.delivered,
                trace.normalized,
                trace.parsed,
                trace.encoding_fixed,
            )
        )
        return struct(
            lit(".".join(field.path)).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count(*) - count({raw_col}) AS raw_nulls"),
            expr(f"count({raw_col}) - count({normalized_col}) AS null_words"),
            expr(f"count({normalized_col}) - count({parsed_col}) AS unparsed"),
            expr(f"count_if({fixed_col}) AS encoding_fixes"),
        )

    metrics_df = trace.with_encoding_fixes().agg(
        array(*map(build_field_metrics, trace.fields)).alias("columns")
    )
    return metrics_df.select(
        lit(recipe.dataset.name).alias("dataset"), inline("columns")
    )


def explain_deduplication(cleaned_df: DataFrame, rule: DeduplicationRule) -> DataFrame:
    """For each duplicate key, report how many rows were removed, which was kept, and why.

    ``decided_by`` is 'replay' if all duplicates are the same source row, 'input_order' if distinct
    rows tie for the best score, and 'completeness' otherwise. One aggregation is enough: there is
    a tie if and only if the first and last rows with the best score differ.
    """
    return (
        cleaned_df.select(rule.key, "row_seq", rule.score(cleaned_df).alias("score"))
        .groupBy(rule.key)
        .agg(
            expr("count(*) - 1 AS removed_count"),
            expr("max(score) AS kept_score"),
            expr("min_by(row_seq, struct(-score, row_seq)) AS kept_row_seq"),
            expr("max_by(row_seq, struct(score, row_seq)) AS last_best_row_seq"),
            expr("min(row_seq) = max(row_seq) AS is_replay"),
        )
        .filter("removed_count > 0")
        .selectExpr(
            rule.key,
            "removed_count",
            "kept_score",
            "kept_row_seq",
            """CASE WHEN is_replay THEN 'replay'
                    WHEN kept_row_seq != last_best_row_seq THEN 'input_order'
                    ELSE 'completeness'
               END AS decided_by""",
        )
    )
