"""Apply recipes to raw rows. Nothing here shuffles, so batch and streaming behave the same."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from wardlake.cleaning.free_form_dates import recover_dates
from wardlake.cleaning.recipes import Field, FieldType, Recipe, UndeclaredColumnPolicy
from wardlake.functions.dates import midnight, parse_date
from wardlake.functions.names import quoted
from wardlake.functions.text import TextNormalization, with_text_normalization
from wardlake.functions.values import (
    finite_number,
    parsed_flag,
    parsed_integer,
    parsed_number,
)
from wardlake.operators.dedup import null_cells
from wardlake.sources.catalog import LINEAGE_COLUMNS

# Per-row counts that ``clean`` adds when ``count_issues`` is set.
NULL_CELLS = "_null_cells"
ENCODING_FIXES = "_encoding_fixes"
ISSUE_COUNT_COLUMNS = (NULL_CELLS, ENCODING_FIXES)

_TEXT_PARSERS = {
    FieldType.FLAG: parsed_flag,
    FieldType.NUMBER: parsed_number,
    FieldType.INTEGER: parsed_integer,
}
_TYPED_CONVERTERS = {
    FieldType.DATE: midnight,
    FieldType.DAY_FIRST_DATE: midnight,
    FieldType.NUMBER: finite_number,
}


class CellTrace:
    """Tracks each field's value at every cleaning step: raw, normalized and parsed.

    ``rows`` has columns for all steps, and the accessor methods return their names. Spark prunes
    any step or source columns that a query doesn't use.
    """

    def __init__(
        self, raw: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
    ) -> None:
        self.fields = fields
        projected_df = raw.selectExpr(
            *(
                f"{'.'.join(map(quoted, f.path))} AS {quoted(self.delivered(f))}"
                for f in fields
            ),
            *LINEAGE_COLUMNS,
            *keep,
        )
        self._text_columns = {
            name for name, dtype in projected_df.dtypes if dtype == "string"
        }
        normalized_to_raw = {
            self.normalized(f): self.delivered(f) for f in fields if self._is_text(f)
        }
        self.rows = (
            with_text_normalization(projected_df, normalized_to_raw.values())
            .withColumns(
                {
                    name: TextNormalization(raw_col).normalized()
                    for name, raw_col in normalized_to_raw.items()
                }
            )
            .withColumns({self.parsed(field): self._parse(field) for field in fields})
        )
        for field in fields:
            if field.free_form and self._is_text(field):
                self.rows = self._with_recovered_dates(field)

    def delivered(self, field: Field) -> str:
        """Return the column name for the raw value."""
        return f"{field.name}__delivered"

    def normalized(self, field: Field) -> str:
        """Return the column name for the normalized text, or for the raw value if not a string."""
        return (
            f"{field.name}__normalized"
            if self._is_text(field)
            else self.delivered(field)
        )

    def parsed(self, field: Field) -> str:
        """Return the column name for the value in its final type, before recoding and defaults."""
        return f"{field.name}__parsed"

    def encoding_fixed(self, field: Field) -> str:
        """Return the column name for the encoding fix flag added by ``with_encoding_fixes``."""
        return f"{field.name}__encoding_fixed"

    def with_encoding_fixes(self) -> DataFrame:
        """Return ``rows`` with the ``encoding_fixed`` columns, which only audits need."""
        return self.rows.withColumns(
            {
                self.encoding_fixed(field): self._is_repaired(field)
                for field in self.fields
            }
        )

    def _is_repaired(self, field: Field) -> Column:
        normalizer = TextNormalization(self.delivered(field))
        return normalizer.is_repaired() if self._is_text(field) else lit(False)

    def _with_recovered_dates(self, field: Field) -> DataFrame:
        parsed_col = col(quoted(self.parsed(field)))
        unparsed_text = when(parsed_col.isNull(), col(quoted(self.normalized(field))))
        day_first = field.kind is FieldType.DAY_FIRST_DATE
        input_df = self.rows.withColumns(
            {"date_text": unparsed_text, "day_first": lit(day_first)}
        )
        recovered_df = recover_dates(input_df).withColumn(
            self.parsed(field), coalesce(parsed_col, "parsed")
        )
        return recovered_df.select(*map(quoted, self.rows.columns))

    def _is_text(self, field: Field) -> bool:
        return self.delivered(field) in self._text_columns

    def _parse(self, field: Field) -> Column:
        column = self.normalized(field)
        if field.is_date and self._is_text(field):
            day_first = field.kind is FieldType.DAY_FIRST_DATE
            return parse_date(
                column, dash_day_first=day_first, slash_day_first=field.slash_day_first
            )
        parser = (_TEXT_PARSERS if self._is_text(field) else _TYPED_CONVERTERS).get(
            field.kind
        )
        return parser(column) if parser else expr(quoted(column))


def get_audited_fields(raw: DataFrame, recipe: Recipe) -> list[Field]:
    """Return the recipe's fields, then one per undeclared column unless those are ignored."""
    if recipe.undeclared is UndeclaredColumnPolicy.IGNORED:
        return list(recipe.fields)
    known_columns = {field.path[0] for field in recipe.fields}.union(LINEAGE_COLUMNS)
    undeclared_fields = [
        Field(
            name, FieldType.NUMBER if dtype in ("float", "double") else FieldType.TEXT
        )
        for name, dtype in raw.dtypes
        if name not in known_columns
    ]
    return [*recipe.fields, *undeclared_fields]


def clean(
    raw: DataFrame,
    recipe: Recipe,
    *,
    count_issues: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean every raw row, without deduplicating.

    If ``count_issues`` is set, add per-row counts of null values (before defaults are applied)
    and encoding fixes. Columns listed in ``keep`` pass through unchanged.
    """
    trace = CellTrace(
        raw, [f for f in get_audited_fields(raw, recipe) if f.name not in keep], keep
    )
    output_fields = (
        trace.fields
        if recipe.undeclared is UndeclaredColumnPolicy.KEPT
        else recipe.fields
    )
    columns = [
        *(_finalize_field(field, trace.parsed(field)) for field in output_fields),
        *LINEAGE_COLUMNS,
        *keep,
    ]
    if count_issues:
        fix_exprs = (
            f"int({quoted(trace.encoding_fixed(field))})" for field in trace.fields
        )
        columns.append(null_cells([*map(trace.parsed, trace.fields)]).alias(NULL_CELLS))
        columns.append(expr(" + ".join(fix_exprs)).alias(ENCODING_FIXES))
    trace_df = trace.with_encoding_fixes() if count_issues else trace.rows
    derived_columns = {name: derive() for name, derive in recipe.derived.items()}
    return trace_df.select(*columns).withColumns(derived_columns)


def _finalize_field(field: Field, parsed_col: str) -> Column:
    value_expr = (
        field.recode.format(quoted(parsed_col)) if field.recode else quoted(parsed_col)
    )
    if field.default is not None:
        value_expr = f"coalesce({value_expr}, {field.default!r})"
    return expr(f"{value_expr} AS {quoted(field.name)}")
