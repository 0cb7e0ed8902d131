"""Text normalization: Unicode forms, whitespace, mojibake and null tokens."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, collect_set, expr, lit, nullif, sort_array

from wardlake.functions.names import quoted

# Case-insensitive tokens treated as null, in addition to the empty string.
NULL_TOKENS = ("na", "n/a", "null", "none", "nan", "not available")

# Unicode White_Space plus the separators U+001C to U+001F. The highest code point is U+3000.
_WHITE_SPACE = "".join(
    f"\\u{code:04X}" for code in range(0x3001) if chr(code).isspace()
)
_WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x1C-\x1F]+"

# Printable ASCII, plus Latin letters that are unchanged by NFKC and never indicate mojibake.
# The ASCII-only branch comes first because a single range is faster to match.
_NFKC_STABLE_PATTERN = r"(?:[ -~]+|[ -~\xC4-ıŁ-ňŊ-ž]+)\z"
_NULL_TOKEN_PATTERN = rf"(?i:{'|'.join(NULL_TOKENS)}|)\z"

# Trimmed, NFKC-stable text that is not a null token. Relies on all null tokens starting with N.
_CLEAN_TEXT_PATTERN = (
    rf"^(?! |(?=[nN]){_NULL_TOKEN_PATTERN}){_NFKC_STABLE_PATTERN}(?<! )"
)

# Latin-1 text containing the lead byte of a two-byte UTF-8 sequence.
_MOJIBAKE_PATTERN = r"^(?=[^\xC2\xC3]*+[\xC2\xC3])[\x00-\xFF]*\z"

# Spark has no Unicode normalization function, but can call the ICU it bundles for collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"

LIST_SEPARATOR = " | "


@dataclass(frozen=True)
class TextNormalization:
    """Column normalization: NFKC, trim, repair mojibake, collapse whitespace, nullify null tokens.

    ``with_text_normalization`` adds the result as a column shared by the cleaned value and the
    audit. Most values are already clean; a single scan detects them and leaves their result null.
    """

    column: str

    @property
    def outcome(self) -> str:
        """Name of the struct column holding ``value`` and ``is_repaired`` for dirty inputs."""
        return f"{self.column}__outcome"

    def normalized(self) -> Column:
        """Return the normalized value."""
        outcome_sql = quoted(self.outcome)
        return expr(
            f"IF({outcome_sql} IS NULL, {quoted(self.column)}, {outcome_sql}.value)"
        )

    def is_repaired(self) -> Column:
        """Return whether mojibake was repaired in the value; never null."""
        return expr(f"{quoted(self.outcome)}.is_repaired IS TRUE")


def with_text_normalization(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add the outcome column read by ``TextNormalization`` for each of the given text columns.

    The steps are wrapped in lambdas, which Spark excludes from codegen. Inlining them for every
    column would generate a method too large for the JVM to compile, slowing down clean values too.
    """
    struct_sql = f"named_struct('value', {_collapse_and_nullify_sql('r')}, 'is_repaired', r != t)"
    repair_lambda = (
        f"t -> transform(array({_repair_mojibake_sql('t')}), r -> {struct_sql})[0]"
    )

    def build_outcome_sql(column: str) -> str:
        col_sql = quoted(column)
        normalize_sql = (
            f"transform(array({_nfkc_trim_sql(col_sql)}), {repair_lambda})[0]"
        )
        return f"IF({_is_dirty_sql(col_sql)}, {normalize_sql}, NULL) AS {quoted(TextNormalization(column).outcome)}"

    return df.selectExpr("*", *map(build_outcome_sql, columns))


def normalize_text(column: str, *, repair_first: bool = False) -> Column:
    """Apply the ``TextNormalization`` steps as a single expression.

    NFKC makes some mojibake, such as that of 'ü', unrecoverable. ``repair_first`` also attempts a
    repair before NFKC; it is off by default because it changes which names compare equal.
    """
    col_sql = quoted(column)
    trimmed = _normalize_if_dirty_sql(
        col_sql, _repair_mojibake_sql(col_sql) if repair_first else col_sql
    )
    # A lambda over a one-element array binds an intermediate value so it is evaluated only once.
    repaired = f"transform(array({trimmed}), t -> {_repair_mojibake_sql('t')})"
    return expr(
        f"transform({repaired}, r -> IF(r IS NULL, {col_sql}, {_collapse_and_nullify_sql('r')}))[0]"
    )


def has_encoding_fix(column: str) -> Column:
    """Return whether ``normalize_text`` repairs mojibake in the raw value; never null."""
    col_sql = quoted(column)
    return expr(
        f"exists(array({_normalize_if_dirty_sql(col_sql, col_sql)}), t -> NOT {_repair_mojibake_sql('t')} <=> t)"
    )


def normalize_name(column: str) -> Column:
    """Reduce a name to lowercase, unaccented letters for matching, or null if it has no letters."""
    name_sql = f"coalesce({quoted(column)}, '')"
    decomposed = f"java_method('{_NORMALIZER}', 'decompose', {name_sql}, true)"
    return expr(rf"nullif(regexp_replace(lower({decomposed}), r'\P{{L}}+', ''), '')")


def collect_sorted_set(column: Column | str) -> Column:
    """Aggregate distinct non-null values into an array sorted by code point."""
    return sort_array(collect_set(column))


def concat_distinct(column: str) -> Column:
    """Aggregate distinct non-blank values into a sorted, delimited string, or null if none."""
    values = collect_sorted_set(
        expr(f"IF(trim({quoted(column)}) = '', NULL, {quoted(column)})")
    )
    return nullif(array_join(values, LIST_SEPARATOR), lit(""))


def _normalize_if_dirty_sql(col_sql: str, text_sql: str) -> str:
    """Build SQL to NFKC-normalize and trim ``text_sql``; null if ``col_sql`` is null or clean."""
    return f"IF({_is_dirty_sql(col_sql)}, {_nfkc_trim_sql(text_sql)}, NULL)"


def _is_dirty_sql(col_sql: str) -> str:
    return f"contains({col_sql}, '  ') OR NOT {col_sql} RLIKE r'{_CLEAN_TEXT_PATTERN}'"


def _nfkc_trim_sql(text_sql: str) -> str:
    return f"btrim(java_method('{_NORMALIZER}', 'compose', {text_sql}, true), '{_WHITE_SPACE}')"


def _collapse_and_nullify_sql(text_sql: str) -> str:
    null_pattern = _NULL_TOKEN_PATTERN.replace(" ", _WHITE_SPACE_RUN)
    collapsed = f"regexp_replace({text_sql}, r'{_WHITE_SPACE_RUN}', ' ')"
    return f"IF({text_sql} RLIKE r'^{null_pattern}', NULL, {collapsed})"


def _repair_mojibake_sql(text_sql: str) -> str:
    """Build SQL to decode UTF-8 misread as Latin-1, or else strip replacement characters."""
    decoded = f"try_validate_utf8(CAST(encode({text_sql}, 'ISO-8859-1') AS STRING))"
    return f"""
        IF({text_sql} RLIKE r'{_MOJIBAKE_PATTERN}', coalesce({decoded}, {text_sql}),
           replace({text_sql}, '\\uFFFD'))"""
