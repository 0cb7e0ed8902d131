"""Boolean and numeric parsers for normalized text. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardlake.functions.names import quoted

# Accepted boolean tokens, in lowercase.
TRUE_TOKENS = ("y", "yes", "true", "1")
FALSE_TOKENS = ("n", "no", "false", "0")

# Stricter than Spark's cast, which also accepts '5d', '0x1p3' and 'inf'.
_DECIMAL_NUMBER = r"^[+-]?(?=\.?\d)\d*+\.?\d*+(?:[eE][+-]?\d+)?\z"


def parsed_flag(column: str) -> Column:
    """Parse a case-insensitive boolean token, returning null if it is not recognized."""
    token = f"lower({quoted(column)})"
    return expr(
        f"CASE WHEN {token} IN {TRUE_TOKENS} THEN true WHEN {token} IN {FALSE_TOKENS} THEN false END"
    )


def parsed_number(column: str) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null."""
    col_sql = quoted(column)
    return _finite_or_null(
        f"IF({col_sql} RLIKE r'{_DECIMAL_NUMBER}', try_cast({col_sql} AS DOUBLE), NULL)"
    )


def parsed_integer(column: str) -> Column:
    """Parse an integer, allowing a zero fractional part as in '120.0', or return null."""
    return expr(rf"try_cast(regexp_replace({quoted(column)}, r'\.0*$', '') AS BIGINT)")


def finite_number(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null.

    Spark sorts NaN above all numbers, so it would pass any lower bound and propagate into averages.
    """
    return _finite_or_null(f"CAST({quoted(column)} AS DOUBLE)")


def _finite_or_null(number_sql: str) -> Column:
    return expr(
        f"nullif(nullif(nanvl({number_sql}, NULL), double('inf')), double('-inf'))"
    )
