"""Mixed-format date parsing and age calculation. All times are wall-clock, with no time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, lit

from wardlake.functions.names import quoted

# Default reporting date for age calculations. Fixed to keep results reproducible.
DEFAULT_AS_OF = dt.date(2026, 4, 1)
DAYS_PER_YEAR = 365.25
UNKNOWN_YEAR = "unknown"

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Matches 1678 to 2261. Years outside this range, as in 12/31/9999, are sentinel values or typos.
PLAUSIBLE_YEAR_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"

_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"


def parse_date(
    column: str, *, dash_day_first: bool = False, slash_day_first: bool = False
) -> Column:
    """Parse normalized text as TIMESTAMP_NTZ, returning null for invalid or implausible dates.

    Accepts 2024-03-05 and 2024/03/05 (with an optional time, whose offset is ignored), 3/5/2024,
    03-05-2024, 20240305 and 'March 5, 2024'. The two ambiguous formats default to month first.
    Each format is rewritten in ISO order and cast once, which is much cheaper than trying
    multiple formatters in sequence.
    """
    col_sql = quoted(column)
    year = PLAUSIBLE_YEAR_PATTERN
    month_sql = f"find_in_set(lower(substring_index({col_sql}, ' ', 1)), '{','.join(MONTH_NAMES)}')"
    day_sql = f"substring_index(substring_index({col_sql}, ',', 1), ' ', -1)"
    iso_by_pattern = {
        rf"{year}-\d\d-\d\d": col_sql,
        rf"\d\d?/\d\d?/{year}": _to_iso_date_sql(col_sql, "/", slash_day_first),
        rf"\d\d-\d\d-{year}": _to_iso_date_sql(col_sql, "-", dash_day_first),
        rf"{year}([-/])\d\d\1\d\d(?:[T ]{_TIME}{_OFFSET}?)?": (
            f"replace(regexp_replace({col_sql}, r'{_OFFSET}$', ''), '/', '-')"
        ),
        rf"{year}\d\d\d\d": f"regexp_replace({col_sql}, '(....)(..)(..)', '$1-$2-$3')",
        rf"[A-Za-z]+ \d\d?, {year}": (
            f"concat_ws('-', substr({col_sql}, -4), string({month_sql}), {day_sql})"
        ),
    }
    branches = " ".join(
        rf"WHEN {col_sql} RLIKE r'^{pattern}\z' THEN {iso}"
        for pattern, iso in iso_by_pattern.items()
    )
    return expr(f"try_cast(CASE {branches} END AS TIMESTAMP_NTZ)")


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``F.lit`` would shift the value by the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def midnight(column: str) -> Column:
    """Truncate a date or timestamp to the start of the day."""
    return expr(f"CAST(CAST({quoted(column)} AS DATE) AS TIMESTAMP_NTZ)")


def year_label(column: str) -> Column:
    """Return a timestamp's year as a string, or 'unknown' for null."""
    return expr(f"coalesce(string(year({quoted(column)})), '{UNKNOWN_YEAR}')")


def age_in_days(birth_column: str, as_of: dt.date) -> Column:
    """Return the age in days at the start of ``as_of``, rounded down; negative for later births."""
    partial_day = (col(birth_column) > midnight(birth_column)).cast("long")
    return datediff(lit(as_of.isoformat()).cast("date"), birth_column) - partial_day


def age_in_years(birth_column: str, as_of: dt.date) -> Column:
    """Return the age in fractional years, using the average year length."""
    return age_in_days(birth_column, as_of) / DAYS_PER_YEAR


def _to_iso_date_sql(col_sql: str, separator: str, day_first: bool) -> str:
    first = f"substring_index({col_sql}, '{separator}', 1)"
    second = f"substring_index(substring_index({col_sql}, '{separator}', 2), '{separator}', -1)"
    month, day = (second, first) if day_first else (first, second)
    return f"concat_ws('-', substr({col_sql}, -4), {month}, {day})"
