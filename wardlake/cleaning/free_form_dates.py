"""Fallback parsing for dates that match none of the fixed formats.

Each rejected string gets a best-effort parse and an indication of confidence, so that a data
steward can correct the source. Cleaning uses the result only for columns with ``free_form`` set.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lower

from wardlake.functions.dates import MONTH_NAMES, PLAUSIBLE_YEAR_PATTERN
from wardlake.functions.names import quoted

_MONTH_KEYS = ",".join(name[:3] for name in MONTH_NAMES)
_MONTH_WORDS = "|".join([*MONTH_NAMES, "sept", *_MONTH_KEYS.split(",")])
_MONTH = rf"(?<![a-z])(?:{_MONTH_WORDS})(?![a-z])"
_TIME = r"(?<!\d)(\d\d?):(\d\d)(:\d\d(?:\.\d+)?)? ?(?:([ap])\.?m\b\.?)? ?(?:z|utc|[+-]\d\d:?\d\d)?"
_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_FILLER = rf"(?<![a-z])(?:{_WEEKDAY}|st|nd|rd|th|of|the|on|at|t)(?![a-z])"

# Extract the date components from ``_text``, including the month name and the numbers in order.
_DATE_PART_EXPRS = {
    "_month": f"find_in_set(left(regexp_substr(_text, r'{_MONTH}'), 3), '{_MONTH_KEYS}')",
    "_numbers": rf"regexp_extract_all(regexp_replace(_text, r'{_TIME}', ' '), r'\d+', 0)",
    "_has_other_words": f"regexp_replace(_text, r'{_TIME}|{_MONTH}|{_FILLER}', '') RLIKE '[a-z]'",
    "_clock": f"transform(array(1, 2, 3, 4), group -> regexp_extract(_text, r'{_TIME}', group))",
}

# Candidate (year, month, day) parses, most likely first.
_CANDIDATE_PARSES = """
    CASE WHEN _has_other_words THEN array()
         WHEN _clock[3] != '' AND try_cast(_clock[0] AS INT) NOT BETWEEN 1 AND 12 THEN array()
         WHEN _month > 0 AND size(_numbers) = 2 AND length(_a) = 4
              THEN array(array(_a, string(_month), _b))
         WHEN _month > 0 AND size(_numbers) = 2 THEN array(array(_b, string(_month), _a))
         WHEN _month > 0 AND size(_numbers) = 1 AND length(_a) = 4
              THEN array(array(_a, string(_month)))
         WHEN _month > 0 THEN array()
         WHEN size(_numbers) = 3 AND length(_a) = 4 THEN array(array(_a, _b, _c), array(_a, _c, _b))
         WHEN size(_numbers) = 3 AND day_first THEN array(array(_c, _b, _a), array(_c, _a, _b))
         WHEN size(_numbers) = 3 THEN array(array(_c, _a, _b), array(_c, _b, _a))
         WHEN size(_numbers) = 2 AND length(_a) = 4 THEN array(array(_a, _b))
         WHEN size(_numbers) = 2 AND length(_b) = 4 AND NOT startswith(_text, '?')
              THEN array(array(_b, _a))
         WHEN size(_numbers) = 1 AND length(_a) = 4 THEN array(array(_a))
         ELSE array()
    END"""

# Expand a two-digit year to the latest match that is at most one year after ``received_at``.
_FULL_YEAR = """
    CASE WHEN length(parts[0]) != 2 THEN parts[0]
         ELSE string(year(received_at) + 1 - pmod(year(received_at) + 1 - int(parts[0]), 100))
    END"""

_HOUR = "IF(_clock[3] = '', int(_clock[0]), int(_clock[0]) % 12 + IF(_clock[3] = 'p', 12, 0))"
# Drop an invalid time so that the date can still be recovered.
_TIME_OF_DAY = f"""
    CASE WHEN _clock[0] = '' THEN ''
         WHEN int(_clock[0]) > 23 OR _clock[1] >= '60' OR _clock[2] >= ':60' THEN ''
         ELSE ' ' || {_HOUR} || ':' || _clock[1] || _clock[2]
    END"""


def recover_dates(df: DataFrame) -> DataFrame:
    """Parse ``date_text`` using each row's ``day_first`` and ``received_at``.

    Supports full and abbreviated month names in any position, ordinals, weekdays, any separator,
    two-digit years, 12-hour times and dates without a day or month. Adds these columns:

    * ``parsed``: the start of the period that the text represents, or null;
    * ``precision``: 'time', 'day', 'month' or 'year';
    * ``outcome``: 'recovered', 'swapped' if the date is valid only with day and month swapped,
      or 'unrecoverable'.
    """
    iso_strings_expr = f"""transform(_readings, parts ->
        concat_ws('-', {_FULL_YEAR}, slice(parts, 2, 2)) || IF(size(parts) = 3, _time, ''))"""
    candidates_expr = rf"""transform({iso_strings_expr}, iso ->
        IF(iso RLIKE r'^{PLAUSIBLE_YEAR_PATTERN}\b', try_cast(iso AS TIMESTAMP_NTZ), NULL))"""
    first_numbers = {f"_{name}": get("_numbers", i) for i, name in enumerate("abc")}
    return (
        df.withColumn("_text", lower("date_text"))
        .withColumns({name: expr(sql) for name, sql in _DATE_PART_EXPRS.items()})
        .withColumns(first_numbers)
        .withColumns(
            {"_readings": expr(_CANDIDATE_PARSES), "_time": expr(_TIME_OF_DAY)}
        )
        .withColumn("_candidates", expr(candidates_expr))
        .withColumn("parsed", expr("get(array_compact(_candidates), 0)"))
        .selectExpr(
            *map(quoted, df.columns),
            "parsed",
            """CASE WHEN parsed IS NULL THEN NULL
                    WHEN size(_readings[0]) = 3 AND _time != '' THEN 'time'
                    ELSE elt(size(_readings[0]), 'year', 'month', 'day')
               END AS precision""",
            """CASE WHEN parsed IS NULL THEN 'unrecoverable'
                    WHEN _candidates[0] IS NULL THEN 'swapped'
                    ELSE 'recovered'
               END AS outcome""",
        )
    )
