"""Tests for text, date, boolean and numeric column functions. All corrupted text is synthetic."""

import datetime as dt
import random
import re
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from wardlake.cleaning.free_form_dates import recover_dates
from wardlake.functions.dates import age_in_days, parse_date
from wardlake.functions.text import (
    NULL_TOKENS,
    normalize_name,
    has_encoding_fix,
    normalize_text,
)
from wardlake.functions.values import parsed_flag, parsed_integer, parsed_number


def evaluate(spark, texts, expr):
    """Load ``texts`` into a ``cell`` column and map each text to the result of ``expr``."""
    df = spark.createDataFrame(pa.table({"cell": pa.array(list(texts), pa.string())}))
    return dict(df.select("cell", expr).collect())


def reference_normalize_text(text):
    """Normalize text in pure Python, returning the result and whether its encoding was repaired."""
    trimmed = repaired = unicodedata.normalize("NFKC", text).strip()
    if re.search("[ÃÂ\ufffd]|â€", trimmed):
        try:
            repaired = bytes(map(ord, trimmed)).decode()
        except ValueError:
            repaired = trimmed.replace("\ufffd", "")
    collapsed = " ".join(re.split(r"\s+", repaired))
    return (
        None if collapsed.lower() in ("", *NULL_TOKENS) else collapsed
    ), repaired != trimmed


def assert_normalization_matches_reference(spark, texts):
    result_expr = struct(normalize_text("cell"), has_encoding_fix("cell"))
    assert evaluate(spark, texts, result_expr) == {
        text: reference_normalize_text(text) for text in texts
    }


def test_normalization_examples(spark):
    cases = {
        None: None,
        "": None,
        " Not \t Available\n": None,
        "ＮａＮ": None,
        **dict.fromkeys(map(str.title, NULL_TOKENS)),
        "Nancy": "Nancy",
        "\x1c a\u00a0\u2003b \x85": "a b",
        "cafe\u0301": "café",
        "cafÃ©": "café",
        "MÃ¼ller": "MÃ1⁄4ller",
        "x \ufffd": "x ",
        "n\ufffda": None,
    }
    assert evaluate(spark, cases, normalize_text("cell")) == cases


def test_normalization_matches_reference_per_character(spark):
    characters = [
        chr(code_point)
        for code_point in (*range(0x300), *range(0x2000, 0x2070), 0x1680, 0x3000)
    ]
    assert_normalization_matches_reference(
        spark, [t for c in characters for t in (c, f"a{c}b", f"a{c}")]
    )


def test_normalization_matches_reference_on_random_dirty_text(spark):
    fragments = [
        *" \t\n\r\x1f\x85\xa0\u2028\ufffdÃÂ©¼aN/é😀ﬁ\u0301",
        "â€",
        "none",
        "â\x80\x83",
        "Ã©",
    ]
    rng = random.Random(1)
    texts = {"".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(4000)}
    assert_normalization_matches_reference(spark, texts)


def test_long_texts_are_not_truncated(spark):
    texts = [
        "word " * 200_000 + "end",
        "a" + " " * 500_000 + "b",
        "plain " * 100_000 + "Ã©",
    ]
    assert_normalization_matches_reference(spark, texts)


def test_repair_before_nfkc_fixes_more_mojibake(spark):
    cases = {"MÃ¼ller": "Müller", " cafÃ© ": "café", "Müller": "Müller"}
    assert evaluate(spark, cases, normalize_text("cell", repair_first=True)) == cases


def test_name_normalization(spark):
    cases = {"Renée-O'Vell ": "reneeovell", "123": None, None: None}
    assert evaluate(spark, cases, normalize_name("cell")) == cases


def test_date_formats(spark):
    day = dt.datetime(2024, 3, 5)
    equivalent_dates = [
        "3/5/2024",
        "03/05/2024",
        "03-05-2024",
        "20240305",
        "mARCH 5, 2024",
        "2024/03/05",
    ]
    invalid_dates = [
        *(
            "02/30/2024",
            "13-01-2024",
            "3-5-2024",
            "2024-3-5",
            "2024-03/05",
            "Mar 5, 2024",
            "2024",
        ),
        *(
            "2024-03-05T24:00",
            "2024-03-05T10:60",
            "2024-03-05T10:00:60",
            "2024-03-05Z",
            "٢٠٢٤٠٣٠٥",
        ),
        *(
            "1677-12-31",
            "2262-01-01",
            "12/31/9999",
            "2024-03-05T10",
            "00/00/2024",
            "today",
            None,
        ),
    ]
    cases = {
        **dict.fromkeys(equivalent_dates, day),
        **dict.fromkeys(invalid_dates),
        "2024-03-05T10:20-05:00": day.replace(hour=10, minute=20),
        "2024/03/05 10:20:30.1234569Z": dt.datetime(2024, 3, 5, 10, 20, 30, 123456),
        "2018-11-04T00:30": dt.datetime(2018, 11, 4, 0, 30),
    }
    assert evaluate(spark, cases, parse_date("cell")) == cases


def test_supported_year_range(spark):
    parsed = evaluate(
        spark, [f"{year}-06-01" for year in range(1500, 2400)], parse_date("cell")
    )
    assert sorted(day.year for day in parsed.values() if day) == list(range(1678, 2262))


@pytest.mark.parametrize(
    ("setting", "months"), [("dash_day_first", [5, 3]), ("slash_day_first", [3, 5])]
)
def test_day_first_applies_to_one_format(spark, setting, months):
    texts = ["03-05-2024", "03/05/2024"]
    parsed = evaluate(spark, texts, parse_date("cell", **{setting: True}))
    assert [parsed[text].month for text in texts] == months


def test_age_in_days_is_floored(spark):
    cases = {
        "2026-03-31": 1,
        "2026-03-31T00:01": 0,
        "2026-04-01": 0,
        "2026-04-01T00:01": -1,
    }
    birth_dates_df = spark.createDataFrame(pa.table({"cell": list(cases)}))
    ages_df = birth_dates_df.withColumn("born", parse_date("cell")).select(
        "cell", age_in_days("born", dt.date(2026, 4, 1))
    )
    assert dict(ages_df.collect()) == cases


def test_flag_parsing(spark):
    cases = {"Y": True, "TRUE": True, "1": True, "no": False, "0": False}
    cases |= dict.fromkeys(["t", "1.0", "maybe", None])
    assert evaluate(spark, cases, parsed_flag("cell")) == cases


def test_number_parsing(spark):
    cases = {"+7": 7.0, ".5": 0.5, "12.": 12.0, "1e3": 1000.0, "-2.5E-1": -0.25}
    cases |= dict.fromkeys([*"5d 1f 1,234 <4 0x1F inf 1e999 . e3 1e".split(), None])
    assert evaluate(spark, cases, parsed_number("cell")) == cases


def test_integer_parsing(spark):
    cases = {
        "120": 120,
        "120.0": 120,
        "9007199254740993": 9007199254740993,
        "1.5": None,
        "x": None,
    }
    assert evaluate(spark, cases, parsed_integer("cell")) == cases


def test_free_form_date_recovery(spark):
    day = dt.datetime(2024, 3, 5)
    equivalent_dates = [
        "5 Mar 2024",
        "Tuesday, the 5th of March 2024",
        "Mar. 5, 24",
        "05MAR2024",
        "3.5.24",
    ]
    unrecoverable_dates = [
        "02/30/2024",
        "12/31/9999",
        "pending",
        "ward 2024",
        "March",
        "1/2/3/4",
    ]
    unrecoverable_dates.append("1/1/" + "9" * 30)
    cases = {
        **dict.fromkeys(
            [*equivalent_dates, "2024.3.5", "2024 March 5"], (day, "day", "recovered")
        ),
        **dict.fromkeys(unrecoverable_dates, (None, None, "unrecoverable")),
        "3/5/2024 at 1:05 p.m.": (day.replace(hour=13, minute=5), "time", "recovered"),
        "3/5/2024 12:05:09 AM": (day.replace(minute=5, second=9), "time", "recovered"),
        "2024-03-05T25:61": (day, "day", "recovered"),
        "25/12/2023": (dt.datetime(2023, 12, 25), "day", "swapped"),
        "1 Sept 61": (dt.datetime(1961, 9, 1), "day", "recovered"),
        "March 2024": (day.replace(day=1), "month", "recovered"),
        "03/??/2024": (day.replace(day=1), "month", "recovered"),
        "??/??/2024": (dt.datetime(2024, 1, 1), "year", "recovered"),
    }
    input_df = spark.createDataFrame(pa.table({"date_text": list(cases)})).selectExpr(
        "*", "false AS day_first", "TIMESTAMP_NTZ '2025-01-01' AS received_at"
    )
    recovered_df = recover_dates(input_df).selectExpr(
        "date_text", "struct(parsed, precision, outcome)"
    )
    assert dict(recovered_df.collect()) == cases
