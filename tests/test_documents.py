"""Test CSV and JSON column parsing against Python's parsers, using synthetic documents."""

import csv
import io
import json

import pyarrow as pa
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from wardlake.functions.documents import (
    csv_fields,
    parse_csv_records,
    parse_json_array,
    parse_json_object,
)

# Each example is a batch, since a Spark job's overhead equals parsing thousands of documents.
batch_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

texts = st.text('ab ,"\r\n\\{}[]:é😀', max_size=6)
csv_tables = st.lists(st.lists(texts, max_size=4), max_size=4)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | texts,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(texts, children, max_size=3),
    max_leaves=8,
)


def parse_all(spark, documents, *columns):
    return (
        spark.createDataFrame(pa.table({"content": documents}))
        .select(*columns)
        .collect()
    )


def split_csv(spark, documents):
    records = transform(parse_csv_records(col("content")), csv_fields)
    return [table for (table,) in parse_all(spark, documents, records)]


@batch_settings
@given(st.lists(st.tuples(csv_tables, st.booleans()), min_size=40, max_size=40))
def test_csv_round_trip(spark, cases):
    def serialize_csv(table, windows_style):
        buffer = io.StringIO()
        dialect = "excel" if windows_style else "unix"
        csv.writer(buffer, dialect).writerows(table)
        return "\ufeff" * windows_style + buffer.getvalue()

    without_empty_lines = [[record for record in table if record] for table, _ in cases]
    assert (
        split_csv(spark, [serialize_csv(*case) for case in cases])
        == without_empty_lines
    )


def test_large_csv_fields_and_records_are_not_truncated(spark):
    quoted_field = '"' + 'a""\n' * 300_000 + '"'
    wide_record = "x," * 100_000
    assert split_csv(spark, [f"{quoted_field}\n{wide_record}"]) == [
        [['a"\n' * 300_000], ["x"] * 100_000 + [""]]
    ]


@st.composite
def json_documents(draw):
    """Generate valid JSON, or JSON mutated by deleting or inserting characters."""
    text = json.dumps(draw(json_values), ensure_ascii=draw(st.booleans()))
    if draw(st.booleans()):
        return text
    start, end = sorted(draw(st.integers(0, len(text))) for _ in range(2))
    return text[:start] + draw(st.text(',"]}[ 0\n', max_size=2)) + text[end:]


@batch_settings
@given(st.lists(json_documents(), min_size=60, max_size=60))
@example(
    [
        r'[{"\ud83d\ude00 \ud83de00": null}, 4, -5]',
        r'{"\ud83de00": {"\ude00": "\ud83d"}}',
    ]
)
def test_json_parsing_matches_python(spark, documents):
    def dict_or_none(value):
        return value if isinstance(value, dict) else None

    def load_json(text):
        # UTF-8 can't encode a lone surrogate, so Spark decodes it as a question mark.
        decoded = json.dumps(json.loads(text), ensure_ascii=False)
        return json.loads(decoded.encode(errors="replace"))

    content = col("content")
    parsed = parse_all(
        spark, documents, parse_json_array(content), parse_json_object(content)
    )
    for document, (elements, members) in zip(documents, parsed, strict=True):
        try:
            value = load_json(document)
        except ValueError:
            value = None
        assert (elements is not None) == isinstance(value, list), document
        assert (members is not None) == isinstance(value, dict), document
        if elements is not None:
            assert [text and load_json(text) for text in elements] == [
                *map(dict_or_none, value)
            ]
        if members is not None:
            expected = {key: dict_or_none(child) for key, child in value.items()}
            assert {key: text and load_json(text) for key, text in members} == expected
