"""Parsers for string columns that hold an entire CSV or JSON document per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# A field is an optional quoted part followed by anything up to the next comma or line ending.
# Possessive quantifiers keep matching linear and prevent stack overflows on long documents.
_CSV_FIELD = r'(?:"(?:[^"]+|"")*+")?+(?:[^,\r\n]+|\r(?!\n))*+'
_CSV_RECORD = rf"(?!\A\uFEFF|\r?\n|\z){_CSV_FIELD}(?:,{_CSV_FIELD})*+"

# Spark's JSON parser is lenient by default, but source documents must be standard JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_csv_records(content: Column) -> Column:
    """Split a CSV document into records, including the header but not the BOM or empty lines."""
    return regexp_extract_all(content, lit(_CSV_RECORD), 0)


def parse_csv_header(content: Column) -> Column:
    """Return the column names from the first CSV record, or null if there are no records."""
    return csv_fields(regexp_substr(content, lit(_CSV_RECORD)))


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, unquoted but otherwise unchanged."""

    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, r'\A"|"\z', "")
        return when(
            field.startswith('"'), regexp_replace(stripped, '""', '"')
        ).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_CSV_FIELD})"), 1)
    return transform(fields, unquote)


def parse_json_array(content: Column) -> Column:
    """Parse a JSON array, returning objects as JSON strings and all other elements as null.

    The result is null unless the entire input is a valid array.
    """

    def parse_elements(document: Column) -> Column:
        return from_json(document, "array<string>")

    objects = zip_with(
        parse_elements(content),
        parse_elements(_pad_json_strings(content)),
        _object_or_null,
    )
    return when(is_single_json_value(content), objects)


def parse_json_object(content: Column) -> Column:
    """Parse a JSON object into (key, value) pairs, preserving order and duplicate keys.

    Values are handled as in ``parse_json_array``. The result is null unless the entire input is a
    valid object.
    """

    def parse_entries(document: Column) -> Column:
        return map_entries(from_json(document, "map<string, string>"))

    def build_entry(entry: Column, indented: Column) -> Column:
        value = _object_or_null(entry.value, indented.value)
        return struct(entry.key.alias("key"), value.alias("value"))

    entries = zip_with(
        parse_entries(content), parse_entries(_pad_json_strings(content)), build_entry
    )
    return when(is_single_json_value(content), entries)


def is_single_json_value(content: Column, strict: bool = True) -> Column:
    """Check whether the input is exactly one JSON value.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array with a sentinel appended, which must parse as the only other element.
    """
    sentinel = xxhash64(content).cast("string")
    wrapped = concat(lit("["), content, lit(',"'), sentinel, lit('"]'))
    elements = from_json(
        wrapped, "array<string>", _STRICT_JSON_OPTIONS if strict else {}
    )
    return F.slice(elements, 2, 2) == array(sentinel)


def _pad_json_strings(content: Column) -> Column:
    """Prefix each JSON string with a space so it cannot be mistaken for an object."""
    return replace(content, lit('"'), lit('" '))


def _object_or_null(value: Column, indented: Column) -> Column:
    return when(indented.startswith("{"), value)
