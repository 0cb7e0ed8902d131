"""Helpers for comparing results with each other and with reference SQL queries."""

import math
import statistics
from pathlib import Path

import duckdb

from wardlake import crosscheck

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class SqlReferenceResults:
    """Cached results of reference SQL queries over a directory of Parquet tables."""

    def __init__(self, data_dir, statements=None):
        self.folder = str(data_dir)
        self._statements = statements or crosscheck.load_statements()
        self._database = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self._database.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def table(self, name):
        for step in crosscheck.resolve_dependencies(name, self._statements):
            self._database.sql(
                f"CREATE TABLE IF NOT EXISTS {step} AS {self._statements[step]}"
            )
        return self._database.table(name)

    def assert_matches(self, name, dtypes, rows, tolerance=1e-9):
        expected = self.table(name)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(rows, expected.fetchall(), tolerance)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        equal = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(equal), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def reference_sigma_clip(values):
    """Apply 3-sigma clipping until convergence, one iteration at a time in exact arithmetic."""
    sample, iterations = values, 0
    while True:
        mean, stddev = statistics.mean(sample), (
            statistics.stdev(sample) if len(sample) > 1 else 0.0
        )
        inliers = [value for value in sample if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(sample):
            return len(values), len(sample), iterations, mean, stddev
        sample, iterations = inliers, iterations + 1


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or repr(a) == repr(b)
    return a == b


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
