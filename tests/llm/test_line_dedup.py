"""Test the edit-distance join against a brute-force comparison with every earlier line."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    random_sentence,
    table,
)
from wardlake.llm.edit_distance import within_edit_distance_sql
from wardlake.llm.line_dedup import (
    LineMatchSettings,
    drop_repeated_lines,
    find_repeated_lines,
)


def _apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def test_bit_parallel_edit_distance_matches_reference(spark):
    rng = random.Random(1)
    thresholds = (0, 1, 2, 5, 30)
    lines = [
        "".join(rng.choices("ab", k=rng.choice([1, 3, 9, 70]))) for _ in range(800)
    ]
    pairs = [
        (line, _apply_random_edits(rng, line, rng.choice([1, 2, 3, 7, 70])) or "a")
        for line in lines
    ]
    result_df = (
        spark.createDataFrame(pairs, "a string, b string")
        .selectExpr("*", "split(a, '') AS x", "split(b, '') AS y")
        .selectExpr(
            "a",
            "b",
            *(within_edit_distance_sql("x", "y", limit) for limit in thresholds),
        )
    )
    for a, b, *within_threshold in result_df.collect():
        distance = plain.edit_distance(a, b)
        assert within_threshold == [distance <= limit for limit in thresholds], (a, b)


@pytest.mark.parametrize(
    "matching", [LineMatchSettings(), LineMatchSettings(3, 8, block_lines=3)]
)
def test_line_dedup_matches_reference(spark, matching):
    rng = random.Random(2)
    base_lines = [
        random_sentence(n, 40)[:n]
        for n in (7, 9, 29, 31, 47, 48, 53, 54, 60, 95, 96, 108)
    ]
    lines = [
        _apply_random_edits(rng, line, rng.randrange(5))
        for line in base_lines
        for _ in range(14)
    ]
    lines += [
        f"A long shared opening of a line {random_sentence(n, 1)}" for n in range(25)
    ]
    lines += ["", " "] * 3
    rng.shuffle(lines)
    rows = make_document_rows(
        EDGE_CASE_TEXTS + ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    )
    expected = plain.reference_repeated_lines(
        rows, matching.max_edits, matching.min_length
    )
    assert sum(row[3] for row in expected) > 30
    assert_same_rows(
        find_repeated_lines(table(spark, rows), matching).collect(), expected
    )


def test_finds_near_duplicates_among_many_lines_with_common_prefix(spark):
    rng = random.Random(3)
    prefix = random_sentence(3, 20)[:64]
    lines = [prefix + "".join(rng.choices("abcdefgh語😀", k=35)) for _ in range(3000)]
    near_dups = sorted(
        {_apply_random_edits(rng, line, 2) for line in lines[::10]} - set(lines)
    )
    actual = find_repeated_lines(
        table(spark, list(enumerate(lines + near_dups)))
    ).collect()
    assert not any(row.n_exact for row in actual)
    assert {row.doc_id - len(lines) for row in actual if row.n_near} == set(
        range(len(near_dups))
    )


def test_preserves_schema_and_edge_cases_and_drops_emptied_documents(spark):
    long_line = random_sentence(1, 15_000)
    rows = [
        (None, "first"),
        (1, f"first\n{long_line}"),
        (1, f"first\n{long_line}"),
        (2, f"x{long_line[:-1]}"),
    ]
    docs_df = table(spark, [*rows, (3, None), (4, ""), (5, "a\n\na\nb")])
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (None, "first"),
        (1, long_line),
        (1, long_line),
        (3, None),
        (4, ""),
        (5, "a\n\nb"),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_lines(table(spark, [])).collect() == []
