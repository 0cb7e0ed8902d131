"""Test passage deduplication against a brute-force lookup of all earlier n-grams."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_document_rows,
    random_words,
    table,
)
from wardlake.llm.passage_dedup import remove_repeated_passages


@pytest.mark.parametrize(("window", "shard_words"), [(50, 1 << 15), (7, 8)])
def test_passage_dedup_matches_reference_for_any_shard_size(spark, window, shard_words):
    rng = random.Random(1)
    passage = random_words(1, 200)
    long_doc = random_words(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        "\n\t".join(long_doc[9000:11_000]),
    ]
    texts += [replace_random_words(passage, seed, seed % 4) for seed in range(20)]
    texts += [
        " ".join(random_words(n, n % 5) + passage[n : 2 * n] + random_words(-n, 3))
        for n in range(45, 56)
    ]
    texts += [
        pattern * n
        for pattern in ("a ", "a b ", "a a b ")
        for n in (24, 49, 50, 51, 300)
    ]
    texts += [" ".join(rng.choices("ab", [30, 1], k=120)) for _ in range(30)]
    rows = make_document_rows(texts)
    result_df = remove_repeated_passages(
        table(spark, rows), window, shard_words, single_spaced=True
    )
    assert_same_rows(
        result_df.collect(), plain.reference_repeated_passages(rows, window)
    )


def test_preserves_whitespace_and_deduplicates_only_against_lower_ids(spark):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, " x\n\na  b c\ty\n z"),
        (3, " p q r "),
    ]
    rows += [(None, "p q r a b c"), (4, None)]
    expected = [(1, 6, 0, rows[0][1])] * 2 + [
        (2, 6, 3, " x\n\ny\n z"),
        (3, 3, 0, " p q r "),
    ]
    expected += [(None, 6, 0, "p q r a b c"), (4, 0, 0, "")]
    assert_same_rows(
        remove_repeated_passages(table(spark, rows), window=3).collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
