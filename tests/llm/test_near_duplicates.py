"""Test near-duplicate components against all-pairs Jaccard similarity."""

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
from wardlake.llm.components import find_connected_components
from wardlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def _make_corpus():
    base = random_words(1, 120)
    chain = random_words(2, 400)
    prefix = random_words(3, 70)
    long_doc = random_words(4, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        replace_random_words(long_doc, 0, 900),
        replace_random_words(long_doc, 1, 2500),
    ]
    texts += [replace_random_words(base, seed, seed % 7) for seed in range(60)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(prefix + random_words(f"own {n}", 4 + n)) for n in range(25)]
    # Pairs exactly at the similarity threshold, and one word below it.
    for size in range(3, 200, 9):
        for n_missing in (0, 1):
            words = random_words(f"edge {size} {n_missing}", 4 * size + 4)
            texts += [
                " ".join(words),
                " ".join(words[: 3 * size + 4 - n_missing]).replace("a", "A"),
            ]
    return make_document_rows(texts)


@pytest.mark.parametrize("block_documents", [1000, 6])
def test_components_match_reference_for_any_block_size(spark, block_documents):
    rows = _make_corpus()
    result_df = find_near_duplicates(
        table(spark, rows), block_documents=block_documents
    )
    assert_same_rows(result_df.collect(), plain.reference_near_duplicates(rows))


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = replace_random_words(random_words(1, 99), 0, 0)
    near_dup = replace_random_words(random_words(1, 99), 0, 1)
    rows = [
        (2, text),
        (2, text),
        (5, near_dup),
        (None, text),
        (None, "own"),
        (7, None),
        (8, None),
    ]
    docs_df = table(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(2, text), (None, "own"), (7, None), (8, None)]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_components_merge_across_partitions(spark):
    edges_df = spark.range(1, 40, numPartitions=4).selectExpr(
        "id AS node", "id - 1 AS lesser"
    )
    assert_same_rows(
        find_connected_components(edges_df, 10).collect(),
        [(node, 0) for node in range(1, 40)],
    )
