"""Test benchmark decontamination against a brute-force n-gram lookup."""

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
from wardlake.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = random_words(1, 40)
BENCHMARK_ITEMS = [
    (2, " ".join(PASSAGE)),
    (2, " ".join(PASSAGE)),
    (10, ", ".join(PASSAGE[20:] + random_words(2, 5)).replace("a", "A")),
    (11, "one"),
    (12, "Éa éa"),
    (13, "la " * 20),
    (14, "x y z w"),
    (15, None),
    (16, "?!"),
    (None, "nameless item"),
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 5000])
def test_contamination_matches_reference_for_any_block_size(spark, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "éa éa",
        "ÉA_éA",
        "la " * 12,
        "la " * 50,
        "y z w x y z",
        "A nameless item.",
    ]
    texts += [
        " ".join(PASSAGE[start : start + n])
        for start in (0, 9, 27)
        for n in (12, 13, 25)
    ]
    texts += [
        replace_random_words(random_words(3, 9) + PASSAGE * 2, seed, seed)
        for seed in range(8)
    ]
    texts += [
        " ".join(random_words(4, padding) + PASSAGE[:13])
        for padding in (247, 248, 60_000)
    ]
    rows = [*make_document_rows(texts), (None, "one two"), (None, "x y z w")]
    result_df = find_contamination(
        table(spark, rows + rows[3:9]),
        table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        ContaminationRule(block_bytes=block_bytes),
    )
    assert_same_rows(
        result_df.collect(), plain.reference_contamination(rows, BENCHMARK_ITEMS)
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (3, None)]
    docs_df = table(spark, [*clean_rows, (1, " ".join(PASSAGE)), (None, "one")])
    result_df = drop_contaminated(docs_df, table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA))
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.select("doc_id", "text").collect(), clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, "one two")], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result_df = find_contamination(table(spark, rows), table(spark, items, ITEM_SCHEMA))
    assert_same_rows(result_df.collect(), plain.reference_contamination(rows, items))
