"""Test the five-stage pipeline end to end, checking the output each stage passes to the next."""

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    random_sentence,
    table,
)
from wardlake.llm.corpus import read_table, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = random_sentence("item", 30)


def _write_data_dir(spark, path, rows):
    table(spark, rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    benchmark_df = table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    base_words = random_words(1, 200)
    footer = random_sentence(2, 12)
    body = random_sentence(3, 50)
    rows = [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (1, f"{replace_random_words(base_words, 0, 0)}.\n{footer}", "en", "web")
    ] * 2
    rows += [
        (2, f"Home | News | Shop\n{body}\n{footer[1:]}", "en", "books"),
        (3, rows[-1][1]),
    ]
    rows += [
        (4, f"{replace_random_words(base_words, 1, 3)}."),
        (5, f"{random_sentence(5, 99)} {BENCHMARK_TEXT}"),
    ]
    rows += [(None, random_sentence(6, 30)), (7, random_sentence(7, 20_000))]
    data_dir = _write_data_dir(spark, tmp_path, rows)
    docs_df = read_table(spark, data_dir, "documents")
    *filters, (_, packing) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [(), (3,), (3, 4), (3, 4, 5)], strict=True
    ):
        input_dtypes = docs_df.dtypes
        docs_df = stored(stage(spark, docs_df, data_dir))
        actual = docs_df.collect()
        assert docs_df.dtypes == input_dtypes
        assert {row.doc_id for row in actual} == {None, 1, 2, 3, 4, 5, 7} - set(
            dropped_ids
        )
        assert all(row.n_chars == len(row.text) for row in actual)
        assert all(
            row[name] == "extra" for row in actual for name in CONFLICTING_COLUMN_NAMES
        )
    assert len(actual) == 4 and [row.text for row in actual if row.doc_id == 2] == [
        body
    ]
    pieces = packing(spark, docs_df, data_dir).collect()
    assert sum(p.length for p in pieces) == sum(
        {p.doc_id: p.doc_tokens for p in pieces}.values()
    )
    assert {piece.doc_id for piece in pieces} == {None, 1, 2, 7}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_data_dir(spark, tmp_path, [])).collect() == []
    )
