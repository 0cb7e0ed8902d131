"""Test reports against their reference SQL, and check the columns of the remaining reports."""

import pytest

from tests.comparison import SqlReferenceResults
from wardlake.llm import queries

QUERIES_WITH_SQL = (
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.archived_pages,
)
LEADING_COLUMNS = {
    queries.quality_verdicts: "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed",
    queries.secret_findings: "n_assign n_access n_hex base_sha256 spans",
    queries.repeated_lines: "n_lines n_exact n_near kept_sha256",
    queries.language_model_scores: "held_out n_tokens n_known train_tokens base_score score",
    queries.document_token_counts: "n_bytes n_tokens over_limit",
    queries.packed_pieces: "start length ids_crc32 doc_tokens sequence_id offset",
}


@pytest.fixture(scope="module")
def expected(data_root):
    return SqlReferenceResults(data_root / "sf0.001")


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_report_matches_sql(spark, expected, report):
    result_df = report(spark, expected.folder)
    expected.assert_matches(report.__name__, result_df.dtypes, result_df.collect())


@pytest.mark.parametrize("report", LEADING_COLUMNS)
def test_report_covers_every_document(spark, expected, report):
    result_df = report(spark, expected.folder)
    columns = ["doc_id", *LEADING_COLUMNS[report].split()]
    assert result_df.columns[: len(columns)] == columns
    rows = result_df.select(columns).collect()
    assert all(None not in row for row in rows)
    docs_df = spark.read.parquet(f"{expected.folder}/documents.parquet")
    assert len({row.doc_id for row in rows}) == docs_df.count()
