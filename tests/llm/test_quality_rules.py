"""Test text statistics against a reference implementation, and each line rule on known examples."""

from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, random_sentence, table
from wardlake.llm.corpus import read_table
from wardlake.llm.quality_rules import assess_quality, filter_by_quality

VALID_TEXT = random_sentence(0, 60)


def test_text_statistics_match_reference(spark):
    repeated = random_words(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a b\n\n\na b\n \n \na b\r\n#*$%&|<>!",
    ]
    texts += [
        random_sentence(2, 19),
        random_sentence(2, 20),
        " ".join(random_words(3, 50_000) + random_words(3, 20_000)),
    ]
    texts += [" ".join(repeated + random_words(4, gap) + repeated) for gap in (69, 70)]
    rows = [*enumerate(texts), (None, VALID_TEXT), (-1, VALID_TEXT), (-1, VALID_TEXT)]
    actual = assess_quality(table(spark, rows)).collect()
    expected = [
        (doc_id, *plain.reference_text_statistics(text)) for doc_id, text in rows
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_removes_matching_lines(spark):
    # Synthetic web page lines, with expected (navigation, boilerplate, punctuation) failure counts.
    cases = {
        "Home | News | Contact us": (1, 0, 0),
        "  Read more »": (1, 0, 0),
        "This site uses Cookies.": (0, 1, 0),
        "A heading without an end": (0, 0, 1),
        "BUY!! THIS!! NOW!!": (0, 0, 1),
        "Really?!": (0, 0, 0),
        "“It ended here.” And then": (0, 0, 0),
        "これは文です。": (0, 0, 0),
        " ": (0, 0, 0),
        f"A privacy policy {random_sentence(5, 40)}": (0, 0, 0),
    }
    docs_df = table(spark, list(enumerate(f"{line}\n{VALID_TEXT}" for line in cases)))
    actual = assess_quality(docs_df).orderBy("doc_id").collect()
    for (line, failures), row in zip(cases.items(), actual, strict=True):
        counts = (
            row.n_navigation_lines,
            row.n_boilerplate_lines,
            row.n_punctuation_lines,
        )
        assert counts == failures
        assert row.kept and row.clean_text == (
            VALID_TEXT if any(failures) else f"{line}\n{VALID_TEXT}"
        )


def test_drops_documents_with_over_40_percent_of_text_removed(spark):
    valid_line = VALID_TEXT[:299] + "."
    rows = [
        (1, f"{valid_line}\n{'x' * 199}", 500),
        (2, f"{valid_line}\n{'x' * 200}", 501),
        (3, None, None),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, n_chars long")
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row[:3] for row in filtered_df.collect()] == [(1, valid_line, 300)]


def test_filter_agrees_with_quality_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.01", name)
        for name in ("documents", "labels")
    )
    labeled_df = (
        assess_quality(docs_df).filter("NOT base_failed").join(labels_df, "doc_id")
    )
    pass_rates = dict(
        labeled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.25


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(table(spark, [])).collect() == []
