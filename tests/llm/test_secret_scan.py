"""Test secret detection on known cases and incremental scanning. All credentials are fake."""

from dataclasses import replace

from tests.comparison import assert_same_rows
from tests.llm.corpora import table
from wardlake.llm.secret_scan import GENERIC_RULES, read_ledger, scan_for_secrets

CASES = {
    None: [],
    "": [],
    "😀 Api_Key\" : 'abc123'": [("assign", 2, 20)],
    "secret=short": [],
    # The first match is too short, but consumes the second keyword.
    "token: token : abcdefgh": [],
    "toKen=abcdefgh": [],
    "AKIA" + "X" * 15 + " AKIA" + "X" * 16: [("access", 20, 40)],
    "0" * 23 + " " + "f" * 24: [("hex", 24, 48)],
    "passwd=" + "a" * 24: [("assign", 0, 31), ("hex", 7, 31)],
    "see ftp://user:made-up@host": [("url_password", 7, 23)],
    "ghp_" + "x" * 36: [("github_token", 0, 40)],
    "z " * 500_000 + "token=abcdef": [("assign", 1_000_000, 1_000_012)],
}


def _collect_findings(scanned_df, *keys):
    return [
        (*row[:-1], list(map(tuple, row[-1])))
        for row in scanned_df[[*keys, "findings"]].collect()
    ]


def test_returns_expected_findings_for_every_row(spark, tmp_path):
    rows = [*enumerate(CASES), *enumerate(CASES), *((None, text) for text in CASES)]
    scanned_df = scan_for_secrets(table(spark, rows), str(tmp_path / "ledger"))
    assert_same_rows(
        _collect_findings(scanned_df, "doc_id"),
        [(doc_id, CASES[text]) for doc_id, text in rows],
    )


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    keys = ["path", "commit"]

    def scan(rows, rules):
        versions_df = table(spark, rows, "path string, commit long, text string")
        findings = _collect_findings(
            scan_for_secrets(versions_df, ledger_path, keys, rules), *keys
        )
        return findings, sum(
            len(row.versions) for row in read_ledger(spark, ledger_path).collect()
        )

    history = [
        ("a", 1, "token=abcdef"),
        ("a", 2, "removed"),
        ("copy", 1, "token=abcdef"),
    ]
    token_findings = [("assign", 0, 12)]
    assert scan(history, GENERIC_RULES)[1] == 2 * 3

    history += [("b", 3, "token=abcdef"), ("c", 3, "new")]
    findings, n_blob_rule_pairs = scan(history, GENERIC_RULES)
    assert n_blob_rule_pairs == 3 * 3
    assert_same_rows(
        findings,
        [(*row[:2], token_findings if "token" in row[2] else []) for row in history],
    )

    findings, n_blob_rule_pairs = scan(
        history, (replace(GENERIC_RULES[0], min_length=7), *GENERIC_RULES[1:])
    )
    assert n_blob_rule_pairs == 3 * 3 + 3
    assert not any(row[-1] for row in findings)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert scan_for_secrets(table(spark, []), str(tmp_path / "ledger")).collect() == []
