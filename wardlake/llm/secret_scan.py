"""Incrementally scan all file versions for credentials, without scanning any content twice.

Each text is a blob, content-addressed by its SHA-256. The ledger records which rule versions each
blob has been scanned with and their findings. A run scans only the (blob, rule version) pairs missing
from the ledger, appends the results and joins the findings back to all rows. The ledger stores
offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, coalesce, expr, lit

from wardlake.functions.names import quoted
from wardlake.llm.corpus import TEXT, stored
from wardlake.operators.joins import join_skewed
from wardlake.storage import files
from wardlake.workers import Batches, Columns, map_batches

_LEDGER_SCHEMA = (
    "blob binary, versions array<string>,"
    " findings array<struct<version: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret using leftmost, non-overlapping regex matches.

    A match is dropped if capture group ``value_group`` has fewer than ``min_length`` characters.
    The pattern must be valid in both Python and RE2, so lookarounds are not supported.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0

    @property
    def version(self) -> str:
        """A digest of the rule definition, so any change to the rule triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each full match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.value_group] or "") >= self.min_length:
                yield match.span()


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        value_group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}"),
)
# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+!$&*=~-]+@"),
)


def scan_for_secrets(
    file_versions: DataFrame,
    ledger_dir: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES,
) -> DataFrame:
    """Update the ledger and return the ``keys``, ``blob`` and ``findings`` for each input row.

    ``keys`` identify a file version, for example by path and commit. Findings are (``kind``,
    ``start``, ``end``), sorted by start offset and then rule order. Null text is treated as empty.
    Keys may be null or duplicated; every row gets the findings for its own text.

    Ledger rows are self-contained and duplicates are harmless, so an interrupted run is safe to
    retry.
    """
    spark = file_versions.sparkSession
    rules_by_version = {rule.version: rule for rule in rules}
    rule_versions = array(*map(lit, rules_by_version)).cast("array<string>")
    blobs = file_versions.selectExpr(
        f"struct({', '.join(map(quoted, keys))}) AS key", TEXT
    ).selectExpr("*", "xxhash64(key) AS holder", "unhex(sha2(text, 256)) AS blob")
    content_hashes = stored(blobs.drop("text"))
    unscanned = stored(
        content_hashes.groupBy("blob")
        .agg(expr("min(holder) AS holder"))
        .join(_read_scanned_blobs(spark, ledger_dir), "blob", "left")
        .withColumn(
            "versions", array_except(rule_versions, coalesce("versions", array()))
        )
        .filter("size(versions) > 0")
        .select("holder", "blob", "versions")
    )
    if not unscanned.isEmpty():
        pending = blobs.join(unscanned, ["holder", "blob"]).select(
            "blob", "versions", "text"
        )
        scanned = map_batches(
            pending, partial(_scan_batches, rules_by_version), _LEDGER_SCHEMA
        )
        scanned.write.mode("append").parquet(ledger_dir)

    findings = (
        _read_scanned_blobs(spark, ledger_dir, "size(findings) > 0")
        .withColumn("current", rule_versions)
        .withColumn("kinds", lit([rule.kind for rule in rules_by_version.values()]))
        .selectExpr(
            "blob",
            """transform(
                sort_array(transform(
                    filter(findings, f -> array_contains(current, f.version)),
                    f -> struct(f.start, int(array_position(current, f.version)) AS rank, f.end))),
                f -> struct(string(element_at(kinds, f.rank)) AS kind, f.start, f.end)
            ) AS findings""",
        )
    )
    return join_skewed(content_hashes, findings, "blob", "left").selectExpr(
        "key.*", "lower(hex(blob)) AS blob", "coalesce(findings, array()) AS findings"
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return one row per blob scan, or an empty DataFrame if the ledger does not exist yet."""
    if not files.exists(spark, ledger_dir):
        return spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)


def _read_scanned_blobs(
    spark: SparkSession, ledger_dir: str, condition: str = "true"
) -> DataFrame:
    agg_exprs = (
        expr(f"array_distinct(flatten(collect_set({name}))) AS {name}")
        for name in ("versions", "findings")
    )
    return (
        read_ledger(spark, ledger_dir).filter(condition).groupBy("blob").agg(*agg_exprs)
    )


def _scan_batches(rules: dict[str, Rule], batches: Batches) -> Iterator[Columns]:
    """Prefilter texts with RE2, then extract match offsets from only the few that match."""
    for batch in batches:
        texts, pending_versions = batch["text"], batch["versions"]
        findings = [[] for _ in range(batch.num_rows)]
        for version in pc.unique(pending_versions.flatten()).to_pylist():
            rule = rules[version]
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            )
            for row in matching_rows.to_pylist():
                if version in pending_versions[row].as_py():
                    findings[row] += [
                        (version, *span) for span in rule.spans(texts[row].as_py())
                    ]
        yield batch["blob"], pending_versions, findings
