"""Queries that run the corpus operators with default parameters on a data directory.

Each report returns digests instead of texts and ids, so runs are cheap to compare. The directory
contains the ``documents``, ``benchmark`` and ``pages`` tables as Parquet.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from wardlake.llm.corpus import read_table, stored
from wardlake.llm.decontamination import find_contamination
from wardlake.llm.language_model import score_documents, train_model
from wardlake.llm.line_dedup import find_repeated_lines
from wardlake.llm.near_duplicates import find_near_duplicates
from wardlake.llm.packing import PackingSettings, pack_documents
from wardlake.llm.passage_dedup import remove_repeated_passages
from wardlake.llm.quality_rules import assess_quality
from wardlake.llm.secret_scan import GENERIC_RULES, scan_for_secrets
from wardlake.llm.token_counts import count_tokens
from wardlake.llm.warc_salvage import quarantine_gaps, read_archives
from wardlake.llm.warc_writer import write_archives
from wardlake.operators.joins import join_skewed, union_all
from wardlake.storage import files
from wardlake.storage.scratch import get_shared_dir

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
PACKING = PackingSettings(end_id=1)

# Hold out 10% of the documents, plus any with a null id, from training.
_HOLDOUT_CONDITION = "coalesce(crc32(binary(string(doc_id))) % 10 = 0, true)"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is retained."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed line counts per rule and ``kept`` flag."""
    return _with_text_digest(assess_quality(read_table(spark, data_dir, "documents")))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, using a temporary ledger by default."""
    documents = read_table(spark, data_dir, "documents")
    scanned = scan_for_secrets(
        documents, ledger_dir or _create_temp_dir(spark, "ledger")
    )
    kinds = tuple(rule.kind for rule in GENERIC_RULES)

    def format_findings(findings: str) -> str:
        return f"concat_ws(',', transform({findings}, f -> concat_ws(':', f.kind, f.start, f.end)))"

    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_findings(f'filter(findings, f -> f.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_findings('findings')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matching items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that are exact or near duplicates of an earlier line."""
    return _with_text_digest(
        find_repeated_lines(read_table(spark, data_dir, "documents"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages that also occur in an earlier document."""
    documents = read_table(spark, data_dir, "documents")
    return _with_text_digest(remove_repeated_passages(documents, single_spaced=True))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = train_model(documents.filter(f"NOT {_HOLDOUT_CONDITION}"))
    return score_documents(documents, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.drop("prefix_tokens").withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Round-trip the pages through WARC files and summarize each using only the data read back."""
    output_dir = archive_dir or _create_temp_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), files.join(output_dir, "warc"))
    entries = read_archives(spark, files.join(output_dir, "warc"), payloads=False)
    entries = entries.drop("payload", "url")
    records = quarantine_gaps(stored(entries), files.join(output_dir, "quarantine"))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved = join_skewed(revisits, originals, "record_id", "left").drop("record_id")
    return union_all([responses.select(*columns), resolved])


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return with_id_checksums(pack_documents(documents, tokenizer_file, PACKING)).drop(
        "ids"
    )


def with_id_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so readers can verify them."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _with_text_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("kept_sha256", sha2("clean_text", 256)).drop("clean_text")


def _create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that all executors can access and that is removed on application exit."""
    temp_dir = files.ManagedFolder(spark, get_shared_dir(spark), label)
    files.write_text(spark, files.join(temp_dir.path, "_TEMPORARY"))
    temp_dir.remove_at_exit()
    return temp_dir.path
