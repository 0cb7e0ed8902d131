"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input schema,
updating ``text`` and ``n_chars`` where lines were removed. The first stage drops null and empty
texts, and the third deduplicates rows with the same id and text. Other nulls and extra columns
pass through, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm import queries
from wardlake.llm.corpus import read_table, stored
from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.line_dedup import drop_repeated_lines
from wardlake.llm.near_duplicates import drop_near_duplicates
from wardlake.llm.packing import pack_documents
from wardlake.llm.quality_rules import filter_by_quality


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are too short, repetitive or low quality."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates of earlier lines, and documents left without words."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences with an even mixture of sources."""
    tokenizer_path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    return queries.with_id_checksums(
        pack_documents(docs, tokenizer_path, queries.PACKING)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` documents, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
