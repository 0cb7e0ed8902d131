"""Benchmark contamination detection using a prefix-filtered set join in pure Spark SQL.

Each window of a benchmark item is a set of short shingles, ordered by ascending corpus frequency.
A document containing the window contains all of them, so the prefix only needs the rarest one.
That prefix is the join key. Candidate matches must pass length and position filters, and are then
verified by comparing the window with the corresponding span of document words.

The corpus is scanned but never shuffled. A large benchmark is broadcast in size-bounded blocks.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wardlake.llm.corpus import (
    DOC_KEY_EXPR,
    TEXT,
    stored,
    unwrap_rows,
    with_columns_evaluated_once,
    wrap_rows,
)
from wardlake.operators.joins import broadcast_if_small, join_skewed, union_all

# Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is case-folded.
# They are only compared, so their UTF-8 bytes can be decoded as Latin-1. In that form, lower() adds
# no collisions between valid texts beyond folding A-Z, and is much faster than translate().
_WORD_BYTES = (
    string.digits + string.ascii_lowercase + "".join(map(chr, range(0x80, 0x100)))
)
_WORDS_EXPR = f"regexp_extract_all(lower(decode(binary(text), 'ISO-8859-1')), '[{_WORD_BYTES}]+', 0)"

# Per-window memory overhead in a broadcast table, excluding the text.
_WINDOW_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark windows cover ``min_percent`` of its words."""

    window_words: int = 13
    min_percent: int = 5
    shingle_words: int = 3
    block_bytes: int = 64 * 1024 * 1024


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    ``benchmark_df`` has ``item_id`` and ``text``. An item shorter than a window forms one window.
    In either input, null text and text with no tokens count as zero words. ``item_ids`` are
    distinct and sorted as strings; items with a null ID count toward ``n_hit`` but are not listed.
    Rows are deduplicated on ID and text, so different texts are evaluated separately even if their
    IDs are null or duplicated.
    """
    contamination_df = _compute_contamination(docs_df, benchmark_df, rule)
    return contamination_df.select(
        "doc.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    contaminated_df = stored(
        _compute_contamination(docs_df, benchmark_df, rule)
        .filter("contaminated")
        .select("doc")
    )
    wrapped_df = wrap_rows(docs_df).drop("text")
    return unwrap_rows(
        wrapped_df.join(broadcast_if_small(contaminated_df), "doc", "left_anti")
    )


def _compute_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    windows_df = stored(_extract_benchmark_windows(benchmark_df, rule))
    phrases_df = windows_df.drop("item_id").distinct()
    total_bytes, widths = phrases_df.selectExpr(
        f"sum(octet_length(phrase) + {_WINDOW_OVERHEAD_BYTES})", "collect_set(width)"
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / rule.block_bytes)
    shingles_df = _extract_corpus_shingles(
        docs_df, sorted(widths) or [rule.shingle_words]
    )
    occurrences_df = union_all(
        _find_occurrences(
            shingles_df,
            phrases_df.filter(f"pmod(xxhash64(phrase), {n_blocks}) = {block_id}"),
        )
        for block_id in range(n_blocks)
    )
    matched_df = (
        occurrences_df.filter("phrase IS NOT NULL").select("doc", "phrase").distinct()
    )
    items_df = join_skewed(matched_df, windows_df, "phrase").select("doc", "item_id")
    covered_words_sql = """aggregate(
        spans,
        struct(0L AS words, 0 AS reach),
        (seen, span) -> struct(
            seen.words + greatest(0, span.end - greatest(span.start, seen.reach)) AS words,
            greatest(span.end, seen.reach) AS reach)
    ).words"""
    return (
        union_all([occurrences_df.drop("phrase"), items_df])
        .groupBy("doc")
        .agg(
            expr("bigint(max(n_words)) AS n_words"),
            expr("sort_array(collect_set(span)) AS spans"),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .withColumn("n_hit", expr(covered_words_sql))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {rule.min_percent} * n_words"),
        )
    )


def _extract_benchmark_windows(
    benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Explode items into sliding windows with their ``phrase``, ``length`` and shingle ``width``."""
    items_df = with_columns_evaluated_once(
        benchmark_df.selectExpr("string(item_id) AS item_id", TEXT), words=_WORDS_EXPR
    )
    return (
        items_df.filter("size(words) > 0")
        .withColumn("length", expr(f"least(size(words), {rule.window_words})"))
        .withColumn("start", expr("explode(sequence(1, size(words) - length + 1))"))
        .selectExpr(
            "item_id",
            "concat_ws(' ', slice(words, start, length)) AS phrase",
            "length",
            f"least(length, {rule.shingle_words}) AS width",
        )
    )


def _extract_corpus_shingles(docs_df: DataFrame, widths: list[int]) -> DataFrame:
    """Emit a ``shingle`` per width and ``position``. Texts with no words still get position 0."""
    word_exprs = [f"get(words, position + {offset})" for offset in range(max(widths))]
    hash_exprs = [f"xxhash64({', '.join(word_exprs[:width])})" for width in widths]
    shingle_sql = (
        f"explode(array({', '.join(hash_exprs)}))"
        if len(hash_exprs) > 1
        else hash_exprs[0]
    )
    return (
        with_columns_evaluated_once(
            docs_df.selectExpr(DOC_KEY_EXPR, TEXT), words=_WORDS_EXPR
        )
        .withColumn(
            "position", expr("explode(sequence(0, greatest(size(words) - 1, 0)))")
        )
        .selectExpr("doc", "words", "position", f"{shingle_sql} AS shingle")
    )


def _find_occurrences(shingles_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Find the ``span`` of each match for a block of phrases, with at least one row per document."""
    start = "position - lead"
    contains_phrase = expr(
        f"shingle = prefix AND {start} >= 0 AND {start} + length <= size(words)"
        f" AND concat_ws(' ', slice(words, greatest({start}, 0) + 1, length)) = phrase"
    )
    return stored(
        shingles_df.join(
            broadcast(_prefixes(shingles_df, phrases_df)), contains_phrase, "left"
        )
        .filter("position = 0 OR phrase IS NOT NULL")
        .selectExpr(
            "doc",
            "size(words) AS n_words",
            "phrase",
            f"IF(phrase IS NULL, NULL, struct({start} AS start, {start} + length AS end)) AS span",
        )
    )


def _prefixes(shingles_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Return each phrase's rarest shingle and its word offset (``lead``), if it is in the corpus."""
    phrase_shingles_df = phrases_df.withColumn(
        "lead", expr("explode(sequence(0, length - width))")
    ).withColumn(
        "shingle", expr("xxhash64(slice(split(phrase, ' '), lead + 1, width))")
    )
    lookup_df = broadcast(phrase_shingles_df.select("shingle").distinct())
    frequencies_df = (
        shingles_df.select("shingle")
        .join(lookup_df, "shingle")
        .groupBy("shingle")
        .count()
    )
    return stored(
        join_skewed(phrase_shingles_df, frequencies_df, "shingle", "left")
        .groupBy("phrase", "length")
        .agg(
            expr(
                "min(struct(coalesce(count, 0) AS frequency, shingle, lead)) AS rarest"
            )
        )
        .filter("rarest.frequency > 0")
        .selectExpr("phrase", "length", "rarest.shingle AS prefix", "rarest.lead")
    )
