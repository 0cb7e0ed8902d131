"""Remove exact and near-duplicate lines across a corpus, using only Spark SQL.

Near duplicates are found with a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join",
2011): k edits leave one of a line's k + 1 segments intact. Segments are indexed by segment number
and line length class. Each line probes the classes within k of its length, using the few substrings
that could be an intact segment. Candidates are verified with banded bit-parallel edit distance.

Only hashes are shuffled until a line is known to share a segment with another. One earlier match is
enough, so each line is first compared with the earliest line in each of its buckets, which resolves
clusters of near duplicates in linear time. For the remaining lines, oversized buckets are split
into sub-buckets (``cells``) by a second pigeonhole key, which separates lines that only share a
template. Each line is then compared with all lines in its sub-buckets, in salted blocks, after
length and signature filtering. This last step is quadratic only in the number of lines that differ
by a few words without being close enough to match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, isnull, lit

from wardlake.llm.corpus import (
    DOC_KEY_EXPR,
    TEXT,
    stored,
    stores_result,
    unwrap_rows,
    with_columns_evaluated_once,
    wrap_rows,
)
from wardlake.llm.edit_distance import (
    MAX_EDITS,
    bigram_signature_sql,
    within_edit_distance_sql,
)
from wardlake.operators.joins import join_skewed, union_all

_EARLIER_LINE_EXPR = "struct(place, line, length, signature) AS earlier"


@dataclass(frozen=True)
class LineMatchSettings:
    """Settings for matching duplicate lines.

    Lines match if they are equal, or if both have at least ``min_length`` characters and are within
    ``max_edits`` edits. ``block_lines`` is the approximate maximum number of lines from one bucket
    that a task holds; larger buckets are split.
    """

    max_edits: int = 2
    min_length: int = 30
    block_lines: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.max_edits <= min(MAX_EDITS, self.min_length - 1):
            raise ValueError(
                f"max_edits must lie between 1 and {MAX_EDITS}, and below min_length"
            )


def find_repeated_lines(
    documents: DataFrame, matching: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_exact``, ``n_near`` and ``clean_text`` per input row.

    Lines are ordered by id, then by position in the text. A line is removed if it equals an earlier
    line (exact) or otherwise matches one (near), even if that line is also removed. Blank lines are
    kept, and a null text counts as one empty line. Null ids sort first, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get
    the same result.
    """
    cleaned = _deduplicate_lines(documents.selectExpr(DOC_KEY_EXPR, TEXT), matching)
    return cleaned.select("doc.doc_id", "n_lines", "n_exact", "n_near", "clean_text")


def drop_repeated_lines(
    documents: DataFrame, matching: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return the rows with their ``clean_text``, dropping those that deduplication made blank."""
    cleaned = _deduplicate_lines(wrap_rows(documents), matching)
    retained_rows = cleaned.filter(r"n_exact + n_near = 0 OR clean_text RLIKE r'\S'")
    return unwrap_rows(retained_rows, col("clean_text"))


def _deduplicate_lines(rows: DataFrame, matching: LineMatchSettings) -> DataFrame:
    removals = _find_lines_to_remove(rows.select("doc", "text"), matching)
    if "row" in rows.columns:
        # Avoid shuffling the text twice: the row struct only records whether it was null.
        rows = rows.withColumn(
            "row", col("row").withField("text", expr("left(row.text, 0)"))
        )
    rows = with_columns_evaluated_once(
        rows.join(removals, "doc", "left"), lines=r"split(text, '\n')"
    )
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return with_columns_evaluated_once(
        rows,
        n_lines="bigint(size(lines))",
        n_exact="IF(removed IS NULL, 0L, size(removed) - near)",
        n_near="coalesce(near, 0L)",
        clean_text=rf"IF(removed IS NULL, text, concat_ws('\n', {retained_sql}))",
    )


@stores_result
def _find_lines_to_remove(texts: DataFrame, matching: LineMatchSettings) -> DataFrame:
    """Return the ``removed`` line numbers and ``near`` duplicate count per affected ``doc``."""
    fingerprints = stored(_fingerprint_lines(texts, matching))
    occurrences = stored(
        join_skewed(
            fingerprints.drop("keys"),
            _find_colliding_lines(fingerprints, matching),
            "line_id",
        )
    )
    first_occurrences = stored(
        occurrences.groupBy("line_id", "line_check").agg(
            expr("min(struct(doc, number)) AS place"),
            expr("first(meetings) AS meetings"),
        )
    )
    near_duplicates = _find_near_duplicate_lines(
        _fetch_candidate_lines(texts, first_occurrences), matching
    )
    tagged_lines = union_all(
        [
            occurrences.selectExpr("doc", "number AS seen"),
            first_occurrences.selectExpr("place.doc", "place.number AS original"),
            near_duplicates.selectExpr("place.doc", "place.number AS near"),
        ]
    )
    return (
        tagged_lines.groupBy("doc")
        .agg(*(collect_set(name).alias(name) for name in ("seen", "original", "near")))
        .selectExpr(
            "doc",
            "concat(array_except(seen, original), near) AS removed",
            "bigint(size(near)) AS near",
        )
        .filter("size(removed) > 0")
    )


def _fingerprint_lines(texts: DataFrame, matching: LineMatchSettings) -> DataFrame:
    """Return each line's position, 128-bit hash and ``keys`` (own segments, then other probes)."""
    max_edits = matching.max_edits
    own_keys, shorter_keys, longer_keys = (
        _keys(width, max_edits) for width in ("width", "shorter", "longer")
    )
    keys_sql = (
        f"concat({own_keys}, IF(shorter = width, array(), {shorter_keys}),"
        f" IF(longer = width, array(), {longer_keys}))"
    )
    return (
        texts.selectExpr("doc", r"posexplode(split(text, '\n')) AS (number, line)")
        .filter(r"ascii(left(line, 1)) > 32 OR line RLIKE r'\S'")
        .withColumn("length", F.length("line"))
        .selectExpr(
            "*",
            f"{_segment_width_sql('length', max_edits)} AS width",
            f"{_segment_width_sql(f'length - {max_edits}', max_edits)} AS shorter",
            f"{_segment_width_sql(f'length + {max_edits}', max_edits)} AS longer",
        )
        .selectExpr(
            "doc",
            "number",
            "xxhash64(line) AS line_id",
            "xxhash64(length, line) AS line_check",
            f"IF(length < {matching.min_length}, array(), {keys_sql}) AS keys",
        )
    )


def _segment_width_sql(length: str, max_edits: int) -> str:
    """Return SQL for a line's segment width, rounded down to four significant bits.

    The width identifies the length class. Rounding lets similar lengths mostly share one index,
    which saves more than half of the probes.
    """
    raw_width = f"int(greatest(({length}) DIV {max_edits + 1}, 1))"
    dropped_bits = f"greatest(int(log2({raw_width} + 0.5D)) - 3, 0)"
    return f"shiftleft(shiftright({raw_width}, {dropped_bits}), {dropped_bits})"


def _keys(width: str, max_edits: int) -> str:
    """Return SQL for a line's keys in one length class. The last segment is right-aligned.

    Some intact segment i has at most i edits before it and k - i after it. The first and last
    segments therefore need no shift, and the others shift by at most i characters.
    """
    starts = [(i, f"{i} * {width} + 1") for i in range(max_edits)] + [
        (max_edits, f"length - {width} + 1")
    ]
    starts += [
        (i, f"{i} * {width} + {1 + shift}")
        for i in range(max_edits)
        for shift in range(-i, i + 1)
        if shift
    ]
    keys = (
        f"xxhash64({width}, {i}, substring(line, {start}, {width}))"
        for i, start in starts
    )
    return f"array({', '.join(keys)})"


def _find_colliding_lines(
    fingerprints: DataFrame, matching: LineMatchSettings
) -> DataFrame:
    """Find lines that are duplicated or share a bucket, without enumerating pairs.

    ``meetings`` lists the buckets in which each line collides with another.
    """
    n_segments = matching.max_edits + 1
    buckets = (
        fingerprints.selectExpr(
            "line_id", f"explode(slice(keys, 1, {n_segments})) AS key"
        )
        .groupBy("key")
        .agg(expr("IF(min(line_id) = max(line_id), min(line_id), NULL) AS sole_line"))
    )
    probes = fingerprints.selectExpr("line_id", "posexplode(keys) AS (rank, key)")
    hits = join_skewed(probes, buckets, "key").filter("NOT line_id <=> sole_line")
    unpivot_sql = (
        f"stack(2, line_id, rank < {n_segments}, sole_line, true) AS (line_id, indexed)"
    )
    collisions = hits.selectExpr("key", unpivot_sql).filter("line_id IS NOT NULL")
    duplicate_ids = (
        fingerprints.groupBy("line_id").count().filter("count > 1").drop("count")
    )
    return (
        union_all(
            [
                collisions.selectExpr("line_id", "struct(key, indexed) AS meeting"),
                duplicate_ids,
            ]
        )
        .groupBy("line_id")
        .agg(expr("collect_set(meeting) AS meetings"))
    )


def _fetch_candidate_lines(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the text and signature of the first occurrence of each line that shares a bucket."""
    candidates_by_doc = (
        first_occurrences.filter("size(meetings) > 0")
        .groupBy("place.doc")
        .agg(expr("collect_list(struct(place, meetings)) AS wanted"))
    )
    candidates_sql = "transform(wanted, w -> struct(w.place, w.meetings, lines[w.place.number] AS line))"
    lines = with_columns_evaluated_once(
        texts.join(candidates_by_doc, "doc"), lines=r"split(text, '\n')"
    )
    with_chars = with_columns_evaluated_once(
        lines.selectExpr(f"inline({candidates_sql})"), chars="split(line, '')"
    )
    return stored(
        with_chars.selectExpr(
            "place",
            "meetings",
            "line",
            "size(chars) AS length",
            f"{bigram_signature_sql('chars')} AS signature",
        )
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, matching: LineMatchSettings
) -> DataFrame:
    """Return the ``place`` of each candidate line within ``max_edits`` of an earlier one."""
    entries = candidates.selectExpr(
        "place", "line", "length", "signature", "inline(meetings)"
    )
    index = entries.filter("indexed").selectExpr("key", _EARLIER_LINE_EXPR)
    buckets = stored(
        index.groupBy("key").agg(
            expr("min(earlier) AS earlier"), expr("count(*) AS size")
        )
    )
    initial_matches = stored(
        _verify_candidates(join_skewed(entries, buckets, "key"), matching)
    )

    flagged_entries = entries.join(
        initial_matches.distinct().withColumn("done", lit(True)), "place", "left"
    )
    active_entries = flagged_entries.withColumn("searching", isnull("done")).filter(
        "indexed OR searching"
    )
    bucket_entries = join_skewed(
        active_entries, buckets.filter("size > 1").select("key", "size"), "key"
    )
    return initial_matches.unionByName(
        _search_sub_buckets(
            stored(_with_sub_buckets(bucket_entries, matching)), matching
        )
    )


def _with_sub_buckets(entries: DataFrame, matching: LineMatchSettings) -> DataFrame:
    """Add each line's sub-bucket keys as ``cells``. Matching lines share at least one key.

    Characters are partitioned into 2k + 1 alphabets. An edit affects at most two of them, so
    matching lines have identical projections onto at least one alphabet. A bucket whose ``size`` is
    at most ``block_lines`` has a single sub-bucket.
    """
    n_alphabets = 2 * matching.max_edits + 1
    is_oversized = f"size > {matching.block_lines}"
    projection_keys = (
        f"xxhash64(key, {alphabet}, filter(chars, c -> ascii(c) % {n_alphabets} = {alphabet}))"
        for alphabet in range(n_alphabets)
    )
    sub_buckets_sql = (
        f"IF({is_oversized}, array({', '.join(projection_keys)}), array(key)) AS cells"
    )
    with_chars = with_columns_evaluated_once(
        entries, chars=f"IF({is_oversized}, split(line, ''), NULL)"
    )
    return with_chars.selectExpr(*entries.columns, sub_buckets_sql)


def _search_sub_buckets(entries: DataFrame, matching: LineMatchSettings) -> DataFrame:
    """Return the ``place`` of ``searching`` lines matching an ``indexed`` line in a sub-bucket."""
    members = entries.withColumn("cell", explode("cells"))
    block_counts = (
        members.groupBy("cell")
        .agg(
            expr(f"ceil(count_if(indexed) / {matching.block_lines}) AS blocks"),
            expr("bool_or(searching) AND count(*) > 1 AS is_searched"),
        )
        .filter("is_searched AND blocks > 0")
    )
    members = stored(join_skewed(members, block_counts, "cell"))
    probes = members.filter("searching").withColumn(
        "tile",
        expr("explode(transform(sequence(0L, blocks - 1), n -> xxhash64(cell, n)))"),
    )
    salted_index = members.filter("indexed").selectExpr(
        "xxhash64(cell, pmod(xxhash64(place), blocks)) AS tile",
        _EARLIER_LINE_EXPR,
        "cells AS earlier_cells",
    )
    # A pair may share several sub-buckets, so verify it in only one of them.
    dedup_condition = "cell = array_min(array_intersect(cells, earlier_cells))"
    return _verify_candidates(
        join_skewed(probes, salted_index, "tile"), matching, dedup_condition
    )


def _verify_candidates(
    pairs: DataFrame, matching: LineMatchSettings, condition: str = "true"
) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of its paired ``earlier`` line.

    The cheap filters are pushed down into the join, so it emits only likely matches.
    """
    max_edits = matching.max_edits
    prefiltered = pairs.filter(
        f"bit_count(signature ^ earlier.signature) <= {4 * max_edits}"
        f" AND abs(length - earlier.length) <= {max_edits} AND earlier.place < place AND {condition}"
    )
    with_chars = with_columns_evaluated_once(
        prefiltered, own="split(line, '')", other="split(earlier.line, '')"
    )
    return with_chars.filter(
        within_edit_distance_sql("own", "other", max_edits)
    ).select("place")
