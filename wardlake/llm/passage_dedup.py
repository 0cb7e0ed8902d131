"""Deduplicate passages across documents using sharded Aho-Corasick automata.

1. Compute an anchor (minimizer) for each sliding window: the minimum hash of its shorter n-grams.
   Identical windows have identical anchors. Consecutive windows around one anchor form a segment,
   also called a stretch. Only segments whose anchor occurs in multiple documents can contain a
   duplicate.
2. Aggregate the windows of the distinct segments to confirm which are duplicated and find the first
   document containing each. Adjacent windows that always co-occur are merged into passages.
3. Shard the passages by anchor and compile one automaton per shard. Match each segment against only
   its own shard's automaton, which finds every exact occurrence. Matching each text against all
   shards instead would be quadratic in the corpus size.

To handle skew, such as a passage in a third of all documents, passages are pre-aggregated before
each shuffle and oversized shards are split into a grid of tasks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, monotonically_increasing_id, xxhash64

from wardlake.llm.corpus import DOC_KEY_EXPR, TEXT, stored
from wardlake.llm.words import (
    Words,
    to_binary_column,
    get_bytes_and_offsets,
    ngram_hashes,
    sorted_unique,
    slice_batches,
)
from wardlake.operators.joins import broadcast_if_small, join_skewed, union_all
from wardlake.workers import Batches, Columns, to_column_batches, map_batches

# Per-task limits for passages and segments, as multiples of the target shard size.
_PASSAGE_OVERHEAD = 4
_SEGMENT_OVERHEAD = 16

# Words are encoded as code points starting here, above the surrogates; 0 means out of vocabulary.
_FIRST_SYMBOL = 0x10000
_MAX_SHARD_WORDS = 1 << 17


def find_repeated_passages(
    documents: DataFrame, window: int = 50, shard_words: int = 1 << 15
) -> DataFrame:
    """Find all occurrences of passages of at least ``window`` words shared by multiple documents.

    Returns ``doc``, the ``start`` and ``end`` word offsets, and ``first_doc_id``, the lowest id
    containing the passage. Occurrences may overlap or be duplicated. Null ids are ignored.
    """
    if window < 1 or not 1 <= shard_words <= _MAX_SHARD_WORDS:
        raise ValueError(
            f"window must be positive and shard_words at most {_MAX_SHARD_WORDS}"
        )
    texts = (
        documents.filter("doc_id IS NOT NULL")
        .selectExpr(DOC_KEY_EXPR, TEXT)
        .select("doc.*", "text")
    )
    segments = stored(_find_shared_segments(texts, window))
    passages = stored(_find_recurring_passages(segments, window))
    passages, segments = _assign_join_cells(passages, segments, shard_words)
    matches = (
        passages.groupBy("cell")
        .cogroup(segments.groupBy("cell"))
        .applyInArrow(
            _match_passages,
            "doc_id long, text_hash long, starts array<long>, offset long, length long,"
            " first_doc_id long",
        )
    )
    return matches.withColumn("origin", explode("starts")).selectExpr(
        "struct(doc_id, text_hash) AS doc",
        "origin + offset AS start",
        "origin + offset + length AS end",
        "first_doc_id",
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_words: int = 1 << 15,
    single_spaced: bool = False,
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``clean_text`` for every input row, including
    duplicates. A word is removed if it is part of ``window`` consecutive words that also occur under
    a lower id; repeats within a single id are retained. Whitespace is preserved unless
    ``single_spaced`` is set. Null text is treated as empty. Rows with a null id have no words
    removed and do not affect other rows.
    """
    spans = stored(
        find_repeated_passages(documents, window, shard_words)
        .filter("first_doc_id < doc.doc_id")
        .groupBy("doc")
        .agg(expr("collect_set(struct(start, end)) AS spans"))
    )
    docs_with_spans = documents.selectExpr(DOC_KEY_EXPR, TEXT).join(
        spans, "doc", "left"
    )
    return map_batches(
        docs_with_spans.select("doc.doc_id", "text", "spans"),
        partial(_remove_spans, single_spaced),
        "doc_id long, n_words long, n_removed long, clean_text string",
    )


def _split_into_segments(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start, end and anchor, breaking hash ties by leftmost position."""
    ngram_size = max(1, 2 * window // 5)
    min_hashes = hashes = ngram_hashes(words.hashes(), ngram_size)
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    starts = words.window_starts(window)
    anchors = min_hashes[starts]
    ends_segment = hashes[starts] == anchors
    ends_segment[:-1] |= (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)
    ends_segment[np.isin(starts + window, words.offsets)] = True
    return (
        starts[np.roll(ends_segment, 1)],
        starts[ends_segment] + window,
        anchors[ends_segment],
    )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return segments whose anchor occurs under multiple ids, deduplicated within each document."""

    def extract_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            starts, _, anchors = _split_into_segments(words, window)
            anchors_by_doc = np.split(
                anchors, np.searchsorted(starts, words.offsets[1:-1])
            )
            yield batch["doc_id"], [sorted_unique(values) for values in anchors_by_doc]

    def extract_segments(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            starts, ends, anchors = _split_into_segments(words, window)
            is_shared = np.isin(anchors, batch["anchors"].flatten().to_numpy())
            starts = starts[is_shared]
            ends = ends[is_shared]
            anchors = anchors[is_shared]
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            normalized, byte_pos = words.single_spaced()
            segments, doc_offsets = defaultdict(list), starts - words.offsets[rows]
            records = np.column_stack(
                (
                    rows,
                    anchors,
                    ends - starts,
                    byte_pos[starts],
                    byte_pos[ends],
                    doc_offsets,
                )
            )
            for row, anchor, length, left, right, doc_offset in records.tolist():
                segments[row, anchor, length, normalized[left : right - 1]].append(
                    doc_offset
                )
            for rows, *columns in to_column_batches(
                (*key, value) for key, value in segments.items()
            ):
                yield *batch.select(["doc_id", "text_hash"]).take(
                    list(rows)
                ).columns, *columns

    doc_anchors = stored(
        map_batches(
            texts.select("doc_id", "text"),
            extract_anchors,
            "doc_id long, anchors array<long>",
        )
    )
    anchors = doc_anchors.selectExpr("doc_id", "explode(anchors) AS anchor")
    anchor_flags = anchors.groupBy("anchor").agg(
        expr("min(doc_id) < max(doc_id) AS is_shared")
    )
    shared_anchors = (
        join_skewed(
            anchors, anchor_flags.filter("is_shared").select("anchor"), "anchor"
        )
        .groupBy("doc_id")
        .agg(expr("collect_set(anchor) AS anchors"))
    )
    return map_batches(
        texts.join(stored(shared_anchors), "doc_id"),
        extract_segments,
        "doc_id long, text_hash long, anchor long, length long, text string, starts array<long>",
    )


def _find_recurring_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Merge duplicated windows into passages (``anchor``, ``length``, ``text``, ``first_doc_id``).

    A window's words determine its anchor position. Two windows that occur in the same segments
    therefore have the same relative offset in all of them, as does everything between the two.
    """

    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            starts = words.window_starts(window)
            rows = np.repeat(np.arange(batch.num_rows), words.counts - window + 1)
            hashes = ngram_hashes(words.hashes(), window)[starts]
            metadata = batch.select(
                ["anchor", "stretch", "first_doc_id", "last_doc_id"]
            ).take(rows)
            yield hashes, starts - words.offsets[rows], *metadata.columns

    distinct_segments = stored(
        stretches.groupBy("anchor", "text")
        .agg(expr("min(doc_id) AS first_doc_id"), expr("max(doc_id) AS last_doc_id"))
        .withColumn("stretch", monotonically_increasing_id())
    )
    windows = map_batches(
        distinct_segments,
        extract_windows,
        "hash long, offset long, anchor long, stretch long, first_doc_id long, last_doc_id long",
    )
    ranges = (
        windows.groupBy("anchor", "hash")
        .agg(
            expr("min(first_doc_id) AS first_doc_id"),
            expr("max(last_doc_id) AS last_doc_id"),
            expr("bit_xor(xxhash64(stretch)) AS holders"),
            expr(f"min(stretch * {window} + offset) AS place"),
        )
        .filter("first_doc_id < last_doc_id")
        .groupBy(expr(f"place DIV {window} AS stretch"), "holders", "first_doc_id")
        .agg(
            expr(f"int(min(place) % {window}) AS offset"),
            expr(f"int(max(place) - min(place)) + {window} AS length"),
        )
    )
    return ranges.join(
        distinct_segments.select("stretch", "anchor", "text"), "stretch"
    ).selectExpr(
        "anchor",
        "bigint(length) AS length",
        "substring_index(substring_index(text, ' ', offset + length), ' ', -length) AS text",
        "first_doc_id",
    )


def _assign_join_cells(
    passages: DataFrame, stretches: DataFrame, shard_words: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``cell`` join key that pairs each segment with each passage in its shard only once."""
    total_words = passages.selectExpr("coalesce(sum(length), 1)").first()[0]
    shard = expr(f"pmod(anchor, {math.ceil(total_words / shard_words)})")
    passages = passages.withColumn("shard", shard)
    stretches = stretches.withColumn("shard", shard)
    shard_loads = union_all(
        [
            passages.selectExpr(
                "shard", f"length / {_PASSAGE_OVERHEAD * shard_words} AS parts"
            ),
            stretches.selectExpr(
                "shard", f"length / {_SEGMENT_OVERHEAD * shard_words} AS lanes"
            ),
        ]
    )
    oversized_shards = stored(
        shard_loads.groupBy("shard")
        .agg(expr("ceil(sum(parts)) AS parts"), expr("ceil(sum(lanes)) AS lanes"))
        .filter("parts > 1 OR lanes > 1")
    )

    def add_salted_key(df: DataFrame, part_sql: str, lane_sql: str) -> DataFrame:
        return (
            df.join(broadcast_if_small(oversized_shards), "shard", "left")
            .fillna(1, ["parts", "lanes"])
            .selectExpr("*", f"{part_sql} AS part", f"{lane_sql} AS lane")
            .select(xxhash64("shard", "part", "lane").alias("cell"), *df.columns)
            .drop("shard", "anchor")
        )

    return (
        add_salted_key(
            passages, "pmod(xxhash64(text), parts)", "explode(sequence(0L, lanes - 1))"
        ),
        add_salted_key(
            stretches,
            "explode(sequence(0L, parts - 1))",
            "pmod(xxhash64(doc_id, starts), lanes)",
        ),
    )


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Build a word-level automaton from one cell's passages and match its segments against it."""
    passage_words, passage_offsets = _split_words_with_spaces(passages)
    segment_words, segment_offsets = _split_words_with_spaces(stretches)
    encoded_words = passage_words.dictionary_encode()
    patterns = _encode_as_symbols(encoded_words.indices)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_index, (start, end) in enumerate(pairwise(passage_offsets.tolist())):
        automaton.add_word(patterns[start:end], passage_index)
    automaton.make_automaton()

    segment_symbols = _encode_as_symbols(
        pc.index_in(segment_words, encoded_words.dictionary)
    )
    matches = list(automaton.iter(segment_symbols)) if patterns else []
    match_ends, passage_indices = np.array(matches, np.int64).reshape(-1, 2).T
    rows = np.searchsorted(segment_offsets, match_ends, "right") - 1
    lengths = np.diff(passage_offsets)[passage_indices]
    offsets = match_ends + 1 - lengths - segment_offsets[rows]
    return (
        stretches.select(["doc_id", "text_hash", "starts"])
        .take(rows)
        .append_column("offset", pa.array(offsets))
        .append_column("length", pa.array(lengths))
        .append_column("first_doc_id", passages["first_doc_id"].take(passage_indices))
        .filter(offsets >= 0)
    )


def _split_words_with_spaces(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the space-terminated words of single-spaced texts and each text's word offset."""
    data, text_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(table["text"].combine_chunks(), "", " ")
    )
    word_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    return to_binary_column(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _encode_as_symbols(word_ids: pa.Array) -> str:
    code_points = pc.add(word_ids, _FIRST_SYMBOL).fill_null(0).to_numpy()
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _remove_spans(single_spaced: bool, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words, spans = Words(batch["text"]), batch["spans"]
        base_offsets = np.repeat(
            words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(
                base_offsets + endpoints.to_numpy(), minlength=len(words.starts) + 1
            )
            for endpoints in spans.flatten().flatten()
        )
        in_span = np.cumsum(start_counts - end_counts) > 0
        data, starts, bounds = words.data.tobytes(), words.starts, words.bounds
        if single_spaced:
            data, starts = words.single_spaced()
            bounds = starts[words.offsets]
        removed_counts = np.diff(np.append(0, np.cumsum(in_span))[words.offsets])
        texts = [
            data[left : max(left, right - 1)]
            for left, right in pairwise(bounds.tolist())
        ]
        for row in np.flatnonzero(removed_counts):
            start, end = words.offsets[row : row + 2]
            transitions = start + np.flatnonzero(
                np.diff(in_span[start:end], prepend=False)
            )
            splits = [bounds[row], *starts[transitions], bounds[row + 1]]
            retained = (
                data[left:right]
                for left, right in zip(splits[::2], splits[1::2], strict=False)
            )
            texts[row] = b"".join(retained).rstrip()
        yield batch["doc_id"], words.counts, removed_counts, texts
