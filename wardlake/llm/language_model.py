"""Score documents with an n-gram model whose counts are stored in a broadcast Bloom filter.

A text is tokenized into words, with A-Z lower-cased, followed by an end-of-sequence (EOS) token,
which also serves as the context of the first word. All n-grams in the training documents are
counted by 64-bit hash. The quantized counts are stored in a log-frequency Bloom filter, which each
executor probes to compute interpolated probabilities, so scoring shuffles no n-grams. The filter
grows with the corpus. Once it is too large to broadcast, each bundle of texts looks up its distinct
n-grams in the distributed filter instead, which gives the same scores. The lookup responses are
sent to the texts' partitions, so the texts are never shuffled.

An exact unigram score is also computed. A bounded number of frequent words is broadcast and the
rest are joined, which supports any vocabulary size and keeps hot keys out of the join.
"""

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from wardlake.llm import bloom
from wardlake.llm.bloom import (
    LookupResponses,
    LogFrequencyFilter,
    LookupRequests,
    StoredFilter,
    dequantize_counts,
)
from wardlake.llm.corpus import TEXT, stored, stores_result
from wardlake.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    mix64,
    lengths_to_offsets,
    sorted_unique,
    slice_batches,
)
from wardlake.operators.joins import join_skewed
from wardlake.storage.scratch import materialize_bucketed, short_lived_scratch
from wardlake.workers import Batches, Columns, map_batches

_EOS_KEY = np.uint64(1 << 63)
# Bytes of text that a task pre-aggregates at a time before the shuffle.
_COUNTING_BATCH_BYTES = 1 << 22
_SCORING_BATCH_BYTES = 1 << 20
# Larger bundles mean fewer duplicate lookups of the same n-gram.
_BUNDLE_BYTES = 1 << 25
_SCORE_COLUMN_TYPES = {
    "doc_id": "long",
    "n_tokens": "long",
    "base_score": "double",
    "score": "double",
    "others": "array<long>",
}
_SCORES_SCHEMA = ", ".join(map(" ".join, _SCORE_COLUMN_TYPES.items()))


@dataclass(frozen=True)
class ModelSettings:
    """Settings for n-gram pruning and smoothing.

    ``pseudo_count`` is added to each word count. Each longer context h is interpolated with weight
    ``context_weight * c(h) / (c(h) + context_prior)``. N-grams of two or more tokens are stored in
    the filter only if they reach ``min_level``; the default keeps all, including singletons. The
    two broadcast limits affect only the execution strategy, not the scores.
    """

    order: int = 2
    pseudo_count: float = 0.1
    context_weight: float = 0.7
    context_prior: float = 20.0
    min_level: int = 1
    max_broadcast_bytes: int = 128 * 1024 * 1024
    max_broadcast_words: int = 1_000_000


@dataclass(frozen=True)
class Estimator:
    """The part of a model that is broadcast. Its size is bounded by the settings."""

    settings: ModelSettings
    # None if the filter is too large to broadcast.
    filter: LogFrequencyFilter | None
    # Training token count plus the pseudo counts of all known tokens and one unknown token.
    total: float
    frequent_words: pd.Series

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given token counts."""
        return (counts + self.settings.pseudo_count) / self.total


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_words`` holds the exact word counts that are not broadcast."""

    estimator: Broadcast
    filter: StoredFilter
    rare_words: DataFrame
    train_tokens: int


def train_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on every row's text, including duplicates. A null text is a single EOS token."""
    outer_context = copy_context()
    # The exact counts are several times the size of the model, so delete them once it is stored.
    with short_lived_scratch():
        return outer_context.run(
            _build_model, _aggregate_ngram_counts(documents, settings), settings
        )


def _aggregate_ngram_counts(documents: DataFrame, settings: ModelSettings) -> DataFrame:
    partial_counts = map_batches(
        documents.selectExpr(TEXT),
        partial(_count_ngrams, settings.order),
        "key long, count long",
    )
    # Counts are already pre-aggregated; a second map-side aggregation would only cost memory.
    return stored(
        partial_counts.repartition("key")
        .groupBy("key")
        .agg(expr("sum(count) AS count"))
        .where(f"key & 1 = 0 OR count >= {1 << settings.min_level - 1}")
    ).selectExpr("*", "key & 1 = 0 AS is_word", "length(bin(count)) AS level")


def _build_model(counts: DataFrame, settings: ModelSettings) -> LanguageModel:
    # Safe to collect: at most two rows for each of the 64 levels.
    level_stats = (
        counts.groupBy("is_word", "level")
        .agg(expr("count(*) AS types"), expr("sum(count) AS tokens"))
        .collect()
    )
    word_stats = [row for row in level_stats if row.is_word]

    def count_words(min_level: int) -> int:
        return sum(row.types for row in word_stats if row.level >= min_level)

    level_offset = settings.min_level - 1
    levels = range(1, bloom.MAX_LEVEL + 1)
    stored_filter = StoredFilter.build(
        counts.selectExpr(
            "key", f"IF(is_word, level, level - {level_offset}) AS level"
        ),
        sum(
            row.types * (row.level if row.is_word else row.level - level_offset)
            for row in level_stats
        ),
    )
    cutoff_level = next(
        level for level in levels if count_words(level) <= settings.max_broadcast_words
    )
    vocabulary = counts.where("is_word")
    top_words = (
        vocabulary.where(f"level >= {cutoff_level}").select("key", "count").toArrow()
    )
    n_tokens = sum(row.tokens for row in word_stats)
    estimator = Estimator(
        settings,
        (
            stored_filter.gather()
            if stored_filter.n_bytes <= settings.max_broadcast_bytes
            else None
        ),
        total=n_tokens + settings.pseudo_count * (count_words(1) + 1),
        frequent_words=pd.Series(
            top_words["count"].to_numpy(), top_words["key"].to_numpy()
        ),
    )
    rare_words = stored(
        vocabulary.where(f"level < {cutoff_level}").select("key", "count")
    )
    return LanguageModel(
        counts.sparkSession.sparkContext.broadcast(estimator),
        stored_filter,
        rare_words,
        n_tokens,
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    Both scores are log10 probabilities of the whole text: ``base_score`` uses exact word counts and
    ``score`` uses the n-gram model. A null text is a single EOS token. Ids are passed through, so
    they may be null or duplicated. A model trained on no data has no known tokens and scores 0.
    """
    scored = _score_texts(documents.selectExpr("bigint(doc_id) AS doc_id", TEXT), model)
    # Non-broadcast words were scored as unknown; correct the score for those found in rare_words.
    pseudo_count = model.estimator.value.settings.pseudo_count
    corrections = (
        join_skewed(
            scored.selectExpr("row", "explode(others) AS key"), model.rare_words, "key"
        )
        .groupBy("row")
        .agg(
            expr("count(*) AS known"),
            expr(f"sum(log10(1 + count / {pseudo_count}D)) AS gain"),
        )
    )
    totals = scored.withColumn("frequent", expr("n_tokens - size(others)")).drop(
        "others"
    )
    return totals.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "frequent + coalesce(known, 0) AS n_known",
        "base_score + coalesce(gain, 0) AS base_score",
        "score",
    )


@stores_result
def _score_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the columns in ``_SCORE_COLUMN_TYPES`` and a unique ``row`` id for each text."""
    if model.estimator.value.filter is not None:
        scores = map_batches(
            texts, partial(_score_batches, model.estimator), _SCORES_SCHEMA
        )
    else:
        bundled = map_batches(
            texts, _bundle_rows, "doc_id long, text string, bundle long"
        )
        scores = _score_with_distributed_lookup(
            materialize_bucketed(bundled, "bundle"), model
        )
    return scores.withColumn("row", monotonically_increasing_id())


def _score_with_distributed_lookup(
    bundles: DataFrame, model: LanguageModel
) -> DataFrame:
    estimator = model.estimator
    slices = model.filter.slices
    build_requests = partial(
        _build_lookup_requests, estimator.value.settings.order, slices
    )

    def build_request_rows(bundle: pa.Table) -> pa.Table:
        return build_requests(bundle).rows(bundle["bundle"][0].as_py())

    def score(bundle: pa.Table, response_rows: pa.Table) -> pa.Table:
        return _score_bundle(
            estimator.value,
            bundle,
            LookupResponses(build_requests(bundle), response_rows),
        )

    requests = bundles.groupBy("bundle").applyInArrow(
        build_request_rows, bloom.LOOKUP_REQUEST_SCHEMA
    )
    responses = stored(model.filter.answer(requests))
    cogrouped = bundles.groupBy("bundle").cogroup(responses.groupBy("asker"))
    return cogrouped.applyInArrow(score, _SCORES_SCHEMA)


class _TokenSequence:
    """The concatenated tokens of a batch of texts, preceded by an unscored EOS token."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, fold_case=True)
        self.hashes = np.insert(words.hashes(), words.offsets, _EOS_KEY)
        self.counts = words.counts + 1
        self.offsets = lengths_to_offsets(self.counts)
        self._positions = np.arange(self.offsets[-1]) - np.repeat(
            self.offsets[:-1], self.counts
        )

    def word_keys(self) -> np.ndarray:
        """Return each token's unigram key. Unigram keys are even."""
        return self.hashes.view(np.int64) & -2

    def ngram_keys(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield keys and a validity mask for each n-gram length from 2 to ``order``.

        Keys are odd and identify the n-gram ending at each scored token. The mask is false where
        the n-gram crosses a text boundary.
        """
        hashes = self.hashes.copy()
        for length in range(2, order + 1):
            hashes[1:] = mix64(hashes[:-1] * GOLDEN_RATIO_64 + self.hashes[1:])
            yield hashes[1:].view(np.int64) | 1, self._positions >= length - 2

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per scored token, within each text."""
        return np.add.reduceat(values, self.offsets[:-1])


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, _COUNTING_BATCH_BYTES):
        yield np.unique(_extract_ngram_keys(order, batch), return_counts=True)


def _extract_ngram_keys(order: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return one key per n-gram occurrence, including unigrams."""
    keys = []
    for chunk in slice_batches([batch]):
        tokens = _TokenSequence(chunk["text"])
        keys += [
            tokens.word_keys()[1:],
            *(k[is_valid] for k, is_valid in tokens.ngram_keys(order)),
        ]
    return np.concatenate(keys)


def _bundle_rows(batches: Batches) -> Iterator[Columns]:
    """Group consecutive rows into bundles, which bounds bundle size regardless of data skew."""
    first_bundle_id = TaskContext.get().partitionId() << 32
    for bundle_id, batch in enumerate(
        slice_batches(batches, _BUNDLE_BYTES), first_bundle_id
    ):
        yield *batch.columns, np.full(batch.num_rows, bundle_id)


def _build_lookup_requests(order: int, slices: int, bundle: pa.Table) -> LookupRequests:
    chunks = slice_batches(bundle.to_batches(), _COUNTING_BATCH_BYTES)
    keys = sorted_unique(
        np.concatenate(
            [sorted_unique(_extract_ngram_keys(order, chunk)) for chunk in chunks]
        )
    )
    return LookupRequests(keys, slices)


def _score_bundle(
    model: Estimator, bundle: pa.Table, responses: LookupResponses
) -> pa.Table:
    return pa.concat_tables(
        pa.table(
            dict(zip(_SCORE_COLUMN_TYPES, _score(model, responses, batch), strict=True))
        )
        for batch in slice_batches(bundle.to_batches(), _SCORING_BATCH_BYTES)
    )


def _score_batches(estimator: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, _SCORING_BATCH_BYTES):
        yield _score(estimator.value, estimator.value.filter, batch)


def _score(
    model: Estimator,
    lookup: LogFrequencyFilter | LookupResponses,
    batch: pa.RecordBatch,
) -> Columns:
    settings = model.settings
    tokens = _TokenSequence(batch["text"])
    word_indices, word_keys = pd.factorize(tokens.word_keys())
    levels = lookup.levels(word_keys)[word_indices]
    level_offset = settings.min_level - 1
    probabilities = model.unigram(dequantize_counts(levels[1:]))
    for keys, is_valid in tokens.ngram_keys(settings.order):
        # An n-gram is no more frequent than its prefix or suffix; this cap reduces false positives.
        context_levels = levels[:-1] * is_valid
        stored_levels = lookup.levels(
            keys, np.minimum(context_levels, levels[1:]) - level_offset
        )
        levels[1:] = np.where(stored_levels > 0, stored_levels + level_offset, 0)
        context_counts = dequantize_counts(context_levels)
        scale = settings.context_weight / (context_counts + settings.context_prior)
        probabilities += scale * (
            dequantize_counts(levels[1:]) - context_counts * probabilities
        )

    counts = model.frequent_words.reindex(word_keys, fill_value=0).to_numpy()[
        word_indices[1:]
    ]
    unmatched_positions = np.flatnonzero(counts == 0)
    unmatched_offsets = np.searchsorted(unmatched_positions, tokens.offsets)
    return (
        batch["doc_id"],
        tokens.counts,
        tokens.sum_by_text(np.log10(model.unigram(counts))),
        tokens.sum_by_text(np.log10(np.minimum(probabilities, 1))),
        pa.ListArray.from_arrays(
            unmatched_offsets, word_keys[word_indices[unmatched_positions + 1]]
        ),
    )
