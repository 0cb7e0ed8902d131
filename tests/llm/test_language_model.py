"""Test the Bloom filter language model against exact n-gram counts and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, table
from tests.metrics import measure_shuffle_bytes
from wardlake.llm import bloom
from wardlake.llm.bloom import StoredFilter, dequantize_counts
from wardlake.llm.language_model import ModelSettings, score_documents, train_model
from wardlake.storage.scratch import materialize

VOCABULARY = random_words(0, 300)


def _generate_markov_words(seed, length):
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    state, words = rng.randrange(300), []
    for _ in range(length):
        state = (7 * state + rng.randrange(3)) % 300
        words.append(VOCABULARY[state])
    return words


TRAINING_TEXTS = (
    [" ".join(_generate_markov_words(seed, 100)) for seed in range(60)]
    + EDGE_CASE_TEXTS
    + EDGE_CASE_TEXTS[:4]
)


def _score_from_counts(text, counts, settings):
    def quantized_count(ngram):
        level = counts[ngram].bit_length()
        return (
            dequantize_counts(level)
            if len(ngram) == 1 or level >= settings.min_level
            else 0
        )

    total = sum(count + 0.1 for ngram, count in counts.items() if len(ngram) == 1) + 0.1
    tokens, score = (None, *plain.tokens_of(text)), 0
    for end in range(2, len(tokens) + 1):
        prob = (quantized_count(tokens[end - 1 : end]) + 0.1) / total
        for length in range(2, min(settings.order, end) + 1):
            ngram = tokens[end - length : end]
            if n_context := quantized_count(ngram[:-1]):
                weight = (
                    settings.context_weight
                    * n_context
                    / (n_context + settings.context_prior)
                )
                prob = weight * quantized_count(ngram) / n_context + (1 - weight) * prob
        score += math.log10(prob)
    return score


@pytest.mark.parametrize(
    "settings", [ModelSettings(), ModelSettings(3, max_broadcast_words=40)]
)
def test_scores_approximate_exact_counts_and_favor_original_word_order(spark, settings):
    held_out = [_generate_markov_words(seed, 80) for seed in range(100, 110)]
    texts = [
        " ".join(ordering) for words in held_out for ordering in (words, sorted(words))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "unseen words",
        " ".join(_generate_markov_words(0, 8000)),
    ]
    rows = [*enumerate(texts), (None, "one"), (0, texts[0])]
    model = train_model(table(spark, list(enumerate(TRAINING_TEXTS))), settings)
    actual = score_documents(table(spark, rows), model).collect()
    assert model.train_tokens == sum(
        len(plain.tokens_of(text)) for text in TRAINING_TEXTS
    )
    assert_same_rows(
        [row[:4] for row in actual],
        plain.reference_unigram_scores(rows, TRAINING_TEXTS),
    )

    counts = Counter()
    for tokens in map(plain.tokens_of, TRAINING_TEXTS):
        for length in range(1, settings.order + 1):
            counts.update(plain.word_ngrams([None] * (length > 1) + tokens, length))
    scores = {row.doc_id: row.score for row in actual}
    for doc_id, text in rows:
        # Bloom filter false positives inflate a few counts by one quantization level.
        expected = _score_from_counts(text, counts, settings)
        assert scores[doc_id] == pytest.approx(expected, rel=0.03, abs=1.1)
    assert all(scores[n] > scores[n + 1] + 50 for n in range(0, 20, 2))


@pytest.mark.parametrize(
    "settings", [ModelSettings(), ModelSettings(max_broadcast_bytes=0)]
)
def test_singleton_bigrams_contribute_to_score(spark, settings):
    model = train_model(table(spark, [(0, "a b c")]), settings)
    actual = score_documents(
        table(spark, [(1, "a b c"), (2, "c b a")]), model
    ).collect()
    # The first text's four tokens and four bigrams each occur once in the training data.
    unigram_prob, weight = 1.1 / 4.5, 0.7 / 21
    unseen_prob = (1 - weight) * unigram_prob
    expected = {1: 4 * math.log10(weight + unseen_prob), 2: 4 * math.log10(unseen_prob)}
    assert {row.doc_id: row.score for row in actual} == pytest.approx(expected)


def test_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    entries_df = spark.range(40_000).selectExpr(
        "xxhash64(id) AS key", "id % 5 AS level"
    )
    keys, levels = entries_df.toPandas().to_numpy().T.copy()
    actual = StoredFilter.build(entries_df, 80_000).gather().levels(keys)
    assert (actual >= levels).all() and (actual > levels).mean() < 0.01


def test_distributed_and_broadcast_filters_give_same_scores(spark, configure):
    # Small Arrow batches create many bundles, and split both bundles and a slice's lookup requests.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    train_texts = [*TRAINING_TEXTS, " ".join(random_words(1, 90_000))]
    texts = [
        *train_texts,
        "unseen words",
        *(" ".join(_generate_markov_words(seed, 80)) for seed in range(100, 110)),
    ]
    docs_df = table(spark, [*enumerate(texts), (None, "one"), (0, texts[0])])
    broadcast_model, distributed_model = (
        train_model(table(spark, list(enumerate(train_texts))), settings)
        for settings in (ModelSettings(3), ModelSettings(3, max_broadcast_bytes=2000))
    )
    assert (
        distributed_model.estimator.value.filter is None
        and distributed_model.filter.slices > 1
    )
    assert (
        broadcast_model.estimator.value.filter.words.nbytes
        == distributed_model.filter.n_bytes
    )
    assert_same_rows(
        *(
            score_documents(docs_df, model).collect()
            for model in (distributed_model, broadcast_model)
        )
    )


@pytest.mark.parametrize(
    "settings", [ModelSettings(), ModelSettings(max_broadcast_bytes=0)]
)
def test_handles_empty_inputs(spark, settings):
    model = train_model(table(spark, []), settings)
    assert score_documents(table(spark, []), model).collect() == []
    assert_same_rows(
        score_documents(table(spark, [(1, "a")]), model).collect(),
        [(1, 2, 0, 0.0, 0.0)],
    )


def test_distributed_filter_lookup_does_not_shuffle_text(spark):
    rows = [(seed, " ".join(_generate_markov_words(seed, 5000))) for seed in range(60)]
    docs_df = materialize(table(spark, rows))
    model = train_model(docs_df, ModelSettings(max_broadcast_bytes=0))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: score_documents(docs_df, model).collect()
    )
    assert 0 < shuffle_bytes < sum(len(text) for _, text in rows) / 10


@pytest.mark.parametrize("size", [3000, 500_000])
def test_distributed_lookup_matches_local_lookup_for_any_key(spark, size):
    boundary_keys = [-(2**63), -257, -1, 0, 1, 256, 2**63 - 1]
    keys = np.unique(
        [*boundary_keys, *np.random.default_rng(0).integers(-(2**63), 2**63, 2000)]
    )
    entries = [(int(key), int(key) % 3 + 1) for key in (*boundary_keys, *keys[::2])]
    stored_filter = StoredFilter.build(
        spark.createDataFrame(entries, "key long, level long"), size
    )
    requests = bloom.LookupRequests(keys, stored_filter.slices)
    rows = stored_filter.answer(spark.createDataFrame(requests.rows(asker=7))).toArrow()
    assert (
        bloom.LookupResponses(requests, rows).levels(keys)
        == stored_filter.gather().levels(keys)
    ).all()
