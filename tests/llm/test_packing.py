"""Test packing: lossless round trips, per-window source mixture and partitioning independence."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_sentence, table
from wardlake.llm.packing import PackingSettings, pack_documents
from wardlake.llm.queries import PACKING_TOKENIZER, tokenizer_path
from wardlake.llm.token_ids import TextEncoder

FRAGMENTS = [
    " ",
    " ",
    " the",
    "'s",
    "'",
    "\n",
    " ",
    "　",
    "\x85",
    "é×",
    "12",
    "<|endoftext|>",
]
SMALL_PACKING_SETTINGS = PackingSettings(end_id=1, window=128, rounds_per_task=3)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def _pack(spark, rows, config):
    return pack_documents(
        table(spark, rows), tokenizer_path(PACKING_TOKENIZER), config
    ).collect()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(0, 20_000),
        *(random_sentence(n, 3 * n) for n in range(40)),
    ]
    rows = [
        (n, text, [None, "a", "a", "b", "c", "d"][n % 6])
        for n, text in enumerate(texts)
    ]
    pieces = _pack(
        spark,
        [*rows, (None, "no id", "a")],
        replace(SMALL_PACKING_SETTINGS, max_queues=3),
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text, _ in [*rows, (None, "no id", "a")]:
        doc_pieces = sorted(
            (p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start
        )
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (
            b"".join(piece.ids for piece in doc_pieces)
            == np.array(ids, "<u4").tobytes()
        )
        assert [p.start + p.length for p in doc_pieces] == list(
            accumulate(len(p.ids) // 4 for p in doc_pieces)
        )
        assert {piece.doc_tokens for piece in doc_pieces} == {len(ids)}
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, 128)
        assert 0 < piece.length <= 128 - piece.offset
        position += piece.length


def test_windows_match_target_mixture_and_deficits_carry_across_tasks(spark):
    rows = [(n, random_sentence(n, 20 + n), "abc"[n % 3]) for n in range(90)]
    config = replace(SMALL_PACKING_SETTINGS, targets={"a": 0.7, "b": 0.297, "c": 0.003})
    pieces = _pack(spark, rows, config)
    assert_same_rows(
        pieces, _pack(spark, rows[::-1], replace(config, rounds_per_task=10**6))
    )

    window_counts = defaultdict(Counter)
    cumulative_counts = Counter()
    for piece in pieces:
        window_counts[piece.sequence_id][piece.source] += piece.length
    last_window_with_a = max(
        seq_id for seq_id, counts in window_counts.items() if counts["a"]
    )
    assert last_window_with_a > 50
    for seq_id in range(last_window_with_a):
        cumulative_counts += window_counts[seq_id]
        for source, share in config.targets.items():
            assert abs(window_counts[seq_id][source] - 128 * share) < 3
            assert abs(cumulative_counts[source] - 128 * share * (seq_id + 1)) < 3


def test_windows_are_proportionally_mixed_with_many_sources(spark):
    # With 100 sources of 40 tokens each, every source should get 4 tokens per window.
    rows = [(n, " the" * 39, f"source {n}") for n in range(100)]
    token_counts = Counter()
    for piece in _pack(spark, rows, replace(SMALL_PACKING_SETTINGS, window=400)):
        token_counts[piece.sequence_id, piece.source] += piece.length
    assert token_counts == {
        (seq_id, source): 4 for seq_id in range(10) for _, _, source in rows
    }


def test_duplicate_rows_are_all_packed(spark):
    assert (
        sum(
            piece.length
            for piece in _pack(spark, [(1, "the", "a")] * 3, SMALL_PACKING_SETTINGS)
        )
        == 6
    )


def test_empty_input_returns_no_pieces(spark):
    assert _pack(spark, [], SMALL_PACKING_SETTINGS) == []
