"""Test the transducer's token counts against the SentencePiece library."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_sentence, table
from wardlake.llm.queries import COUNTING_TOKENIZER, tokenizer_path
from wardlake.llm.token_counts import count_tokens, prefix_scan
from wardlake.llm.transducer import transducer_for

FRAGMENTS = [
    " ",
    " " * 15,
    "▁",
    "-" * 7,
    "=",
    "a",
    "the",
    "ing",
    "tion",
    "re",
    "\n",
    "é",
    "語",
    "𝄞",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def machine():
    return transducer_for(Path(tokenizer_path(COUNTING_TOKENIZER)).read_bytes())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(min_size=1), min_size=1),
    st.integers(1, 9),
)
def test_prefix_counts_match_sentencepiece_for_any_chunk_size(
    library, machine, fragments, size
):
    text = "".join(fragments)
    starts = range(0, len(text), size)
    state_maps = machine.state_maps(
        [text[i : i + size] for i in starts], [i == 0 for i in starts]
    )
    counts = [
        machine.total(prefix) for prefix in prefix_scan(state_maps, machine.compose)
    ]
    assert counts == [len(library.encode(text[: i + size])) for i in starts]


def test_counts_match_sentencepiece_for_concatenated_tokens(library, machine):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(259, 32_000), k=6)) or "x" for _ in range(600)
    ]
    state_maps = machine.state_maps(texts, [True] * len(texts))
    assert [machine.total(m) for m in state_maps] == [
        len(library.encode(text)) for text in texts
    ]


def test_document_token_counts_match_sentencepiece(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        "a" * 5000,
        "😀a" * 3000,
        random_sentence(1, 300) * 100,
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "none either")]
    result_df = count_tokens(
        table(spark, rows + rows[2:]), tokenizer_path(COUNTING_TOKENIZER)
    )
    expected = [
        (i, len((text or "").encode()), len(library.encode(text or "")))
        for i, text in rows
    ]
    assert_same_rows(result_df.drop("prefix_tokens").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(table(spark, []), tokenizer_path(COUNTING_TOKENIZER)).collect()
        == []
    )
