"""A SentencePiece BPE vocabulary compiled into a deterministic transducer that counts tokens.

Each state represents the pending text: the input since the last token boundary that later input
cannot change. A transition consumes one character and emits the number of tokens it finalizes.
A corpus visits only a small part of the full transducer, so transitions are compiled lazily and
cached in a fixed-size hash table.
"""

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from wardlake.llm.words import lengths_to_offsets

_WORD_START = "▁"
# A token count mismatch on this text means the model normalizes its input or isn't plain BPE.
_SELF_TEST_TEXT = "  Ｔhe ﬁrst\tunbelievably  internationalized 2024 café 𝄞 <s>\n"

_CODE_POINT_BITS = 21
_COUNT_BITS = 24
# A prime near 2 ** 21 times the golden ratio, which spreads consecutive states evenly.
_HASH_SLOTS = 3_393_311
_MAX_STATES = 400_000


class StateMap(NamedTuple):
    """The effect of a chunk of text on any entry state.

    All states converge between two characters that are not adjacent in any vocabulary piece. Only
    the ``head`` before the first such synchronization point depends on the entry state; the rest
    emits ``tokens`` and ends in the state ``pending``. If there is no synchronization point,
    ``head`` is the whole chunk and ``pending`` is None.
    """

    head: str
    tokens: int
    pending: str | None


class CountingTransducer:
    """Token counter for BPE with byte fallback, a leading space and no other normalization."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in range(processor.vocab_size())
            if not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
        }
        self._prefixes = {
            piece[:end] for piece in self._scores for end in range(len(piece))
        }
        self._neighbours = {pair for piece in self._scores for pair in pairwise(piece)}
        self._merged = lru_cache(1 << 16)(self._merge)
        self._forget_states()
        self_test_map = self.state_maps([_SELF_TEST_TEXT], [True])[0]
        if self.total(self_test_map) != len(processor.encode(_SELF_TEST_TEXT)):
            raise ValueError(
                "Only BPE models with byte fallback and no normalizing are supported"
            )

    def state_maps(
        self, chunks: Sequence[str], is_first_chunk: Sequence[bool]
    ) -> list[StateMap]:
        """Return each chunk's state map. A text's first chunk always begins in the start state."""
        if len(self._pending) > _MAX_STATES:
            self._forget_states()
        heads, bodies = [], []
        for chunk, is_first in zip(chunks, is_first_chunk, strict=True):
            chunk = (" " + chunk if is_first and chunk else chunk).replace(
                " ", _WORD_START
            )
            sync_points = (
                i
                for i, pair in enumerate(pairwise(chunk), 1)
                if pair not in self._neighbours
            )
            head_end = 0 if is_first else next(sync_points, len(chunk))
            heads.append(chunk[:head_end])
            bodies.append(chunk[head_end:])
        return [
            StateMap(head, count, None if head and not body else self._pending[state])
            for head, body, state, count in zip(
                heads, bodies, *self._run(bodies), strict=True
            )
        ]

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks. Composition is associative."""
        if first.pending is None:
            return second._replace(head=first.head + second.head)
        state = self._state(first.pending)
        token_count = first.tokens
        for character in second.head:
            transition = self._transition(state << _CODE_POINT_BITS | ord(character))
            state, emitted = divmod(transition, 1 << _COUNT_BITS)
            token_count += emitted
        prefix_map = StateMap(first.head, token_count, self._pending[state])
        if second.pending is None:
            return prefix_map
        return StateMap(
            first.head, self.total(prefix_map) + second.tokens, second.pending
        )

    def total(self, prefix_map: StateMap) -> int:
        """Return a text's token count, including pending text, given the map from its start."""
        return prefix_map.tokens + self._cost(self._merged(prefix_map.pending))

    def _run(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """Run all texts from the start state in lockstep; return end states and token counts."""
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        order = np.argsort(-lengths)
        offsets = lengths_to_offsets(lengths)[order]
        states, counts = np.zeros((2, len(texts)), np.int64)
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        for position, num_active in enumerate(active_counts.tolist()):
            keys = (
                states[:num_active] << _CODE_POINT_BITS
                | code_points[offsets[:num_active] + position]
            )
            cached_keys, transitions = self._table.take(keys % _HASH_SLOTS, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            transitions[misses] = [
                self._transition(key) for key in keys[misses].tolist()
            ]
            states[:num_active] = transitions >> _COUNT_BITS
            counts[:num_active] += transitions & (1 << _COUNT_BITS) - 1
        inverse_order = np.argsort(order)
        return states[inverse_order].tolist(), counts[inverse_order].tolist()

    def _transition(self, key: int) -> int:
        """Return the bit-packed (next state, token count) for a packed (state, code point) key."""
        slot = key % _HASH_SLOTS
        while (cached_key := self._table.item(slot, 0)) >= 0:
            if cached_key == key:
                return self._table.item(slot, 1)
            slot = (slot + key % 1021 + 1) % _HASH_SLOTS
        state, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        text = self._pending[state] + chr(code_point)
        # Regardless of later input, a token starts at one of the positions where the remaining
        # text is a prefix of a piece, and the text before a token start is encoded independently.
        starts = (i for i in range(len(text) + 1) if text[i:] in self._prefixes)
        finalized = commonprefix([self._merged(text[:start]) for start in starts])
        transition = self._state(
            text[sum(map(len, finalized)) :]
        ) << _COUNT_BITS | self._cost(finalized)
        if self._filled < _HASH_SLOTS // 2:
            self._table[slot] = key, transition
            self._filled += 1
        return transition

    def _merge(self, text: str) -> tuple[str, ...]:
        """Apply BPE: repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        pieces = list(text)
        get_score = self._scores.get
        no_merge = -math.inf
        scores = [get_score(left + right, no_merge) for left, right in pairwise(pieces)]
        while scores and (best_score := max(scores)) > no_merge:
            index = scores.index(best_score)
            pieces[index] += pieces.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    pieces[index - 1] + pieces[index], no_merge
                )
            if index < len(scores):
                scores[index] = get_score(pieces[index] + pieces[index + 1], no_merge)
        return tuple(pieces)

    def _cost(self, pieces: Sequence[str]) -> int:
        """Count tokens. An out-of-vocabulary character falls back to one token per byte."""
        return sum(
            [1 if piece in self._scores else len(piece.encode()) for piece in pieces]
        )

    def _state(self, pending: str) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _forget_states(self) -> None:
        self._pending, self._states = [""], {"": 0}
        self._table, self._filled = np.full((_HASH_SLOTS, 2), -1, np.int64), 0


@lru_cache(1)
def transducer_for(model: bytes) -> CountingTransducer:
    """Return a model's transducer, cached per process so later tasks reuse compiled transitions."""
    return CountingTransducer(model)
