"""Batch tokenization that produces the same token ids as the tokenizers library.

Plain byte-level BPE never merges a non-whitespace character with a following space, so texts are
split at those boundaries and each distinct word is encoded once. Simple Latin words are encoded by
tiktoken with the same merges, which is several times faster; the rest falls back to tokenizers.
"""

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from wardlake.llm.words import (
    to_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# The byte-level pre-tokenizer's split regex, and the bytes that it maps to themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Words that are safe to concatenate, using characters classified the same in all Unicode versions.
_SIMPLE_WORD_PATTERN = r"^ [\n!-~\x{C0}-\x{17F}]*[!-~\x{C0}-\x{17F}]$"
_MAX_SIMPLE_WORD_BYTES = 100
_MAX_CACHE_BYTES = 1 << 23


class TextEncoder:
    """Encodes text without adding special tokens, truncating or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = None
        if _is_plain_byte_level(config):
            ranks = _byte_ranks(config["model"]["vocab"], self._added)
            self._fast = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and each text's offset."""
        if self._fast is None:
            ids, offsets = get_bytes_and_offsets(self._by_library(texts.to_pylist()))
            return ids.view("<u4"), offsets // 4
        data, text_offsets = get_bytes_and_offsets(texts)
        # Visible ASCII, or the second byte of a two-byte character from U+00C0 on; never whitespace.
        is_visible = data - ord("!") <= ord("~") - ord("!")
        is_visible[1:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, offsets = get_bytes_and_offsets(
            self._encode_words(to_binary_column(data, word_offsets))
        )
        return (
            ids.view("<u4"),
            offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, caching the first ones seen since they include the most frequent ones."""
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_ids = self._encode_distinct(
            dict_encoded.dictionary[num_cached:].cast(pa.string())
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if dict_encoded.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        is_simple = pc.and_(
            pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN),
            pc.less_equal(pc.binary_length(words), _MAX_SIMPLE_WORD_BYTES),
        )
        for token in self._added:
            is_simple = pc.and_not(is_simple, pc.match_substring(words, token))
        data, word_offsets = get_bytes_and_offsets(words.filter(is_simple))
        ids = self._fast.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        simple_ids = to_binary_column(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )
        fallback_ids = self._by_library(words.filter(pc.invert(is_simple)).to_pylist())
        mask = is_simple.to_numpy(zero_copy_only=False)
        indices = (
            np.where(mask, np.cumsum(mask), len(simple_ids) + np.cumsum(~mask)) - 1
        )
        return pa.concat_arrays([simple_ids, fallback_ids]).take(indices)

    def _by_library(self, texts: Sequence[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(enc.ids, "<u4").tobytes() for enc in encodings], pa.binary()
        )


@lru_cache(1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return TextEncoder(definition)


def max_token_id(definition: str) -> int:
    """Return the largest token id in a tokenizer's vocabulary."""
    return max(Tokenizer.from_str(definition).get_vocab().values())


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether ids depend only on the standard split and merges, and follow merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, options))
    ):
        return False
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return False
    added_tokens = config["added_tokens"]
    if any(
        t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
        for t in added_tokens
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    base_tokens = model["vocab"].keys() - {token["content"] for token in added_tokens}
    is_complete = len(base_tokens) == 256 + len(merge_ids)
    return (
        pre_tokenizer.get("use_regex", True)
        and is_complete
        and merge_ids == sorted(set(merge_ids))
    )


def _byte_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    """Map token bytes to ranks. The vocabulary encodes unprintable bytes in order from U+0100."""
    unicode_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
