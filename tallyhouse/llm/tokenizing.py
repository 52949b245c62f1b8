"""Tokenize a corpus with a ``tokenizers`` file, matching ``encode`` without special tokens.

Byte-level BPE never merges a printable character with trailing whitespace, or a letter with a
period or comma. For these tokenizers, texts are split into words at those boundaries, and each task
encodes a word only on a cache miss. Misses go to ``tiktoken``, which applies the same merges
several times faster. Very long words and all other tokenizer types fall back to ``tokenizers``.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    split_text_batches,
    concat_utf8_bytes,
    written,
)

#: Maps texts to per-text offsets and a flat array of token ids.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
# The remaining bytes map, in order, to code points starting at U+0100.
# Grouping the alternatives that need no lookahead makes matching faster.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_KNOWN_WORDS = 3 << 19
_MAX_ID_BYTES = 16 << 20
_SLOT_BITS = 22
# A cache key is a word of up to 15 bytes plus a length byte. Longer words are not cached.
_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view("<u8")
# Small enough for a batch's working arrays to stay in the CPU cache.
_BYTES_AT_ONCE = 1 << 20
# tiktoken slows down on words longer than this, and fails on extremely long ones.
_LONG_WORD_BYTES = 2_048


@dataclass(frozen=True)
class CorpusTokenizer:
    """Holds the raw ``content`` of a tokenizer file, to be shipped with tasks.

    A parsed tokenizer uses many times more memory, so parsing is deferred to the processes that
    encode.
    """

    content: bytes

    @classmethod
    def from_file(cls, path: str) -> CorpusTokenizer:
        return cls(Path(path).read_bytes())

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def ranks(self) -> dict[bytes, int]:
        """The ids of the mergeable tokens. Empty unless the tokenizer is plain byte-level BPE."""
        return self._parsed[0]

    @property
    def added(self) -> dict[str, int]:
        return self._parsed[1]

    @property
    def id_type(self) -> np.dtype:
        return self._parsed[2]

    @functools.cached_property
    def _parsed(self) -> tuple[dict[bytes, int], dict[str, int], np.dtype]:
        tokenizer = self.load()
        config = json.loads(tokenizer.to_str())
        vocabulary = tokenizer.get_vocab()
        id_type = np.min_scalar_type(max(vocabulary.values()))
        if not _is_plain_byte_level_bpe(config):
            return {}, {}, id_type
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_decoder = dict(
            enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)), 0x100)
        )
        mergeable = (item for item in vocabulary.items() if item[0] not in added)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in mergeable
        }
        return ranks, added, id_type

    @functools.cached_property
    def encode(self) -> Encoder:
        """An encoder cached on this instance. When broadcast, a worker's tasks all reuse it."""
        return self.encoder()

    def encoder(self) -> Encoder:
        """Create an encoder that speeds up as its cache warms. It is not thread-safe."""
        if self.ranks:
            return _CachedWordEncoder(self).encode
        tokenizer = self.load()

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids = [
                tokenizer.encode(t, add_special_tokens=False).ids
                for t in texts.to_pylist()
            ]
            id_lists = pa.array(ids, pa.large_list(pa.from_numpy_dtype(self.id_type)))
            return id_lists.offsets.to_numpy(), id_lists.values.to_numpy()

        return encode


class _CachedWordEncoder:
    """Encodes texts using a bounded cache of token ids per word.

    Each hash slot holds the index of the last word inserted there. A hit requires the full key to
    match, so a hash collision costs time but never produces incorrect ids.
    """

    def __init__(self, tokenizer: CorpusTokenizer) -> None:
        self._content = tokenizer.content
        self._id_type = tokenizer.id_type
        self._merges = Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=tokenizer.ranks,
            special_tokens=tokenizer.added,
        )
        vocabulary = tokenizer.ranks | {
            text.encode(): n for text, n in tokenizer.added.items()
        }
        self._token_bytes = np.zeros(self._merges.n_vocab, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = [np.empty(0, np.int64)]
        ids = [np.empty(0, self._id_type)]
        for batch in split_text_batches(
            [pa.record_batch({"text": texts})], _BYTES_AT_ONCE
        ):
            id_bytes = self._ends[self._known] * self._id_type.itemsize
            if self._known > _MAX_KNOWN_WORDS or id_bytes > _MAX_ID_BYTES:
                self._forget()
            data, text_offsets = concat_utf8_bytes(batch["text"])
            is_split_point = _find_safe_split_points(np.frombuffer(data, np.uint8))
            is_split_point[text_offsets] = True
            word_offsets = np.flatnonzero(is_split_point)
            cache_indices = self._numbers_of(data, word_offsets)
            starts = self._ends.take(cache_indices)
            token_counts = self._ends[1:].take(cache_indices) - starts
            token_offsets = lengths_to_offsets(token_counts)
            ids.append(self._ids.take(_expand_short_ranges(starts, token_offsets)))
            lengths.append(
                np.diff(token_offsets[word_offsets.searchsorted(text_offsets)])
            )
        return lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)

    def _numbers_of(self, data: bytes, word_offsets: np.ndarray) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any misses."""
        lengths = np.minimum(np.diff(word_offsets), _KEY_BYTES)
        windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=(1,)
        )
        keys = windows[word_offsets[:-1]].view("<u8").reshape(-1, 2)
        keys &= _KEY_MASKS.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        hashes = keys[:, 0] + keys[:, 1] * 0xBF58476D1CE4E5B9
        slots = ((hashes ^ hashes >> 29) * 0x94D049BB133111EB >> 64 - _SLOT_BITS).view(
            np.int64
        )
        cache_indices = self._slots.take(slots).astype(np.intp)
        key_diffs = self._keys.take(cache_indices, axis=0) ^ keys
        misses = np.flatnonzero((key_diffs[:, 0] | key_diffs[:, 1]) != 0)

        missed_words = (
            _to_binary_array(data, word_offsets).take(misses).dictionary_encode()
        )
        token_offsets, ids = self._encode_words(missed_words.dictionary)
        num_cached_words = self._known
        num_cached_ids = int(self._ends[self._known])
        cache_indices[misses] = num_cached_words + missed_words.indices.to_numpy()
        unique_misses = np.empty(len(missed_words.dictionary), np.intp)
        unique_misses[missed_words.indices.to_numpy()] = misses
        self._keys = written(self._keys, num_cached_words, keys[unique_misses])
        self._ends = written(
            self._ends, num_cached_words, num_cached_ids + token_offsets
        )
        self._ids = written(self._ids, num_cached_ids, ids)
        self._known += len(unique_misses)
        cacheable = unique_misses[lengths[unique_misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = cache_indices[cacheable]
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode words joined at safe split points, then split the ids by byte length."""
        data, offsets = concat_utf8_bytes(words)
        is_long = np.append(np.diff(offsets) > _LONG_WORD_BYTES, False)
        is_boundary = (
            ~_find_safe_split_points(np.frombuffer(data, np.uint8))[offsets]
            | is_long
            | np.roll(is_long, 1)
        )
        id_chunks = [np.empty(0, self._id_type)]
        for start, stop in pairwise(np.flatnonzero(is_boundary)):
            text = data[offsets[start] : offsets[stop]].decode()
            if is_long[start]:
                id_chunks.append(
                    self._general.encode(text, add_special_tokens=False).ids
                )
            else:
                id_chunks.append(
                    self._merges.encode_to_numpy(text, allowed_special="all")
                )
        ids = np.concatenate(id_chunks).astype(self._id_type)
        return np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids

    @functools.cached_property
    def _general(self) -> Tokenizer:
        return CorpusTokenizer(self._content).load()

    def _forget(self) -> None:
        """Reset the cache to a single entry, the empty word, which every slot points to."""
        self._known, self._slots = 1, np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys, self._ends = np.zeros((1, 2), "<u8"), np.zeros(2, np.int64)
        self._ids = np.empty(0, self._id_type)


def _expand_short_ranges(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Expand ranges into flat indices. Optimized for very short ranges; none may be empty."""
    steps = np.ones(offsets[-1], np.intp)
    steps[offsets[:-1]] = np.diff(starts - offsets[:-1], prepend=1) + 1
    return steps.cumsum()


def _to_binary_array(
    data: bytes | np.ndarray, byte_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Wrap ``data`` and its 64-bit offsets in a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def _is_plain_byte_level_bpe(parts: dict) -> bool:
    """Return whether a tokenizer config is plain byte-level BPE with ids in merge order."""
    model = parts["model"]
    pre_tokenizer = parts["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    if model["type"] != "BPE" or not required_settings.items() <= pre_tokenizer.items():
        return False
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in model["merges"]]
    unsupported = [
        parts["normalizer"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t[flag]
            for t in parts["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(re.search(r"[\s.,]", token["content"]) for token in parts["added_tokens"]),
    ]
    base_tokens = model["vocab"].keys() - {
        token["content"] for token in parts["added_tokens"]
    }
    is_complete = len(base_tokens) == 0x100 + len(merged_ids)
    return (
        is_complete
        and not any(unsupported)
        and all(a < b for a, b in pairwise(merged_ids))
    )


def _find_safe_split_points(byte_values: np.ndarray) -> np.ndarray:
    """Return a mask of the guaranteed token boundaries that are cheap to detect.

    A split is safe before a space or newline that follows printable ASCII or a character from
    U+00C0 to U+07FF, and before a period or comma that follows a lowercase ASCII letter.
    """
    is_split_point = np.zeros(len(byte_values) + 1, bool)
    before, after = byte_values[:-1], byte_values[1:]
    is_split_point[1:-1] = (before > 0x20) & (before < 0x7F)
    is_split_point[2:-1] |= (byte_values[:-2] >= 0xC3) & (byte_values[:-2] <= 0xDF)
    is_split_point[1:-1] &= (after == ord(" ")) | (after == ord("\n"))
    is_punctuation = (after == ord(".")) | (after == ord(","))
    is_split_point[1:-1] |= is_punctuation & (before >= ord("a")) & (before <= ord("z"))
    return is_split_point
