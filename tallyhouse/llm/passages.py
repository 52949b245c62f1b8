"""Split texts into passages and extract orthographic and repetition features for each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_offsets, offsets_to_run_ids, run_offsets
from tallyhouse.llm.words import SPLIT_ON_WHITESPACE, Words, mix64

PASSAGE_WORDS = 64

# Characters outside these classes, mostly non-ASCII letters, form one additional class.
_CHAR_CLASSES = (
    "aeiou",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "\n",
    string.whitespace,
    ".,;:",
    "!?",
    "'\"()-",
    string.punctuation,
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 16
FEATURE_COUNT = _CHAR_CLASS_COUNT**2 + _MAX_WORD_LENGTH + 5


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's passage offsets and a feature matrix with one row per passage.

    Each text is split evenly into passages of up to ``PASSAGE_WORDS`` words that cover the whole
    text. A text with no words has one passage. Features are independent of vocabulary and language.
    """
    words = Words.of(texts, SPLIT_ON_WHITESPACE)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = offsets_to_run_ids(offsets)
    positions = np.arange(len(text_ids)) - offsets[text_ids]
    word_offsets = (
        words.offsets[text_ids]
        + positions * word_counts[text_ids] // passage_counts[text_ids]
    )
    byte_offsets = np.where(
        positions, np.append(words.starts, 0)[word_offsets], words.text_bounds[text_ids]
    )

    passage_ids = offsets_to_run_ids(np.append(word_offsets, len(words.starts)))
    length_bins = np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1
    passage_lengths = np.bincount(passage_ids, minlength=len(text_ids))
    repeat_rates = _repeat_counts(words, passage_ids, len(text_ids)) / np.maximum(
        passage_lengths, 1
    )
    features = [
        _char_class_bigram_frequencies(
            words.data, np.append(byte_offsets, len(words.data))
        ),
        _normalized_counts(
            passage_ids * _MAX_WORD_LENGTH + length_bins,
            len(text_ids),
            _MAX_WORD_LENGTH,
        ),
        repeat_rates.T,
        passage_lengths[:, None] / PASSAGE_WORDS,
        1 / passage_counts[text_ids, None],
    ]
    return offsets, np.sqrt(np.hstack(features), dtype=np.float32)


def _char_class_bigram_frequencies(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return character-class bigram frequencies per passage, assuming a space before each passage."""
    classes = np.frombuffer(data.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    previous_classes = np.concatenate([[0], classes], dtype=np.uint8, casting="unsafe")
    previous_classes[offsets] = _BYTE_TO_CHAR_CLASS[ord(" ")]
    flat_indices = np.repeat(
        np.arange(len(offsets) - 1) * _CHAR_CLASS_COUNT**2, np.diff(offsets)
    )
    flat_indices += previous_classes[:-1] * np.uint8(_CHAR_CLASS_COUNT) + classes
    return _normalized_counts(flat_indices, len(offsets) - 1, _CHAR_CLASS_COUNT**2)


def _normalized_counts(
    flat_indices: np.ndarray, row_count: int, column_count: int
) -> np.ndarray:
    counts = np.bincount(flat_indices, minlength=row_count * column_count).reshape(
        row_count, column_count
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repeat_counts(
    words: Words, passage_ids: np.ndarray, passage_count: int
) -> np.ndarray:
    """Count repeats per passage: consecutive words, words within it, and trigrams within its text."""
    hashes = words.hashes()
    text_ids = offsets_to_run_ids(words.offsets)
    positions = np.arange(len(hashes)) - words.offsets[text_ids]
    lag1, lag2 = (
        np.where(positions >= n, np.roll(hashes, n), np.uint64(0)) for n in (1, 2)
    )
    trigram_hashes = hashes + np.uint64(3) * lag1 + np.uint64(9) * lag2

    def find_duplicate_passage_ids(
        keys: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        # With the passage id in the low bits, one sort groups equal keys, earliest passage first.
        passage_mask = np.uint64((1 << passage_count.bit_length()) - 1)
        scoped_keys = mix64(keys + group_ids.view(np.uint64)) & ~passage_mask
        sorted_keys = np.sort(scoped_keys | passage_ids.view(np.uint64))
        return (
            np.delete(sorted_keys, run_offsets(sorted_keys | passage_mask)[:-1])
            & passage_mask
        ).view(np.int64)

    repeat_passage_ids = (
        passage_ids[hashes == lag1],
        find_duplicate_passage_ids(hashes, passage_ids),
        find_duplicate_passage_ids(trigram_hashes, text_ids),
    )
    return np.stack(
        [np.bincount(ids, minlength=passage_count) for ids in repeat_passage_ids]
    )
