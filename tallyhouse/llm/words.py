"""Split a batch of texts into words and hash them without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_utf8_bytes,
)


def _build_byte_class_table(punctuation: int) -> bytes:
    classes = dict.fromkeys(string.whitespace, 0) | dict.fromkeys(
        string.punctuation, punctuation
    )
    return bytes(classes.get(chr(byte), 1) for byte in range(256))


# Splitting modes. A word is a run of bytes of the same class, and class 0 is the delimiter.
SPLIT_ON_WHITESPACE = _build_byte_class_table(punctuation=1)
DROP_PUNCTUATION = _build_byte_class_table(punctuation=0)
ISOLATE_PUNCTUATION = _build_byte_class_table(punctuation=2)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimit the words of each text."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_class_table: bytes, lower: bool = False) -> Words:
        data, text_bounds = concat_utf8_bytes(texts)
        byte_classes = np.frombuffer(data.translate(byte_class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_bounds] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        offsets = np.searchsorted(starts, text_bounds)
        return cls(data.lower() if lower else data, text_bounds, starts, ends, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        windows = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            offsets = lengths_to_offsets((lengths[long_words] - 1) >> 3)
            run_ids = offsets_to_run_ids(offsets)
            word_indices = long_words[run_ids]
            byte_offsets = 8 * (np.arange(offsets[-1]) - offsets[run_ids] + 1)
            blocks = windows[self.starts[word_indices] + byte_offsets]
            blocks &= _LOW_BYTE_MASKS[
                np.minimum(lengths[word_indices] - byte_offsets, 8)
            ]
            block_hashes = mix64(mix64(blocks) + byte_offsets.view(np.uint64))
            hashes[long_words] += np.add.reduceat(block_hashes, offsets[:-1])
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that spreads every input bit over the output."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
