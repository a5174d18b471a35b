"""Vectorized tokenization of a batch of texts into word byte ranges and 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes are included.
NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or -1 if it is not found."""
    if len(sorted_values) == 0:
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as byte ranges into one buffer.

    Word `i` is `data[starts[i]:ends[i]]`; text `t` contains words `offsets[t]:offsets[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE_TABLE, lower: bool = True
    ) -> TokenizedTexts:
        """Tokenize non-null texts into maximal runs of `word_bytes`, lowercasing A-Z by default."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "\n")
        # Pad the buffer so that an 8-byte load is safe from any position.
        data = b"".join([b"\n", joined[0].as_buffer(), b"\n" * 8])
        data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.hash_spans(self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        """Return all words as one Arrow array."""
        boundaries = np.zeros(2 * len(self) + 1, np.int32)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.string(), 2 * len(self), buffers
        )
        return separators_and_words.take(np.arange(1, 2 * len(self), 2, dtype=np.int32))

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each span as a little-endian integer."""
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash arbitrary byte ranges of `data`."""
        hashes = mix64(self.leading_bytes(starts, lengths)) + lengths.astype(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = self.leading_bytes(starts[pending] + offset, remaining_bytes)
            hashes[pending] = mix64(mix64(hashes[pending]) ^ chunks)
            pending = pending[remaining_bytes > 8]
        long_spans = zip(
            starts[pending].tolist(), lengths[pending].tolist(), strict=True
        )
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start : start + n])
            for start, n in long_spans
        ]
        return hashes

    def shingles(self, width: int) -> np.ndarray:
        """Hash the `width`-word shingle starting at each word, truncated at the end of its text."""
        hashes = mix64(self.hashes)
        for shift in range(1, width):
            extended_hashes = mix64(hashes[:-shift] + self.hashes[shift:])
            np.copyto(
                hashes[:-shift], extended_hashes, where=self.remaining[:-shift] > shift
            )
        return hashes.view(np.int64)
