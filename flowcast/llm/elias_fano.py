"""Elias-Fano encoding of a non-decreasing sequence: about ``2 + log2(range / count)`` bits per value, with random access.

The encoding is an array of little-endian 64-bit words. Values are stored as offsets from the first value:

    header    the count, the number of low bits, the first value, the number of words in the high part
    samples   the bit position of every 512th value in the high part
    high      for the value at index i, a set bit at i + (offset >> low bits)
    low       the low bits of each offset, bit-packed
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

_HEADER_WORDS = 4
_SAMPLE_INTERVAL = 512
_WORD_DTYPE = np.dtype("<u8")


def encode(values) -> np.ndarray:
    """Encode a non-decreasing sequence of signed 64-bit integers."""
    values = np.asarray(values, np.int64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("values must not decrease")
    if not len(values):
        return np.zeros(_HEADER_WORDS, _WORD_DTYPE)
    unsigned = values.view(np.uint64)
    offsets = unsigned - unsigned[0]
    low_bits = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)

    positions = (offsets >> low_bits).astype(np.int64) + np.arange(len(values))
    bitmap = np.zeros(positions[-1] + 1, np.uint8)
    bitmap[positions] = 1
    high = _pack_bits(bitmap)
    low = _pack_bits(_unpack_bits(offsets).reshape(-1, 64)[:, :low_bits].ravel())
    header = np.array([len(values), low_bits, unsigned[0], len(high)], _WORD_DTYPE)
    return np.concatenate(
        [header, positions[::_SAMPLE_INTERVAL].astype(_WORD_DTYPE), high, low]
    )


class EliasFano:
    """A random-access view of the sequence encoded at the start of ``words``, which may be memory-mapped."""

    def __init__(self, words: np.ndarray):
        self._count, self._low_bits, self._first, n_high = (
            words[:_HEADER_WORDS].view("<i8").tolist()
        )
        sizes = [
            _HEADER_WORDS,
            -(-self._count // _SAMPLE_INTERVAL),
            n_high,
            -(-self._count * self._low_bits // 64),
        ]
        _, self._samples, self._high, self._low, _ = np.split(words, np.cumsum(sizes))
        self.n_words = sum(sizes)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        word_index, shift = divmod(index * self._low_bits, 64)
        low = int.from_bytes(
            self._low[word_index : word_index + 2].tobytes(), "little"
        ) >> shift & (2**self._low_bits - 1)
        return self._first + ((self._select(index) - index) << self._low_bits | low)

    def find(self, value: int) -> int | None:
        """Return the index of the first occurrence of ``value``, or None if it is absent."""
        index = bisect_left(self, value)
        return index if index < self._count and self[index] == value else None

    def _select(self, rank: int) -> int:
        """Return the position of set bit ``rank`` in the high part, scanning only between the enclosing samples."""
        sample, remaining = divmod(rank, _SAMPLE_INTERVAL)
        first_word, bit_offset = divmod(int(self._samples[sample]), 64)
        is_last = sample + 1 == len(self._samples)
        words = self._high[
            first_word : None if is_last else int(self._samples[sample + 1]) // 64 + 1
        ]
        remaining += (int(words[0]) & (2**bit_offset - 1)).bit_count()
        for word_index, word in enumerate(words.tolist(), first_word):
            if remaining < word.bit_count():
                for _ in range(remaining):
                    word &= word - 1
                return 64 * word_index + (word & -word).bit_length() - 1
            remaining -= word.bit_count()
        raise ValueError("the code is damaged")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype(_WORD_DTYPE).view(np.uint8), bitorder="little")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(
        _WORD_DTYPE
    )
