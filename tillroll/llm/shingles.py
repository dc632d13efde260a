"""Hashed word shingles of whole texts, computed batch-wise with NumPy inside tasks.

Words are runs of bytes other than space and tab to carriage return; A to Z are
lower-cased. White space is ASCII, so the UTF-8 bytes of a text can be read directly
from its Arrow buffer. Every shingle is a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 18

_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE[_SPACE] = 0
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about CHUNK_BYTES; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; also return, per text, the index of its first word (and the total)."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = word[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    hashes = np.add.reduceat(_BYTE[data[starts[0] :]] * powers[place], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (sizes, members): each text's sorted distinct shingles, joined over a run of texts.

    A text of fewer words than a shingle has one shingle, its whole word sequence; a text
    without words has none.
    """
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_chunks(texts):
        hashes, bounds = word_hashes(data, offsets)
        whole = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for place, weight in enumerate(weights):
            whole += hashes[place : place + len(whole)] * weight
        whole = mix(whole)
        sets = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= words:
                members = np.sort(whole[start : end - words + 1])
                keep = np.ones(len(members), bool)
                np.not_equal(members[1:], members[:-1], out=keep[1:])
                sets.append(members[keep])
            elif end > start:
                part = hashes[start:end]
                sets.append(mix(np.array([(part * weights[: len(part)]).sum() + np.uint64(len(part))])))
            else:
                sets.append(whole[:0])
        yield np.array([len(x) for x in sets]), np.concatenate(sets)
