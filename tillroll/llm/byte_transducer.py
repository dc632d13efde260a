"""Form figures of whole texts from one finite-state pass over their UTF-8 bytes.

A transducer has two states, between words and within one. For every state and class of byte a
table names the next state and what the step puts out: the start or end of a word, a capital, a
symbol, or a byte that continues a code point. The next state depends on the class alone, so
the tables are applied to all bytes of a run of texts at once.

The spans of words go into a hash table with open addressing. A word counts as a repeat only if
its bytes equal those of the word in its place, so no two words are ever taken for one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.shingles import mix, text_chunks

#: Classes of bytes.
LETTER, SPACE, UPPER, SIGN, INNER = range(5)
_CLASS = np.full(256, LETTER, np.uint8)
_CLASS[[32, *range(9, 14)]] = SPACE
_CLASS[65:91] = UPPER
_CLASS[[ord(x) for x in "#$%&*|"]] = SIGN
_CLASS[0x80:0xC0] = INNER
#: States, and the next one for each class of byte read, whatever the state before.
BETWEEN, WITHIN = 0, 1
_NEXT = np.array([WITHIN, BETWEEN, WITHIN, WITHIN, WITHIN], np.uint8)
#: What a step puts out, as bits.
STARTS, ENDS, CAPITAL, SYMBOL, CONTINUES = 1, 2, 4, 8, 16
_OUT = np.array([
    [STARTS, 0, STARTS | CAPITAL, STARTS | SYMBOL, STARTS | CONTINUES],
    [0, ENDS, CAPITAL, SYMBOL, CONTINUES],
], np.uint8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of a word compared eight at a time; what is longer is compared whole.
_SHORT = 64

MEASURES = ("words", "distinct_words", "capitals", "code_points", "symbols")


class _Words:
    """Word spans of a run of texts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray):
        self.data, self.starts, self.lengths, self.owner = data, starts, lengths, owner
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.blocks = np.lib.stride_tricks.sliding_window_view(padded, 8)
        self.long = lengths > _SHORT
        self.hashes = mix(owner.astype(np.uint64) * _FACTOR + lengths.astype(np.uint64))
        for at in range(0, min(_SHORT, int(lengths.max(initial=0))), 8):
            which = np.flatnonzero(lengths > at)
            self.hashes[which] = mix(self.hashes[which] * _FACTOR + self.block(which, at))
        for word in np.flatnonzero(self.long):
            self.hashes[word] += np.uint64(zlib.crc32(self.tail(word)))

    def block(self, which: np.ndarray, at: int) -> np.ndarray:
        """Eight bytes of each word as a number, zero after the word's end."""
        value = self.blocks[self.starts[which] + at].view(np.uint64).ravel()
        unused = np.maximum(0, 8 - (self.lengths[which] - at)).astype(np.uint64) * np.uint64(8)
        return (value << unused) >> unused

    def tail(self, word: int) -> memoryview:
        return memoryview(self.data[self.starts[word] + _SHORT : self.starts[word] + self.lengths[word]])

    def same(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether words are equal, byte by byte, and of one text."""
        equal = (self.hashes[left] == self.hashes[right]) & (self.owner[left] == self.owner[right])
        equal &= self.lengths[left] == self.lengths[right]
        check = np.flatnonzero(equal & (left != right))
        for at in range(0, _SHORT, 8):
            check = check[self.lengths[left[check]] > at]
            if not len(check):
                return equal
            alike = self.block(left[check], at) == self.block(right[check], at)
            equal[check[~alike]] = False
            check = check[alike]
        for pair in check[self.long[left[check]]]:
            equal[pair] = self.tail(left[pair]) == self.tail(right[pair])
        return equal


def first_of_equal(words: _Words) -> np.ndarray:
    """One word of each set of equal words in a text, found by inserting all of them into a hash table.

    Every word tries its place and moves on by one as long as another word holds it. Equal words
    move together, so each of them meets the one that got a place.
    """
    places = 1 << max(4, int(2 * len(words.starts)).bit_length())
    table = np.full(places, -1, np.int64)
    place = (words.hashes & np.uint64(places - 1)).astype(np.int64)
    waiting, found = np.arange(len(words.starts)), []
    while len(waiting):
        free = waiting[table[place[waiting]] < 0]
        table[place[free]] = free
        holder = table[place[waiting]]
        found.append(waiting[holder == waiting])
        waiting = waiting[~words.same(holder, waiting)]
        place[waiting] = (place[waiting] + 1) & (places - 1)
    return np.concatenate(found) if found else waiting


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The figures named in ``MEASURES`` for each text of a run of UTF-8 texts."""
    classes, state = _CLASS[data], np.zeros(len(data), np.uint8)
    state[1:] = _NEXT[classes[:-1]]
    filled = np.diff(offsets) > 0
    state[offsets[:-1][filled]] = BETWEEN
    out = _OUT.ravel()[state * np.uint8(5) + classes]
    last = offsets[1:][filled]

    def places(what: int) -> np.ndarray:
        return np.flatnonzero(out & np.uint8(what))

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(found, offsets))

    starts = places(STARTS)
    # A word also ends where its text does.
    ends = np.sort(np.concatenate([places(ENDS), last[_NEXT[classes[last - 1]] == WITHIN]]))
    owner = np.searchsorted(offsets, starts, "right") - 1
    distinct = first_of_equal(_Words(data, starts, ends - starts, owner))
    return {
        "words": per_text(starts),
        "distinct_words": np.bincount(owner[distinct], minlength=len(offsets) - 1),
        "capitals": per_text(places(CAPITAL)),
        "code_points": np.diff(offsets) - per_text(places(CONTINUES)),
        "symbols": per_text(places(SYMBOL)),
    }


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    """A struct of ``MEASURES`` for each text; a null text is empty.

    Words are runs of anything but space and tab to carriage return, compared with their case.
    Capitals are A to Z, and symbols are ``#$%&*|``.
    """
    parts = [measure(data, offsets) for _, data, offsets in text_chunks(texts)]
    columns = [np.concatenate([x[name] for x in parts]) if parts else np.zeros(0) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns], list(MEASURES))
