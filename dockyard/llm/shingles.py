"""Word shingles of whole texts as 64-bit hashes, computed for many texts at a time.

Words are maximal runs of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), with A-Z lower-cased.  A text
of at least `width` words has one shingle per window of that many consecutive
words; a shorter one has a single shingle, its whole word sequence; a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = (9, 10, 11, 12, 13, 32)
#: Texts are hashed together up to so many bytes.
CHUNK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking odd number per byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_WORD = ~np.isin(np.arange(256), _SPACES)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_POWERS, _INVERSE_POWERS = _powers(_STEP, CHUNK_BYTES), _powers(_STEP_INVERSE, CHUNK_BYTES)


def word_hashes(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of some texts, in order, and the number of the text that it is in.

    `text` holds the bytes of all texts one after the other; text i ends at
    bounds[i + 1].
    """
    inside = _IS_WORD[text]
    fresh, last = inside.copy(), inside.copy()
    fresh[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(text))]
    fresh[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    small = len(text) <= CHUNK_BYTES
    powers = _POWERS[: len(text)] if small else _powers(_STEP, len(text))
    inverse = _INVERSE_POWERS if small else _powers(_STEP_INVERSE, len(text))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[text] * powers, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(bounds, starts, side="right") - 1


def _windows(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    total = np.full(len(starts), width, dtype=np.uint64)
    for at in range(width):
        total = mix(total * _STEP + words[starts + at])
    return total


def _chunk_sets(text: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, owners = word_hashes(text, bounds)
    counts = np.bincount(owners, minlength=len(bounds) - 1)
    firsts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    whole = np.flatnonzero(owners[: len(words) - width + 1] == owners[width - 1 :]) if len(words) >= width else np.empty(0, dtype=int)
    shingles = _windows(words, whole, width)
    ends = np.cumsum(np.maximum(counts - width + 1, 0))
    for at, count in enumerate(counts):
        if count >= width:
            yield np.unique(shingles[ends[at] - (count - width + 1) : ends[at]])
        else:
            yield _windows(words, firsts[at : at + 1], count) if count else np.empty(0, dtype=np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        yield from _chunk_sets(whole[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], width)
        at = end
