"""A static range asymmetric numeral system for token ids, in numpy.

A block of ids is dealt over many lanes, id by id.  Each lane is a coder of its
own with a 64-bit state, and all lanes advance together, so one numpy call
codes an id of every lane; what they write is interleaved in one stream of
32-bit words.  The encoder runs from the last id to the first and the decoder
forwards.  At checkpoints the encoder notes all states and the place in the
stream, and decoding can start at any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Frequencies of a table add up to two to this power.
PRECISION = 20
#: States stay from this bound up to 2**32 times it.
LOWEST_STATE = 1 << 31
LANES = 2048
#: Lanes of a short block hold at least so many ids each, which keeps their states a small part of it.
IDS_PER_LANE = 128
STEPS_PER_CHECKPOINT = 64


@dataclass(frozen=True)
class FrequencyTable:
    """How often each id occurs, scaled to 2**PRECISION, and where its share of that range starts."""

    frequency: np.ndarray
    start: np.ndarray
    id_at: np.ndarray


def scaled(counts: np.ndarray) -> np.ndarray:
    """Scale counts to add up to 2**PRECISION; ids that occur keep a frequency of one or more."""
    whole = 1 << PRECISION
    seen = int(np.count_nonzero(counts))
    if seen > whole:
        raise ValueError(f"{seen} different ids do not fit into a table of {whole}")
    if not seen:
        return np.zeros(len(counts), dtype=np.uint64)
    # Every id that occurs gets one part; the others are dealt by count.
    exact = counts / counts.sum() * (whole - seen)
    parts = np.floor(exact).astype(np.int64)
    left = whole - seen - int(parts.sum())
    parts[np.argsort(-(exact - parts), kind="stable")[:left]] += 1
    return (parts + (counts > 0)).astype(np.uint64)


def frequency_table(frequency: np.ndarray) -> FrequencyTable:
    """The lookup table of scaled frequencies, one for each id from 0 on."""
    ends = np.cumsum(frequency, dtype=np.uint64)
    return FrequencyTable(frequency, ends - frequency, np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64)))


@dataclass(frozen=True)
class Coded:
    """A coded block: its count of ids, and per checkpoint the states of all lanes and the place in `words`."""

    count: int
    states: np.ndarray
    places: np.ndarray
    words: np.ndarray

    def to_bytes(self) -> bytes:
        checkpoints, lanes = self.states.shape
        head = np.array([self.count, lanes, checkpoints], dtype="<u8")
        return b"".join(part.tobytes() for part in (head, self.places.astype("<u8"), self.states.astype("<u8"), self.words.astype("<u4")))

    @staticmethod
    def from_bytes(content: bytes) -> Coded:
        count, lanes, checkpoints = (int(number) for number in np.frombuffer(content, "<u8", 3))
        states_at = 24 + 8 * checkpoints
        words_at = states_at + 8 * checkpoints * lanes
        return Coded(
            count,
            np.frombuffer(content, "<u8", checkpoints * lanes, states_at).reshape(checkpoints, lanes),
            np.frombuffer(content, "<u8", checkpoints, 24),
            np.frombuffer(content, "<u4", offset=words_at),
        )


def encode(ids: np.ndarray, table: FrequencyTable) -> Coded:
    """Code a block of ids that all occur in the table."""
    count = len(ids)
    lanes = min(LANES, max(1, count // IDS_PER_LANE))
    frequency, start = table.frequency[ids], table.start[ids]
    state = np.full(lanes, LOWEST_STATE, dtype=np.uint64)
    shift, word, room = np.uint64(PRECISION), np.uint64(32), np.uint64(31 - PRECISION + 32)
    written, states, behind, total = [], [], [], 0
    for step in reversed(range(-(-count // lanes))):
        part = slice(step * lanes, min(count, (step + 1) * lanes))
        share = frequency[part]
        active = state[: len(share)]
        full = active >= share << room
        written.append(active[full].astype(np.uint32))
        total += len(written[-1])
        active[full] >>= word
        quotient, rest = np.divmod(active, share)
        active[:] = (quotient << shift) + rest + start[part]
        if step % STEPS_PER_CHECKPOINT == 0:
            states.append(state.copy())
            behind.append(total)
    words = np.concatenate(written[::-1]) if written else np.empty(0, np.uint32)
    places = np.array([total - words_behind for words_behind in reversed(behind)], dtype=np.uint64)
    return Coded(count, np.array(states[::-1], dtype=np.uint64).reshape(-1, lanes), places, words)


def decode(coded: Coded, table: FrequencyTable, first: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from `first` up to `stop`, decoded from the last checkpoint before them."""
    stop = coded.count if stop is None else min(stop, coded.count)
    if first >= stop:
        return np.empty(0, dtype=np.uint32)
    lanes = coded.states.shape[1]
    checkpoint = first // lanes // STEPS_PER_CHECKPOINT
    state, place = coded.states[checkpoint].copy(), int(coded.places[checkpoint])
    shift, word, mask = np.uint64(PRECISION), np.uint64(32), np.uint64((1 << PRECISION) - 1)
    begin = checkpoint * STEPS_PER_CHECKPOINT * lanes
    ids = np.empty(stop - begin, dtype=np.uint32)
    for at in range(begin, stop, lanes):
        active = state[: min(lanes, coded.count - at)]
        slot = active & mask
        found = table.id_at[slot]
        active[:] = table.frequency[found] * (active >> shift) + slot - table.start[found]
        empty = active < LOWEST_STATE
        read = coded.words[place : place + int(np.count_nonzero(empty))]
        active[empty] = (active[empty] << word) | read
        place += len(read)
        ids[at - begin : at - begin + lanes] = found[: stop - at]
    return ids[first - begin :]
