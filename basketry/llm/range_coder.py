"""Range coding of token ids with mixed context predictions.

Ids are coded in blocks that share nothing but the frequencies of all ids, so any
block can be decoded alone. Three models predict the next id. Orders 2 and 1 name the
id that last followed the same two ids or the same one in this block. Order 0 follows
the frequencies, or the ids seen so far if none are given. The models share the range: the one or two named ids get as much
of it as names of the same standing have earned by coming true in this block, and
order 0 divides the rest. The decoder follows the same steps.

All blocks of a batch advance together, one id at a time, as lanes of numpy
arrays; the cost of a step is shared by hundreds of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Blocks coded together at most.
LANES = 2048
#: Contexts remembered per order and block, and how often in a row a name came true, up to a limit.
CONTEXTS, STANDINGS = 1 << 11, 8
#: A name's share is kept in 16 bits, moves by a sixteenth of the way, and stays between these.
LEAST, MOST, PACE = 1 << 10, 62 << 10, 4
#: Bits in which the models' shares are coded.
SHARE_BITS = 12
MAX_BLOCK = 16_384

U = np.uint64
WORD, MASK, LOW = U(32), U(0xFFFFFFFF), U(1 << 32)


def frequencies(counts: np.ndarray, bits: int = 16) -> np.ndarray:
    """Counts of ids, along the last axis, scaled to a sum of two to the power of ``bits``,
    or more if there are many ids, with one at least for each id."""
    known = counts.shape[-1]
    free = (1 << max(bits, known.bit_length() + 1)) - known
    scaled = counts * free // np.maximum(counts.sum(axis=-1, keepdims=True), 1) + 1
    scaled[..., 0] += free + known - scaled.sum(axis=-1)
    return scaled


def _stretches(steps: int) -> Iterator[tuple[int, int]]:
    """Runs of steps with one order-0 distribution, short ones first."""
    start, end = 0, 128
    while start < steps:
        yield start, min(end, steps)
        start, end = end, min(2 * end, end + 2048)


class Mixer:
    """Predictions of all lanes for their next id; row 0 of each pair is order 1, row 1 order 2."""

    def __init__(self, count: int, vocabulary: int, frequency: np.ndarray | None):
        self.counts = np.zeros((count, vocabulary), dtype=np.int64) if frequency is None else None
        self.arrange(frequencies(self.counts, 12) if frequency is None else frequency[None].astype(np.int64))
        self.total_bits = U(self.bits + SHARE_BITS)
        # Lanes have order-0 tables of their own while they count their ids, and share one otherwise.
        table = np.arange(count) * (frequency is None)
        self.rows, self.places = table * vocabulary, table << self.bits
        pair = np.arange(2 * count).reshape(2, count)
        self.contexts, self.standings = pair * CONTEXTS, pair * STANDINGS
        self.names = np.zeros(2 * count * CONTEXTS, dtype=np.int32)
        self.earned = np.full(2 * count * STANDINGS, 1 << 14, dtype=np.int64)
        self.last = np.zeros(count, dtype=np.int64)
        self.at = self.contexts.copy()

    def arrange(self, places: np.ndarray) -> None:
        """Lay out the order-0 places, given for each id in one row per table."""
        self.bits = int(places[0].sum()).bit_length() - 1
        self.sizes, self.starts = places.ravel(), (np.cumsum(places, axis=1) - places).ravel()

    def recount(self, seen: np.ndarray) -> None:
        """Take in the ids of a stretch (a row per step), unless the frequencies are given."""
        if self.counts is not None and len(seen):
            where = (seen + self.rows).ravel()
            self.counts += np.bincount(where, minlength=self.counts.size).reshape(self.counts.shape)
            self.arrange(frequencies(self.counts, 12))

    def owners(self, vocabulary: int) -> np.ndarray:
        """The id of every order-0 place, table after table."""
        return np.repeat(np.arange(len(self.sizes)) % vocabulary, self.sizes)

    def predict(self) -> None:
        """Look up the named ids and divide the range between the models."""
        entry = self.names.take(self.at).astype(np.int64)
        self.named, self.run = entry >> 3, entry & (STANDINGS - 1)
        self.standing = self.standings + self.run
        self.trust = self.earned.take(self.standing)
        self.second = self.trust[1] >> (16 - SHARE_BITS)
        rest = (1 << SHARE_BITS) - self.second
        self.first = rest * self.trust[0] >> 16
        self.rest = rest - self.first
        self.both = self.first + self.second << self.bits

    def share(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each lane's id starts in the range, and its size there."""
        self.right = right = self.named == ids
        at = ids + self.rows
        start = self.starts.take(at) * self.rest + self.both
        size = self.sizes.take(at) * self.rest
        hit = np.flatnonzero(right[0] | right[1])
        one, two = right[0][hit], right[1][hit]
        start[hit] = np.where(two, 0, self.second[hit]) << self.bits
        size[hit] = one * self.first[hit] + two * self.second[hit] << self.bits
        return start.view(U), size.view(U)

    def find(self, target: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """The id that holds ``target`` in each lane; ``owners`` are those of :meth:`owners`."""
        beyond = target - self.both
        place = (beyond / self.rest).astype(np.int64)
        ids = owners.take(place + self.places, mode="clip")
        hit = np.flatnonzero(beyond < 0)
        two = target[hit] < self.second[hit] << self.bits
        ids[hit] = np.where(two, self.named[1][hit], self.named[0][hit])
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Adapt to the ids that came, after :meth:`share` was asked for them."""
        goal = self.right * (MOST - LEAST) + LEAST
        self.earned[self.standing] = self.trust + (goal - self.trust >> PACE)
        self.names[self.at] = (ids << 3) | self.right * np.minimum(self.run + 1, STANDINGS - 1)
        own = ids * 40503
        self.at[0] = own >> 4
        self.at[1] = own + self.last * 30011 >> 5
        self.at &= CONTEXTS - 1
        self.at += self.contexts
        self.last = ids


def encode_blocks(ids: np.ndarray, vocabulary: int, frequency: np.ndarray | None = None) -> list[bytes]:
    """Code each row of a two-dimensional array of ids below ``vocabulary`` as a block of its
    own, by the :func:`frequencies` of all ids if given."""
    count, steps = ids.shape
    mixer, columns = Mixer(count, vocabulary, frequency), np.ascontiguousarray(ids.T.astype(np.int64))
    low, span = np.zeros(count, dtype=U), np.full(count, ~U(0))
    # Words hold carries above their 32 bits until the end; the first word only takes a carry.
    words, used = np.zeros((count, steps + 4), dtype=U), np.zeros(count, dtype=np.int64)
    seen = columns[:0]
    for begin, end in _stretches(steps):
        mixer.recount(seen)
        seen = columns[begin:end]
        for column in seen:
            mixer.predict()
            start, size = mixer.share(column)
            unit = span >> mixer.total_bits
            start *= unit
            low += start
            carried = np.flatnonzero(low < start)
            words[carried, used[carried]] += U(1)
            span = size * unit
            short = np.flatnonzero(span < LOW)
            used[short] += 1
            words[short, used[short]] = low[short] >> WORD
            low[short] <<= WORD
            span[short] <<= WORD
            mixer.learn(column)
    for word in (low >> WORD, low & MASK):
        used += 1
        words[np.arange(count), used] = word
    while (carry := words >> WORD).any():
        words &= MASK
        words[:, :-1] += carry[:, 1:]
    return [row[1 : n + 1].astype("<u4").tobytes() for row, n in zip(words, used, strict=True)]


def decode_blocks(blocks: list[bytes], steps: int, vocabulary: int, frequency: np.ndarray | None = None) -> np.ndarray:
    """The ids of blocks of ``steps`` ids each, one row per block."""
    count = len(blocks)
    mixer, ids = Mixer(count, vocabulary, frequency), np.empty((steps, count), dtype=np.int64)
    words = np.zeros((count, max(steps + 4, max(map(len, blocks)) // 4)), dtype="<u4")
    for row, block in zip(words, blocks, strict=True):
        row[: len(block) // 4] = np.frombuffer(block, dtype="<u4")
    code, span = words[:, 0].astype(U) << WORD | words[:, 1], np.full(count, ~U(0))
    used, most = np.full(count, 2), U((1 << int(mixer.total_bits)) - 1)
    seen = ids[:0]
    for begin, end in _stretches(steps):
        mixer.recount(seen)
        seen = ids[begin:end]
        if begin == 0 or frequency is None:
            owners = mixer.owners(vocabulary)
        for step in range(begin, end):
            mixer.predict()
            unit = span >> mixer.total_bits
            target = np.minimum(code // unit, most).view(np.int64)
            column = ids[step] = mixer.find(target, owners)
            start, size = mixer.share(column)
            code -= start * unit
            span = size * unit
            short = np.flatnonzero(span < LOW)
            code[short] = code[short] << WORD | words[short, used[short]]
            span[short] <<= WORD
            used[short] += 1
            mixer.learn(column)
    return ids.T
