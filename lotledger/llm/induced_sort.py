"""Suffix order with common-prefix lengths by induced sorting over spilling queues.

The order of the leftmost smaller suffixes (those that start a rise after a
fall) induces the order of all others. Instead of writing into one large
array, each suffix is pushed into the queue of its first byte, as a tuple of
position and common prefix with the suffix pushed there before it. A queue is
a first-in, first-out file: pushes come in sorted order, so it works as a
priority queue. Queues beyond a memory bound go to disk.

Work is done for whole runs of a queue at once with numpy.
"""

from __future__ import annotations

import tempfile

import numpy as np

from lotledger.llm import textbytes as tb

#: Bytes of queued tuples kept in memory by one sort; more go to a scratch file.
QUEUE_BYTES = 64 << 20


class Spill:
    """Scratch file of one sort, gone when the sort ends, and the memory left for queues."""

    def __init__(self, limit: int = QUEUE_BYTES):
        self.limit, self.held, self.file = limit, 0, None

    def store(self, array: np.ndarray):
        """The array itself, or where it lies in the file."""
        if self.held + array.nbytes <= self.limit:
            self.held += array.nbytes
            return array
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        place = (self.file.seek(0, 2), len(array), array.dtype)
        self.file.write(array.tobytes())
        return place

    def load(self, stored) -> np.ndarray:
        if isinstance(stored, np.ndarray):
            self.held -= stored.nbytes
            return stored
        at, length, dtype = stored
        self.file.seek(at)
        return np.frombuffer(self.file.read(length * dtype.itemsize), dtype)


class Queues:
    """One queue of (position, common prefix) tuples for each first byte."""

    def __init__(self, symbols: int, cap: int, spill: Spill):
        self.parts = [[] for _ in range(symbols)]
        self.since = np.zeros(symbols, np.uint8)
        self.cap, self.spill = cap, spill

    def push(self, source_common: np.ndarray, at: np.ndarray, positions: np.ndarray, symbol: np.ndarray) -> None:
        """Push positions found at places ``at`` of a scanned run.

        ``source_common`` is the common prefix of each scanned suffix with
        the one scanned before it. Two pushed suffixes share one byte more
        than the least of these between their sources. A cap of 0 leaves
        common prefixes out.
        """
        if not self.cap:
            self._append(positions, np.zeros(len(positions), np.uint8), symbol)
            return
        n = len(source_common)
        levels = [source_common]
        while 2 << (len(levels) - 1) <= n:
            half, last = 1 << (len(levels) - 1), levels[-1]
            levels.append(np.minimum(last[:-half], last[half:]))

        def least(first, end):
            length = end - first
            out = source_common[first]
            for k in range(1, len(levels)):
                own = np.flatnonzero((length >> k) == 1)
                if len(own):
                    out[own] = np.minimum(levels[k][first[own]], levels[k][end[own] - (1 << k)])
            return out

        whole = source_common.min()
        if not len(at):
            np.minimum(self.since, whole, out=self.since)
            return
        order = np.argsort(symbol, kind="stable")
        at, positions, symbol = at[order], positions[order], symbol[order]
        starts = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
        before = np.empty(len(at), np.int64)
        before[1:] = at[:-1] + 1
        before[starts] = 0
        common = least(before, at + 1)
        own = symbol[starts]
        common[starts] = np.minimum(common[starts], self.since[own])
        common = np.minimum(common.astype(np.int16) + 1, self.cap).astype(np.uint8)
        ends = np.append(starts[1:], len(at))
        tail = at[ends - 1] + 1
        fresh = np.full(len(own), self.cap, np.uint8)
        left = tail < n
        if left.any():
            fresh[left] = least(tail[left], np.full(int(left.sum()), n))
        np.minimum(self.since, whole, out=self.since)
        self.since[own] = fresh
        for c, a, b in zip(own.tolist(), starts.tolist(), ends.tolist()):
            self.parts[c].append((self.spill.store(positions[a:b]), self.spill.store(common[a:b])))

    def _append(self, positions: np.ndarray, common: np.ndarray, symbol: np.ndarray) -> None:
        order = np.argsort(symbol, kind="stable")
        positions, symbol = positions[order], symbol[order]
        bounds = np.flatnonzero(np.diff(symbol.astype(np.int16), prepend=-1, append=-1))
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            self.parts[symbol[a]].append((self.spill.store(positions[a:b]), self.spill.store(common[a:b])))

    def take(self, symbol: int):
        """All tuples now in a queue; later pushes to it are taken by the next call."""
        parts, self.parts[symbol] = self.parts[symbol], []
        if not parts:
            return np.zeros(0, np.int32), np.zeros(0, np.uint8)
        positions, common = zip(*[(self.spill.load(p), self.spill.load(c)) for p, c in parts])
        return np.concatenate(positions), np.concatenate(common)


def _scan(text, rising, queues, positions, common, want):
    """Push the suffixes that start one byte before the scanned ones and are of the wanted kind."""
    if len(positions):
        before = positions - 1
        keep = np.flatnonzero((positions > 0) & (rising[before] == want))
        queues.push(common, keep, before[keep], text[before[keep]])


def _induce(text, rising, runs, seeds, seed_common, cap, spill):
    """Order and common prefixes of all suffixes from those of the seeds."""
    symbols = int(text.max()) + 1
    bounds = np.searchsorted(text[seeds], np.arange(symbols + 1))
    falling, queues = [], Queues(symbols, cap, spill)
    for c in range(symbols):
        found, shared = [], []
        while True:
            positions, common = queues.take(c)
            if not len(positions):
                break
            if not found:
                common[:1] = 0
            found.append(positions)
            shared.append(common)
            _scan(text, rising, queues, positions, common, False)
        positions = np.concatenate(found) if found else np.zeros(0, np.int32)
        falling.append((spill.store(positions),
                        spill.store(np.concatenate(shared) if shared else np.zeros(0, np.uint8))))
        own = slice(bounds[c], bounds[c + 1])
        if bounds[c] < bounds[c + 1]:
            common = seed_common[own].copy()
            common[0] = min(runs[positions[-1]], runs[seeds[own][0]]) if len(positions) else 0
            _scan(text, rising, queues, seeds[own], common, False)
    pieces, queues = [], Queues(symbols, cap, spill)
    for c in reversed(range(symbols)):
        found, shared = ([np.array([len(text) - 1])], [np.zeros(1, np.uint8)]) if c == 0 else ([], [])
        while True:
            positions, common = queues.take(c)
            if not len(positions):
                break
            if not found:
                common[:1] = 0
            found.append(positions)
            shared.append(common)
            _scan(text, rising, queues, positions, common, True)
        low, low_common = (spill.load(x) for x in falling[c])
        high = np.concatenate(found)[::-1] if found else np.zeros(0, np.int32)
        joint = min(runs[low[-1]], runs[high[0]]) if len(low) and len(high) else 0
        if len(low):
            _scan(text, rising, queues, low[::-1],
                  np.concatenate([[joint], low_common[:0:-1]]).astype(np.uint8), True)
        high_common = np.concatenate(shared)[::-1] if found else np.zeros(0, np.uint8)
        high_common = np.concatenate([[joint], high_common[:-1]]).astype(np.uint8) if found else high_common
        pieces.append((np.concatenate([low, high]), np.concatenate([low_common, high_common])))
    pieces.reverse()
    return np.concatenate([p for p, _ in pieces]), np.concatenate([c for _, c in pieces])


def _common_prefix(text: np.ndarray, left: np.ndarray, right: np.ndarray, cap: int) -> np.ndarray:
    """Common prefix of suffix pairs, eight bytes at a time."""
    padded = np.concatenate([text, np.zeros(cap + 16, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    out, alive = np.full(len(left), cap, np.uint8), np.arange(len(left))
    for step in range(0, cap, 8):
        differ = words[left[alive] + step] != words[right[alive] + step]
        ended = differ.any(1)
        out[alive[ended]] = np.minimum(step + differ[ended].argmax(1), cap)
        alive = alive[~ended]
        if not len(alive):
            break
    return out


def suffix_order(text: np.ndarray, cap: int, spill: Spill | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``cap`` bytes at least, with common prefixes up to ``cap``.

    Returns the positions and, for each, the length of the prefix that it
    shares with the one before it. No byte of the text is 0; the end counts
    as smaller than any. ``cap`` is at most 254.
    """
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    spill = spill or Spill()
    text = np.append(text, np.uint8(0))
    change = np.flatnonzero(text[1:] != text[:-1])
    end = np.append(change, len(text) - 1)
    rises = np.append(text[change + 1] > text[change], True)
    lengths = np.diff(end, prepend=-1)
    rising = np.repeat(rises, lengths)
    runs = np.minimum(np.repeat(end, lengths) - np.arange(len(text)) + 1, cap).astype(np.uint8)
    seeds = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(np.int32)
    # Sort the pieces between seeds: seeds in order of the first byte induce the order of whole pieces.
    first = seeds[np.argsort(text[seeds], kind="stable")]
    order, _ = _induce(text, rising, runs, first, np.zeros(len(first), np.uint8), 0, spill)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    order = order[is_seed[order]]
    seeds, common = _ranked(text, seeds, order, cap)
    order, common = _induce(text, rising, runs, seeds, common, cap, spill)
    return order[1:], common[1:]


def _ranked(text, seeds, order, cap):
    """Seeds in order of their suffixes, from their order by pieces: ranks double their reach until they hold.

    A rank is the place where a group of seeds that are still equal begins.
    Only groups of several seeds that reach less than ``cap`` bytes are sorted again.
    """
    number = np.empty(len(text), np.int32)
    number[seeds] = np.arange(len(seeds), dtype=np.int32)
    number = number[order]
    ends = np.append(seeds[1:] + 1, len(text))
    piece = tb.range_hash(tb.prefix_hash(text), seeds, ends)[number]
    new = np.concatenate([[True], piece[1:] != piece[:-1]])
    rank, base, reach = np.empty(len(seeds), np.int64), np.zeros(len(seeds), np.int64), 1
    while True:
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(number)))
        rank[number] = base + np.repeat(starts, sizes)
        open_ = np.repeat(sizes > 1, sizes)
        open_ &= seeds[np.minimum(number + reach, len(seeds) - 1)] - seeds[number] < cap
        number = number[open_]
        if not len(number):
            break
        after = number + reach
        after = np.where(after < len(seeds), rank[np.minimum(after, len(seeds) - 1)] + 1, 0)
        own = rank[number]
        pair = own * (len(seeds) + 1) + after
        by_pair = np.argsort(pair)
        number, own, pair = number[by_pair], own[by_pair], pair[by_pair]
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        group = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        base = own - np.repeat(group, np.diff(np.append(group, len(own))))
        reach *= 2
    seeds = seeds[np.argsort(rank, kind="stable")]
    common = np.zeros(len(seeds), np.uint8)
    common[1:] = _common_prefix(text, seeds[:-1], seeds[1:], cap)
    return seeds, common
