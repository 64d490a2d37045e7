"""Vectorised byte, word and shingle kernels over Arrow string columns.

A batch of texts arrives as one contiguous UTF-8 buffer with offsets. The
helpers here work on that buffer with numpy, many documents at a time, so no
Python code runs per word. Hashes are polynomial prefix sums modulo 2**64
followed by a bit mixer: the hash of any short range costs O(1). Regular
patterns of a thousand symbols or more can cancel out in such sums, so longer
ranges are hashed in pieces whose mixed hashes are added up.
"""

from __future__ import annotations

import ctypes
import functools
import inspect

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: Powers that a worker keeps: enough for a piece of texts. Longer texts work out their own.
KEPT_POWERS = CHUNK_BYTES + 4096
#: Longest range that one polynomial covers, and the length of the pieces of longer ones.
PIECE = 128
CHUNK_ROWS = 4096

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_POWERS = {}


def _separators(extra=()):
    table = np.zeros(256, bool)
    table[list(extra)] = True
    return table


#: Words split at ASCII white space only.
SPACE = _separators([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
NON_WORD = _separators([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def release_memory() -> None:
    """Give memory that earlier work has freed back to the system.

    A Python worker lives on through many stages, and its allocators would
    keep the most that any of them used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def memory_released(work):
    """``work`` on Arrow data, with freed memory given back before and after, so that an idle worker holds little."""
    @functools.wraps(work)
    def run(data, *more):
        release_memory()
        out = work(data, *more)
        release_memory()
        return out
    run.__signature__ = inspect.signature(work)  # Spark looks at the number of arguments
    return run


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted. Sorting beats a hash table for the large arrays here."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, KEPT_POWERS)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= KEPT_POWERS:
            _POWERS[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``range_hash`` reads ranges from it."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mixed hash of every range [start, end) of the hashed values."""
    inverse = _powers(_UNBASE, len(prefix))
    out = mix((prefix[ends] - prefix[starts]) * inverse[starts])
    long = np.flatnonzero(ends - starts > PIECE)
    if len(long):
        pieces = -(-(ends[long] - starts[long]) // PIECE)
        firsts = np.cumsum(pieces) - pieces
        place = ranges(np.zeros(len(long), np.int64), pieces)
        a = np.repeat(starts[long], pieces) + place * PIECE
        b = np.minimum(a + PIECE, np.repeat(ends[long], pieces))
        own = mix(mix((prefix[b] - prefix[a]) * inverse[a]) + place.astype(np.uint64))
        out[long] = mix(np.add.reduceat(own, firsts))
    return out


def fixed_hash(prefix: np.ndarray, length: int) -> np.ndarray:
    """Mixed hash of every run of ``length`` values, by start."""
    n = len(prefix) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((prefix[length:] - prefix[:n]) * _powers(_UNBASE, n))


def text_chunks(column, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS):
    """Cut a string column into pieces: yields (first row, offsets, bytes).

    Null texts read as empty. A piece holds whole texts only: at most
    ``max_bytes`` bytes, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type not in (pa.string(), pa.binary()):
        column = column.cast(pa.string())
    if column.null_count:
        column = pc.fill_null(column, "" if column.type == pa.string() else b"")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, n)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """Word starts and ends in bytes, and for each text the range of its words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hash(prefix_hash(data), starts, ends)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int, whole_if_short: bool = False):
    """Hashes of every ``size`` consecutive words of one text, with their text numbers and first words.

    With ``whole_if_short``, a text of fewer words but not none gives its
    whole sequence as one shingle.
    """
    prefix = prefix_hash(hashes)
    counts = np.diff(bounds)
    doc = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    runs = fixed_hash(prefix, size)
    per_doc = np.maximum(counts - size + 1, 0)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc) + bounds[doc]
    out = runs[first] if len(first) else np.zeros(0, np.uint64)
    if whole_if_short:
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            whole = range_hash(prefix, bounds[short], bounds[short + 1])
            doc, first = np.concatenate([doc, short]), np.concatenate([first, bounds[short]])
            out = np.concatenate([out, whole])
            order = np.argsort(doc, kind="stable")
            doc, first, out = doc[order], first[order], out[order]
    return out, doc, first


def distinct_per_text(hashes: np.ndarray, doc: np.ndarray):
    """Distinct hashes of each text, sorted: (text numbers, hashes of 52 bits)."""
    keys = np.sort((doc.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))
