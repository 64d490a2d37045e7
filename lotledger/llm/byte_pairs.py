"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens by a fixed pattern. A minimal perfect hash of
the vocabulary resolves all pre-tokens that are tokens themselves, a whole
batch at a time. The rest are merged by rank with a heap over linked bytes,
once for each distinct pre-token.

The vocabulary is a rank file: one line per token, its bytes in base64 and its
rank. It is read where the job is started and broadcast; its size is checked.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.llm import textbytes as tb

#: What a split keeps together: these after an apostrophe; runs of letters, of
#: numbers and of other signs, each with one leading space; white space.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
MAX_VOCABULARY_BYTES = 64 << 20
#: Distinct merged pre-tokens that a worker keeps before it starts afresh.
KEPT_WORDS = 250_000


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys, n slots.

    Keys fall into buckets. Each bucket has a seed that sends its keys to free
    slots; a bucket of one key names its slot directly.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.seeds, self.slots = np.zeros(max(1, n // 2), np.int64), np.full(n, -1, np.int64)
        bucket = (keys % np.uint64(len(self.seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(len(self.seeds) + 1))
        sizes = np.diff(bounds)
        free = None
        for b in np.argsort(-sizes, kind="stable").tolist():
            own = order[bounds[b]:bounds[b + 1]]
            if len(own) > 1:
                seed = 1
                while True:
                    at = self._at(keys[own], np.arange(seed, seed + 16)[:, None], n)
                    apart = np.diff(np.sort(at, axis=1), axis=1).all(1) & (self.slots[at] < 0).all(1)
                    if apart.any():
                        break
                    seed += 16
                at, seed = at[apart.argmax()], seed + int(apart.argmax())
                self.seeds[b], self.slots[at] = seed, own
            elif len(own):
                free = iter(np.flatnonzero(self.slots < 0).tolist()) if free is None else free
                at = next(free)
                self.seeds[b], self.slots[at] = -at - 1, own[0]

    @staticmethod
    def _at(keys: np.ndarray, seeds, n: int) -> np.ndarray:
        seeds = np.asarray(seeds, np.int64).astype(np.uint64)
        return (tb.mix(keys ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of the one known key that each key can be; the caller compares them."""
        seeds = self.seeds[(keys % np.uint64(len(self.seeds))).astype(np.int64)]
        return self.slots[np.where(seeds < 0, -seeds - 1, self._at(keys, seeds, len(self.slots)))]


class Vocabulary:
    """Token bytes by rank, with the perfect hash over them and the merged words so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = sorted(ranks, key=ranks.get)
        self.ids = np.array([ranks[t] for t in tokens], np.int32)
        self.keys = _token_keys(tokens)
        self.hash = PerfectHash(self.keys)
        size = int(self.ids.max()) + 1
        self.lengths, self.starts = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.lengths[self.ids] = [len(t) for t in tokens]
        self.starts[self.ids] = np.cumsum(self.lengths[self.ids]) - self.lengths[self.ids]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.merged: dict[int, int] = {}
        self.pool = array("i")

    def merge(self, word: bytes) -> list[int]:
        """Tokens of a word: the pair of lowest rank merges first, the leftmost of equal ones."""
        ranks, n = self.ranks, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
        heapq.heapify(heap)
        alive = [True] * n
        while heap:
            _, i, end = heapq.heappop(heap)
            j = after[i] if alive[i] else n
            if j >= n or after[j] != end:
                continue
            alive[j], after[i] = False, end
            if end < n:
                before[end] = i
                rank = ranks.get(word[i:after[end]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if before[i] >= 0:
                rank = ranks.get(word[before[i]:end])
                if rank is not None:
                    heapq.heappush(heap, (rank, before[i], end))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:after[i]]])
            i = after[i]
        return out

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Tokens of every pre-token [start, end): counts and all ids in a row."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        keys = tb.range_hash(tb.prefix_hash(data), starts, ends)
        found = self.hash.find(keys)
        single = self.keys[found] == keys
        other = np.flatnonzero(~single)
        places = self._places(keys[other], data, starts[other], ends[other])
        sizes = places & 0xFFFFFFFF
        counts = np.ones(len(starts), np.int64)
        counts[other] = sizes
        firsts = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.int32)
        ids[firsts[single]] = self.ids[found[single]]
        if len(other):
            ids[tb.ranges(firsts[other], sizes)] = np.frombuffer(self.pool, np.int32)[tb.ranges(places >> 32, sizes)]
        return counts, ids

    def _places(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the tokens of each word lie in the pool: start in the high half, number in the low one."""
        if len(self.merged) > KEPT_WORDS:
            self.merged, self.pool = {}, array("i")
        merged, pool = self.merged, self.pool
        out = list(map(merged.get, keys.tolist()))
        for i in [i for i, place in enumerate(out) if place is None]:
            key = int(keys[i])
            place = merged.get(key)
            if place is None:
                tokens = self.merge(data[starts[i]:ends[i]].tobytes())
                place = merged[key] = len(pool) << 32 | len(tokens)
                pool.extend(tokens)
            out[i] = place
        return np.array(out, np.int64)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the tokens in a row, and how many each has."""
        lengths = self.lengths[ids]
        return self.bytes[tb.ranges(self.starts[ids], lengths)], lengths


def _token_keys(tokens: list[bytes]) -> np.ndarray:
    lengths = np.array([len(t) for t in tokens], np.int64)
    ends = np.cumsum(lengths)
    return tb.range_hash(tb.prefix_hash(np.frombuffer(b"".join(tokens), np.uint8)), ends - lengths, ends)


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    points = np.arange(0x110000, dtype="<u4")
    every = points[(points < 0xD800) | (points >= 0xE000)].tobytes().decode("utf-32-le")
    out = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            out[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    out[0xD800:0xE000] = _OTHER
    return out


def _split(text: str, cuts: np.ndarray) -> np.ndarray:
    """Starts of the pre-tokens, in characters; ``cuts`` are the starts of the single texts."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = _classes()[code]
    start = np.ones(len(code) + 1, bool)
    start[1:-1] = kind[1:] != kind[:-1]
    start[cuts] = True
    # The last white-space character before another run stands apart from those before it; a space joins the run.
    runs = np.flatnonzero(start[1:-1] & (kind[:-1] == _SPACE) & (kind[1:] != _SPACE)) + 1
    own_text = np.zeros(len(code) + 1, bool)
    own_text[cuts] = True
    runs = runs[~own_text[runs]]
    start[runs - 1] = True
    start[runs[code[runs - 1] == 0x20]] = False
    quotes = np.flatnonzero((code == 0x27) & start[:-1])
    for quote in quotes[start[quotes + 1] & ~own_text[quotes + 1]].tolist():
        after = text[quote + 1:quote + 3]
        for ending in CONTRACTIONS:
            if after.startswith(ending) and not own_text[quote + 1:quote + 1 + len(ending)].any():
                start[quote + 1] = False
                start[quote + 1 + len(ending)] = True
                break
    return np.flatnonzero(start[:-1])


def pre_tokens(column: pa.Array):
    """Split a text column: yields (first row, bytes, starts, ends, pre-token range of each text)."""
    for first, offsets, data in tb.text_chunks(column):
        if not len(data):
            yield first, data, offsets[:0], offsets[:0], np.zeros(len(offsets), np.int64)
            continue
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        starts = chars[_split(data.tobytes().decode(), np.searchsorted(chars, offsets))]
        yield first, data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def read_vocabulary(spark: SparkSession, path: str):
    """Read a rank file here and broadcast its vocabulary."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than a vocabulary of {MAX_VOCABULARY_BYTES} bytes")
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        ranks = {base64.b64decode(pair[0]): int(pair[1]) for pair in pairs if len(pair) == 2}
    return spark.sparkContext.broadcast(Vocabulary(ranks))


def _encoded(vocabulary, column: pa.Array):
    """Encode a text column piece by piece: yields all ids of a piece and where those of each text start."""
    for _, data, starts, ends, bounds in pre_tokens(column):
        counts, ids = vocabulary.value.encode(data, starts, ends)
        yield ids, np.append(0, np.cumsum(counts))[bounds]


def _offsets(parts: list[np.ndarray]) -> np.ndarray:
    """Offsets of all texts in a row from those of each piece."""
    sizes = [np.diff(part) for part in parts]
    return np.append(0, np.cumsum(np.concatenate(sizes) if sizes else [])).astype(np.int32)


def _joined(parts: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def encode(vocabulary, text: Column) -> Column:
    """Token ids of every whole text (array of int). A null text has none."""
    @F.arrow_udf("array<int>")
    @tb.memory_released
    def tokens(column: pa.Array) -> pa.Array:
        ids, bounds = [], []
        for part, firsts in _encoded(vocabulary, column):
            ids.append(part)
            bounds.append(firsts)
        return pa.ListArray.from_arrays(pa.array(_offsets(bounds)), pa.array(_joined(ids, np.int32)))
    return tokens(text)


def encode_and_decode(vocabulary, text: Column) -> Column:
    """Token ids of every whole text, and the bytes that these ids decode to: struct of ``ids`` and ``decoded``.

    Both come from one pass, so the ids do not travel to a second Python
    worker. A null text has no ids and decodes to no bytes.
    """
    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    @tb.memory_released
    def round_trip(column: pa.Array) -> pa.Array:
        ids, bounds, texts, ends = [], [], [], []
        for part, firsts in _encoded(vocabulary, column):
            data, lengths = vocabulary.value.decode(part)
            ids.append(part)
            bounds.append(firsts)
            texts.append(data)
            ends.append(np.append(0, np.cumsum(lengths))[firsts])
        lists = pa.ListArray.from_arrays(pa.array(_offsets(bounds)), pa.array(_joined(ids, np.int32)))
        decoded = pa.Array.from_buffers(pa.binary(), len(column), [
            None, pa.py_buffer(_offsets(ends)), pa.py_buffer(_joined(texts, np.uint8))])
        return pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])
    return round_trip(text)


def token_table(vocabulary, docs: DataFrame) -> DataFrame:
    """(doc_id, token_ids, text): token ids of every whole text, and the text that they decode to.

    For whole tables: results leave the worker after each piece of texts, so
    it never holds those of a large batch. A null text reads as empty.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            first = 0
            for ids, bounds in _encoded(vocabulary, batch.column("text")):
                data, lengths = vocabulary.value.decode(ids)
                ends = np.append(0, np.cumsum(lengths))[bounds].astype(np.int32)
                texts = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), texts], schema.names)
                first += len(texts)
            tb.release_memory()
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(vocabulary, ids: Column) -> Column:
    """Bytes of the text that the ids stand for. Null ids give null."""
    @F.arrow_udf("binary")
    def texts(column: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(column), 256):
            part = column[i:i + 256]
            data, lengths = vocabulary.value.decode(part.flatten().to_numpy())
            ends = np.append(0, np.cumsum(lengths))
            sizes = np.array([len(x) if x.is_valid else 0 for x in part], np.int64)
            bounds = ends[np.append(0, np.cumsum(sizes))].tolist()
            whole = data.tobytes()
            out += [whole[a:b] if x.is_valid else None for x, a, b in zip(part, bounds, bounds[1:])]
        return pa.array(out, pa.binary())
    return texts(ids)
