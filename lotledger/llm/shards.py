"""Dealing whole documents to shards, and finding keys that several places hold.

A shard is a set of documents small enough for one task. Documents travel
packed: all columns of a shard's rows as compressed Arrow data. What shards
say about their keys is gathered by key, so one very frequent key costs one
entry for each shard, never one for each occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm import textbytes as tb

SHARD_BYTES = 8 << 20


def shard_count(docs: DataFrame) -> int:
    """Shards for texts of this total size; grows with the input."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size // SHARD_BYTES) + 1


def pack_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Rows (shard, pack): all rows of ``docs``, dealt by the hash of their doc_id."""
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")

    def run(batches):
        for batch in batches:
            own, rows = batch.column("shard").to_numpy(), batch.column("row")
            table = pa.RecordBatch.from_struct_array(rows)
            order = np.argsort(own, kind="stable")
            bounds = np.flatnonzero(np.diff(own[order], prepend=-1, append=-1))
            packs = [pack(table.take(pa.array(order[a:b]))) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[order[bounds[:-1]]], pa.int32()), pa.array(packs, pa.binary())], ["shard", "pack"])
    return docs.select(shard.alias("shard"), F.struct(*docs.columns).alias("row")).mapInArrow(
        run, "shard int, pack binary")


def pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packs: pa.ChunkedArray):
    """The record batches in the packs."""
    for one in packs:
        if one.is_valid:
            with pa.ipc.open_stream(one.as_buffer()) as stream:
                yield from stream


def key_rows(shard: int, keys: np.ndarray, buckets: int, width: int = 5) -> pa.Table:
    """Rows (bucket, shard, keys): each distinct key once, or twice if it is there more often."""
    keys = np.sort(keys)
    again = np.concatenate([[False], keys[1:] == keys[:-1]]) if len(keys) else np.zeros(0, bool)
    third = again & np.concatenate([[False], again[:-1]]) if len(keys) else again
    keys = keys[~third]
    bucket = key_buckets(keys, buckets, width)
    order = np.argsort(bucket, kind="stable")
    keys, bucket = keys[order], bucket[order]
    bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    return pa.table({"bucket": pa.array(bucket[bounds[:-1]], pa.int32()),
                     "shard": pa.array(np.full(max(0, len(bounds) - 1), shard), pa.int32()),
                     "keys": pa.array([short_keys(keys[a:b], width).tobytes() for a, b in zip(bounds, bounds[1:])],
                                      pa.binary())})


def key_buckets(keys: np.ndarray, buckets: int, width: int = 5) -> np.ndarray:
    """The bucket of each key, by its first ``width`` bytes: what looks equal later is in one bucket."""
    return ((keys >> np.uint64(64 - 8 * width)) % np.uint64(buckets)).astype(np.int32)


def short_keys(keys: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` of the eight bytes of each key, highest first."""
    return np.ascontiguousarray(keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width])


def long_keys(data: bytes, width: int) -> np.ndarray:
    """Keys from their first bytes; the others are 0."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.reshape(-1).view(">u8").astype(np.uint64)


KEY_ROWS = "bucket int, shard int, keys binary"


def repeated_keys(rows: DataFrame, width: int = 5) -> DataFrame:
    """(shard, keys) of the keys that occur at least twice in all shards together.

    Keys of five bytes may rarely seem repeated when they are not, which will
    do to choose candidates. Eight bytes decide.
    """
    def run(table: pa.Table) -> pa.Table:
        parts = [long_keys(k.as_py(), width) for k in table.column("keys")]
        ordered = np.sort(np.concatenate(parts))
        repeated = tb.distinct(ordered[1:][ordered[1:] == ordered[:-1]])
        return pa.table({"shard": table.column("shard"), "keys": held_keys(parts, repeated, width)})
    return rows.groupBy("bucket").applyInArrow(run, "shard int, keys binary")


def held_keys(parts: list, ordered: np.ndarray, width: int = 5) -> pa.Array:
    """For each part, packed, which of the ordered distinct keys it has."""
    out = [tb.distinct(p[held_in(p, ordered, width)]) for p in parts]
    return pa.array([short_keys(k, width).tobytes() for k in out], pa.binary())


def held_in(keys: np.ndarray, ordered: np.ndarray, width: int = 5) -> np.ndarray:
    """Which keys (by their first bytes) are among the ordered distinct ones."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    keys = keys & np.uint64((1 << 64) - (1 << (64 - 8 * width)))
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return ordered[at] == keys


def gathered_keys(packs: pa.ChunkedArray, width: int = 5) -> np.ndarray:
    """The ordered distinct keys that ``repeated_keys`` returned to one shard."""
    return tb.distinct(np.concatenate([np.zeros(0, np.uint64), *(long_keys(k.as_py(), width) for k in packs if k.is_valid)]))


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == size else np.minimum(values[:span - size], values[size - span:])


def _window_least(hashes: np.ndarray, bounds: np.ndarray, gram: int, window: int):
    """Least gram hash of every window, which windows lie in one text, and where such stretches start and end."""
    least = least_in_windows(hashes, window - gram + 1)
    first, count = bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0)
    first, count = first[count > 0], count[count > 0]
    edge, steps = np.zeros(len(least) + 1, bool), np.zeros(len(least) + 1, np.int8)
    edge[first] = edge[first + count] = True
    np.add.at(steps, first, 1)
    np.add.at(steps, first + count, -1)
    return least, np.cumsum(steps, dtype=np.int8)[:-1] > 0, edge


def anchor_hashes(hashes: np.ndarray, bounds: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Hashes of all grams that are the least of some window, once for each place."""
    least, inside, _ = _window_least(hashes, bounds, gram, window)
    if not inside.any():
        return hashes[:0]
    span = window - gram
    over = ~np.concatenate([np.zeros(span, np.uint64), np.where(inside, least, 0).astype(np.uint64),
                            np.zeros(span, np.uint64)])
    highest = ~least_in_windows(over, span + 1)
    return hashes[:len(highest)][hashes[:len(highest)] == highest[:len(hashes)]]


def anchored_runs(hashes: np.ndarray, bounds: np.ndarray, gram: int, window: int):
    """Runs of neighbouring windows of one text that share their least gram hash.

    ``hashes`` are those of all runs of ``gram`` symbols, ``bounds`` the texts'
    ranges of symbols. Equal windows have equal least hashes, wherever they
    lie. Returns the runs' first windows, lengths, keys and text numbers.
    """
    least, inside, edge = _window_least(hashes, bounds, gram, window)
    edge[1:-1] |= least[1:] != least[:-1]
    edge[:1] = True
    starts = np.flatnonzero(edge[:-1])
    ends = np.append(starts[1:], len(least))
    keep = inside[starts] if len(starts) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    return starts, ends - starts, least[starts], np.searchsorted(bounds, starts, "right") - 1
