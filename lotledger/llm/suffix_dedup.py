"""Removal of text that an earlier document already has, by suffix sorting.

Every 50-byte string of a document that also starts in a document with a
smaller id is removed. Strings are judged on the input.

1. Each string is named by the least hash among the 16-byte grams in it, so
   equal strings have equal names wherever they lie. Neighbouring strings
   mostly share a name. Names that occur only once are dropped.
2. The text under a repeated name goes to the bucket of that name, once for
   each shard of documents that has it, with the smallest document id there.
3. Each bucket sorts the suffixes of its texts by external induced sorting,
   with common prefixes. Neighbours that share 50 bytes form one group, which
   gives the smallest document id of each string.
4. These go back to the shards, where the documents are cut.

A name can have any amount of different text, such as a short line that many
documents hold between other words. Beyond a bound its strings are dealt out
one by one, by their own hashes, so no bucket grows with such a name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotledger.llm import shards as sh
from lotledger.llm import textbytes as tb
from lotledger.llm.induced_sort import suffix_order
from lotledger.session import materialize

REPEAT_BYTES = 50
GRAM_BYTES = 16
#: A passage is no longer than this, unless the gram that names it repeats there.
PASSAGE_BYTES = 2 * REPEAT_BYTES - GRAM_BYTES
#: Bytes of passages under one name, from all shards, beyond which its strings are dealt one by one.
NAME_BYTES = 1 << 20
#: About as many bytes of a bucket are sorted at once.
SORTED_BYTES = 1 << 21
#: Stands between the passages of a bucket; the bytes of their texts are moved above it.
SEPARATOR = 1
#: Rows without an id come after all others.
_LAST = np.iinfo(np.int64).max


def _runs(data: np.ndarray, offsets: np.ndarray):
    prefix = tb.prefix_hash(data)
    return prefix, *sh.anchored_runs(tb.fixed_hash(prefix, GRAM_BYTES), offsets, GRAM_BYTES, REPEAT_BYTES)


NAME_ROWS = sh.KEY_ROWS + ", sizes binary"


def _long_names(keys: np.ndarray, text_hash: np.ndarray, lengths: np.ndarray):
    """Names with more text than two plain passages, and the bytes of their different passages."""
    keys = keys >> np.uint64(24) << np.uint64(24)
    order = np.lexsort((text_hash, keys))
    keys, text_hash, lengths = keys[order], text_hash[order], lengths[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text_hash[1:] != text_hash[:-1])])
    sizes = np.add.reduceat(np.where(new, lengths, 0), starts)
    long = sizes > 2 * PASSAGE_BYTES
    return keys[starts[long]], sizes[long].astype(np.uint64)


def _shard_keys(buckets: int):
    @tb.memory_released
    def run(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in sh.unpack(table.column("pack")):
            for _, offsets, data in tb.text_chunks(batch.column("text")):
                prefix, starts, counts, keys, _ = _runs(data, offsets)
                lengths = counts + REPEAT_BYTES - 1
                found.append((keys, tb.range_hash(prefix, starts, starts + lengths), lengths))
        keys, text_hash, lengths = (np.concatenate(x) for x in zip(*found))
        rows = sh.key_rows(table.column("shard")[0].as_py(), keys, buckets)
        names, sizes = _long_names(keys, text_hash, lengths) if len(keys) else (keys, keys)
        bucket = sh.key_buckets(names, buckets)
        order = np.argsort(bucket, kind="stable")
        own = rows.column("bucket").to_numpy()
        low, high = (np.searchsorted(bucket[order], own, side) for side in ("left", "right"))
        packed = [np.stack([names[part], sizes[part]]).tobytes() for a, b in zip(low, high) for part in [order[a:b]]]
        return rows.append_column("sizes", pa.array(packed, pa.binary()))
    return run


def _repeated_names(limit: int):
    """The repeated names of a bucket that each shard has, and which have passages of more than ``limit`` bytes."""
    def run(table: pa.Table) -> pa.Table:
        parts = [sh.long_keys(k.as_py(), 5) for k in table.column("keys")]
        ordered = np.sort(np.concatenate(parts))
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        times = np.diff(np.append(starts, len(ordered)))
        starts, times = starts[times > 1], times[times > 1]
        names, total = ordered[starts], PASSAGE_BYTES * times
        long, sizes = np.concatenate([np.frombuffer(x.as_py(), np.uint64).reshape(2, -1) for x in table.column("sizes")], 1)
        known = sh.held_in(long, names)
        np.add.at(total, np.searchsorted(names, long[known]), sizes[known].astype(np.int64))
        return pa.table({"shard": table.column("shard"), "keys": sh.held_keys(parts, names),
                         "crowded": sh.held_keys(parts, names[total > limit])})
    return run


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("doc_id").cast(pa.int64()), _LAST).to_numpy()


PASSAGES = "bucket int, shard int, passages binary"


def _pack_passages(doc_id: np.ndarray, many: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> bytes:
    head = np.array([len(doc_id)], np.int64)
    return zstandard.compress(b"".join(x.tobytes() for x in (head, doc_id, lengths.astype(np.int32), many, data)))


def _unpack_passages(packed: bytes):
    raw = zstandard.decompress(packed)
    n = int(np.frombuffer(raw, np.int64, 1)[0])
    return (np.frombuffer(raw, np.int64, n, 8), np.frombuffer(raw, bool, n, 8 + 12 * n),
            np.frombuffer(raw, np.int32, n, 8 + 8 * n).astype(np.int64), np.frombuffer(raw, np.uint8, offset=8 + 13 * n))


def _first_of_each(text_hash: np.ndarray, doc_id: np.ndarray):
    """Places of the smallest document id of each hash, and whether the hash is there more often."""
    order = np.lexsort((doc_id, text_hash))
    starts = np.flatnonzero(np.concatenate([[True], text_hash[order[1:]] != text_hash[order[:-1]]]))
    return order[starts], np.diff(np.append(starts, len(order))) > 1


def _packed_rows(shard: int, bucket: np.ndarray, pack) -> pa.Table:
    """One row for each bucket, with what ``pack`` makes of its places."""
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    packed = [pack(order[a:b]) for a, b in zip(bounds, bounds[1:])]
    return pa.table([pa.array(bucket[order[bounds[:-1]]]), pa.array(np.full(len(packed), shard, np.int32)),
                     pa.array(packed, pa.binary())], schema=_arrow(PASSAGES))


def _shard_passages(buckets: int):
    """The distinct passages of a shard under repeated names, each with the smallest id that has it.

    Of crowded names, the distinct strings, in buckets of their own after the others.
    """
    @tb.memory_released
    def run(packs: pa.Table, names: pa.Table) -> pa.Table:
        crowded, names = sh.gathered_keys(names.column("crowded")), sh.gathered_keys(names.column("keys"))
        seen, strings, out = [], [], [_arrow(PASSAGES).empty_table()]
        for batch in sh.unpack(packs.column("pack")) if len(names) else ():
            ids = _ids(batch)
            for row, offsets, data in tb.text_chunks(batch.column("text")):
                prefix, starts, counts, keys, doc = _runs(data, offsets)
                single = sh.held_in(keys, crowded)
                known = np.flatnonzero(sh.held_in(keys, names) & ~single)
                if single.any():
                    text_hash = tb.fixed_hash(prefix, REPEAT_BYTES)[tb.ranges(starts[single], counts[single])]
                    doc_id = np.repeat(ids[row + doc[single]], counts[single])
                    new, many = _first_of_each(text_hash, doc_id)
                    strings.append((text_hash[new], doc_id[new], many))
                if len(known):
                    starts, lengths, doc_id = starts[known], counts[known] + REPEAT_BYTES - 1, ids[row + doc[known]]
                    text_hash = tb.range_hash(prefix, starts, starts + lengths)
                    new, many = _first_of_each(text_hash, doc_id)
                    seen.append((text_hash[new], doc_id[new], many, keys[known][new], lengths[new],
                                 data[tb.ranges(starts[new], lengths[new])]))
        shard = packs.column("shard")[0].as_py() if packs.num_rows else 0
        if seen:
            text_hash, doc_id, many, keys, lengths, data = (np.concatenate([s[i] for s in seen]) for i in range(6))
            new, again = _first_of_each(text_hash, doc_id)
            many[new] |= again
            starts = np.cumsum(lengths) - lengths
            out.append(_packed_rows(shard, sh.key_buckets(keys[new], buckets), lambda at: _pack_passages(
                doc_id[new[at]], many[new[at]], lengths[new[at]], data[tb.ranges(starts[new[at]], lengths[new[at]])])))
        if strings:
            hashes, first, several = (np.concatenate(x) for x in zip(*strings))
            one, again = _first_of_each(hashes, first)
            several[one] |= again
            bucket = (hashes[one] % np.uint64(buckets)).astype(np.int32) + np.int32(buckets)
            out.append(_packed_rows(shard, bucket, lambda at: b"".join(
                x[one[at]].tobytes() for x in (hashes, first, several))))
        return pa.concat_tables(out)
    return run


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(n, kinds[k]) for n, k in (part.split() for part in ddl.split(", "))])


EARLIER = "shard int, hash long, first int, n int, doc_id long"


def _earliest(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The smallest document id of every string of the passages, by sorting their suffixes."""
    text = np.full(int(lengths.sum()) + len(lengths), SEPARATOR, np.uint8)
    places = np.cumsum(lengths + 1) - lengths - 1
    text[tb.ranges(places, lengths)] = data[tb.ranges(starts, lengths)] + 2
    order, common = suffix_order(text, REPEAT_BYTES)
    passage = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)[order]
    # Neighbours that share a whole string are equal there.
    groups = np.flatnonzero(common < REPEAT_BYTES)
    holds = order + REPEAT_BYTES <= places[passage] + lengths[passage]
    owner = np.where(holds, least[passage], _LAST)
    earliest = np.empty(len(text), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(order))))
    return earliest[tb.ranges(places, lengths - REPEAT_BYTES + 1)]


def _earliest_strings(table: pa.Table) -> pa.Table:
    """The earliest document of every string that was dealt singly; ``first`` is -1."""
    packs = [p.as_py() for p in table.column("passages")]
    sizes = [len(p) // 17 for p in packs]
    hashes = np.concatenate([np.frombuffer(p, np.uint64, n) for p, n in zip(packs, sizes)])
    ids = np.concatenate([np.frombuffer(p, np.int64, n, 8 * n) for p, n in zip(packs, sizes)])
    many = np.concatenate([np.frombuffer(p, bool, n, 16 * n) for p, n in zip(packs, sizes)])
    order = np.lexsort((ids, hashes))
    starts = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]]))
    least = np.empty(len(ids), np.int64)
    least[order] = np.repeat(ids[order[starts]], np.diff(np.append(starts, len(order))))
    new = (least < ids) | many
    return pa.table({"shard": np.repeat(table.column("shard").to_numpy(), sizes)[new], "hash": hashes[new].view(np.int64),
                     "first": np.full(new.sum(), -1, np.int32), "n": np.ones(new.sum(), np.int32), "doc_id": least[new]})


def _earliest_of(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        return (earliest_in_bucket if table.column("bucket")[0].as_py() < buckets else _earliest_strings)(table)
    return run


def _passage_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Hash and name of every passage; they lie in a row in ``data`` and are read some at a time."""
    hashes, names = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), tb.CHUNK_BYTES)), len(starts)))
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        first, own, counts = starts[a:b] - starts[a], lengths[a:b], lengths[a:b] - GRAM_BYTES + 1
        prefix = tb.prefix_hash(data[starts[a]:starts[b - 1] + lengths[b - 1]])
        hashes[a:b] = tb.range_hash(prefix, first, first + own)
        names[a:b] = np.minimum.reduceat(tb.fixed_hash(prefix, GRAM_BYTES)[tb.ranges(first, counts)], np.cumsum(counts) - counts)
    return hashes, names


@tb.memory_released
def earliest_in_bucket(table: pa.Table) -> pa.Table:
    """The earliest document of every string, as runs within the passages of each shard."""
    parts = [_unpack_passages(p.as_py()) for p in table.column("passages")]
    ids, many, lengths, data = (np.concatenate(x) for x in zip(*parts))
    shard = np.repeat(table.column("shard").to_numpy(), [len(p[0]) for p in parts])
    del parts
    starts = np.cumsum(lengths) - lengths
    hashes, name = _passage_hashes(data, starts, lengths)
    hashes, one, back = np.unique(hashes, return_index=True, return_inverse=True)
    least = np.full(len(hashes), _LAST)
    np.minimum.at(least, back, ids)
    starts, lengths = starts[one], lengths[one]
    # A passage that is the only text under its name shares no string with others: nothing to sort.
    _, names, times = np.unique(name[one], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(times[names] > 1)
    counts = lengths - REPEAT_BYTES + 1
    firsts = np.cumsum(counts) - counts
    value = np.repeat(least, counts)
    parts = int(lengths[mixed].sum()) // SORTED_BYTES + 1
    for part in range(parts):  # all text under one name is in one part
        own = mixed[names[mixed] % parts == part]
        if len(own):
            value[tb.ranges(firsts[own], counts[own])] = _earliest(data, starts[own], lengths[own], least[own])
    # Runs of strings with one earliest document, within each passage.
    which = np.repeat(np.arange(len(counts)), counts)
    edge = np.flatnonzero(np.concatenate([[True], (which[1:] != which[:-1]) | (value[1:] != value[:-1])]))
    n = np.diff(np.append(edge, len(which)))
    which, value, first = which[edge], value[edge], edge - firsts[which[edge]]
    # A shard gets the runs that may concern it: of documents before its own, or if several of its own have them.
    by_passage = np.argsort(back, kind="stable")
    held = np.searchsorted(back[by_passage], np.arange(len(hashes) + 1))
    times = np.diff(held)[which]
    row = by_passage[tb.ranges(held[which], times)]
    run = np.repeat(np.arange(len(which)), times)
    new = (value[run] < ids[row]) | many[row]
    row, run = row[new], run[new]
    return pa.table({"shard": shard[row], "hash": hashes[back[row]].view(np.int64),
                     "first": pa.array(first[run], pa.int32()), "n": pa.array(n[run], pa.int32()),
                     "doc_id": pa.array(value[run], pa.int64())})


def _removed(kept: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("spans", T.ArrayType(T.LongType())),
                         T.StructField("kept", kept)])


def _single_places(prefix, offsets, ids, strings):
    """Where strings start that were dealt singly and that an earlier document has."""
    hashes, bits = tb.fixed_hash(prefix, REPEAT_BYTES), np.uint64(40)
    maybe = np.zeros(1 << 24, bool)
    maybe[strings["hash"] >> bits] = True
    at = np.flatnonzero(maybe[hashes >> bits])
    row = np.minimum(np.searchsorted(strings["hash"], hashes[at]), len(strings["hash"]) - 1)
    doc = np.searchsorted(offsets, at, "right") - 1
    return at[(strings["hash"][row] == hashes[at]) & (at + REPEAT_BYTES <= offsets[doc + 1])
              & (strings["doc_id"][row] < ids[doc])]


def _covered(data, offsets, ids, hashes, earlier, strings):
    """Which bytes lie in a string that an earlier document has."""
    prefix, starts, counts, _, doc = _runs(data, offsets)
    text_hash = tb.range_hash(prefix, starts, starts + counts + REPEAT_BYTES - 1).view(np.int64)
    low, high = np.searchsorted(hashes, text_hash), np.searchsorted(hashes, text_hash, "right")
    run, row = np.repeat(np.arange(len(starts)), high - low), tb.ranges(low, high - low)
    before = earlier["doc_id"][row] < ids[doc[run]]
    run, row = run[before], row[before]
    begin = starts[run] + earlier["first"][row]
    change = np.bincount(begin, minlength=len(data) + 1)
    change -= np.bincount(begin + earlier["n"][row] + REPEAT_BYTES - 1, minlength=len(data) + 1)
    if len(strings["hash"]):
        at = _single_places(prefix, offsets, ids, strings)
        change += np.bincount(at, minlength=len(data) + 1) - np.bincount(at + REPEAT_BYTES, minlength=len(data) + 1)
    return np.cumsum(change[:-1]) > 0


def _cut_shard(column: str, as_text: bool):
    """Cut the documents of a shard by what the buckets found."""
    @tb.memory_released
    def run(packs: pa.Table, earlier: pa.Table) -> pa.Table:
        earlier = {name: earlier.column(name).to_numpy() for name in ("hash", "first", "n", "doc_id")}
        single = earlier["first"] < 0
        strings = {"hash": earlier["hash"][single].view(np.uint64), "doc_id": earlier["doc_id"][single]}
        earlier = {name: values[~single] for name, values in earlier.items()}
        earlier, strings = ({name: values[order] for name, values in part.items()}
                            for part in (earlier, strings) for order in [np.argsort(part["hash"])])
        out = []
        for batch in sh.unpack(packs.column("pack")):
            ids, sizes, spans, kept = _ids(batch), [], [], []
            for row, offsets, data in tb.text_chunks(batch.column("text")):
                gone = _covered(data, offsets, ids[row:], earlier["hash"], earlier, strings)
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = gone[a:b]
                    sizes.append(b - a)
                    spans.append(np.flatnonzero(np.diff(own, prepend=False, append=False)))
                    left = data[a:b][~own].tobytes()
                    kept.append(left.decode("utf-8", "ignore") if as_text else left)
            removed = pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.string() if as_text else pa.binary())],
                ["n_bytes", "spans", "kept"])
            at = batch.schema.get_field_index("text")
            out.append(pa.Table.from_batches([batch]).remove_column(at).append_column(column, removed))
        return pa.concat_tables(out)
    return run


def named_passages(packs: DataFrame, shards: int) -> DataFrame:
    """What the shards hold under repeated names, by bucket."""
    names = (packs.groupBy("shard").applyInArrow(_shard_keys(shards), NAME_ROWS)
             .groupBy("bucket").applyInArrow(_repeated_names(NAME_BYTES), "shard int, keys binary, crowded binary"))
    return packs.groupBy("shard").cogroup(names.groupBy("shard")).applyInArrow(_shard_passages(shards), PASSAGES)


def remove_repeats(spark: SparkSession, docs: DataFrame, column: str = "removed", as_text: bool = False) -> DataFrame:
    """``docs`` with a struct ``column`` in place of the text: what repeats was cut out.

    Needs doc_id and text; other columns pass through, one named ``column``
    is replaced. The struct has ``n_bytes`` of the whole text, ``spans`` (start and
    end of each removed run in turn, in bytes) and the ``kept`` bytes; with
    ``as_text``, these are a string without the characters that a cut went
    through. A null text is empty. Rows without an id come after all others; rows that share
    an id take nothing from each other.
    """
    if column in docs.columns:
        docs = docs.drop(column)
    shards = sh.shard_count(docs)
    text_only = sh.pack_documents(docs.select("doc_id", "text"), shards)
    passages = named_passages(text_only, shards)
    earlier = materialize(spark, passages.groupBy("bucket").applyInArrow(_earliest_of(shards), EARLIER), "earlier-texts")
    schema = T.StructType([f for f in docs.schema if f.name != "text"] + [
        T.StructField(column, _removed(T.StringType() if as_text else T.BinaryType()))])
    return (sh.pack_documents(docs, shards).groupBy("shard").cogroup(earlier.groupBy("shard"))
            .applyInArrow(_cut_shard(column, as_text), schema))

