"""Removal of passages that recur anywhere in the corpus, with Aho-Corasick automata.

A passage is a run of 35 consecutive words that also starts somewhere else.

1. Each passage is named by the least hash among the 12-word phrases in it.
   Phrases that name passages in two places are recurring phrases.
2. Each shard of documents compiles the recurring phrases that it holds into
   one Aho-Corasick automaton and streams its documents through it, word by
   word. Only passages around an occurrence can recur.
3. These passages are counted over all shards, and the words under those that
   occur twice are removed.

The automata are as many as the shards, and each is bounded by its shard's
text, so the work grows in proportion to the corpus.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotledger.llm import shards as sh
from lotledger.llm import textbytes as tb

PASSAGE_WORDS = 35
PHRASE_WORDS = 12


def _word_chunks(packs: pa.ChunkedArray):
    """Per piece of documents: batch, first row, bytes, word starts, ends, hashes and ranges."""
    for batch in sh.unpack(packs):
        for row, offsets, data in tb.text_chunks(batch.column("text")):
            starts, ends, bounds = tb.words(data, offsets, tb.SPACE)
            yield batch, row, data, starts, ends, tb.word_hashes(data, starts, ends), bounds


def _phrase_keys(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        keys = [np.zeros(0, np.uint64)]
        for *_, hashes, bounds in _word_chunks(table.column("pack")):
            phrases = tb.fixed_hash(tb.prefix_hash(hashes), PHRASE_WORDS)
            keys.append(sh.anchor_hashes(phrases, bounds, PHRASE_WORDS, PASSAGE_WORDS))
        return sh.key_rows(table.column("shard")[0].as_py(), np.concatenate(keys), buckets)
    return run


def _as_text(hashes: np.ndarray) -> str:
    """One character for each word."""
    return (0x10000 + (hashes >> np.uint64(44)).astype("<u4")).astype("<u4").tobytes().decode("utf-32-le")


def compile_phrases(chunks, names: np.ndarray) -> ahocorasick.Automaton:
    """Automaton of the phrases in these word hashes whose names are given."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for hashes in chunks:
        phrases = tb.fixed_hash(tb.prefix_hash(hashes), PHRASE_WORDS)
        places = np.flatnonzero(sh.held_in(phrases, names))
        text = _as_text(hashes)
        for place in places[np.unique(phrases[places], return_index=True)[1]].tolist():
            automaton.add_word(text[place:place + PHRASE_WORDS])
    automaton.make_automaton()
    return automaton


def _around_phrases(automaton: ahocorasick.Automaton, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First words of all passages, each within one text, that hold an occurrence of a phrase."""
    text = _as_text(hashes)
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64) + 1
    if not len(ends):
        return ends
    doc = np.searchsorted(bounds, ends - 1, "right") - 1
    low = np.maximum(ends - PASSAGE_WORDS, bounds[doc])
    high = np.minimum(ends - PHRASE_WORDS, bounds[doc + 1] - PASSAGE_WORDS) + 1
    some = (low < high) & (ends - PHRASE_WORDS >= bounds[doc])
    change = np.bincount(low[some], minlength=len(hashes) + 1) - np.bincount(high[some], minlength=len(hashes) + 1)
    return np.flatnonzero(np.cumsum(change) > 0)


def _passage_keys(buckets: int):
    def run(packs: pa.Table, names: pa.Table) -> pa.Table:
        names, found = sh.gathered_keys(names.column("keys")), [np.zeros(0, np.uint64)]
        if packs.num_rows and len(names):
            automaton = compile_phrases((c[5] for c in _word_chunks(packs.column("pack"))), names)
            for *_, hashes, bounds in _word_chunks(packs.column("pack")) if len(automaton) else ():
                at = _around_phrases(automaton, hashes, bounds)
                found.append(tb.fixed_hash(tb.prefix_hash(hashes), PASSAGE_WORDS)[at])
        shard = packs.column("shard")[0].as_py() if packs.num_rows else 0
        return sh.key_rows(shard, np.concatenate(found), buckets, width=8)
    return run


REMOVED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("kept", T.StringType())])


def _cut_shard(column: str):
    def run(packs: pa.Table, passages: pa.Table) -> pa.Table:
        passages, out = sh.gathered_keys(passages.column("keys"), width=8), {}
        for batch, _, data, starts, ends, hashes, bounds in _word_chunks(packs.column("pack")):
            keys = tb.fixed_hash(tb.prefix_hash(hashes), PASSAGE_WORDS)
            change = np.zeros(len(hashes) + 1, np.int64)
            left = np.repeat(bounds[1:], np.diff(bounds))[:len(keys)] - np.arange(len(keys))
            hit = np.flatnonzero(sh.held_in(keys, passages, width=8) & (left >= PASSAGE_WORDS))
            change[hit] += 1
            np.add.at(change, hit + PASSAGE_WORDS, -1)
            kept = np.cumsum(change[:-1]) == 0
            # Kept words, each with one space after it.
            sizes = np.where(kept, ends - starts + 1, 0)
            spaced = np.append(data, np.uint8(0x20))
            joined = spaced[tb.ranges(starts[kept], sizes[kept])]
            places = np.append(0, np.cumsum(sizes))
            joined[places[1:][kept] - 1] = 0x20
            whole, cuts = joined.tobytes(), places[bounds].tolist()
            removed = np.diff(np.append(0, np.cumsum(~kept))[bounds])
            rows = out.setdefault(id(batch), (batch, [], [], []))
            rows[1].append(np.diff(bounds))
            rows[2].append(removed)
            rows[3].extend(whole[a:max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:]))
        tables = []
        for batch, n_words, n_removed, kept in out.values():
            removed = pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed)),
                                                  pa.array(kept, pa.string())], REMOVED.names)
            at = batch.schema.get_field_index("text")
            tables.append(pa.Table.from_batches([batch]).remove_column(at).append_column(column, removed))
        return pa.concat_tables(tables)
    return run


def remove_recurring_passages(spark: SparkSession, docs: DataFrame, column: str = "removed") -> DataFrame:
    """``docs`` with a struct ``column`` in place of the text: recurring passages were cut out.

    Needs doc_id and text; other columns pass through, one named ``column`` is
    replaced. The struct has ``n_words``, ``n_removed`` and the ``kept`` words
    joined by single spaces. Words are separated by ASCII white space and
    compared unchanged. A null text has no words. Every copy of a passage is
    removed, the first one too.
    """
    if column in docs.columns:
        docs = docs.drop(column)
    shards = sh.shard_count(docs)
    packs = sh.pack_documents(docs.select("doc_id", "text"), shards)
    names = sh.repeated_keys(packs.groupBy("shard").applyInArrow(_phrase_keys(shards), sh.KEY_ROWS))
    passages = sh.repeated_keys(packs.groupBy("shard").cogroup(names.groupBy("shard"))
                                .applyInArrow(_passage_keys(shards), sh.KEY_ROWS), width=8)
    schema = T.StructType([f for f in docs.schema if f.name != "text"] + [T.StructField(column, REMOVED)])
    return (sh.pack_documents(docs, shards).groupBy("shard").cogroup(passages.groupBy("shard"))
            .applyInArrow(_cut_shard(column), schema))
