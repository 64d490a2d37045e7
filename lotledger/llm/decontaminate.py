"""Benchmark decontamination with a suffix automaton of the test items.

The items' words form one generalised suffix automaton. Document words stream
through it while the length of the longest match ending at each word is
tracked. Once a match is as long as a window, its last words are a passage of
a test item. Stretches in which too few neighbouring words ever stand side by
side in an item are skipped unread, since no window can lie in them.

Words are runs of ASCII letters and digits and of any non-ASCII characters,
with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.llm import textbytes as tb
from lotledger.llm.suffix_automaton import SuffixAutomaton
from lotledger.session import materialize

WINDOW_WORDS = 10
#: Words of test items in one automaton. More items are matched in several passes.
AUTOMATON_WORDS = 1_000_000
_TABLE_BITS = 22

HITS = "struct<n_words:bigint,runs:array<bigint>,items:array<string>>"


class ItemAutomaton(SuffixAutomaton):
    """Suffix automaton over the word hashes of test items."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        super().__init__()
        self.window = window
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, dict[int, set[str]]] = {}
        items = [(name, hashes.tolist()) for name, hashes in items if len(hashes)]
        for _, hashes in items:
            self.add(hashes)
        for name, hashes in items:
            for _, state, matched in self.stream(hashes):
                if matched >= window:
                    self.items.setdefault(self._window_state(state), set()).add(name)
            if len(hashes) < window:
                self.whole.setdefault(state, {}).setdefault(len(hashes), set()).add(name)
        self.shortest = min([window, *(len(h) for _, h in items)])
        self.pairs, self.known = np.zeros(1 << _TABLE_BITS, bool), np.zeros(1 << _TABLE_BITS, bool)
        for _, hashes in items:
            hashes = np.array(hashes, np.uint64)
            self.known[_slot(hashes)] = True
            self.pairs[_slot(_pair(hashes))] = True

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def stream(self, hashes):
        """For each word: its number, the state, and the length of the longest match ending there."""
        nxt, link, length = self.next, self.link, self.length
        state = matched = 0
        for i, word in enumerate(hashes):
            while state and word not in nxt[state]:
                state = link[state]
                matched = length[state]
            if word in nxt[state]:
                state = nxt[state][word]
                matched += 1
            yield i, state, matched

    def passages(self, hashes):
        """(first word, end, items) of every window that occurs in the words."""
        for i, state, matched in self.stream(hashes):
            if matched >= self.window:
                yield i + 1 - self.window, i + 1, self.items[self._window_state(state)]
            while self.whole and state > 0:
                for size, names in self.whole.get(state, {}).items():
                    if size <= matched:
                        yield i + 1 - size, i + 1, names
                state = self.link[state]


def _pair(hashes: np.ndarray) -> np.ndarray:
    return tb.mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _stretches(automaton: ItemAutomaton, hashes: np.ndarray, bounds: np.ndarray):
    """Word ranges within one text that may hold a window."""
    if automaton.shortest < 2:
        linked, least = automaton.known[_slot(hashes)], 1
        cuts = bounds[1:-1]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        for start, end in zip(starts.tolist(), ends.tolist()):
            inner = cuts[(cuts > start) & (cuts < end)].tolist()
            yield from zip([start, *inner], [*inner, end])
        return
    linked, least = automaton.pairs[_slot(_pair(hashes))], automaton.shortest - 1
    cuts = bounds[(bounds > 0) & (bounds < len(hashes))]
    linked[cuts - 1] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    yield from zip(starts[long].tolist(), (ends[long] + 1).tolist())


def _merged(runs: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint runs as a flat list of starts and ends."""
    out: list[int] = []
    for start, end in sorted(runs):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _item_hashes(text: str | None) -> np.ndarray:
    for _, offsets, data in tb.text_chunks(pa.array([text or ""])):
        data = tb.LOWER[data]
        starts, ends, _ = tb.words(data, offsets, tb.NON_WORD)
        return tb.word_hashes(data, starts, ends)


def _matcher(shared):
    @F.arrow_udf(HITS)
    @tb.memory_released
    def match(text: pa.Array, before: pa.Array) -> pa.Array:
        automaton, before = shared.value, before.to_pylist()
        n_words, runs, items = [], [], []
        for first, offsets, data in tb.text_chunks(text):
            data = tb.LOWER[data]
            starts, ends, bounds = tb.words(data, offsets, tb.NON_WORD)
            hashes = tb.word_hashes(data, starts, ends)
            hits: dict[int, tuple[list, set]] = {}
            for start, end in _stretches(automaton, hashes, bounds) if len(hashes) else ():
                for a, b, names in automaton.passages(hashes[start:end].tolist()):
                    doc = int(np.searchsorted(bounds, start, "right")) - 1
                    found = hits.setdefault(doc, ([], set()))
                    found[0].append((int(start + a - bounds[doc]), int(start + b - bounds[doc])))
                    found[1].update(names)
            for i, n in enumerate(np.diff(bounds).tolist()):
                found, old = hits.get(i, ([], set())), before[first + i] or {"runs": [], "items": []}
                n_words.append(n)
                runs.append(_merged(found[0] + list(zip(old["runs"][::2], old["runs"][1::2]))))
                items.append(sorted(found[1] | set(old["items"])))
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(pa.int64())),
             pa.array(items, pa.list_(pa.string()))], ["n_words", "runs", "items"])
    # Otherwise a filter on the result would be pushed down with a second copy of the whole search.
    return match.asNondeterministic()


def _item_parts(items: DataFrame):
    """Hashed items in parts of at most AUTOMATON_WORDS words (or one longer item)."""
    part, held = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("name"), "text").toLocalIterator():
        hashes = _item_hashes(row.text)
        if part and held + len(hashes) > AUTOMATON_WORDS:
            yield part
            part, held = [], 0
        part.append((row.name or "", hashes))
        held += len(hashes)
    yield part


def match_items(spark: SparkSession, docs: DataFrame, items: DataFrame, column: str,
                window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with a struct ``column``: n_words, hit word runs and the matched items' ids.

    ``items`` has item_id and text. A window is ``window`` consecutive words
    of one item, or a whole shorter item. ``runs`` lists start and end word
    numbers in turn. A null text has no words. Items without words match
    nothing. A column of the same name is replaced. Items beyond the size of
    one automaton are matched in further passes over the documents.
    """
    docs = docs.withColumn(column, F.lit(None).cast(HITS))
    for i, part in enumerate(_item_parts(items)):
        if i:
            docs = materialize(spark, docs, "item-matches")
        match = _matcher(spark.sparkContext.broadcast(ItemAutomaton(part, window)))
        docs = docs.withColumn(column, match(F.col("text"), F.col(column)))
    return docs


@F.arrow_udf(T.StringType())
def _cut(text: pa.Array, runs: pa.Array) -> pa.Array:
    out, runs = text.to_pylist(), runs.to_pylist()
    for i, own in enumerate(runs):
        if own:
            data = np.frombuffer(out[i].encode(), np.uint8)
            starts, ends, _ = tb.words(tb.LOWER[data], np.array([0, len(data)]), tb.NON_WORD)
            kept, at = [], 0
            for a, b in zip(own[::2], own[1::2]):
                kept.append(data[at:starts[a]].tobytes())
                at = ends[b - 1]
            out[i] = b"".join([*kept, data[at:].tobytes()]).decode()
    return pa.array(out, pa.string())


def without_runs(text: Column, runs: Column) -> Column:
    """The text without the given word runs; text around them stays as it is."""
    return _cut(text, runs)


def hit_words(runs: Column) -> Column:
    """Number of words in the runs."""
    ends = F.aggregate(runs, F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).alias("sign")),
                       lambda s, x: F.struct((s["sum"] + s["sign"] * x).alias("sum"),
                                             (-s["sign"]).alias("sign")))
    return ends["sum"]


def decontaminate(spark: SparkSession, docs: DataFrame, items: DataFrame,
                  window: int = WINDOW_WORDS, max_coverage: float = 0.5) -> DataFrame:
    """Remove test passages from the texts; drop texts that are mostly test items.

    Every word run that windows of the items cover is cut out. A document in
    which they cover more than ``max_coverage`` of the words goes. Columns
    stay as they are, ``n_chars`` (if there) is recounted for changed texts.
    """
    columns, mark = docs.columns, "_item_hits"
    while mark in columns:
        mark += "_"
    out = match_items(spark, docs, items, mark, window)
    hits, covered = F.col(mark), hit_words(F.col(mark)["runs"])
    out = out.where(covered <= F.lit(max_coverage) * hits["n_words"])
    changed = F.size(hits["runs"]) > 0
    out = out.withColumn("text", F.when(changed, without_runs(F.col("text"), hits["runs"])).otherwise(F.col("text")))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return out.select(*columns)
