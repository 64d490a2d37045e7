"""Phrase collocation mining by direct-address tiling.

Frequent words are numbered by frequency. The neighbours in a text then are
pairs of small numbers, a cell in a large square that is cut into tiles. Where
a tile holds many pairs, as among the commonest words, they are counted by
direct address with a dense bincount. Pairs in sparse tiles are sorted and
counted as coordinates. Frequent pairs are numbered in turn, and pairs of such
a number and a word are phrases of one more word, and so on.

Tasks count what they hold and Spark adds the counts up, so a very frequent
phrase costs one row for each task. Only the ``NUMBERED`` most frequent words
and phrases of each length get a number, which bounds what tasks must know;
all others are named by a hash and counted just as exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm import textbytes as tb
from lotledger.session import materialize

LEAST_COUNT, LONGEST, BEST = 30, 4, 2000
#: A candidate goes if a longer one that holds it has at least this share, in hundredths, of its occurrences.
HELD_PERCENT = 80
UNKNOWN = "und"
NUMBERED = 1 << 20
TILE_BITS = 10
#: Pairs of one tile from which on it is counted densely.
DENSE_PAIRS = 1 << 16
#: Pairs that a task gathers before it counts them.
GATHERED_PAIRS = 1 << 21
#: No phrase: a text ends or an infrequent word stands there.
NONE = -1

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x09, 0x20]] = True


@dataclass(frozen=True)
class Numbers:
    """Numbers of the most frequent keys: sorted keys, the number of each, and whether no other key is frequent."""
    keys: np.ndarray
    numbers: np.ndarray
    complete: bool

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys have a number, and the numbers."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.numbers[at]


def _hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of a phrase without a number: negative, and never NONE."""
    mixed = tb.mix(tb.mix(left.astype(np.uint64)) + right.astype(np.uint64))
    return -2 - (mixed >> np.uint64(2)).astype(np.int64)


def word_names(numbers: Numbers, keys: np.ndarray) -> np.ndarray:
    """Number of each word (by its hash), its hashed name, or NONE if it is infrequent."""
    known, number = numbers.find(keys)
    return np.where(known, number, NONE if numbers.complete else _hashed(keys, keys))


def phrase_names(numbers: Numbers, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of phrases from those of the phrase before the last word and of that word."""
    plain = (left >= 0) & (right >= 0)
    known, number = numbers.find(np.where(plain, left << 32 | right, -1))
    other = NONE if numbers.complete else _hashed(left, right)
    return np.where((left == NONE) | (right == NONE), NONE, np.where(known & plain, number, other))


def count_pairs(left: np.ndarray, right: np.ndarray):
    """Distinct pairs and how often each occurs, tile by tile."""
    plain = (left >= 0) & (right >= 0)
    found = []
    if not plain.all():
        a, b = left[~plain], right[~plain]
        _, first, n = np.unique(_hashed(a, b), return_index=True, return_counts=True)
        found.append((a[first], b[first], n))
        left, right = left[plain], right[plain]
    side = NUMBERED >> TILE_BITS
    tile = (left >> TILE_BITS) * side + (right >> TILE_BITS)
    dense = np.bincount(tile, minlength=1) >= DENSE_PAIRS
    inside = dense[tile] if len(tile) else np.zeros(0, bool)
    keys, n = np.unique((left << 32 | right)[~inside], return_counts=True)
    found.append((keys >> 32, keys & 0xFFFFFFFF, n))
    mask = (1 << TILE_BITS) - 1
    for one in np.flatnonzero(dense).tolist():
        own = tile == one
        cells = np.bincount((left[own] & mask) << TILE_BITS | (right[own] & mask))
        at = np.flatnonzero(cells)
        found.append(((one // side << TILE_BITS) + (at >> TILE_BITS), (one % side << TILE_BITS) + (at & mask), cells[at]))
    return [np.concatenate(x) for x in zip(*found)]


def _words(batch: pa.RecordBatch):
    """Per piece of the batch: rows, bytes, word starts and ends, hashes by language, and what follows in one piece."""
    langs = batch.column("lang").dictionary_encode()
    names = langs.dictionary.to_pylist()
    salts = np.array([tb.word_hashes(np.frombuffer(x, np.uint8), np.array([0]), np.array([len(x)]))[0]
                      for x in (f"{name} ".encode() for name in names)], np.uint64)
    code = langs.indices.to_numpy()
    for row, offsets, data in tb.text_chunks(batch.column("text")):
        data = tb.LOWER[data]
        starts, ends, bounds = tb.words(data, offsets, _BETWEEN)
        own = code[row + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))]
        hashes = tb.mix(tb.word_hashes(data, starts, ends) + salts[own]) if len(starts) else np.zeros(0, np.uint64)
        breaks = np.append(0, np.cumsum(_BREAKS[data], dtype=np.int64))
        joined = np.zeros(len(starts), bool)
        joined[:-1] = breaks[starts[1:]] == breaks[ends[:-1]]
        last = bounds[1:] - 1
        joined[last[last >= 0]] = False
        yield names, own, data, starts, ends, hashes, joined


WORDS = "lang string, word string, key long, n long"


def _count_words(batches):
    """Occurrences of each word, and of all words of a language with a null word."""
    for batch in batches:
        for names, lang, data, starts, ends, hashes, _ in _words(batch):
            _, first, n = np.unique(hashes, return_index=True, return_counts=True)
            sizes = ends[first] - starts[first]
            text = pa.py_buffer(np.ascontiguousarray(data[tb.ranges(starts[first], sizes)]))
            offsets = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32))
            words = pa.Array.from_buffers(pa.string(), len(first), [None, offsets, text])
            total = np.bincount(lang, minlength=len(names))
            labels = pa.array(names, pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([labels.take(pa.array(lang[first])), labels]),
                pa.concat_arrays([words, pa.nulls(len(names), pa.string())]),
                pa.array(np.append(hashes[first].view(np.int64), np.zeros(len(names), np.int64))),
                pa.array(np.append(n, total).astype(np.int64))], ["lang", "word", "key", "n"])
        tb.release_memory()


PAIRS = "first long, last long, n long"


def _count_phrases(levels):
    """Occurrences of phrases of one more word than the longest that ``levels`` number."""
    def counted(gathered):
        left, right, n = count_pairs(*(np.concatenate(x) for x in zip(*gathered)))
        return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(n.astype(np.int64))], ["first", "last", "n"])

    def run(batches):
        words, *longer = [level.value for level in levels]
        gathered, held = [], 0
        for batch in batches:
            for *_, hashes, joined in _words(batch):
                own = word_names(words, hashes)
                phrase, after = own, joined
                for numbers in longer:
                    following = np.append(own[1:], NONE)
                    phrase = phrase_names(numbers, phrase, np.where(after, following, NONE))
                    own, after = np.append(own[1:], NONE), np.append(after[1:], False)
                # The phrase from the next word on must be frequent too.
                last = np.append(own[1:], NONE)
                good = after & (phrase != NONE) & (np.append(phrase[1:], NONE) != NONE) & (last != NONE)
                gathered.append((phrase[good], last[good]))
                held += int(good.sum())
                if held > GATHERED_PAIRS:
                    yield counted(gathered)
                    gathered, held = [], 0
            tb.release_memory()
        if held:
            yield counted(gathered)
    return run


def _numbers(spark: SparkSession, frequent: DataFrame, *key: str):
    """Broadcast numbers of the most frequent rows; at most NUMBERED of them pass through here."""
    n = frequent.count()
    rows = frequent if n <= NUMBERED else frequent.orderBy(F.desc("n"), *key).limit(NUMBERED)
    table = rows.select("n", *key).toArrow()
    columns = [table.column(name).to_numpy() for name in key]
    keys = columns[0].view(np.uint64) if len(key) == 1 else columns[0] << 32 | columns[1]
    plain = np.ones(len(keys), bool) if len(key) == 1 else (columns[0] >= 0) & (columns[1] >= 0)
    keys, order = keys[plain], np.lexsort((keys[plain], -table.column("n").to_numpy()[plain]))
    by_key = np.argsort(keys[order])
    return spark.sparkContext.broadcast(Numbers(keys[order][by_key], by_key, n <= NUMBERED and bool(plain.all())))


def _named(level):
    def run(batches):
        for batch in batches:
            key = [batch.column(i).to_numpy() for i in range(batch.num_columns - 1)]
            names = word_names(level.value, key[0].view(np.uint64)) if len(key) == 1 else phrase_names(level.value, *key)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names)], [*batch.schema.names, "name"])
    return run


def frequent_phrases(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all frequent words and phrases, and (lang, n) with the number of words."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counts = materialize(spark, docs.mapInArrow(_count_words, WORDS).groupBy("lang", "word").agg(
        F.max("key").alias("key"), F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= LEAST_COUNT)),
        "word-counts")
    frequent = counts.where("word is not null")
    levels = [_numbers(spark, frequent, "key")]
    words = materialize(spark, frequent.join(frequent.select("key", "n").mapInArrow(
        _named(levels[0]), "key long, n long, name long").select("key", "name"), "key").select(
        "name", "lang", F.col("word").alias("phrase"), "n"), "frequent-words")
    found, before = [words], words
    for _ in range(2, LONGEST + 1):
        pairs = materialize(spark, docs.mapInArrow(_count_phrases(levels), PAIRS).groupBy("first", "last").agg(
            F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "frequent-pairs")
        levels.append(_numbers(spark, pairs, "first", "last"))
        named = pairs.mapInArrow(_named(levels[-1]), PAIRS + ", name long")
        before = materialize(spark, named.join(before.select(F.col("name").alias("first"), "lang", "phrase"), "first").join(
            words.select(F.col("name").alias("last"), F.col("phrase").alias("word")), "last").select(
            "name", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n"), "frequent-phrases")
        found.append(before)
    every = found[0]
    for level in found[1:]:
        every = every.union(level)
    return every.select("lang", "phrase", "n"), counts.where("word is null").select("lang", "n")


def _part(words, first, size):
    return F.array_join(F.slice(words, first, size), " ")


def collocations(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The best phrases of two to four words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has lang (null: ``und``) and text (null: empty). Words are split by
    spaces and tabs after A-Z are lower-cased; phrases do not cross line breaks
    or any of ``.,;:!?``. ``a`` counts the phrase, ``l`` and ``r`` its parts at
    the cut that scores lowest, ``n`` all words of the language. The score is
    2,000,000 times a / (l + r), rounded down. Phrases that mostly occur within
    a longer one are left out. Ties go to the more frequent phrase, then by
    bytes. Repeated rows count as often as they occur.
    """
    phrases, totals = frequent_phrases(spark, docs)
    words = F.split("phrase", " ")
    candidates = phrases.withColumn("words", words).where(F.size("words") > 1)
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, F.size("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = "cast(cast(a as decimal(19,0)) * 2000000 as decimal(38,0)) div (cast(l as decimal(19,0)) + r)"
    scored = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda first: _part(F.col("words"), first, size))))
    holders = candidates.where(F.size("words") > 2).select("lang", "n", F.explode(inner).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("n").alias("longer"))
    held = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * HELD_PERCENT
    kept = scored.join(holders, ["lang", "phrase"], "left").where(~F.coalesce(held, F.lit(False)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", place).where(F.col("rank") <= BEST)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
