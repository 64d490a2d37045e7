"""Language identification by cross-parsing against suffix automata.

A suffix automaton of sample text reads every substring of it. A document is
parsed greedily into the longest phrases that a language's sample contains.
The language that needs the fewest phrases wins; counts are normalised by the
logarithm of the sample's size, since a larger sample holds longer phrases.

Texts are parsed in blocks of ``BLOCK_BYTES``, many blocks side by side. A
phrase ends with its block, in every language alike.

The samples are bounded: ``SAMPLE_TEXTS`` texts of each language, the ones
with the smallest hash of their id. Of a long one, ``PIECES`` pieces from all
over the text are taken, so that a notice that all texts share says little.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm import textbytes as tb
from lotledger.llm.suffix_automaton import SuffixAutomaton

SAMPLE_TEXTS = 100
PIECES, PIECE_CHARS = 5, 60
BLOCK_BYTES = 256
UNKNOWN = "und"

_FOLD = tb.LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Per language: transitions by state and symbol (-1: none) and the weight of a phrase."""
    languages: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    weights: list[float]


def _folded(text: str) -> np.ndarray:
    return _FOLD[np.frombuffer(text.encode(), np.uint8)]


def build_language_model(samples: dict[str, list[str]]) -> LanguageModel:
    """Automata of the texts of each language."""
    texts = {name: [_folded(t) for t in own if t] for name, own in sorted(samples.items())}
    texts = {name: own for name, own in texts.items() if own}
    seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *(t for own in texts.values() for t in own)]))
    symbols = np.full(256, len(seen), np.int64)  # the last symbol is in no sample
    symbols[seen] = np.arange(len(seen))
    tables, weights = [], []
    for own in texts.values():
        automaton = SuffixAutomaton()
        for text in own:
            automaton.add(symbols[text].tolist())
        table = np.full((len(automaton.next), len(seen) + 1), -1, np.int32)
        for state, following in enumerate(automaton.next):
            table[state, list(following)] = list(following.values())
        tables.append(table)
        weights.append(float(np.log2(sum(map(len, own)) + 2)))
    return LanguageModel(list(texts), symbols, tables, weights)


def sample_pieces(text: Column) -> Column:
    """A short text whole; of a longer one, pieces spread evenly from its start to its end."""
    step = (F.length(text) - PIECE_CHARS) / (PIECES - 1)
    spread = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(
        text, F.floor(i * step).cast("int") + 1, F.lit(PIECE_CHARS)))
    return F.when(F.length(text) <= PIECES * PIECE_CHARS, F.array(text)).otherwise(spread)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit on documents (doc_id, text, lang); rows without text or language are passed over."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS))
    samples: dict[str, list[str]] = {}
    for row in (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("lang", sample_pieces(F.col("text")).alias("pieces")).collect()):
        samples.setdefault(row.lang, []).extend(row.pieces)
    return build_language_model({name: sorted(texts) for name, texts in samples.items()})


def phrase_counts(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases that each language needs for each text."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK_BYTES)
    doc = np.repeat(np.arange(len(sizes)), blocks)
    starts = offsets[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK_BYTES
    lengths = np.minimum(offsets[doc + 1] - starts, BLOCK_BYTES)
    order = np.argsort(-lengths, kind="stable")
    doc, starts, lengths = doc[order], starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(BLOCK_BYTES), "left")
    symbols = model.symbols[_FOLD[data]]
    out = np.zeros((len(model.languages), len(sizes)))
    for k, table in enumerate(model.tables):
        width, flat, first = table.shape[1], table.reshape(-1), np.maximum(table[0], 0)
        state, phrases = np.zeros(len(doc), np.int32), np.zeros(len(doc), np.int32)
        for step, n in enumerate(active.tolist()):
            if not n:
                break
            symbol = symbols[starts[:n] + step]
            after = flat[state[:n].astype(np.int64) * width + symbol]
            ended = after < 0
            phrases[:n] += ended
            state[:n] = np.where(ended, first[symbol], after)
        out[k] = np.bincount(doc, phrases + 1, len(sizes)) * model.weights[k]
    return out


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred and score of every whole text.

    The score is the share by which the winner's normalised count is below
    the runner-up's (1 if only one language is known). Texts that are null or
    have no letter are ``und`` with score 0. Ties go to the first name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        model, names, scores = shared.value, [], []
        for _, offsets, data in tb.text_chunks(column, 4 * tb.CHUNK_BYTES):
            if not model.languages:
                names += [UNKNOWN] * (len(offsets) - 1)
                scores.append(np.zeros(len(offsets) - 1))
                continue
            counts = phrase_counts(model, data, offsets)
            best = counts.argmin(0)
            names += [model.languages[k] for k in best.tolist()]
            ordered = np.sort(counts, 0)
            scores.append(1 - ordered[0] / np.maximum(ordered[1], 1e-9) if len(ordered) > 1
                          else np.ones(len(best)))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)
