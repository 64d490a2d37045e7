"""Collocations against a plain count of all phrases, on texts made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from lotledger.llm import collocations as co

ROWS = "doc_id long, text string, lang string, n long"


def made_up(seed=3):
    rng = random.Random(seed)
    words = ["New", "york", "city", "of", "the", "a", "über", "x-1", "\x00", "deep", "blue", "sea"]

    def text():
        out = []
        for _ in range(rng.randrange(60)):
            out.append(rng.choice(["New York City", "the deep  blue sea", "deep blue", "a\ta a", *words]))
            out.append(rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n", "! "]))
        return "".join(out)
    rows = [(i, text(), rng.choice(["en", "en", "de", None]), 1) for i in range(150)]
    return rows + [(900, None, "en", 1), (901, "", "fr", 1), (902, " .\n", None, 1), (903, "a " * 4000, "und", 1)] + rows[:20]


def plainly(rows, least):
    counts = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for _, text, lang, _ in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = {}
    for lang, own in counts.items():
        rows = []
        for phrase, a in own.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = max((n for p, n in own.items() if len(p) > len(phrase) and n >= least and any(
                p[i:i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))), default=0)
            cuts = [(2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                    for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            if 100 * longer < 80 * a:
                rows.append((" ".join(phrase), a, left, right, totals[lang], score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out |= {(lang, i + 1): row for i, row in enumerate(rows)}
    return out


@pytest.mark.parametrize("numbered", [1 << 20, 6])
def test_collocations(spark, monkeypatch, numbered):
    """With few numbers, most words and phrases go by hashed names; the result is the same."""
    monkeypatch.setattr(co, "NUMBERED", numbered)
    rows = made_up()
    docs = spark.createDataFrame(rows, ROWS)
    got = {(r.lang, r["rank"]): tuple(r)[2:] for r in co.collocations(spark, docs).collect()}
    want = plainly(rows, co.LEAST_COUNT)
    assert len(want) > 12 and got == want
    if numbered > 6:
        assert co.collocations(spark, docs.where("doc_id < 0")).count() == 0


def test_tiles(monkeypatch):
    monkeypatch.setattr(co, "DENSE_PAIRS", 50)
    rng = np.random.default_rng(1)
    left, right = (np.where(rng.random(4000) < 0.9, rng.integers(0, 30, 4000), rng.integers(-9, 5000, 4000)) for _ in range(2))
    got = {(a, b): n for a, b, n in zip(*(x.tolist() for x in co.count_pairs(left, right)))}
    assert got == collections.Counter(zip(left.tolist(), right.tolist()))
