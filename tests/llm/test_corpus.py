"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotledger.llm import (byte_pairs, components, decontaminate, edited_counts, induced_sort, language, link_trust,
                           near_duplicates, neighbours, phrases, suffix_dedup, toxicity)

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "sél") for b in ("n", "ma", "x", "loo", "")]


def made_up_texts(seed=5):
    """Random texts with copies, shared passages and odd rows; invented for the tests."""
    rng = random.Random(seed)

    def text(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))
    shared, base = text(60), text(90).split()
    texts = [None, "", " \t ", "a", "Ba", "a " * 200, "x" * 3000, text(4), text(5000)]
    texts += [text(rng.randrange(5, 80)) for _ in range(12)]
    texts += [f"{text(7)} {shared}\n{text(9)}" for _ in range(6)] + [shared] * 3
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumns({"bucket": F.lit("mine"), "removed": F.lit(1), "shard": F.lit(None).cast("int")})


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_repeated_text(spark, docs, texts):
    got = {r.doc_id: r.removed for r in suffix_dedup.remove_repeats(spark, docs).collect()}
    seen = set()
    for doc_id, text in texts:
        data = (text or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(own) if s in seen for k in range(50)}
        seen.update(own)
        assert got[doc_id].kept == bytes(b for i, b in enumerate(data) if i not in gone)
        assert got[doc_id].n_bytes == len(data)
    empty = suffix_dedup.remove_repeats(spark, docs.where("doc_id < 0"))
    assert empty.count() == 0 and set(empty.columns) == {"doc_id", "bucket", "shard", "removed"}


def test_repeated_text_around_a_common_line(spark, monkeypatch):
    rng, line = random.Random(8), "all rights are reserved here"
    tails = [" ".join(rng.choice(WORDS) for _ in range(12)) for _ in range(30)]
    texts = [(i, f"{rng.choice(tails)} {line} {rng.choice(tails)}") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"bucket": F.lit(1), "shard": F.lit(1)})
    monkeypatch.setattr(suffix_dedup, "NAME_BYTES", 4000)
    monkeypatch.setattr(suffix_dedup.sh, "SHARD_BYTES", 4000)
    test_repeated_text(spark, docs, texts)
    shards = suffix_dedup.sh.shard_count(docs)
    sizes = collections.Counter()
    for row in suffix_dedup.named_passages(suffix_dedup.sh.pack_documents(docs, shards), shards).collect():
        if row.bucket < shards:
            _, _, lengths, data = suffix_dedup._unpack_passages(bytes(row.passages))
            names = suffix_dedup._runs(data, np.concatenate([[0], np.cumsum(lengths)]))[3]
            for name, length in zip(names.tolist(), lengths.tolist(), strict=True):
                sizes[name] += length
    assert 0 < max(sizes.values()) <= 4000


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_suffix_order(limit):
    rng = random.Random(limit)
    for _ in range(300):
        data = bytes(rng.randint(1, 3) for _ in range(rng.randrange(50)))
        order, common = induced_sort.suffix_order(np.frombuffer(data, np.uint8), 60, induced_sort.Spill(limit))
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        pairs = zip(order.tolist(), order.tolist()[1:])
        assert common.tolist()[1:] == [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in pairs]


def test_recurring_passages(spark, docs, texts):
    got = {r.doc_id: r.removed for r in phrases.remove_recurring_passages(spark, docs).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    counts = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for doc_id, own in words.items():
        gone = {k + j for k in range(len(own) - 34) if counts[tuple(own[k:k + 35])] > 1 for j in range(35)}
        assert got[doc_id].kept == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(own), len(gone))


def test_near_duplicates(spark, docs, texts):
    sets = {}
    for doc_id, text in texts:
        words = lower(text).encode().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                joint = len(sets[a] | sets[b])
                if joint and 100 * len(sets[a] & sets[b]) >= 75 * joint:
                    component[a] = component[b] = min(component[a], component[b])
    extra = spark.createDataFrame([(None, "ba ba ba")], "doc_id long, text string")
    got = near_duplicates.near_duplicate_components(spark, docs.unionByName(extra, allowMissingColumns=True)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == {
        i: (len(sets[i]), component[i]) for i in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicates.near_duplicate_components(spark, docs.where("doc_id < 0")).count() == 0


def test_pair_whose_earlier_band_agrees_in_low_bytes_only():
    n = near_duplicates.BINS // near_duplicates.BAND_BINS
    bands = [[10 * k + (k == 0) * i for k in range(n)] for i in range(2)]
    block = pa.table({"place": [1, 1], "rep": [4, 7], "component": [4, 7], "sketch": [bytes(near_duplicates.BINS)] * 2,
                      "bands": bands, "text": ["ba ko ri tu ba ko"] * 2, "probe": [True, False], "outside": [True, False]})
    assert near_duplicates._possible_links(block).num_rows == 2
    assert near_duplicates._links_in_block(block).to_pylist() == [{"a": 4, "b": 7}]


def test_members_of_a_large_group_are_dealt_once(spark, monkeypatch):
    """A band group of 600 of which one is still apart: each of the others is needed in one block only."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 100)
    reps = spark.range(600).withColumnRenamed("id", "rep")
    groups = reps.select(F.lit(5).cast("long").alias("band"), F.lit(0).alias("place"), "rep", F.lit(0).cast("long").alias("hub"))
    classes = reps.select("rep", F.lit(9).cast("long").alias("n_shingles"), F.array(F.lit(5).cast("long")).alias("bands"),
                          F.lit(b"x").alias("sketch"))
    joined = reps.where("rep < 599").select(F.col("rep").alias("node"), F.lit(0).cast("long").alias("component"))
    dealt = near_duplicates.dealt_members(groups, classes, joined)
    assert {r.probe: r["count"] for r in dealt.groupBy("probe").count().collect()} == {False: 600, True: 6}


def test_regular_patterns_keep_their_own_hashes(spark, vocabulary):
    """Swapping the letters of this pattern leaves plain polynomial hashes modulo a power of two as they are."""
    one, other = ("".join("ab"[(bin(i).count("1") + k) % 2] for i in range(2048)) for k in range(2))
    texts = [(1, one), (2, other), (3, " ".join([one, *WORDS[:5], one])), (4, " ".join([other, *WORDS[:5], other]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"bucket": F.lit(1), "shard": F.lit(1)})
    assert all(r.kept for r in near_duplicates.near_duplicate_components(spark, docs).collect())
    tokens = docs.coalesce(1).select("text", byte_pairs.encode_and_decode(vocabulary, F.col("text")).alias("t"))
    assert all(r.t.decoded.decode() == r.text for r in tokens.collect())
    test_repeated_text(spark, docs, texts)
    test_recurring_passages(spark, docs, texts)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7), (None, 3)], "x long, y long")
    got = {r.node: r.component for r in components.connected_components(spark, edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 98: 98, 99: 98}


def test_benchmark_passages(spark, docs, texts):
    items = [(1, " ".join(texts[8][1].split()[100:130])), (22, "Ko, koma"), (3, None), (4, ""), (5, "sél " * 12)]
    found = decontaminate.match_items(spark, docs, spark.createDataFrame(items, "item_id long, text string"), "removed")
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), collections.defaultdict(set)
    for item_id, text in items:
        own = word.findall(lower(text))
        for k in range(max(1, len(own) - 9)) if own else ():
            windows[tuple(own[k:k + 10])].add(str(item_id))
    for row in found.select("doc_id", "text", "removed", decontaminate.hit_words(F.col("removed.runs")).alias("n")).collect():
        own, hit, names = word.findall(lower(row.text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[tuple(own[k:k + size])]
        assert (row.removed.n_words, row.n, row.removed["items"]) == (len(own), len(hit), sorted(names))
    kept = decontaminate.decontaminate(spark, docs, spark.createDataFrame(items[:1], "item_id long, text string"))
    assert items[0][1] not in {r.doc_id: r.text for r in kept.collect()}[texts[8][0]]


def test_passages_are_cut_where_they_stand(spark):
    passage = "What Did A Fox SAY To The Old Grey DOG"
    around = "I AM A B C. Some Words Before It, É and 7 More Of THEM HERE: {} And AFTER it Nothing but X Y Z"
    rows = [(1, around.format(passage.upper())), (2, around.format("-")), (3, "A B " + passage), (4, "A " * 11 + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = {r.doc_id: r.text for r in decontaminate.decontaminate(spark, docs, items).collect()}
    assert got == {1: around.format(""), 2: around.format("-"), 4: "A " * 11}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_pairs.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_round_trip(spark, docs, texts, vocabulary):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.value.ranks, special_tokens={})
    odd = spark.createDataFrame([(-1, "it's  'sélx we'll\u3000 \u200b12٣½😀\n\n x"), (-2, "'" * 9 + "re  ")],
                                "doc_id long, text string")
    ids = docs.select("doc_id", "text").union(odd).select("text", byte_pairs.encode(vocabulary, F.col("text")).alias("ids"))
    for row in ids.select("text", "ids", byte_pairs.decode(vocabulary, F.col("ids")).alias("back")).collect():
        assert row.ids == other.encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()
    both = docs.select("text").union(odd.select("text")).select(
        "text", byte_pairs.encode_and_decode(vocabulary, F.col("text")).alias("both"))
    for row in both.collect():
        assert row.both.ids == other.encode_ordinary(row.text or "")
        assert row.both.decoded == (row.text or "").encode()


def test_counts_follow_edits(vocabulary):
    rng = random.Random(3)
    def count(text):
        tree = edited_counts.TokenTree(vocabulary.value, b"", np.zeros(0, int), np.zeros(0, int))
        return sum(tree._encode(text)[1]) if text else 0
    for _ in range(200):
        text = "".join(rng.choice("ab 's\n1é.") for _ in range(rng.randrange(1, 60)))
        for _, data, starts, ends, _ in byte_pairs.pre_tokens(pa.array([text])):
            counts, _ = vocabulary.value.encode(data, starts, ends)
        tree = edited_counts.TokenTree(vocabulary.value, text.encode(), ends - starts, counts)
        for _ in range(4):
            a, b = sorted(rng.randrange(len(text) + 1) for _ in range(2))
            new = "".join(rng.choice("ab 's\n1é.") for _ in range(rng.randrange(5)))
            tree.replace(len(text[:a].encode()), len(text[:b].encode()), new.encode())
            text = text[:a] + new + text[b:]
            assert tree.text == text.encode() and tree.tokens == count(text.encode())


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language.predict_language(spark, model, F.col("text")).alias("p"))
    assert found.agg(F.avg((F.col("lang") == F.col("p.lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r.p.lang_pred for r in odd.select(language.predict_language(spark, model, F.col("text")).alias("p")).collect()} == {"und"}


def test_languages_behind_a_shared_notice(spark, data_root):
    """All texts open with the same 300 characters; what follows decides."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("n_chars > 400").withColumn(
        "text", F.concat(F.lit("This notice is the same in all texts. " * 8), "text"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language.predict_language(spark, model, F.col("text")).alias("p"))
    assert found.agg(F.avg((F.col("lang") == F.col("p.lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(1)
    # Made-up texts: some of them hold one of a few invented rude words.
    rows = [(i, " ".join([rng.choice(WORDS) for _ in range(40)] + ["zzgrok" + rng.choice(WORDS)] * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(spark, frame, frame.where("doc_id < 400"))
    scored = frame.where("doc_id >= 400").select("toxic", toxicity.toxicity_score(spark, model, F.col("text")).alias("s")).collect()
    assert sum((r.s >= 0.7) == r.toxic for r in scored) > 0.97 * len(scored)
    none = toxicity.fit_toxicity(spark, frame, frame.where("doc_id < 0"))
    assert frame.select(toxicity.toxicity_score(spark, none, F.lit(None).cast("string")).alias("s")).first().s < 0.01


def test_neighbours_recall(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((900, 24)) * rng.uniform(0.5, 1.5, (900, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(2001, [3e38] * 24), (2003, [1e-300] * 24)]
    rows += [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [None] + [1.0] * 23), (1080, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20).collect()
    hits = 0
    for query in range(0, 900, 20):
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 0.9 * 45 * 20 and {r.query_id for r in got} == set(range(0, 900, 20))


@pytest.mark.parametrize("n", [2000, neighbours.BLOCK_VECTORS])
def test_neighbours_recall_in_large_blocks(n):
    data, ids = np.random.default_rng(3).standard_normal((n, 64)), np.arange(n)
    query, found, _ = neighbours.search_block(ids, data, ids[:50], data[:50], 20)
    scores = data[:50] @ data.T
    scores[ids[:50], ids[:50]] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(set(best[q]) & set(found[query == q])) for q in range(50)) >= 0.9 * 50 * 20


def test_url_verdicts(spark):
    link = '<a class="x" href="https://Bad.net/a">x</a>'
    rows = [(1, "http://A.example.net/en/1?q", None), (2, "https://x.net/de", ""), (3, "https://linker.com/", link),
            (4, None, link), (5, "no scheme", None), (6, "http://b.org/fr/#x", ""), (7, "http://net", ""), (8, "x://bad.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge_urls(spark, pages).collect()}
    assert got == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("x.net", "/de", "net/", "block"),
                   3: ("linker.com", "/", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("b.org", "/fr/", "org/fr/", "allow"), 7: ("net", "", None, "allow"), 8: ("bad.net", "/", "net/", "block")}
