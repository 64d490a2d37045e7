"""The corpus pipeline stage by stage, on small tables made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "sél") for b in ("n", "ma", "x", "loo", "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)

    def text(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))
    shared, item = text(40), text(20)
    rows = [(i, text(40) + (" zzgrok zzgrokka" if i % 4 == 0 else "")) for i in range(400)]
    copy = text(60)
    rows += [(500, copy), (501, copy + " end"), (502, f"{text(20)} {shared}"), (503, f"{text(20)} {shared} {text(5)}"),
             (504, f"{text(50)} {item} {text(50)}"), (505, None), (506, "")]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), dict(rows), shared, item


def test_stages(spark, folder):
    path, texts, shared, item = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = corpus_pipeline.materialize(spark, stage(spark, docs, path), name)
        assert docs.columns == before
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    toxic = {i for i in texts if i < 400 and i % 4 == 0}
    assert not toxic & set(kept["toxicity"]) and len(kept["toxicity"]) > 0.97 * (len(texts) - len(toxic))
    assert {500, 505, 506} <= set(kept["near_duplicates"]) and 501 not in kept["near_duplicates"]
    assert shared in kept["repeated_text"][502] and shared not in kept["repeated_text"][503]
    assert kept["repeated_text"][505] == ""
    assert item in kept["repeated_text"][504] and item not in kept["benchmark_passages"][504]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, path).collect()
    assert {r.doc_id: r.text for r in tokens} == kept["benchmark_passages"]
    assert all(r.n_tokens == len(r.token_ids) for r in tokens)


def test_run_on_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.run(spark, str(tmp_path)).count() == 0
