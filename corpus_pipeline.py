"""Prepare a document corpus for training: five stages, each over all that the one before kept.

``STAGES`` lists (name, function) in order. Each function takes (spark, docs,
data_dir) and returns a DataFrame. ``run`` writes each stage's result as
Parquet to the shared work folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import byte_pairs, toxicity
from lotledger.llm.decontaminate import decontaminate
from lotledger.llm.near_duplicates import near_duplicate_components
from lotledger.llm.queries import TOXIC_FROM, VOCABULARY_FILE, read_table
from lotledger.llm.suffix_dedup import remove_repeats
from lotledger.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not look toxic to a model fitted on all labels."""
    model = toxicity.fit_toxicity(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(spark, model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicate_components(spark, docs)
    gone = materialize(spark, groups.where(~F.col("kept")).select("doc_id").distinct(), "near-duplicates")
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without what earlier documents have; documents of which nothing is left go. A null text becomes empty."""
    mark = "removed_" + "_".join(docs.columns)
    cut = remove_repeats(spark, docs, mark, as_text=True)
    removed = F.col(mark)
    changed = F.size(removed["spans"]) > 0
    cut = cut.where(~changed | (removed["kept"] != "")).withColumn("text", removed["kept"])
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of the benchmark; documents that are mostly benchmark go."""
    return decontaminate(spark, docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = byte_pairs.read_vocabulary(spark, path)
    return byte_pairs.token_table(vocabulary, docs).select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeats),
    ("benchmark_passages", cut_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return docs
