"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import (byte_pairs, collocations, decontaminate, disclosure, edited_counts, language, link_trust, near_duplicates,
                           neighbours, phrases, suffix_dedup, toxicity)
from lotledger.session import ship_package

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM = 0.7
#: E-mail addresses and IPv4 addresses, which are masked before training.
CONTACT = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,255}\.[A-Za-z]{2,24}|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _checksum(column: str):
    return F.crc32(F.col(column).cast("string"))


def _vocabulary(spark: SparkSession, folder: str | None):
    return byte_pairs.read_vocabulary(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words of them, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.match_items(spark, docs, read_table(spark, data_dir, "benchmark"), "hits")
    hits = F.col("hits")
    return (found.select("doc_id", hits["n_words"].alias("n_words"),
                         decontaminate.hit_words(hits["runs"]).alias("n_hit"), hits["items"].alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates.near_duplicate_components(spark, read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _checksum("doc_id") % 3 == 1
    model = toxicity.fit_toxicity(spark, docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    vocabulary = _vocabulary(spark, vocabulary_dir)
    tokens = byte_pairs.encode_and_decode(vocabulary, F.col("text")).alias("tokens")
    return read_table(spark, data_dir, "documents").select("doc_id", tokens).select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier document already has, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = F.col("removed")
    return suffix_dedup.remove_repeats(spark, docs).select(
        "doc_id", cut["n_bytes"].alias("n_bytes"),
        (cut["n_bytes"] - F.octet_length(cut["kept"])).alias("n_removed"),
        F.expr("cast(size(removed.spans) div 2 as bigint)").alias("n_spans"),
        F.sha2(cut["kept"], 256).alias("kept_sha256"))


def recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages that recur, and a digest of the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return phrases.remove_recurring_passages(spark, docs).select(
        "doc_id", "removed.n_words", "removed.n_removed", F.sha2("removed.kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _checksum("doc_id") % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        language.predict_language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def masked_token_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Tokens of every document before and after its e-mail and IP addresses are masked."""
    counts = edited_counts.counts_after_edits(_vocabulary(spark, vocabulary_dir), F.col("text"), CONTACT, "[contact]")
    return read_table(spark, data_dir, "documents").select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = disclosure.find_disclosures(spark, docs, "found").select("doc_id", "found.base", "found.terms")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "terms")).alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most of the time."""
    return collocations.collocations(spark, read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's links."""
    return link_trust.judge_urls(spark, spark.read.parquet(f"{data_dir}/pages.parquet"))
