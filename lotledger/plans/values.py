"""Per-value rule tables: each distinct raw spelling with its canonical value.

These jobs show what each cleaning rule does to the spellings that occur in
the newest sample captures (and validation pages for lot keys). Distinct
raw values are found with one aggregation; the rule itself is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import attributes as A
from lotledger.operators import captures
from lotledger.operators import normalize as N
from lotledger.operators.pages import parse_validation_pages
from lotledger.plans import samples as S
from lotledger.session import materialize
from lotledger.sources.tables import read_capture, read_sample_index

ATTRIBUTE_KEYS = ["Sex", "donor_sex", "sex", "chip_antibody", "chip_antibody_provider",
                  "chip_antibody_catalog", "chip_antibody_lot", "chip_protocol"]


def newest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sample_id, attributes) of the newest capture of every captured sample."""
    return A.newest_attributes(read_capture(spark, data_dir, "sample_records"))


def _distinct_values(spark, data_dir, *keys: str) -> DataFrame:
    attrs = A.newest_attributes(read_capture(spark, data_dir, "sample_records"), list(keys))
    return attrs.select(*[F.try_element_at("attributes", F.lit(k)).alias(f"_v{i}")
                          for i, k in enumerate(keys)]).distinct()


def extract_sample_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characteristic lines of every capture as a long table."""
    return A.extract_sample_attributes(read_capture(spark, data_dir, "sample_records"))


def merge_repeated_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged value per newest capture and attribute key."""
    return A.merge_repeated_attributes(newest_attributes(spark, data_dir))


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute key of the sample records: use, commonest value, and keys that differ only in spelling."""
    return A.attribute_profile(newest_attributes(spark, data_dir), S.CLEANED_KEYS)


def widen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen attribute keys as columns, one row per captured sample."""
    return A.widen_attributes(newest_attributes(spark, data_dir), ATTRIBUTE_KEYS, {"Sex": "sex_upper"})


def resolve_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sex per captured sample from Sex, donor_sex and sex; male wins."""
    attrs = newest_attributes(spark, data_dir)
    return attrs.select("sample_id", N.sex_rule(
        *[F.try_element_at("attributes", F.lit(k)) for k in S.SEX_KEYS]).alias("sex"))


def normalize_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vendor spellings and their canonical vendor."""
    raw = _distinct_values(spark, data_dir, S.VENDOR_KEY).where(F.col("_v0").isNotNull()) \
        .select(F.col("_v0").alias("raw_vendor"))
    return N.normalize_vendors(raw, "raw_vendor").select("raw_vendor", "vendor", "error")


def normalize_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw (vendor, catalogue id) spellings and their canonical catalogue id."""
    raw = _distinct_values(spark, data_dir, S.VENDOR_KEY, S.CATALOG_KEY) \
        .select(F.col("_v0").alias("raw_vendor"), F.col("_v1").alias("raw_catalog_id"))
    return N.normalize_catalog_ids(raw).select("raw_vendor", "raw_catalog_id", "catalog_id", "error")


def normalize_lot_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw (vendor, lot) spellings and their canonical lot number."""
    raw = _distinct_values(spark, data_dir, S.VENDOR_KEY, S.LOT_KEY) \
        .select(F.col("_v0").alias("raw_vendor"), F.col("_v1").alias("raw_lot"))
    return N.normalize_lot_numbers(raw).select("raw_vendor", "raw_lot", "lot_number", "error")


def normalize_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _distinct_values(spark, data_dir, S.TARGET_KEY).where(F.col("_v0").isNotNull()) \
        .select(F.col("_v0").alias("raw_target"))
    return N.normalize_targets(raw).select("raw_target", "target")


def normalize_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _distinct_values(spark, data_dir, S.PROTOCOL_KEY).where(F.col("_v0").isNotNull()) \
        .select(F.col("_v0").alias("raw_protocol"))
    return N.normalize_protocols(raw).select("raw_protocol", "protocol", "error")


def _amounts(spark, data_dir, key, fn):
    raw = _distinct_values(spark, data_dir, key).where(F.col("_v0").isNotNull()) \
        .select(F.col("_v0").alias("raw_amount"))
    return fn(raw).select("raw_amount", "amount", "value", "unit", "error")


def normalize_reagent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _amounts(spark, data_dir, S.REAGENT_AMOUNT_KEY, N.normalize_reagent_amounts)


def normalize_bead_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _amounts(spark, data_dir, S.BEAD_AMOUNT_KEY, N.normalize_bead_amounts)


def normalize_chromatin_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _amounts(spark, data_dir, S.CHROMATIN_AMOUNT_KEY, N.normalize_chromatin_amounts)


def canonical_lot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lot triples of samples and validation pages and the canonical key each meets on."""
    sample_triples = _distinct_values(spark, data_dir, S.VENDOR_KEY, S.CATALOG_KEY, S.LOT_KEY) \
        .select(F.col("_v0").alias("raw_vendor"), F.col("_v1").alias("raw_catalog_id"),
                F.col("_v2").alias("raw_lot"), F.lit(True).alias("in_samples"),
                F.lit(False).alias("in_validations"))
    latest = captures.latest_validation_captures(read_capture(spark, data_dir, "validation_pages"))
    headers = parse_validation_pages(latest.select("capture_id", "crawl_id", "page_no", "body"))
    page_triples = headers.select(F.col("vendor").alias("raw_vendor"),
                                  F.col("catalog_id").alias("raw_catalog_id"),
                                  F.col("lot_number").alias("raw_lot"),
                                  F.lit(False).alias("in_samples"), F.lit(True).alias("in_validations"))
    triples = sample_triples.unionByName(page_triples).groupBy(
        "raw_vendor", "raw_catalog_id", "raw_lot").agg(
        F.max("in_samples").alias("in_samples"), F.max("in_validations").alias("in_validations"))
    keyed = N.apply_lot_key_rules(triples, "raw_vendor", "raw_catalog_id", "raw_lot")
    error = F.col("vendor_error") | F.col("catalog_id_error") | F.col("lot_number_error")
    return keyed.select("raw_vendor", "raw_catalog_id", "raw_lot",
                        *[F.when(~error, F.col(c)).alias(c) for c in ("vendor", "catalog_id", "lot_number")],
                        error.alias("error"), "in_samples", "in_validations")


def lot_first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """First public release date among the samples of each lot."""
    # The release date is read from the same newest record the cleaning uses,
    # so the records are shuffled once.
    raw = S.raw_samples_from(read_sample_index(spark, data_dir),
                             read_capture(spark, data_dir, "sample_records"), with_release=True, keys=S.CLEANED_KEYS)
    accepted = S.flag_samples(raw, keep=("public_on",)).where(F.size("errors") == 0)
    joined = accepted.dropna(subset=["vendor", "catalog_id", "lot_number"])
    return joined.groupBy("vendor", "catalog_id", "lot_number").agg(
        F.min("public_on").alias("first_public"), F.count(F.lit(1)).alias("n_samples"))


def curated_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated list row: accepted samples using its product, and its lot."""
    from lotledger.sources.tables import read_curated_list
    curated = read_curated_list(spark, data_dir)
    keyed = N.apply_lot_key_rules(
        curated.withColumnsRenamed({"vendor": "raw_vendor", "catalog_id": "raw_catalog_id",
                                    "lot_number": "raw_lot"}),
        "raw_vendor", "raw_catalog_id", "raw_lot")
    error = F.col("vendor_error") | F.col("catalog_id_error") | F.col("lot_number_error")
    # Samples are counted per lot once (no lot is a group of its own); products add those counts up.
    lots = materialize(spark, S.clean_sample_table(spark, data_dir).dropna(subset=["vendor", "catalog_id"]).groupBy(
        "vendor", "catalog_id", "lot_number").agg(F.count(F.lit(1)).alias("lot_samples")), "samples-per-lot")
    by_product = lots.groupBy("vendor", "catalog_id").agg(F.sum("lot_samples").alias("product_samples"))
    by_lot = lots.dropna(subset=["lot_number"])
    joined = keyed.withColumn("error", error).join(by_product, ["vendor", "catalog_id"], "left") \
        .join(by_lot, ["vendor", "catalog_id", "lot_number"], "left")
    return joined.select(
        "target", F.col("raw_vendor").alias("vendor"), F.col("raw_catalog_id").alias("catalog_id"),
        F.col("raw_lot").alias("lot_number"),
        F.when(~F.col("error"), F.coalesce("product_samples", F.lit(0))).cast("long").alias("product_samples"),
        F.when(~F.col("error") & F.col("lot_number").isNotNull(),
               F.coalesce("lot_samples", F.lit(0))).cast("long").alias("lot_samples"),
        "error")
