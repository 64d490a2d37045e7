"""Capture bookkeeping: newest capture per key, missing and orphan captures.

A source may be captured many times. The newest capture wins; ties are
broken by the greater body (binary order) or the greater capture id. The
pick is one aggregation on the key: each task keeps only its local winners
before the shuffle, so repeated captures never travel twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger import rules as R


def newest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                   count_as: str | None = "n_captures") -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order`` tuple."""
    packed = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_newest")
    aggs = [packed] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_newest.{c}").alias(c) for c in order + payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_sample_captures(records: DataFrame) -> DataFrame:
    """Newest record per sample id (ties: greater body) and the number of captures."""
    return newest_per_key(records, ["sample_id"], ["captured_at", "body"], [])


def latest_validation_captures(pages: DataFrame) -> DataFrame:
    """Newest capture per (crawl_id, page_no) (ties: greater capture id)."""
    out = newest_per_key(pages, ["crawl_id", "page_no"], ["captured_at", "capture_id"], ["body"])
    return out.select("crawl_id", "page_no", "capture_id", "captured_at", "body", "n_captures")


def latest_by_product(pages: DataFrame, key: str = "product_id") -> DataFrame:
    """Newest capture per product id (ties: greater body)."""
    return newest_per_key(pages, [key], ["captured_at", "body"], [], count_as=None)


def latest_search_pages(pages: DataFrame) -> DataFrame:
    """Newest capture per (query_vendor, query_code) (ties: greater body)."""
    return newest_per_key(pages, ["query_vendor", "query_code"], ["captured_at", "body"], [],
                          count_as=None)


def exclude_assays(index: DataFrame, assays=R.NON_CHIP_ASSAYS, column: str = "experiment") -> DataFrame:
    """Drop rows of the given assays; rows with no assay are kept.

    NULL assays are kept explicitly: NOT IN alone would drop them.
    """
    exp = F.col(column)
    return index.where(exp.isNull() | ~exp.isin(*assays))


def chip_sample_index(listing: DataFrame, skip_assays=R.NON_CHIP_ASSAYS) -> DataFrame:
    """Listed samples of ChIP or unknown assay, five columns, bag semantics."""
    return exclude_assays(listing, skip_assays).select(
        "sample_id", "sample_name", "experiment", "na_accession", "center")


def distinct_samples(index: DataFrame) -> DataFrame:
    """One row per sample id; repeated listing rows are copies of each other."""
    return index.dropDuplicates(["sample_id"])


def missing_sample_captures(chip_index: DataFrame, records: DataFrame) -> DataFrame:
    """Listed ChIP samples with no captured record, once each."""
    ids = records.select("sample_id")
    return (distinct_samples(chip_index).join(ids, "sample_id", "left_anti")
            .select("sample_id", "sample_name", "experiment", "center"))


def orphan_sample_captures(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Captured records whose sample id is not listed at all."""
    per_id = records.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_captures"),
                                              F.max("captured_at").alias("last_captured_at"))
    return per_id.join(listing.select("sample_id"), "sample_id", "left_anti")
