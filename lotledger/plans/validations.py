"""Validation jobs over captured validation database pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import captures
from lotledger.operators import validations as V
from lotledger.operators.pages import parse_validation_pages
from lotledger.session import materialize
from lotledger.sources.stages import publish
from lotledger.sources.tables import read_capture


def _pages(spark, data_dir):
    return read_capture(spark, data_dir, "validation_pages")


def latest_validation_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest capture per validation page number of each crawl."""
    return captures.latest_validation_captures(_pages(spark, data_dir))


def validation_table_and_quarantine(spark: SparkSession, data_dir: str):
    latest = captures.latest_validation_captures(_pages(spark, data_dir))
    return V.validation_table_from(latest.select("capture_id", "crawl_id", "page_no", "body"))


def validation_test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation tests as a plan, for jobs that build on them."""
    tests, _ = validation_table_and_quarantine(spark, data_dir)
    return tests


def validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tests of the newest capture of each page, with canonical lot keys.

    Written with the pages whose header breaks a rule, the page numbers the
    index advertises but no capture covers, and the index pages without a
    readable total.
    """
    # The pages are parsed once and written; the table and its quarantine are
    # both read from that copy, so the Python parser never runs twice.
    latest = captures.latest_validation_captures(_pages(spark, data_dir))
    parsed = materialize(spark, parse_validation_pages(
        latest.select("capture_id", "crawl_id", "page_no", "body")), "parsed-validation-pages")
    tests, rejected = V.validation_table_from_parsed(parsed)
    manifest, bad_index = V.validation_page_manifest(read_capture(spark, data_dir, "validation_index"),
                                                     _pages(spark, data_dir))
    return publish(spark, "validation-table", tests, quarantine=rejected,
                   extra={"uncaptured_pages": manifest.where(~F.col("captured")),
                          "index_quarantine": bad_index})


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests per lot, method and result."""
    return V.validation_counts(validation_test_table(spark, data_dir))


def pivot_validations_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled method x result matrix per tested lot."""
    return V.pivot_validations_by_lot(validation_counts(spark, data_dir))


def pivot_validations_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled method x result matrix per tested product, over its lots."""
    return V.pivot_validations_by_product(validation_counts(spark, data_dir))


def vendor_validation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of passed tests per vendor and method."""
    return V.vendor_validation_rates(validation_counts(spark, data_dir))


def species_validation_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which species and by which method each product was shown to work, by which labs, and where results conflict."""
    return V.species_validation_guide(validation_test_table(spark, data_dir))


def extract_reagent_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reagent header of every captured validation page."""
    return V.extract_reagent_headers(_pages(spark, data_dir).select(
        "capture_id", "crawl_id", "page_no", "body"))


def extract_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw test rows of every captured validation page."""
    return V.extract_validations(_pages(spark, data_dir).select(
        "capture_id", "crawl_id", "page_no", "body"))


def validation_page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised page numbers per crawl and whether each was captured.

    Written with the index pages that have no readable total.
    """
    manifest, bad_index = V.validation_page_manifest(read_capture(spark, data_dir, "validation_index"),
                                                     _pages(spark, data_dir))
    return publish(spark, "page-manifest", manifest, quarantine=bad_index)


# Reference SQL for the newest capture per page (tables registered under their names).
LATEST_VALIDATION_CAPTURES_SQL = """
SELECT crawl_id, page_no, capture_id, captured_at, body, n_captures
FROM (SELECT crawl_id, page_no, capture_id, captured_at, body,
             count(*) OVER (PARTITION BY crawl_id, page_no) AS n_captures,
             row_number() OVER (PARTITION BY crawl_id, page_no
                                ORDER BY captured_at DESC, capture_id DESC) AS rn
      FROM validation_pages) AS ranked
WHERE rn = 1
"""
