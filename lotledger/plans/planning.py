"""Jobs that plan the next captures, purchases and cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import captures
from lotledger.operators import planning as P
from lotledger.operators.citations import parsed_search_pages, product_citations
from lotledger.operators.pages import parse_validation_pages
from lotledger.plans.citations import curated_products
from lotledger.plans.prices import price_list_and_quarantine
from lotledger.plans.samples import VENDOR_KEY, clean_sample_table, missing_sample_captures
from lotledger.plans.validations import validation_page_manifest, validation_test_table
from lotledger.plans.values import newest_attributes
from lotledger.schemas import PRODUCT
from lotledger.session import materialize
from lotledger.sources.tables import read_capture


def _unit_prices(spark, data_dir):
    offers, _ = price_list_and_quarantine(spark, data_dir)
    # Written first: a join would push its NULL checks down into the catalogue rules and repeat them many times over.
    return materialize(spark, P.lowest_unit_prices(offers), "unit-prices")


def capture_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record, validation page, citation search and price page that was never captured."""
    used = clean_sample_table(spark, data_dir).dropna(subset=PRODUCT).select(*PRODUCT)
    pages = validation_page_manifest(spark, data_dir).where(~F.col("captured"))
    return P.worklist(
        sample_record=missing_sample_captures(spark, data_dir).select(F.col("sample_id").alias("request")),
        validation_page=pages.select(F.concat_ws("/", "crawl_id", "page_no").alias("request")),
        citation_search=P.uncaptured_searches(used.union(curated_products(spark, data_dir)).distinct(),
                                              read_capture(spark, data_dir, "citation_search_pages")),
        price_page=P.uncaptured_price_pages(*[read_capture(spark, data_dir, name) for name in (
            "product_ids", "product_pages", "price_payloads")]))


def experiment_reagent_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of the antibody doses of each experiment at the cheapest list price."""
    return P.experiment_costs(clean_sample_table(spark, data_dir), _unit_prices(spark, data_dir))


def reagent_buying_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target, its products with use, validation results, citations and unit prices."""
    tests = materialize(spark, P.counted_tests(validation_test_table(spark, data_dir)), "tests-by-target")
    choices = materialize(spark, P.products_by_target(clean_sample_table(spark, data_dir), tests), "products-by-target")
    citations, _ = product_citations(choices.select(*PRODUCT), parsed_search_pages(
        read_capture(spark, data_dir, "citation_search_pages")))
    return P.buying_guide(choices, tests, citations, _unit_prices(spark, data_dir))


def vendor_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vendor spelling that cleaning rejects, the known vendor it most resembles."""
    pages = captures.latest_validation_captures(read_capture(spark, data_dir, "validation_pages"))
    on_pages = parse_validation_pages(pages.select("capture_id", "crawl_id", "page_no", "body"))
    # Samples are counted on their own, or the few bytes of all pages would be parsed in one task beside theirs.
    none = F.lit(0).cast("long")
    in_samples = newest_attributes(spark, data_dir).groupBy(
        F.try_element_at("attributes", F.lit(VENDOR_KEY)).alias("raw_vendor")).agg(F.count(F.lit(1)).alias("n_samples"))
    spellings = in_samples.withColumn("n_pages", none).union(on_pages.select("vendor", none, F.lit(1).cast("long")))
    counted = spellings.groupBy("raw_vendor").agg(F.sum("n_samples").alias("n_samples"), F.sum("n_pages").alias("n_pages"))
    # Written first: the check for known vendors would otherwise be moved to every sample, before they are counted.
    return P.suggest_vendors(materialize(spark, counted, "vendor-spellings"))
