"""The flagship reagent summary and the analytics built on clean samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import rules as R
from lotledger.operators import summary as SM
from lotledger.operators import validations as V
from lotledger.operators.citations import parsed_search_pages, product_citations
from lotledger.operators.captures import latest_validation_captures as latest_captures
from lotledger.operators.pages import parse_validation_pages
from lotledger.plans.samples import CLEANED_KEYS, clean_sample_table, clean_samples_from, raw_samples_from
from lotledger.plans.validations import validation_test_table
from lotledger.schemas import LOT
from lotledger.session import materialize
from lotledger.sources.stages import publish
from lotledger.sources.tables import read_capture, read_sample_index


def reagent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, target and lot: usage, cohort use, citations, validation matrices; in key order."""
    return publish(spark, "reagent-summary", SM.order_summary(summary_as_of(spark, data_dir)))


def summary_as_of(spark: SparkSession, data_dir: str, before: str | None = None) -> DataFrame:
    """The reagent summary as it was before a UTC time: later captures are left out, the listing is not."""
    def captured(name):
        table = read_capture(spark, data_dir, name)
        return table if before is None else table.where(F.col("captured_at") < F.lit(before).cast("timestamp"))
    clean, _ = clean_samples_from(raw_samples_from(read_sample_index(spark, data_dir), captured("sample_records"),
                                                   keys=CLEANED_KEYS))
    groups = materialize(spark, SM.usage_groups(clean), "usage-groups")
    citations, _ = product_citations(SM.products_in_use(groups), parsed_search_pages(captured("citation_search_pages")))
    latest = latest_captures(captured("validation_pages")).select("capture_id", "crawl_id", "page_no", "body")
    tests, _ = V.validation_table_from(latest)
    counts = materialize(spark, V.validation_counts(tests), "validation-counts")
    return SM.reagent_summary_from_groups(groups, citations, counts)


def reagent_summary_changes(spark: SparkSession, data_dir: str, before: str = "2014-01-01 00:00:00") -> DataFrame:
    """What the captures since a UTC time changed in the reagent summary."""
    old, new = (materialize(spark, summary_as_of(spark, data_dir, time), "summary-run") for time in (before, None))
    return publish(spark, "reagent-summary-changes", SM.summary_changes(old, new))


def validation_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts written once, for jobs that read them in several branches."""
    return materialize(spark, V.validation_counts(validation_test_table(spark, data_dir)), "validation-counts")


def usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted samples per experiment, target and lot."""
    return SM.usage_counts(clean_sample_table(spark, data_dir))


def mislabelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted samples whose experiment label, antibody target and the product's validated targets disagree."""
    latest = latest_captures(read_capture(spark, data_dir, "validation_pages"))
    parsed = parse_validation_pages(latest.select("capture_id", "crawl_id", "page_no", "body"))
    return SM.mislabelled_samples(clean_sample_table(spark, data_dir), V.product_targets(parsed))


def cohort_lots(spark: SparkSession, data_dir: str, sample_name: str = R.DEFAULT_COHORT) -> DataFrame:
    """Lots used on the cohort sample type, with sample counts."""
    return SM.cohort_lots(clean_sample_table(spark, data_dir), sample_name)


def top_products_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most used products per canonical target."""
    return SM.top_products_by_target(clean_sample_table(spark, data_dir))


def unvalidated_used_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots in use without a counted validation test."""
    return SM.unvalidated_used_lots(clean_sample_table(spark, data_dir),
                                    validation_counts_table(spark, data_dir))


def sample_validation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each accepted sample's lot and product fared in validation."""
    return SM.sample_validation_status(clean_sample_table(spark, data_dir),
                                       validation_counts_table(spark, data_dir))


def lot_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical lots of one product that differ only by white space or case."""
    lots = clean_sample_table(spark, data_dir).select(*LOT).unionByName(
        validation_test_table(spark, data_dir).select(*LOT))
    return SM.lot_near_duplicates(lots)


def lot_reuse_across_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots used by more than one sequencing center."""
    return SM.lot_reuse_across_centers(clean_sample_table(spark, data_dir))


def protocol_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antibody dose statistics per protocol and unit."""
    return SM.protocol_amount_profile(clean_sample_table(spark, data_dir))


def approx_distinct_lots_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lots and products per vendor."""
    return SM.approx_distinct_lots_by_vendor(clean_sample_table(spark, data_dir))


def approx_top_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots with at least 1% of the samples that name a full lot."""
    return SM.approx_top_lots(clean_sample_table(spark, data_dir))


def lot_validation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the share of accepted samples whose lot, or product, passed a validation test."""
    return SM.lot_validation_coverage(clean_sample_table(spark, data_dir),
                                      validation_counts_table(spark, data_dir))
