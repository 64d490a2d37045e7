"""Validation database pages to tests, counts and method x result matrices.

Only the newest capture of each page is parsed. Header vendor, catalogue id
and lot go through the same normalisers as samples, which is what lets lot
keys meet. Counting is a partial + final aggregation on the lot key; both
matrices are conditional sums over fixed (method, result) cells, so no job
is spent discovering pivot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import int_text
from lotledger.operators import normalize
from lotledger.operators.pages import parse_index_pages, parse_validation_pages
from lotledger.operators.quality import collect_errors, enforce_rules, error_entry
from lotledger.schemas import LOT, MATRIX_CELLS, PRODUCT


def extract_reagent_headers(pages: DataFrame) -> DataFrame:
    """One row per page capture: target and raw vendor, catalogue, lot, host, clonality."""
    parsed = parse_validation_pages(pages)
    return parsed.select("capture_id", "crawl_id", "page_no", "target", "vendor", "catalog_id",
                         "lot_number", "host", "clonality")


def extract_validations(pages: DataFrame) -> DataFrame:
    """One row per test row of each page capture, raw values."""
    parsed = parse_validation_pages(pages).select("capture_id", F.explode("tests").alias("t"))
    return parsed.select("capture_id", "t.pos", "t.method", "t.species", "t.result", "t.notes",
                         "t.conditions", "t.evidence_image", "t.lab")


def validation_table_from(latest_pages: DataFrame, on_error: str = "quarantine"):
    """Tests of the given page captures with canonical lot keys.

    A page whose header breaks a vendor, catalogue or lot rule is rejected
    with all its tests. Returns (tests, rejected pages) in quarantine mode.
    """
    return validation_table_from_parsed(parse_validation_pages(latest_pages), on_error)


def flag_pages(parsed: DataFrame) -> DataFrame:
    """Parsed pages with the canonical lot key of their header and the ``errors`` in it."""
    keyed = normalize.apply_lot_key_rules(
        parsed.withColumnsRenamed({"vendor": "raw_vendor", "catalog_id": "raw_catalog_id",
                                   "lot_number": "raw_lot"}),
        "raw_vendor", "raw_catalog_id", "raw_lot")
    return keyed.withColumn("errors", collect_errors(
        error_entry("vendor", F.col("vendor_error"), F.col("raw_vendor")),
        error_entry("catalog_id", F.col("catalog_id_error"), F.col("raw_catalog_id")),
        error_entry("lot_number", F.col("lot_number_error"), F.col("raw_lot"))))


def validation_table_from_parsed(parsed: DataFrame, on_error: str = "quarantine"):
    """``validation_table_from`` over pages already parsed by ``parse_validation_pages``."""
    flagged = flag_pages(parsed)
    page_cols = ["crawl_id", "page_no", "target", "vendor", "catalog_id", "lot_number", "host",
                 "clonality"]
    test_cols = ["method", "species", "result", "notes", "conditions", "evidence_image", "lab"]

    def explode_tests(df):
        exploded = df.select(*page_cols, F.explode("tests").alias("t"))
        return exploded.select(*page_cols, *[F.col(f"t.{c}").alias(c) for c in test_cols])

    if on_error == "fail":
        accepted = enforce_rules(flagged.select(*page_cols, "tests", "errors"), "fail",
                                 label="validation page")
        return explode_tests(accepted)
    accepted, rejected = enforce_rules(flagged.select(*page_cols, "tests", "raw_vendor",
                                                      "raw_catalog_id", "raw_lot", "errors"),
                                       "quarantine")
    return (explode_tests(accepted),
            rejected.select("crawl_id", "page_no", "raw_vendor", "raw_catalog_id", "raw_lot", "errors"))


def fill_unknown_results(tests: DataFrame) -> DataFrame:
    """A test without a result counts as 'Unknown'."""
    return tests.withColumn("result", F.coalesce(F.col("result"), F.lit("Unknown")))


def validation_counts(tests: DataFrame) -> DataFrame:
    """Tests per lot, method and result; tests missing a key part are ignored."""
    counted = fill_unknown_results(tests).dropna(subset=["target", *LOT, "method"])
    return counted.groupBy(*LOT, "method", "result").agg(F.count(F.lit(1)).alias("n_tests"))


def _matrix(counts: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    cells = [F.sum(F.when((F.col("method") == m) & (F.col("result") == r), F.col("n_tests"))
                   .otherwise(F.lit(0))).cast("long").alias(prefix + name)
             for m, r, name in MATRIX_CELLS]
    return counts.groupBy(*keys).agg(*cells)


def pivot_validations_by_lot(counts: DataFrame, prefix: str = "") -> DataFrame:
    """Method x result counts per lot with at least one counted test, zero-filled."""
    return _matrix(counts, LOT, prefix)


def pivot_validations_by_product(counts: DataFrame, prefix: str = "") -> DataFrame:
    """The same matrix summed over each product's lots."""
    return _matrix(counts, PRODUCT, prefix)


def vendor_validation_rates(counts: DataFrame) -> DataFrame:
    """Share of passed tests per vendor and method."""
    out = counts.groupBy("vendor", "method").agg(
        F.sum("n_tests").cast("long").alias("n_tests"),
        F.sum(F.when(F.col("result") == "Passed", F.col("n_tests")).otherwise(F.lit(0)))
        .cast("long").alias("n_passed"))
    return out.withColumn("pass_rate", F.col("n_passed") / F.col("n_tests"))


def page_totals(index: DataFrame) -> DataFrame:
    """(crawl_id, total, errors) from index captures; an unreadable total is an error."""
    parsed = parse_index_pages(index)
    total = int_text(F.col("total_text")).try_cast("long")
    return parsed.select("crawl_id", total.alias("total"), F.col("total_text")).withColumn(
        "errors", collect_errors(error_entry("page_total", F.col("total").isNull(),
                                             F.col("total_text"))))


def validation_page_manifest(index: DataFrame, pages: DataFrame, chunk: int = 10_000,
                             on_error: str = "quarantine"):
    """Page numbers 1..total per crawl, whether each was captured and how often.

    Page numbers are generated in chunks of ``chunk`` so that a crawl with a
    huge total is spread over many tasks rather than exploded in one row.
    """
    totals = page_totals(index)
    if on_error == "fail":
        good = enforce_rules(totals, "fail", label="validation index")
        rejected = None
    else:
        good, rejected = enforce_rules(totals, "quarantine")
    starts = good.where(F.col("total") > 0).select(
        "crawl_id", "total",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / chunk).cast("long")))
        .alias("chunk"))
    starts = starts.repartition("crawl_id", "chunk")
    numbers = starts.select("crawl_id", F.explode(F.sequence(
        F.col("chunk") * chunk + 1, F.least(F.col("total"), (F.col("chunk") + 1) * chunk)))
        .alias("page_no"))
    captured = pages.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).alias("n_captures"))
    manifest = numbers.join(captured, ["crawl_id", "page_no"], "left").select(
        "crawl_id", "page_no", F.col("n_captures").isNotNull().alias("captured"),
        F.coalesce(F.col("n_captures"), F.lit(0)).cast("long").alias("n_captures"))
    if on_error == "fail":
        return manifest
    return manifest, rejected


def product_targets(parsed: DataFrame) -> DataFrame:
    """(vendor, catalog_id, product_targets): the targets that parsed pages give for each product, in order."""
    pages, _ = enforce_rules(flag_pages(parsed).select("target", *PRODUCT, "errors"), "quarantine")
    named = normalize.apply_target_rule(pages.withColumnRenamed("target", "_raw"), "_raw").dropna(subset=PRODUCT)
    return named.groupBy(*PRODUCT).agg(F.sort_array(F.collect_set("target")).alias("product_targets"))


def species_validation_guide(tests: DataFrame) -> DataFrame:
    """Per target, product, species and method: tests, the labs behind them, and whether a lot has mixed results.

    Tests that miss a part of the lot key, the target or the method are left
    out, as in the counts. Tests without a species form rows of their own.
    """
    group = ["target", *PRODUCT, "species", "method"]
    known = tests.dropna(subset=["target", *LOT, "method"]).withColumnRenamed("target", "_raw")
    passed, failed = (F.col("result") == result for result in ("Passed", "Failed"))

    def labs(column):
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)
    lots = normalize.apply_target_rule(known, "_raw").groupBy(*group, "lot_number").agg(
        F.count(F.lit(1)).alias("n_tests"), F.count_if(passed).alias("n_passed"), F.count_if(failed).alias("n_failed"),
        F.collect_set(F.when(passed, F.col("lab"))).alias("passed_labs"),
        F.collect_set(F.when(failed, F.col("lab"))).alias("failed_labs"))
    return lots.groupBy(*group).agg(
        *[F.sum(n).alias(n) for n in ("n_tests", "n_passed", "n_failed")], labs("passed_labs"), labs("failed_labs"),
        F.max((F.col("n_passed") > 0) & (F.col("n_failed") > 0)).alias("conflict"))
