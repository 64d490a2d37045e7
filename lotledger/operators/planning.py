"""Tables for planning the next captures and purchases.

What is still to be fetched, what antibody doses cost, which products there
are for a target, and which vendor spellings the alias list lacks. Samples
are aggregated before every join, so a product that a third of them use
joins as a few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger import rules as R
from lotledger.functions.text import strip
from lotledger.operators import normalize
from lotledger.operators.citations import citation_lookup_keys
from lotledger.operators.prices import ABCAM, route_product_ids
from lotledger.schemas import LOT, PRODUCT


def uncaptured_searches(products: DataFrame, searches: DataFrame) -> DataFrame:
    """(request) 'code vendor' of each product search that was never captured."""
    keys = citation_lookup_keys(products).select(F.col("search_vendor").alias("query_vendor"),
                                                 F.col("search_code").alias("query_code")).distinct()
    missing = keys.join(searches, ["query_vendor", "query_code"], "left_anti")
    return missing.select(F.concat_ws(" ", "query_code", "query_vendor").alias("request"))


def uncaptured_price_pages(ids: DataFrame, pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """(request) each routable product id without a page or, for Abcam, without a price payload."""
    routed = route_product_ids(ids).where(~F.col("error")).select("product_id", "vendor")
    paged = pages.select("product_id").distinct().withColumn("_paged", F.lit(True))
    priced = payloads.select("product_id").distinct().withColumn("_priced", F.lit(True))
    return (routed.join(paged, "product_id", "left").join(priced, "product_id", "left")
            .where(F.col("_paged").isNull() | ((F.col("vendor") == ABCAM) & F.col("_priced").isNull()))
            .select(F.col("product_id").alias("request")))


def worklist(**requests: DataFrame) -> DataFrame:
    """(source, request) of all given tables of requests, each once."""
    parts = [df.select(F.lit(source).alias("source"), "request").distinct() for source, df in requests.items()]
    return reduce(DataFrame.union, parts)


def lowest_unit_prices(offers: DataFrame) -> DataFrame:
    """Least price per unit amount of each product, under its canonical catalogue id."""
    canonical = normalize.apply_catalog_rule(offers.where(F.col("amount") > 0), "product_id", "vendor")
    return canonical.groupBy(*PRODUCT, "unit").agg(F.min(F.col("price") / F.col("amount")).alias("unit_price"))


def experiment_costs(samples: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """What the antibody doses of each experiment cost; doses without a price in their unit are left out."""
    doses = samples.groupBy("experiment", *PRODUCT, F.col("reagent_unit").alias("unit")).agg(
        F.count(F.lit(1)).alias("n"), F.count("reagent_value").alias("n_doses"),
        F.sum("reagent_value").alias("sum_dose"), F.max("reagent_value").alias("max_dose"))
    priced = doses.join(unit_prices, [*PRODUCT, "unit"], "left")
    price = F.col("unit_price")
    return priced.groupBy("experiment").agg(
        F.sum("n").alias("n_samples"),
        F.sum(F.when(price.isNotNull(), F.col("n_doses")).otherwise(F.lit(0))).alias("n_priced"),
        F.sum(price * F.col("sum_dose")).alias("total_cost"), F.max(price * F.col("max_dose")).alias("max_cost"))


def counted_tests(tests: DataFrame) -> DataFrame:
    """Tests per canonical target, product and result, of tests with a whole key."""
    counted = tests.dropna(subset=["target", *LOT, "method"])
    return (normalize.apply_target_rule(counted, "target").groupBy("target", *PRODUCT, "result")
            .agg(F.count(F.lit(1)).alias("n_tests")))


def products_by_target(samples: DataFrame, tests: DataFrame) -> DataFrame:
    """(target, vendor, catalog_id, n_samples) of all products used or tested for a target."""
    keys = ["target", *PRODUCT]
    used = samples.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    tested = tests.dropna(subset=keys).select(*keys, F.lit(0).cast("long").alias("n"))
    return used.union(tested).groupBy(*keys).agg(F.sum("n").alias("n_samples"))


def buying_guide(choices: DataFrame, tests: DataFrame, citations: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """Use, validation, citations and unit prices of every product for a target.

    Test counts are over all lots and targets of the product, and NULL if it
    was never tested.
    """
    def with_result(name):
        return F.sum(F.when(F.col("result") == name, F.col("n_tests")).otherwise(F.lit(0)))

    def price_per(unit):
        return F.min(F.when(F.col("unit") == unit, F.col("unit_price"))).alias(f"price_per_{unit}")

    results = tests.groupBy(*PRODUCT).agg(with_result("Passed").alias("n_passed"),
                                          with_result("Failed").alias("n_failed"))
    prices = unit_prices.groupBy(*PRODUCT).agg(price_per("ug"), price_per("ul"))
    return (choices.join(results, PRODUCT, "left").join(citations, PRODUCT, "left").join(prices, PRODUCT, "left")
            .select("target", *PRODUCT, "n_samples", "n_passed", "n_failed", "n_citations",
                    "price_per_ug", "price_per_ul"))


def suggest_vendors(spellings: DataFrame) -> DataFrame:
    """The known vendor that each rejected spelling is nearest to.

    ``spellings`` has raw_vendor, n_samples and n_pages, one row or more per
    spelling. Distance is counted in edits, without case and outer white space.
    """
    known = {name: name for name in (*R.KNOWN_VENDORS, *R.CASE_FREE_VENDORS)} | R.VENDOR_ALIASES
    totals = spellings.where(F.col("raw_vendor").isNotNull()).groupBy("raw_vendor").agg(
        F.sum("n_samples").alias("n_samples"), F.sum("n_pages").alias("n_pages"))
    plain = F.lower(strip("raw_vendor"))
    nearest = F.least(*[F.struct(F.levenshtein(plain, F.lit(spelling.strip().lower())).cast("long").alias("distance"),
                                 F.lit(vendor).alias("vendor")) for spelling, vendor in known.items()])
    return (normalize.apply_vendor_rule(totals, "raw_vendor").where("vendor_error").drop("vendor")
            .withColumn("nearest", nearest)
            .select("raw_vendor", "nearest.vendor", "nearest.distance", "n_samples", "n_pages"))
