"""The reagent summary: usage per experiment, target and lot, with cohort use,
product citations and lot- and product-level validation matrices.

Plan shape: samples are aggregated first (partial + final count on the five
keys), so a product used by a third of all samples becomes a handful of
rows before any join. Every join after that is between tables sized by the
number of lots or products; AQE broadcasts a side at run time only when its
measured size is under the threshold, and sort-merge joins otherwise.
Matrices are zero-filled before the left joins, so a tested lot has 0 in
empty cells and an untested lot NULL in its whole block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger import rules as R
from lotledger.functions.text import WS
from lotledger.operators.normalize import apply_target_rule
from lotledger.operators.validations import (pivot_validations_by_lot,
                                             pivot_validations_by_product, validation_counts)
from lotledger.schemas import LOT, MATRIX_CELLS, PRODUCT, SUMMARY_COLUMNS, USAGE_KEYS


def usage_counts(samples: DataFrame) -> DataFrame:
    """Samples per (experiment, target, vendor, catalog_id, lot_number); NULL keys dropped."""
    return samples.dropna(subset=USAGE_KEYS).groupBy(*USAGE_KEYS).agg(
        F.count(F.lit(1)).alias("n_experiments"))


def cohort_lots(samples: DataFrame, sample_name: str = R.DEFAULT_COHORT) -> DataFrame:
    """Distinct lots used on one sample type (exact name), with their sample counts."""
    return (samples.where(F.col("sample_name") == sample_name).dropna(subset=LOT)
            .groupBy(*LOT).agg(F.count(F.lit(1)).alias("n_samples")))


def flag_cohort_usage(usage: DataFrame, cohort: DataFrame) -> DataFrame:
    """Mark each usage row whose lot was used on the cohort, in any experiment."""
    marks = cohort.select(*LOT, F.lit(True).alias("_cohort"))
    return usage.join(marks, LOT, "left").withColumn(
        "used_for_cohort", F.coalesce(F.col("_cohort"), F.lit(False))).drop("_cohort")


def attach_citations(usage: DataFrame, citations: DataFrame) -> DataFrame:
    """Citation count by product; NULL when the product has none."""
    return usage.join(citations.select(*PRODUCT, "n_citations"), PRODUCT, "left")


def attach_lot_validations(usage: DataFrame, by_lot: DataFrame) -> DataFrame:
    return usage.join(by_lot, LOT, "left")


def attach_product_validations(usage: DataFrame, by_product: DataFrame) -> DataFrame:
    return usage.join(by_product, PRODUCT, "left")


def usage_groups(samples: DataFrame, cohort: str = R.DEFAULT_COHORT) -> DataFrame:
    """One row per distinct five-key tuple (NULLs kept): sample count and cohort use.

    This is the only aggregation over samples the summary needs: usage
    counts, cohort lots and the products to look up all derive from it, so
    samples are shuffled once (and a hot product is pre-aggregated per task).
    """
    is_cohort = F.coalesce(F.col("sample_name") == cohort, F.lit(False))
    return samples.groupBy(*USAGE_KEYS).agg(F.count(F.lit(1)).alias("n_experiments"),
                                            F.max(is_cohort).alias("cohort_any"))


def products_in_use(groups: DataFrame) -> DataFrame:
    return groups.dropna(subset=PRODUCT).select(*PRODUCT).distinct()


def reagent_summary_from_groups(groups: DataFrame, citations: DataFrame, counts: DataFrame) -> DataFrame:
    """Flagship report from usage groups, product citations and validation counts."""
    usage = groups.dropna(subset=USAGE_KEYS).select(*USAGE_KEYS, "n_experiments")
    cohort = groups.where(F.col("cohort_any")).dropna(subset=LOT).select(*LOT).distinct()
    flagged = flag_cohort_usage(usage, cohort)
    return _attach_rest(flagged, citations, counts)


def reagent_summary(samples: DataFrame, citations: DataFrame, tests: DataFrame,
                    cohort: str = R.DEFAULT_COHORT) -> DataFrame:
    """Flagship report over clean samples, product citations and validation tests."""
    return reagent_summary_from_groups(usage_groups(samples, cohort), citations,
                                       validation_counts(tests))


def _attach_rest(flagged: DataFrame, citations: DataFrame, counts: DataFrame) -> DataFrame:
    cited = attach_citations(flagged, citations)
    with_lots = attach_lot_validations(cited, pivot_validations_by_lot(counts, prefix="lot_"))
    full = attach_product_validations(with_lots, pivot_validations_by_product(counts, prefix="product_"))
    return full.select(*SUMMARY_COLUMNS)


def order_summary(summary: DataFrame) -> DataFrame:
    """Ascending binary order of the five keys."""
    return summary.orderBy(*USAGE_KEYS)


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What differs between two summary reports: one row per key that was added, removed or changed.

    ``changed_columns`` names the columns whose values differ, in order; two
    NULLs are equal, and NULL differs from 0 and false. The usage and citation
    counts of both reports stand beside each other, NULL where a report lacks
    the row. Equal reports give no rows.
    """
    others = [c for c in SUMMARY_COLUMNS if c not in USAGE_KEYS]

    def side(summary, name):
        return summary.select(*USAGE_KEYS, F.struct(*others).alias(name))
    same_key = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in USAGE_KEYS]
    both = side(old, "old").alias("o").join(side(new, "new").alias("n"), same_key, "full").select(
        *[F.coalesce(f"o.{k}", f"n.{k}").alias(k) for k in USAGE_KEYS], "old", "new")
    gone, came = F.col("new").isNull(), F.col("old").isNull()
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                   for c in sorted(others)]), lambda name: name.isNotNull())
    changed = F.when(gone | came, F.array().cast("array<string>")).otherwise(differing)
    status = F.when(came, F.lit("added")).when(gone, F.lit("removed")).otherwise(F.lit("changed"))
    counts = [F.col(f"{run}.{c}").alias(f"{run}_{c}") for c in ("n_experiments", "n_citations") for run in ("old", "new")]
    return (both.select(*USAGE_KEYS, status.alias("status"), changed.alias("changed_columns"), *counts)
            .where((F.col("status") != "changed") | (F.size("changed_columns") > 0)))


# ---------------------------------------------------------------- analytics

def top_products_by_target(samples: DataFrame, k: int = 10) -> DataFrame:
    """The k most used products per target (ties: vendor, then catalog_id)."""
    from pyspark.sql import Window
    per = (samples.dropna(subset=["target", *PRODUCT]).groupBy("target", *PRODUCT)
           .agg(F.count(F.lit(1)).alias("n_samples")))
    w = Window.partitionBy("target").orderBy(F.col("n_samples").desc(), "vendor", "catalog_id")
    ranked = per.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k).select("target", "rank", *PRODUCT, "n_samples")


def unvalidated_used_lots(samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Lots in use with no counted validation test; is the product tested elsewhere?"""
    used = samples.dropna(subset=LOT).groupBy(*LOT).agg(F.count(F.lit(1)).alias("n_samples"))
    tested_lots = counts.select(*LOT).distinct()
    tested_products = counts.select(*PRODUCT).distinct().withColumn("product_validated", F.lit(True))
    out = used.join(tested_lots, LOT, "left_anti").join(tested_products, PRODUCT, "left")
    return out.select(*LOT, "n_samples",
                      F.coalesce(F.col("product_validated"), F.lit(False)).alias("product_validated"))


def join_known(samples: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Left equi-join of samples with one row of facts per key; samples without a full key get NULLs.

    Many samples name no lot. Their keys are all NULL, and a plain join would
    send them to one task. Here their first key part is their own id behind a
    mark that no real value starts with, which spreads them.
    """
    first, *others = keys
    full = F.size(F.filter(F.array(*keys), lambda part: part.isNull())) == 0
    dealt = samples.withColumn("_key", F.when(full, F.col(first)).otherwise(F.concat(F.lit("\0"), "sample_id")))
    return dealt.join(facts.withColumnRenamed(first, "_key"), ["_key", *others], "left").drop("_key")


def sample_validation_status(samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Passed and failed test counts of each sample's lot and product.

    Counts are aggregated per lot and per product first; the joins back to
    samples are many-to-one on those keys (AQE splits a hot product's
    partition of the sort-merge join if it is skewed).
    """
    def passed_failed(keys, prefix):
        return counts.groupBy(*keys).agg(
            F.sum(F.when(F.col("result") == "Passed", F.col("n_tests")).otherwise(0)).cast("long")
            .alias(f"{prefix}_passed"),
            F.sum(F.when(F.col("result") == "Failed", F.col("n_tests")).otherwise(0)).cast("long")
            .alias(f"{prefix}_failed"))
    s = samples.select("sample_id", *LOT)
    out = join_known(join_known(s, passed_failed(LOT, "lot"), LOT), passed_failed(PRODUCT, "product"), PRODUCT)
    return out.select("sample_id", "lot_passed", "lot_failed", "product_passed", "product_failed")


def lot_near_duplicates(lots: DataFrame) -> DataFrame:
    """Distinct lots of one product whose lot numbers differ only by white space or case.

    The distinct lots are counted per (product, folded lot) with a window, so
    the inputs are scanned once; a self-join would compute them twice.
    """
    from pyspark.sql import Window
    distinct = lots.dropna(subset=LOT).select(*LOT).distinct().withColumn(
        "folded", F.upper(F.regexp_replace("lot_number", f"{WS}+", "")))
    group = Window.partitionBy(*PRODUCT, "folded")
    counted = distinct.withColumn("n_variants", F.count(F.lit(1)).over(group))
    return counted.where(F.col("n_variants") > 1).select(*LOT, "folded", "n_variants")


def lot_reuse_across_centers(samples: DataFrame) -> DataFrame:
    """Lots used by at least two distinct sequencing centers."""
    per = samples.dropna(subset=LOT).groupBy(*LOT).agg(
        F.array_sort(F.collect_set("center")).alias("centers"),
        F.count(F.lit(1)).alias("n_samples"))
    return per.where(F.size("centers") >= 2).select(*LOT, "centers", "n_samples")


def protocol_amount_profile(samples: DataFrame) -> DataFrame:
    """Antibody dose distribution per protocol and unit."""
    return (samples.where(F.col("reagent_value").isNotNull())
            .groupBy("protocol", "reagent_unit")
            .agg(F.count(F.lit(1)).alias("n_samples"), F.min("reagent_value").alias("min_value"),
                 F.max("reagent_value").alias("max_value"), F.avg("reagent_value").alias("mean_value")))


def approx_distinct_lots_by_vendor(samples: DataFrame, log_entries: int = 13) -> DataFrame:
    """Theta sketch estimates of distinct lots and products per vendor.

    A sketch keeps up to 2**log_entries hashes: counts below that are exact,
    larger ones have a standard error of about 1%.
    """
    def distinct(column):
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, log_entries)).cast("long")
    used = samples.dropna(subset=LOT)
    return used.groupBy("vendor").agg(
        distinct(F.concat_ws("\u0000", "catalog_id", "lot_number")).alias("n_lots"),
        distinct(F.col("catalog_id")).alias("n_products"))


def approx_top_lots(samples: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Lots holding at least ``min_share`` of samples, with their counts.

    Counting per lot is a partial + final aggregation, so the count is exact
    and a hot lot costs one row per task before the shuffle; only the
    threshold uses the total.
    """
    per = samples.dropna(subset=LOT).groupBy(*LOT).agg(F.count(F.lit(1)).alias("est_samples"))
    # The total is exactly one row, so broadcasting it is bounded. It adds up the same counts.
    total = per.agg(F.sum("est_samples").alias("_n")).withColumn("_one", F.lit(1))
    return (per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("est_samples") >= F.col("_n") * min_share).select(*LOT, "est_samples"))


def lot_validation_coverage(samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Per experiment: accepted samples, and how many use a lot / product with a passed test.

    The passed lots and products are distinct key sets; each sample meets
    them in a left join (AQE broadcasts them when small and splits a hot
    product's partition otherwise), then one partial + final aggregation
    per experiment.
    """
    passed = counts.where((F.col("result") == "Passed") & (F.col("n_tests") > 0))
    lots = passed.select(*LOT).distinct().withColumn("_lot_ok", F.lit(True))
    products = passed.select(*PRODUCT).distinct().withColumn("_product_ok", F.lit(True))
    flagged = join_known(join_known(
        samples.where(F.col("experiment").isNotNull()).select("sample_id", "experiment", *LOT), lots, LOT),
        products, PRODUCT)
    out = flagged.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.col("_lot_ok")).alias("n_lot_passed"),
        F.count(F.col("_product_ok")).alias("n_product_passed"))
    return out.select("experiment", "n_samples", "n_lot_passed", "n_product_passed",
                      (F.col("n_lot_passed") / F.col("n_samples")).alias("lot_share"),
                      (F.col("n_product_passed") / F.col("n_samples")).alias("product_share"))


def mislabelled_samples(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Samples whose target is neither what their experiment says nor what their product is for.

    ``targets`` holds the targets known of each product. Targets are compared
    in their canonical spelling, whatever the case. Samples without a target
    have nothing to compare.
    """
    named = apply_target_rule(samples.where("target is not null").select("sample_id", "experiment", "target", *PRODUCT),
                              "experiment", "_labelled")
    joined = join_known(named, targets, PRODUCT).withColumn(
        "product_targets", F.coalesce("product_targets", F.array().cast("array<string>")))
    own = F.lower("target")
    flagged = joined.withColumns({
        "label_conflict": F.col("experiment").isNotNull() & (F.lower(F.coalesce("_labelled", F.lit(""))) != own),
        "product_conflict": (F.size("product_targets") > 0) & ~F.exists("product_targets", lambda t: F.lower(t) == own)})
    return flagged.where("label_conflict or product_conflict").select(
        "sample_id", "experiment", "target", *PRODUCT, "product_targets", "label_conflict", "product_conflict")
