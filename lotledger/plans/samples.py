"""Sample jobs: listing + captured records -> raw samples -> clean samples.

Plan shape: records are parsed where they are read, the newest attributes per
sample are picked with one aggregation on sample_id, the listing is filtered
to ChIP assays and de-duplicated, and the two meet in one equi-join on
sample_id. Every cleaning rule is a row-local projection after that, so the
clean table costs no further shuffle. It is written with its quarantine in
one pass over the checked rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger import rules as R
from lotledger.functions.text import compiled_apart, packed, settled
from lotledger.operators import captures, normalize
from lotledger.operators.attributes import newest_attributes, with_attribute_map
from lotledger.operators.quality import collect_errors, enforce_rules, error_entry
from lotledger.session import materialize
from lotledger.sources.stages import publish, publish_checked
from lotledger.sources.tables import read_capture, read_sample_index, read_sample_listing_csv

# Attribute keys read by the cleaning rules.
SEX_KEYS = ("Sex", "donor_sex", "sex")
PROTOCOL_KEY = "chip_protocol"
TARGET_KEY = "chip_antibody"
VENDOR_KEY = "chip_antibody_provider"
CATALOG_KEY = "chip_antibody_catalog"
LOT_KEY = "chip_antibody_lot"
REAGENT_AMOUNT_KEY = "chip_protocol_antibody_amount"
BEAD_AMOUNT_KEY = "chip_protocol_bead_amount"
CHROMATIN_AMOUNT_KEY = "chip_protocol_chromatin_amount"

CLEANED_KEYS = [*SEX_KEYS, PROTOCOL_KEY, TARGET_KEY, VENDOR_KEY, CATALOG_KEY, LOT_KEY, REAGENT_AMOUNT_KEY,
                BEAD_AMOUNT_KEY, CHROMATIN_AMOUNT_KEY]

# Rule names reported by the cleaning gate.
SAMPLE_RULES = ("vendor", "catalog_id", "lot_number", "protocol", "reagent_amount",
                "beads_amount", "chromatin_amount", "missing_capture")


RELEASE_LINE = "(?m)^[ \\t]*!Sample_status = Public on ([0-9]{4}-[0-9]{2}-[0-9]{2})"


def release_date(body) -> Column:
    """Public release date from a record's '!Sample_status = Public on YYYY-MM-DD' line, else NULL."""
    body = F.col(body) if isinstance(body, str) else body
    return F.try_to_date(F.regexp_extract(body, RELEASE_LINE, 1), "yyyy-MM-dd")


def raw_samples_from(listing: DataFrame, records: DataFrame, with_release: bool = False,
                     keys: list[str] | None = None) -> DataFrame:
    """One row per listed ChIP sample with the attribute map of its newest record.

    Non-ChIP assays are dropped from the listing first. Record bodies are
    parsed in the scan and never shuffled. A sample with no record has NULL
    attributes; a record without characteristic lines gives an empty map.
    ``keys`` limits the maps to the attributes that the caller reads.
    """
    index = captures.distinct_samples(captures.chip_sample_index(listing))
    release = {"public_on": release_date("body")} if with_release else {}
    return attach_attributes(index, newest_attributes(records, keys, **release)).select(
        "sample_id", "sample_name", "experiment", "na_accession", "center", "attributes", *release)


def attach_attributes(index: DataFrame, per_sample: DataFrame) -> DataFrame:
    """Left equi-join of the sample index with per-sample attributes; without a capture they are NULL."""
    return index.join(per_sample, "sample_id", "left")


def raw_sample_table(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Raw samples as a plan, for jobs that build on them."""
    return raw_samples_from(read_sample_index(spark, data_dir),
                            read_capture(spark, data_dir, "sample_records"), keys=keys)


def raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sample table: listed ChIP samples with all characteristic attributes, written once."""
    return publish(spark, "raw-samples", raw_sample_table(spark, data_dir))


def _attr(key: str):
    return F.try_element_at(F.col("attributes"), F.lit(key))


def flag_samples(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply every cleaning rule to raw samples; keep an ``errors`` array per row.

    ``keep`` names extra input columns to carry through unchanged.

    The vendor is normalised first; catalogue id and lot use the canonical
    vendor. Rule entries read 'rule=raw value'; a sample with no capture
    gets 'missing_capture='.
    """
    # Finished and unread values travel in structs: a struct is copied from step to step as one piece.
    attributes = {
        **{f"sex{i}": k for i, k in enumerate(SEX_KEYS)}, "vendor": VENDOR_KEY, "catalog_id": CATALOG_KEY, "lot": LOT_KEY,
        "protocol": PROTOCOL_KEY, "target": TARGET_KEY, "reagent": REAGENT_AMOUNT_KEY, "beads": BEAD_AMOUNT_KEY,
        "chromatin": CHROMATIN_AMOUNT_KEY}
    df = compiled_apart(raw.select(
        F.struct("sample_id", "sample_name", "center", "experiment", *keep).alias("_sample"),
        F.struct(F.col("attributes").isNull().alias("missing"), *[_attr(k).alias(n) for n, k in attributes.items()]).alias("_raw")))
    df = compiled_apart(normalize.apply_lot_key_rules(df, "_raw.vendor", "_raw.catalog_id", "_raw.lot"))
    df = packed(df, "_lot", "vendor", "catalog_id", "lot_number", "vendor_error", "catalog_id_error", "lot_number_error")
    df = df.withColumn("sex", normalize.sex_rule(*[f"_raw.sex{i}" for i in range(len(SEX_KEYS))]))
    df = normalize.apply_protocol_rule(df, "_raw.protocol", "protocol", "_protocol_err")
    df = normalize.apply_target_rule(df, "_raw.target", "target")
    df = compiled_apart(normalize.apply_reagent_amount_rule(df, "_raw.reagent", "reagent_", "_reagent_err"))
    df = packed(df, "_dose", "sex", "protocol", "_protocol_err", "target", "reagent_amount", "reagent_value", "reagent_unit",
                "_reagent_err")
    df = compiled_apart(normalize.apply_bead_amount_rule(df, "_raw.beads", "beads_", "_beads_err"))
    df = normalize.apply_chromatin_amount_rule(df, "_raw.chromatin", "chromatin_", "_chromatin_err")
    errors = collect_errors(
        error_entry("vendor", F.col("_lot.vendor_error"), F.col("_raw.vendor")),
        error_entry("catalog_id", F.col("_lot.catalog_id_error"), F.col("_raw.catalog_id")),
        error_entry("lot_number", F.col("_lot.lot_number_error"), F.col("_raw.lot")),
        error_entry("protocol", F.col("_dose._protocol_err"), F.col("_raw.protocol")),
        error_entry("reagent_amount", F.col("_dose._reagent_err"), F.col("_raw.reagent")),
        error_entry("beads_amount", F.col("_beads_err"), F.col("_raw.beads")),
        error_entry("chromatin_amount", F.col("_chromatin_err"), F.col("_raw.chromatin")),
        error_entry("missing_capture", F.col("_raw.missing"), F.lit("")),
    )
    flat = df.select("_sample.*", "_lot.*", "_dose.*", *[c for c in df.columns if c not in ("_sample", "_lot", "_dose", "_raw")],
                     errors.alias("errors"))
    return settled(flat.select("sample_id", "sample_name", "center", "experiment", *keep, *VERSIONED_COLUMNS, "errors"))


CLEAN_COLUMNS = ["sample_id", "sample_name", "sex", "center", "experiment", "protocol", "target",
                 "vendor", "catalog_id", "lot_number", "reagent_amount", "reagent_value",
                 "reagent_unit", "beads_amount", "beads_value", "beads_unit", "chromatin_amount",
                 "chromatin_value", "chromatin_unit"]
#: What cleaning makes of a record; the other columns come from the listing.
VERSIONED_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("sample_id", "sample_name", "center", "experiment")]


def project_clean_samples(df: DataFrame, *extra: str) -> DataFrame:
    """Keep the published clean-sample columns, in their order (plus any extra columns named)."""
    return df.select(*CLEAN_COLUMNS, *extra)


def checked_samples(raw: DataFrame) -> DataFrame:
    """Published columns of every raw sample and the ``errors`` that keep it out of the clean table."""
    return project_clean_samples(flag_samples(raw), "errors")


def clean_samples_from(raw: DataFrame, on_error: str = "quarantine"):
    """Canonical sample table.

    on_error='quarantine' returns (clean, quarantine) where the quarantine
    holds (sample_id, errors); on_error='fail' returns the clean table and
    stops the job at the first rejected sample.
    """
    flagged = checked_samples(raw)
    if on_error == "fail":
        return enforce_rules(flagged, "fail", label="sample")
    accepted, rejected = enforce_rules(flagged, "quarantine")
    return accepted, rejected.select("sample_id", "errors")


def clean_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted samples only (rule breakers are quarantined, not fatal), as a plan."""
    clean, _ = clean_samples_from(raw_sample_table(spark, data_dir, CLEANED_KEYS))
    return clean


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical sample table of accepted ChIP samples, written with its quarantine."""
    return publish_checked(spark, "clean-samples", checked_samples(raw_sample_table(spark, data_dir, CLEANED_KEYS)),
                           CLEAN_COLUMNS, ["sample_id", "errors"])


def sample_versions(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Versions of each listed ChIP sample: its cleaned columns and the time span in which they were current.

    Every capture is cleaned on its own. One that gives the same as the capture
    before starts no version, so copies of a capture add nothing. A capture
    that breaks a rule has no cleaned columns. Captures without a time can't be
    placed and are left out.
    """
    index = captures.distinct_samples(captures.chip_sample_index(listing))
    parsed = with_attribute_map(records.where("captured_at is not null").select("sample_id", "captured_at", "body"), keys=CLEANED_KEYS)
    cleaned = flag_samples(index.join(parsed.drop("body"), "sample_id"), keep=("captured_at",))
    # One struct, NULL for a rejected capture: the rules stand once in the plan.
    state = F.when(F.size("errors") == 0, F.struct(*VERSIONED_COLUMNS))
    in_time = Window.partitionBy("sample_id").orderBy("captured_at")
    states = cleaned.select("sample_id", "captured_at", F.struct(state.alias("row")).alias("state"))
    starts = states.withColumn("_before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return starts.select("sample_id", F.col("captured_at").alias("valid_from"),
                         F.lead("captured_at").over(in_time).alias("valid_to"),
                         F.col("state.row").isNotNull().alias("accepted"), "state.row.*")


def clean_sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each cleaned sample, written once; reports can be built from it as of any date."""
    return publish(spark, "clean-sample-history", sample_versions(
        read_sample_index(spark, data_dir), read_capture(spark, data_dir, "sample_records")))


def quarantined_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples rejected by the cleaning rules with their sorted 'rule=value' entries."""
    _, rejected = clean_samples_from(raw_sample_table(spark, data_dir, CLEANED_KEYS))
    return rejected


def sample_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: samples failing it and distinct offending raw values."""
    _, rejected = clean_samples_from(raw_sample_table(spark, data_dir, CLEANED_KEYS))
    entries = rejected.select("sample_id", F.explode("errors").alias("entry"))
    parts = entries.select("sample_id", F.substring_index("entry", "=", 1).alias("rule"),
                           F.expr("substr(entry, instr(entry, '=') + 1)").alias("raw_value"))
    return parts.groupBy("rule").agg(
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct(F.when(F.col("rule") != "missing_capture", F.col("raw_value"))).alias("n_values"))


def import_sample_listing(spark: SparkSession, csv_path: str) -> DataFrame:
    """Sample listing table from the public CSV export, one row per record, written once."""
    return publish(spark, "sample-listing", read_sample_listing_csv(spark, csv_path))


def chip_sample_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed samples that are ChIP or of unknown assay (repeats kept)."""
    return captures.chip_sample_index(read_sample_index(spark, data_dir))


def latest_sample_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest captured record per sample id and the number of captures seen."""
    return captures.latest_sample_captures(read_capture(spark, data_dir, "sample_records"))


def missing_sample_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ChIP samples without any captured record."""
    return captures.missing_sample_captures(
        captures.chip_sample_index(read_sample_index(spark, data_dir)),
        read_capture(spark, data_dir, "sample_records"))


def orphan_sample_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured records of sample ids that are not listed."""
    return captures.orphan_sample_captures(read_sample_index(spark, data_dir),
                                           read_capture(spark, data_dir, "sample_records"))


def carry_forward_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bead and chromatin gaps filled from the previous sample in listing order.

    This reproduces the old behaviour on request; the clean table keeps gaps
    NULL. The order is the number after 'GSM'.
    """
    # Written first: gaps are filled from two branches, which would each clean all samples.
    clean = materialize(spark, clean_sample_table(spark, data_dir).select(
        F.regexp_extract("sample_id", "([0-9]+)", 1).try_cast("long").alias("order_key"), "sample_id",
        "beads_amount", "beads_value", "beads_unit", "chromatin_amount", "chromatin_value", "chromatin_unit"),
        "amounts-in-order")
    filled = normalize.carry_forward_amounts(clean, "order_key")
    return filled.select("sample_id", "beads_amount", "beads_value", "beads_unit",
                         "chromatin_amount", "chromatin_value", "chromatin_unit")


def sample_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute values that changed between consecutive distinct captures of each sample."""
    from lotledger.operators.attributes import attribute_changes
    return attribute_changes(read_capture(spark, data_dir, "sample_records"))


# Reference SQL (DuckDB or any SQL engine, tables registered under their names)
# for the bookkeeping queries whose result plain SQL states exactly.

CHIP_SAMPLE_INDEX_SQL = """
SELECT sample_id, sample_name, experiment, na_accession, center
FROM sample_listing
WHERE experiment IS NULL OR experiment NOT IN (
    'Bisulfite-Seq', 'Digital genomic footprinting', 'DNase hypersensitivity', 'Exon array',
    'Expression array', 'Genotyping array', 'MeDIP-Seq', 'MRE-Seq', 'mRNA-Seq', 'RRBS', 'smRNA-Seq',
    'TAB-Seq', 'Whole genome sequencing')
"""

LATEST_SAMPLE_CAPTURES_SQL = """
SELECT sample_id, captured_at, body, n_captures
FROM (SELECT sample_id, captured_at, body,
             count(*) OVER (PARTITION BY sample_id) AS n_captures,
             row_number() OVER (PARTITION BY sample_id ORDER BY captured_at DESC, body DESC) AS rn
      FROM sample_records) AS ranked
WHERE rn = 1
"""

MISSING_SAMPLE_CAPTURES_SQL = """
SELECT DISTINCT l.sample_id, l.sample_name, l.experiment, l.center
FROM sample_listing AS l
WHERE (l.experiment IS NULL OR l.experiment NOT IN (
        'Bisulfite-Seq', 'Digital genomic footprinting', 'DNase hypersensitivity', 'Exon array',
        'Expression array', 'Genotyping array', 'MeDIP-Seq', 'MRE-Seq', 'mRNA-Seq', 'RRBS', 'smRNA-Seq',
        'TAB-Seq', 'Whole genome sequencing'))
  AND NOT EXISTS (SELECT 1 FROM sample_records AS r WHERE r.sample_id = l.sample_id)
"""

ORPHAN_SAMPLE_CAPTURES_SQL = """
SELECT r.sample_id, CAST(count(*) AS BIGINT) AS n_captures, max(r.captured_at) AS last_captured_at
FROM sample_records AS r
WHERE NOT EXISTS (SELECT 1 FROM sample_listing AS l WHERE l.sample_id = r.sample_id)
GROUP BY r.sample_id
"""
