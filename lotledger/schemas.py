"""Declared schemas of the capture tables and the tables the jobs produce.

Nothing is inferred: every read names its columns and types, so a scan reads
only what it declares and ids stay text.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Keys: a product is (vendor, catalog_id); a lot adds lot_number.
PRODUCT = ["vendor", "catalog_id"]
LOT = ["vendor", "catalog_id", "lot_number"]
USAGE_KEYS = ["experiment", "target", "vendor", "catalog_id", "lot_number"]

CAPTURE_SCHEMAS = {
    "sample_listing": struct(("sample_id", S), ("sample_name", S), ("experiment", S),
                             ("na_accession", S), ("center", S)),
    "sample_records": struct(("sample_id", S), ("captured_at", TS), ("body", S)),
    "validation_index": struct(("crawl_id", L), ("captured_at", TS), ("body", S)),
    "validation_pages": struct(("capture_id", L), ("crawl_id", L), ("page_no", L),
                               ("captured_at", TS), ("body", S)),
    "citation_search_pages": struct(("query_vendor", S), ("query_code", S),
                                    ("captured_at", TS), ("body", S)),
    "product_ids": struct(("product_id", S)),
    "product_pages": struct(("product_id", S), ("captured_at", TS), ("body", S)),
    "price_payloads": struct(("product_id", S), ("captured_at", TS), ("body", S)),
    "citation_search_history": struct(("query_vendor", S), ("query_code", S),
                                      ("captured_at", TS), ("body", S)),
    "price_lookup_history": struct(("product_id", S), ("captured_at", TS),
                                   ("page_body", S), ("payload_body", S)),
    "curated_list": struct(("target", S), ("vendor", S), ("catalog_id", S), ("lot_number", S)),
}

SAMPLE_INDEX_COLUMNS = ["sample_id", "sample_name", "experiment", "na_accession", "center"]

CLEAN_SAMPLES = struct(
    ("sample_id", S), ("sample_name", S), ("sex", S), ("center", S), ("experiment", S),
    ("protocol", S), ("target", S), ("vendor", S), ("catalog_id", S), ("lot_number", S),
    ("reagent_amount", S), ("reagent_value", D), ("reagent_unit", S),
    ("beads_amount", S), ("beads_value", D), ("beads_unit", S),
    ("chromatin_amount", S), ("chromatin_value", D), ("chromatin_unit", S),
)

VALIDATION_TABLE = struct(
    ("crawl_id", L), ("page_no", L), ("target", S), ("vendor", S), ("catalog_id", S),
    ("lot_number", S), ("host", S), ("clonality", S), ("method", S), ("species", S),
    ("result", S), ("notes", S), ("conditions", S), ("evidence_image", S), ("lab", S),
)

OFFERS = struct(("vendor", S), ("product_id", S), ("amount", D), ("unit", S),
                ("price", D), ("currency", S))

# Validation matrix: methods and results as written on the pages, and the
# column-name stems they get in the flat report layout.
VALIDATION_METHODS = [("ChIP-chip/seq", "chip_chip_seq"), ("Dot blot", "dot_blot"),
                      ("Western blot", "western_blot")]
VALIDATION_RESULTS = [("Failed", "failed"), ("Passed", "passed"), ("Unknown", "unknown")]
MATRIX_CELLS = [(m, r, f"{ms}_{rs}") for m, ms in VALIDATION_METHODS for r, rs in VALIDATION_RESULTS]

SUMMARY_MEASURES = ["used_for_cohort", "n_experiments", "n_citations"]
SUMMARY_COLUMNS = (USAGE_KEYS + SUMMARY_MEASURES + [f"lot_{c}" for _, _, c in MATRIX_CELLS]
                   + [f"product_{c}" for _, _, c in MATRIX_CELLS])
SUMMARY = struct(*([(k, S) for k in USAGE_KEYS] + [("used_for_cohort", B), ("n_experiments", L),
                                                   ("n_citations", L)]
                   + [(f"lot_{c}", L) for _, _, c in MATRIX_CELLS]
                   + [(f"product_{c}", L) for _, _, c in MATRIX_CELLS]))
