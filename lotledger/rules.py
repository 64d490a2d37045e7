"""Controlled vocabularies of the cleaning rules, kept as data.

Callers may pass their own lists to the operators; these are the defaults.
"""

# Listed assays that are not ChIP experiments; samples of these are skipped.
NON_CHIP_ASSAYS = (
    "Bisulfite-Seq", "Digital genomic footprinting", "DNase hypersensitivity", "Exon array",
    "Expression array", "Genotyping array", "MeDIP-Seq", "MRE-Seq", "mRNA-Seq", "RRBS",
    "smRNA-Seq", "TAB-Seq", "Whole genome sequencing",
)

# Canonical vendor names that are accepted as spelled.
KNOWN_VENDORS = (
    "Cell Signaling Technology", "Diagenode", "Millipore", "Abcam", "Active Motif", "LP Bio",
    "Hiroshi Kimura Lab", "Thomas Jenuwein Lab", "Wako", "Epitomics", "Lake Placid",
    "Santa Cruz Biotech", "Novus Biologicals",
)

# Exact vendor aliases and the canonical name they map to.
VENDOR_ALIASES = {
    "Cell Signaling": "Cell Signaling Technology",
    "Cell Signalling": "Cell Signaling Technology",
    "Cell Signaling Technology": "Cell Signaling Technology",
    "CST": "Cell Signaling Technology",
    "diagenode": "Diagenode",
    "Diagenode": "Diagenode",
    "Diagenonde": "Diagenode",
    "Millipore": "Millipore",
    "Upstate": "Millipore",
    "Upstate or Millipore": "Millipore",
}

# Vendors matched in any letter case.
CASE_FREE_VENDORS = ("Abcam", "Novus Biologicals")

# Vendor values that mean "not given".
VENDOR_BLANKS = ("none", "0", "")
CATALOG_BLANKS = ("0", "none", "")
LOT_BLANKS = ("none", "Unknown", "unknown", "0", "")

# ChIP protocol spellings and their labels.
PROTOCOL_LABELS = {
    "See http://bioinformatics-renlab.ucsd.edu/RenLabChipProtocolV1.pdf": "Ren",
    "Farnham Lab Protocol": "Farnham",
    "Farnham lab protocol": "Farnham",
    "Input": "Input",
    "Bernstein_BROAD_ENCODE_protocol": "Bernstein",
    "BCCAGSC ChIP Standard Operating Procedure": "BCCAGSC",
    "http://www.roadmapepigenomics.org/protocolstype/experimental": "Roadmap Epigenomics",
}
PROTOCOL_BLANKS = ("standard", "")

REAGENT_AMOUNT_BLANKS = ("n/a", "standard", "")
BEAD_AMOUNT_BLANKS = ("standard", "")
CHROMATIN_AMOUNT_BLANKS = ("standard", "")

# Phrases removed from bead amounts before parsing (after lower-casing).
BEAD_NOISE = ("(cst)", "bed volume", "a/g bead slurry")

# Catalogue-id special cases of individual samples: (vendor, raw id) -> id.
CATALOG_OVERRIDES = {
    ("Abcam", "EP964Y"): "ab52946",
    ("Cell Signaling Technology", "pAb-037-050,9751S"): "9751S",
    ("Diagenode", "pAb05605"): "pAb056050",
}
# Ids kept as written, per vendor.
CATALOG_KEEP = {"Active Motif": ("AR-0108",)}
# Millipore prefixes dropped from catalogue ids, first match wins.
MILLIPORE_PREFIXES = ("Upstate", "upstate", "Millipore", "up")
# Diagenode ids: family prefix and two groups of three digits.
DIAGENODE_FAMILIES = {"pab": "pAb", "cs": "CS", "sn": "SN"}
DIAGENODE_TRAILER = ",9751S"
DISCONTINUED_SUFFIX = "(discontinued)"

# Abcam lots kept as written: prefix and exact values.
ABCAM_LOT_PREFIX = "GR"
ABCAM_LOT_KEEP = ("6F8-D9",)

# Sample type whose lots are flagged in the report.
DEFAULT_COHORT = "H9 cell line"

# Marker of a citation search page with no results.
NO_MATCHES_TEXT = "Your search returned no matches."

# Citation search rewrites: Active Motif codes lose their 'AM', the combined
# Millipore/Upstate vendor searches as Millipore and matches by containment,
# Cell Signaling Technology codes lose trailing 'S's.
COMBINED_MILLIPORE = "Millipore/Upstate"
