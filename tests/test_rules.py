"""Value-by-value checks of every cleaning rule, including sentinels and errors."""

import pytest

from lotledger.operators import normalize as N


def run(spark, df_fn, rows, schema):
    return df_fn(spark.createDataFrame(rows, schema)).collect()


def test_vendors(spark):
    rows = ["CST", "Diagenonde", "Upstate", "ABCAM", "Wako", "none", "0", "", "millipore", " Abcam",
            "Millipore/Upstate", "novus BIOLOGICALS", None]
    out = {r.raw_vendor: (r.vendor, r.error) for r in run(
        spark, N.normalize_vendors, [(x,) for x in rows], "raw_vendor string")}
    assert out["CST"] == ("Cell Signaling Technology", False)
    assert out["Diagenonde"] == ("Diagenode", False)
    assert out["Upstate"] == ("Millipore", False)
    assert out["ABCAM"] == ("Abcam", False)
    assert out["Wako"] == ("Wako", False)
    assert out["none"] == (None, False) and out["0"] == (None, False) and out[""] == (None, False)
    for bad in ("millipore", " Abcam", "Millipore/Upstate"):
        assert out[bad] == (None, True)
    assert out["novus BIOLOGICALS"] == ("Novus Biologicals", False)
    assert out[None] == (None, False)


CATALOG_CASES = [
    ("Abcam", "AB8895-100", "ab8895"), ("Abcam", "08895", "ab8895"),
    ("Abcam", "ab8895 (discontinued)", "ab8895"), ("Abcam", "EP964Y", "ab52946"),
    ("Abcam", "a9050", "ERR"), ("Abcam", "8895-100", "ab8895"), ("Abcam", " 8895", "ERR"), ("Active Motif", "+39133", "ERR"),
    ("CST", "9751", "9751S"), ("CST", "9751s", "9751S"), ("CST", "9751B", "9751S"),
    ("CST", "pAb-037-050,9751S", "9751S"), ("CST", "9751L", "ERR"),
    ("Active Motif", "AM39133", "39133"), ("Active Motif", "am-39-133", "39133"),
    ("Active Motif", "AR-0108", "AR-0108"), ("Active Motif", "AR-0109", "ERR"),
    ("Upstate", "Upstate 07-449", "07-449"), ("Millipore", "Millipore 07-449", "07-449"),
    ("Millipore", "up07-449", "07-449"), ("Millipore", "UP07-449", "UP07-449"),
    ("Diagenode", "pAb05605", "pAb-056-050"), ("Diagenode", "cs037100", "CS-037-100"),
    ("Diagenode", "pAb-037-050,9751S", "pAb-037-050"), ("Diagenode", "mAb-037-050", "ERR"),
    ("Wako", "0", None), ("Wako", "none", None), (None, "123", "ERR"), ("bogus", "123", "ERR"),
    ("Wako", "300-00005", "300-00005"),
]


@pytest.mark.parametrize("vendor,raw,expected", CATALOG_CASES)
def test_catalog_ids(spark, vendor, raw, expected):
    (row,) = run(spark, N.normalize_catalog_ids, [(vendor, raw)], "raw_vendor string, raw_catalog_id string")
    assert (row.catalog_id, row.error) == ((None, True) if expected == "ERR" else (expected, False))


LOT_CASES = [
    ("Abcam", "Lot#00123", "123"), ("Abcam", "u123", "123"), ("Abcam", "lot 43404", "43404"), ("Active Motif", " +007\t", "7"), ("Abcam", "u-0", "0"), ("Abcam", "-5", "-5"), ("Abcam", "5 5", "ERR"), ("Active Motif", "+", "ERR"),
    ("Abcam", "GR1-1", "GR1-1"), ("Abcam", "6F8-D9", "6F8-D9"), ("Abcam", "gr1-1", "ERR"),
    ("Abcam", "Lot GR1-1", "ERR"), ("Abcam", "Lot #123", "ERR"),
    ("Active Motif", "01008001", "1008001"), ("Active Motif", "A1", "ERR"),
    ("Diagenode", "A93-0042", "A930042"), ("Millipore", "dam15x", "DAM15X"),
    ("Millipore", "Dam15", "Dam15"), ("CST", "Lot 2", " 2"), ("CST", "Unknown", None),
    (None, "123", "ERR"), ("Wako", "Lot#", None),
]


@pytest.mark.parametrize("vendor,raw,expected", LOT_CASES)
def test_lot_numbers(spark, vendor, raw, expected):
    (row,) = run(spark, N.normalize_lot_numbers, [(vendor, raw)], "raw_vendor string, raw_lot string")
    assert (row.lot_number, row.error) == ((None, True) if expected == "ERR" else (expected, False))


def test_targets_sex_protocols(spark):
    out = {r.raw_target: r.target for r in run(spark, N.normalize_targets,
                                                [("Histone H3K4Me3",), ("H3K9Ac",), ("MeCP2",), ("Histone",)],
                                                "raw_target string")}
    assert out == {"Histone H3K4Me3": "H3K4me3", "H3K9Ac": "H3K9ac", "MeCP2": "meCP2", "Histone": None}
    df = spark.createDataFrame([("female", "MALE", None), (None, "Female", "?"), ("M", None, None),
                                (" male", None, None)], "a string, b string, c string")
    got = [r.s for r in df.select(N.sex_rule("a", "b", "c").alias("s")).collect()]
    assert got == ["Male", "Female", None, None]
    prot = {r.raw_protocol: (r.protocol, r.error) for r in run(
        spark, N.normalize_protocols, [("Farnham lab protocol",), ("standard",), ("farnham",), ("",)],
        "raw_protocol string")}
    assert prot == {"Farnham lab protocol": ("Farnham", False), "standard": (None, False),
                    "farnham": (None, True), "": (None, False)}


def _amounts(spark, fn, values):
    rows = run(spark, fn, [(v,) for v in values], "raw_amount string")
    return {r.raw_amount: ("ERR" if r.error else (r.amount, r.value, r.unit)) for r in rows}


def test_reagent_amounts(spark):
    out = _amounts(spark, N.normalize_reagent_amounts,
                   ["~5 micrograms", "3-5 ug", "10 ul", "n/a", "5 UG", "3-5 micrograms"])
    assert out["~5 micrograms"] == ("5", 5.0, "ug")
    assert out["3-5 ug"] == ("3-5", None, "ug")
    assert out["10 ul"] == ("10", 10.0, "ul")
    assert out["n/a"] == (None, None, None)
    assert out["5 UG"] == "ERR" and out["3-5 micrograms"] == "ERR"


def test_bead_and_chromatin_amounts(spark):
    beads = _amounts(spark, N.normalize_bead_amounts, ["1,500,000", "20 uL bed volume", "500", "1,000 ul",
                                                       "25 ul (CST)", "standard"])
    assert beads["1,500,000"] == ("1500000", 1500000.0, "count")
    assert beads["20 uL bed volume"] == ("20", 20.0, "ul")
    assert beads["25 ul (CST)"] == ("25", 25.0, "ul")
    assert beads["500"] == "ERR" and beads["1,000 ul"] == "ERR"
    assert beads["standard"] == (None, None, None)
    chrom = _amounts(spark, N.normalize_chromatin_amounts,
                     ["1 to 2 Million Cells", "500 ng", "25 Micrograms", "1 to 2 micrograms", "5 mg"])
    assert chrom["1 to 2 Million Cells"] == ("1-2", None, "million cells")
    assert chrom["500 ng"] == ("500", 500.0, "ng")
    assert chrom["25 Micrograms"] == ("25", 25.0, "ug")
    assert chrom["1 to 2 micrograms"] == "ERR" and chrom["5 mg"] == "ERR"


def test_carry_forward_amounts(spark):
    # Rows in order 1, 2, 3 across two buckets of width 2: gap, value, gap.
    df = spark.createDataFrame([(1, None, None, None), (2, "20", 20.0, "ul"), (3, None, None, None),
                                (5, None, None, None)],
                               "order_key long, beads_amount string, beads_value double, beads_unit string")
    out = N.carry_forward_amounts(df, groups=(("beads_amount", "beads_value", "beads_unit"),),
                                  bucket_width=2).orderBy("order_key").collect()
    assert [(r.beads_amount, r.beads_value, r.beads_unit) for r in out] == [
        (None, None, None), ("20", 20.0, "ul"), ("20", 20.0, "ul"), ("20", 20.0, "ul")]
