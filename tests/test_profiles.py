"""Attribute profile, sample versions, species guide, label conflicts and price index, on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lotledger.operators import attributes, summary, validations
from lotledger.plans import samples
from lotledger.sources.tables import read_capture, read_sample_index

LISTING = "sample_id string, sample_name string, experiment string, na_accession string, center string"
RECORDS = "sample_id string, captured_at timestamp, body string"


def at(year, day=1):
    return dt.datetime(year, 6, day)


def record(**values):
    return "".join(f"!Sample_characteristics_ch1 = {k}: {v}\n" for k, v in values.items())


def test_attribute_profile(spark):
    newest = spark.createDataFrame([
        ("a", {"Sex": "m", "donor_sex": "m", "pooled": ""}), ("b", {"Sex": "f", "sex": "x"}), ("c", {"Sex": "f", " s-E_x ": ""}),
        ("d", {"Sex": "m"}), ("e", {"Sex": ""}), ("f", {}), ("g", None)], "sample_id string, attributes map<string,string>")
    got = {r.key: tuple(r)[1:] for r in attributes.attribute_profile(newest, ["Sex", "sex"]).collect()}
    odd = " s-E_x "
    assert got == {"Sex": (5, 4, 2, "f", 2, [odd, "sex"], True), "sex": (1, 1, 1, "x", 1, [odd, "Sex"], True),
                   odd: (1, 0, 0, None, 0, ["Sex", "sex"], False), "donor_sex": (1, 1, 1, "m", 1, [], False),
                   "pooled": (1, 0, 0, None, 0, [], False)}
    assert attributes.attribute_profile(newest.where("false"), ["Sex"]).count() == 0


def test_sample_versions(spark):
    listing = spark.createDataFrame([(s, "H9 cell line", "H3K4me3", "", "UCSD") for s in ("s1", "s1", "s2", "s3")], LISTING)
    bodies = [(1, record(sex="male")), (2, record(sex="Male", note="new")), (3, record(sex="female")), (3, record(sex="female")),
              (4, record(sex="male")), (5, record(chip_protocol="?")), (6, record(chip_antibody_provider="?")), (7, "")]
    records = spark.createDataFrame([("s1", at(2012, day), body) for day, body in bodies]
                                    + [("s2", None, record(sex="male")), ("unlisted", at(2012), "")], RECORDS)
    got = samples.sample_versions(listing, records).orderBy("valid_from").collect()
    assert [(r.sample_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.accepted, r.sex) for r in got] == [
        ("s1", 1, 3, True, "Male"), ("s1", 3, 4, True, "Female"), ("s1", 4, 5, True, "Male"), ("s1", 5, 7, False, None),
        ("s1", 7, None, True, None)]


def test_versions_give_the_clean_table_of_any_date(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    listing, records = read_sample_index(spark, data_dir), read_capture(spark, data_dir, "sample_records")
    time = records.agg(F.percentile_approx(F.unix_timestamp("captured_at"), 0.7)).first()[0]
    then = F.timestamp_seconds(F.lit(time))
    history = samples.sample_versions(listing, records)
    current = history.where(F.col("accepted") & (F.col("valid_from") <= then) & F.coalesce(F.col("valid_to") > then, F.lit(True)))
    clean, _ = samples.clean_samples_from(samples.raw_samples_from(listing, records.where(F.col("captured_at") <= then)))
    columns = ["sample_id", *samples.VERSIONED_COLUMNS]
    got, want = (sorted(map(str, df.select(*columns).collect())) for df in (current, clean))
    assert got == want and got


def test_species_validation_guide(spark):
    rows = [("Histone H3K4Me3", "1", "Fly", "Passed", "B"), ("H3K4me3", "1", "Fly", "Failed", "A"), ("H3K4me3", "2", "Fly", "Passed", "A"),
            ("H3K4me3", "2", "Fly", "Passed", "A"), ("H3K4me3", "1", None, "Passed", None), ("H3K4me3", "2", None, "Failed", "C"),
            ("H3K4me3", "2", "Worm", None, "C"), (None, "2", "Worm", "Passed", "C"), ("H3K4me3", None, "Worm", "Passed", "C")]
    tests = spark.createDataFrame([(t, "Abcam", "ab1", lot, s, "Dot blot", r, lab) for t, lot, s, r, lab in rows],
                                  "target string, vendor string, catalog_id string, lot_number string, species string, "
                                  "method string, result string, lab string")
    assert {r.species: tuple(r)[5:] for r in validations.species_validation_guide(tests).collect()} == {
        "Fly": (4, 3, 1, ["A", "B"], ["A"], True), None: (2, 1, 1, [], ["C"], False), "Worm": (1, 0, 0, [], [], False)}


def test_mislabelled_samples(spark):
    clean = spark.createDataFrame([
        ("fits", "Histone H3K4Me3", "H3K4ME3", "Abcam", "ab1"), ("input", "ChIP-Seq Input", "H3K4me3", "Abcam", None),
        ("product", None, "H3K9ac", "Abcam", "ab1"), ("both", "H3K4me3", "H3K9ac", "Abcam", "ab1"), ("unknown", "H3K9ac", None, "Abcam", "ab1"),
        ("unlisted", "H3K9ac", "H3K9ac", "Abcam", "ab2")],
        "sample_id string, experiment string, target string, vendor string, catalog_id string")
    targets = spark.createDataFrame([("Abcam", "ab1", ["H3K27me3", "H3K4me3"])], "vendor string, catalog_id string, product_targets array<string>")
    known = ["H3K27me3", "H3K4me3"]
    assert {r.sample_id: tuple(r)[5:] for r in summary.mislabelled_samples(clean, targets).collect()} == {
        "input": ([], True, False), "product": (known, False, True), "both": (known, True, True)}
