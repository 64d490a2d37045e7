"""Whole-table checks of the sample jobs against the rules written out in Python."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lotledger.operators.attributes import characteristic_entries, with_attribute_map
from lotledger.plans import samples as S

NON_CHIP = {"Bisulfite-Seq", "Digital genomic footprinting", "DNase hypersensitivity", "Exon array",
            "Expression array", "Genotyping array", "MeDIP-Seq", "MRE-Seq", "mRNA-Seq", "RRBS",
            "smRNA-Seq", "TAB-Seq", "Whole genome sequencing"}


def record(**attributes):
    """Made-up sample record for the tests."""
    return "".join(f"!Sample_characteristics_ch1 = {k}: {v}\n" for k, v in attributes.items())


# Made-up records, each with the row that cleaning must give or the rules that it breaks.
CLEANED = [
    (record(sex="MALE", chip_antibody="Histone H3K4Me3", chip_antibody_provider="ABCAM",
            chip_antibody_catalog="AB8580-100", chip_antibody_lot="Lot#00123", chip_protocol="Farnham lab protocol",
            chip_protocol_antibody_amount="~5 micrograms", chip_protocol_bead_amount="20 uL bed volume",
            chip_protocol_chromatin_amount="1 to 2 Million Cells"),
     {"sex": "Male", "target": "H3K4me3", "vendor": "Abcam", "catalog_id": "ab8580", "lot_number": "123",
      "protocol": "Farnham", "reagent_amount": "5", "reagent_value": 5.0, "reagent_unit": "ug",
      "beads_amount": "20", "beads_unit": "ul", "chromatin_amount": "1-2", "chromatin_value": None,
      "chromatin_unit": "million cells"}),
    (record(chip_antibody_provider="CST", chip_antibody_catalog="9751", chip_antibody_lot="Lot 2"),
     {"vendor": "Cell Signaling Technology", "catalog_id": "9751S", "lot_number": " 2", "sex": None}),
    (record(chip_antibody_provider="none", chip_antibody_catalog="0", chip_antibody_lot="Unknown"),
     {"vendor": None, "catalog_id": None, "lot_number": None}),
    (record(chip_antibody_provider="Abcam", chip_antibody_catalog="ab1", chip_antibody_lot="lot 43404"),
     {"vendor": "Abcam", "catalog_id": "ab1", "lot_number": "43404"}),
    (record(chip_antibody_provider="Abcam", chip_antibody_catalog="ab1", chip_antibody_lot="lot 43 404"), {"lot"}),
    (record(chip_antibody_provider="Abcam", chip_antibody_catalog="a9050"), {"catalog"}),
    (record(chip_antibody_provider="millipore"), {"vendor"}),
    (record(chip_protocol="farnham"), {"protocol"}),
    (None, {"missing_capture"}),
]


def test_filters_do_not_repeat_the_cleaning_rules(spark):
    raw = spark.createDataFrame([("GSM1", "liver", "H3K4me3", "UCSD", {"chip_antibody_provider": "CST"})],
                                "sample_id string, sample_name string, experiment string, center string, "
                                "attributes map<string, string>")
    clean, _ = S.clean_samples_from(raw)
    keyed = clean.dropna(subset=["target", "vendor", "catalog_id", "lot_number"])
    plan = keyed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Cell Signalling") == 1


def test_characteristic_lines(spark):
    # Made-up lines with odd white space, colons and line ends.
    tag = "!Sample_characteristics_ch1 = "
    body = (f"{tag}a: 1 \r\n\u2003{tag} b :\t2: 3\u00a0\nx {tag}c: 4\n{tag}\t\n{tag}no colon  \n{tag}d:\n\n"
            f"{tag}e: one\rtwo\n{tag}a:5\n{tag}\U0001f600: \U0001f600\n{tag}:")
    df = spark.createDataFrame([(body,), (None,), ("",)], "body string")
    whole, none, empty = (r[0] for r in df.select(characteristic_entries("body")).collect())
    assert [tuple(e) for e in whole] == [("a", "1"), (" b ", "2: 3"), ("no colon", ""), ("d", ""), ("e", "one\rtwo"),
                                         ("a", "5"), ("\U0001f600", "\U0001f600"), ("", "")]
    assert none is None and empty == []
    chosen = with_attribute_map(df, keys=["a", "d"]).collect()
    assert [r.attributes for r in chosen] == [{"a": "1\n5", "d": ""}, None, {}]


def test_clean_samples_small(spark):
    ids = [f"GSM{i}" for i in range(len(CLEANED))]
    listing = spark.createDataFrame([(i, "H9 cell line", "H3K4me3", "", "UCSD") for i in ids],
                                    "sample_id string, sample_name string, experiment string, na_accession string, "
                                    "center string")
    records = spark.createDataFrame([(i, "2012-01-01", body) for i, (body, _) in zip(ids, CLEANED) if body],
                                    "sample_id string, captured_at string, body string") \
        .withColumn("captured_at", F.to_timestamp("captured_at"))
    clean, quarantine = S.clean_samples_from(S.raw_samples_from(listing, records))
    rows = {r.sample_id: r.asDict() for r in clean.collect()}
    broken = {r.sample_id: r.errors for r in quarantine.collect()}
    for i, (_, want) in zip(ids, CLEANED):
        if isinstance(want, dict):
            assert {k: rows[i][k] for k in want} == want
        else:
            (rule,) = want
            assert len(broken[i]) == 1 and rule in broken[i][0].split("=")[0]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_chip_sample_is_accepted_or_rejected_once(spark, data_root, which):
    data_dir = os.path.join(data_root, which)
    clean, quarantine = S.clean_samples_from(S.raw_sample_table(spark, data_dir))
    accepted, rejected = [r.sample_id for r in clean.collect()], [r.sample_id for r in quarantine.collect()]
    listing = duckdb.sql(f"select distinct sample_id, experiment from "
                         f"read_parquet('{data_dir}/sample_listing.parquet')").fetchall()
    assert sorted(accepted + rejected) == sorted(i for i, experiment in listing if experiment not in NON_CHIP)
    lots = clean.where("vendor in ('Abcam', 'Active Motif') and lot_number rlike '^[ +-]'").count()
    assert lots == 0


def test_sample_record_attributes(spark):
    from lotledger.operators.attributes import with_attribute_map
    # Made-up record for the test, with CRLF ends, repeated and colon-less keys.
    body = ("^SAMPLE = GSM1\r\n!Sample_title = ignored\r\n!Sample_characteristics_ch1 = Sex: female\n"
            "!Sample_characteristics_ch1 = sex: MALE\n!Sample_characteristics_ch1 = note: ratio 1:2\n"
            "!Sample_characteristics_ch1 = note: a = b\n!Sample_characteristics_ch1 = pooled\n"
            "  !Sample_characteristics_ch1 = empty:   \n!Sample_characteristics_ch1 =\n")
    df = spark.createDataFrame([("GSM1", body), ("GSM2", "^SAMPLE = GSM2\n"), ("GSM3", None)],
                               "sample_id string, body string")
    got = {r.sample_id: r.attributes for r in with_attribute_map(df).collect()}
    assert got["GSM1"] == {"Sex": "female", "sex": "MALE", "note": "ratio 1:2\na = b",
                                                    "pooled": "", "empty": ""}
    assert got["GSM2"] == {} and got["GSM3"] is None


def test_listing_and_capture_bookkeeping(spark, sf001):
    listing = duckdb.sql(f"select * from read_parquet('{sf001}/sample_listing.parquet')").fetchall()
    chip = S.chip_sample_index(spark, sf001).count()
    assert chip == sum(1 for r in listing if r[2] is None or r[2] not in NON_CHIP)
    latest = S.latest_sample_captures(spark, sf001)
    want = duckdb.sql(f"select sample_id, count(*) from read_parquet('{sf001}/sample_records.parquet') "
                      f"group by 1").fetchall()
    assert {r.sample_id: r.n_captures for r in latest.collect()} == dict(want)
    missing = {r.sample_id for r in S.missing_sample_captures(spark, sf001).collect()}
    assert missing == {r[0] for r in listing if r[2] not in NON_CHIP} - {sid for sid, _ in want}
    orphans = {r.sample_id for r in S.orphan_sample_captures(spark, sf001).collect()}
    listed = {r[0] for r in listing}
    assert orphans == {sid for sid, _ in want} - listed


def test_rule_violations_size_the_quarantine(spark, sf001):
    rejected = {r.sample_id: r.errors for r in S.quarantined_samples(spark, sf001).collect()}
    want = {}
    for errors in rejected.values():
        for rule in {e.split("=", 1)[0] for e in errors}:
            want[rule] = want.get(rule, 0) + 1
    assert {r.rule: r.n_samples for r in S.sample_rule_violations(spark, sf001).collect()} == want


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_records_are_parsed_once_and_rules_stand_once(spark):
    from lotledger.functions.text import WS_CHARS, strip
    from lotledger.operators.attributes import with_attribute_map
    from lotledger.plans.samples import clean_samples_from
    tag = "!Sample_characteristics_ch1 = "
    body = f" {tag}a: 1\u3000\n{tag}b:\x1c2:3\n{tag}a:\n{tag}c\r\n{tag} \nx{tag}d: 4\n{tag}a: 5"
    parsed = with_attribute_map(spark.createDataFrame([(body,), (None,), ("",)], "body string"))
    assert [r.attributes for r in parsed.collect()] == [{"a": "1\n\n5", "b": "2:3", "c": ""}, None, {}]
    assert _optimized(parsed).count("split(body") == 1
    padded = spark.createDataFrame([(f"{c}a{c}b{c}",) for c in WS_CHARS] + [(WS_CHARS,)], "t string")
    assert [r[0] for r in padded.select(strip("t")).collect()] == [f"a{c}b" for c in WS_CHARS] + [""]
    assert all(chr(i).isspace() == (chr(i) in WS_CHARS) for i in range(0x10000))
    raw = spark.createDataFrame([], "sample_id string, sample_name string, center string, experiment string, "
                                    "attributes map<string,string>")
    filters = [line for line in _optimized(clean_samples_from(raw)[0]).splitlines() if "Filter" in line]
    assert not any("regexp_replace" in line for line in filters)


def test_lines_are_parsed_in_batches(spark):
    # Made-up records: some without lines, some with keys that repeat.
    tag = "!Sample_characteristics_ch1 = "
    want = {i: {f"k{j}": "\n".join(str(v) for v in range(i % 7) if v % 3 == j) for j in range(min(3, i % 7))} for i in range(1200)}
    rows = [(i, "".join(f"{tag}k{v % 3}: {v}\nfree text\n" for v in range(i % 7))) for i in want]
    parsed = with_attribute_map(spark.createDataFrame(rows, "id long, body string"))
    assert {r.id: r.attributes for r in parsed.collect()} == want
    assert "regexp_extract" not in _optimized(parsed)


def test_cleaning_steps_copy_few_columns(spark):
    raw = spark.createDataFrame([], "sample_id string, sample_name string, center string, experiment string, "
                                    "attributes map<string,string>")
    node, widths = S.flag_samples(raw)._jdf.queryExecution().optimizedPlan(), []
    while node.children().size():
        if node.nodeName() == "Generate":
            widths.append(node.output().size())
        node = node.children().apply(0)
    assert len(widths) > 2 and max(widths[1:]) <= 16
