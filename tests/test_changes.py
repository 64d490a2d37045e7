"""Summary differences, joins with missing keys, CSV records and page jobs, on small rows made up for the tests."""

import csv
import io
import random
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from lotledger.operators import attributes as A
from lotledger.operators import citations as C
from lotledger.operators import summary as SM
from lotledger.plans import samples, validations
from lotledger.schemas import LOT, SUMMARY, USAGE_KEYS
from lotledger.sources.tables import read_curated_list_csv, read_sample_listing_csv
from lotledger.sources.versioned import PREFIX, commit_version, read_version

AT = "2015-01-01 00:00:00"


def summary_table(spark, **rows):
    """Summary rows by lot: the given measures, NULL elsewhere."""
    data = [("H3K4me3", "H3K4me3", "Abcam", "ab1", lot, *[values.get(f.name) for f in SUMMARY.fields[5:]])
            for lot, values in rows.items()]
    return spark.createDataFrame(data, SUMMARY)


def test_summary_changes(spark):
    old = summary_table(spark, same={"n_citations": None}, gone={"n_experiments": 4},
                        moved={"n_citations": None, "lot_dot_blot_passed": 1, "used_for_cohort": None})
    new = summary_table(spark, same={"n_citations": None}, came={"n_experiments": 2, "n_citations": 0},
                        moved={"n_citations": 0, "lot_dot_blot_passed": 1, "used_for_cohort": False})

    def changes(a, b):
        return {r.lot_number: tuple(r)[5:] for r in SM.summary_changes(a, b).collect()}
    assert changes(old, new) == {
        "gone": ("removed", [], 4, None, None, None), "came": ("added", [], None, 2, None, 0),
        "moved": ("changed", ["n_citations", "used_for_cohort"], None, None, None, 0)}
    assert changes(new, new) == {}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes(new, old) == {k: (swap[s], c, b, a, d, e) for k, (s, c, a, b, e, d) in changes(old, new).items()}


def test_samples_without_a_lot_are_spread_over_tasks(spark):
    rows = [(f"GSM{i}", *[None] * 3) for i in range(400)] + [("GSM900", "Abcam", "ab1", None), ("GSM901", "Abcam", "ab1", "2")]
    listed = spark.createDataFrame(rows, "sample_id string, vendor string, catalog_id string, lot_number string")
    lots = spark.createDataFrame([("Abcam", "ab1", "2", 7)], "vendor string, catalog_id string, lot_number string, n long")
    off = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in off}
    try:
        for key, value in off.items():
            spark.conf.set(key, value)
        joined = SM.join_known(listed, lots, LOT).withColumn("task", F.spark_partition_id())
        sizes = {r.task: r["count"] for r in joined.groupBy("task").count().collect()}
        got = {r.sample_id: r.n for r in joined.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(sizes.values()) < 120 and len(got) == 402
    assert {k for k, n in got.items() if n is not None} == {"GSM901"}


def test_record_bodies_are_not_shuffled(spark, sf0001):
    checked = samples.checked_samples(samples.raw_sample_table(spark, sf0001))
    with redirect_stdout(io.StringIO()) as plan:
        checked.explain("formatted")
    exchanges = [part for part in plan.getvalue().split("\n\n") if ") Exchange" in part]
    assert exchanges and not any("body#" in part for part in exchanges)


def test_listing_from_csv_split_within_fields(spark, tmp_path):
    rng = random.Random(4)
    texts = ["", "a,b", 'say "x"', "two\nlines", "cr\r\nlf \n\n end\n", " pad ", "\\back\\", "NA", "00", '"', "\n", "é" * 30]
    rows = [[f"GSM{i}", *[rng.choice(texts) for _ in range(4)]] for i in range(200)]
    for part in range(2):
        with open(tmp_path / f"part-{part}.csv", "w", newline="") as out:
            writer = csv.writer(out, lineterminator="\r\n" if part else "\n")
            writer.writerow([" #GEO Accession", "Sample Name", "Experiment#", "NA Accession", "Center"])
            writer.writerows(rows[part::2])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
        got = [tuple(r) for r in read_sample_listing_csv(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(got, key=str) == sorted((tuple(v or None for v in row) for row in rows), key=str)


def test_curated_list_csv(spark, tmp_path):
    (tmp_path / "list.csv").write_text('Target,Vendor,Catalogue,Lot\nH3K4me3,Abcam,ab1,\n"a\nb",,"x, y",7\n')
    got = [tuple(r) for r in read_curated_list_csv(spark, str(tmp_path / "list.csv")).collect()]
    assert got == [("H3K4me3", "Abcam", "ab1", None), ("a\nb", None, "x, y", "7")]


def test_a_stopped_writer_does_not_block_the_next_commit(spark, tmp_path):
    table, one = str(tmp_path / "table"), spark.range(1)
    first = commit_version(spark, table, {"rows": one}, None)
    (tmp_path / "table" / f"{PREFIX}{first[0] + 1:010d}").touch()
    second = commit_version(spark, table, {"rows": spark.range(2)}, first)
    assert second[0] > first[0]
    assert read_version(spark, table, {"rows": one.schema})["rows"].count() == 2
    with pytest.raises(RuntimeError):
        commit_version(spark, table, {"rows": one}, first)


TAG = "!Sample_characteristics_ch1 = "
BODY = f"^SAMPLE = x\n {TAG}sex: Male \r\n{TAG}note: a\n{TAG}no colon\n{TAG}note: b: c\n!Other = sex: Female"


def test_attributes_of_records(spark):
    records = spark.createDataFrame([("GSM1", AT, BODY), ("GSM1", "2014-01-01 00:00:00", f"{TAG}sex: old"),
                                     ("GSM2", AT, "nothing")], "sample_id string, at string, body string").select(
        "sample_id", F.col("at").cast("timestamp").alias("captured_at"), "body")
    lines = [(r.pos, r.key, r.value) for r in A.extract_sample_attributes(records.where(F.year("captured_at") == 2015))
             .orderBy("pos").collect()]
    assert lines == [(1, "sex", "Male"), (2, "note", "a"), (3, "no colon", ""), (4, "note", "b: c")]
    wide = A.widen_attributes(A.newest_attributes(records), ["note", "sex", "Sex"], {"Sex": "upper"})
    assert sorted(map(tuple, wide.collect())) == [("GSM1", "a\nb: c", "Male", None), ("GSM2", None, None, None)]


def test_products_and_cohort_lots(spark):
    rows = [("H9 cell line", "Abcam", "ab1", "1"), ("H9 cell line", "Abcam", "ab1", "1"), ("h9 cell line", "Abcam", "ab1", "2"),
            ("H9 cell line", "Abcam", "ab1", None), ("x", None, "ab1", "1")]
    used = spark.createDataFrame(rows, "sample_name string, vendor string, catalog_id string, lot_number string")
    assert [tuple(r) for r in C.distinct_products(used).collect()] == [("Abcam", "ab1", 4, 2)]
    assert [tuple(r) for r in SM.cohort_lots(used).collect()] == [("Abcam", "ab1", "1", 2)]
    spaced = spark.createDataFrame([("Abcam", "ab1", "a 1"), ("Abcam", "ab1", "A 1"), ("Abcam", "ab1", "b")],
                                   "vendor string, catalog_id string, lot_number string")
    assert {(r.lot_number, r.folded, r.n_variants) for r in SM.lot_near_duplicates(spaced).collect()} == {
        ("a 1", "A1", 2), ("A 1", "A1", 2)}


def test_a_longer_company_name_counts_for_millipore(spark):
    kinds = "array<struct<pos:bigint,hit_vendor:string,hit_code:string,count_text:string>>"
    pages = spark.createDataFrame([("Millipore", "07-1", False, [(0, "EMD Millipore", "07-1", "12"), (1, "Abcam", "07-1", "3")]),
                                   ("Abcam", "ab1", False, [(0, "Abcam plc", "ab1", "5")])],
                                  f"query_vendor string, query_code string, no_matches boolean, hits {kinds}")
    products = spark.createDataFrame([("Millipore", "07-1"), ("Abcam", "ab1")], "vendor string, catalog_id string")
    accepted, rejected = C.product_citations(products, pages)
    assert [tuple(r) for r in accepted.collect()] == [("Millipore", "07-1", 12)]
    assert [tuple(r) for r in rejected.collect()] == [("Abcam", "ab1", "unmatched")]


def test_summary_is_in_key_order(spark):
    rows = summary_table(spark, b={}, a={}, B={})
    assert [r.lot_number for r in SM.order_summary(rows).select(*USAGE_KEYS).collect()] == ["B", "a", "b"]


def test_manifest_keeps_index_pages_without_a_total(spark):
    index = spark.createDataFrame([(1, '<div class="pagination_info">Showing <b>1 - 50</b> of <b>2</b></div>'), (2, "<html/>")],
                                  "crawl_id long, body string").withColumn("captured_at", F.lit(AT).cast("timestamp"))
    pages = spark.createDataFrame([(1, 2), (1, 2), (1, 9)], "crawl_id long, page_no long")
    manifest, rejected = validations.V.validation_page_manifest(index, pages)
    assert sorted(map(tuple, manifest.collect())) == [(1, 1, False, 0), (1, 2, True, 2)]
    assert [r.crawl_id for r in rejected.collect()] == [2]
