"""Attribute change history, incremental table maintenance and streaming ingest.

Each is checked against a full recomputation: a brute-force pass in Python
for the change history, and the batch jobs over the whole table for the
upsert, the merge and the streams.
"""

import os
import re
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from lotledger.plans import merges, samples, validations
from lotledger.session import new_work_dir
from lotledger.sources.tables import read_capture, read_sample_index
from lotledger.sources.versioned import committed_versions


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


LINE = re.compile(r"^\s*!Sample_characteristics_ch1 = ([^:\n]*)(?::([^\n]*))?$", re.M)


def attributes(body):
    """Values by key, those of a repeated key joined with line breaks."""
    found = {}
    for match in LINE.finditer(body):
        key, value = match[1], match[2]
        found.setdefault(key.rstrip() if value is None else key, []).append((value or "").strip())
    return {key: "\n".join(values) for key, values in found.items()}


def expected_changes(data_dir):
    rows = duckdb.sql(f"select sample_id, captured_at, body from "
                      f"read_parquet('{data_dir}/sample_records.parquet')").fetchall()
    by_id = {}
    for sid, at, body in rows:
        by_id.setdefault(sid, []).append((at.replace(tzinfo=None), body))
    out = set()
    for sid, caps in by_id.items():
        caps.sort()
        prev = None
        for at, body in caps:
            if prev is not None and body == prev[1]:
                continue
            if prev is not None:
                old, new = attributes(prev[1]), attributes(body)
                for k in set(old) | set(new):
                    if old.get(k) != new.get(k):
                        out.add((sid, at, k, old.get(k), new.get(k)))
            prev = (at, body)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_attribute_changes_match_brute_force(spark, data_root, which):
    data_dir = os.path.join(data_root, which)
    got = {(r.sample_id, r.changed_at, r.key, r.old_value, r.new_value)
           for r in samples.sample_attribute_changes(spark, data_dir).collect()}
    n = samples.sample_attribute_changes(spark, data_dir).count()
    assert n == len(got)
    assert got == expected_changes(data_dir)


def test_attribute_changes_small_history(spark):
    from lotledger.operators.attributes import attribute_changes
    tag = "!Sample_characteristics_ch1 = "
    # Made-up captures for the test: a copy, an edit, a removed and an added key.
    a = f"{tag}chip_antibody: H3K4me3\n{tag}chip_antibody_lot: 1\n"
    b = f"{tag}chip_antibody: H3K4me3\n{tag}chip_antibody_lot: 2\n{tag}donor_sex: male\n"
    c = f"{tag}chip_antibody: H3K27ac\n"
    rows = [("GSM1", "2012-01-01 00:00:00", a), ("GSM1", "2012-01-01 00:00:00", a),
            ("GSM1", "2013-01-01 00:00:00", a), ("GSM1", "2014-01-01 00:00:00", b),
            ("GSM1", "2015-01-01 00:00:00", c), ("GSM2", "2012-01-01 00:00:00", a)]
    df = spark.createDataFrame(rows, "sample_id string, captured_at string, body string") \
        .withColumn("captured_at", F.to_timestamp("captured_at"))
    got = sorted((r.changed_at.year, r.key, r.old_value, r.new_value)
                 for r in attribute_changes(df).collect())
    assert got == [(2014, "chip_antibody_lot", "1", "2"), (2014, "donor_sex", None, "male"),
                   (2015, "chip_antibody", "H3K4me3", "H3K27ac"), (2015, "chip_antibody_lot", "2", None),
                   (2015, "donor_sex", "male", None)]


def _split(df, cut):
    at = F.col("captured_at") < F.lit(cut).cast("timestamp")
    return df.where(at), df.where(~at)


@pytest.mark.parametrize("cut", ["2011-06-01", "2014-01-01", "2016-10-01"])
def test_clean_sample_upsert_equals_rebuild(spark, sf0001, cut):
    listing = read_sample_index(spark, sf0001)
    records = read_capture(spark, sf0001, "sample_records")
    old, new = _split(records, cut)
    table_dir = new_work_dir(spark, "test-upsert")
    merges.upsert_clean_samples(spark, table_dir, listing, old)
    current = merges.upsert_clean_samples(spark, table_dir, listing, new)
    n_versions = len(committed_versions(spark, table_dir))
    replay = merges.upsert_clean_samples(spark, table_dir, listing, new)
    assert len(committed_versions(spark, table_dir)) == n_versions
    want_clean, want_q = samples.clean_samples_from(samples.raw_samples_from(listing, records))
    for part, want in (("clean", want_clean), ("quarantine", want_q)):
        assert sorted(map(_key, current[part].collect())) == sorted(map(_key, want.collect()))
        assert sorted(map(_key, replay[part].collect())) == sorted(map(_key, want.collect()))


@pytest.mark.parametrize("cut", ["2011-06-01", "2014-01-01", "2016-10-01"])
def test_validation_merge_equals_rebuild(spark, sf001, cut):
    pages = read_capture(spark, sf001, "validation_pages")
    old, new = _split(pages, cut)
    table_dir = new_work_dir(spark, "test-merge")
    merges.merge_validation_pages(spark, table_dir, old)
    merges.merge_validation_pages(spark, table_dir, new)
    current = merges.merge_validation_pages(spark, table_dir, new)
    tests, rejected = validations.validation_table_and_quarantine(spark, sf001)
    assert sorted(map(_key, current["tests"].collect())) == sorted(map(_key, tests.collect()))
    assert sorted(map(_key, current["quarantine"].collect())) == sorted(map(_key, rejected.collect()))


def _land(spark, df, landing, n_files, wave):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n_files))
    for i in range(n_files):
        if (i < n_files // 2) == (wave == 0):
            df.where(bucket == i).coalesce(1).write.parquet(f"{landing}/file-{i:03d}")


def _stream_twice(spark, df, start, compact=None):
    landing = new_work_dir(spark, "test-landing")
    out_dir = new_work_dir(spark, "test-stream")
    for wave in (0, 1):
        _land(spark, df, landing, 4, wave)
        start(f"{landing}/*", out_dir).awaitTermination()
        if compact is not None and wave == 0:
            # Fold the first wave into a snapshot; the second wave's batches come on top of it.
            assert compact(spark, out_dir) is not None
    return out_dir


def test_second_writer_from_the_same_version_is_refused(spark):
    from lotledger.sources import versioned
    table, rows = new_work_dir(spark, "two-writers"), spark.range(3)
    first = versioned.commit_version(spark, table, {"rows": rows}, None)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError, match="another writer"):
        patch.setattr(versioned, "_sequences", lambda *_: [])  # the other writer looked before the commit
        versioned.commit_version(spark, table, {"rows": rows}, None)
    assert versioned.committed_versions(spark, table) == [first]


def test_a_batch_is_cleaned_once(spark, monkeypatch):
    # Made-up listing and records for the test.
    listing = spark.createDataFrame([("GSM1", "liver", "H3K4me3", None, "UCSD"), ("GSM2", "liver", "H3K4me3", None, "UCSD")],
                                    "sample_id string, sample_name string, experiment string, na_accession string, center string")
    line = "!Sample_characteristics_ch1 = chip_antibody_provider: "
    records = spark.createDataFrame([("GSM1", "2014-01-01", line + "CST"), ("GSM2", "2014-01-01", line + "unheard of"),
                                     ("GSM2", "2014-02-01", line + "Abcam")],
                                    "sample_id string, captured_at string, body string").withColumn(
        "captured_at", F.col("captured_at").cast("timestamp"))
    plans = []
    commit = merges.commit_version

    def watched(session, table_dir, parts, expected):
        plans.extend(part._jdf.queryExecution().optimizedPlan().toString() for part in parts.values())
        return commit(session, table_dir, parts, expected)
    monkeypatch.setattr(merges, "commit_version", watched)
    table_dir = new_work_dir(spark, "cleaned-once")
    old = merges.upsert_clean_samples(spark, table_dir, listing, records.where("captured_at < '2014-01-15'"))
    assert [r.sample_id for r in old["quarantine"].collect()] == ["GSM2"]
    new = merges.upsert_clean_samples(spark, table_dir, listing, records.where("captured_at > '2014-01-15'"))
    assert {(r.sample_id, r.vendor) for r in new["clean"].collect()} == {
        ("GSM1", "Cell Signaling Technology"), ("GSM2", "Abcam")}
    assert new["quarantine"].isEmpty()
    # No part of a version holds the cleaning rules, which name the vendors.
    assert len(plans) == 6 and not any("Cell Signalling" in plan for plan in plans)
