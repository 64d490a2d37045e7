"""Stage tables: publish with a quarantine, commit markers and versioned commits."""

from lotledger.session import new_work_dir
from lotledger.sources.stages import completed_attempt, publish, read_published, write_once
from lotledger.sources.versioned import commit_version, committed_versions, read_version


def test_publish_splits_table_and_quarantine(spark):
    table = spark.createDataFrame([(1, " 2"), (2, None)], "id int, lot string")
    rejected = spark.createDataFrame([(3, ["lot=x"])], "id int, errors array<string>")
    got = publish(spark, "test-publish", table, quarantine=rejected)
    assert sorted(map(tuple, got.collect())) == [(1, " 2"), (2, None)]
    path = got.inputFiles()[0].split("/accepted=")[0].replace("file:", "")
    back = read_published(spark, path, table.schema, rejected.schema, side="quarantine")
    assert [tuple(r) for r in back.collect()] == [(3, ["lot=x"])]


def test_publish_with_an_empty_side(spark):
    table = spark.createDataFrame([(1, "a")], "id int, lot string")
    none_rejected = spark.createDataFrame([], "id int, errors array<string>")
    assert [tuple(r) for r in publish(spark, "test-publish", table, quarantine=none_rejected).collect()] == [(1, "a")]
    empty = spark.createDataFrame([], "id int, lot string")
    rejected = spark.createDataFrame([(3, ["lot=x"])], "id int, errors array<string>")
    assert publish(spark, "test-publish", empty, quarantine=rejected).collect() == []


def test_unmarked_attempt_is_never_read(spark):
    stage = new_work_dir(spark, "test-stage")
    spark.range(3).write.parquet(f"{stage}/attempt-stopped")
    assert completed_attempt(spark, stage) is None
    path = write_once(spark, stage, lambda p: spark.range(5).write.parquet(p))
    assert completed_attempt(spark, stage) == path


def test_versions_commit_in_sequence(spark):
    table_dir = new_work_dir(spark, "test-versions")
    schema = spark.range(1).schema
    assert read_version(spark, table_dir, {"t": schema}) is None
    v1 = commit_version(spark, table_dir, {"t": spark.range(2)}, None)
    v2 = commit_version(spark, table_dir, {"t": spark.range(4)}, v1)
    assert [v for v in committed_versions(spark, table_dir)] == [v1, v2]
    assert read_version(spark, table_dir, {"t": schema})["t"].count() == 4
    try:
        commit_version(spark, table_dir, {"t": spark.range(1)}, v1)
        raise AssertionError("a stale writer must not commit")
    except RuntimeError:
        pass


def test_csv_stage_round_trip_keeps_text_exactly(spark):
    from lotledger.sources.tables import read_stage, write_stage
    # Made-up values for the test: padding, line breaks, quotes, commas, empty and NULL.
    rows = [("GSM1", " 2", "a\nb"), ("GSM2", "q\"uote", "x,y"), ("GSM3", None, "  "),
            ("GSM4", "", "\r\n"), ("GSM5", "0042", None)]
    df = spark.createDataFrame(rows, "sample_id string, lot_number string, note string")
    for fmt in ("csv", "parquet"):
        path = new_work_dir(spark, f"test-stage-{fmt}")
        write_stage(df, path, fmt)
        back = read_stage(spark, path, df.schema, fmt)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str), fmt
