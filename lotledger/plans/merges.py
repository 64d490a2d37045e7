"""Incremental maintenance of the clean sample table and the validation table.

Both tables are kept as versioned snapshots (``lotledger.sources.versioned``)
together with the newest capture seen per key. Applying a batch of new
captures re-cleans only the keys whose newest capture changed, carries every
other row over untouched, and commits the result as one new version. A batch
that changes nothing commits nothing, so replaying a batch after a failure
is harmless.

Plan shape per batch: one aggregation picks the batch's newest capture per
key; one join against the stored (key, time, digest) rows finds the keys
that moved; the old rows of those keys are removed with a left anti join,
which AQE turns into a broadcast join when the batch is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.operators import captures
from lotledger.operators import validations as V
from lotledger.operators.quality import enforce_rules
from lotledger.plans.samples import CLEANED_KEYS, checked_samples, raw_samples_from
from lotledger.schemas import CLEAN_SAMPLES, VALIDATION_TABLE
from lotledger.session import materialize
from lotledger.sources.versioned import commit_version, current_version, read_version

SAMPLE_CAPTURES = T.StructType([T.StructField("sample_id", T.StringType()),
                                T.StructField("captured_at", T.TimestampType()),
                                T.StructField("digest", T.StringType())])
SAMPLE_QUARANTINE = T.StructType([T.StructField("sample_id", T.StringType()),
                                  T.StructField("errors", T.ArrayType(T.StringType()))])
SAMPLE_PARTS = {"clean": CLEAN_SAMPLES, "quarantine": SAMPLE_QUARANTINE, "captures": SAMPLE_CAPTURES}

PAGE_CAPTURES = T.StructType([T.StructField("crawl_id", T.LongType()),
                              T.StructField("page_no", T.LongType()),
                              T.StructField("captured_at", T.TimestampType()),
                              T.StructField("capture_id", T.LongType())])
PAGE_QUARANTINE = T.StructType([T.StructField("crawl_id", T.LongType()),
                                T.StructField("page_no", T.LongType()),
                                T.StructField("raw_vendor", T.StringType()),
                                T.StructField("raw_catalog_id", T.StringType()),
                                T.StructField("raw_lot", T.StringType()),
                                T.StructField("errors", T.ArrayType(T.StringType()))])
VALIDATION_PARTS = {"tests": VALIDATION_TABLE, "quarantine": PAGE_QUARANTINE, "captures": PAGE_CAPTURES}


def _newer(batch: DataFrame, stored: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Batch rows whose (order...) tuple is greater than the stored one, or whose key is new.

    The stored rows are first narrowed to the batch's keys with a left semi
    join, whose small right side can be broadcast; a batch then scans the
    stored table but does not shuffle it.
    """
    b = batch.alias("b")
    touched = stored.join(batch.select(*keys), keys, "left_semi")
    s = touched.select(*keys, F.struct(*order).alias("_stored")).alias("s")
    joined = b.join(s, keys, "left")
    return joined.where(F.col("_stored").isNull() | (F.struct(*[F.col(f"b.{c}") for c in order])
                                                      > F.col("_stored"))).drop("_stored")


def read_clean_samples(spark: SparkSession, table_dir: str) -> dict[str, DataFrame] | None:
    """Current clean table, quarantine and newest-capture rows; None before the first batch."""
    return read_version(spark, table_dir, SAMPLE_PARTS)


def upsert_clean_samples(spark: SparkSession, table_dir: str, listing: DataFrame,
                         batch: DataFrame) -> dict[str, DataFrame]:
    """Merge a batch of sample captures into the clean sample table under table_dir.

    listing: the sample listing (five columns); batch: sample_records rows.
    The first batch builds the table (listed ChIP samples without a capture
    go to the quarantine). Later batches replace the clean or quarantine row
    of each sample whose newest capture is in the batch and insert new
    samples; every other row is carried over. Returns the current version.
    """
    expected = current_version(spark, table_dir)
    current = read_clean_samples(spark, table_dir)
    index = captures.distinct_samples(captures.chip_sample_index(listing))
    # The newest capture of each sample is found by its time and digest; record bodies stay where they are read.
    moved = captures.newest_per_key(batch.select("sample_id", "captured_at", F.sha2("body", 256).alias("digest")),
                                    ["sample_id"], ["captured_at", "digest"], [], count_as=None)
    if current is not None:
        # Written first: every part of the new version leaves out these samples.
        moved = materialize(spark, _newer(moved, current["captures"], ["sample_id"], ["captured_at", "digest"]),
                            "moved-samples")
        if moved.isEmpty():
            return current
        ids = moved.select("sample_id")
        index, batch = (table.join(ids, "sample_id", "left_semi") for table in (index, batch))
    # Written first: the table and its quarantine would each clean all samples.
    checked = materialize(spark, checked_samples(raw_samples_from(index, batch, keys=CLEANED_KEYS)), "checked-samples")
    accepted, rejected = enforce_rules(checked, "quarantine")
    parts = {"clean": accepted, "quarantine": rejected.select("sample_id", "errors"), "captures": moved}
    if current is not None:
        parts = {name: current[name].join(ids, "sample_id", "left_anti").unionByName(rows) for name, rows in parts.items()}
    commit_version(spark, table_dir, parts, expected)
    return read_clean_samples(spark, table_dir)


def read_validation_table(spark: SparkSession, table_dir: str) -> dict[str, DataFrame] | None:
    """Current validation tests, quarantined pages and newest-capture rows; None before the first batch."""
    return read_version(spark, table_dir, VALIDATION_PARTS)


def merge_validation_pages(spark: SparkSession, table_dir: str, batch: DataFrame) -> dict[str, DataFrame]:
    """Merge a batch of validation page captures into the validation table under table_dir.

    Every test of a page (crawl_id, page_no) whose newest capture is in the
    batch is deleted and the tests of that capture are inserted; a page whose
    header breaks a rule moves to the quarantine instead. Other pages are
    carried over. Returns the current version.
    """
    expected = current_version(spark, table_dir)
    latest = captures.latest_validation_captures(batch).select(
        "crawl_id", "page_no", "captured_at", "capture_id", "body")
    keys = ["crawl_id", "page_no"]
    if expected is None:
        moved = latest
        base = None
    else:
        base = read_validation_table(spark, table_dir)
        moved = _newer(latest, base["captures"], keys, ["captured_at", "capture_id"])
        if moved.isEmpty():
            return base
    tests, rejected = V.validation_table_from(moved.select("capture_id", "crawl_id", "page_no", "body"))
    stamps = moved.select(*keys, "captured_at", "capture_id")
    if base is None:
        parts = {"tests": tests, "quarantine": rejected, "captures": stamps}
    else:
        pages = moved.select(*keys)
        parts = {
            "tests": base["tests"].join(pages, keys, "left_anti").unionByName(tests),
            "quarantine": base["quarantine"].join(pages, keys, "left_anti").unionByName(rejected),
            "captures": base["captures"].join(pages, keys, "left_anti").unionByName(stamps),
        }
    commit_version(spark, table_dir, parts, expected)
    return read_validation_table(spark, table_dir)
