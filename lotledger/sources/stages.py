"""Stage tables that a restarted run can trust.

Every attempt to write a stage goes to a fresh folder; only after the write
has committed is a small marker file written that names that folder. A
reader trusts a stage only through its marker, so a stopped run's partial
output is never read as complete, and nothing has to be deleted. Markers go
through Hadoop's FileSystem API so they work on any shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """Folder of the completed attempt of a stage, or None."""
    fs, marker = _fs(spark, f"{stage_dir}/{MARKER}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{stage_dir}/{name}" if name else None


def mark_complete(spark: SparkSession, stage_dir: str, attempt: str) -> None:
    fs, marker = _fs(spark, f"{stage_dir}/{MARKER}")
    out = fs.create(marker, True)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()


def write_once(spark: SparkSession, stage_dir: str, write) -> str:
    """Call write(path) for a new attempt folder, then mark it complete; return the folder."""
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    path = f"{stage_dir}/{attempt}"
    write(path)
    mark_complete(spark, stage_dir, attempt)
    return path


def write_stage_once(spark: SparkSession, stage_dir: str, df: DataFrame, fmt: str = "parquet") -> str:
    """Write a stage to a new attempt folder and mark it complete; return that folder."""
    def write(path):
        writer = df.write.mode("error")
        writer.parquet(path) if fmt == "parquet" else writer.text(path)
    return write_once(spark, stage_dir, write)


def ensure_stage(spark: SparkSession, stage_dir: str, build, schema: T.StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Reuse a completed stage, or build and write it; return a DataFrame over the stage."""
    path = completed_attempt(spark, stage_dir)
    if path is None:
        path = write_stage_once(spark, stage_dir, build(), fmt)
    if fmt != "parquet":
        return spark.read.text(path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def publish(spark: SparkSession, label: str, table: DataFrame,
            quarantine: DataFrame | None = None, extra: dict | None = None) -> DataFrame:
    """Write a job's output table (with its quarantine and any side tables); return it read back.

    The table and its quarantine usually come from one flagged plan. They are
    written in one job as a single dataset partitioned by an ``accepted``
    flag, each side packed in its own struct column. The two branches share
    their scans and shuffles (Spark reuses identical exchanges within a
    query), so the job's input is read and shuffled once, and the written
    sides are read back with partition pruning. The returned DataFrame reads
    the written table, so later steps start from stored data rather than
    replaying the job.
    """
    from pyspark.sql import functions as F

    from lotledger.session import new_work_dir
    root = new_work_dir(spark, label)
    for name, df in (extra or {}).items():
        write_stage_once(spark, f"{root}/{name}", df)
    if quarantine is None:
        path = write_stage_once(spark, f"{root}/table", table)
        return spark.read.schema(table.schema).parquet(path)
    t_type, q_type = table.schema, quarantine.schema
    kept = table.select(F.struct(*table.columns).alias("row"),
                        F.lit(None).cast(q_type).alias("rejected"), F.lit(True).alias("accepted"))
    dropped = quarantine.select(F.lit(None).cast(t_type).alias("row"),
                                F.struct(*quarantine.columns).alias("rejected"),
                                F.lit(False).alias("accepted"))

    def write(path):
        kept.unionByName(dropped).write.mode("error").partitionBy("accepted").parquet(path)
    path = write_once(spark, f"{root}/table", write)
    return read_published(spark, path, t_type, q_type)


def publish_checked(spark: SparkSession, label: str, checked: DataFrame, columns: list[str],
                    quarantine_columns: list[str]) -> DataFrame:
    """Write rows with an ``errors`` array as a table and its quarantine; return the table read back.

    Each row is made once and goes to the side that its errors name, so the
    rules in front of it run once. Stored like the result of ``publish``.
    """
    from pyspark.sql import functions as F

    from lotledger.session import new_work_dir
    t_type, q_type = checked.select(*columns).schema, checked.select(*quarantine_columns).schema
    accepted = F.size("errors") == 0
    sides = checked.select(F.when(accepted, F.struct(*columns)).alias("row"),
                           F.when(~accepted, F.struct(*quarantine_columns)).alias("rejected"), accepted.alias("accepted"))
    path = write_once(spark, f"{new_work_dir(spark, label)}/table",
                      lambda path: sides.write.mode("error").partitionBy("accepted").parquet(path))
    return read_published(spark, path, t_type, q_type)


def read_published(spark: SparkSession, path: str, table_type: T.StructType,
                   quarantine_type: T.StructType, side: str = "table") -> DataFrame:
    """One side of a table written by ``publish`` with a quarantine.

    Read with the declared schema, so a side with no rows (no partition
    folder) reads as empty; the filter on the partition column prunes the
    other side's files.
    """
    from pyspark.sql import functions as F
    schema = T.StructType([T.StructField("row", table_type), T.StructField("rejected", quarantine_type),
                           T.StructField("accepted", T.BooleanType())])
    df = spark.read.schema(schema).parquet(path)
    if side == "table":
        return df.where(F.col("accepted")).select("row.*")
    return df.where(~F.col("accepted")).select("rejected.*")
