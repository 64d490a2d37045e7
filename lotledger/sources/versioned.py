"""Versioned tables on plain shared storage: snapshot per version, atomic commit.

A versioned table is a folder of snapshot folders plus commit markers. A
commit writes every part of the new version into a fresh folder first and
only then puts the marker file '_commit-<seq>' in place, which names the folder.
The marker's name depends on the sequence number alone and it is never
overwritten, so of two writers that start from the same version only one can
commit. A writer that stops before leaves no marker and blocks nobody. A
reader takes the highest marker, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

PREFIX = "_commit-"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _sequences(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root = _fs(spark, table_dir)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(int(name[len(PREFIX):]) for name in names if name.startswith(PREFIX))


def _folder(spark: SparkSession, table_dir: str, seq: int) -> str | None:
    """Folder that a marker names; None while it is still being written."""
    fs, marker = _fs(spark, f"{table_dir}/{PREFIX}{seq:010d}")
    stream = fs.open(marker)
    try:
        return spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def committed_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """(sequence, folder) of every committed version, oldest first."""
    found = [(seq, _folder(spark, table_dir, seq)) for seq in _sequences(spark, table_dir)]
    return [(seq, folder) for seq, folder in found if folder]


def current_version(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    for seq in reversed(_sequences(spark, table_dir)):
        if folder := _folder(spark, table_dir, seq):
            return seq, folder
    return None


def read_version(spark: SparkSession, table_dir: str, schemas: dict) -> dict[str, DataFrame] | None:
    """The parts of the current version, read with their declared schemas; None if never committed."""
    current = current_version(spark, table_dir)
    if current is None:
        return None
    folder = f"{table_dir}/{current[1]}"
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in schemas.items()}


def commit_version(spark: SparkSession, table_dir: str, parts: dict[str, DataFrame],
                   expected: tuple[int, str] | None) -> tuple[int, str]:
    """Write the parts as the next version and commit it.

    ``expected`` is the version the parts were computed from; if another
    writer committed since, the commit is refused rather than silently
    losing that writer's changes.
    """
    # A marker without content is what an earlier writer left that stopped; its number is passed over.
    known = _sequences(spark, table_dir)
    current = next(((n, name) for n in reversed(known) if (name := _folder(spark, table_dir, n))), None)
    if current != expected:
        raise RuntimeError(f"{table_dir} changed while a new version was being written")
    folder = f"v-{uuid.uuid4().hex[:16]}"
    for name, df in parts.items():
        df.write.mode("error").parquet(f"{table_dir}/{folder}/{name}")
    seq = max(known, default=0) + 1
    # The marker is written in the version's own folder and then renamed, so it never appears half written.
    fs, draft = _fs(spark, f"{table_dir}/{folder}/{PREFIX}draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(folder.encode("utf-8")))
    finally:
        out.close()
    if not _renamed(spark, draft, _fs(spark, f"{table_dir}/{PREFIX}{seq:010d}")[1]):
        raise RuntimeError(f"{table_dir}: version {seq} was committed by another writer")
    return seq, folder


def _renamed(spark: SparkSession, source, target) -> bool:
    """Rename without overwriting; False if the target is there already."""
    options = spark._jvm.org.apache.hadoop.fs.Options.Rename
    none = spark._sc._gateway.new_array(options, 0)
    files = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark._jsc.hadoopConfiguration())
    try:
        files.rename(source, target, none)
    except Py4JJavaError as refused:
        if "FileAlreadyExists" in str(refused.java_exception):
            return False
        raise
    return True
