"""Session helpers: recommended settings, package shipping and work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins at runtime: it turns a
# shuffle join into a broadcast join only when the measured side is small, and
# splits skewed partitions of sort-merge joins (one product can hold a third
# of all samples).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Captured pages can be hundreds of kilobytes each; Python workers hold one batch at a time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.files.maxPartitionBytes": "128MB",
    # Streaming state (newest capture per key) lives off-heap in RocksDB, so a
    # large key space neither fills the executor heap nor stalls on GC.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "lotledger",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (idempotent per context).

    Jobs that run Python over captured pages (mapInArrow) need the markup
    helpers on every executor. On a cluster the package is deployed with the
    application (``--py-files``) and nothing is done here; in local mode the
    package is zipped once into a private folder and added to the context.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="lotledger-pkg-")
    archive = os.path.join(out_dir, "lotledger.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def work_root(spark: SparkSession) -> str:
    """Shared folder for stage tables, checkpoints and streaming state.

    Read from ``spark.checkpoint.dir`` (the cluster's shared folder). Only in
    local mode, where nothing is shared anyway, is a private folder created
    and set when the setting is missing.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="lotledger-work-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, label: str):
    """Write a (small, derived) table once to the shared work folder and read it back.

    Used where several branches of one job consume the same aggregate: the
    optimizer would otherwise push each branch's filters into its own copy
    of the aggregate and compute the expensive input several times. The
    written table also cuts the lineage, so a lost executor does not replay
    the whole job.
    """
    path = new_work_dir(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
