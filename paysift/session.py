"""Session conventions shared by every job.

All event and storage times are UTC instants.  Text renderings (file names,
report bounds) are produced in UTC, so jobs pin the session time zone.

Intermediate results that must survive the loss of an executor are written
with reliable ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private folder, which is what unit tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_SHIPPED: set[str] = set()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and make the package importable by
    Python workers (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """In local mode, hand this package to the Python workers.

    A cluster deployment passes the package with ``--py-files`` or installs
    it on every node, as for any PySpark library; local sessions started from
    a checkout get it shipped here, once per SparkContext.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="paysift-pkg-")
    archive = os.path.join(folder, "paysift.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the SparkContext (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  A local-mode session without one gets a fresh
    private folder; a cluster session without one is a configuration error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: paysift writes "
                "intermediate results there so that jobs survive executor loss")
        configured = tempfile.mkdtemp(prefix="paysift-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/paysift/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it back: cuts the lineage, fixes nondeterministic choices (such as
    range-partition bounds and partition ids) for every later reader, and
    survives the loss of executors.  Unlike an RDD checkpoint it computes the
    plan only once and stores it columnar."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
