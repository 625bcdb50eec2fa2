"""Publishing results under fixed names through Hadoop's FileSystem API, so they
land on whatever file system the cluster uses."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

# Files moved at the same time; each is a request to the file system.
CONCURRENT_MOVES = 16
# Spark's readers pass over names that begin with an underscore.
SUPERSEDED = "_superseded"


class Output(NamedTuple):
    """A published name and the staged file or folder to put there; none where
    the name is to be left empty.  With ``copied`` the staged one stays."""

    name: str
    staged: str | None
    copied: bool = False


def staged_parts(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """The folders of a partitioned write, by the value of ``column``."""
    return {path.rsplit(f"/{column}=", 1)[1]: path for path in _children(spark, folder) if f"/{column}=" in path}


def single_file(spark: SparkSession, folder: str) -> str:
    """The one data file that a partition was written to."""
    (path,) = (p for p in _children(spark, folder) if not p.rsplit("/", 1)[1].startswith(("_", ".")))
    return path


def _children(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _located(spark, folder)
    return [s.getPath().toString() for s in fs.listStatus(path)] if fs.exists(path) else []


def _located(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish(spark: SparkSession, outputs: list[Output], out: str, run: str) -> None:
    """Put staged results under their names in ``out``.  What an earlier run left
    there is moved aside, to ``_superseded/<run>``, and never deleted."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = out.rstrip("/")
    fs, aside = _located(spark, f"{root}/{SUPERSEDED}/{run}")
    fs.mkdirs(aside.getParent().getParent())
    there = {path.rsplit("/", 1)[1] for path in _children(spark, root)}
    if there & {output.name for output in outputs}:
        fs.mkdirs(aside)

    def move(source, target) -> None:
        # Staging may lie on another file system, which a rename can't cross.
        source_fs = source.getFileSystem(conf)
        if source_fs.getUri().equals(fs.getUri()):
            if not fs.rename(source, target):
                raise OSError(f"could not move {source} to {target}")
        else:
            jvm.org.apache.hadoop.fs.FileUtil.copy(source_fs, source, fs, target, False, conf)

    def put(output: Output) -> None:
        target = jvm.org.apache.hadoop.fs.Path(f"{root}/{output.name}")
        if output.name in there:
            move(target, jvm.org.apache.hadoop.fs.Path(aside, output.name))
        if output.copied:
            source = jvm.org.apache.hadoop.fs.Path(output.staged)
            jvm.org.apache.hadoop.fs.FileUtil.copy(source.getFileSystem(conf), source, fs, target, False, conf)
        elif output.staged is not None:
            move(jvm.org.apache.hadoop.fs.Path(output.staged), target)

    with ThreadPoolExecutor(max_workers=CONCURRENT_MOVES) as pool:
        list(pool.map(put, outputs))
