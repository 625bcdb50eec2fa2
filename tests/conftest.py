"""Shared fixtures: one local Spark session for the whole run, the table
folders from TEST_DATA_DIR, and a DuckDB comparison of results."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["scored_txns", "txn_messages", "anchors", "offset_commits", "export_runs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("paysift-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paysift-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return sf_dir("sf0.01")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f"`{f.name}`").cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.col(f"`{f.name}`").cast("string").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = '"' + n.replace('"', '""') + '"'
        exprs.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(_norm(v) for v in r) for r in rows]


def _key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, str)
                 else (False, "s", v) for v in r)


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, rel_tol: float = 1e-9):
    names, want = duck_rows(data_dir, sql)
    assert list(df.columns) == list(names), (df.columns, names)
    got = spark_rows(df)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
