"""Removal of repeated passages of lines.

Every three consecutive lines form a window.  Of the windows with the same
lines, the first in the corpus stays; the lines that later ones cover go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import ROW_KEY, cut_lineage, with_row_keys

LINES = 3


def _windows(text: Column) -> Column:
    """Hashes of each run of LINES lines; a hash is null where all are blank."""
    blank = F.lit(0).cast("long")
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.when(
        F.trim(line) == "", F.struct(blank.alias("a"), blank.alias("b"))).otherwise(
        F.struct(F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b"))))
    shifted = [F.slice(lines, k + 1, F.greatest(F.size(lines) - (LINES - 1), F.lit(0))) for k in range(LINES)]

    def name(window: Column) -> Column:
        parts = [window[str(k)] for k in range(LINES)]
        some = parts[0]["a"] != 0
        for part in parts[1:]:
            some = some | (part["a"] != 0)
        return F.when(some, F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b")))

    zipped = F.arrays_zip(*(part.alias(str(k)) for k, part in enumerate(shifted)))
    return F.transform(zipped, name)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with repeated passages of lines removed from
    the texts, and two more columns: ``lines_before`` and ``lines_removed``.

    "First" is by id, then by place in the text.  Windows of blank lines are
    left alone, and so are texts of fewer than LINES lines.  A null text stays
    null and has no lines.  A null id comes before all others.  Rows that share
    an id are documents of their own, in the order in which they stand.
    """
    keyed, key = with_row_keys(docs, id_col), F.col(ROW_KEY)
    text = F.col(f"`{text_col}`")
    windows = (keyed.select(key.alias("key"), F.posexplode(_windows(text)).alias("at", "window"))
               .where("window is not null").select("key", "at", "window.a", "window.b"))
    first = cut_lineage(windows.groupBy("a", "b").agg(
        F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").select("a", "b", "first"))
    covered = (windows.join(first, ["a", "b"]).where(F.struct("key", "at") > F.col("first"))
               .groupBy("key").agg(F.collect_set("at").alias("starts"))
               .select(F.col("key").alias("__key"), F.array_distinct(F.flatten(F.transform(
                   "starts", lambda at: F.array(*(at + k for k in range(LINES)))))).alias("__covered")))

    joined = keyed.join(covered, key == F.col("__key"), "left").withColumn("__lines", F.split(text, "\n", -1))
    lines = F.col("__lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__covered"))
    cleaned = F.array_join(F.transform(kept, lambda i: lines[i]), "\n")
    before = F.coalesce(F.size(lines), F.lit(0))
    return joined.select(
        *(F.when(F.col("__covered").isNull() | text.isNull(), text).otherwise(cleaned).alias(c) if c == text_col
          else F.col(f"`{c}`") for c in docs.columns if c not in ("lines_before", "lines_removed")),
        F.greatest(before, F.lit(0)).alias("lines_before"),
        F.when(F.col("__covered").isNull() | text.isNull(), 0)
        .otherwise(F.size(lines) - F.size(kept)).alias("lines_removed"))
