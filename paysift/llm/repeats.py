"""Finding every window of a text that occurs earlier in the corpus.

Windows are fixed numbers of symbols (bytes or words).  A ``Marker`` picks an
anchor in each window from its content alone, so equal windows have equal
anchors.  Neighbouring windows with the same anchor travel as one segment.
Segments are first compared as wholes; only where an anchor has different
surroundings are its windows compared one by one.  Names are 64-bit hashes of
content, which makes them the same in all tasks without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import NO_ID, ROW_KEY, cut_lineage, id_array, shuffle_partitions, slices, with_row_keys

SEGMENT = np.dtype([("anchor", "<u8"), ("context", "<u8"), ("id", "<i8"), ("start", "<u4"), ("count", "u1")])
WINDOW = np.dtype([("name", "<u8"), ("id", "<i8"), ("start", "<u4")])
MARK = np.dtype([("id", "<i8"), ("start", "<u4"), ("count", "u1"), ("open", "?")])
_PRIME = 2 ** 31 - 1


class Marker(Protocol):
    size: int

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor name, context name, row, first window and number of windows
        of each segment."""

    def windows(self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Names of single windows."""


def _id_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return ids % _PRIME * 48271 % _PRIME % buckets


def _id_bucket_column(buckets: int) -> Column:
    return (F.pmod(F.pmod(F.col("id"), F.lit(_PRIME)) * 48271, F.lit(_PRIME)) % buckets).cast("int")


def _dealt(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its records as bytes: all first bytes, then
    all second ones and so on, because ids and places compress well like that."""
    order = np.argsort(buckets.astype(np.uint16 if len(buckets) and buckets.max() < 1 << 16 else np.uint32), kind="stable")
    sorted_buckets, records = buckets[order], records[order]
    starts = np.flatnonzero(np.append(True, sorted_buckets[1:] != sorted_buckets[:-1])) if len(records) else np.zeros(0, int)
    table = records.view(np.uint8).reshape(len(records), records.itemsize)
    parts = [table[a:b].T.tobytes() for a, b in zip(starts, np.append(starts[1:], len(records)))]
    return pa.RecordBatch.from_arrays([pa.array(sorted_buckets[starts].astype(np.int32)), pa.array(parts, pa.binary())],
                                      names=["bucket", "records"])


def _records(table: pa.Table, kind: np.dtype) -> np.ndarray:
    parts = [np.frombuffer(part, np.uint8).reshape(kind.itemsize, -1).T for part in table.column("records").to_pylist()]
    return np.concatenate(parts).reshape(-1).view(kind) if parts else np.empty(0, kind)


def _later(ids: np.ndarray, groups: np.ndarray, across: bool) -> np.ndarray:
    """Which of the sorted records are preceded in their group; ``across``
    counts only those of smaller ids."""
    firsts = np.flatnonzero(groups)
    sizes = np.diff(np.append(firsts, len(ids)))
    return ids > np.repeat(ids[firsts], sizes) if across else ~groups


def _changes(*columns: np.ndarray) -> np.ndarray:
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def repeated_windows(texts: DataFrame, marker: Marker, across: bool) -> tuple[DataFrame, DataFrame, int]:
    """Texts (``id``, ``text``; no two with the same id) and the marks of their repeated windows, both
    dealt over the same buckets by document, and the number of buckets."""
    # As many buckets as partitions: each bucket sends one row to each other one.
    buckets = shuffle_partitions(texts.sparkSession)
    kind = "bucket int, records binary"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            anchor, context, rows, starts, counts = marker.segments(batch.column("text"))
            records = np.empty(len(anchor), SEGMENT)
            records["anchor"], records["context"], records["start"], records["count"] = anchor, context, starts, counts
            records["id"] = id_array(batch.column("id"))[rows]
            yield _dealt(records, (anchor % np.uint64(buckets)).astype(np.int64))

    def compare_segments(table: pa.Table) -> pa.Table:
        s = _records(table, SEGMENT)
        s = s[np.lexsort((s["start"], s["id"], s["context"], s["anchor"]))]
        classes, anchors = _changes(s["anchor"], s["context"]), _changes(s["anchor"])
        repeated = _later(s["id"], classes, across)
        firsts = np.flatnonzero(anchors)
        several = np.repeat(np.add.reduceat(classes.astype(np.int64), firsts) > 1, np.diff(np.append(firsts, len(s))))
        told = repeated | several
        marks = np.empty(np.count_nonzero(told), MARK)
        for field in ("id", "start", "count"):
            marks[field] = s[field][told]
        marks["open"] = ~repeated[told]
        return pa.Table.from_batches([_dealt(marks, _id_bucket(marks["id"], buckets))])

    def name_windows(docs: pa.Table, marks: pa.Table) -> pa.Table:
        m = _records(marks, MARK)
        m = m[m["open"]]
        m = m[np.argsort(m["id"], kind="stable")]
        out = []
        ids = id_array(docs.column("id").combine_chunks())
        chosen = docs.filter(pa.array(np.isin(ids, m["id"])))
        for batch in slices(iter(chosen.to_batches())):
            own = id_array(batch.column("id"))
            low, high = np.searchsorted(m["id"], own), np.searchsorted(m["id"], own, "right")
            rows = np.repeat(np.arange(len(own)), high - low)
            picked = m[np.arange(len(rows)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)]
            counts = picked["count"].astype(np.int64)
            starts = np.repeat(picked["start"].astype(np.int64) - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            rows = np.repeat(rows, counts)
            records = np.empty(len(rows), WINDOW)
            records["name"], records["id"], records["start"] = marker.windows(batch.column("text"), rows, starts), own[rows], starts
            out.append(records)
        records = np.concatenate(out) if out else np.empty(0, WINDOW)
        return pa.Table.from_batches([_dealt(records, (records["name"] % np.uint64(buckets)).astype(np.int64))])

    def compare_windows(table: pa.Table) -> pa.Table:
        w = _records(table, WINDOW)
        w = w[np.lexsort((w["start"], w["id"], w["name"]))]
        w = w[_later(w["id"], _changes(w["name"]), across)]
        marks = np.zeros(len(w), MARK)
        marks["id"], marks["start"], marks["count"] = w["id"], w["start"], 1
        return pa.Table.from_batches([_dealt(marks, _id_bucket(marks["id"], buckets))])

    marks = cut_lineage(texts.mapInArrow(describe, kind).groupBy("bucket").applyInArrow(compare_segments, kind))
    dealt = texts.withColumn("bucket", _id_bucket_column(buckets))
    windows = dealt.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(name_windows, kind)
    return dealt, marks.union(windows.groupBy("bucket").applyInArrow(compare_windows, kind)), buckets


def covered_spans(marks: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of symbols that the marked windows cover."""
    edge = np.zeros(length + 1, np.int64)
    starts = marks["start"].astype(np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + marks["count"] - 1 + size, -1)
    inside = np.append(False, np.cumsum(edge)[:length] > 0)
    changed = np.flatnonzero(np.append(inside, False)[1:] != inside)
    return changed[::2], changed[1::2]


def without_repeats(docs: DataFrame, marker: Marker, across: bool, cut, kind: str,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give each text and its covered spans to ``cut(text, marks)``, which
    returns the number of symbols, the spans and what is left."""
    named = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(int(NO_ID))).alias("doc"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    texts = with_row_keys(named, "doc").withColumnRenamed(ROW_KEY, "id")
    dealt, marks, _ = repeated_windows(texts, marker, across)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def finish(docs: pa.Table, marks: pa.Table) -> pa.Table:
        m = _records(marks, MARK)
        m = m[~m["open"]]
        m = m[np.argsort(m["id"], kind="stable")]
        ids = docs.column("id").to_numpy()
        low, high = np.searchsorted(m["id"], ids), np.searchsorted(m["id"], ids, "right")
        rows = [cut(text.as_py(), m[a:b]) for text, a, b in zip(docs.column("text"), low, high)]
        sizes, spans, kept = zip(*rows) if rows else ((), (), ())
        return pa.table([docs.column("doc"), pa.array(sizes, pa.int64()), pa.array(spans, span),
                         pa.array(kept, pa.binary() if kind == "binary" else pa.string())],
                        names=["id", "size", "removed", "kept"])

    return dealt.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(
        finish, f"id long, size long, removed array<struct<start:long,end:long>>, kept {kind}")
