"""Exact de-duplication of whole texts.

A text's fingerprint is a polynomial in a fixed base modulo a prime.  Chunks
are hashed on their own and joined by shifting the left part by the length of
the right one, so a huge text never needs more than one chunk in working
memory.  Texts with equal fingerprints are then compared chunk by chunk: of a
group, the smallest and the largest chunk at each place must be the same bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import cut_lineage, id_array, keyed_texts, text_bytes

CHUNK_BYTES = 1 << 16
# Two primes below 2**31 and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1299709081)


def _powers(base: int, prime: int) -> np.ndarray:
    out = np.empty(CHUNK_BYTES, np.int64)
    value = 1
    for i in range(CHUNK_BYTES - 1, -1, -1):
        out[i] = value
        value = value * base % prime
    return out


def join_prints(left: int, right: int, right_length: int, which: int) -> int:
    """Fingerprint of a text from those of its two parts."""
    prime = PRIMES[which]
    return (left * pow(BASES[which], right_length, prime) + right) % prime


class Fingerprint:
    """Hashes byte strings under both primes."""

    def __init__(self) -> None:
        self.powers = [_powers(b, p) for b, p in zip(BASES, PRIMES)]

    def chunk(self, data: np.ndarray, which: int) -> int:
        """Fingerprint of at most CHUNK_BYTES bytes."""
        return int(np.dot(data, self.powers[which][CHUNK_BYTES - len(data):]) % PRIMES[which])

    def text(self, data: np.ndarray) -> tuple[int, int]:
        out = [0, 0]
        for start in range(0, len(data), CHUNK_BYTES):
            part = data[start:start + CHUNK_BYTES].astype(np.int64)
            for which in (0, 1):
                out[which] = join_prints(out[which], self.chunk(part, which), len(part), which)
        return out[0], out[1]


def _print_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    printer = Fingerprint()
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        first, second, digests = [], [], []
        for start, end in zip(offsets[:-1], offsets[1:]):
            text = data[start:end].tobytes().lower()
            a, b = printer.text(np.frombuffer(text, np.uint8))
            first.append(a)
            second.append(b)
            digests.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
             pa.array(np.diff(offsets)), pa.array(digests, pa.string())],
            names=["id", "print_a", "print_b", "n_bytes", "text_sha256"])


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        rows, places, chunks = [], [], []
        for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            for place, at in enumerate(range(start, end, CHUNK_BYTES)):
                rows.append(row)
                places.append(place)
                chunks.append(data[at:min(at + CHUNK_BYTES, end)].tobytes().lower())
        taken = batch.select(["print_a", "print_b", "n_bytes"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*taken.columns, pa.array(places, pa.int32()), pa.array(chunks, pa.binary())],
            names=["print_a", "print_b", "n_bytes", "place", "chunk"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are the same after lower-casing A-Z.

    One row per document: ``id``, ``keep_id`` (the largest id of its group),
    ``group_size``, ``kept`` and the group's ``text_sha256``.

    A null text is an empty one, and all empty texts are copies of each other.
    A null id counts as smaller than any other; rows that repeat an id are
    members of their groups like any other row, and each of them is kept if
    its id is the group's largest.  Other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    key = ["print_a", "print_b", "n_bytes"]
    prints = cut_lineage(texts.mapInArrow(
        _print_texts, "id long, print_a long, print_b long, n_bytes long, text_sha256 string"))

    shared = prints.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key)
    members = prints.select("id", *key).join(cut_lineage(shared), key)
    differing = (texts.join(members, "id").select("text", *key)
                 .mapInArrow(_chunk_texts, "print_a long, print_b long, n_bytes long, place int, chunk binary")
                 .groupBy(*key, "place").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
                 .where("low <> high").select(*key).distinct().withColumn("differs", F.lit(True)))

    # Texts that only share a fingerprint are told apart by their digests.
    classed = (prints.join(differing, key, "left")
               .withColumn("part", F.when(F.col("differs"), F.col("text_sha256")).otherwise("")))
    classed = cut_lineage(classed.drop("differs"))
    groups = cut_lineage(classed.groupBy(*key, "part").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return classed.join(groups, [*key, "part"]).select(
        "id", "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
