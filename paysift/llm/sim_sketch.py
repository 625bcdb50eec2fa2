"""Near copies by similarity-preserving fingerprints of 64 bits.

Fingerprints that differ in a few bits only must agree in some of their parts,
so they are dealt out by those.  Within such a bucket they are stored as planes,
one for each bit: a machine word then holds that bit of 64 fingerprints, and
carry-save counters add up their distances to another fingerprint all at once.
Words in which all 64 are too far away are given up early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import NO_ID, cut_lineage, id_array, keyed_texts, slices, text_bytes
from paysift.llm.near_copies import Forest, components
from paysift.llm.streams import text_parts
from paysift.session import materialize

WHITE_SPACE = b" \t\n\v\f\r"
BITS = 64
# Fingerprints in a usual bucket; a larger one is compared in pairs of blocks.
BUCKET = 1024
BLOCK = 8192
# Fingerprints compared with a whole block at a time.
ROWS = 256
# A fingerprint with at least one in so many documents is joined on its own.
HOT_SHARE = 1000
_ALL = np.uint64(2**64 - 1)


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words; of all together if there are fewer."""
    from xxhash import xxh64_intdigest as xxh64
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    runs = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    return np.fromiter((xxh64(line[a:b], 42) for a, b in runs), np.uint64, len(words) - size + 1)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """In how many of ``hashes`` each bit is set."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)


def fingerprint(data: np.ndarray, size: int) -> int:
    """The bits set in over half the hashes of a text's shingles."""
    total, counts, kept = 0, np.zeros(BITS, np.int64), []
    parts = text_parts(data, WHITE_SPACE)
    for part in parts:
        words = kept + part.lower().split()
        # Fewer words than a shingle has may go on in the next part.
        if len(words) < size and len(data) > len(part):
            kept = words
            continue
        hashes = shingle_hashes(words, size)
        total += len(hashes)
        counts += bit_counts(hashes)
        kept = words[len(words) - size + 1:]
    if not total and kept:
        hashes = shingle_hashes(kept, size)
        total, counts = len(hashes), bit_counts(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``left`` and ``right`` of all pairs at most ``radius`` bits apart."""
    width = -(-len(right) // 64)
    lanes = np.zeros((BITS, width * 64), np.uint8)
    lanes[:, :len(right)] = np.unpackbits(right.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(lanes, axis=1, bitorder="little").view(np.uint64)
    unused = np.packbits(np.arange(width * 64) >= len(right), bitorder="little").view(np.uint64)
    counters = radius.bit_length()
    for start in range(0, len(left), ROWS):
        asked = left[start:start + ROWS]
        rows, words = np.repeat(np.arange(len(asked)), width), np.tile(np.arange(width), len(asked))
        far = unused[words]
        # The counters start so high that they run over just beyond the radius.
        first = 2 ** counters - 1 - radius
        sums = [np.full(len(rows), _ALL if first >> k & 1 else 0, np.uint64) for k in range(counters)]
        for bit in range(BITS):
            carry = planes[bit][words] ^ np.where(asked >> np.uint64(bit) & np.uint64(1), _ALL, np.uint64(0))[rows]
            for k in range(counters):
                sums[k], carry = sums[k] ^ carry, sums[k] & carry
            far |= carry
            if bit % 8 == 7:
                near = far != _ALL
                rows, words, far, sums = rows[near], words[near], far[near], [s[near] for s in sums]
        at, lane = np.nonzero(np.unpackbits(~far.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield rows[at] + start, words[at] * 64 + lane


def part_masks(n: int, radius: int) -> list[int]:
    """Bits by which to deal out ``n`` fingerprints so that all pairs within
    ``radius`` meet: cut into parts, they agree in all but ``radius`` of them.
    More fingerprints take more parts, so that buckets stay small."""
    parts = radius + 1
    while n >> (BITS * (parts - radius) // parts) > BUCKET and parts < 2 * radius + 2:
        parts += 1
    cuts = [BITS * k // parts for k in range(parts + 1)]
    fields = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:])]
    return [reduce(or_, chosen) for chosen in combinations(fields, parts - radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all of the distinct longs in ``print`` that are
    at most ``radius`` bits apart, directly or by way of others."""
    n = prints.count()
    masks = part_masks(n, radius)
    buckets = max(1, n * len(masks) // BUCKET)
    keys = [F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(_signed(mask)))) for k, mask in enumerate(masks)]
    dealt = prints.select("print", F.explode(F.array(*keys)).alias("key")) \
        .select("print", F.pmod("key", F.lit(buckets)).alias("bucket"))
    large = cut_lineage(dealt.groupBy("bucket").count().where(F.col("count") > BLOCK))
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    placed = dealt.join(large, "bucket", "left").withColumn("blocks", blocks) \
        .withColumn("own", F.pmod(F.xxhash64("print"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(group: pa.Table) -> pa.Table:
        own, found = group.column("own").to_numpy(), group.column("print").to_numpy()
        left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        forest = Forest(len(found))
        for a, b in near_pairs(found[left].view(np.uint64), found[right].view(np.uint64), radius):
            forest.link(left[a], right[b])
        roots = forest.roots(np.arange(len(found)))
        joined = np.flatnonzero(roots != np.arange(len(found)))
        return pa.table({"a": found[joined], "b": found[roots[joined]]})

    return placed.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "print") \
        .groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def similar_sketches(docs: DataFrame, shingle_words: int = 5, radius: int = 3,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits,
    directly or by way of others.  Words are cut at ASCII white space and
    compared without regard to the case of A-Z.

    One row per document: ``id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in its group.

    A text without words, or null, has the fingerprint zero and is linked like
    any other.  A null id counts as the smallest and stays null; rows that
    repeat an id are each linked by their own text.  Other columns are ignored.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            prints = [fingerprint(data[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(id_array(batch.column("id"))), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             names=["id", "print"])

    sketched = materialize(keyed_texts(docs, id_col, text_col).mapInArrow(sketch, "id long, print long"), "sketches")
    classes = cut_lineage(sketched.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    roots = components(near_links(classes.select("print"), radius)).withColumnRenamed("id", "print")
    rooted = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    grouped = cut_lineage(rooted.join(smallest, "root").select("print", "n", "component_id"))

    # Fingerprints of very many documents would gather in one task of a join.
    # There are at most HOT_SHARE of them, so they fit everywhere.
    often = F.broadcast(grouped.where(F.col("n") * HOT_SHARE > sketched.count()).drop("n"))
    rest = sketched.join(often, "print", "left_anti").join(grouped.drop("n"), "print")
    known = [F.when(F.col(c) != int(NO_ID), F.col(c)).alias(c) for c in ("id", "component_id")]
    return sketched.join(often, "print").unionByName(rest).select(
        known[0], F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), known[1])
