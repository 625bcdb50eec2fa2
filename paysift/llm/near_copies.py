"""Groups of near copies, by an inverted join of min-hash signatures.

Every text is posted under the values of its signature.  Texts that agree in
enough coordinates must share one of their rarest values, so only those are
looked at; within such a list, signatures are compared and pairs above a match
threshold joined into candidate groups.  The full sets of shingles of each
candidate group are then compared, and confirmed links make the final groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import NO_ID, cut_lineage, mix, slices

COORDINATES = 48
# Pairs just similar enough that may be missed because their signatures differ.
MISS_RATE = 1e-5
# Larger lists and groups are compared in pairs of blocks of about this many.
BLOCK = 512
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of all words
    together where there are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    names = np.fromiter(map(hash_word, words), np.uint64, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = mix(runs * _FACTOR + names[k:len(names) - size + 1 + k])
    return np.unique(runs)


def hash_word(word: bytes) -> int:
    """The same in every Python process, unlike ``hash``."""
    from xxhash import xxh3_64_intdigest
    return xxh3_64_intdigest(word)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of the set in each coordinate."""
    high = np.uint64(32)
    return np.array([(items * f >> high).min() for f in _FACTORS], np.uint64)


def least_matches(percent: int) -> int:
    """In how many coordinates a pair must agree to be compared in full: as
    many as all but MISS_RATE of the pairs with a similarity of ``percent`` do."""
    alike, missed = percent / 100, 0.0
    for matches in range(COORDINATES):
        missed += comb(COORDINATES, matches) * alike ** matches * (1 - alike) ** (COORDINATES - matches)
        if missed > MISS_RATE:
            return max(matches, 1)
    return COORDINATES


class Forest:
    """Joins rows of a task into groups; a group's root is its first row."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while (self.parent[found] != found).any():
            found = self.parent[found]
        self.parent[rows] = found
        return found

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.roots(left), self.roots(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            self.parent[np.maximum(a, b)] = np.minimum(a, b)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a partition that is sorted by ``part`` into tables of whole parts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column("part").to_numpy()
        if held and held[-1].column("part")[-1].as_py() != parts[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(parts, parts[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _edges(ids: np.ndarray, forest: Forest, told: np.ndarray | bool = True) -> pa.RecordBatch:
    roots = forest.roots(np.arange(len(ids)))
    joined = np.flatnonzero((roots != np.arange(len(ids))) & told)
    return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[roots[joined]])], names=["a", "b"])


def _match_signatures(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            parts, ids = table.column("part").to_numpy(), table.column("id").to_numpy()
            marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(len(ids), COORDINATES)
            sides, firsts = table.column("side").to_numpy(), np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
            mixed = np.repeat(np.maximum.reduceat(sides, firsts) > np.minimum.reduceat(sides, firsts),
                              np.diff(np.append(firsts, len(ids))))
            forest, inner, apart = Forest(len(ids)), Forest(len(ids)), 1
            left = np.flatnonzero(parts[apart:] == parts[:-apart])
            while len(left):
                near = (marks[left] == marks[left + apart]).sum(1) >= least
                pairs = left[near]
                forest.link(pairs, pairs + apart)
                pairs = pairs[mixed[pairs] & (sides[pairs] == sides[pairs + apart])]
                inner.link(pairs, pairs + apart)
                apart += 1
                left = left[left + apart < len(ids)]
                left = left[parts[left] == parts[left + apart]]
            # Links inside of a block are told where it is by itself; a pair of
            # blocks only adds what joins their groups.
            rows = np.arange(len(ids))
            yield _edges(ids, forest, ~mixed | (inner.roots(rows) == rows))
    return match


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            parts = table.column("part").to_numpy()
            limits = np.append(np.flatnonzero(np.append(True, parts[1:] != parts[:-1])), len(parts))
            all_ids, sets = table.column("id").to_numpy(), table.column("items").to_pylist()
            for low, high in zip(limits[:-1], limits[1:]):
                if high - low > 1:
                    yield _edges(all_ids[low:high], _linked([np.frombuffer(s, np.uint64) for s in sets[low:high]], percent))
    return confirm


def _linked(sets: list[np.ndarray], percent: int) -> Forest:
    """Join all sets whose intersection has ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    forest = Forest(len(sets))
    for i in range(len(sets) - 1):
        roots = forest.roots(np.arange(i, len(sets)))
        if (roots[1:] == roots[0]).all():
            continue
        own = np.zeros(len(values), bool)
        own[codes[starts[i]:starts[i] + sizes[i]]] = True
        common = np.add.reduceat(own[codes[starts[i + 1]:]].astype(np.int64), starts[i + 1:] - starts[i + 1])
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:] - common)) + i + 1
        forest.link(np.full(len(near), i), near)
    return forest


def _in_blocks(rows: DataFrame, group: Column, size: Column) -> DataFrame:
    """Deal rows so that all of a group meet: whole where it is small, else
    each pair of its blocks by itself.  Sorted by ``part``; ``side`` is the
    block of a row."""
    blocks = F.ceil(size / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = rows.withColumns({"__group": group, "__blocks": blocks, "__own": own}).withColumn(
        "__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    part = F.xxhash64("__group", F.least("__own", "__other"), F.greatest("__own", "__other"))
    return dealt.withColumn("part", part).withColumnRenamed("__own", "side").drop("__group", "__blocks", "__other") \
        .repartition("part").sortWithinPartitions("part", "id")


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each ``id`` of an edge list (a, b) can reach, as
    ``root``.  In every round each id learns the smallest root around it and
    passes it on to its former root, so long chains shrink quickly."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = cut_lineage(both.where("a <> b").distinct())
    while True:
        nearest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # Everything near an id is joined to the smallest of them.
        joined = links.join(nearest, "a").select(F.col("b").alias("x"), F.col("m").alias("y")) \
            .union(nearest.select(F.col("a").alias("x"), F.col("m").alias("y"))).where("x <> y")
        turned = cut_lineage(joined.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct())
        # Stars are left when no id has two smaller ones and no root has a smaller one.
        loose = turned.groupBy("x").count().where("count > 1").limit(1).count() \
            or turned.join(turned.select(F.col("x").alias("y")), "y", "left_semi").limit(1).count()
        if not loose:
            return turned.select(F.col("x").alias("id"), F.col("y").alias("root"))
        links = turned.select(F.col("x").alias("a"), F.col("y").alias("b")).union(
            turned.select(F.col("y").alias("a"), F.col("x").alias("b")))


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by sets of word shingles that have at least
    ``percent`` of their union in common.  Words are cut at ASCII white space
    and compared without regard to the case of A-Z.

    One row per document: ``id``, ``n_shingles``, ``component_id`` (the smallest
    id in its group) and ``kept``, true for that document.

    A text without words, or null, is in a group of its own.  A null id counts
    as the smallest integer and is returned so; rows that repeat an id are one
    document, whose links are those of all its texts.  Other columns are ignored.

    A link at the limit is missed once in 1 / MISS_RATE pairs; more often only
    where ``percent`` is below 22, as such pairs may agree in no coordinate.
    """
    least = least_matches(percent)
    texts = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(int(NO_ID))).alias("id"),
                        F.col(f"`{text_col}`").cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, names, values, marks = [], [], [], []
            for text in batch.column("text").to_pylist():
                items = shingles((text or "").encode(), shingle_words)
                own = signature(items) if len(items) else np.zeros(0, np.uint64)
                sizes.append(len(items))
                names.append(_set_name(items))
                values.append((own | np.arange(len(own), dtype=np.uint64) << np.uint64(32)).astype(np.int64))
                marks.append((own & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(values, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                names=["id", "n_shingles", "set_name", "values", "marks"])

    signed = cut_lineage(texts.mapInArrow(
        sign, "id long, n_shingles long, set_name binary, values array<long>, marks binary"))
    # Texts with the same set are one from here on.
    full = signed.where("n_shingles > 0")
    sets = cut_lineage(full.groupBy("set_name").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    chosen = full.join(sets, (full["set_name"] == sets["set_name"]) & (full["id"] == sets["first"])) \
        .select("id", "values", "marks")

    posted = chosen.select("id", F.explode("values").alias("value"))
    shared = cut_lineage(posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"))
    rarest = (posted.join(shared, "value").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"))
              # Values that no other text has come first, and need no list.
              .withColumn("taken", F.size("shared") - F.lit(least - 1)).where("taken > 0")
              .select("id", F.explode(F.slice("shared", F.lit(1), F.col("taken"))).alias("posting")))
    lists = rarest.join(chosen.select("id", "marks"), "id").select("id", "marks", "posting.n", "posting.value")
    candidates = _in_blocks(lists, F.col("value"), F.col("n")).select("part", "side", "id", "marks") \
        .mapInArrow(_match_signatures(least), "a long, b long")
    groups = components(candidates)
    groups = groups.union(groups.select(F.col("root").alias("id"), "root").distinct())
    sized = groups.join(groups.groupBy("root").agg(F.count("*").alias("n")), "root")

    def collect_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            items = [shingles((t or "").encode(), shingle_words).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "root", "n")), pa.array(items, pa.binary())],
                                             names=["id", "root", "n", "items"])

    compared = texts.join(sized, "id").select("id", "root", "n", "text").mapInArrow(
        collect_items, "id long, root long, n long, items binary").where("length(items) > 0")
    links = _in_blocks(compared, F.col("root"), F.col("n")).select("part", "id", "items") \
        .mapInArrow(_confirm(percent), "a long, b long")

    copies = full.join(sets.where("n > 1"), "set_name").select(F.col("id").alias("a"), F.col("first").alias("b"))
    final = components(links.union(copies))
    return signed.join(final, "id", "left").select(
        "id", "n_shingles", F.coalesce("root", "id").alias("component_id"),
        (F.coalesce("root", "id") == F.col("id")).alias("kept"))


def _set_name(items: np.ndarray) -> bytes:
    from hashlib import blake2b
    return blake2b(items.tobytes(), digest_size=16).digest()
