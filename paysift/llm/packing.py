"""Packing tokenised documents into fixed-length training sequences.

Every source is a queue of tokens.  The queues are served in mixing windows of
several sequences; in each window a queue is owed its share of the tokens, and
what rounding leaves unserved is carried to the next window (deficit
round-robin).  How much a queue has been served after so many windows is a
closed formula, so each task places its own documents without seeing others.
Small sources share a queue, in which their documents are spread evenly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.arrays import cut_lineage, slices, text_bytes
from paysift.llm.word_tokens import word_tokenizer

SEQUENCE = 2048
WINDOW_SEQUENCES = 32
# A source with less than this share of the text joins the queue of small ones.
LEAST_SHARE = 1 / 128
SMALL_SOURCES = ""
END_ID = 1
# Queue offsets are sent to all tasks up to this many; beyond it they are joined.
BROADCAST_OFFSETS = 200_000
TOKENIZED = "id long, part int, queue string, before long, n_tokens long, ids binary"


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values that lie in ``values`` between byte ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def tokenized(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """One row per document with its ids and its place in its task's part of
    its source: ``part``, ``queue`` (the source) and the number of tokens
    ``before`` it."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        narrow = tokenizer.full.get_vocab_size() <= 1 << 16
        part = TaskContext.get().partitionId()
        served: dict[str, int] = {}
        for batch in slices(batches):
            ids, ends = tokenizer.encode(*text_bytes(batch.column("text")))
            ids[ends] = END_ID
            counts = np.diff(ends, prepend=-1)
            queue = [source or SMALL_SOURCES for source in batch.column("source").to_pylist()]
            before = []
            for name, count in zip(queue, counts.tolist()):
                before.append(served.get(name, 0))
                served[name] = before[-1] + count
            ids = ids.astype("<u2" if narrow else "<u4")
            offsets = np.append(0, ends + 1) * ids.itemsize
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([part] * len(queue), pa.int32()), pa.array(queue, pa.string()),
                 pa.array(before, pa.int64()), pa.array(counts, pa.int64()), binary_rows(ids, offsets)],
                names=["id", "part", "queue", "before", "n_tokens", "ids"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"),
                        F.col(f"`{source_col}`").cast("string").alias("source"))
    return texts.mapInArrow(encode, TOKENIZED)


def offsets(tokens: DataFrame) -> DataFrame:
    """The tokens that each queue has before each part, as ``base``."""
    order = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return tokens.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n")).select(
        "queue", "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))


def shared_queue(tokens: DataFrame) -> DataFrame:
    """Put the documents of all these sources in one queue, ordered by their
    relative places in their own sources, so that every stretch of the queue
    holds each source in proportion."""
    totals = tokens.groupBy("queue").agg(F.sum("n_tokens").alias("total"))
    # Each source places its documents by another point inside of them; else
    # the first documents of all sources would come before any second one.
    point = F.pmod(F.xxhash64("queue"), F.lit(1009)) / 1009
    ordered = tokens.join(offsets(tokens).join(totals, "queue"), ["queue", "part"]).select(
        "id", "n_tokens", "ids", ((F.col("base") + F.col("before") + point * F.col("n_tokens")) / F.col("total")).alias("place")
    ).orderBy("place")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, served = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts, n = batch.column("n_tokens").to_numpy(), batch.num_rows
            ends = served + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([part] * n, pa.int32()), pa.array([SMALL_SOURCES] * n, pa.string()),
                 pa.array(ends - counts, pa.int64()), batch.column("n_tokens"), batch.column("ids")],
                names=["id", "part", "queue", "before", "n_tokens", "ids"])
            served = int(ends[-1]) if n else served

    return cut_lineage(ordered.mapInArrow(number, TOKENIZED))


@dataclass(frozen=True)
class Phase:
    """Windows of one size in which the queues keep the same shares."""
    start: int                  # tokens placed before
    size: int                   # tokens of a window
    windows: int
    shares: tuple[int, ...]     # of sum(shares)
    taken: tuple[int, ...]      # tokens each queue gave before

    def served(self, windows: int) -> tuple[int, ...]:
        """Tokens each queue has given after so many windows of this phase.
        Each is owed size * windows * share and gets it but for a fraction;
        the largest queue fills what the fractions leave free."""
        whole = sum(self.shares)
        counts = [self.size * windows * share // whole for share in self.shares]
        counts[self.shares.index(max(self.shares))] += self.size * windows - sum(counts)
        return tuple(counts)


def mixture_phases(totals: list[int], shares: list[int], size: int) -> list[Phase]:
    """Serve queues of ``totals`` tokens in the proportion of ``shares``.  When
    one runs dry, the others go on in their own proportions."""
    left, taken, start, phases = list(totals), [0] * len(totals), 0, []
    while any(left):
        owed = [share if rest else 0 for share, rest in zip(shares, left)]
        if not any(owed):
            owed = [int(rest > 0) for rest in left]
        windows = min(rest * sum(owed) // (size * share) for rest, share in zip(left, owed) if share)
        phase = Phase(start, size, windows, tuple(owed), tuple(taken))
        while windows and any(n > rest for n, rest in zip(phase.served(windows), left)):
            windows -= 1
            phase = Phase(start, size, windows, tuple(owed), tuple(taken))
        if not windows:
            gives, free = [0] * len(left), min(size, sum(left))
            while free:
                hungry = [i for i, share in enumerate(owed) if share and gives[i] < left[i]] \
                    or [i for i, rest in enumerate(left) if gives[i] < rest]
                weight, before = sum(owed[i] or 1 for i in hungry), free
                for i in hungry:
                    more = min(left[i] - gives[i], max(1, before * (owed[i] or 1) // weight), free)
                    gives[i] += more
                    free -= more
            phase = Phase(start, sum(gives), 1, tuple(gives), tuple(taken))
        used = phase.served(phase.windows)
        phases.append(phase)
        start += sum(used)
        taken = [a + b for a, b in zip(taken, used)]
        left = [a - b for a, b in zip(left, used)]
    return phases


class Placement:
    """Where the tokens of each queue lie in the packed stream."""

    def __init__(self, phases: list[Phase]) -> None:
        self.phases = phases
        self.bounds = lru_cache(maxsize=4096)(self._bounds)

    def _bounds(self, phase: int, window: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
        return self.phases[phase].served(window), self.phases[phase].served(window + 1)

    def run(self, queue: int, position: int) -> tuple[int, int]:
        """The place of a queue's token in the stream, and how many of the
        queue's tokens follow there without a gap, itself included."""
        at = bisect_right(self.phases, position, key=lambda p: p.taken[queue]) - 1
        phase = self.phases[at]
        inside = position - phase.taken[queue]
        window = min(phase.windows - 1, inside * sum(phase.shares) // (phase.size * max(1, phase.shares[queue])))
        while self.bounds(at, window)[0][queue] > inside:
            window -= 1
        while self.bounds(at, window)[1][queue] <= inside:
            window += 1
        low, high = self.bounds(at, window)
        ahead = sum(high[:queue]) - sum(low[:queue])
        return (phase.start + window * phase.size + ahead + inside - low[queue], high[queue] - inside)


def packed(docs: DataFrame, tokenizer_file: str, mixture: dict[str, float] | None = None,
           id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack all documents into sequences of ``SEQUENCE`` tokens.

    ``mixture`` gives sources their target shares of every window; without it
    each has its share of the corpus, so that all end together.  Sources that
    ``mixture`` leaves out follow when the named ones are used up.

    One row per piece of a document: ``id``, ``queue``, ``start`` (tokens of the
    document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and ``ids`` as little-endian unsigned 32-bit integers.
    Each document ends with the id END_ID.  Only the last sequence can be
    shorter than the others, and needs padding.

    A null or empty text is the end id alone.  Null sources, and those with
    less than LEAST_SHARE of the text, share a queue that holds each of them in
    proportion throughout.  Null and repeated ids are
    returned as they are, each row packed once.  Other columns are ignored.
    """
    sizes = docs.select(F.col(f"`{source_col}`").cast("string").alias("source"),
                        (F.octet_length(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))) + 1).alias("n")) \
        .groupBy("source").agg(F.sum("n").alias("n"))
    whole = sizes.agg(F.sum("n")).first()[0] or 0
    large = [r[0] for r in sizes.where(F.col("source").isNotNull() & (F.col("n") >= whole * LEAST_SHARE))
             .select("source").collect()]
    queues = sorted({*large, *(mixture or {})} - {SMALL_SOURCES}) + [SMALL_SOURCES]

    tokens = cut_lineage(tokenized(docs, tokenizer_file, id_col, text_col, source_col))
    own = F.col("queue").isin(queues[:-1])
    totals = {r[0]: r[1] for r in tokens.groupBy(F.when(own, F.col("queue")).otherwise(SMALL_SOURCES))
              .agg(F.sum("n_tokens")).collect()}
    if SMALL_SOURCES in totals:
        tokens = tokens.where(own).union(shared_queue(tokens.where(~own)))
    bases = offsets(tokens)
    counts = [totals.get(queue, 0) for queue in queues]
    shares = counts if mixture is None else [round(mixture.get(queue, 0) * 1_000_000) for queue in queues]
    phases = mixture_phases(counts, shares, SEQUENCE * WINDOW_SEQUENCES)
    number = {queue: i for i, queue in enumerate(queues)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placement = Placement(phases)
        for batch in slices(batches, "ids"):
            rows, starts, lengths, places, ids = [], [], [], [], []
            columns = (batch.column(c).to_pylist() for c in ("queue", "position", "n_tokens", "ids"))
            for row, (queue, position, n, packed_ids) in enumerate(zip(*columns)):
                wide = np.frombuffer(packed_ids, "<u2" if len(packed_ids) == 2 * n else "<u4").astype("<u4").tobytes()
                start = 0
                while start < n:
                    at, free = placement.run(number[queue], position + start)
                    length = min(n - start, free, SEQUENCE - at % SEQUENCE)
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    places.append(at)
                    ids.append(wide[4 * start:4 * (start + length)])
                    start += length
            own = batch.select(["id", "queue", "n_tokens"]).take(pa.array(rows, pa.int64()))
            at = np.array(places, np.int64)
            yield pa.RecordBatch.from_arrays(
                [own.column(0), own.column(1), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 own.column(2), pa.array(at // SEQUENCE), pa.array(at % SEQUENCE), pa.array(ids, pa.binary())],
                names=["id", "queue", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    if len(queues) * tokens.rdd.getNumPartitions() <= BROADCAST_OFFSETS:
        bases = F.broadcast(bases)
    placed = tokens.join(bases, ["queue", "part"]).select(
        "id", "queue", (F.col("base") + F.col("before")).alias("position"), "n_tokens", "ids")
    return placed.mapInArrow(place, "id long, queue string, start long, length long, doc_tokens long, "
                                    "sequence_id long, offset long, ids binary")
