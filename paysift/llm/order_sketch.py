"""Text fingerprints that are sensitive to order (order min-hash).

A text's k-mers are numbered by occurrence and hashed.  Each coordinate of the
fingerprint takes the smallest few of its own share of the hashes, puts them
back into text order and names the resulting tuple.  Texts agree in a
coordinate only if they share these k-mers in the same order, which follows
their edit distance more closely than plain min-hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import NO_ID, keyed_texts, mix, shuffle_partitions

KMER = 8            # bytes, as one 64-bit integer
COORDINATES = 64
CHOSEN = 2          # k-mers of a tuple
_LEVELS = COORDINATES.bit_length() - 1
_PLACE = np.uint64(28)
_PLACES = np.uint64((1 << 28) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Where each coordinate's share of the hashes begins.
_SHARES = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(64 - _LEVELS)
_OWN = mix(np.arange(COORDINATES, dtype=np.uint64) + _STEP)


def numbered_kmers(text: bytes) -> np.ndarray:
    """The k-mers of a text, hashed with the number of their occurrence: in
    each integer the hash, then the k-mer's place."""
    n = len(text)
    places = np.arange(n, dtype=np.uint64)
    if n >> int(_PLACE):
        places //= np.uint64((n >> int(_PLACE)) + 1)
    kmers = np.ndarray((n,), "<u8", text + bytes(KMER - 1), strides=(1,)) * _STEP
    kmers ^= kmers >> np.uint64(32)
    kmers *= _STEP
    kmers ^= kmers >> np.uint64(29)
    kmers *= _STEP
    order = np.sort(kmers & ~_PLACES | places)
    names = order >> _PLACE
    repeats = np.flatnonzero(names[1:] == names[:-1]) + 1
    if not len(repeats):
        return order
    opens = np.append(True, np.diff(repeats) > 1)
    index = np.arange(len(repeats))
    number = index - np.maximum.accumulate(np.where(opens, index, 0)) + 1
    again = mix(names[repeats] + number.astype(np.uint64) * _STEP) & ~_PLACES | order[repeats] & _PLACES
    if n > 24 * COORDINATES:
        # Of the others, the smallest of each share are all that can be chosen.
        order = np.delete(order, repeats)
        starts = np.searchsorted(order, _SHARES)
        if np.diff(starts, append=len(order)).min() >= CHOSEN:
            order = order[(starts[:, None] + np.arange(CHOSEN)).ravel()]
        return np.sort(np.concatenate([order, again]))
    order[repeats] = again
    return np.sort(order)


def _tuple_names(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Names of tuples of k-mers, one to a row, in text order."""
    ordered = np.take_along_axis(hashes, np.argsort(places, axis=1, kind="stable"), 1)
    names = np.full(len(hashes), hashes.shape[1], np.uint64)
    for column in ordered.T:
        names = mix(names * _STEP + column)
    return names


def fingerprint(text: str) -> str:
    """Sixteen bits for each coordinate, as hexadecimal digits; an empty text
    has an empty fingerprint."""
    data = text.encode()
    if not data:
        return ""
    order = numbered_kmers(data)
    hashes, places = order >> _PLACE, order & _PLACES
    starts = np.append(np.searchsorted(order, _SHARES), len(order))
    names = np.zeros(COORDINATES, np.uint64)
    held = np.diff(starts)
    full = np.flatnonzero(held >= CHOSEN)
    chosen = starts[full][:, None] + np.arange(CHOSEN)
    names[full] = _tuple_names(hashes[chosen], places[chosen])
    for i in np.flatnonzero(held < CHOSEN):
        # A short text: widen the share until it holds enough, and let each
        # coordinate choose from it by a hash of its own.
        level = 1
        while level < _LEVELS and starts[(i >> level) + 1 << level] - starts[i >> level << level] < CHOSEN:
            level += 1
        wide = slice(starts[i >> level << level], starts[(i >> level) + 1 << level])
        own = mix(hashes[wide] + _OWN[i])
        few = np.argsort(own, kind="stable")[:CHOSEN]
        names[i] = _tuple_names(own[None, few], places[wide][None, few])[0]
    return (names >> np.uint64(48)).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of common k-mers in common order, from 0 to 1."""
    if not a or not b:
        return float(a == b)
    same = sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4))
    return (same / COORDINATES) ** (1 / CHOSEN)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal texts into blocks of consecutive ids, one block to a partition, in
    order.  The text that follows a block comes once more at its end, marked
    ``after``; the first text of all follows the last."""
    texts = keyed_texts(docs, id_col, text_col).withColumn("key", F.coalesce("id", F.lit(int(NO_ID))))
    blocks = shuffle_partitions(docs.sparkSession)
    shares = [i / blocks for i in range(blocks)]
    found = texts.agg(F.min("key"), F.percentile_approx("key", shares, 100 * blocks)).first()
    cuts = np.array(sorted({found[0], *(found[1] or [])} if found[0] is not None else {0}), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            block = np.searchsorted(cuts, keys, "right") - 1
            opens = np.flatnonzero(cuts[block] == keys)
            for rows, into, after in ((batch, block, False), (batch.take(pa.array(opens)), (block[opens] - 1) % len(cuts), True)):
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(into.astype(np.int32)), pa.array([after] * rows.num_rows, pa.bool_())],
                    names=["id", "text", "key", "block", "after"])

    dealt = texts.mapInArrow(deal, "id long, text string, key long, block int, after boolean")
    return dealt.repartitionById(len(cuts), F.col("block")).sortWithinPartitions("after", "key", "text")


def order_sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text edited by its successor.

    In the edited text, the second half (the last floor(n / 2) characters) has
    given way to as many characters from the start of the next text by id, or
    to all of it; the last text is followed by the first.  One row per document:
    ``id``, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness of
    the text to its edited form and to the next text.

    A null text is an empty one.  A null id comes before all others; rows that
    repeat an id follow each other in the order of their texts.  A single text
    follows itself.  Other columns are ignored.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for i, text, after in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "after"))):
                text = text or ""
                own = fingerprint(text)
                if last is not None:
                    before, old, old_print = last
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    edited_print = old_print if edited == old else fingerprint(edited)
                    rows.append((before, len(old), edited, old_print, edited_print,
                                 likeness(old_print, edited_print), likeness(old_print, own)))
                last = None if after else (i, text, own)
                if after:
                    break
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))],
                    names=["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs, id_col, text_col).select("id", "text", "after").mapInArrow(
        sketch, "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")
