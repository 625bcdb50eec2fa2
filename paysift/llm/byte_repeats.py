"""Removal of repeated byte strings by bucket-pointer refinement.

Suffixes fall into buckets by their first bytes.  A bucket is refined by the
buckets that its suffixes have further on, and each finer set of buckets serves
to refine the next, so that prefixes double in length.  Of each run of suffixes
only the one in the smallest bucket, the anchor, is compared across the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysift.llm.arrays import mix, pair_names, text_bytes
from paysift.llm.repeats import covered_spans, without_repeats

WINDOW_BYTES = 100
ANCHOR_BYTES = 32


def refined_buckets(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Bucket names of all suffixes for prefixes of 8, 16, ... ``length``."""
    padded = data.tobytes() + bytes(length)
    names = {8: mix(np.ndarray((len(data),), "<u8", padded, strides=(1,)).astype(np.uint64))}
    size = 8
    while size < length:
        later = np.append(names[size][size:], np.zeros(min(size, len(data)), np.uint64))
        names[2 * size] = pair_names(names[size], later)
        size *= 2
    return names


def _joined(names: np.ndarray, at: np.ndarray, known: int, size: int) -> np.ndarray:
    """Names for prefixes of ``size`` from two overlapping ones of ``known``."""
    return pair_names(names[at], names[at + size - known])


class ByteMarker:
    size = WINDOW_BYTES

    def segments(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        counts = np.maximum(np.diff(offsets) - WINDOW_BYTES + 1, 0)
        rows = np.repeat(np.arange(len(counts)), counts)
        if not len(rows):
            return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
        names = refined_buckets(data, 64)
        at = np.arange(len(rows)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)

        # The smallest bucket in reach of each window; the leftmost of equal ones.
        low = np.uint64(32)
        best = names[ANCHOR_BYTES] >> low << low | np.arange(len(data), dtype=np.uint64)
        reach, wide = 1, WINDOW_BYTES - ANCHOR_BYTES + 1
        while reach < wide:
            step = min(reach, wide - reach)
            best = np.minimum(best[:-step], best[step:])
            reach += step
        anchor = (best[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)

        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])))
        sizes = np.diff(np.append(new, len(rows)))
        first = _joined(names[64], at[new], 64, WINDOW_BYTES)
        last = _joined(names[64], at[new] + sizes - 1, 64, WINDOW_BYTES)
        return (names[ANCHOR_BYTES][anchor[new]], pair_names(first, last + sizes.astype(np.uint64)),
                rows[new], at[new] - offsets[rows[new]], sizes)

    def windows(self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        data, offsets = text_bytes(texts)
        return _joined(refined_buckets(data, 64)[64], offsets[rows] + starts, 64, WINDOW_BYTES)


def _cut(text: str, marks: np.ndarray):
    data = text.encode()
    starts, ends = covered_spans(marks, WINDOW_BYTES, len(data)) if len(marks) else ((), ())
    spans = [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)]
    limits = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
    return len(data), spans, b"".join(data[a:b] for a, b in zip(limits[::2], limits[1::2]))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of WINDOW_BYTES bytes that also
    starts earlier: in a text before it by id, or further left in the same text.

    One row per document: ``id``, ``size`` in bytes, the spans ``removed``, and
    the bytes ``kept``, which a cut inside a character can leave invalid.

    Strings never cross texts.  A null text is an empty one, and a null id is
    returned as the smallest integer.  Rows that share an id are texts of their
    own, in the order in which they stand.  Other columns are ignored.
    """
    return without_repeats(docs, ByteMarker(), False, _cut, "binary", id_col, text_col)
