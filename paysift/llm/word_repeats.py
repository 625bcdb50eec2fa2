"""Removal of repeated passages of words by recompression.

In each round, runs of one symbol and then pairs of symbols get a name of their
own.  Whether two neighbours join depends on these two alone, so the inside of
equal passages is always divided and named in the same way.  Each window of
words is posted under the smallest name that lies safely inside of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from paysift.llm.arrays import mix, pair_names, text_bytes
from paysift.llm.repeats import covered_spans, without_repeats

WINDOW_WORDS = 13
ROUNDS = 2
_LEFT = np.uint64(1 << 17)


def word_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words, and the offsets of the texts in them."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    words = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]
    ends = np.cumsum([0, *map(len, words)])
    return np.fromiter((xxh3_64_intdigest(w) for own in words for w in own), np.uint64, ends[-1]), ends


def compress(names: np.ndarray, starts: np.ndarray, fixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round over symbols that start at ``starts``; ``fixed`` marks those
    that begin a text and never join what is before them."""
    new = np.append(True, names[1:] != names[:-1]) | fixed
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(names)))
    # The side depends on the symbol alone, not on how long its run is.
    left = mix(names[first]) & _LEFT != 0
    names = np.where(lengths > 1, pair_names(names[first], lengths.astype(np.uint64)), names[first])
    starts, fixed = starts[first], fixed[first]
    joins = np.append(left[:-1] & ~left[1:] & ~fixed[1:], False)
    second = np.append(False, joins[:-1])
    names = np.where(joins, pair_names(names, np.append(names[1:], np.uint64(0))), names)
    return names[~second], starts[~second], fixed[~second]


def window_names(names: np.ndarray) -> np.ndarray:
    """Names of the WINDOW_WORDS words from each place on."""
    def later(values: np.ndarray, by: int) -> np.ndarray:
        return np.append(values[by:], np.zeros(min(by, len(values)), np.uint64))
    size = 1
    while 2 * size <= WINDOW_WORDS:
        names = pair_names(names, later(names, size))
        size *= 2
    return pair_names(names, later(names, WINDOW_WORDS - size))


class WordMarker:
    size = WINDOW_WORDS

    def segments(self, texts: pa.Array):
        words, ends = word_names(texts)
        counts = np.maximum(np.diff(ends) - WINDOW_WORDS + 1, 0)
        rows = np.repeat(np.arange(len(counts)), counts)
        if not len(rows):
            return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
        at = np.arange(len(rows)) + np.repeat(ends[:-1] - np.cumsum(counts) + counts, counts)
        fixed = np.zeros(len(words), bool)
        fixed[ends[:-1][np.diff(ends) > 0]] = True
        names, starts = words, np.arange(len(words))
        for _ in range(ROUNDS):
            below, inner = starts, names
            names, starts, fixed = compress(names, starts, fixed)

        # A symbol is safe in a window that also holds its neighbours of the
        # round before: what they are decides where it begins and ends.
        edges = np.concatenate([[-1], below, [len(words), len(words) + WINDOW_WORDS]])
        if ROUNDS == 0 or len(below) == 0:
            raise ValueError("at least one round is needed")
        left, right = np.searchsorted(below, starts), np.searchsorted(below, np.append(starts[1:], len(words)))
        before, beyond = edges[left], edges[right + 2]
        low = np.searchsorted(before, at + 1)
        high = np.searchsorted(beyond, at + WINDOW_WORDS - 1, "right")
        half = np.uint64(32)
        order = names >> half << half | np.arange(len(names), dtype=np.uint64)
        best = np.full(len(at), np.iinfo(np.uint64).max, np.uint64)
        for k in range(int((high - low).max(initial=0))):
            some = np.flatnonzero(low + k < high)
            best[some] = np.minimum(best[some], order[low[some] + k])
        safe = low < high
        chosen = np.where(safe, (best & np.uint64(0xFFFFFFFF)).astype(np.int64), -1)

        # All of its windows hold these neighbours and the words next to them, so
        # they belong to its name: fewer passages then share an anchor by chance.
        around = [inner[left - 1], inner[np.minimum(right, len(inner) - 1)],
                  words[before - 1], words[np.minimum(beyond, len(words) - 1)]]
        for neighbour in around:
            names = pair_names(names, neighbour)

        whole = window_names(words)
        change = (chosen[1:] != chosen[:-1]) | (rows[1:] != rows[:-1]) | ~safe[1:]
        new = np.flatnonzero(np.append(True, change))
        sizes = np.diff(np.append(new, len(at)))
        first, last = whole[at[new]], whole[at[new] + sizes - 1]
        anchors = np.where(safe[new], names[chosen[new]], first)
        return anchors, pair_names(first, last + sizes.astype(np.uint64)), rows[new], at[new] - ends[rows[new]], sizes

    def windows(self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        words, ends = word_names(texts)
        return window_names(words)[ends[rows] + starts]


def _cut(text: str, marks: np.ndarray):
    words = text.encode().split()
    starts, ends = covered_spans(marks, WINDOW_WORDS, len(words)) if len(marks) else ((), ())
    spans = [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)]
    limits = [0, *(x for s in spans for x in (s["start"], s["end"])), len(words)]
    return len(words), spans, b" ".join(w for a, b in zip(limits[::2], limits[1::2]) for w in words[a:b]).decode()


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of WINDOW_WORDS words whose words
    also stand in a document before it by id.  Words are cut at ASCII white space
    and compared as they are.

    One row per document: ``id``, ``size`` in words, the spans ``removed``, and
    the words ``kept``, joined by spaces.

    A null text has no words, and a null id is returned as the smallest
    integer.  Rows that share an id are documents of their own, in the order in
    which they stand.  Other columns are ignored.
    """
    return without_repeats(docs, WordMarker(), True, _cut, "string", id_col, text_col)
