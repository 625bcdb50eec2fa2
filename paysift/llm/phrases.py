"""Phrases whose words stand together more often than elsewhere.

Runs of words are counted in a shallow trie: its upper levels branch by word
ids, below them lie hash containers, which burst into a further level when they
grow too large.  A task that holds too many runs writes out whole subtrees in
order, and Spark adds them up by their first words.

Longer runs are counted after shorter ones.  A run can only be frequent if all
runs inside it are, which a bit filter of bounded size tells in advance; it may
let others pass, so it saves work but never changes a count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import pair_names, slices, text_bytes
from paysift.llm.streams import byte_table, first_rows, text_parts
from paysift.session import materialize

PIECE_ENDS = b".,;:!?\n\v\f\r"
# This byte is in no UTF-8 text; it stands for the end of a piece.
_END = b"\xff"
_WORDS = byte_table(b"\t").translate(byte_table(PIECE_ENDS, _END[0]))
LONGEST = 4
# Word ids take 20 bits, so that those of three words fit into one integer.
ID_BITS = 20
# Runs in a container before it bursts, and in a task before it writes some out.
CONTAINER = 4096
HELD = 1_000_000
# Bits of the filter for each frequent run, and at most.
FILTER_SHARE = 16
FILTER_BITS = 1 << 28


class Filter:
    """Tells which runs are surely rare, by one bit for each frequent one."""

    def __init__(self, n: int) -> None:
        self.size = min(FILTER_BITS, 1 << max(16, (n * FILTER_SHARE).bit_length()))
        self.bits = bytes(self.size // 8)

    def may_have_one(self, name: int) -> int:
        place = name & self.size - 1
        return self.bits[place >> 3] >> (place & 7) & 1

    def places(self, names: np.ndarray) -> np.ndarray:
        return (names & np.uint64(self.size - 1)).astype(np.int64)

    def may_have(self, names: np.ndarray) -> np.ndarray:
        places = self.places(names)
        return (np.frombuffer(self.bits, np.uint8)[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def name_word(word: bytes, lang: bytes) -> int:
    from xxhash import xxh3_64_intdigest
    return xxh3_64_intdigest(word, xxh3_64_intdigest(lang))


class Words(dict):
    """Ids of a language's words, from 1; 0 for ends of pieces and rare words."""

    def __init__(self, lang: bytes, frequent: Filter | None) -> None:
        super().__init__({_END: 0})
        self.lang, self.frequent = lang, frequent
        self.words, self.names = [b""], [0]

    def __missing__(self, word: bytes) -> int:
        name, self[word] = name_word(word, self.lang), 0
        if self.frequent is None or self.frequent.may_have_one(name):
            self[word] = len(self.words)
            self.words.append(word)
            self.names.append(name)
        return self[word]


class Subtree:
    """Runs below one word: a hash container, or branches once it has burst.
    A run's key holds the ids of its words, the next one in the highest bits."""

    def __init__(self, levels: int, shift: int = ID_BITS * (LONGEST - 2)) -> None:
        self.levels, self.shift = levels, shift
        self.runs, self.branches = Counter(), {}

    def add(self, keys: np.ndarray) -> int:
        """Count these runs; returns how many of them are new here."""
        if self.branches:
            return sum(self._branch(word).add(own) for word, own in split_runs(keys >> self.shift, keys))
        before = len(self.runs)
        self.runs.update(keys.tolist())
        new = len(self.runs) - before
        if self.levels and len(self.runs) > CONTAINER:
            runs, self.runs = self.runs, Counter()
            for key, n in runs.items():
                self._branch(key >> self.shift).runs[key] = n
        return new

    def _branch(self, word: int) -> Subtree:
        if word not in self.branches:
            self.branches[word] = Subtree(self.levels - 1, self.shift - ID_BITS)
        return self.branches[word]

    def containers(self) -> Iterator[Counter]:
        yield self.runs
        for branch in self.branches.values():
            yield from branch.containers()


def split_runs(words: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(words, kind="stable")
    words, keys = words[order], keys[order]
    cuts = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else []
    yield from zip(words[cuts].tolist() if len(words) else [], np.split(keys, cuts[1:]))


class Trie:
    """Counts of one language's runs in a task."""

    def __init__(self, lang: str, sizes: tuple[int, ...], frequent: list[Filter]) -> None:
        self.lang, self.sizes, self.frequent = lang, sizes, frequent
        self.clear()

    def clear(self) -> None:
        self.words = Words(self.lang.encode(), self.frequent[0] if self.frequent else None)
        self.single, self.below, self.held = np.zeros(0, np.int64), {}, 0

    def read(self, part: bytes, before: list[bytes]) -> list[bytes]:
        """Count the runs of a part that are not all in the words ``before``
        it; returns its last words."""
        words = before + part.translate(_WORDS).replace(_END, b" \xff ").split()
        ids = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if self.sizes == (1,):
            found = np.bincount(ids[len(before):], minlength=len(self.single))
            found[:len(self.single)] += self.single
            self.single = found
        else:
            self._read_runs(ids, len(before))
        return words[len(words) - LONGEST + 1:] if len(words) >= LONGEST else words

    def _read_runs(self, ids: np.ndarray, before: int) -> None:
        # ``names[i]`` is of the run that starts at i, ``known`` whether it may be frequent.
        single = np.array(self.words.names, np.uint64)[ids]
        names, known = single, ids > 0
        for size in range(2, max(self.sizes) + 1):
            if len(ids) < size:
                return
            known = known[:-1] & known[1:]
            names = pair_names(names[:-1], single[size - 1:])
            if size in self.sizes:
                at = np.flatnonzero(known)
                at = at[at + size > before]
                keys = np.zeros(len(at), np.int64)
                for k in range(1, LONGEST):
                    keys = keys << ID_BITS | (ids[at + k] if k < size else 0)
                for word, own in split_runs(ids[at], keys):
                    if word not in self.below:
                        self.below[word] = Subtree(max(self.sizes) - 2)
                    self.held += self.below[word].add(own)
            if size <= len(self.frequent):
                at = np.flatnonzero(known)
                known[at] = self.frequent[size - 1].may_have(names[at])

    def full(self) -> bool:
        return len(self.words) > 1 << ID_BITS - 1 or self.held > HELD

    def write(self) -> Iterator[pa.RecordBatch]:
        """All runs in the order of their first words, one batch after another."""
        texts = pa.array(self.words.words, pa.binary())
        if self.sizes == (1,):
            found = np.flatnonzero(self.single)
            found = found[found > 0]
            yield self._batch(texts.take(pa.array(found)), pa.array([b""] * len(found), pa.binary()), self.single[found])
        held: list[tuple[int, Counter]] = []
        n = 0
        for word in sorted(self.below, key=self.words.words.__getitem__):
            for container in self.below[word].containers():
                held.append((word, container))
                n += len(container)
            if n > 100_000:
                yield self._runs(texts, held)
                held, n = [], 0
        if n:
            yield self._runs(texts, held)
        self.clear()

    def _runs(self, texts: pa.Array, held: list[tuple[int, Counter]]) -> pa.RecordBatch:
        first = np.repeat([w for w, _ in held], [len(c) for _, c in held])
        keys = np.fromiter((key for _, c in held for key in c), np.int64, len(first))
        times = np.fromiter((n for _, c in held for n in c.values()), np.int64, len(first))
        second, third, fourth = (keys >> ID_BITS * k & (1 << ID_BITS) - 1 for k in (2, 1, 0))
        prefix = pc.binary_join_element_wise(*(texts.take(pa.array(ids)) for ids in (first, second)), b" ")
        rest = texts.take(pa.array(third))
        rest = pc.if_else(pa.array(fourth > 0), pc.binary_join_element_wise(rest, texts.take(pa.array(fourth)), b" "), rest)
        order = pc.sort_indices(pa.table({"prefix": prefix, "rest": rest}), [("prefix", "ascending"), ("rest", "ascending")])
        return self._batch(prefix.take(order), rest.take(order), times[order.to_numpy()])

    def _batch(self, prefix: pa.Array, rest: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([self.lang] * len(prefix), pa.string()), prefix.cast(pa.string()), rest.cast(pa.string()), pa.array(times)],
            names=["lang", "prefix", "rest", "times"])


def _count(sizes: tuple[int, ...], frequent: list[Filter]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, Trie] = {}
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                trie = tries.setdefault(lang, Trie(lang, sizes, frequent))
                own = np.flatnonzero(langs == lang)
                if len(own) > 1:
                    trie.read(_END.join(data[offsets[row]:offsets[row + 1]].tobytes() for row in own), [])
                else:
                    last: list[bytes] = []
                    for part in text_parts(data[offsets[own[0]]:offsets[own[0] + 1]], b" \t" + PIECE_ENDS):
                        last = trie.read(part, last)
                        if trie.full():
                            yield from trie.write()
                if trie.full():
                    yield from trie.write()
        for trie in tries.values():
            yield from trie.write()
    return count


def _frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, frequent: list[Filter]) -> DataFrame:
    """Runs of the given sizes with their counts, where these reach ``least``."""
    runs = texts.mapInArrow(_count(sizes, frequent), "lang string, prefix string, rest string, times long")
    # Tasks have added up their own runs, so all that is left is to merge them,
    # by two words at most: one first word alone may hold a large share of all.
    merged = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("times").alias("times"))
    phrase = F.when(F.col("rest") == "", F.col("prefix")).otherwise(F.concat_ws(" ", "prefix", "rest"))
    return merged.where(F.col("times") >= least).select("lang", phrase.alias("phrase"), "times")


def _filter(runs: DataFrame) -> Filter:
    """A filter of these runs.  Only its bits, of bounded number, leave Spark."""
    made = Filter(runs.count())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                own = [np.array([name_word(w, lang.encode())], np.uint64) for w in phrase.encode().split(b" ")]
                name = own[0]
                for word in own[1:]:
                    name = pair_names(name, word)
                names.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(made.places(np.concatenate(names or [np.zeros(0, np.uint64)])))], names=["place"])

    # One row holds the bits of 32,768 places.
    rows = runs.select("lang", "phrase").mapInArrow(place, "place long") \
        .groupBy((F.col("place") / 32768).cast("long").alias("row")) \
        .agg(F.bitmap_construct_agg(F.pmod("place", F.lit(32768))).alias("bits"))
    bits = bytearray(made.bits)
    for row in rows.toLocalIterator():
        bits[row["row"] * 4096:(row["row"] + 1) * 4096] = row["bits"]
    made.bits = bytes(bits[:made.size // 8])
    return made


def _whole(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def collocations(docs: DataFrame, least: int = 30, limit: int = 2000, covered: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """For each language, the ``limit`` phrases of two to four words that hold
    together best.

    A phrase that occurs ``a`` times, at least ``least``, is cut in two where
    this tells most against it: its score is 2,000,000 * a / (l + r), rounded
    down, where ``l`` and ``r`` count its first and second part.  Phrases are
    left out if a longer one that holds them has ``covered`` per cent of their
    occurrences.  Pieces end at ``.,;:!?`` and line ends, words at spaces and
    tabs; A-Z count as a-z.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``.  Texts without a language are of ``und``;
    null and empty texts have no words; rows that repeat count each time; other
    columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.col(f"`{text_col}`").cast("string").alias("text")).where("length(text) > 0")
    words = materialize(_frequent(texts, (1,), 1, []), "words")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    words = words.where(F.col("times") >= least)
    filters = [_filter(words)]
    pairs = materialize(_frequent(texts, (2,), least, filters), "pairs")
    filters.append(_filter(pairs))
    counted = materialize(words.union(pairs).union(_frequent(texts, (3, 4), least, filters)), "phrases")

    phrases = counted.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    longer = phrases.where("size > 1")

    def run(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cut = F.col("cut")
    cuts = longer.select("lang", "phrase", F.col("times").alias("a"), "words", "size",
                         F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")) \
        .select("lang", "phrase", "a", "cut", run(F.lit(1), cut).alias("left"), run(cut + 1, F.col("size") - cut).alias("right"))
    part = counted.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    rest = counted.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    scored = cuts.join(part, ["lang", "left"]).join(rest, ["lang", "right"]).withColumn(
        "score", F.expr("(2000000 * cast(a as decimal(38,0))) div (l + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))

    # Every run inside a longer phrase, with the most frequent phrase around it.
    inside = longer.where("size > 2").select(
        "lang", "times", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")) \
        .select("lang", "times", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start")) \
        .groupBy("lang", run(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("times").alias("around"))
    whole = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * _whole(F.col("around")) < covered * _whole(F.col("a"))))
    best = first_rows(whole.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                      [F.desc("score"), F.desc("a"), F.col("phrase")], limit, F.col("phrase"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
