"""Ranked lexical search: the best documents for each of a set of queries.

Only terms of the queries are indexed.  Every batch of documents is an index of
its own, searched term at a time under the weights of the whole corpus: the
rarest term of a query comes first and gives each document on its list an
accumulator.  Once all terms still to come could not lift a new document to the
score that is now in the last place, no accumulators are added; those there are
go on being updated, so their scores are exact.  The best of each batch are then
ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import NO_ID, cut_lineage, id_array, keyed_texts, slices, text_bytes
from paysift.llm.streams import byte_table, first_rows, text_parts
from paysift.session import materialize

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_TERMS = bytes(b for b in range(128) if not chr(b).isalnum())
_TERMS = byte_table(BETWEEN_TERMS)
# Queries are searched in blocks that hold about this many different terms.
BLOCK_TERMS = 200_000


class Query(NamedTuple):
    """A query's terms by their codes, the rarest first."""

    item: int
    codes: np.ndarray
    times: np.ndarray


def count_terms(data: np.ndarray, codes: dict[bytes, int] | None = None) -> tuple[int, Counter]:
    """All terms of a text, and how often each occurs; with ``codes``, only
    those that have one, counted under it."""
    total, found = 0, Counter()
    for part in text_parts(data, BETWEEN_TERMS):
        terms = part.translate(_TERMS).split()
        total += len(terms)
        found.update(terms if codes is None else map(codes.get, terms))
    found.pop(None, None)
    return total, found


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            found = count_terms(data[start:end])[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array([row] * len(found), pa.int64())),
                 pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                names=["id", "term", "times"])


def _post(codes: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            counted = [count_terms(data[a:b], codes) for a, b in zip(offsets[:-1], offsets[1:])]
            ends = np.cumsum([0, *(len(found) for _, found in counted)])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (
                [code for _, found in counted for code in found],
                [times for _, found in counted for times in found.values()])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([n for n, _ in counted], pa.int64()), *lists],
                                             names=["id", "n_terms", "codes", "times"])
    return post


class Index:
    """The postings of a batch of documents, with what each adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        self.ids = id_array(batch.column("id"))
        codes, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("codes", "times"))
        rows = np.repeat(np.arange(batch.num_rows), batch.column("codes").value_lengths().to_numpy(zero_copy_only=False))
        # Python's integers, as these products may pass 64 bits.
        lengths = np.array([75 + 25 * n * n_docs // n_terms for n in batch.column("n_terms").to_pylist()], np.int64)
        order = np.argsort(codes, kind="stable")
        codes, times, self.rows = codes[order], times[order], rows[order]
        self.adds = weights[codes] * (1_000_000_000 * times // (1000 * times + 12 * lengths[self.rows]))
        self.starts = np.searchsorted(codes, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, codes, self.adds)

    def best(self, query: Query, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``limit`` best documents, ties by id."""
        bounds = self.most[query.codes] * query.times
        left = int(bounds.sum())
        scores = np.zeros(len(self.ids), np.int64)
        chosen = None
        for code, times, bound in zip(query.codes, query.times, bounds):
            left -= int(bound)
            rows, adds = (x[self.starts[code]:self.starts[code + 1]] for x in (self.rows, self.adds))
            if chosen is None:
                scores[rows] += adds * times
                if left < scores.max() and len(scores) > limit and left < np.partition(scores, -limit)[-limit]:
                    chosen = np.flatnonzero(scores)
            elif len(rows):
                places = np.minimum(np.searchsorted(rows, chosen), len(rows) - 1)
                listed = rows[places] == chosen
                scores[chosen[listed]] += adds[places[listed]] * times
        found = np.flatnonzero(scores)
        found = found[np.lexsort((self.ids[found], -scores[found]))[:limit]]
        return found, scores[found]


def _search(queries: list[Query], weights: np.ndarray, n_docs: int, n_terms: int,
            limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            index = Index(batch, weights, n_docs, n_terms)
            found = [(query.item, *index.best(query, limit)) for query in queries]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([item for item, _, _ in found], [len(rows) for _, rows, _ in found]), pa.int64()),
                 pa.array(np.concatenate([index.ids[rows] for _, rows, _ in found])),
                 pa.array(np.concatenate([scores for _, _, scores in found]))],
                names=["item", "id", "score"])
    return search


def _search_block(docs: DataFrame, asked: DataFrame, limit: int) -> DataFrame:
    """Search for queries whose terms fit into the memory of every task."""
    rows = asked.collect()
    codes = {bytes(term): code for code, term in enumerate(sorted({r.term for r in rows}))}
    posted = materialize(docs.mapInArrow(_post(codes), "id long, n_terms long, codes array<int>, times array<int>"), "postings")
    n_docs, n_terms = posted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(codes), np.int64)
    for code, n in posted.select(F.explode("codes").alias("code")).groupBy("code").count().collect():
        held[code] = n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    terms: dict[int, list[tuple[int, int, int]]] = {}
    for r in rows:
        code = codes[bytes(r.term)]
        terms.setdefault(r.id, []).append((int(held[code]), code, r.times))
    queries = [Query(item, *(np.array(column, np.int64) for column in list(zip(*sorted(own)))[1:])) for item, own in terms.items()]
    return posted.where("size(codes) > 0").mapInArrow(
        _search(queries, weights, n_docs, n_terms, limit), "item long, id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, limit: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``limit`` best documents for each query, by the terms they share.

    Returns ``item``, ``rank`` (from 1), ``id`` and ``score``, above 0; equal
    scores are ranked by id.  A term counts as often as the query has it; it
    weighs more where few documents hold it, and less in a long document.

    Null and empty texts have no terms: such a document is never found, such a
    query finds nothing.  Queries that share an id are one, with all their
    terms.  Null ids rank before others and stay null.  Rows that repeat a
    document's id are ranked each by itself.  Other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    asked = cut_lineage(keyed_texts(queries, query_id, query_text).mapInArrow(_query_terms, "id long, term binary, times long")
                        .groupBy(F.coalesce("id", F.lit(int(NO_ID))).alias("id"), "term").agg(F.sum("times").alias("times")))
    blocks = -(-asked.count() // BLOCK_TERMS) or 1
    found = reduce(DataFrame.union, [_search_block(texts, asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), limit)
                                     for block in range(blocks)])
    best = first_rows(found, ["item"], [F.desc("score"), F.col("id")], limit, F.col("id"))
    known = [F.when(F.col(c) != int(NO_ID), F.col(c)).alias(c) for c in ("item", "id")]
    return best.select(known[0], "rank", known[1], "score")
