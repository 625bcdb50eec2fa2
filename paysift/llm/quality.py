"""Rating documents by their own evidence and by the record of their site.

A classifier, fitted on a bounded sample of labelled documents, gives each text
its odds of being low-quality and of being toxic.  The mean odds of each site
(``host``) and of each part of it (``path``) are then estimated with empirical
Bayes: a part with few documents is drawn to its site's rate, a small site to
that of the whole corpus.  A document's final odds combine both.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.llm.arrays import cut_lineage, slices

# The classifier is fitted on about this many labelled documents at most.
SAMPLE_DOCUMENTS = 20_000
LEXICON_WORDS = 2_000
BINS = 12
# Site rates are sent to all tasks up to this many; beyond it they are joined.
BROADCAST_PATHS = 100_000
LIMIT = 0.5
ODDS = ("__low_odds", "__toxic_odds")
RESULTS = ("low_quality", "toxic", "keep")

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_CAPITALS = bytes(range(65, 91))
# Small letters for capitals, and spaces for ASCII characters that are no letters.
_WORDS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def measures(text: bytes, words: list[bytes]) -> list[float]:
    """What tells prose from junk: letters, capitals and marks among the
    characters, repetition, and the length of words."""
    n = max(1, len(text) - sum(map(text.count, (b" ", b"\n", b"\t"))))
    letters = len(text) - len(text.translate(None, _LETTERS))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    tokens = text.split()
    count = max(1, len(words))
    twice = sum(a == b for a, b in zip(words, words[1:]))
    return [letters / n, capitals / max(1, letters), twice / count, len(set(words)) / count ** 0.9,
            len(zlib.compress(text, 1)) / max(1, len(text)), letters / count,
            len(tokens) / count,
            math.log1p(len(text))]


def _odds(p: float) -> float:
    return math.log(p / (1 - p))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression; the last is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], ridge)
    keep[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (y - p) - keep * weights)
        weights += step
        if abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class Classifier:
    """Evidence of one text: log-odds of low quality and of toxicity."""
    edges: np.ndarray           # bin limits of each measure
    quality: np.ndarray
    lexicon: dict[bytes, float]
    toxic: np.ndarray

    @staticmethod
    def binned(edges: np.ndarray, rows: np.ndarray) -> np.ndarray:
        places = [np.searchsorted(edge, column, "right") for edge, column in zip(edges, rows.T)]
        return np.hstack([np.eye(edges.shape[1] + 1)[place] for place in places])

    def toxic_marks(self, words: list[bytes]) -> list[float]:
        found = self.lexicon.keys() & set(words)
        return [max((self.lexicon[w] for w in found), default=0.0), math.log1p(len(found))]

    def evidence(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [words_of(text) for text in texts]
        rows = np.array([measures(text, w) for text, w in zip(texts, words)])
        marks = np.array([self.toxic_marks(w) for w in words])
        bad = self.binned(self.edges, rows) @ self.quality[:-1] + self.quality[-1]
        return np.clip(bad, -12, 12), np.clip(marks @ self.toxic[:-1] + self.toxic[-1], -12, 12)


def _lexicon(sample: DataFrame) -> dict[bytes, float]:
    """Words that set toxic texts apart.  Near copies would lend weight to any
    word they share, so texts count once for each value of a small sketch."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, kinds, sketches = [], [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                own = list(set(words_of((text or "").encode())))
                rows += own
                kinds += [toxic] * len(own)
                sketches += [min((zlib.crc32(w) for w in own), default=0)] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(kinds, pa.int32()),
                                              pa.array(sketches, pa.int64())], names=["word", "toxic", "sketch"])

    counts = (sample.where("toxic is not null").select("text", "toxic").mapInArrow(words, "word binary, toxic int, sketch long")
              .groupBy("word", "sketch").agg(F.max("toxic").alias("toxic"))
              .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("bad >= 3"))
    # Half a text is added to either side, so rare words prove little.
    bad, good = F.col("bad") + 0.5, F.col("n") - F.col("bad") + 0.5
    rated = counts.select("word", F.log(bad / good).alias("odds"), (F.log(bad / good) / F.sqrt(1 / bad + 1 / good)).alias("z"))
    top = rated.where("z > 1.5").orderBy(F.desc("z"), "word").limit(LEXICON_WORDS).collect()
    return {bytes(r.word): r.odds for r in top}


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Classifier | None:
    """Fit the classifier on at most about SAMPLE_DOCUMENTS labelled documents,
    chosen by a hash of their ids.  None without labels of both kinds."""
    usable = labels.where("quality is not null and doc_id is not null")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000) \
        .select(F.col("doc_id").alias("__id"), F.col("quality").cast("int").alias("quality"), F.col("toxic").cast("int").alias("toxic"))
    sample = docs.select(F.col(f"`{id_col}`").alias("__id"), F.col(f"`{text_col}`").alias("text")) \
        .join(F.broadcast(chosen), "__id")
    lexicon = _lexicon(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Classifier(np.zeros(0), np.zeros(0), lexicon, np.zeros(0)).toxic_marks
        for batch in slices(batches):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            rows = [[*measures(t, w), *marks(w)] for t in texts for w in (words_of(t),)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), batch.column("toxic"),
                                              pa.array(rows, pa.list_(pa.float64()))], names=["quality", "toxic", "x"])

    rows = sample.mapInArrow(measure, "quality int, toxic int, x array<double>").collect()
    low, bad = np.array([r.quality == 0 for r in rows], float), np.array([r.toxic == 1 for r in rows], float)
    if not rows or low.min() == low.max():
        return None
    x = np.array([r.x for r in rows])
    edges = np.quantile(x[:, :-2], np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    return Classifier(edges, fit_logistic(Classifier.binned(edges, x[:, :-2]), low), lexicon, fit_logistic(x[:, -2:], bad, 0.1))


def rated(docs: DataFrame, model: Classifier | None, text_col: str = "text") -> DataFrame:
    """Add the classifier's log-odds under the names in ODDS."""
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, T.DoubleType()) for n in ODDS)])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = [(t or "").encode() for t in batch.column(text_col).to_pylist()]
            odds = model.evidence(texts) if texts and model else [np.full(len(texts), -12.0)] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, odds)], names=schema.names)

    return docs.mapInArrow(rate, schema)


def _strength(groups: DataFrame, rate: str) -> float:
    """How many documents the prior of a group is worth: the mean's variance
    over that between groups, by the method of moments."""
    mean = F.sum(F.col(rate) * F.col("n")) / F.sum("n")
    r = groups.agg(mean.alias("m"), (F.sum(F.col(rate) * F.col(rate) * F.col("n")) / F.sum("n") - mean * mean).alias("v"),
                   (F.count("*") / F.sum("n")).alias("noise")).first()
    if r.m is None or not 0 < r.m < 1:
        return 1000.0
    between = r.v - r.m * (1 - r.m) * r.noise
    return min(max(r.m * (1 - r.m) / between - 1, 1.0), 1000.0) if between > 0 else 1000.0


def site_rates(scores: DataFrame) -> DataFrame:
    """Posterior rates of low quality and toxicity for each ``host`` and
    ``path``, as shifts of the log-odds against the whole corpus."""
    rates = {"low": "low_p", "toxic": "toxic_p"}
    # All totals below come from these, so the corpus is rated once for them.
    paths = cut_lineage(scores.groupBy("host", "path").agg(F.count("*").alias("n"), *(F.avg(p).alias(k) for k, p in rates.items())))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), *((F.sum(F.col(k) * F.col("n")) / F.sum("n")).alias(k) for k in rates))
    corpus = hosts.agg(*((F.sum(F.col(k) * F.col("n")) / F.sum("n")).alias(k) for k in rates)).first()
    for k in rates:
        base = min(max(corpus[k] or 0.0, 1e-6), 1 - 1e-6)
        strong = _strength(hosts, k)
        hosts = hosts.withColumn(f"{k}_host", (F.col(k) * F.col("n") + base * strong) / (F.col("n") + strong))
    joined = paths.join(hosts.select(F.col("host").alias("__host"), "low_host", "toxic_host"),
                        F.col("host").eqNullSafe(F.col("__host")))
    shifts = []
    for k in rates:
        base = min(max(corpus[k] or 0.0, 1e-6), 1 - 1e-6)
        strong = _strength(paths, k)
        own = (F.col(k) * F.col("n") + F.col(f"{k}_host") * strong) / (F.col("n") + strong)
        shifts.append((F.log(own / (1 - own)) - _odds(base)).alias(f"__{k}_shift"))
    return joined.select("host", "path", *shifts)


def rate_documents(docs: DataFrame, labels: DataFrame, host: Column | None = None, path: Column | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with (or instead of others so named) ``low_quality`` and ``toxic``
    (probabilities) and ``keep``, which is false where either reaches LIMIT.

    ``labels`` has ``doc_id``, ``quality`` (0 or 1) and ``toxic`` (0 or 1).
    ``host`` and ``path`` name a document's site and the part of it; they are
    by default its source, and its language there.  Without labels of good and
    bad documents everything is kept.  A null or empty text is rated like any
    other; null hosts and paths are sites of their own.
    """
    host = F.col("source") if host is None else host
    path = F.col("lang") if path is None else path
    model = fit(docs, labels, id_col, text_col)
    scored = rated(docs.withColumns({"__host": host.cast("string"), "__path": path.cast("string")}), model, text_col)
    chance = {f"{k}_p": 1 / (1 + F.exp(-F.col(f"__{k}_odds"))) for k in ("low", "toxic")}
    rates = site_rates(scored.select(F.col("__host").alias("host"), F.col("__path").alias("path"),
                                     *(p.alias(k) for k, p in chance.items())))
    rates = cut_lineage(rates)
    if rates.count() <= BROADCAST_PATHS:
        rates = F.broadcast(rates)
    joined = scored.join(rates, F.col("__host").eqNullSafe(rates["host"]) & F.col("__path").eqNullSafe(rates["path"]), "left")
    final = [1 / (1 + F.exp(-F.col(f"__{k}_odds") - F.coalesce(F.col(f"__{k}_shift"), F.lit(0.0)))) for k in ("low", "toxic")]
    return joined.select(*(scored[f"`{c}`"] for c in docs.columns if c not in RESULTS), final[0].alias("low_quality"), final[1].alias("toxic"),
                         ((final[0] < LIMIT) & (final[1] < LIMIT)).alias("keep"))
