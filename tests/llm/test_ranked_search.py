import random
import re
from collections import Counter
from math import floor, log

from paysift.llm import ranked_search, streams
from tests.llm.rows import docs, odd_docs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(texts, queries, limit=20):
    counts = [Counter(terms(t)) for t in texts]
    n_docs, length = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = Counter(t for c in counts for t in c)
    rows = []
    for item, query in enumerate(queries):
        scores = []
        for doc, count in enumerate(counts):
            m = 75 + 25 * count.total() * n_docs // length if length else 0
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                        for t in terms(query) if count[t])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:limit])]
    return rows


def query_table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def made_texts(n, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Über", "né", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return ["; ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(n)]


def test_matches_a_plain_search(spark, monkeypatch):
    texts = made_texts(300, 1) + [None, "", " -- ", "w7 w7", "w7 w7", "same words", "SAME words!"]
    queries = made_texts(12, 2) + ["w7", "w7 w7 W7", "", None, "unknown", "same words", "über ÜBER"]
    expected = plain_search(texts, queries, 5)
    for block_terms in (ranked_search.BLOCK_TERMS, 40):
        monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
        found = ranked_search.ranked_search(docs(spark, texts), query_table(spark, queries), 5)
        assert sorted(map(tuple, found.collect())) == expected


def test_no_new_accumulators_once_the_rest_cannot_reach_the_last_place(spark):
    # One rare term decides; the frequent one alone lifts no other text so far.
    texts = [f"rare common x{i}" for i in range(10)] + [f"common y{i}" for i in range(300)]
    found = ranked_search.ranked_search(docs(spark, texts).coalesce(1), query_table(spark, ["rare common"]), 3)
    assert sorted(map(tuple, found.collect())) == plain_search(texts, ["rare common"], 3)


def test_parts_of_a_long_text_end_between_words():
    import numpy as np
    text = ("word " * 50 + "x" * 9000 + " end").encode()
    for limit in (1, 7, 100, 5000, len(text)):
        parts = list(streams.text_parts(np.frombuffer(text, np.uint8), b" ", limit))
        assert b"".join(parts) == text
        assert [w for p in parts for w in p.split()] == text.split()


def test_odd_and_no_rows(spark):
    queries = spark.createDataFrame([(None, "word"), (1, "one four"), (1, "one"), (2, None)], "item_id long, text string")
    rows = ranked_search.ranked_search(odd_docs(spark), queries).collect()
    assert [(r["item"], r["id"]) for r in rows if r["item"] is None] == [(None, 6)]
    assert [(r["item"], r["id"]) for r in rows if r["item"] is not None] == [(1, 7)]
    assert ranked_search.ranked_search(docs(spark, []), queries).collect() == []
    assert ranked_search.ranked_search(odd_docs(spark), queries.limit(0)).collect() == []
