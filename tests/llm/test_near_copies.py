import random

from paysift.llm import near_copies
from tests.llm.rows import docs, odd_docs


def plain_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        k = min(size, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "one", "One", "one two", " one\ttwo ", "common line of a few words"]
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(30, 200))
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 12)):     # each copy changes the one before, so groups form chains
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    got = sorted(map(tuple, near_copies.near_copies(docs(spark, texts), 3, 85).collect()))
    assert got == plain_groups(texts, 3, 85)


def test_half_alike_texts_are_found(spark):
    texts = []
    for k in range(40):
        common = [f"c{k}_{i}" for i in range(200)]
        texts += [" ".join(common + [f"{side}{k}_{i}" for i in range(98)]) for side in "xy"]
    got = sorted(map(tuple, near_copies.near_copies(docs(spark, texts), 1, 50).collect()))
    assert got == plain_groups(texts, 1, 50)


def test_groups_larger_than_a_block(spark):
    body = " ".join(f"w{i}" for i in range(100))
    rows = near_copies.near_copies(docs(spark, [f"{body} end{i}" for i in range(near_copies.BLOCK * 2 + 5)])).collect()
    assert {r.component_id for r in rows} == {0}


def test_odd_and_no_rows(spark):
    rows = near_copies.near_copies(odd_docs(spark)).collect()
    assert len(rows) == 11
    assert near_copies.near_copies(docs(spark, [])).collect() == []
