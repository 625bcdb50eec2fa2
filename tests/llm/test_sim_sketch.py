import random

import numpy as np
from xxhash import xxh64_intdigest

from paysift.llm import sim_sketch, streams
from tests.llm.rows import docs, odd_docs


def plain_print(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    hashes = [xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def made_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "one", "One", "one two", "one  TWO\n", "é è ê"]
    for _ in range(15):
        text = rng.choices(words, k=rng.randint(60, 400))
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    return texts


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = made_texts()
    prints = [plain_print(t, 3) for t in texts]
    for radius in (3, 6):
        got = sorted(map(tuple, sim_sketch.similar_sketches(docs(spark, texts), 3, radius).collect()))
        assert got == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints, radius)))]


def test_a_text_read_in_parts_has_the_same_fingerprint(monkeypatch):
    text = " ".join(random.Random(3).choices(["ab", "c", "defg", "h" * 40], k=500))
    for cut in (text, "one two", "one", ""):
        data = np.frombuffer(cut.encode(), np.uint8)
        whole = plain_print(cut, 3)
        for limit in (1, 5, 64, 1000):
            monkeypatch.setattr(sim_sketch, "text_parts", lambda d, s, n=limit: streams.text_parts(d, s, n))
            assert sim_sketch.fingerprint(data, 3) == whole


def test_bit_planes_find_all_near_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 40, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), False)) for _ in range(700)], np.uint64)
    right = base[rng.integers(0, 40, 700)] ^ flips
    left = right[:300]
    for radius in (0, 1, 3, 5):
        expected = {(a, b) for a in range(300) for b in range(700) if int(left[a] ^ right[b]).bit_count() <= radius}
        got = {pair for a, b in sim_sketch.near_pairs(left, right, radius) for pair in zip(a.tolist(), b.tolist())}
        assert got == expected


def test_near_prints_share_a_dealt_part():
    rng = random.Random(4)
    for n in (10, 10**8, 10**11):
        masks = sim_sketch.part_masks(n, 3)
        for _ in range(200):
            apart = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(not apart & mask for mask in masks)


def test_links_in_buckets_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(sim_sketch, "BLOCK", 64)
    # A chain of numbers that differ in few bits, all in the low part.
    prints = spark.range(700).withColumnRenamed("id", "print")
    links = {(r.a, r.b) for r in sim_sketch.near_links(prints, 3).collect()}
    assert all((a ^ b) >= 0 for a, b in links)
    roots = list(range(700))
    for a, b in links:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if r == high else r for r in roots]
    assert set(roots) == {0}


def test_odd_and_no_rows(spark):
    rows = sim_sketch.similar_sketches(odd_docs(spark)).collect()
    assert len(rows) == 11
    # Null, empty and blank texts have the fingerprint zero and one group.
    empty = [r for r in rows if r.fingerprint == "0" * 16]
    assert len(empty) == 4 and {r.component_id for r in empty} == {None}
    assert sim_sketch.similar_sketches(docs(spark, [])).collect() == []
