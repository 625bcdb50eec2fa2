import random

import pytest

from paysift.llm import byte_repeats, word_repeats
from tests.llm.rows import docs, odd_docs


def texts():
    """Made-up texts with copies, shared passages, edits and low-variety runs."""
    rng = random.Random(4)
    words = ["alpha", "beta", "γάμμα", "delta,", "ε", "zeta.", "eta"] + [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choices(words, k=rng.randint(0, 160))) for _ in range(25)]
    shared = " ".join(rng.choices(words, k=40))
    mixed = [f"{a} {shared}\n{b}" for a, b in zip(base, reversed(base))]
    edited = [t.replace("beta", "BETA", 1) for t in base]
    return base + mixed + edited + ["a " * 90, "b a " + "a " * 50, "ab" * 200, "x" + "ab" * 90, shared + " " + shared, None, ""]


def plain_repeats(rows, size, across, joined):
    seen, out = {}, {}
    for i, symbols in rows:
        covered = [False] * len(symbols)
        for p in range(len(symbols) - size + 1):
            window = symbols[p:p + size]
            first = seen.setdefault(window if isinstance(window, bytes) else tuple(window), (i, p))
            if first[0] < i if across else first < (i, p):
                covered[p:p + size] = [True] * size
        out[i] = (len(symbols), sum(covered), joined([s for s, c in zip(symbols, covered) if not c]))
    return out


def found(df):
    return {r.id: (r.size, sum(s.end - s.start for s in r.removed), r.kept) for r in df.collect()}


def test_bytes_match_a_plain_search(spark):
    rows = list(enumerate(texts()))
    want = plain_repeats([(i, (t or "").encode()) for i, t in rows], 100, False, bytearray)
    assert found(byte_repeats.remove_repeated_bytes(docs(spark, rows))) == want
    assert sum(w[1] for w in want.values()) > 1000


def test_words_match_a_plain_search(spark):
    rows = list(enumerate(texts()))
    want = plain_repeats([(i, (t or "").encode().split()) for i, t in rows], 13, True, lambda w: b" ".join(w).decode())
    assert found(word_repeats.remove_repeated_words(docs(spark, rows))) == want
    assert sum(w[1] for w in want.values()) > 300


@pytest.mark.parametrize("remove", [byte_repeats.remove_repeated_bytes, word_repeats.remove_repeated_words])
def test_rows_that_share_an_id_keep_one_copy(spark, remove):
    long, other, third = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 90), ("b", 40), ("c", 200)))
    rows = [(1, long), (1, long), (2, other), (2, third), (None, third), (None, other + " end"), (None, other + " end")]
    got = [(r.id, r.kept if isinstance(r.kept, str) else bytes(r.kept).decode())
           for r in remove(docs(spark, rows)).collect()]
    none = -2 ** 63
    assert sorted(got) == sorted([(1, long), (1, ""), (2, ""), (2, ""), (none, third), (none, other + " end"), (none, "")])


@pytest.mark.parametrize("remove", [byte_repeats.remove_repeated_bytes, word_repeats.remove_repeated_words])
def test_odd_and_no_rows(spark, remove):
    assert len(remove(odd_docs(spark)).collect()) == 11
    assert remove(docs(spark, [])).collect() == []
