import hashlib
from collections import defaultdict

import numpy as np

from paysift.llm import exact_copies
from tests.llm.rows import docs, odd_docs


def lowered(text):
    return (text or "").encode().lower()


def expected(pairs):
    groups = defaultdict(list)
    for i, text in pairs:
        groups[lowered(text)].append(i)
    return sorted((i, max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)]),
                   hashlib.sha256(lowered(t)).hexdigest()) for i, t in pairs)


def result(df):
    return sorted(map(tuple, exact_copies.exact_copies(df).collect()))


LONG = "Ab c\n" * 40_000
TEXTS = ["Same text", "same TEXT", "other", None, "", LONG, LONG.lower(), LONG + "x", "É", "é", "same text "]


def test_groups_match_a_plain_grouping(spark):
    assert result(docs(spark, TEXTS)) == expected(list(enumerate(TEXTS)))


def test_parts_join_to_the_fingerprint_of_the_whole():
    data = np.frombuffer(LONG.encode(), np.uint8)
    printer = exact_copies.Fingerprint()
    whole = printer.text(data)
    for cut in (0, 1, 777, exact_copies.CHUNK_BYTES, len(data)):
        left, right = printer.text(data[:cut]), printer.text(data[cut:])
        assert whole == tuple(exact_copies.join_prints(left[k], right[k], len(data) - cut, k) for k in (0, 1))
    value = 0
    for byte in data:
        value = (value * exact_copies.BASES[0] + int(byte)) % exact_copies.PRIMES[0]
    assert whole[0] == value


def test_texts_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    # Fingerprints cut down to the length make all texts of one length collide.
    prints = exact_copies.keyed_texts

    class Colliding:
        def __init__(self, df):
            self.df = df

        def mapInArrow(self, fn, schema):
            from pyspark.sql import functions as F
            out = self.df.mapInArrow(fn, schema)
            return out.withColumns(dict.fromkeys(("print_a", "print_b"), F.lit(0).cast("long"))) if "text_sha256" in schema else out

        def join(self, *args):
            return self.df.join(*args)

    monkeypatch.setattr(exact_copies, "keyed_texts", lambda *a: Colliding(prints(*a)))
    texts = ["abc", "acb", "ABC", "xyz", "ab", "xy", "q"]
    assert result(docs(spark, texts)) == expected(list(enumerate(texts)))


def test_odd_and_no_rows(spark):
    rows = exact_copies.exact_copies(odd_docs(spark)).collect()
    assert len(rows) == 11
    assert {r.group_size for r in rows if r.id == 4} == {2}
    empty = hashlib.sha256(b"").hexdigest()
    assert {(r.keep_id, r.group_size) for r in rows if r.text_sha256 == empty} == {(2, 3)}
    assert exact_copies.exact_copies(docs(spark, [])).collect() == []
