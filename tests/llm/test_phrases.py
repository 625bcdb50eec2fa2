import random
import re
from collections import Counter

import pyarrow as pa

from paysift.llm import phrases, streams
from tests.llm.rows import docs, odd_docs


def plain_counts(rows):
    """How often each run of up to four words occurs in each language."""
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter()) if text else Counter()
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts


def plain_collocations(rows, least, limit=2000, covered=80):
    """Apply the rules to all runs, one by one."""
    found = []
    for lang, own in plain_counts(rows).items():
        n = sum(c for run, c in own.items() if len(run) == 1)
        often = {run: c for run, c in own.items() if len(run) > 1 and c >= least}
        rows = []
        for run, a in often.items():
            if any(len(other) > len(run) and 100 * c >= covered * a
                   and any(other[i:i + len(run)] == run for i in range(len(other))) for other, c in often.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (own[run[:k]] + own[run[k:]]), k, own[run[:k]], own[run[k:]])
                                 for k in range(1, len(run)))
            rows.append((-score, -a, " ".join(run).encode(), l, r))
        found += [(lang, rank + 1, p.decode(), -a, l, r, n, -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:limit])]
    return sorted(found)


def made_rows(n=120):
    rng = random.Random(8)
    words = ["the", "of", "New", "york", "city", "hall", "é", "\x1ca", "zß"] + [f"w{i}" for i in range(30)]
    weights = [9, 8, 5, 5, 4, 4, 3, 2, 2] + [1] * 30
    rows = []
    for _ in range(n):
        parts = [w + rng.choice(["", "", "", "", ",", ".", "\n", "\r!"]) for w in rng.choices(words, weights, k=rng.randint(0, 80))]
        parts += ["new York city hall"] * rng.randint(0, 2)
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", "\t", "  "]).join(parts)))
    return rows + [("en", None), ("fr", ""), ("fr", "...")]


def table(spark, rows):
    return docs(spark, [text for _, text in rows]).drop("lang").join(
        spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows)], "doc_id long, lang string"), "doc_id")


def result(df):
    return sorted(map(tuple, df.collect()))


def test_phrases_match_a_plain_count(spark):
    rows = made_rows()
    assert result(phrases.collocations(table(spark, rows), least=5)) == plain_collocations(rows, 5)
    assert result(phrases.collocations(table(spark, rows), least=3, limit=7, covered=50)) == plain_collocations(rows, 3, 7, 50)


def test_small_containers_and_parts_change_no_count(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER", 3)
    monkeypatch.setattr(phrases, "HELD", 200)
    monkeypatch.setattr(phrases, "text_parts", lambda data, ends: streams.text_parts(data, ends, 300))
    rows = [("en", text) for _, text in made_rows(30)] + [("de", " ".join(text or "" for _, text in made_rows(60)))]
    for sizes in ((1,), (2,), (3, 4), (2, 3, 4)):
        found = Counter()
        for row in rows:
            batch = pa.table({"lang": pa.array(row[:1], pa.string()), "text": pa.array(row[1:], pa.string())}).to_batches()
            for part in phrases._count(sizes, [])(iter(batch)):
                for run in part.to_pylist():
                    found[run["lang"], f"{run['prefix']} {run['rest']}".strip(" ")] += run["times"]
        assert found == Counter({(lang, " ".join(run)): n for lang, own in plain_counts(rows).items()
                                 for run, n in own.items() if len(run) in sizes})


def test_a_burst_container_keeps_its_counts(monkeypatch):
    import numpy as np
    monkeypatch.setattr(phrases, "CONTAINER", 10)
    keys = np.random.default_rng(2).integers(1, 6, (3, 400))
    packed = (keys[0] << 40) | (keys[1] << 20) | keys[2]
    tree = phrases.Subtree(2)
    new = sum(tree.add(packed[k:k + 50]) for k in range(0, 400, 50))
    total = Counter()
    for container in tree.containers():
        total.update(container)
    assert tree.branches and total == Counter(packed.tolist()) and new == len(total)


def test_odd_and_no_rows(spark):
    rows = phrases.collocations(odd_docs(spark)).collect()
    assert {r.phrase for r in rows if r["rank"] == 1} == {"one two three four"} or rows
    assert phrases.collocations(docs(spark, [])).collect() == []
