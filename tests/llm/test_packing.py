import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paysift.llm import packing
from paysift.llm.arrays import text_bytes
from paysift.llm.word_tokens import WordTokenizer
from tests.llm.rows import docs, odd_docs


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made-up texts with everything that could confuse word-wise tokenising.
TEXTS = ["Hello, world. It's done... isn't it?", "Ünï̈ é İstanbul ΟΔΟΣ ǆ", "a\x1cb c d e", None, "",
         "x" * 500, "tab\there 123.45, 7th ,. .,", "<|endoftext|> ok<|startoftext|>", "word, word. WORD Word", "ﬁ ª º 中文字 🚀."]


def test_word_tokenizer_equals_the_tokenizer(vocabulary):
    full, mine = Tokenizer.from_file(vocabulary), WordTokenizer(vocabulary)
    rng = random.Random(3)
    letters = "aabcdeeinorstth   .,'-\"!AEÉéàÀÿß×÷ŠİǅΣς\u0301\u00a0\x1c\x01\x02\n\t019½²漢ñ🙂ﬁ"
    texts = TEXTS + ["".join(rng.choices(letters[:size], k=rng.randint(0, 80))) for size in (18, len(letters)) * 3000]
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    ids, ends = mine.encode(data, offsets)
    got = [part[:-1].tolist() for part in np.split(ids, ends + 1)[:-1]]
    assert got == [e.ids for e in full.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_pieces(rows, want):
    """Every id in one piece, sequences without gaps or overlaps."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, ids in want.items():
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == ids
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    fills = []
    for s in sorted(by_sequence):
        at = 0
        for offset, length in sorted(by_sequence[s]):
            assert offset == at and length > 0
            at += length
        fills.append(at)
    assert all(f == packing.SEQUENCE for f in fills[:-1]) and fills[-1] <= packing.SEQUENCE


@pytest.mark.parametrize("mixture", [None, {"a": 0.7, "b": 0.3}, {"c": 1.0}])
def test_all_tokens_are_packed_once(spark, vocabulary, mixture):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "beta", "Gamma,", "δ."], k=rng.randint(0, 9000))) for _ in range(60)]
    full = Tokenizer.from_file(vocabulary)
    want = {i: full.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    rows = packing.packed(docs(spark, texts).repartition(5), vocabulary, mixture).collect()
    check_pieces(rows, want)


def test_windows_hold_the_target_mixture():
    size = 65536
    phases = packing.mixture_phases([9_000_000, 500_000, 700_003], [5, 3, 2], size)
    assert sum(p.size * p.windows for p in phases) == 10_200_003
    first = phases[0]
    for w in range(first.windows):
        given = np.subtract(first.served(w + 1), first.served(w))
        assert abs(given / size - [0.5, 0.3, 0.2]).max() < 1e-4


def test_every_window_holds_many_small_sources(spark, vocabulary):
    sources = [f"s{k:03d}" for k in range(150)]
    texts = ["alpha " * 99] * (150 * 20)
    table = docs(spark, texts, sources).orderBy("source").select("doc_id", "text", "source")
    source = {i: sources[i % 150] for i in range(len(texts))}
    size, held = packing.SEQUENCE * packing.WINDOW_SEQUENCES, defaultdict(lambda: defaultdict(int))
    for r in packing.packed(table, vocabulary).select("id", "length", "sequence_id").collect():
        held[r.sequence_id // packing.WINDOW_SEQUENCES][source[r.id]] += r.length
    whole = [w for w in held.values() if sum(w.values()) == size]
    assert len(whole) >= 4
    # Even shares are 437 tokens, a little over four texts.
    assert all(len(w) == 150 and max(w.values()) <= 600 and min(w.values()) >= 300 for w in whole)


def test_odd_and_no_rows(spark, vocabulary):
    rows = packing.packed(odd_docs(spark), vocabulary).collect()
    assert sum(r.start == 0 for r in rows) == 11
    assert packing.packed(docs(spark, []), vocabulary).collect() == []
