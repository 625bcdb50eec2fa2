"""Line windows, pseudonyms, order sketches and pieces."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysift.llm import line_windows, order_sketch, pieces, pseudonyms
from tests.llm.rows import docs, odd_docs


def test_lines_match_a_plain_search(spark):
    rng = random.Random(1)
    texts = ["\n".join(rng.choices(["a", "b", "", "c d", "  "], k=rng.randint(0, 14))) for _ in range(40)] + [None]
    first, want = {}, []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        names = ["" if not x.strip(" ") else x for x in lines]
        gone = set()
        for p in range(len(lines) - 2):
            window = tuple(names[p:p + 3])
            if any(window) and first.setdefault(window, (i, p)) < (i, p):
                gone |= {p, p + 1, p + 2}
        want.append((i, None if text is None else "\n".join(x for p, x in enumerate(lines) if p not in gone)))
    got = line_windows.remove_repeated_lines(docs(spark, texts)).select("doc_id", "text").collect()
    assert sorted(map(tuple, got)) == want


# Made-up personal data: none of it belongs to anyone.
VALUES = ["4051489780396904", "4051 4897 8039 6904", "+1 (639) 555-4981", "ann.23@mail7.example.com", "77.18.206.110",
          "2024-02-29", "31/12/1999", "password=e82b4700b057cfd6cc", "078-05-1120"]
CLEAN = ["4051489780396905", "2024-02-30", "version 1.2.3", "in 1999, 12 of 345"]


def test_pseudonyms_keep_format_and_links(spark):
    texts = [f"x {v}. y" for v in VALUES + CLEAN] + ["; ".join(VALUES)]
    out = [r.text for r in pseudonyms.pseudonymised(docs(spark, texts), "key").orderBy("doc_id").collect()]
    shape = str.maketrans("0123456789", "0" * 10)
    for value, text in zip(VALUES, out):
        assert value not in text and len(text) == len(f"x {value}. y") or "." in value
        assert text[2:-3] in out[-1]            # the same value elsewhere has the same pseudonym
    assert out[len(VALUES):-1] == texts[len(VALUES):-1]
    card, spaced = out[0][2:-3], out[1][2:-3]
    assert spaced.replace(" ", "") == card and card[0] == "4"
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(card))) % 10 == 0
    assert out[2].translate(shape) == texts[2].translate(shape)


# Made-up numbers and dates next to others; what must not stay in the text.
HIDDEN = [("4111111111111111 12/27", "4111111111111111"), ("4111 1111 1111 1111 123", "4111 1111 1111 1111"),
          ("no 7 4111111111111111", "4111111111111111"), ("1234 4111 1111 1111 1111", "4111 1111 1111 1111"),
          ("4111 1111 1111 1111 5500 0000 0000 0004", "5500 0000 0000 0004"), ("3782 822463 10005 99", "3782 822463 10005"),
          ("4111111111111111 12/25/1990", "12/25/1990"), ("4111111111111111 555-123-4567", "555-123-4567"),
          ("4111111111111111 555 123 4567", "4111111111111111"), ("12/25/1990", "12/25/1990"),
          ("+33 1 23 45 67 89 12/05/1990", "12/05/1990"), ("4111111111111111 123ann@example.com", "123ann@"),
          *((v, v) for v in ("+44 20 7946 0958", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "+49 30 1234567", "+4930123456",
                             "(555)123-4567", "(555) 123-4567", "555 123 4567"))]


def test_values_next_to_others_and_in_other_forms_are_hidden(spark):
    texts = [f"x {text}, y" for text, _ in HIDDEN] + ["x 4111111111111111, y"]
    out = [r.text for r in pseudonyms.pseudonymised(docs(spark, texts), "key").orderBy("doc_id").collect()]
    shape = str.maketrans("0123456789abcdefghijklmnopqrstuvwxyz", "0" * 10 + "a" * 26)
    assert [v for (_, v), text in zip(HIDDEN, out) if v in text] == []
    assert [t.translate(shape) for t in out] == [t.translate(shape) for t in texts]
    card = out[-1][2:-3]
    assert out[0] == f"x {card} 12/27, y" and out[2] == f"x no 7 {card}, y"


def test_number_permutation_is_one_to_one(spark):
    numbers = spark.range(400).select(pseudonyms.permute_number(F.col("id"), 20, "k").alias("n"))
    assert {r.n for r in numbers.collect()} == set(range(400))
    words = spark.range(1000).select(pseudonyms.permute_text(F.format_string("%03d", "id"), "k").alias("w"))
    assert len({r.w for r in words.collect()}) == 1000


def test_sketches_follow_the_next_text(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdeé", k=6)) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    texts += [texts[0], None, "ab", "🚀é"]
    rows = {r.id: r for r in order_sketch.order_sketches(docs(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        after = texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert rows[i].edited == text[:len(text) - half] + after[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].fingerprint == order_sketch.fingerprint(text)
    assert rows[0].fingerprint == rows[60].fingerprint
    long = [r for r in rows.values() if r.n_chars > 700 and len(r.edited) == r.n_chars]
    assert all(r.near_edited > r.near_next for r in long)


def test_sketches_notice_order():
    a, b = "".join(f"word{i} " for i in range(200)), "".join(f"other{i} " for i in range(200))
    assert order_sketch.likeness(order_sketch.fingerprint(a + b), order_sketch.fingerprint(a + b)) == 1
    assert order_sketch.likeness(order_sketch.fingerprint(a + b), order_sketch.fingerprint(b + a)) < 0.95


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = ["Hello world,  it's  me.\n\tNew line ", "中文 🚀 é", None, "", " ", "a▁b", "aaaa" * 50, "Überfluß und Öl"]


def test_pieces_equal_the_library_without_dropout(spark, model):
    library = SentencePieceProcessor(model_file=model)
    rows = pieces.encode_pieces(docs(spark, TEXTS), model, dropout=0).collect()
    assert all(r.pieces == library.encode(r.text or "") for r in rows if "▁" not in (r.text or ""))


def test_dropout_varies_by_seed_and_decodes(spark, model):
    runs = []
    for seed in (1, 1, 2):
        encoded = pieces.encode_pieces(docs(spark, TEXTS), model, seed=seed, dropout=0.3)
        rows = pieces.decode_pieces(encoded, model).orderBy("id").collect()
        assert [r.decoded for r in rows] == [t or "" for t in TEXTS]
        runs.append([r.pieces for r in rows])
    assert runs[0] == runs[1] != runs[2]


def test_odd_and_no_rows(spark, model):
    for job in (line_windows.remove_repeated_lines, lambda d: pseudonyms.pseudonymised(d, "k"), order_sketch.order_sketches,
                lambda d: pieces.decode_pieces(pieces.encode_pieces(d, model), model)):
        assert len(job(odd_docs(spark)).collect()) == 11
        assert job(docs(spark, [])).collect() == []
