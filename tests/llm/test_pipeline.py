import corpus_pipeline
from paysift.llm import line_windows
from tests.llm.rows import docs


def long_text(name):
    return " ".join(f"{name}{i}" for i in range(60))


def test_documents_without_an_id_stay(spark):
    texts = [(None, long_text("a")), (None, long_text("b")), (None, long_text("a")), (3, long_text("b")),
             (3, long_text("c")), (4, long_text("d")), (None, None)]
    rows = corpus_pipeline.keep_one_of_each(spark, docs(spark, texts), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == sorted(
        [(0, long_text("a")), (0, long_text("b")), (0, ""), (3, long_text("c")), (4, long_text("d"))])


def test_lines_are_cut_from_their_own_row_only(spark):
    texts = [(None, "a\nb\nc\na\nb\nc"), (None, "1\n2\n3\n4\n5\n6"), (None, "1\n2\n3\nx"), (7, "p\nq\nr"), (7, "p\nq\nr")]
    rows = line_windows.remove_repeated_lines(docs(spark, texts)).collect()
    assert sorted(r.text for r in rows) == sorted(["a\nb\nc", "1\n2\n3\n4\n5\n6", "x", "p\nq\nr", ""])
