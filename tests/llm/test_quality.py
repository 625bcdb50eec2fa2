import random

import corpus_pipeline
from paysift.llm import quality
from tests.llm.rows import docs, odd_docs


def corpus(spark, n=600):
    """Made-up prose, junk, and prose with insults made up for the test."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    texts, labels = [], []
    for i in range(n):
        text = [w.capitalize() if k % 9 == 0 else w for k, w in enumerate(rng.choices(words, k=rng.randint(20, 120)))]
        kind = i % 5
        if kind == 0:
            text = [w.upper() + "!!" for w in text[:8]] * 9
        if kind == 1:
            text[5] = rng.choice(["zounderkite", "gobermouch"])
        texts.append(" ".join(text))
        labels.append((i, int(kind != 0), int(kind == 1)))
    return docs(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_told_apart(spark):
    table, labels = corpus(spark)
    rows = quality.rate_documents(table, labels.where("doc_id < 400")).where("doc_id >= 400").collect()
    right = sum(r.keep == (r.doc_id % 5 > 1) for r in rows)
    assert right / len(rows) > 0.95


def test_small_sites_lean_on_the_corpus(spark):
    scores = spark.createDataFrame([("big", "a", 0.9, 0.1)] * 200 + [("good", "a", 0.1, 0.1)] * 200 + [("new", "a", 0.9, 0.1)],
                                   "host string, path string, low_p double, toxic_p double")
    shift = {r.host: r["__low_shift"] for r in quality.site_rates(scores).collect()}
    assert shift["good"] < 0 < shift["new"] < shift["big"]


def test_odd_and_no_rows(spark):
    _, labels = corpus(spark, 50)
    assert len(quality.rate_documents(odd_docs(spark), labels.limit(0)).where("keep").collect()) == 11
    assert quality.rate_documents(docs(spark, []), labels).collect() == []


def test_pipeline_packs_what_is_left(spark, sf001):
    columns = spark.read.parquet(f"{sf001}/documents.parquet").columns
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, sf001)
        assert table.columns == columns
    assert corpus_pipeline.run(spark, sf001).count() > 0
