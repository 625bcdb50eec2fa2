"""Small document tables for the tests."""

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("n_chars", T.LongType())])


def docs(spark, texts, sources=("a", "b", "c")):
    """A documents table; ``texts`` holds texts, or (id, text) pairs."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", sources[k % len(sources)], None if t is None else len(t))
            for k, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_docs(spark):
    """Made-up rows with nulls, empty and long texts, repeated rows and an
    extra column whose name operators use inside."""
    rows = [(None, None), (1, None), (2, ""), (3, " \n "), (4, "Über den Fluß 🚀 ging es."), (4, "Über den Fluß 🚀 ging es."),
            (5, "a"), (6, "word " * 3000), (7, "one two three four\n" * 40), (8, "x" * 5000), (None, "a")]
    from pyspark.sql import functions as F
    return docs(spark, rows, sources=("a", None)).withColumn("id", F.lit("extra")).withColumn("n", F.lit(1))
