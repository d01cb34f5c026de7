"""All stages in a row on a small corpus."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_end_in_tokens(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert 0 < out.count() < docs.count() and out.where("n_tokens != size(ids)").count() == 0
    assert set(out.columns) == {*docs.columns, "n_tokens", "ids"} - {"text"}


def test_tokens_follow_the_order_of_the_mixture(spark, tmp_path):
    path, encoded = str(tmp_path / "mixed"), str(tmp_path / "encoded")
    # Files of different sizes, which Spark doesn't read in the order of their names.
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=1 + 4000 * (i // 50 * 5 % 7)))) for i in range(300)]
    spark.sparkContext.parallelize(rows, 6).toDF("doc_id bigint, text string").write.parquet(path)
    assert [r.doc_id for r in spark.read.parquet(path).select("doc_id").collect()] != list(range(300))
    corpus_pipeline.tokens(spark, spark.read.parquet(path), "").write.parquet(encoded)
    out = corpus_pipeline.in_file_order(spark.read.parquet(encoded))
    assert [r.doc_id for r in out.select("doc_id").collect()] == list(range(300))
