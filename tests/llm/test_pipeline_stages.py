"""Pipeline stages keep the documents' own columns, on made-up rows."""

import corpus_pipeline


def test_own_columns_survive(spark, tmp_path):
    spark.createDataFrame([(1, "some words of a benchmark item that nobody quotes in these few rows here")], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, "mine", f"text number {i}" if i % 5 else None, 2.5, f"s{i % 2}", i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, kept string, text string, target double, source string, size long")
    for stage in (corpus_pipeline.drop_leaks, corpus_pipeline.mix, corpus_pipeline.keep_one_of_each_group):
        out = stage(spark, docs, str(tmp_path))
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert {tuple(r) for r in out.collect()} <= set(rows) and out.count() >= 10
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
