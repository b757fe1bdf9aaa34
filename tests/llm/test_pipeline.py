"""The corpus pipeline on stored and on odd documents."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, small_root):
    rows = [(1, "the quick words of an english text that is clean and plain", "en", "s", 10),
            (2, "the quick words of an english text that is clean and plain", None, None, None),
            (3, None, "en", "s", 0), (4, "1234 ...", "en", "s", 8), (5, "der eine und andere text in unserer sprache", "de", "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_root)
        assert docs.columns == columns
    assert sorted(r.doc_id for r in docs.collect()) == [1, 5]
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, small_root)
    assert all(len(r.token_ids) > 5 for r in coded.collect())
    assert coded.limit(0).count() == 0


def test_run_over_stored_documents(spark, small_root):
    result = corpus_pipeline.run(spark, small_root)
    assert 100 < result.count() <= spark.read.parquet(f"{small_root}/documents.parquet").count()
