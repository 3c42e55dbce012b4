import corpus_pipeline


def test_stages_keep_columns_and_drop_for_good(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    ids = {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        kept = {r[0] for r in docs.select("doc_id").collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert kept <= ids and len(kept) > len(ids) / 2, name
        ids = kept
    packs = corpus_pipeline.pack(spark, docs, odd).select("doc_ids").collect()
    assert {i for p in packs for i in p[0]} == ids
