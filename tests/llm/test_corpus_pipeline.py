import corpus_pipeline


def test_stages_filter_whole_rows_and_pack_the_rest(spark, data_root):
    path = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    before = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        after = {tuple(r) for r in docs.collect()}
        assert after and after <= before, name
        before = after
    assert len({r[1] for r in before}) == len(before)
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in before}


def test_odd_documents_pass_all_stages(spark, docs, no_docs, data_root):
    ids = {r.doc_id for r in docs.collect()}
    for rows in (docs, no_docs):
        left = rows
        for _, stage in corpus_pipeline.STAGES:
            left = stage(spark, left, f"{data_root}/sf0.001")
        assert {r.doc_id for r in left.collect()} <= (ids if rows is docs else set())
