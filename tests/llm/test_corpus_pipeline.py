import corpus_pipeline


def test_stages(spark, sf0001):
    docs = corpus_pipeline.read(spark, sf0001, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), "test")
        assert docs.columns == columns, name
        left = docs.count()
        assert left == rows if name == "line dedup" else left > rows / 2, name
        rows = left
    found = corpus_pipeline.run(spark, sf0001).collect()
    assert len(found) == rows and all(r.n_tokens == len(r.ids) for r in found)


def test_empty_table(spark, sf0001):
    docs = corpus_pipeline.read(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
