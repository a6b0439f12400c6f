import corpus_pipeline


def test_stages_hand_on_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after <= before
        before = after
    final = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in final.select("doc_id").collect()} == before
