import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    clean = docs.where("doc_id in (1, 3)")
    text = clean.where("doc_id = 1").first().text
    more = [(9001, text), (9002, "123 456"), (9003, None), (9004, f"before it {benchmark} after it")]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = clean.union(spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in more], columns))
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, sf0001).toArrow()
        docs = spark.createDataFrame(rows)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept == [{1, 3, 9001, 9004}, {1, 3, 9004}, {1, 3, 9004}, {1, 3}, {1, 3}]
