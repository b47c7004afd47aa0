"""The chained stages on a small corpus without columns beyond those they need."""

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, scratch):
    # Texts made up for the test: two copies, and a passage of 60 words in two documents.
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [" ".join(f"w{n}x{i}" for i in range(80)) for n in range(6)]
    texts = [*texts, texts[0], f"{texts[1][:40]} {passage}", f"{texts[2][:40]} {passage} tail"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) == {0, 1, 2, 3, 4, 5, 7, 8}
    assert passage in left[7] and "shared" not in left[8] and left[8].endswith("tail")
