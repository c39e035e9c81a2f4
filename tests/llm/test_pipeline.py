import corpus_pipeline


def test_stages_keep_columns_and_take_effect(docs, spark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    passage = "one benchmark question that is long enough to be looked for in all texts"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    current = spark.read.parquet(f"{scratch}/documents.parquet")
    counts = [current.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, current, scratch).write.parquet(f"{scratch}/{number}")
        found = spark.read.parquet(f"{scratch}/{number}")
        assert found.columns == current.columns
        # The input's own column n_words is not that of the quality measures.
        assert found.where("n_words IS DISTINCT FROM doc_id").isEmpty()
        current = found
        counts.append(current.count())
    assert counts == sorted(counts, reverse=True) and counts[1] < counts[0] and counts[3] < counts[2]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {
        r["doc_id"] for r in current.select("doc_id").collect()
    }


def test_repeated_rows_leave_one_document(spark, scratch):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text + "\n"), (None, None), (None, None), (None, "another text"), (3, "a third one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicate_stage(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, text), (3, "a third one"), (None, None), (None, "another text")], key=str
    )
