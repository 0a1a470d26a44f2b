import corpus_pipeline


def documents(spark, rows):
    return spark.createDataFrame([(*r, "en", "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert after.columns == docs.columns and after.count() <= left
        docs, left = after, after.count()
    assert left > 500
    pieces = corpus_pipeline.packed(spark, docs, sf001)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_a_text_with_many_copies_stays_once(spark, sf001):
    text = "first line of the text\nand its second line"
    rows = [(i, text) for i in range(5, 25)] + [(i, f"Read more\nown line {i}") for i in range(30, 45)] + [(50, ""), (51, None)]
    docs = documents(spark, rows)
    got = {r.doc_id: r.text for r in corpus_pipeline.without_boilerplate(spark, docs, sf001).collect()}
    assert got == {5: text, 30: "Read more\nown line 30", 50: "", 51: ""} | {i: f"own line {i}" for i in range(31, 45)}


def test_rows_that_share_an_id_are_judged_one_by_one(spark, tmp_path):
    one, other, passage = (" ".join(f"{name}{i}" for i in range(20)) for name in "abc")
    left = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, documents(spark, rows), str(tmp_path)).collect()), key=repr)
    repeated = [(1, one), (1, one), (2, one), (2, other), (None, other), (None, passage), (None, passage)]
    assert left(corpus_pipeline.without_near_duplicates, repeated) == [(1, one), (2, other), (None, passage)]
    assert left(corpus_pipeline.without_boilerplate, [(3, one)] * 12) == [(3, one)]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert left(corpus_pipeline.without_benchmark_passages, [(1, one), (1, passage), (None, passage)]) == [(1, one)]
