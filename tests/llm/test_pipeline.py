"""The stages one after another, over the small documents."""

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.columns == docs.columns and out.dtypes == docs.dtypes
        assert out.where("n_chars <> length(text)").count() == 0
        counts.append(out.count())
        docs = out
    good, lines, unique, clean = counts[1:]
    assert counts[0] > good == lines > unique >= clean > counts[0] / 2


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "v w x y z"), (None, "v w x y z"), (None, "k l m n o"), (4, "k l m n o"), (1, "p q r s t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "a b c d e"), (None, "v w x y z"), (4, "k l m n o"), (1, "p q r s t")], key=str)


def test_columns_with_clashing_names_survive(spark, data_root):
    docs = spark.createDataFrame([(k, f"word{k} " * 9, "s", k, f"own {k}") for k in range(8)], "doc_id long, text string, source string, _row long, row string")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert sorted(kept.collect()) == sorted(docs.collect()), name


def test_empty_documents_pass_every_stage(spark, data_root):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").collect() == [], name


def test_all_documents_stay_without_quality_labels(spark, scratch):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    spark.createDataFrame([(1, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, scratch).count() == 2


def test_run_packs_the_rest(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    sizes = [r.n for r in pieces.groupBy("sequence_id").agg({"length": "sum"}).toDF("id", "n").orderBy("id").collect()]
    assert set(sizes[:-1]) == {2048} and 0 < sizes[-1] <= 2048
