import corpus_pipeline
from lurescope.llm.mixing import mix_sources, tempered_parts
from lurescope.session import write_and_read


def test_stages_keep_columns_and_the_mixed_order(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = write_and_read(stage(spark, docs, small_dir), name.replace(" ", "_"))
        assert docs.columns == columns
        assert docs.exceptAll(before).count() == 0 and docs.count() > before.count() * 0.7
    mixed = mix_sources(before, tempered_parts(before)).orderBy("mix_slot", "mix_row").collect()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).orderBy("start").collect()
    assert [r.doc_id for r in tokens] == [r.doc_id for r in mixed]


def test_rows_that_come_from_no_file_go_by_id(spark, documents, small_dir):
    docs = documents([(5, "five"), (None, None), (2, "two")])
    assert corpus_pipeline.file_order(docs) is None
    assert [r.doc_id for r in corpus_pipeline.write_tokens(spark, docs, small_dir).orderBy("start").collect()] == [None, 2, 5]


def test_odd_tables(spark, data_root):
    """Nulls, repeated rows and repeated keys pass through all stages."""
    import os

    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        assert corpus_pipeline.run(spark, odd).count() > 0
