import corpus_pipeline

from gravewise.session import scratch_path

from .rows import COMMON, odd_documents


def test_every_stage_works_on_what_the_one_before_kept(spark):
    docs = odd_documents(spark, [" ".join(COMMON) * k for k in range(1, 9)])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        path = scratch_path(spark, "stage")
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.count() <= before or name == "mix sources"
        if name != "encode":
            assert docs.columns == columns
    assert docs.count() > 0 and docs.columns == ["doc_id", "ids", "decoded"]


def test_empty_documents(spark, tmp_path):
    odd_documents(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
