"""The pipeline over the smallest tables."""

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    pieces = corpus_pipeline.run(spark, folder)
    assert 0 < pieces.select("doc_id").distinct().count() <= docs.count()
    assert pieces.groupBy("sequence_id").agg({"offset": "max"}).where("`max(offset)` >= 1024").count() == 0


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(6, 1)]])
def test_all_documents_stay_without_labels_to_train_on(spark, scratch, labels):
    """No labels, only null ones, and only one of a document held out from training; texts and labels are made up."""
    spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 20
