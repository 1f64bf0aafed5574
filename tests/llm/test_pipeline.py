import os

import pytest

import corpus_pipeline
from candlewick.llm import queries


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_and_drops_what_it_should(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = queries.table(spark, folder, "documents")
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names
        before, after = docs.count(), kept.count()
        assert 0 < after < before, stage_name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_documents_and_extra_columns_pass_through(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    extra = queries.table(spark, folder, "documents").selectExpr(
        "*", "1 AS score", "2 AS fingerprint", "3 AS component_id", "4 AS keep_id", "5 AS digest", "6 AS length",
        "7 AS item_id", "8 AS label", "9 AS listed_doc_id")
    for docs in (extra, extra.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
        assert (corpus_pipeline.pack_sequences(spark, docs, folder).count() > 0) == (docs.count() > 0)
