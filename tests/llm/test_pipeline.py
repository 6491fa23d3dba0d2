import os

import corpus_pipeline
from tests.llm.corpora import ODD, texts


def test_stages_narrow_the_documents_and_pack_the_rest(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = corpus_pipeline.documents(spark, folder)
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns
        assert 0 < kept.count() < before
        docs, before = kept, kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_take_odd_rows_and_none(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for rows in (ODD, []):
        docs = texts(spark, rows)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
        assert len(corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()) >= len(rows)
