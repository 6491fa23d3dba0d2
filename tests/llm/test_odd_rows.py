"""Every operator on rows that trip up simpler code, and on no rows at all."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.llm import benchmark_leaks, exact_copies, fertility, language, licenses, line_windows, packing, quality, similar_texts, toxicity
from tests.llm.corpora import ODD, texts

NO_QUALITY = quality.QualityModel(np.zeros(quality.FEATURES), np.zeros(quality.FEATURES), 0.0, np.array([1.0, 0.0]))
NO_TOXICITY = toxicity.ToxicityModel(np.zeros((1 + len(toxicity.STEMS), toxicity.SLOTS)), 1.0, 1.0, np.zeros(3))


def examples(docs):
    return docs.where("doc_id is not null and text is not null")


OPERATORS = {
    "exact copies": exact_copies.exact_copies,
    "similar texts": similar_texts.similar_texts,
    "lines": line_windows.remove_repeated_lines,
    "licences": licenses.scan_licenses,
    "quality": lambda docs: quality.score_quality(docs, NO_QUALITY),
    "fitted quality": lambda docs: quality.score_quality(docs, quality.fit_quality(examples(docs))),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, NO_TOXICITY),
    "fitted toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.fit_toxicity(examples(docs))),
    "fertility": lambda docs: fertility.apply_rules(docs, fertility.default_vocabulary()),
    "languages": lambda docs: language.predict_languages(docs, language.fit_languages(examples(docs).withColumn("lang", F.lit("xx")))),
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "none"])
def test_one_result_per_row(spark, name, rows):
    found = OPERATORS[name](texts(spark, rows)).collect()
    assert sorted(str(row["doc_id"]) for row in found) == sorted(str(row[0]) for row in rows)


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "none"])
def test_packing_gives_every_row_its_pieces(spark, rows):
    docs = texts(spark, rows)
    packed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert sum(row["piece"] == 0 for row in packed) == len(rows)
    assert sum(row["length"] for row in packed if row["doc_id"] == 6) == (60_001 if rows else 0)


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "none"])
def test_clean_rows_hold_no_benchmark(spark, rows):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "too short")], "item_id long, text string")
    assert benchmark_leaks.find_leaks(texts(spark, rows), items).isEmpty()
    assert benchmark_leaks.drop_leaks(texts(spark, rows), items).columns == texts(spark, rows).columns
