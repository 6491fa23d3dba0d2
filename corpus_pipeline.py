"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it
keeps; the last returns token pieces with their place in a training sequence.
Between stages the documents are written as Parquet and read again, so a stage
that is lost starts from files instead of from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.llm import benchmark_leaks, exact_copies, packing, quality, similar_texts
from huddle.llm.tables import documents, labelled
from huddle.session import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality model, learnt from the folder's labels, finds bad."""
    model = quality.fit_quality(labelled(spark, data_dir, "quality", quality.FOLD, quality.FOLDS))
    return quality.drop_low_quality(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar_texts.drop_similar(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the folder's benchmark."""
    return benchmark_leaks.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all remaining documents into sequences of tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("benchmark decontamination", unleaked_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; files go below the shared checkpoint folder."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
