"""A training corpus from raw documents, stage by stage.

Toxic documents go; of equal and of nearly equal documents one stays; passages
of benchmark items are cut out; what is left is packed into training sequences.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontamination import remove_passages
from tidewater.llm.exact_duplicates import drop_copies
from tidewater.llm.near_duplicates import drop_near_copies
from tidewater.llm.packing import pack_documents
from tidewater.llm.shared import staged, table
from tidewater.llm.tokenizing import tokenizer_file
from tidewater.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones calls toxic."""
    model = fit_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return drop_toxic(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly such passages."""
    return remove_passages(docs, table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
