"""Corpus jobs of (spark, data_dir) over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.centroids import cluster_vectors
from tidewater.llm.conversation_tree import branched, shared_beginnings
from tidewater.llm.decontamination import contamination_report
from tidewater.llm.exact_duplicates import copy_groups
from tidewater.llm.html_text import extract_text
from tidewater.llm.language_id import fit_languages, identify_languages
from tidewater.llm.line_quality import fit_quality, quality
from tidewater.llm.near_duplicates import near_copy_classes
from tidewater.llm.packing import pack_documents
from tidewater.llm.shared import fold, table
from tidewater.llm.token_codes import token_file_index, write_token_file
from tidewater.llm.tokenizing import tokenizer_file
from tidewater.llm.top_products import top_products
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.llm.url_rules import apply_url_rules
from tidewater.session import new_work_dir

# (host, path, verdict) of the crawl's address policy.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is quoted from benchmark items, and from which."""
    return contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address policy's verdict on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file and describe each from what the file holds."""
    path = new_work_dir(spark, "token-file")
    write_token_file(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_file_index(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which, after evening out white space."""
    return copy_groups(table(spark, data_dir, "documents")).drop("row")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies each document belongs to, and its number of links."""
    return near_copy_classes(table(spark, data_dir, "documents")).drop("row")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, table(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out fold."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id")) == 0
    field = fit_quality(docs.where(~held_out), table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(field)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id")) == 0
    network = fit_languages(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(rows, network).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of shared beginnings of all conversations, each branched off from an earlier one."""
    return shared_beginnings(branched(table(spark, data_dir, "conversations")))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embedding vectors."""
    return cluster_vectors(table(spark, data_dir, "embeddings"))
