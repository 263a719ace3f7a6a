"""From raw documents to packed training sequences, in four stages that each work on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.bpe import default_tokenizer
from lendspark.llm.minhash import drop_near_duplicates
from lendspark.llm.packing import pack_documents
from lendspark.llm.passages import drop_repeated_passages
from lendspark.llm.quality import drop_low_quality
from lendspark.llm.scratch import Scratch
from lendspark.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    return drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of those that repeat its doc_id and text."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that earlier ones hold; those left without any word go."""
    cleaned = drop_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    columns = {"n_chars": F.char_length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cleaned.withColumns(columns).select(*docs.columns) if columns else cleaned.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read by the next stage."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
