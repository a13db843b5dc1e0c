"""Prepare a folder of corpus tables for language-model training.

Each stage takes the documents that the one before kept, written as Parquet in
between. The last one returns piece ids; the others return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import decontaminate, pieces, simhash, substrings, toxicity
from farebox.llm.common import corpus_table, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the labelled ones, does not reject."""
    chain = toxicity.train_chain(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, chain)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each SimHash group."""
    return simhash.keep_first_of_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 or more words that earlier ones have."""
    return substrings.remove_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, and the text they decode to."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = corpus_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name)
    return docs
