"""Retrieval jobs over a warehouse folder: embedding the documents and ranking stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import retrieval
from farebox.operators.sinks import materialize_table
from farebox.session import scratch_path
from farebox.sources import tables


def embed_documents(spark: SparkSession, root: str, encoder: retrieval.Encoder | None = None) -> DataFrame:
    """Embed every document and replace the embedding store with the result."""
    path = scratch_path(spark, "embed_documents")
    store = "farebox_embeddings_" + path.rsplit("-", 1)[-1]
    vectors = retrieval.embed_documents(tables.read_table(spark, root, "documents", ["doc_id", "text"]), encoder)
    materialize_table(vectors, store, path=path)
    return spark.table(store)


def retrieve_context(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top-k most similar stored vectors for every stored vector, as questions."""
    return retrieval.top_k_similar(tables.read_table(spark, root, "embeddings", ["vec_id", "embedding"]), k=k)
