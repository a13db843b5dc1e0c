"""Apply the corpus operators to a folder of corpus tables.

Each function takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontaminate, language, licences, pieces, ranking, simhash, substrings, suffixes, toxicity, url_rules, vectors, warc, whitening
from farebox.llm.common import corpus_table
from farebox.session import scratch_path


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents").select("doc_id", "text"))


def substring_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses to passages of earlier documents."""
    return substrings.substring_report(corpus_table(spark, folder, "documents").select("doc_id", "text"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's piece ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.piece_report(corpus_table(spark, folder, "documents").select("doc_id", "text"), model)


# Host, path and verdict of the crawl's site rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(corpus_table(spark, folder, "pages").select("page_id", "url"), rules)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_pages(corpus_table(spark, folder, "pages"), path)
    return warc.page_records(warc.read_archives(spark, path))


def suffix_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes each document loses to strings that occur more than once."""
    return suffixes.suffix_report(corpus_table(spark, folder, "documents").select("doc_id", "text"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-copy group of every embedding."""
    return vectors.near_vectors(corpus_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return licences.scan_licences(corpus_table(spark, folder, "documents").select("doc_id", "text"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.benchmark_leaks(corpus_table(spark, folder, "documents").select("doc_id", "text"), corpus_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity probabilities of every document, by a chain trained on the labelled ones."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_documents(docs, toxicity.train_chain(docs, corpus_table(spark, folder, "labels")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.best_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's value on each whitened component, one row for each."""
    vectors = corpus_table(spark, folder, "embeddings")
    return whitening.component_rows(vectors, whitening.fit_whitening(vectors))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network that has not seen the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = corpus_table(spark, folder, "documents")
    network = language.train_network(docs.where(~held_out))
    return language.predict_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
