"""Document embedding and exact nearest-vector retrieval.

``embed_documents`` runs the caller's encoder over whole document texts in
Arrow batches (``mapInPandas``). The default encoder is hashed term counts:
lexical similarity only, with no model download.

``top_k_similar`` finds, for every vector, the ``k`` most cosine-similar other
vectors, exactly. Vectors are hashed into blocks of about ``block_rows``; every
two blocks meet in one group, where numpy scores each against the other, and only
each question's top ``k`` leave the task. A second pass keeps the top ``k`` over
all groups. No pair is ever materialised as a row, each vector is sent once per
block, and no group holds more than two blocks.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Encoder = Callable[[pd.Series], list]

TOKEN = re.compile(r"\w+", re.UNICODE)


def hashed_term_encoder(dim: int = 256) -> Encoder:
    """Term counts of lower-cased word tokens hashed into ``dim`` buckets, L2-normalised."""

    def encode(texts: pd.Series) -> list:
        out = []
        for text in texts:
            vec = np.zeros(dim, dtype=np.float32)
            if text:
                for tok in TOKEN.findall(text.lower()):
                    vec[zlib.crc32(tok.encode("utf-8")) % dim] += 1.0
            norm = float(np.linalg.norm(vec))
            out.append((vec / norm if norm > 0 else vec).tolist())
        return out

    return encode


def embed_documents(docs: DataFrame, encoder: Encoder | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, embedding) for every document, encoded on the executors in Arrow batches."""
    encoder = encoder or hashed_term_encoder()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({id_col: batch[id_col], "embedding": encoder(batch[text_col])})

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(run, f"{id_col} {id_type}, embedding array<float>")


MATCH_SCHEMA = "question_id bigint, match_id bigint, similarity double"
# Questions scored at once within a task; bounds the matrix of similarities.
QUESTIONS_AT_ONCE = 256
# Neighbouring similarities whose largest is compared before any of them is sorted.
SPAN = 64
# Stand-ins below every cosine: pairs without a similarity, and a vector with itself.
NO_SIMILARITY, ITSELF = -2.0, -3.0


def _by_length(block: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A block's vectors by length: their positions in the block, the vectors and their norms."""
    sizes, found = block["__size"].to_numpy(), {}
    for size in set(sizes[sizes > 0].tolist()):
        at = np.flatnonzero(sizes == size)
        vectors = np.stack(block["__vec"].to_numpy()[at]).astype(np.float64)
        found[size] = at, vectors, np.linalg.norm(vectors, axis=1)
    return found


def _similarities(questions: pd.DataFrame, stored: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], count: int) -> np.ndarray:
    """Cosines of each question with each of ``count`` stored vectors; only vectors of one length are compared."""
    sims = None
    for size, (qi, q_vecs, q_norms) in _by_length(questions).items():
        if size not in stored:
            continue
        si, s_vecs, s_norms = stored[size]
        with np.errstate(divide="ignore", invalid="ignore"):
            block = q_vecs @ s_vecs.T
            block /= np.outer(q_norms, s_norms)
        block[~(np.isfinite(q_norms) & (q_norms > 0))] = NO_SIMILARITY
        block[:, ~(np.isfinite(s_norms) & (s_norms > 0))] = NO_SIMILARITY
        if block.shape == (len(questions), count):
            return block
        sims = np.full((len(questions), count), NO_SIMILARITY) if sims is None else sims
        sims[np.ix_(qi, si)] = block
    return np.full((len(questions), count), NO_SIMILARITY) if sims is None else sims


def _largest(values: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest values of each row, largest first, ties from the left.

    They lie in the ``k`` spans of columns with the largest maxima or behind the
    last whole span, so only those columns are sorted.
    """
    rows, count = values.shape
    whole = count - count % SPAN
    maxima = values[:, :whole].reshape(rows, whole // SPAN, SPAN).max(axis=2)
    spans = np.sort(np.argsort(-maxima, axis=1, kind="stable")[:, :k], axis=1)
    within = (spans[:, :, None] * SPAN + np.arange(SPAN)).reshape(rows, -1)
    columns = np.hstack([within, np.tile(np.arange(whole, count), (rows, 1))])
    order = np.argsort(-np.take_along_axis(values, columns, axis=1), axis=1, kind="stable")[:, :k]
    return np.take_along_axis(columns, order, axis=1)


def _best_matches(questions: pd.DataFrame, stored: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best stored vectors of each question; ``stored`` is in order of id, so ties go to the smaller id."""
    vectors, ids = _by_length(stored), stored["__id"].to_numpy()
    for start in range(0, len(questions), QUESTIONS_AT_ONCE):
        some = questions.iloc[start : start + QUESTIONS_AT_ONCE]
        sims = _similarities(some, vectors, len(stored))
        if questions is stored:
            sims[some["__id"].to_numpy()[:, None] == ids] = ITSELF
        columns = _largest(sims, k)
        best = np.take_along_axis(sims, columns, axis=1)
        row, place = np.nonzero(best > ITSELF)
        similarity = pd.Series(best[row, place])
        yield pd.DataFrame(
            {
                "question_id": some["__id"].to_numpy()[row],
                "match_id": ids[columns[row, place]],
                "similarity": similarity.mask(similarity == NO_SIMILARITY),
            }
        )


def top_k_similar(
    vectors: DataFrame, k: int = 3, id_col: str = "vec_id", vec_col: str = "embedding", block_rows: int = 8192
) -> DataFrame:
    """For every vector, its ``k`` most similar other vectors by cosine similarity.

    Ranks order similarity descending with NULL (zero-norm, NULL element,
    empty or different-length vectors) last, ties to the smaller id. Returns
    (question_id, rank, match_id, similarity).
    """

    def score(pair: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("__id")
        low, high = (group[group["__block"] == block] for block in pair)
        roles = [(low, low)] if pair[0] == pair[1] else [(low, high), (high, low)]
        found = [best for questions, stored in roles if len(stored) for best in _best_matches(questions, stored, k)]
        return pd.concat(found) if found else pd.DataFrame({"question_id": [], "match_id": [], "similarity": []})

    blocks = max(1, math.ceil(vectors.count() / block_rows))
    whole = (F.size(vec_col) > 0) & ~F.exists(vec_col, F.isnull)
    # Equal ids share a block, so a question meets itself only where a block meets itself.
    number = F.col(id_col).cast("bigint")
    base = vectors.select(
        number.alias("__id"),
        F.col(vec_col).alias("__vec"),
        F.when(whole, F.size(vec_col)).otherwise(0).alias("__size"),
        F.pmod(F.xxhash64(number), F.lit(blocks)).alias("__block"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")).alias("__other"),
    )
    pair = F.least("__block", "__other").alias("__low"), F.greatest("__block", "__other").alias("__high")
    scored = base.groupBy(*pair).applyInPandas(score, MATCH_SCHEMA)
    ranking = Window.partitionBy("question_id").orderBy(F.col("similarity").desc_nulls_last(), F.col("match_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    return ranked.select("question_id", F.col("rank").cast("int"), "match_id", "similarity")


def assemble_context(ranked: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sep: str = "\n\n") -> DataFrame:
    """Join each question's matches to their texts and concatenate them in rank order."""
    joined = ranked.join(docs.select(F.col(id_col).alias("match_id"), F.col(text_col).alias("__text")), "match_id")
    parts = F.array_sort(F.collect_list(F.struct("rank", "__text")))
    return joined.groupBy("question_id").agg(F.array_join(F.transform(parts, lambda p: p["__text"]), sep).alias("context"))
