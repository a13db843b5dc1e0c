"""Ranked lexical search: the best documents for each query text.

Every document has a Bloom signature of its terms. The signatures of a block of
documents are stored by bit position, a slice of one bit a document, so that
ANDing a few slices tells which documents may have a term. Adding up the slices
with the terms' weights gives a score that no document of the block can exceed.
Only documents whose bound reaches the query's current list are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import mix64, plain_words, text_blocks, text_rows

BLOCK_BYTES = 1 << 20
BLOCK_DOCS = 512
# Queries searched in one pass over the documents: their texts' bytes, which bound what executors are sent.
GROUP_BYTES = 1 << 24
# Query terms whose bounds are added up at once.
CHUNK_TERMS = 1 << 13
# A term sets bits for each of these counts that it reaches in the document.
LEVELS = (1, 2, 3, 5, 9)
HASHES = 3
BITS_PER_TERM = 8


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII bytes, with A-Z lower-cased."""
    return plain_words(text).split()


def impact(times, length_factor):
    """A term's share of its weight, in millionths, if it occurs ``times`` times."""
    return (1_000_000_000 * times) // (1000 * times + 12 * length_factor)


@dataclass
class Queries:
    """Distinct query texts, with the corpus statistics that weigh their terms."""

    ids: list
    texts: list[bytes]
    weights: dict[bytes, int] = field(default_factory=dict)
    documents: int = 0
    corpus_terms: int = 0

    def __post_init__(self):
        self.terms = [Counter(terms_of(t)) for t in self.texts]
        self.vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for own in self.terms for t in own))}

    def weigh(self, found: dict[int, int], documents: int, corpus_terms: int) -> None:
        """Set term weights from the number of documents that each vocabulary entry is found in."""
        self.documents, self.corpus_terms = documents, corpus_terms
        self.weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(i, 0) + 1))) for t, i in self.vocabulary.items()}

    def length_factor(self, terms: int) -> int:
        return 75 + (25 * terms * self.documents) // self.corpus_terms


class SignatureBlock:
    """Bit slices of the signatures of some documents with similar numbers of terms."""

    def __init__(self, counts: list[Counter], width: int):
        self.width, self.size = width, len(counts)
        lengths = [len(c) for c in counts]
        owner = np.repeat(np.arange(len(counts)), lengths)
        hashes = np.fromiter((hash(t) for c in counts for t in c), np.int64, len(owner))
        times = np.fromiter((n for c in counts for n in c.values()), np.int64, len(owner))
        bits = np.zeros((width, len(counts)), bool)
        for level, least in enumerate(LEVELS):
            reached = times >= least
            for position in self._positions(hashes[reached], level):
                bits[position, owner[reached]] = True
        self.slices = np.packbits(bits, axis=1)

    def _positions(self, hashes: np.ndarray, level: int) -> list[np.ndarray]:
        mixed = mix64(hashes.view(np.uint64) + np.uint64(level))
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        return [((mixed + np.uint64(i) * step) & np.uint64(self.width - 1)).astype(np.int64) for i in range(HASHES)]

    def impacts(self, hashes: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """A row for each term with the most that it can add in each document, before its weight."""
        most, below = np.zeros((len(hashes), self.size)), 0
        for level in range(len(LEVELS)):
            present = np.bitwise_and.reduce([self.slices[p] for p in self._positions(hashes, level)])
            if level and not present.any():
                break
            ceiling = impact(LEVELS[level + 1] - 1, length_factors) if level + 1 < len(LEVELS) else 1_000_000
            most += np.unpackbits(present, axis=1, count=self.size) * (ceiling - below).astype(float)
            below = ceiling
        return most


class BestDocuments:
    """The best documents seen so far for each query."""

    def __init__(self, queries: Queries, most: int):
        self.queries, self.most = queries, most
        self.lists: list[list[tuple[int, int]]] = [[] for _ in queries.texts]
        self.least = np.ones(len(queries.texts))
        self.hashes = np.fromiter(map(hash, queries.vocabulary), np.int64, len(queries.vocabulary))
        self.weighted = [[(t, times * queries.weights[t]) for t, times in own.items() if queries.weights[t]] for own in queries.terms]
        self.chunks = list(self._chunks())

    def _chunks(self):
        """Consecutive queries of about ``CHUNK_TERMS`` terms: their numbers, terms, weights and where each starts."""
        sizes = np.cumsum([len(own) for own in self.weighted])
        for part in range(int(sizes[-1]) // CHUNK_TERMS + 1 if len(sizes) else 0):
            numbers = [i for i in np.flatnonzero(sizes // CHUNK_TERMS == part) if self.weighted[i]]
            if numbers:
                pairs = [pair for i in numbers for pair in self.weighted[i]]
                used, rows = np.unique([self.queries.vocabulary[t] for t, _ in pairs], return_inverse=True)
                starts = np.cumsum([0] + [len(self.weighted[i]) for i in numbers[:-1]])
                yield np.array(numbers), used, rows, np.array([w for _, w in pairs], float)[:, None], starts

    def add(self, ids: np.ndarray, texts: list[bytes]) -> None:
        """Offer a block of documents to every query."""
        counts, factors, widths = [], [], []
        for text in texts:
            words = terms_of(text)
            own = Counter(words)
            counts.append(own)
            factors.append(self.queries.length_factor(len(words)))
            widths.append(1 << (3 * math.ceil(math.log2(BITS_PER_TERM * len(own) + 64) / 3)))
        factors, widths = np.array(factors, np.int64), np.array(widths)
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            for i in range(0, len(members), BLOCK_DOCS):
                self._add_block(members[i : i + BLOCK_DOCS], int(width), ids, counts, factors)

    def _add_block(self, members: np.ndarray, width: int, ids: np.ndarray, counts: list[Counter], factors: np.ndarray) -> None:
        block = SignatureBlock([counts[m] for m in members], width)
        for numbers, used, rows, weights, starts in self.chunks:
            # Sums of whole numbers below 2^53, hence exact.
            bounds = np.add.reduceat(block.impacts(self.hashes[used], factors[members])[rows] * weights, starts, axis=0)
            hopeful = bounds >= self.least[numbers, None]
            for row in np.flatnonzero(hopeful.any(axis=1)):
                places = np.flatnonzero(hopeful[row])
                self._score(int(numbers[row]), places[np.argsort(-bounds[row, places], kind="stable")], bounds[row], members, ids, counts, factors)

    def _score(self, number: int, places, bounds, members, ids, counts, factors) -> None:
        best, weighted = self.lists[number], self.weighted[number]
        for place in places:
            if bounds[place] < self.least[number]:
                break
            doc = members[place]
            own, factor = counts[doc], int(factors[doc])
            score = sum(w * impact(own[t], factor) for t, w in weighted if t in own)
            entry = (score, -int(ids[doc]))
            if score and len(best) < self.most:
                heapq.heappush(best, entry)
            elif score and entry > best[0]:
                heapq.heapreplace(best, entry)
            if len(best) == self.most:
                self.least[number] = max(1, best[0][0])


def _group(docs: DataFrame, rows: list, most: int) -> DataFrame:
    """Best documents for the given (id, text) queries: their number in ``rows``, document and score."""
    queries = Queries([r[0] for r in rows], [r[1].encode("utf-8") for r in rows])
    vocabulary = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches):
        known, found = vocabulary.value, Counter()
        for _, texts in text_blocks(batches):
            for text in texts:
                words = terms_of(text)
                found[-1] += bool(words)
                found[-2] += len(words)
                found.update([known[t] for t in known.keys() & set(words)])
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.int64()), "found": pa.array(found.values(), pa.int64())})

    found = docs.mapInArrow(count, "term long, found long").groupBy("term").agg(F.sum("found").alias("found")).toArrow()
    found = dict(zip(found["term"].to_pylist(), found["found"].to_pylist()))
    queries.weigh(found, found.pop(-1, 0), found.pop(-2, 0))
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches):
        best = BestDocuments(shared.value, most)
        if shared.value.corpus_terms:
            for ids, texts in text_blocks(batches, BLOCK_BYTES):
                best.add(ids, texts)
        found = [(number, -doc, score) for number, own in enumerate(best.lists) for score, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["number", "doc_id", "score"])

    return docs.mapInArrow(search, "number long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``most`` best ``docs(doc_id, text)`` for each of ``queries(item_id, text)``.

    Scores are BM25 in whole numbers; only those above zero count, and equal
    ones rank by ``doc_id``. The result is exact. Each document row counts by
    itself; rows without an id, and null texts, match nothing. Equal query rows
    are one query, different texts under one id are ranked separately. Queries
    are sent to executors in groups of bounded size with a pass over the
    documents for each: scoring so many takes longer than reading the texts.
    """
    docs = text_rows(docs).where("doc_id is not null")
    queries = queries.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    held = queries.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    groups = max(1, math.ceil(held / GROUP_BYTES))
    found = []
    for group in range(groups):
        rows = sorted(queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect())
        numbers = docs.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"number long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        ranked = _group(docs, rows, most).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        found.append(ranked.join(numbers, "number").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
