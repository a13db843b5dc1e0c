"""Find documents that contain benchmark items: a BM25 index of the items, asked by every passage."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import arrow, byte_values, plain_words, span_hashes, split_words, text_blocks, text_rows

THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE = 5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
ITEMS_AT_ONCE = 2_000
PASSAGES_AT_ONCE = 2_000


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts and each text's first word (one more at the end)."""
    buffer, starts, ends, first = split_words([plain_words(t) for t in texts])
    return span_hashes(byte_values()[buffer], starts, ends), first


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of the runs of ``width`` words."""
    starts = np.arange(max(0, len(words) - width + 1))
    return np.unique(span_hashes(words, starts, starts + width)) if len(starts) else np.zeros(0, np.uint64)


def question_and_answer(text: bytes) -> tuple[bytes, bytes]:
    """An item's last sentence is its answer; an item of one sentence is all question."""
    ends = [m.end() for m in re.finditer(rb"[.?!:][\s]+(?=\S)", text)]
    return (text[: ends[-1]], text[ends[-1] :]) if ends else (text, b"")


class ItemIndex:
    """Inverted BM25 index of test items with the largest weight in every block of items.

    Weights are shares of the score an item gives its own text, so one
    threshold suits short and long items.
    """

    def __init__(self, ids: list[int], texts: list[bytes], terms: np.ndarray, found_in: np.ndarray, items: int, mean_words: float):
        words, first = _hashed(texts)
        parts = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        self.ids = ids
        self.longest = max(map(len, parts), default=0)
        self.shingles = []  # of each item's question, answer and whole text
        for text in texts:
            pair, cut = _hashed(list(question_and_answer(text)))
            self.shingles.append([(width, _shingles(part, width)) for part in (pair[: cut[1]], pair[cut[1] :], pair) for width in [max(1, min(SHINGLE, len(part)))]])
        order = np.argsort(terms)
        self.terms, found_in = terms[order], found_in[order]
        rarity = np.log(1 + (items - found_in + 0.5) / (found_in + 0.5))
        entries = []
        for item, own in enumerate(parts):
            distinct, times = np.unique(own, return_counts=True)
            at = np.searchsorted(self.terms, distinct)
            weight = rarity[at] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(own) / mean_words))
            entries += zip(at.tolist(), [item] * len(at), (weight / weight.sum()).tolist())
        entries.sort()
        rows, items_, weights = (np.array(x) for x in zip(*entries)) if entries else (np.zeros(0, int),) * 3
        self.bounds = np.searchsorted(rows, np.arange(len(self.terms) + 1))
        self.items, self.weights = items_, weights
        self.blocks = np.zeros((len(self.terms) + 1, len(ids) // BLOCK_ITEMS + 1), np.float32)  # the last row is for other words
        np.maximum.at(self.blocks, (rows, items_ // BLOCK_ITEMS), weights)
        self.most = self.blocks.max(axis=1)
        self.lengths = np.diff(self.bounds)
        common = self.lengths > len(ids) / 8
        self.rare = ~common
        self.common_weight = np.bincount(items_, weights * common[rows], minlength=len(ids)) if entries else np.zeros(len(ids))

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Every item that the distinct terms score at least ``threshold``, by block-max WAND.

        Lists are kept in the order of their next item. The pivot is the first
        item that the lists up to it could lift over the threshold. If the
        blocks there cannot, the search goes on behind the block; else the
        pivot is scored once all lists before it have caught up.
        """
        lists = [[int(self.items[self.bounds[t]]), int(self.bounds[t]), int(self.bounds[t + 1]), t] for t in terms if self.bounds[t] < self.bounds[t + 1]]
        found = []
        while lists:
            lists.sort()
            reach, pivot = 0.0, None
            for position, entry in enumerate(lists):
                reach += self.most[entry[3]]
                if reach >= threshold - 1e-6:
                    pivot = entry[0]
                    break
            if pivot is None:
                break
            while position + 1 < len(lists) and lists[position + 1][0] == pivot:
                position += 1
            ahead = lists[: position + 1]
            block = pivot // BLOCK_ITEMS
            if sum(self.blocks[e[3], block] for e in ahead) < threshold - 1e-6:
                following = lists[position + 1][0] if position + 1 < len(lists) else len(self.ids)
                goal = min((block + 1) * BLOCK_ITEMS, following)
            elif lists[0][0] == pivot:
                score = float(sum(self.weights[e[1]] for e in ahead))
                if score >= threshold:
                    found.append((pivot, score))
                goal = pivot + 1
            else:
                goal = pivot
            for entry in ahead:
                if entry[0] < goal:
                    entry[1] += int(np.searchsorted(self.items[entry[1] : entry[2]], goal))
                    entry[0] = int(self.items[entry[1]]) if entry[1] < entry[2] else len(self.ids)
            lists = [e for e in lists if e[1] < e[2]]
        return found

    def _within_reach(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> np.ndarray:
        """The passages that some item could score ``threshold`` for.

        Adds up the rarer words' weights for all passages and items at once,
        and grants each item all of its common words.
        """
        reached = []
        for low in range(int(passage[0]), int(passage[-1]) + 1, PASSAGES_AT_ONCE):
            size = min(PASSAGES_AT_ONCE, int(passage[-1]) + 1 - low)
            own = slice(*np.searchsorted(passage, (low, low + size)))
            here = self.rare[term[own]]
            row, terms = passage[own][here] - low, term[own][here]
            lengths = self.lengths[terms]
            entry = np.arange(lengths.sum()) + np.repeat(self.bounds[terms] - np.cumsum(lengths) + lengths, lengths)
            cells = np.repeat(row, lengths) * len(self.ids) + self.items[entry]
            sums = np.bincount(cells, self.weights[entry], size * len(self.ids)).reshape(size, -1)
            reached.append(np.flatnonzero((sums + self.common_weight >= threshold - 1e-6).any(axis=1)) + low)
        return np.concatenate(reached)

    def leaks(self, words: np.ndarray, first: np.ndarray, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of the items that passages of the texts contain.

        A passage is twice as long as the longest item and starts every such
        length, so each item lies whole in one. Passages that no item's weights
        could lift over the threshold are left out before the search.
        """
        step = max(1, self.longest)
        terms = np.minimum(np.searchsorted(self.terms, words), max(0, len(self.terms) - 1))
        at = np.flatnonzero(self.terms[terms] == words) if len(self.terms) else np.zeros(0, np.int64)
        text = np.searchsorted(first, at, "right") - 1
        passages = np.diff(first) // step + 2
        base = np.cumsum(passages) - passages
        own = base[text] + (at - first[text]) // step + 1  # the passage that starts in this step; the one before has the word too
        pairs = np.unique(np.r_[own, own - 1] * len(self.terms) + np.r_[terms[at], terms[at]])
        if not len(pairs):
            return
        passage, term = np.divmod(pairs, len(self.terms))
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        possible = np.isin(passage[starts], self._within_reach(passage, term, threshold))
        ends = np.r_[starts[1:], len(term)]
        for start, end in zip(starts[possible].tolist(), ends[possible].tolist()):
            own_terms = term[start:end]
            number = int(np.searchsorted(base, passage[start], "right")) - 1
            place = first[number] + (passage[start] - base[number] - 1) * step
            passage_words = words[max(place, first[number]) : min(place + 2 * step, first[number + 1])]
            for item, score in self.search(own_terms.tolist(), threshold):
                question, answer, whole = (float(np.isin(part, _shingles(passage_words, width)).mean()) if len(part) else 1.0 for width, part in self.shingles[item])
                if whole >= overlap or min(question, answer) >= overlap:
                    yield number, item, score, question, answer


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for each item that a document contains.

    Every passage of every document is a query. Items that score at least
    ``threshold`` of what their own text would are checked: ``overlap`` of the
    five-word shingles of the whole item must be in the passage, or that share
    of the question's and of the answer's (a part of fewer words must be there
    as a whole). So an item with an edited or missing answer counts if enough
    of it is left. Words are compared without case (A-Z) and ASCII punctuation.

    Items are indexed ``ITEMS_AT_ONCE`` at a time, which bounds what is sent to
    the executors; more items take more passes. Word statistics cover all items.
    Null and blank texts, and rows without an id, match nothing.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()

    def term_rows(batches):
        for _, texts in text_blocks(batches):
            words, first = _hashed(texts)
            for own in (words[a:b] for a, b in zip(first[:-1], first[1:])):
                distinct, times = np.unique(own, return_counts=True)
                yield arrow(term=distinct, times=times)

    terms = items.mapInArrow(term_rows, "term long, times long").groupBy("term").agg(F.count("*").alias("found_in"), F.sum("times").alias("times")).persist()
    total, words = items.count(), terms.agg(F.sum("times")).first()[0] or 0
    rows = text_rows(docs.where("doc_id is not null"))
    shards = -(-total // ITEMS_AT_ONCE) or 1
    found = []
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        table = own.orderBy("item_id", "text").toArrow()
        texts = table["text"].cast(pa.binary()).to_pylist()
        own_terms = own.mapInArrow(term_rows, "term long, times long").select("term").distinct()
        counts = terms.join(own_terms, "term").select("term", "found_in").toArrow()
        index = ItemIndex(table["item_id"].to_pylist(), texts, counts["term"].to_numpy().view(np.uint64), counts["found_in"].to_numpy(), total, words / max(1, total))
        found.append(rows.mapInArrow(_search_with(docs.sparkSession.sparkContext.broadcast(index), threshold, overlap), "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"))
    terms.unpersist()
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max("question_overlap").alias("question_overlap"), F.max("answer_overlap").alias("answer_overlap"))


def _search_with(index, threshold: float, overlap: float):
    def run(batches):
        for ids, texts in text_blocks(batches):
            found = list(index.value.leaks(*_hashed(texts), threshold, overlap))
            if found:
                number, item, *scores = zip(*found)
                columns = [ids[list(number)], [index.value.ids[i] for i in item], *scores]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    leaked = benchmark_leaks(docs, items, threshold, overlap).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
