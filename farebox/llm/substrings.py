"""Removal of long word passages that an earlier document already has."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import SECOND_BASE, THIRD_BASE, IdSet, KeyFilter, arrow, byte_values, in_parts, later_copies, small_batches, span_hashes, split_words, stage, text_blocks, text_rows

WINDOW_WORDS = 50
# A difference cover: every distance modulo 31 is a difference of two of these.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


class _Words:
    """The words of a block of texts as hashes, with each word's text and place in it."""

    def __init__(self, texts: list[bytes]):
        buffer, starts, ends, first = split_words(texts)
        self.hashes = span_hashes(byte_values()[buffer], starts, ends)
        self.counts = np.diff(first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.place = np.arange(len(starts)) - first[self.text]
        self.left = self.counts[self.text] - self.place

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors: runs of ``window - PERIOD + 1`` words at cover places.

        Equal windows have an anchor at the same offset in both, wherever they start.
        """
        width = window - PERIOD + 1
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= width) & (self.counts[self.text] >= window))
        return at, span_hashes(self.hashes, at, at + width)


def _digest_rows(batches) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_blocks(batches):
        words = [text.split() for text in texts]
        digests = b"".join(hashlib.blake2b(b" ".join(own), digest_size=16).digest() for own in words)
        first, second = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        yield arrow(doc_id=ids, h1=first, h2=second, n_words=np.array([*map(len, words)], np.int64))


def _without(skipped: IdSet, ids: np.ndarray, texts: list[bytes]) -> list[bytes]:
    return [b"" if skip else text for skip, text in zip(skipped.has(ids).tolist(), texts)]


def _anchor_rows(window: int, copies: IdSet) -> Callable:
    def run(batches) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            words = _Words(_without(copies, ids, texts))
            at, keys = words.anchors(window)
            yield arrow(anchor=keys, doc_id=ids[words.text[at]])

    return run


def _window_rows(window: int, copies: IdSet, shared: KeyFilter) -> Callable:
    """Extend each anchor that several documents have to all windows around it."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            words = _Words(_without(copies, ids, texts))
            at, keys = words.anchors(window)
            at = at[shared.passes(keys)]
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(marks, np.maximum(at - (PERIOD - 1), at - words.place[at]), 1)
            np.add.at(marks, at + 1, -1)
            starts = np.flatnonzero((np.cumsum(marks)[:-1] > 0) & (words.left >= window))
            first, second = (span_hashes(words.hashes, starts, starts + window, base) for base in (SECOND_BASE, THIRD_BASE))
            yield arrow(h1=first, h2=second, doc_id=ids[words.text[starts]], start=words.place[starts].astype(np.int32))

    return run


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, starts): the places of each document's windows that a smaller ``doc_id`` also has.

    Documents with the word sequence of an earlier one are settled first: all
    their windows repeat. Over the others go two passes. One finds anchors that
    occur in several documents; the next extends them to windows of ``window``
    words, compared by 128-bit hashes. Keys are reduced to their smallest
    document before they meet the windows, so a passage that many documents
    share costs one row for each. ``starts`` need not list every repeated
    window, but covers the same words.
    """
    if window < PERIOD + 1:
        raise ValueError(f"window must be over {PERIOD} words")
    rows = text_rows(docs.where("doc_id is not null"))
    digests = stage(rows.mapInArrow(_digest_rows, "doc_id long, h1 long, h2 long, n_words long").where(F.col("n_words") >= window), "word-digests")
    copied = stage(later_copies(digests), "word-copies")
    copies = IdSet(copied, digests, "doc_id")
    anchors = rows.mapInArrow(_anchor_rows(window, copies), "anchor long, doc_id long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    windows = rows.mapInArrow(_window_rows(window, copies, KeyFilter(shared, "anchor")), "h1 long, h2 long, doc_id long, start int")
    first = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeats = windows.join(first.where("first_id < last_id"), ["h1", "h2"]).where("doc_id > first_id")
    last = (F.col("n_words") - window).cast("int")
    whole = copied.select("doc_id", F.explode(F.array_append(F.sequence(F.lit(0), last, F.lit(window)), last)).alias("start"))
    return repeats.select("doc_id", "start").union(whole).groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def kept_words(text: bytes, starts: np.ndarray, window: int = WINDOW_WORDS) -> tuple[int, list[bytes]]:
    """The number of words, and the words that no window at ``starts`` covers."""
    words = text.split()
    marks = np.zeros(len(words) + 1, np.int64)
    marks[starts] += 1
    marks[starts + window] -= 1
    covered = np.cumsum(marks)[:-1] > 0
    return len(words), [w for w, gone in zip(words, covered.tolist()) if not gone]


def _with_starts(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """The documents that may lose words, as (row, starts) with their window starts; and the others, as (row)."""
    found = stage(repeated_windows(docs, window), "repeated-windows")
    rows = docs.select(F.struct("*").alias("row"))
    may_change = KeyFilter(found, "doc_id").test("row.doc_id")
    found = found.select(F.col("doc_id").alias("found_id"), "starts")
    return rows.where(may_change).join(found, F.col("row.doc_id") == F.col("found_id"), "left").select("row", "starts"), rows.where(~may_change)


def substring_report(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document with an id.

    A word goes if a window of ``window`` words that covers it also occurs in a
    document with a smaller id. ``kept_sha256`` is of the remaining words joined
    by a space. Null and blank texts have no words; repeats within a document,
    or between rows of one id, stay.
    """

    def run(batches):
        for batch in small_batches(batches):
            out = []
            for key, text, starts in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)))):
                total, kept = kept_words(text or b"", np.array(starts or [], np.int64), window)
                out.append((key, total, total - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    hit, rest = _with_starts(docs.where("doc_id is not null"), window)
    rows = hit.union(rest.select("row", F.lit(None).cast("array<int>")))
    return rows.select(F.col("row.doc_id").cast("long").alias("doc_id"), "row.text", "starts").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; texts that lose nothing stay as they are.

    A changed text is its remaining words joined by a space (empty if none
    remain). Other columns and rows without an id are unchanged.
    """

    def kept_text(text: bytes | None, starts: list[int] | None) -> bytes | None:
        return text if starts is None else b" ".join(kept_words(text, np.array(starts, np.int64), window)[1])

    @F.arrow_udf("string")
    def cut(texts, starts):
        return in_parts(lambda t, s: pa.array(map(kept_text, t.cast(pa.binary()).to_pylist(), s.to_pylist()), pa.string()), texts, starts)

    hit, rest = _with_starts(docs.where("doc_id is not null"), window)
    changed = hit.select(F.col("row").withField("text", cut("row.text", "starts")).alias("row"))
    return changed.union(rest).select("row.*").union(docs.where("doc_id is null"))
