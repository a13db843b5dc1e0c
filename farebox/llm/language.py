"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide over
each window's bytes, each keeps its strongest response, and a softmax layer turns
the responses into a probability for each language. A text's probabilities are
the means over its windows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import small_batches, text_blocks, text_rows

WINDOW = 128
WIDTHS = (2, 4, 6)
FILTERS = 16
# Texts to learn from: at most so many of each language and in all, and windows of each text.
LANGUAGE_ROWS = 800
SAMPLE_ROWS = 8_000
TEXT_WINDOWS = 4
UNKNOWN = "und"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LETTER = re.compile(r"[^\W\d_]")


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``WINDOW`` bytes covering the whole texts, A-Z lower-cased and padded with spaces, and each row's text."""
    counts = [max(1, -(-len(t) // WINDOW)) for t in texts]
    joined = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts)).translate(_LOWER)
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """Languages, filters (byte position, byte, filter) for each width, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    layer: np.ndarray

    def pair_tables(self) -> list[np.ndarray]:
        """Filter responses to each pair of bytes, for the first pair, the second and so on.

        All widths are even, so adding up a few looked-up rows gives the
        responses of a whole filter. Wider filters come last.
        """
        tables = []
        for k in range(0, max(WIDTHS), 2):
            wide = [f for f in self.filters if len(f) > k]
            tables.append(np.concatenate([(f[k][:, None] + f[k + 1][None]).reshape(1 << 16, -1) for f in wide], axis=1))
        return tables

    def window_chances(self, windows: np.ndarray, tables: list[np.ndarray], at_once: int = 64) -> np.ndarray:
        """A row of language probabilities for each window."""
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        places = WINDOW - max(WIDTHS) + 1
        strongest = np.empty((len(windows), tables[0].shape[1]), np.float32)
        for i in range(0, len(windows), at_once):
            part = pairs[i : i + at_once]
            response = tables[0][part[:, :places]]
            for k, table in enumerate(tables[1:], 1):
                response[:, :, -table.shape[1] :] += table[part[:, 2 * k : 2 * k + places]]
            strongest[i : i + at_once] = response.max(axis=1)
        return _softmax(np.c_[np.maximum(strongest, 0), np.ones(len(windows), np.float32)] @ self.layer)

    @classmethod
    def train(cls, windows: np.ndarray, answers: np.ndarray, languages: list[str], steps: int = 900, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
        """Fit by gradient steps on random batches, each language equally often."""
        random = np.random.default_rng(7)
        weights = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        weights.append(random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32))
        slow, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        members = [np.flatnonzero(answers == i) for i in range(len(languages))]
        places = WINDOW - max(WIDTHS) + 1
        rows, filters = np.arange(batch)[:, None], np.arange(FILTERS)[None]
        for step in range(1, steps + 1):
            target = random.integers(len(languages), size=batch)
            chosen = windows[[random.choice(members[t]) for t in target]]
            peaks, pooled = [], []
            for own in weights[:-1]:
                response = sum(own[k][chosen[:, k : k + places]] for k in range(len(own)))
                peaks.append(response.argmax(axis=1))
                pooled.append(response[rows, peaks[-1], filters])
            inputs = np.c_[np.maximum(np.concatenate(pooled, axis=1), 0), np.ones(batch, np.float32)]
            wrong = _softmax(inputs @ weights[-1])
            wrong[np.arange(batch), target] -= 1
            wrong /= batch
            back = (wrong @ weights[-1][:-1].T) * (inputs[:, :-1] > 0)
            slopes = []
            for i, own in enumerate(weights[:-1]):
                slope, share = np.zeros_like(own), back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(own)):
                    np.add.at(slope[k], (chosen[rows, peaks[i] + k], filters), share)
                slopes.append(slope)
            slopes.append(inputs.T @ wrong)
            pace = rate * (1 - (step - 1) / steps)
            for w, g, m, v in zip(weights, slopes, slow, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * ((m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8) + 1e-3 * w)
        return cls(languages, weights[:-1], weights[-1])


def train_network(examples: DataFrame, language_rows: int = LANGUAGE_ROWS, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork | None:
    """Fit on ``examples(text, lang)``; None without a language.

    Learns from at most ``language_rows`` texts of each language and
    ``sample_rows`` in all, chosen by a hash of the text, and from
    ``TEXT_WINDOWS`` windows of each, evenly spread. Rows without a language or
    without a letter are not used.
    """
    usable = examples.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("text", "lang", F.xxhash64("text").alias("digest"))
    order = Window.partitionBy("lang").orderBy("digest")
    ranked = usable.select("lang", "digest").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= language_rows)
    chosen = ranked.orderBy("place", "lang").limit(sample_rows).select("lang", "digest")

    def cut(batches):
        for batch in small_batches(batches):
            for text, lang in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                windows, _ = cut_windows([text])
                spread = windows[np.unique(np.linspace(0, len(windows) - 1, TEXT_WINDOWS).astype(int))]
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang]), "windows": pa.array([spread.tobytes()], pa.binary())})

    sample = usable.join(F.broadcast(chosen), ["lang", "digest"]).select("text", "lang")
    rows = sample.mapInArrow(cut, "lang string, windows binary").distinct().toArrow()
    if not rows.num_rows:
        return None
    rows = rows.sort_by([("lang", "ascending"), ("windows", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    parts = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in rows["windows"].to_pylist()]
    answers = np.repeat([languages.index(v) for v in rows["lang"].to_pylist()], [len(p) for p in parts])
    return ByteNetwork.train(np.concatenate(parts), answers, languages)


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text.

    Texts that are null or have no letter, and all texts if there is no network,
    are ``und`` with score 0. Each row counts by itself, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        own = shared.value
        tables = own.pair_tables() if own else None
        for batch in small_batches(batches):
            names, scores = [], []
            numbered = pa.RecordBatch.from_arrays([pa.array(range(batch.num_rows), pa.int64()), batch.column(1)], names=["row", "text"])
            for _, texts in text_blocks([numbered]):
                known = [bool(own) and _LETTER.search(t.decode("utf-8", "replace")) is not None for t in texts]
                best, chance = np.zeros(len(texts), int), np.zeros(len(texts))
                if any(known):
                    windows, owner = cut_windows(texts)
                    chances = own.window_chances(windows, tables)
                    means = np.add.reduceat(chances, np.searchsorted(owner, np.arange(len(texts))), axis=0) / np.bincount(owner)[:, None]
                    best, chance = means.argmax(axis=1), np.clip(means.max(axis=1), 0, 1)
                names += [own.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += [float(c) if k else 0.0 for c, k in zip(chance, known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return text_rows(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")
