"""Toxicity scores from a chain of linear classifiers."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import hold_batches, in_parts, plain_words, small_batches, text_rows

SAMPLE_ROWS = 8_000
FEATURES = 256
LEAST_CHI2 = 15.0
FOLDS = 5
REJECT_FROM = 0.5
BEGINNINGS = (5, 7)
MOST_TIMES = 3

# Categories before the overall one, by words that mark them in documents labelled toxic.
MARKS = {
    "insult": [
        *["idiot", "moron", "stupid", "clown", "loser", "fool", "dumb"],
        *["trottel", "dummkopf", "vollidiot", "schwachkopf", "depp"],
        *["idiote", "imbécile", "crétin", "abruti", "débile"],
        *["idiota", "imbécil", "estúpido", "estúpida", "payaso", "tonto"],
    ],
    "contempt": [
        *["trash", "scum", "worthless", "pathetic", "disgusting", "garbage", "vermin"],
        *["abschaum", "wertlos", "erbärmlich", "widerlich", "ungeziefer"],
        *["ordure", "racaille", "minable", "pathétique", "dégoûtant", "vermine"],
        *["basura", "escoria", "patético", "patética", "asqueroso", "despreciable"],
    ],
}
CATEGORIES = [*MARKS, "toxic"]


def text_features(text: bytes) -> set[str]:
    """The text's words, and how often words begin alike.

    Compounds and inflected forms are mostly too rare to learn one by one; what
    they share is their first letters. ``stupi*2`` says that at least two words
    of the text begin with "stupi".
    """
    words = plain_words(text).decode("utf-8", "replace").split()
    found = {*words}
    for size in BEGINNINGS:
        for start, times in Counter([w[:size] for w in words if len(w) >= size]).items():
            found.update([f"{start}*{n}" for n in range(1, min(times, MOST_TIMES) + 1)])
    return found


def _fit(features: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant), by Newton steps with a ridge penalty."""
    rows = np.c_[features, np.ones(len(features))]
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        chance = _chance(rows, weights)
        slope = rows.T @ (target - chance) - ridge @ weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _chance(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


@dataclass
class ToxicityChain:
    """One linear model for each category, in order; each also sees the earlier ones' probabilities."""

    words: list[str]
    models: list[np.ndarray]

    def __post_init__(self):
        self.number = {word: i for i, word in enumerate(self.words)}

    def present(self, text: bytes) -> list[int]:
        """Numbers of the chain's words and beginnings that the text has."""
        return [self.number[w] for w in self.number.keys() & text_features(text)]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text with a probability for each category."""
        rows = np.zeros((len(texts), len(self.words)))
        for row, text in enumerate(texts):
            rows[row, self.present(text)] = 1
        for model in self.models:
            rows = np.c_[rows, _chance(np.c_[rows, np.ones(len(rows))], model)]
        return rows[:, len(self.words) :]

    @classmethod
    def fit(cls, words: list[str], present: list[list[int]], targets: np.ndarray) -> ToxicityChain:
        """Train category by category.

        Later models train on out-of-fold probabilities of the earlier ones:
        each row's come from models that have not seen it, as for new texts.
        """
        rows = np.zeros((len(present), len(words)))
        for row, own in enumerate(present):
            rows[row, own] = 1
        fold, models = np.arange(len(rows)) % FOLDS, []
        for target in targets.T:
            models.append(_fit(rows, target))
            unseen = np.zeros(len(rows))
            for k in range(FOLDS):
                weights = _fit(rows[fold != k], target[fold != k])
                unseen[fold == k] = _chance(np.c_[rows[fold == k], np.ones((fold == k).sum())], weights)
            rows = np.c_[rows, unseen]
        return cls(words, models)


def train_chain(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Fit the chain on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Each category's examples are the documents labelled toxic that contain one
    of its marks; the last category is the label itself. Features are the words
    and word beginnings most associated with any category by a chi-squared test. Rows without an id
    or label are not used; without labels all scores are near zero.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select(F.col("doc_id").alias("labelled_id"), "toxic")
    sample = text_rows(docs).join(chosen, F.col("doc_id") == F.col("labelled_id")).select("labelled_id", "text", (F.col("toxic") > 0).cast("int").alias("toxic"))

    def word_rows(batches):
        for batch in small_batches(batches):
            for text, toxic in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                own = text_features(text or b"")
                kinds = _targets(own, toxic)
                yield pa.RecordBatch.from_pydict({"word": pa.array([*own, ""], pa.string())} | {c: pa.array([k] * (len(own) + 1), pa.int64()) for c, k in zip(CATEGORIES, kinds)})

    counts = sample.mapInArrow(word_rows, "word string, " + ", ".join(f"{c} long" for c in CATEGORIES)).groupBy("word").agg(F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in CATEGORIES]).persist()
    total = counts.where(F.octet_length("word") == 0).first() or {c: 0 for c in ["rows", *CATEGORIES]}
    chi2 = []
    for category in CATEGORIES:
        n, yes = float(total["rows"]), float(total[category])
        if 0 < yes < n:
            expected = F.col("rows") * yes / n
            chi2.append((F.col(category) - expected) ** 2 * n / (expected * (n - yes) * (1 - F.col("rows") / (n + 1))))
    words = []
    if chi2:
        scored = counts.where(F.octet_length("word") > 0).withColumn("chi2", F.greatest(*chi2) if len(chi2) > 1 else chi2[0]).where(F.col("chi2") >= LEAST_CHI2)
        words = [r["word"] for r in scored.orderBy(F.desc("chi2"), "word").limit(FEATURES).collect()]
    counts.unpersist()
    blank = ToxicityChain(words, [])

    def feature_rows(batches):
        for batch in small_batches(batches):
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            targets = [_targets(text_features(t), toxic) for t, toxic in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([blank.present(t) for t in texts], pa.list_(pa.int32())), pa.array(targets, pa.list_(pa.int32()))], names=["id", "present", "targets"])

    rows = sample.mapInArrow(feature_rows, "id long, present array<int>, targets array<int>").toArrow().sort_by("id")
    targets = np.array(rows["targets"].to_pylist(), float).reshape(-1, len(CATEGORIES))
    if len(targets) < FOLDS:
        return ToxicityChain([], [np.r_[np.zeros(i), -30.0] for i in range(len(CATEGORIES))])
    return ToxicityChain.fit(words, rows["present"].to_pylist(), targets)


def _targets(words: set[str], toxic: int) -> list[int]:
    return [int(toxic and any(m in words for m in marks)) for marks in MARKS.values()] + [toxic]


def score_documents(docs: DataFrame, chain: ToxicityChain, reject_from: float = REJECT_FROM) -> DataFrame:
    """(doc_id, one probability for each category, rejected) of every document; a null text is empty."""
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches):
        for batch in small_batches(batches):
            scores = model.value.scores([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, scores.T), pa.array(scores[:, -1] >= reject_from)], names=["doc_id", *CATEGORIES, "rejected"])

    return text_rows(docs).mapInArrow(run, "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES) + ", rejected boolean")


def drop_toxic(docs: DataFrame, chain: ToxicityChain, reject_from: float = REJECT_FROM) -> DataFrame:
    """``docs`` without those whose overall probability is at least ``reject_from``."""
    hold_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf("boolean")
    def clean(texts):
        return in_parts(lambda part: pa.array(model.value.scores(part.cast(pa.binary()).to_pylist())[:, -1] < reject_from), texts)

    return docs.where(clean(F.coalesce("text", F.lit(""))))
