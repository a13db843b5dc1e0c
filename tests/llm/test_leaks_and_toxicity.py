"""Benchmark leaks against brute force, held-out toxicity accuracy, and the whole pipeline."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from farebox.llm import decontaminate, toxicity


def sentence(rng, size):
    return " ".join(rng.choice("the of and what is river stone seven city north engine".split()) if rng.random() < 0.5 else f"w{rng.randrange(3000)}" for _ in range(size))


def shared(item, text):
    """Share of the item's five-word runs that the text has."""
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (re.findall(r"\w+", t.lower()) for t in (item, text))]
    return len(runs[0] & runs[1]) / len(runs[0])


@pytest.mark.parametrize("at_once", [5_000, 9])
def test_leaks(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(6)
    items = {i: f"{sentence(rng, rng.randrange(8, 40)).capitalize()}? {sentence(rng, rng.randrange(4, 12))}." for i in range(40)}
    docs, want = {}, set()
    for d in range(200):
        text = [sentence(rng, rng.randrange(0, 300))]
        if d % 3 == 0:
            i = rng.randrange(40)
            question, answer = items[i].split("? ")
            if d % 2:
                text += [items[i].upper().replace(" ", "\n "), sentence(rng, 50)]
                want.add((d, i))
            else:
                text += [question, "?"] if d % 4 else [answer]  # a part is a leak only if it is most of the item
                if shared(items[i], " ".join(text)) >= 0.8:
                    want.add((d, i))
        docs[d] = " ".join(text)
    item_rows = [*items.items(), (50, None), (51, ""), (None, "x y z"), (3, items[3])]
    doc_rows = [(k, t, 1) for k, t in docs.items()] + [(900, None, 1), (None, items[0], 1), (901, " \n", 1)]
    items_frame = spark.createDataFrame(item_rows, "item_id long, text string")
    docs_frame = spark.createDataFrame(doc_rows, "doc_id long, text string, item_id int")
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs_frame, items_frame).collect()}
    assert got == want
    kept = decontaminate.drop_contaminated(docs_frame, items_frame)
    assert kept.count() == len(doc_rows) - len({d for d, _ in want}) and kept.columns == docs_frame.columns
    assert decontaminate.benchmark_leaks(docs_frame, items_frame.limit(0)).count() == 0


def test_leaks_with_edited_or_missing_answer(spark):
    rng = random.Random(8)
    questions, answers = ([sentence(rng, size) for _ in range(30)] for size in (40, 6))
    items = [(i, f"{q}? {a}.") for i, (q, a) in enumerate(zip(questions, answers))]
    docs = [(i, f"{q}? {a.rsplit(' ', 1)[0]} edited.") for i, (q, a) in enumerate(zip(questions, answers))]
    docs += [(100 + i, f"{sentence(rng, 30)} {q}?") for i, q in enumerate(questions)]
    docs += [(200 + i, " ".join(q.split()[:26])) for i, q in enumerate(questions)]  # too little of the item
    leaks = decontaminate.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(base + i, i) for base in (0, 100) for i in range(30)}
    assert all(r.question_overlap == 1 and r.answer_overlap < 0.8 for r in leaks)


def test_block_max_search_finds_all():
    rng = random.Random(1)
    texts = [sentence(rng, rng.randrange(3, 30)).encode() for _ in range(120)]
    words, first = decontaminate._hashed(texts)
    terms = np.unique(words)
    found_in = np.array([sum(t in words[a:b] for a, b in zip(first, first[1:])) for t in terms])
    index = decontaminate.ItemIndex(list(range(120)), texts, terms, found_in, 120, len(words) / 120)
    for threshold in (0.1, 0.3, 0.6):
        for _ in range(60):
            query = rng.sample(range(len(terms)), 40) + np.searchsorted(terms, words[: rng.randrange(60)]).tolist()
            query = sorted({*query})
            scores = np.zeros(120)
            for t in query:
                scores[index.items[index.bounds[t] : index.bounds[t + 1]]] += index.weights[index.bounds[t] : index.bounds[t + 1]]
            assert [i for i, _ in index.search(query, threshold)] == np.flatnonzero(scores >= threshold).tolist()


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity.train_chain(docs, labels.where("doc_id % 4 > 0"))
    held = labels.where("doc_id % 4 = 0").join(toxicity.score_documents(docs, chain), "doc_id").collect()
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    caught = [r.rejected for r in held if truth[r.doc_id]]
    wrong = [r.rejected for r in held if not truth[r.doc_id]]
    assert np.mean(caught) > 0.7 and np.mean(wrong) < 0.01
    language = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    for lang in ("en", "fr", "de", "es"):
        own = [r.rejected for r in held if truth[r.doc_id] and language[r.doc_id] == lang]
        assert np.mean(own) > 0.7, (lang, sum(own), len(own))


def test_toxicity_without_labels_and_texts(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (None, "an idiot", 2.0), (3, "", None)], "doc_id long, text string, toxic double")
    chain = toxicity.train_chain(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert sorted((r.doc_id or 0, r.rejected) for r in toxicity.score_documents(docs, chain).collect()) == [(0, False), (1, False), (3, False)]
    assert toxicity.drop_toxic(docs, chain).columns == docs.columns and toxicity.drop_toxic(docs.limit(0), chain).count() == 0


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0.5 * docs.count() < out.count() < docs.count()
