"""Ranked search and whitening against brute force; language prediction on held-out texts."""

import math
import random
import re

import numpy as np
import pytest

from farebox.llm import language, ranking, tables, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected_ranks(docs, items, most):
    """Rank by the scoring formula alone, document by document."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = [(i, TERM.findall(t.translate(lower))) for i, t in docs if i is not None and t]
    terms = [(i, own) for i, own in terms if own]
    count, total = len(terms), sum(len(own) for _, own in terms)
    found = {}
    for _, own in terms:
        for t in set(own):
            found[t] = found.get(t, 0) + 1
    result = set()
    for item, text in set(items):
        scores = []
        for doc, own in terms:
            m = 75 + (25 * len(own) * count) // total
            score = 0
            for t in TERM.findall((text or "").translate(lower)):
                tf = own.count(t)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * found.get(t, 0) + 1))) * ((10**9 * tf) // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc))
        result |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return result


@pytest.mark.parametrize("limits", [{}, {"BLOCK_BYTES": 3_000, "BLOCK_DOCS": 7, "CHUNK_TERMS": 20, "GROUP_BYTES": 500}])
def test_ranked_documents(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(900)] + ["École", "été", "A1_b2", "x" * 400]
    docs = [(i, rng.choice(" -\n.").join(rng.choices(words, k=rng.choice([1, 4, 30, 90])))) for i in range(240)]
    docs += [(500 + i, docs[3][1]) for i in range(60)] + [(900, None), (901, ""), (902, "?! --"), (903, " ".join(words * 9)), (None, docs[4][1])]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 9, 40])))) for i in range(25)]
    items += [(40, docs[3][1]), (40, docs[3][1]), (41, None), (42, ""), (43, "unheard"), (44, "W1 w1 w1 École")]
    frame = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double").repartition(5)
    queries = spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, rank int")
    rows = ranking.best_documents(frame, queries, 12).collect()
    got = {tuple(r) for r in rows}
    assert len(rows) == len(got)
    assert got == expected_ranks(docs, items, 12)


def test_ranking_without_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert ranking.best_documents(docs.limit(0), items).count() == 0
    assert ranking.best_documents(docs.where("doc_id = 2"), items).count() == 0
    assert ranking.best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in ranking.best_documents(docs, items).collect()] == [(1, 1, 1, 287 * (10**9 // 2200))]


def test_cross_products():
    rng = np.random.default_rng(1)
    for rows, top in [(1, 3), (64, 1), (1000, 60), (131, 1 << 44)]:
        numbers = rng.integers(-top, top, (rows, 5)) + whitening.ORIGIN
        sums, products = whitening.cross_products(numbers)
        wide = numbers.astype(object)
        assert (sums == wide.sum(axis=0)).all() and (products == wide.T @ wide).all()


def test_whitened_components(spark):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 3).tolist()
    bad = [None, [], [None] * 6, [float("nan")] * 6, [1.0, float("-inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*values, values[0], *bad])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(4)
    got = whitening.component_rows(frame, whitening.fit_whitening(frame, components=4)).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(64 * np.array([*values, values[0]])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    spread, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert got.vec_id.tolist() == np.repeat(np.arange(n), 4).tolist() and got.component.tolist() == [1, 2, 3, 4] * n
    assert (got.n == n).all() and (got.identity_error < 1e-6).all()
    assert got.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(got.explained.to_numpy().reshape(n, 4), (spread[::-1] / spread.sum())[:4])
    white = got.whitened.to_numpy().reshape(n, 4)
    assert np.allclose(white.T @ white / n, np.eye(4), atol=1e-6)
    assert np.allclose(np.abs(white), np.abs((x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(spread[::-1][:4])), atol=1e-6)


def test_whitening_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    empty = spark.createDataFrame([(1, None)], schema)
    assert whitening.component_rows(empty, whitening.fit_whitening(empty)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(3)], schema)
    got = whitening.component_rows(flat, whitening.fit_whitening(flat)).orderBy("vec_id", "component").collect()
    assert [r.whitened is None for r in got] == [False, True] * 3
    assert got[0].whitened == pytest.approx(-math.sqrt(1.5)) or got[0].whitened == pytest.approx(math.sqrt(1.5))


def test_large_entries_stay_exact(spark):
    frame = spark.createDataFrame([(i, [float(i << 30), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(frame)
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(frame, model).collect()}
    assert got == {i: (4 * (i << 36) - (6 << 36)) ** 2 for i in range(4)}


def test_document_languages(spark, small_root):
    folder = small_root.replace("sf0.001", "sf0.01")
    got = tables.document_languages(spark, folder).toPandas().set_index("doc_id")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id").lang
    assert len(got) == len(known) and got.score.between(0, 1).all()
    unseen = got[got.held_out].join(known)
    assert 0.2 < len(unseen) / len(got) < 0.5
    for name, rows in unseen.groupby("lang"):
        assert (rows.lang_pred == name).mean() >= 0.95, name


def test_language_of_odd_texts(spark):
    # The texts are made up for the test.
    texts = [("the cat and the dog were there ", "en"), ("der hund und die katze waren nicht ", "de")]
    examples = spark.createDataFrame([(t * k, lang, k) for t, lang in texts for k in range(1, 30)] + [(None, "en", 0), ("12", "en", 0), ("la", None, 0)], "text string, lang string, score int")
    network = language.train_network(examples)
    assert network.languages == ["de", "en"]
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, "THE DOG AND THE CAT"), (5, "katze und hund " * 40_000), (5, "the dog"), (None, "the dog")]
    docs = spark.createDataFrame([(*d, "x") for d in odd], "doc_id long, text string, lang_pred string")
    got = [tuple(r)[:2] for r in language.predict_languages(docs.coalesce(1), network).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "en"), (None, "en")]
    assert {tuple(r)[1:] for r in language.predict_languages(docs, language.train_network(examples.limit(0))).collect()} == {("und", 0.0)}
    assert language.predict_languages(docs.limit(0), network).count() == 0
