"""REST feed loading, product averages and vector retrieval against plain-Python references."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from farebox.operators import retrieval
from farebox.plans import feeds
from farebox.sources import rest


def _pages(spark, root):
    return [r.asDict() for r in spark.read.parquet(os.path.join(root, "api_trip_pages.parquet")).collect()]


def _expected_records(pages):
    by_feed = {}
    for p in pages:
        by_feed.setdefault(p["feed"], {})[p["page_number"]] = json.loads(p["body"])
    out = []
    for feed, numbered in by_feed.items():
        n = 1
        while n in numbered and numbered[n] != []:
            for i, rec in enumerate(numbered[n]):
                out.append((feed, n, i, rec))
            n += 1
    return out


def test_snake_case():
    assert rest.snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert rest.snake_case("Passenger_Count") == "passenger_count"
    assert rest.snake_case("vendor_name") == "vendor_name"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rest_trip_load(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    want = _expected_records(_pages(spark, root))
    got = feeds.rest_trip_load(spark, root)
    assert "rate_code" not in got.columns and "mta_tax" not in got.columns
    rows = {(r.feed, r.page_number, r.record_index): r for r in got.collect()}
    assert len(rows) == len(want)
    for feed, page, idx, rec in want:
        r = rows[(feed, page, idx)]
        assert r.vendor_name == rec.get("vendor_name")
        assert r.payment_type == rec.get("Payment_Type")
        assert r.tip_amt == rec.get("Tip_Amt")
        assert r.trip_pickup_date_time == dt.datetime.strptime(rec["Trip_Pickup_DateTime"], "%Y-%m-%d %H:%M:%S")
        device = rec.get("device") or {}
        if "device__model" in got.columns:
            assert r.device__model == device.get("model")
    summary = feeds.feed_summary(got).collect()[0]
    recs = [rec for *_, rec in want]
    assert summary.total_tips == pytest.approx(sum(r.get("Tip_Amt") or 0 for r in recs))
    assert summary.credit_share == pytest.approx(100.0 * sum(r.get("Payment_Type") == "Credit" for r in recs) / len(recs))


def test_fetch_follows_links(spark):
    # Pages and their links are made up for the test.
    pages = {"u1": ("[1]", "u2"), "u2": ("[2]", None), "v1": ("[3]", None)}

    def transport(url, headers):
        assert headers["Authorization"] == "Bearer made-up"
        body, following = pages[url]
        return 200, {"link": f'<{following}>; rel="next"'} if following else {}, body

    requests = spark.createDataFrame([("u", "u1"), ("v", "v1")], "request_key string, url string")
    fetched = rest.fetch_requests(requests, lambda: transport, token="made-up").collect()
    assert sorted((r.request_key, r.page, r.body) for r in fetched) == [("u", 1, "[1]"), ("u", 2, "[2]"), ("v", 1, "[3]")]


def test_brand_average_price(spark, small_root):
    docs = spark.read.parquet(os.path.join(small_root, "product_docs.parquet")).collect()
    groups = {}
    for d in docs:
        for p in json.loads(d.body)["products"]:
            brand = p["brand"] if "brand" in p else "N/A"
            groups.setdefault(brand, []).append(p.get("price"))
    want = {}
    for brand, prices in groups.items():
        vals = [Decimal(repr(v)) for v in prices if v is not None]
        want[brand] = None if not vals else float((sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    got_rows = feeds.brand_average_price(spark, small_root).collect()
    assert {r.brand: r.avg_price for r in got_rows} == want
    prices = [r.avg_price for r in got_rows if r.avg_price is not None]
    assert prices == sorted(prices, reverse=True)


def _brute_top_k(rows, k):
    def ok(v):
        return v is not None and len(v) > 0 and all(x is not None for x in v)

    out = {}
    for qid, qv in rows:
        cands = []
        for mid, mv in rows:
            if mid == qid:
                continue
            sim = None
            if ok(qv) and ok(mv) and len(qv) == len(mv):
                a, b = np.asarray(qv, dtype=np.float64), np.asarray(mv, dtype=np.float64)
                na, nb = np.linalg.norm(a), np.linalg.norm(b)
                if na > 0 and nb > 0:
                    sim = float(a @ b / (na * nb))
            cands.append((sim is None, -(sim or 0.0), mid, sim))
        cands.sort()
        out[qid] = [(c[2], c[3]) for c in cands[:k]]
    return out


def test_top_k_similar_small_blocks(spark):
    # Vectors made up for the test: repeats, a zero vector, a NULL element, another length, an empty one.
    vecs = [
        (1, [1.0, 0.0, 0.0]),
        (2, [1.0, 0.0, 0.0]),
        (3, [0.0, 1.0, 0.0]),
        (4, [0.0, 0.0, 0.0]),
        (5, [1.0, None, 0.0]),
        (6, [1.0, 1.0]),
        (7, []),
        (8, [0.5, 0.5, 0.0]),
        (9, [-1.0, 0.0, 0.0]),
    ]
    df = spark.createDataFrame(vecs, "vec_id bigint, embedding array<float>")
    want = _brute_top_k(vecs, 3)
    for block_rows in (2, 100):
        got = {}
        for r in retrieval.top_k_similar(df, k=3, block_rows=block_rows).orderBy("question_id", "rank").collect():
            got.setdefault(r.question_id, []).append((r.match_id, r.similarity))
        assert set(got) == set(want)
        for q in want:
            assert [m for m, _ in got[q]] == [m for m, _ in want[q]], q
            for (_, a), (_, b) in zip(got[q], want[q]):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_top_k_similar_among_many_ties(spark):
    # Made-up vectors of few values: most similarities are shared, and some vectors have none.
    vecs = [(i, [float(i % 3 - 1), float(i % 5 - 2), float(i % 2)]) for i in range(300)]
    vecs += [(300, None), (301, []), (302, [0.0, 0.0, 0.0]), (303, [1.0, 2.0])]
    df = spark.createDataFrame(vecs, "vec_id bigint, embedding array<float>")
    want = {q: [m for m, _ in found] for q, found in _brute_top_k(vecs, 5).items()}
    for block_rows in (90, 1000):
        got = {}
        for r in retrieval.top_k_similar(df, k=5, block_rows=block_rows).orderBy("question_id", "rank").collect():
            got.setdefault(r.question_id, []).append(r.match_id)
        assert got == want


def test_a_vector_does_not_match_rows_with_its_own_id(spark):
    vecs = [(1, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    df = spark.createDataFrame(vecs, "vec_id bigint, embedding array<float>")
    for block_rows in (1, 100):
        found = retrieval.top_k_similar(df, k=4, block_rows=block_rows).collect()
        assert sorted((r.question_id, r.match_id) for r in found) == [(1, 2), (1, 2), (1, 3), (1, 3), (2, 1), (2, 1), (2, 3), (3, 1), (3, 1), (3, 2)]


def test_stored_vectors_are_unpacked_once_for_all_questions(monkeypatch):
    unpacked, stack = [], np.stack
    monkeypatch.setattr(np, "stack", lambda vectors: unpacked.append(len(vectors)) or stack(vectors))
    rows = 3 * retrieval.QUESTIONS_AT_ONCE
    questions, stored = (
        pd.DataFrame({"__id": range(first, first + rows), "__vec": [np.array([1.0, i]) for i in range(rows)], "__size": 2}) for first in (0, rows)
    )
    assert sum(map(len, retrieval._best_matches(questions, stored, 3))) == 3 * rows
    assert sum(unpacked) == 2 * rows


def test_top_k_similar_on_table(spark, small_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(small_root, "embeddings.parquet")).collect()]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    want = _brute_top_k(rows, 3)
    got = {}
    for r in retrieval.top_k_similar(df, k=3, block_rows=64).collect():
        got.setdefault(r.question_id, {})[r.rank] = r.match_id
    assert {q: [got[q][i] for i in sorted(got[q])] for q in got} == {q: [m for m, _ in v] for q, v in want.items()}


def test_embed_documents_counts_whole_text(spark):
    text = "alpha beta " * 5000 + "omega"  # long text made up for the test
    df = spark.createDataFrame([(1, text), (2, "")], "doc_id bigint, text string")
    rows = {r.doc_id: r.embedding for r in retrieval.embed_documents(df, retrieval.hashed_term_encoder(64)).collect()}
    assert len(rows[1]) == 64 and all(v == 0 for v in rows[2])
    want = np.asarray(retrieval.hashed_term_encoder(64)(__import__("pandas").Series([text]))[0])
    assert np.allclose(np.asarray(rows[1]), want)
    assert np.count_nonzero(want) == len({"alpha", "beta", "omega"}) or np.count_nonzero(want) < 3
