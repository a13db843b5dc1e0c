"""Repeated byte strings against brute force on small, made-up texts."""

import hashlib
import random

import pytest

from farebox.llm import suffixes


def brute(texts, length):
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen = {}
    for key, text in raw.items():
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i : i + length], []).append((key, i))
    gone = {k: set() for k in raw}
    for places in seen.values():
        if len(places) > 1:
            for key, i in places:
                gone[key].update(range(i, i + length))
    out = {}
    for key, text in raw.items():
        own = gone[key]
        kept = bytes(b for i, b in enumerate(text) if i not in own)
        out[key] = (len(text), len(own), sum(i - 1 not in own for i in own), hashlib.sha256(kept).hexdigest())
    return out


def make_texts():
    rng = random.Random(8)
    soup = lambda n: "".join(rng.choice("abcdé \n\0") for _ in range(n))
    shared, line, base = soup(450), soup(150), soup(900)
    texts = [base, base, base[:400] + "!" + base[400:], soup(80) + shared + soup(90), shared[100:320] + soup(40), soup(30) + shared[150:500]]
    texts += [soup(60) + line + soup(60) for _ in range(25)] + [shared * 2, "a" * 700, "a" * 199, "a" * 230, "xy" * 300, None, "", "short"]
    texts += [soup(70) + base[i * 9 : i * 9 + 205] + soup(20) for i in range(25)]
    return {i * 5: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("group_rows", [5_000, 6])
def test_suffix_report(spark, monkeypatch, group_rows):
    monkeypatch.setattr(suffixes, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(suffixes, "SORT_ROWS", 50)
    texts = make_texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, spans int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in suffixes.suffix_report(docs).collect()}
    want = brute(texts, 200)
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {}
    assert len(got) == len(want)


def test_long_texts_are_cut_in_overlapping_pieces(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 250)
    text = make_texts()[0]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    strings = []
    for _, offsets, parts in suffixes._pieces([batch], 200):
        for offset, part in zip(offsets.tolist(), parts):
            strings += [(offset + i, part[i : i + 200]) for i in range(len(part) - 199)]
    raw = text.encode()
    assert strings == [(i, raw[i : i + 200]) for i in range(len(raw) - 199)]
    assert np.array(strings, object).shape[1] == 2


def test_blind_trie_order():
    rng = random.Random(2)
    strings = [bytes(rng.choices(b"ab\0", k=rng.randrange(0, 12))) for _ in range(500)]
    order, common = suffixes.blind_trie_order(strings)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings) and sorted(order) == list(range(500))
    assert common[1:] == [suffixes._lcp(a, b) for a, b in zip(ordered, ordered[1:])]


def test_empty_table(spark):
    assert suffixes.suffix_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
