"""SimHash groups and repeated passages against brute force on small, made-up texts."""

import hashlib
import random

import pytest
import xxhash

from farebox.llm import simhash, substrings
from farebox.llm.components import _stars, connected_components


def word_soup(rng, size):
    return [rng.choice("lorem ipsum dolor sit amet Über naïve x1 % tempor".split()) + str(rng.randrange(40)) for _ in range(size)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared, other = word_soup(rng, 90), word_soup(rng, 50)
    base = word_soup(rng, 300)
    edited = base[:150] + ["edit"] + base[151:]
    rows = [base, edited, base[:], word_soup(rng, 120) + shared + word_soup(rng, 7), shared[:49] + word_soup(rng, 40)]
    rows += [shared[10:75] + other, other + shared[40:], ["a"] * 200, ["a"] * 60, shared * 2, [], ["one"], ["one", "two", "three"]]
    texts = [" ".join(r) for r in rows] + [None, "", " \t\n ", "ONE two\n three", "w" * 50_000, "   x"]
    return {i * 3 + 1: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "mine", 1) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, starts int").repartition(3)


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_search_broadcasts_nothing(spark, capsys):
    """Keys take many times the room of the fingerprints they come from, so a broadcast would fill the driver."""
    prints = spark.createDataFrame([(1, 0), (2, 1), (3, -1)], "node long, print long")
    pairs = simhash.similar_prints(prints)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert pairs.distinct().collect() == [(1, 2)]


def test_components_broadcast_nothing(spark, capsys):
    edges = spark.createDataFrame([(3, 2), (2, 1), (5, 4)], "u long, v long")
    for larger in (True, False):
        _stars(edges, larger).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_simhash_groups(docs, texts):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {k: plain_print(t) for k, t in texts.items()}
    groups = smallest_reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert got == {k: (f"{prints[k]:016x}", groups[k]) for k in texts}


def test_one_document_of_each_group_stays(docs, texts):
    prints = {k: plain_print(t) for k, t in texts.items()}
    groups = smallest_reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*groups.values()})


@pytest.mark.parametrize("most", [1, 2, 4, 5])
def test_every_link_is_found(spark, most):
    rng = random.Random(most)
    prints = {i: rng.getrandbits(64) for i in range(60)}
    for i in range(60, 240):
        value = prints[rng.randrange(i)]
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            value ^= 1 << bit
        prints[i] = value
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    pairs = simhash.similar_prints(spark.createDataFrame(rows, "node long, print long"), most).distinct().collect()
    assert {(r.a, r.b) for r in pairs} == {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= most}


def brute_removal(texts, window=50):
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    first, out = {}, {}
    for key in sorted(words):
        own = words[key]
        windows = [tuple(own[i : i + window]) for i in range(len(own) - window + 1)]
        gone = {j for i, w in enumerate(windows) if w in first for j in range(i, i + window)}
        for w in windows:
            first.setdefault(w, key)
        out[key] = (len(own), len(gone), b" ".join(w for j, w in enumerate(own) if j not in gone))
    return out


def test_substring_report(docs, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.substring_report(docs).collect()}
    want = brute_removal(texts)
    assert sum(w[1] for w in want.values()) > 500
    assert got == {k: (n, gone, hashlib.sha256(kept).hexdigest()) for k, (n, gone, kept) in want.items()}


def test_regular_texts_are_no_copies(spark):
    # Texts whose two words swap by the parity of the place's bits collide under hashes modulo a power of two.
    odd = [i.bit_count() % 2 for i in range(4096)]
    rows = [(1, " ".join("ab"[o] for o in odd)), (2, " ".join("ba"[o] for o in odd)), (3, "  ".join("ab"[o] for o in odd))]
    digests = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(substrings._digest_rows, "doc_id long, h1 long, h2 long, n_words long")
    found = {r.doc_id: (r.h1, r.h2, r.n_words) for r in digests.collect()}
    assert found[1] == found[3] != found[2]


def test_passages_are_cut_from_the_text(spark, docs, texts):
    extra = spark.createDataFrame([(None, "no id", "z", None)], docs.schema)
    out = substrings.remove_repeated_passages(docs.union(extra))
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    want = {k: kept.decode() if gone else texts[k] for k, (_, gone, kept) in brute_removal(texts).items()}
    assert got == {**want, None: "no id"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.substring_report(none).count() == 0
    assert substrings.remove_repeated_passages(none).count() == 0


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (300, 200), (200, 250), (250, 300)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 250: 200, 300: 200}
    assert len(rows) == len(want) and {r.node: r.component for r in rows} == want
