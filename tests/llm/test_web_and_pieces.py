"""URL verdicts, WARC round trips and SentencePiece ids against plain Python and the library."""

import gzip
import hashlib
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql.datasource import EqualTo, GreaterThan

from farebox.llm import pieces, url_rules, warc
from farebox.session import scratch_path

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"), ("a.net", "/f", "allow")]


def plain_verdict(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_url_verdicts(spark):
    hosts = ["com", "example.com", "www.example.com", "WWW.Example.COM", "xexample.com", "b.a.net", "a.net", "net", "x.net", "org", "", "é.com", "a..com", "." * 3000 + "com"]
    urls = [f"{s}{h}{p}" for s in ("http://", "HTTPS://") for h in hosts for p in ("", "/", "/en/", "/en", "/fr/x?y=/es/", "/es/#/fr/", "?a=://b.com/en/", "#x", "/en/\nb")]
    urls += [None, "", "example.com/en/", "://", "x://y://com/", "mailto:a@b.com"]
    pages = spark.createDataFrame([(i, u, "html", "rule", "x") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame([], "host string, path string, verdict string")).count() == 0


@pytest.fixture(scope="module")
def archived(spark):
    rng = random.Random(5)
    long = ["<p>é" + "x" * 120, "WARC/1.1\r\n\r\n" * 30, "\r\n" * 80, "y" * 300_000, "a" * 99, "a" * 100, "b\n"]
    html = [rng.choice(long) for _ in range(60)] + [None, "", None, "c", "c"]
    rows = [(7 * i - 20, rng.choice([None, "http://a.com/ \r\nX: 1", "http://b.org/é"]), h) for i, h in enumerate(html)]
    path = scratch_path(spark, "test-archives")
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4), path)
    return rows, path


def test_archives_round_trip(spark, archived):
    rows, path = archived
    got = {r.page_id: tuple(r)[1:] for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    first, want = {}, {}
    for key, _, html in sorted(rows):
        payload = (html or "").encode()
        origin = first.setdefault(payload, key) if len(payload) >= 100 else key
        want[key] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if origin != key else "response", origin if origin != key else None)
    assert got == want


def test_header_tests_reach_the_reader(spark, archived):
    rows, path = archived
    revisits = warc.read_archives(spark, path, payloads=False).where("warc_type = 'revisit'")
    got = revisits.collect()
    assert got and all(r.payload is None and r.warc_type == "revisit" and r.refers_to for r in got)
    reader = warc.WarcReader({"path": path})
    later = GreaterThan(("payload_bytes",), 3)
    assert list(reader.pushFilters([EqualTo(("warc_type",), "revisit"), later])) == [later]
    assert sum(b.num_rows for p in reader.partitions() for b in reader.read(p)) == len(got)


def test_reads_archives_gzipped_by_record(tmp_path, spark):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record % t) for t in (b"warcinfo", b"resource")))
    (tmp_path / "b.warc").write_bytes(record % b"metadata")
    rows = warc.read_archives(spark, f"file://{tmp_path}").collect()
    assert sorted((r.warc_type, bytes(r.payload)) for r in rows) == [(t, b"hello") for t in ("metadata", "resource", "warcinfo")]


def test_pieces_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(1)
    alphabet = ["the", " ", "  ", "\n", "\t", "é", "e\u0301", "日本", "😀", "▁", "<s>", "\x00", "\u200b", "x", "ing", "\r\n", "\xa0", ".", "1", "ﬁ"]
    texts = [None, "", " ", "▁", "a", "  a  b ", "x" * 5000, " " * 999, "the cat " * 3000] + ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    rows = {r.doc_id: r for r in pieces.piece_report(docs, model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        assert (rows[i].n_tokens, rows[i].ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest()), text
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
