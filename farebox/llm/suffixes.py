"""Removal of long byte strings that occur more than once in a corpus.

Only suffixes that can repeat are sorted. Each string of ``length`` bytes has
an anchor: its 64-byte piece with the smallest hash. Equal strings have equal
anchors at the same place, so the text around each anchor is cut out as one
segment, and segments are sorted by deep-shallow sorting within their anchor's
group: a multikey sort over the first bytes, then blind tries for the groups
with longer common prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import (
    BLOCK_BYTES, SECOND_BASE, THIRD_BASE, IdSet, KeyFilter, arrow, byte_values, later_copies, small_batches, span_hashes, stage, text_blocks, text_rows,
)

LENGTH = 200
ANCHOR = 64
SHALLOW = 16
GROUP_ROWS = 5_000
SORT_ROWS = 20_000


def _pieces(batches, length: int, copies: IdSet | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Blocks of (id, offset, text); long texts come in pieces that overlap by ``length - 1`` bytes."""
    for ids, texts in text_blocks(batches):
        if copies is not None:
            texts = [b"" if skip else text for skip, text in zip(copies.has(ids).tolist(), texts)]
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for i, text in zip(ids.tolist(), texts):
            for at in range(0, max(1, len(text) - length + 1), BLOCK_BYTES):
                part = text[at : at + BLOCK_BYTES + length - 1]
                if held and size + len(part) > 2 * BLOCK_BYTES:
                    yield _columns(held)
                    held, size = [], 0
                held.append((i, at, part))
                size += len(part)
        yield _columns(held)


def _columns(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    keys, offsets, parts = zip(*pieces)
    return np.array(keys, np.int64), np.array(offsets, np.int64), list(parts)


class _Anchored:
    """The runs of starts in a block whose strings have the same anchor."""

    def __init__(self, texts: list[bytes], length: int):
        self.buffer = b"".join(texts)
        self.values = byte_values()[np.frombuffer(self.buffer, np.uint8)]
        sizes = np.array([len(t) for t in texts])
        size, width = len(self.buffer), length - ANCHOR + 1
        self.low = self.high = self.at = self.keys = self.text = np.zeros(0, np.int64)
        if size < length:
            return
        grams = np.arange(size - ANCHOR + 1)
        hashes = span_hashes(self.values, grams, grams + ANCHOR)
        place = np.uint64((1 << 22) - 1)
        padded = np.full(-(-size // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(grams)] = (hashes & ~place) | grams.astype(np.uint64)
        rows = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = (np.minimum(behind[: size - width + 1], ahead[width - 1 : size]) & place).astype(np.int64)
        ends = np.repeat(np.cumsum(sizes), sizes)
        starts = np.flatnonzero(ends - np.arange(size) >= length)
        if not len(starts):
            return
        at = least[starts]
        new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (np.diff(starts) != 1)])
        self.low, self.high = starts[new], starts[np.r_[new[1:], len(starts)] - 1] + 1
        self.at = at[new]
        self.keys = hashes[self.at]
        self.text = np.searchsorted(np.cumsum(sizes), self.low, "right")
        self.first = np.cumsum(sizes) - sizes


def _digests(batches):
    for ids, texts in text_blocks(batches):
        halves = np.frombuffer(b"".join(hashlib.blake2b(t, digest_size=16).digest() for t in texts), np.int64).reshape(-1, 2)
        yield arrow(doc_id=ids, h1=halves[:, 0], h2=halves[:, 1], size=np.array([len(t) for t in texts]))


def _lcp(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differs = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differs.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order of the strings, and each one's common prefix with the one before.

    Inner nodes hold only a depth and a child for each byte there. A string
    goes down without comparing the bytes between, is compared once with a leaf
    it reaches, and is put in where it first differs. An ended string comes
    before longer ones.
    """
    root: list | None = None  # a leaf is [string, positions]; an inner node [depth, {byte: child}, a leaf below]
    for position, text in enumerate(strings):
        if root is None:
            root = [text, [position]]
            continue
        node = root
        while len(node) == 3:
            child = node[1].get(text[node[0]] if node[0] < len(text) else -1)
            node = node[2] if child is None else child
        shared = _lcp(text, node[0])
        if shared == len(text) == len(node[0]):
            node[1].append(position)
            continue
        byte = text[shared] if shared < len(text) else -1
        parent, node_byte, below = None, None, root
        while len(below) == 3 and below[0] < shared:
            parent, node_byte = below, text[below[0]]
            below = below[1][node_byte]
        fresh = [text, [position]]
        if len(below) == 3 and below[0] == shared:
            below[1][byte] = fresh
            continue
        split = [shared, {byte: fresh, (node[0][shared] if shared < len(node[0]) else -1): below}, node]
        if parent is None:
            root = split
        else:
            parent[1][node_byte] = split
    order, common, pending = [], [], [(root, 0)]
    while pending:
        node, depth = pending.pop()
        if len(node) == 2:
            order += node[1]
            common += [depth] + [len(node[0])] * (len(node[1]) - 1)
        else:
            children = sorted(node[1].items())
            pending += [(child, node[0]) for _, child in reversed(children[1:])]
            pending.append((children[0][1], depth))
    return order, common


def deep_shallow_order(groups: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and string, and each string's common prefix with the one before (-1 across groups)."""
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), np.uint8).reshape(-1, SHALLOW)
    words = heads.view(">u8")
    sizes = np.minimum([len(s) for s in strings], SHALLOW)
    order = np.lexsort((sizes, words[:, 1], words[:, 0], groups))
    differ = heads[order][1:] != heads[order][:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), SHALLOW)
    common = np.minimum(common, np.minimum(sizes[order][1:], sizes[order][:-1]))
    common = np.r_[-1, np.where(groups[order][1:] == groups[order][:-1], common, -1)]
    tied = np.r_[common == SHALLOW, False]
    lows, highs = np.flatnonzero(tied[1:] & ~tied[:-1]), np.flatnonzero(tied[:-1] & ~tied[1:]) + 1
    for low, high in zip(lows.tolist(), highs.tolist()):
        members = order[low:high].copy()
        deep, shared = blind_trie_order([strings[i][SHALLOW:] for i in members.tolist()])
        order[low:high] = members[deep]
        common[low + 1 : high] = np.array(shared[1:]) + SHALLOW
    return order, common


def repeated_starts(groups: np.ndarray, leads: np.ndarray, starts: np.ndarray, bodies: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(segment, first, last + 1): the starts in each segment whose string another segment of its group has.

    A segment's anchor lies ``leads`` bytes into it, and its strings start at
    its first ``starts`` bytes. A string that starts ``back`` bytes before the
    anchor equals another if both agree on that many bytes before the anchor
    and on the rest after it. Both sides are sorted once; neighbours with long
    enough common prefixes then form the classes for every ``back``.
    """
    after, after_common = deep_shallow_order(groups, [b[lead + ANCHOR :] for b, lead in zip(bodies, leads.tolist())])
    before, before_common = deep_shallow_order(groups, [b[:lead][::-1] for b, lead in zip(bodies, leads.tolist())])
    size = len(bodies)
    spans: list[tuple[int, int, int]] = []
    began = np.full(size, -1)
    right, left = np.empty(size, np.int64), np.empty(size, np.int64)
    for back in range(int(leads.max()), -1, -1):
        found = np.zeros(size, bool)
        live = np.flatnonzero((back <= leads) & (back > leads - starts))
        if len(live) > 1:
            right[after] = np.cumsum(after_common < length - ANCHOR - back)
            left[before] = np.cumsum(before_common < back)
            classes = right[live] * (size + 1) + left[live]
            order = np.argsort(classes, kind="stable")
            equal = classes[order][1:] == classes[order][:-1]
            found[live[order[1:][equal]]] = found[live[order[:-1][equal]]] = True
        ended = np.flatnonzero((began >= 0) & ~found)
        spans += zip(ended.tolist(), began[ended].tolist(), (leads[ended] - back).tolist())
        began[ended] = -1
        fresh = found & (began < 0)
        began[fresh] = leads[fresh] - back
    ended = np.flatnonzero(began >= 0)
    return spans + list(zip(ended.tolist(), began[ended].tolist(), starts[ended].tolist()))


def _anchor_rows(length: int, copies: IdSet):
    def run(batches):
        for _, _, texts in _pieces(batches, length, copies):
            yield arrow(key=_Anchored(texts, length).keys)

    return run


def _segment_rows(length: int, copies: IdSet, shared: KeyFilter, bodies: bool):
    """Segments around repeated anchors, with their bytes or with their documents."""

    def run(batches):
        for ids, offsets, texts in _pieces(batches, length, copies):
            block = _Anchored(texts, length)
            hit = np.flatnonzero(shared.passes(block.keys))
            low, high, text = block.low[hit], block.high[hit], block.text[hit]
            hashes = {n: span_hashes(block.values, low, high + length - 1, base) for n, base in (("h1", SECOND_BASE), ("h2", THIRD_BASE))} if len(hit) else {"h1": low, "h2": low}
            if bodies:
                rows = arrow(key=block.keys[hit], lead=(block.at[hit] - low).astype(np.int32), starts=(high - low).astype(np.int32), **hashes)
                yield rows.append_column("body", pa.array([block.buffer[a:b] for a, b in zip(low.tolist(), (high + length - 1).tolist())], pa.binary()))
            else:
                place = low - block.first[text] + offsets[text] if len(hit) else low
                yield arrow(doc_id=ids[text], place=place, **hashes)

    return run


def _sort_groups(length: int):
    """Sort whole groups, several at a time; rows come ordered by key."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        column = lambda name: rows[name].to_numpy()
        found = repeated_starts(column("key"), column("lead").astype(np.int64), column("starts").astype(np.int64), rows["body"].to_pylist(), length)
        segment, first, last = np.array(found, np.int64).reshape(-1, 3).T
        skip = column("skip")[segment]
        return arrow(h1=column("h1")[segment], h2=column("h2")[segment], first=first + skip, last=last + skip)

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < SORT_ROWS:
                continue
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if whole:
                yield solve(table.slice(0, whole))
            held = table.slice(whole).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    return run


def _halve(length: int):
    """Split segments into two ranges of starts, keyed by the bytes that all strings of a range share."""

    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                middle = (row["near"] + row["far"]) // 2
                for near, far in ((row["near"], middle), (middle, row["far"])):
                    first, last = max(0, row["lead"] - far + 1), min(row["starts"], row["lead"] - near + 1)
                    if first < last:
                        lead, body = row["lead"] - first, row["body"][first : last + length - 1]
                        core = row["body"][row["lead"] - near : row["lead"] - far + 1 + length]
                        key = int.from_bytes(hashlib.blake2b(core + f"{near} {far}".encode(), digest_size=8).digest(), "big", signed=True)
                        out.append(row | {"key": key, "near": near, "far": far, "lead": lead, "starts": last - first, "skip": row["skip"] + first, "body": body})
            yield pa.RecordBatch.from_pylist(out, schema=batch.schema)

    return run


def _match_segments(segments: DataFrame, length: int) -> DataFrame:
    """(h1, h2, first, last): the repeated starts of each distinct segment.

    A segment that occurs twice repeats as a whole. A group of more than
    ``GROUP_ROWS`` different segments around one anchor is split by where its
    strings start, which makes the bytes they must share longer, until each
    part fits or holds a single string; that string then repeats everywhere.
    """
    matches = segments.where("copies > 1").select("h1", "h2", F.lit(0).cast("long").alias("first"), F.col("starts").cast("long").alias("last"))
    left = segments.drop("copies").withColumns({"skip": F.lit(0).cast("long"), "near": F.lit(0), "far": F.lit(length - ANCHOR + 1)})
    while True:
        crowded = stage(left.groupBy("key").count().where(F.col("count") > GROUP_ROWS).select(F.col("key").alias("crowded")), "crowded")
        any_left = not crowded.isEmpty()
        fits = left.join(crowded, left["key"] == crowded["crowded"], "left_anti") if any_left else left
        ordered = fits.repartition("key").sortWithinPartitions("key")
        matches = matches.union(ordered.mapInArrow(_sort_groups(length), "h1 long, h2 long, first long, last long"))
        if not any_left:
            return matches
        many = left.join(crowded, left["key"] == crowded["crowded"]).drop("crowded")
        matches = matches.union(many.where("far - near = 1").select("h1", "h2", "skip", (F.col("skip") + 1).alias("last")))
        left = stage(many.where("far - near > 1").mapInArrow(_halve(length), left.schema), "halved-segments")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, firsts, ends): byte ranges of each document covered by repeated strings of ``length`` bytes."""
    if not ANCHOR < length <= 1 << 16:
        raise ValueError(f"length must be over {ANCHOR}")
    rows = text_rows(docs.where("doc_id is not null"))
    digests = stage(rows.mapInArrow(_digests, "doc_id long, h1 long, h2 long, size long").where(F.col("size") >= length), "text-digests")
    later = stage(later_copies(digests), "text-copies")
    copies = IdSet(later, digests, "doc_id")
    anchors = rows.mapInArrow(_anchor_rows(length, copies), "key long")
    shared = KeyFilter(anchors.groupBy("key").count().where("count > 1"), "key")
    found = rows.mapInArrow(_segment_rows(length, copies, shared, True), "key long, lead int, starts int, h1 long, h2 long, body binary")
    segments = stage(found.groupBy(*found.columns).agg(F.count("*").alias("copies")), "segments")
    matches = _match_segments(segments, length)
    places = rows.mapInArrow(_segment_rows(length, copies, shared, False), "doc_id long, place long, h1 long, h2 long")
    spans = places.join(matches, ["h1", "h2"]).select("doc_id", (F.col("place") + F.col("first")).alias("first"), (F.col("place") + F.col("last") + (length - 1)).alias("end"))
    whole = digests.join(later.select("h1", "h2").distinct(), ["h1", "h2"]).select("doc_id", F.lit(0).cast("long").alias("first"), F.col("size").alias("end"))
    return spans.union(whole).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans"))


def cut_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The bytes outside the spans (ordered by start), the number removed and the number of removed runs."""
    kept, at, runs, removed = [], 0, 0, 0
    reach = -1
    for span in spans:
        if span["first"] > reach:
            kept.append(text[at : span["first"]])
            runs += 1
            at = span["first"]
        if span["end"] > at:
            removed += span["end"] - at
            at = span["end"]
        reach = max(reach, span["end"])
    return b"".join(kept) + text[at:], removed, runs


def suffix_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document with an id.

    A byte of the text in UTF-8 goes if a string of ``length`` bytes that covers
    it starts anywhere else too, in this document or another. ``n_spans`` counts
    the removed runs. Null texts are empty. Other columns are ignored.
    """

    docs = text_rows(docs.where("doc_id is not null"))
    found = stage(repeated_spans(docs, length), "repeated-spans")
    listed = KeyFilter(found, "doc_id")

    def row(key: int, text: bytes | None, spans: list[dict]) -> tuple:
        kept, removed, runs = cut_spans(text or b"", spans)
        return key, len(text or b""), removed, runs, hashlib.sha256(kept).hexdigest()

    def changed(batches):
        for batch in small_batches(batches):
            yield _report(row(key, text, spans or []) for key, text, spans in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)))))

    def unchanged(batches):
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(~listed.passes(batch.column(0).to_numpy())))
            yield _report(row(key, text, []) for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()))

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    hit = docs.where(listed.test("doc_id")).join(found, "doc_id", "left").select("doc_id", "text", "spans")
    return hit.mapInArrow(changed, schema).union(docs.mapInArrow(unchanged, schema))


def _report(rows: Iterator[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([(n, pa.int64()) for n in names[:4]] + [(names[4], pa.string())]))
