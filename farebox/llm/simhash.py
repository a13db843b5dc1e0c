"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stage, text_blocks, text_rows
from farebox.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; zero without words.

    A-Z are lower-cased; a text shorter than a shingle is one shingle. A bit is
    set if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - width)].tolist()]
    stops = (ends[min(width, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, stops)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 15, len(hashes), 1 << 15)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) of every document with an id; ``print`` is the fingerprint as a signed long."""

    def run(batches):
        for ids, texts in text_blocks(batches):
            prints = np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "print": prints})

    rows = text_rows(docs.where("doc_id is not null"))
    return rows.mapInArrow(run, "doc_id long, print long")


def _segments(max_bits: int) -> list[list[int]]:
    """Bit positions of the segments: as few as leave one with at most one differing bit."""
    count = max_bits // 2 + 1
    return [part.tolist() for part in np.array_split(np.arange(64), count)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has a row (node, print) for each distinct fingerprint. With
    ``max_bits`` spread over the segments, one segment differs in at most one
    bit: each segment is indexed once with each of its bits deleted, so such
    pairs share a key whatever that bit is. The join checks the whole distance
    itself, so only links leave it. A segment's first variant also finds equal
    segments; the others only pairs that differ in the deleted bit.

    The keys take many times the room of ``prints``, which planning by size does
    not see, so the join is told to shuffle them instead of sending them to the
    driver for a broadcast.
    """
    variants = F.array(
        *[
            F.struct(
                F.lit(segment * 64 + bit).alias("variant"),
                F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits if b != bit)))).alias("rest"),
                F.lit(_signed(1 << bit) if bit != bits[0] else 0).alias("deleted"),
            )
            for segment, bits in enumerate(_segments(max_bits))
            for bit in bits
        ]
    )
    keys = prints.select("node", "print", F.explode(variants).alias("key")).select("node", "print", "key.*")
    left, right = keys.alias("l"), keys.drop("deleted").alias("r")
    differs = F.col("l.print").bitwiseXOR(F.col("r.print"))
    return left.join(
        right.hint("merge"),
        (F.col("l.variant") == F.col("r.variant"))
        & (F.col("l.rest") == F.col("r.rest"))
        & (F.col("l.node") < F.col("r.node"))
        & (F.bit_count(differs) <= max_bits)
        & ((F.col("l.deleted") == 0) | (differs.bitwiseAND(F.col("l.deleted")) != 0)),
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document with an id.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` the smallest
    id reachable over links of at most ``max_bits`` differing bits. Documents
    with equal fingerprints enter the search as one, so copies cost no pairs.
    Null and blank texts have fingerprint zero and link like any other. Rows
    without an id are left out; other columns are ignored.
    """
    prints = stage(fingerprints(docs, width), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    found = connected_components(similar_prints(distinct, max_bits))
    groups = distinct.join(found.hint("merge"), "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(groups.hint("merge"), "print").select("doc_id", digits, "component_id")


def keep_first_of_group(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the near copies: the smallest id of each group stays, and every row without an id."""
    dropped = near_duplicates(docs, width, max_bits).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["copy_id"], "left_anti")
