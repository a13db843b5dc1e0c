"""Helpers shared by the corpus operators: staging, text blocks, hashing, key filters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import scratch_path

BLOCK_BYTES = 1 << 18
BATCH_ROWS = 512
ARROW_BYTES = 1 << 22
KEPT_POWERS = 1 << 19
WORD_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xC2B2AE3D27D4EB4F
THIRD_BASE = 0xD6E8FEB86659FD93


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the written table.

    Cuts the lineage with files every executor can read, so a lost executor
    costs only its running tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hold_batches(spark: SparkSession) -> None:
    """Hold the session's Arrow batches to ``ARROW_BYTES``.

    By default a batch has ten thousand rows, which takes tens of megabytes of
    whole texts several times over in every task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def text_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents, to be passed to Python in batches of bounded size."""
    hold_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text")


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that few texts at a time become Python objects."""
    for batch in batches:
        yield from (batch.slice(i, BATCH_ROWS) for i in range(0, batch.num_rows, BATCH_ROWS))


def in_parts(function: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``function`` to a few rows of the columns at a time and join the results."""
    starts = range(0, max(1, len(columns[0])), BATCH_ROWS)
    return pa.concat_arrays([function(*(c.slice(i, BATCH_ROWS) for c in columns)) for i in starts])


def text_blocks(batches: Iterable[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Regroup (id, text) batches into blocks of about ``most`` bytes; a null text is empty."""
    ids: list[int] = []
    texts: list[bytes] = []
    held = 0
    for batch in small_batches(batches):
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            text = text or b""
            if texts and held + len(text) >= most:
                yield np.array(ids, np.int64), texts
                ids, texts, held = [], [], 0
            ids.append(key)
            texts.append(text)
            held += len(text) + 1
    if texts:
        yield np.array(ids, np.int64), texts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one so that every bit depends on all input bits."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse. Tables for very long texts are not kept."""
    return _kept_powers(base) if size <= KEPT_POWERS else _count_powers(base, size)


@lru_cache(maxsize=4)
def _kept_powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    return _count_powers(base, KEPT_POWERS)


def _count_powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = WORD_BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, equal for equal contents wherever they lie."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts' buffer, each word's start and end in it, and each text's first word (one more at the end).

    Words are runs of bytes other than space and the control characters 9 to 13.
    """
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = np.ones(len(buffer) + 1, bool)
    blank[1:] = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return buffer, starts, ends, np.searchsorted(starts, offsets)


_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> bytes:
    """The text with A-Z lower-cased and ASCII punctuation as spaces."""
    return text.translate(_PLAIN)


def arrow(**columns: np.ndarray) -> pa.RecordBatch:
    """A record batch of the named numpy columns; unsigned 64-bit hashes become signed longs."""
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


class KeyFilter:
    """A fixed-size bit filter of long keys: never misses a listed key, may pass others.

    Four bits of one 64-bit cell stand for a key. The cells are made by a Spark
    aggregation and sent to the executors; they take ``cells * 8`` bytes
    whatever the number of keys. With more keys the filter passes more, so
    callers follow it with an exact step.
    """

    def __init__(self, keys: DataFrame, column: str, cells: int = 1 << 20):
        self.count = cells

        def slots(batches):
            for batch in batches:
                cell, bits = self._place(batch.column(0).to_numpy(zero_copy_only=False))
                yield arrow(cell=cell, bits=bits)

        rows = (
            keys.select(F.col(column).cast("long").alias("key"))
            .where("key is not null")
            .mapInArrow(slots, "cell long, bits long")
            .groupBy("cell")
            .agg(F.expr("bit_or(bits)").alias("bits"))
            .toArrow()
        )
        table = np.zeros(cells, np.int64)
        table[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
        self.table = keys.sparkSession.sparkContext.broadcast(table)

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix64(keys.view(np.uint64))
        bits = np.zeros(len(mixed), np.uint64)
        for shift in (40, 46, 52, 58):
            bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
        return (mixed & np.uint64(self.count - 1)).view(np.int64), bits.view(np.int64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        cell, bits = self._place(keys)
        return self.table.value[cell] & bits == bits

    def test(self, column: str) -> Column:
        """The filter as a Boolean column over a long column without nulls."""

        @F.arrow_udf("boolean")
        def passes(keys):
            return pa.array(self.passes(keys.to_numpy(zero_copy_only=False)))

        return passes(F.col(column).cast("long"))


class IdSet:
    """An exact set of ids among ``universe``, held in two key filters of fixed size.

    The second lists the ids that the first passes by mistake. An id outside
    the set is never in it; an id of the set is, unless the second filter
    passes it, so use this only where treating a member as absent is harmless.
    """

    def __init__(self, members: DataFrame, universe: DataFrame, column: str):
        self.listed = KeyFilter(members, column)
        passed = universe.select(column).where(self.listed.test(column))
        self.mistaken = KeyFilter(passed.join(members.select(column), column, "left_anti"), column)

    def has(self, ids: np.ndarray) -> np.ndarray:
        return self.listed.passes(ids) & ~self.mistaken.passes(ids)


def later_copies(digests: DataFrame) -> DataFrame:
    """The rows of ``digests(doc_id, h1, h2, ...)`` whose digest a smaller ``doc_id`` has too."""
    first = digests.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return digests.join(first.where("first_id < last_id"), ["h1", "h2"]).where("doc_id > first_id").drop("first_id", "last_id")


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
