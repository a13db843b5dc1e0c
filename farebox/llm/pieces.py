"""SentencePiece encoding with merge-type (BPE) vocabularies, and decoding."""

from __future__ import annotations

import heapq
import re
from functools import lru_cache
from itertools import chain, compress, count, repeat
from operator import add, is_

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import small_batches, text_rows

SPACE = "▁"
CACHED_PARTS = 100_000
# Longer parts are merged one by one, others so many at once.
LONG_PART = 48
MERGED_AT_ONCE = 4096
# Characters of the texts whose parts are looked up together.
TEXTS_AT_ONCE = 1 << 19


class PieceCodec:
    """Encodes texts exactly as the sentencepiece library does with a BPE model file.

    A part of a text starts as single symbols. An agenda holds the adjacent
    pairs whose join is a piece; the pair with the best score, leftmost among
    equals, merges first, and its new neighbours join the agenda. Symbols that
    are no piece become their UTF-8 bytes.

    Texts are cut where no piece can span: before a space mark that follows
    another character, and around characters that are in no longer piece. Parts
    seen before are looked up. ``encode`` checks each newly merged part against
    the library and raises an error if the ids differ.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i) for i in range(size)]
        self.ids = {library.id_to_piece(i): i for i in range(size) if not special[i]}
        self.costs = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        longer = [piece for piece in self.ids if len(piece) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in longer):
            raise ValueError("the vocabulary has pieces that span words")
        alone = "".join(c for c in "\n\t" if not any(c in piece for piece in longer))
        self.parts = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" + (f"|[{alone}]" if alone else "")).findall
        # For each piece that two other pieces join to: their ids as one number, and its id.
        joins = [(self.ids[piece[:i]] * size + self.ids[piece[i:]], self.ids[piece]) for piece in longer for i in range(1, len(piece)) if piece[:i] in self.ids and piece[i:] in self.ids]
        self.kind = np.int32 if size * size < 1 << 31 else np.int64
        self.pairs, self.joined = np.array(sorted(joins) or [(-1, 0)], self.kind).T.copy()
        self.cost = np.full(size, np.inf, np.float32)
        self.cost[list(self.ids.values())] = list(self.costs.values())
        singles = {piece: i for piece, i in self.ids.items() if len(piece) == 1}
        self.strange = re.compile(f"[^{re.escape(''.join(singles))}]").search
        self.single = np.zeros(0x110000, self.kind)
        self.single[[*map(ord, singles)]] = [*singles.values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, part: str) -> list[int]:
        """Piece ids of one part, by merging the best-scored adjacent pair again and again."""
        symbols = list(part)
        size = len(symbols)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        costs = self.costs
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if right == size or symbols[left] + symbols[right] != joined:
                continue  # one of the two has merged since
            symbols[left], symbols[right] = joined, ""
            after[left] = follower = after[right]
            after[right] = size  # a merged symbol has no neighbour
            if follower < size:
                before[follower] = left
                if (pair := joined + symbols[follower]) in costs:
                    heapq.heappush(agenda, (costs[pair], left, pair))
            leader = before[left]
            if leader >= 0 and (pair := symbols[leader] + joined) in costs:
                heapq.heappush(agenda, (costs[pair], leader, pair))
        out = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out.extend(self.bytes[b] for b in symbol.encode())
        return out

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the pieces that pairs of pieces join to, 0 where there is none."""
        wanted = left * self.kind(len(self.cost)) + right
        found = np.searchsorted(self.pairs[:-1], wanted)
        return self.joined[found] * (self.pairs[found] == wanted)

    def merge_many(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Joined piece ids and their number for each part, merging the best pair of every part in each step.

        All characters of the parts must be pieces. Column ``i`` of the agenda
        has the cost of joining symbol ``i`` with the one after it. The last column
        stands for the ends of a part and joins with nothing.
        """
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        width = int(lengths.max())
        symbols = np.zeros((len(parts), width + 1), self.kind)
        symbols[np.arange(width + 1) < lengths[:, None]] = self.single[np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")]
        after = np.tile(np.arange(1, width + 2, dtype=np.int16), (len(parts), 1))
        before = after - 2
        joins = np.zeros_like(symbols)
        joins[:, :-1] = self._join(symbols[:, :-1], symbols[:, 1:])
        agenda, rows = self.cost[joins], np.arange(len(parts))
        while len(rows):
            left = agenda[rows].argmin(axis=1)
            merging = agenda[rows, left] < np.inf
            rows, left = rows[merging], left[merging]
            right = after[rows, left]
            follower, leader = after[rows, right], before[rows, left]
            symbols[rows, left], symbols[rows, right] = joins[rows, left], 0
            after[rows, left], before[rows, follower], agenda[rows, right] = follower, left, np.inf
            for first, second in ((left, follower), (leader, left)):
                joins[rows, first] = joined = self._join(symbols[rows, first], symbols[rows, second])
                agenda[rows, first] = self.cost[joined]
        return symbols[symbols > 0], (symbols > 0).sum(axis=1)

    def _learn(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of parts not seen before, merged here and compared with the library's."""
        found = {}
        plain = [part for part in parts if len(part) <= LONG_PART and not self.strange(part)]
        for part, expected in zip(odd := list(parts.difference(plain)), self._expected(odd)):
            if (ids := self.merge(part)) != expected[2:]:
                raise ValueError(f"ids differ from the sentencepiece library for {part[:80]!r}")
            found[part] = np.array(ids, "<u4").tobytes()
        plain.sort(key=len)
        for i in range(0, len(plain), MERGED_AT_ONCE):
            some = plain[i : i + MERGED_AT_ONCE]
            ids, sizes = self.merge_many(some)
            expected = self._expected(some)
            ends = np.cumsum(sizes + 2)
            flat = np.fromiter(chain.from_iterable(expected), np.int64)
            if [*map(len, expected)] != (sizes + 2).tolist() or (np.delete(flat, np.r_[ends - sizes - 2, ends - sizes - 1]) != ids).any():
                raise ValueError("ids differ from the sentencepiece library")
            packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            found |= {part: packed[start:end] for part, start, end in zip(some, [0, *ends], ends)}
        return found

    def _expected(self, parts: list[str]) -> list[list[int]]:
        """The library's ids of parts: a line break before each takes the space mark that it puts first, so two more ids."""
        return self.library.encode(["\n" + part for part in parts], num_threads=1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian unsigned 32-bit integers."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        out, group, held = [], [], 0
        for text in self.library.normalize(texts):
            group.append(self.parts(text))
            held += len(text)
            if held >= TEXTS_AT_ONCE:
                out += self._look_up(group)
                group, held = [], 0
        return [begin + ids + end for ids in out + self._look_up(group)]

    def _look_up(self, group: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given as parts; parts not known yet are merged together."""
        if len(self.known) > CACHED_PARTS:  # parts still in use come back from the older half
            self.older, self.known = self.known, {}
        found = [list(map(self.known.get, parts)) for parts in group]
        missing = [list(compress(count(), map(is_, ids, repeat(None)))) for ids in found]
        fresh = {parts[i] for parts, places in zip(group, missing) for i in places}
        if fresh:
            again = {part: self.older[part] for part in fresh & self.older.keys()}
            self.known |= again | self._learn(fresh.difference(again))
            for parts, ids, places in zip(group, found, missing):
                for i in places:
                    ids[i] = self.known[parts[i]]
        return list(map(b"".join, found))

    def decode(self, ids: list[bytes]) -> list[str]:
        """The library's text for each sequence of packed ids."""
        return self.library.decode([np.frombuffer(i, "<u4").tolist() for i in ids])


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document.

    ``ids`` holds the piece ids with begin and end ids, packed as little-endian
    unsigned 32-bit integers; ``decoded`` is the text they decode to. A null
    text counts as empty, and a null id stays null. Other columns are ignored.
    The model file, a few hundred kilobytes, is read once and sent to the
    executors.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        codec = _codec(model.value)
        for batch in small_batches(batches):
            ids = codec.encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.string())], names=["doc_id", "ids", "decoded"])

    return text_rows(docs).mapInArrow(run, "doc_id long, ids binary, decoded string")


def piece_report(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of ``encode_documents``."""
    return encode_documents(docs, model_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
