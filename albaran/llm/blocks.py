"""Blocks of documents, and counts of their keys over the whole corpus.

Corpus statistics such as n-gram counts have about as many keys as the corpus
has words.  Here every task packs its documents into blocks of a few megabytes,
counts a block's keys, and sends each distinct key once, sorted and packed, to
the partition that owns its hash range.  That partition adds up the counts of
all blocks and answers each block with the totals of the keys it asked for.
Blocks and answers then meet by block number.

A frequent key costs one entry per block however often it occurs, so no task
grows with the popularity of a key.  Blocks are checkpointed: a lost executor
re-reads them and numbers nothing anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from albaran.llm.text import filled
from albaran.session import checkpointed

BLOCK_BYTES = 4 << 20
#: Text bytes whose keys one hash partition counts.
RANGE_BYTES = 8 << 20
BLOCK = "block long, ids array<long>, ends array<long>, text binary"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Block:
    """Documents of one block: ids, and UTF-8 texts joined with a line feed
    after each; text i ends at ``ends[i]``."""

    number: int
    ids: list[int | None]
    ends: np.ndarray
    packed: bytes

    @cached_property
    def text(self) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(self.packed), np.uint8)

    @property
    def nodes(self) -> np.ndarray:
        """A number of its own for each row of the corpus, whatever its doc_id."""
        return (self.number << 23) + np.arange(len(self.ids))

    @property
    def starts(self) -> np.ndarray:
        return np.append(0, self.ends[:-1] + 1)

    @classmethod
    def rows(cls, table: pa.RecordBatch | pa.Table) -> Iterator[Block]:
        for row in table.select(["block", "ids", "ends", "text"]).to_pylist():
            yield cls(row["block"], row["ids"], np.array(row["ends"], np.int64), row["text"])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of the block and the index of its document."""
    space = _SPACE[block.text]
    start = np.flatnonzero(~space & np.append(True, space[:-1]))
    if not len(start):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    length = np.flatnonzero(space & np.append(False, ~space[:-1])) - start
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    powers = np.cumprod(np.full(int(length.max()), _ODD))
    value = (block.text[~space].astype(np.uint64) + np.uint64(1)) * powers[place]
    words = mix(np.add.reduceat(value, np.cumsum(length) - length))
    return words, np.searchsorted(block.ends, start, side="right")


def runs(words: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``n`` words inside one document."""
    if len(words) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(words) - n + 1
    h = np.full(count, n, np.uint64)
    for i in range(n):
        h = (h + words[i : i + count]) * _ODD
        h ^= h >> np.uint64(32)
    at = np.flatnonzero(doc[:count] == doc[n - 1 :])
    return mix(h[at]), at


def pack_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of whole documents (doc_id, text). Null text counts as empty; a
    text longer than a block has a block of its own size."""

    def run(batches):
        number, ids, texts, size = TaskContext.get().partitionId() << 20, [], [], 0

        def block():
            ends = np.cumsum([len(t) + 1 for t in texts]) - 1
            text = zstandard.compress(b"\n".join([*texts, b""]), 3)
            return pa.RecordBatch.from_pydict(
                {"block": [number], "ids": [ids], "ends": [ends], "text": [text]},
                pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("text", pa.binary())]),
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if texts and size + len(text) > block_bytes:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text) + 1
        if texts:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), filled("text").cast("binary").alias("text"))
    return checkpointed(rows.mapInArrow(run, BLOCK))


def key_ranges(blocks: DataFrame, share: float = 1.0) -> int:
    """Number of hash partitions for keys that come ``share`` times a word."""
    size = blocks.agg(F.sum(F.element_at("ends", -1))).head()[0] or 0
    return max(1, int(share * size / RANGE_BYTES) + 1)


def range_bounds(ranges: int) -> np.ndarray:
    """First key of each hash range but the lowest."""
    return np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)


def pack_numbers(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, where the mostly zero ones compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack_numbers(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def pack_counts(values: np.ndarray) -> bytes:
    """Numbers that are mostly small, such as counts, in less than a byte each."""
    return zstandard.compress(pack_numbers(values), 1)


def unpack_counts(data: bytes, kind: type) -> np.ndarray:
    return unpack_numbers(zstandard.decompress(data), kind)


Keys = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each run of values, at most what 32 bits hold."""
    return np.minimum(np.add.reduceat(values, first, dtype=np.uint64), 0xFFFFFFFF)


def corpus_totals(
    blocks: DataFrame, keys: Keys, ranges: int, kind: type = np.uint32,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = summed, bits: int = 64,
) -> DataFrame:
    """For each block and hash range the corpus-wide totals of the block's keys.

    ``keys(block)`` gives sorted distinct 64-bit keys and their counts; the
    totals of a block, ranges in order, line up with its keys. Instead of counts
    they may be values of another ``kind`` with a ``combine`` of their own, which
    gets all blocks' values sorted by key and the first place of each key. Keys
    whose lower bits are all zero travel in fewer bytes with their upper ``bits`` alone.
    """
    bounds, low = range_bounds(ranges), np.uint64(64 - bits)

    def send(batches):
        for batch in batches:
            for block in Block.rows(batch):
                key, count = keys(block)
                cuts = [0, *np.searchsorted(key, bounds).tolist(), len(key)]
                full = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(full, pa.int32()),
                    "block": pa.array([block.number] * len(full), pa.int64()),
                    "keys": pa.array([pack_numbers(np.diff(key[cuts[i] : cuts[i + 1]] >> low, prepend=np.uint64(0))) for i in full], pa.binary()),
                    "counts": pa.array([pack_counts(count[cuts[i] : cuts[i + 1]].astype(kind)) for i in full], pa.binary()),
                })

    def add(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack_numbers(x.as_py(), np.uint64), dtype=np.uint64) << low for x in table.column("keys")]
        key = np.concatenate(parts)
        order = np.argsort(key)
        key = key[order]
        count = np.concatenate([unpack_counts(x.as_py(), kind) for x in table.column("counts")])[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        total = combine(count, first).astype(np.uint32)
        every = np.empty(len(key), np.uint32)
        every[order] = np.repeat(total, np.diff(np.append(first, len(key))))
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        return pa.table({
            "range": table.column("range"),
            "block": table.column("block"),
            "totals": pa.array([pack_counts(x) for x in np.split(every, cuts)], pa.binary()),
        })

    sent = blocks.mapInArrow(send, "range int, block long, keys binary, counts binary")
    return sent.groupBy("range").applyInArrow(add, "range int, block long, totals binary")


def answered(blocks: DataFrame, totals: DataFrame, work: Callable[[Block, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Run ``work(block, totals of its keys)`` on every block."""

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = right.sort_by("range").column("totals")
        total = np.concatenate([np.empty(0, np.uint32), *(unpack_counts(x.as_py(), np.uint32) for x in parts)])
        return pa.concat_tables([work(block, total) for block in Block.rows(left)])

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(join, schema)
