"""Removal of repeated passages with suffix arrays.

A byte goes when it lies in a 50-byte string that also starts in a document
with a smaller doc_id.  Equal strings must meet, so every 50-byte window is
keyed by the smallest hash of the 24-byte grams in it.  Neighbouring windows
mostly share that key and travel together as one strip of text:

1. keys are counted over the corpus; a key seen once ends there;
2. repeated strips go to the partition of their key's hash range, once per block
   of documents with the smallest doc_id that holds them.  A key whose strips
   are all the same is settled by that id, and its text stays where it is;
3. the strips of keys with several texts are joined and suffix-sorted: only suffixes smaller than their
   successors are sorted directly, the rest are induced by a scan over the
   buckets, and neighbours that agree over 50 bytes are the same window. A key
   with very many strips, such as the end of a passage that countless documents
   share and continue differently, would fill one partition: its windows travel
   one by one, to the hash range of their whole text;
4. each block learns which of its windows an earlier document holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from albaran.llm.blocks import (
    Block, answered, corpus_totals, key_ranges, mix, pack_documents, pack_numbers, range_bounds, unpack_numbers,
)
from albaran.llm.text import documents

LENGTH = 50
GRAM = 24  # 16 + 8, as hashed below; shorter ones recur in unrelated texts
#: Windows in one strip at most: a bit each in the answer.
STRIP = 32
#: Strips of one key, over all blocks, from which its windows are dealt one by one.
CROWD = 20_000
#: Smaller than usual: hashes at every byte take fifty times the text's memory.
BLOCK_BYTES = 2 << 20
#: Ends a strip in the joined text; no UTF-8 text has this byte.
END = 0xFF
_ODD = np.uint64(0x9E3779B97F4A7C15)
LAST = np.iinfo(np.int64).max


def _words(s: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    s = np.append(s, np.zeros(8, np.uint8))
    out = np.empty(len(s) - 7, np.uint64)
    for k in range(8):
        part = s[k : k + (len(s) - k) // 8 * 8].view(">u8")
        out[k::8] = part[: len(out[k::8])]
    return out


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the first ``depth`` bytes from each."""
    key = words[at]
    order = np.argsort(key)
    at, key = at[order], key[order]
    new = np.append(True, key[1:] != key[:-1])[: len(at)]
    for skip in range(8, depth, 8):
        tied = np.flatnonzero(~new | np.append(~new[1:], False)[: len(at)])
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        key = words[np.minimum(at[tied] + skip, len(words) - 1)]
        order = np.lexsort((key, group))
        at[tied], key = at[tied][order], key[order]
        new[tied[1:]] |= (key[1:] != key[:-1]) & ~new[tied[1:]]
    return at


def suffix_array(s: np.ndarray, depth: int = LENGTH, words: np.ndarray | None = None) -> np.ndarray:
    """Start of every suffix of ``s``, ordered by at least ``depth`` bytes."""
    n = len(s)
    if not n:
        return np.empty(0, np.int64)
    change = np.append(np.where(s[1:] != s[:-1], np.arange(n - 1), n - 1), n - 1)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = (change < n - 1) & (s[change] < s[np.minimum(change + 1, n - 1)])
    direct = _sort_directly(np.flatnonzero(smaller), _words(s) if words is None else words, depth)
    cuts = np.searchsorted(s[direct], np.arange(257))

    # a suffix larger than its successor follows it in the scan: it goes to the
    # next place of its first byte's bucket when the scan meets the successor
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[s[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        found = [np.concatenate(waiting[byte])] if waiting[byte] else []
        while found and len(found[-1]):
            before = found[-1][found[-1] > 0] - 1
            found.append(before[s[before] == byte])
        bucket = np.concatenate([*found, direct[cuts[byte] : cuts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[s[before] > byte]
        first = s[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1) if len(before) else []:
            waiting[s[part[0]]].append(part)
    return np.concatenate(out).astype(np.int64)


def equal_windows(s: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each window start the number of its group of equal windows."""
    words = _words(s)
    window = np.zeros(len(s), bool)
    window[start] = True
    order = suffix_array(s, words=words)
    order = order[window[order]]
    same = np.ones(max(0, len(order) - 1), bool)
    for skip in (*range(0, LENGTH - 8, 8), LENGTH - 8):  # common prefix of neighbours
        same &= words[order[1:] + skip] == words[order[:-1] + skip]
    group = np.empty(len(s), np.int64)
    group[order] = np.cumsum(np.append(True, ~same)[: len(order)]) - 1
    return group[start]


class Strips:
    """The strips of a block: runs of windows with one key inside one document."""

    def __init__(self, block: Block):
        text = block.text
        n = len(text) - LENGTH + 1
        nothing = np.empty(0, np.int64)
        self.start, self.size, self.doc = nothing, nothing, nothing
        self.key, self.content = np.empty(0, np.uint64), np.empty(0, np.uint64)
        if n <= 0:
            return
        h = {1: text.astype(np.uint64) + np.uint64(1)}
        for size in (1, 2, 4, 8, 16):
            x = h[size][:-size] * _ODD + h[size][size:]
            h[2 * size] = (x ^ (x >> np.uint64(32))) * _ODD
            if size not in (2, 8, 16):
                del h[size]
        low = mix(h[16][: len(text) - GRAM + 1] * _ODD + h.pop(8)[16 : 16 + len(text) - GRAM + 1])
        width, reach = 1, LENGTH - GRAM + 1
        while 2 * width <= reach:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[:n], low[reach - width : reach - width + n])  # the rest overlaps
        # windows that would run over the end of their document
        inside = np.ones(n, bool)
        for k in range(LENGTH):
            at = block.ends - k
            inside[at[(at >= 0) & (at < n)]] = False
        new = np.append(True, (low[1:] != low[:-1]) | ~inside[:-1]) & inside
        start = np.flatnonzero(new)
        stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
        pieces = -(-(stop - start) // STRIP)
        place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.start = np.repeat(start, pieces) + STRIP * place
        self.size = np.minimum(STRIP, np.repeat(stop, pieces) - self.start)
        self.doc = np.searchsorted(block.ends, self.start)
        self.key = mix(low[self.start])
        # first and last window cover the strip, so their hashes stand for its text
        whole = lambda at: mix(h[32][at] * _ODD + h[16][at + 32]) * _ODD + h[2][at + 48]
        self.content = mix(whole(self.start) * _ODD + whole(self.start + self.size - 1) + self.size.astype(np.uint64))


def _ids(block: Block) -> np.ndarray:
    return np.array([LAST if i is None else i for i in block.ids], np.int64)


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] places, then from start[1], and so on."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def _gather(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> bytes:
    return text[_spread(start, size)].tobytes()


def _window_hashes(text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of the whole window at each start."""
    h = np.zeros(len(start), np.uint64)
    for k in range(LENGTH):
        h = (h + text[start + k] + np.uint64(1)) * _ODD
        h ^= h >> np.uint64(32)
    return mix(h)


def _texts_of_keys(strips: Strips) -> tuple[np.ndarray, np.ndarray]:
    """Each key with a print of its strips' text, whether the block has several
    strips of the key (bit 0) and several texts (bit 1), and how many strips
    (from bit 40)."""
    order = np.argsort(strips.key)
    key, text = strips.key[order], strips.content[order] >> np.uint64(26)
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    if not len(first):
        return key, text
    low, high = np.minimum.reduceat(text, first), np.maximum.reduceat(text, first)
    count = np.diff(np.append(first, len(key))).astype(np.uint64)
    bits = (low != high).astype(np.uint64) << np.uint64(1) | (count > 1).astype(np.uint64)
    return key[first], count << np.uint64(40) | low << np.uint64(2) | bits


ONCE, SAME, SEVERAL, CROWDED = 0, 1, 2, 3


def _compare(prints: np.ndarray, first: np.ndarray, crowd: int) -> np.ndarray:
    """Whether a key was seen once, with the same text every time, with several,
    or with several and ``crowd`` times or more."""
    count = np.add.reduceat(prints >> np.uint64(40), first)
    prints = prints & np.uint64((1 << 40) - 1)
    text, bits = prints >> np.uint64(2), np.bitwise_or.reduceat(prints & np.uint64(3), first)
    several = (np.minimum.reduceat(text, first) != np.maximum.reduceat(text, first)) | (bits > 1)
    again = (np.diff(np.append(first, len(prints))) > 1) | (bits > 0)
    return np.where(several, np.where(count >= crowd, CROWDED, SEVERAL), np.where(again, SAME, ONCE))


def _settle(table: pa.Table) -> pa.Table:
    """For the strips of one hash range: which windows an earlier document holds."""
    column = lambda name, kind: [unpack_numbers(x.as_py(), kind) for x in table.column(name)]
    parts = [np.cumsum(x, dtype=np.uint64) for x in column("contents", np.uint64)]
    content, doc = np.concatenate(parts), np.concatenate(column("docs", np.int64))
    size = np.concatenate(column("sizes", np.uint8)).astype(np.int64)
    text = np.frombuffer(b"".join(zstandard.decompress(x.as_py()) for x in table.column("text")), np.uint8)
    length = np.where(size > 0, size + LENGTH - 1, 0)
    begin = np.cumsum(length) - length

    strip, one, which = np.unique(content, return_index=True, return_inverse=True)
    earliest = np.full(len(strip), LAST)
    np.minimum.at(earliest, which, doc)
    flags = np.where(earliest[which] < doc, np.uint32(0xFFFFFFFF), np.uint32(0))

    open_ = np.flatnonzero(size[one] > 0)  # those that came with their text
    if len(open_):
        windows, length = size[one[open_]], length[one[open_]]
        s = np.full(int((length + 1).sum()), END, np.uint8)
        first = np.cumsum(length + 1) - (length + 1)
        s[_spread(first, length)] = text[_spread(begin[one[open_]], length)]
        group = equal_windows(s, _spread(first, windows))
        least = np.full(int(group.max()) + 1, LAST)
        np.minimum.at(least, group, np.repeat(earliest[open_], windows))
        seen = np.full((len(open_), STRIP), LAST)
        seen[np.repeat(np.arange(len(open_)), windows), _spread(np.zeros_like(windows), windows)] = least[group]
        slot = np.full(len(strip), -1)
        slot[open_] = np.arange(len(open_))
        mine = np.flatnonzero(slot[which] >= 0)
        bits = seen[slot[which[mine]]] < doc[mine, None]
        flags[mine] = (bits << np.arange(STRIP, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).astype(np.uint32)

    answers, places, at = [], [], 0
    for part, place in zip(parts, column("places", np.int32)):
        mine = flags[at : at + len(part)]
        strip = (mine != 0) & (place < 0)
        answers.append(part[strip].tobytes() + mine[strip].tobytes())
        places.append(place[(mine != 0) & (place >= 0)].tobytes())
        at += len(part)
    return pa.table({
        "block": table.column("block"), "seen": pa.array(answers, pa.binary()), "places": pa.array(places, pa.binary()),
    })


def repeated_strips(blocks: DataFrame, ranges: int, crowd: int = CROWD) -> DataFrame:
    """The strips of repeated keys, and the single windows of crowded ones, by
    block and hash range; ``places`` has a window's start in its block, -1 for strips."""
    bounds = range_bounds(ranges)

    def keys(block: Block):
        return _texts_of_keys(Strips(block))

    def send(block: Block, state: np.ndarray) -> pa.Table:
        strips, ids = Strips(block), _ids(block)
        state = state[np.searchsorted(np.unique(strips.key), strips.key)]
        often, crowded = np.flatnonzero((state != ONCE) & (state != CROWDED)), np.flatnonzero(state == CROWDED)
        single = _spread(strips.start[crowded], strips.size[crowded])
        hashes = _window_hashes(block.text, single)
        start = np.append(strips.start[often], single)
        place = np.append(np.full(len(often), -1), single).astype(np.int32)
        doc = ids[np.append(strips.doc[often], np.repeat(strips.doc[crowded], strips.size[crowded]))]
        content = np.append(strips.content[often], hashes)
        part = np.searchsorted(bounds, np.append(strips.key[often], hashes), side="right")
        windows = np.append(np.where(state[often] == SEVERAL, strips.size[often], 0), np.ones(len(single), np.int64))
        order = np.lexsort((doc, content, part))
        # a strip goes once per block, a single window for each document: its answer holds for its place alone
        new = np.append(True, (content[order][1:] != content[order][:-1]) | (part[order][1:] != part[order][:-1]))
        order = order[new[: len(order)] | (place[order] >= 0)]
        start, place, doc, content, part, windows = (x[order] for x in (start, place, doc, content, part, windows))
        length = np.where(windows > 0, windows + LENGTH - 1, 0)
        cuts = np.searchsorted(part, np.arange(ranges + 1))
        full = [slice(cuts[i], cuts[i + 1]) for i in range(ranges) if cuts[i] < cuts[i + 1]]
        binary = lambda f: pa.array([f(x) for x in full], pa.binary())
        return pa.table({
            "range": pa.array([part[x.start] for x in full], pa.int32()),
            "block": pa.array([block.number] * len(full), pa.int64()),
            "contents": binary(lambda x: pack_numbers(np.diff(content[x], prepend=np.uint64(0)))),
            "docs": binary(lambda x: pack_numbers(doc[x])),
            "sizes": binary(lambda x: windows[x].astype(np.uint8).tobytes()),
            "places": binary(lambda x: pack_numbers(place[x])),
            "text": binary(lambda x: zstandard.compress(_gather(block.text, start[x], length[x]), 3)),
        })

    compare = lambda prints, first: _compare(prints, first, crowd)
    return answered(
        blocks, corpus_totals(blocks, keys, ranges, np.uint64, compare), send,
        "range int, block long, contents binary, docs binary, sizes binary, places binary, text binary",
    )


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes) of each row.

    Null text counts as empty. Rows without a doc_id come after all others;
    rows with the same doc_id remove nothing from each other.
    """
    blocks = pack_documents(docs, BLOCK_BYTES)

    def trim(left: pa.Table, right: pa.Table) -> pa.Table:
        answers = [x.as_py() for x in right.column("seen")]
        content = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64, len(x) // 12) for x in answers)])
        flags = np.concatenate(
            [np.empty(0, np.uint32), *(np.frombuffer(x, np.uint32, offset=len(x) // 12 * 8) for x in answers)]
        )
        order = np.argsort(content)
        places = np.frombuffer(b"".join(x.as_py() for x in right.column("places")), np.int32)
        return pa.concat_tables([_trimmed(block, content[order], flags[order], places) for block in Block.rows(left)])

    sent = repeated_strips(blocks, key_ranges(blocks), crowd)
    seen = sent.groupBy("range").applyInArrow(_settle, "block long, seen binary, places binary")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return blocks.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(trim, schema)


def _trimmed(block: Block, content: np.ndarray, flags: np.ndarray, places: np.ndarray) -> pa.Table:
    """Cut the windows that earlier documents hold out of a block's documents:
    those flagged in their strips, and the single ones at ``places``."""
    strips, ids, text = Strips(block), _ids(block), block.text
    flag = np.zeros(len(strips.start), np.uint32)
    if len(content):
        at = np.minimum(np.searchsorted(content, strips.content), len(content) - 1)
        flag = np.where(content[at] == strips.content, flags[at], np.uint32(0))
    # the answer holds for the block's first holder of a strip; later ones lose all of it
    _, which = np.unique(strips.content, return_inverse=True)
    earliest = np.full(len(strips.start), LAST)
    np.minimum.at(earliest, which, ids[strips.doc])
    flag[earliest[which] < ids[strips.doc]] = 0xFFFFFFFF
    hit = np.zeros(len(text) + 1, np.int32)
    some = np.flatnonzero(flag)
    for bit in range(STRIP):
        on = some[(flag[some] >> np.uint32(bit)) & 1 == 1]
        hit[strips.start[on[strips.size[on] > bit]] + bit + 1] = 1
    hit[places + 1] = 1
    hit = np.cumsum(hit)
    gone = hit[1:] > hit[np.maximum(np.arange(len(text)) - LENGTH + 1, 0)]
    edge = np.cumsum(np.append(0, gone & ~np.append(False, gone[:-1])))
    removed = np.cumsum(np.append(0, gone))
    starts = block.starts
    kept = [text[a:b][~gone[a:b]].tobytes() if removed[b] > removed[a] else text[a:b].tobytes() for a, b in zip(starts, block.ends)]
    return pa.table({
        "doc_id": pa.array(block.ids, pa.int64()),
        "n_bytes": pa.array(block.ends - starts, pa.int64()),
        "n_removed": pa.array(removed[block.ends] - removed[starts], pa.int64()),
        "n_spans": pa.array(edge[block.ends] - edge[starts], pa.int64()),
        "kept": pa.array(kept, pa.binary()),
    })


def trimmed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    trimmed = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return trimmed.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256")
