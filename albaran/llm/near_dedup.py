"""Near-duplicate documents by consistent weighted sampling.

A document is the bag of its five-word shingles, weighted by TF-IDF with
document frequencies over the whole corpus.  Consistent weighted samples of two
bags agree as often as their weighted Jaccard similarity; documents that agree
on a band of samples are candidates, the true similarity of candidates is
computed, and those at or above the threshold are linked.

A shingle that one document alone holds can agree with nothing.  Together such
shingles still take their share of samples: their joint minimum is drawn at
once from its exponential law instead of one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from albaran.llm.blocks import Block, answered, corpus_totals, key_ranges, mix, pack_documents, runs, word_hashes
from albaran.llm.components import components
from albaran.llm.text import documents
from albaran.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 miss all of 12 bands of 3 in 1 of 3,000 cases.
BANDS, ROWS = 12, 3
#: How much more than a common shingle one counts that a single document holds.
RARITY = 0.1
#: Shingles are counted by 48 bits of their hash; a clash only shifts a weight.
_COUNTED = np.uint64(0xFFFFFFFFFFFF0000)
#: Documents on each side of a comparison of all with all, and rows in one task's group.
CELL, GROUP = 250, 2000


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of each distinct shingle of each document.
    A text of fewer than five words is one shingle."""
    words, doc = word_hashes(block)
    size = np.bincount(doc, minlength=len(block.ids))
    h, at = runs(words, doc, SHINGLE_WORDS)
    found = [(h, doc[at])]
    short = size[doc] < SHINGLE_WORDS
    for n in range(1, SHINGLE_WORDS):
        h, at = runs(words[short], doc[short], n)
        whole = size[doc[short][at]] == n
        found.append((h[whole], doc[short][at][whole]))
    h, doc = (np.concatenate(x) for x in zip(*found))
    h &= _COUNTED
    pair = mix(h ^ mix(doc.astype(np.uint64)))
    order = np.argsort(pair)
    first = np.flatnonzero(np.append(True, pair[order][1:] != pair[order][:-1]) if len(order) else order)
    return doc[order][first], h[order][first], np.diff(np.append(first, len(order)))


def _uniform(h: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    x = mix(h + np.uint64(seed * 0x632BE59BD9B4E019 & (2**64 - 1)))
    return ((x >> np.uint64(32)) + 0.5) / 2**32, ((x & np.uint64(0xFFFFFFFF)) + 0.5) / 2**32


def samples(start: np.ndarray, h: np.ndarray, weight: np.ndarray, private: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Consistent weighted samples, one row for each of BANDS * ROWS draws; 0
    where the draw fell on a shingle of this document alone.

    ``start``: first shared shingle of each document; ``private``: total weight
    of its other shingles; ``own``: a number that no other document has.
    """
    out = np.zeros((BANDS * ROWS, len(start)), np.uint64)
    log_weight, size = np.log(weight), np.diff(np.append(start, len(h)))
    for draw in range(BANDS * ROWS):
        (a, b), (c, d), (beta, _) = (_uniform(h, 3 * draw + i) for i in range(3))
        r = -np.log(a * b)
        t = np.floor(log_weight / r + beta)
        height = np.log(-np.log(c * d)) - r * (t - beta + 1)
        least = np.minimum.reduceat(height, start)
        hit = np.flatnonzero(height == np.repeat(least, size))
        hit = hit[np.searchsorted(hit, start)]
        rest = np.log(-np.log(_uniform(own, 1000 + draw)[0])) - np.log(np.maximum(private, 1e-300))
        sample = mix(h[hit] + t[hit].astype(np.int64).view(np.uint64)) | np.uint64(1)
        out[draw] = np.where(least < rest, sample, np.uint64(0))
    return out


def band_keys(sample: np.ndarray) -> np.ndarray:
    """Keys of each document's bands and of neighbouring bands together, which
    part documents that merely share a common passage; 0 where there is none.
    The keys of single bands are odd, the others even."""
    bands = []
    for band in range(BANDS):
        rows = sample[band * ROWS : (band + 1) * ROWS]
        key = np.full(rows.shape[1], band + 1, np.uint64)
        for row in rows:
            key = mix(key * np.uint64(31) + row)
        bands.append(np.where((rows != 0).all(axis=0), key | np.uint64(1), np.uint64(0)))
    joint = [
        np.where((a != 0) & (b != 0), mix(a * np.uint64(31) + b) << np.uint64(1) | np.uint64(1 << 63), np.uint64(0))
        for a, b in zip(bands, [*bands[1:], bands[0]])
    ]
    return np.stack([*bands, *joint])


def signatures(docs: DataFrame) -> DataFrame:
    """One row per document: node, doc_id, bands, total weight and its shared shingles."""
    blocks = pack_documents(docs)
    rows = max(2, blocks.agg(F.sum(F.size("ids"))).head()[0] or 0)

    def keys(block: Block):
        return np.unique(shingles(block)[1], return_counts=True)

    def work(block: Block, total: np.ndarray) -> pa.Table:
        doc, h, count = shingles(block)
        held = total[np.searchsorted(np.unique(h), h)]
        weight = count * (1 + RARITY * np.log(rows / np.maximum(1, held)) / np.log(rows))
        n = len(block.ids)
        whole = np.bincount(doc, weight, n)
        shared = held > 1
        private = np.bincount(doc[~shared], weight[~shared], n)
        doc, h, weight = doc[shared], h[shared], weight[shared]
        order = np.lexsort((h, doc))
        doc, h, weight = doc[order], h[order], weight[order]
        bands, bags = [[] for _ in range(n)], [b""] * n
        if len(doc):
            start = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            having = doc[start]
            found = band_keys(samples(start, h, weight, private[having], block.nodes[having].astype(np.uint64)))
            for i, column in zip(having.tolist(), found.T):
                bands[i] = column[column != 0].view(np.int64).tolist()
            for i, a, b in zip(having.tolist(), start.tolist(), [*start[1:].tolist(), len(doc)]):
                if bands[i]:
                    part = (h[a:b] >> np.uint64(32)).astype(np.uint32)
                    bags[i] = zstandard.compress(part.tobytes() + weight[a:b].astype(np.float32).tobytes(), 1)
        return pa.table({
            "node": pa.array(block.nodes, pa.int64()),
            "doc_id": pa.array(block.ids, pa.int64()),
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "weight": pa.array(whole, pa.float64()),
            "bag": pa.array(bags, pa.binary()),
        })

    totals = corpus_totals(blocks, keys, key_ranges(blocks))
    schema = "node long, doc_id long, bands array<long>, weight double, bag binary"
    return checkpointed(answered(blocks, totals, work, schema))


def _opened(bag: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and weights of a bag."""
    x = zstandard.decompress(bag)
    return np.frombuffer(x, np.uint32, len(x) // 8), np.frombuffer(x, np.float32, offset=len(x) // 2)


def _common(a: bytes, b: bytes) -> float:
    """Weight that two bags share."""
    (ha, wa), (hb, wb) = _opened(a), _opened(b)
    _, i, j = np.intersect1d(ha, hb, return_indices=True)
    return float(np.minimum(wa[i], wb[j]).sum())


def similar(pairs: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity reaches the threshold."""
    side = lambda k: signed.select(F.col("node").alias(k), F.col("weight").alias(f"w{k}"), F.col("bag").alias(f"bag{k}"))

    def check(batches):
        for batch in batches:
            a, b, wa, wb, bag_a, bag_b = (batch.column(c).to_pylist() for c in ("a", "b", "wa", "wb", "baga", "bagb"))
            keep = []
            for i in range(len(a)):
                both = _common(bag_a[i], bag_b[i])
                keep.append(both >= (threshold - 1e-6) * (wa[i] + wb[i] - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return checkpointed(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long"))


def _cell_links(cell: pa.Table, threshold: float) -> list[tuple[int, int]]:
    """Links between the probes of a cell and its other rows, as far as they join classes."""
    node, root, weight, probe, minor = (cell.column(c).to_numpy() for c in ("node", "root", "weight", "probe", "minor"))
    root, others = root.copy(), np.flatnonzero(~probe)
    if not len(others) or not probe.any():
        return []
    bags = cell.column("bag").to_pylist()
    opened = [_opened(bags[i]) for i in others]
    h, w = (np.concatenate(x) for x in zip(*opened))
    owner = np.repeat(np.arange(len(others)), [len(x) for x, _ in opened])
    links = []
    for p in np.flatnonzero(probe):
        # no two bags share more than the lighter one weighs; two minor rows meet twice
        most = np.minimum(weight[others], weight[p]) / np.maximum(weight[others], weight[p])
        open_ = (root[others] != root[p]) & (most >= threshold - 1e-6) & (~minor[others] | (node[others] > node[p]))
        if not open_.any():
            continue
        hp, wp = _opened(bags[p])
        mine = np.flatnonzero(open_[owner])
        at = np.minimum(np.searchsorted(hp, h[mine]), len(hp) - 1)
        same = hp[at] == h[mine]
        both = np.bincount(owner[mine[same]], np.minimum(wp[at[same]], w[mine[same]]), len(others))
        near = others[open_ & (both >= (threshold - 1e-6) * (weight[others] + weight[p] - both))]
        links += [(int(node[p]), int(node[i])) for i in near]
        root[np.isin(root, root[near])] = root[p]
    return links


def links_within(buckets: DataFrame, signed: DataFrame, root: DataFrame, threshold: float, cell: int = CELL) -> DataFrame:
    """Links (a, b) between members of one bucket (key, node) that ``root`` has in different classes.

    All members outside a bucket's largest class are compared with all members
    of other classes. Both sides are dealt over a grid of cells of about
    ``cell`` documents a side, so that no task grows with the bucket.
    """
    classed = buckets.join(root, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = classed.groupBy("key", "root").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("key").agg(
        F.sum("n").alias("n"), F.max("n").alias("top"), F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("classes")
    )
    sides = checkpointed(sizes.where("classes > 1").selectExpr(
        "key", "main", f"cast(ceil(n / {cell}) as int) as across", f"cast(ceil((n - top) / {cell}) as int) as down",
        "n", "n - top as minor_n",
    ))
    rows = sides.agg(F.sum(F.expr("n * down + minor_n * across"))).head()[0] or 0
    cells = """concat(
        transform(sequence(0, down - 1), i -> struct(i as i, cast(pmod(xxhash64(node), across) as int) as j, false as probe)),
        if(minor, transform(sequence(0, across - 1), j -> struct(cast(pmod(xxhash64(node, 1), down) as int) as i, j as j, true as probe)), array()))"""
    dealt = (
        classed.join(sides, "key").withColumn("minor", F.expr("root != main"))
        .select("key", "node", "root", "minor", F.explode(F.expr(cells)).alias("at"))
        .select(F.expr("xxhash64(key, at.i, at.j)").alias("cell"), "node", "root", "minor", "at.probe")
        .join(signed.select("node", "weight", "bag"), "node")
        .withColumn("task", F.expr(f"pmod(cell, {rows // GROUP + 1})"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        number = table.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(number[1:] != number[:-1]) + 1).tolist(), len(number)]
        links = [x for a, b in zip(cuts, cuts[1:]) for x in _cell_links(table.slice(a, b - a), threshold)]
        return pa.table({k: pa.array([x[i] for x in links], pa.int64()) for i, k in enumerate("ab")})

    return checkpointed(dealt.groupBy("task").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id (smallest doc_id of the class) and class_size of each row.

    Classes are connected by links of at least the threshold between documents
    that share a band. Within a bucket of equal bands every document is first
    compared with the one that has most company in all its buckets, as the
    original of many edited copies has; this joins most of a group in as many
    comparisons as it has members. Members that are still in different classes
    are then all compared with each other. Documents without words are classes
    of their own.
    """
    signed = signatures(docs)
    keys = signed.select("node", F.explode("bands").alias("key"))
    shared = keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    first = shared.join(company, "node").groupBy("key").agg(F.max_by("node", F.struct("company", -F.col("node"))).alias("b"))
    met = checkpointed(keys.join(first, "key").where("node != b"))
    pairs = checkpointed(met.groupBy(F.col("node").alias("a"), "b").agg(F.count("*").alias("n")))
    # first the likeliest partner of each document, then the others that are still in another class
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))
    links = similar(best, signed, threshold)
    root = components(links)
    of = lambda k: root.select(F.col("node").alias(k), F.col("root").alias(f"r{k}"))
    open_pairs = (
        pairs.join(best, ["a", "b"], "left_anti")
        .join(of("a"), "a", "left").join(of("b"), "b", "left")
        .where(F.coalesce("ra", "a") != F.coalesce("rb", "b")).select("a", "b")
    )
    links = links.unionByName(similar(open_pairs, signed, threshold))
    root = components(links)
    # documents that share two bands share each of them, so single bands have all pairs
    rest = links_within(met.where("key & 1 = 1").select("key", "node"), signed, root, threshold)
    if not rest.isEmpty():
        root = components(links.unionByName(rest))
    classed = signed.select("node", "doc_id").join(root, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classed.join(classes, "root").select("doc_id", "class_id", "class_size")


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(documents(spark, folder).select("doc_id", "text"))
