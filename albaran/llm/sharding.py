"""Sharding: a contiguous partition of ordered text groups with the smallest
possible largest shard.

Equal texts form one group and stay in one shard.  Groups are ordered by a hash
of their text; neighbouring hashes share a cell, the unit that is never cut.
The cell sizes, at most ``CELLS`` numbers whatever the input, are all the
planner sees: it binary-searches the smallest capacity for which a greedy pass
needs no more than the wanted shards, and cuts there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from albaran.llm.text import documents, filled

#: Cells of the hash order. A cell holds 1/131072 of all texts on average, so a
#: shard of a fortieth is planned to 0.03 % of its size.
CELL_BITS = 17
CELLS = 1 << CELL_BITS
#: A cell with more rows than this share of all rows numbers them in parts.
PARTS = 4096


def smallest_capacity(sizes: np.ndarray, shards: int) -> tuple[int, np.ndarray]:
    """Smallest capacity that lets ``shards`` contiguous runs hold ``sizes``,
    and the shard of each item when the runs are cut within it.

    No sizes at all: capacity 0 and no shards.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    if not len(ends):
        return 0, np.empty(0, np.int32)

    def cuts(capacity: int) -> list[int]:
        found, at = [], 0
        while at < len(ends) and len(found) <= shards:
            at = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + capacity, side="right"))
            found.append(at)
        return found if at == len(ends) and len(found) <= shards else []

    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts(middle) else (middle + 1, high)

    # Each cut may lie anywhere between the first place that leaves a feasible
    # rest and the last that the capacity allows; take the one nearest to an
    # even share of what is left.
    starts, least = np.concatenate([[0], ends]), [len(ends)]
    for _ in range(shards - 1):
        least.append(int(np.searchsorted(starts, starts[least[-1]] - low, side="left")))
    found = [0]
    for left, first in zip(range(shards, 1, -1), least[:0:-1]):
        done = starts[found[-1]]
        last = int(np.searchsorted(starts, done + low, side="right")) - 1
        goal = done + (starts[-1] - done) / left
        at = int(np.searchsorted(starts, goal))
        at = at - 1 if at and goal - starts[at - 1] < starts[min(at, len(ends))] - goal else at
        found.append(max(found[-1], min(max(at, first), last)))
    return low, (np.searchsorted(found, np.arange(len(ends)), side="right") - 1).astype(np.int32)


def assign_shards(docs: DataFrame, shards: int, carry: list[str]) -> DataFrame:
    """``row`` (the columns to carry), ``size``, ``shard`` and ``slot`` of each row.

    Size: UTF-8 bytes of the text (null: none) plus 16 for its header.  Slots
    number the rows of a shard from 0 without gaps.  Repeated rows each get a
    slot of their own; null text counts as empty.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64(filled("text"))
    rows = docs.select(
        F.struct(*carry).alias("row"),
        (F.octet_length(filled("text")) + 16).cast("long").alias("size"),
        F.shiftrightunsigned(text_hash, 64 - CELL_BITS).cast("int").alias("cell"),
        F.xxhash64("doc_id").alias("spread"),
    )
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("cell").toPandas()
    _, shard = smallest_capacity(cells["size"].to_numpy(np.int64), shards)

    # rows of a cell are numbered in parts, so that a text with a third of all rows is no single task's work
    n = cells["n"].to_numpy(np.int64)
    parts = np.maximum(1, -(-n * PARTS // max(1, int(n.sum()))))
    parts[n < 1000] = 1
    plan = spark.createDataFrame(
        [(int(c), int(s), int(p)) for c, s, p in zip(cells["cell"], shard, parts)], "cell int, shard int, parts int"
    )
    # the plan has a row per cell at most: 131,072 rows of 12 bytes
    placed = rows.join(F.broadcast(plan), "cell").withColumn("part", F.expr("int(pmod(spread, parts))"))
    counts = placed.groupBy("shard", "cell", "part").agg(F.count("*").alias("n")).toPandas()
    counts = counts.sort_values(["shard", "cell", "part"], ignore_index=True)
    before = counts["n"].cumsum() - counts["n"]
    counts["start"] = before - before.groupby(counts["shard"]).transform("min")
    starts = spark.createDataFrame(
        [(int(c), int(p), int(s)) for c, p, s in zip(counts["cell"], counts["part"], counts["start"])],
        "cell int, part int, start long",
    )
    numbered = placed.withColumn(
        "slot", F.expr("row_number() over (partition by cell, part order by spread) - 1")
    )
    # likewise: a row per cell and part, at most CELLS + 2 * PARTS
    return numbered.join(F.broadcast(starts), ["cell", "part"]).select(
        "row", "size", "shard", (F.col("start") + F.col("slot")).alias("slot")
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents in ``shards`` shards of near-equal bytes, equal texts together."""
    docs = documents(spark, folder)
    docs = docs.select("doc_id", "text", F.crc32(filled("text").cast("binary")).alias("text_crc32"))
    return assign_shards(docs, shards, carry=["doc_id", "text_crc32"]).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
