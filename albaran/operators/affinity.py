"""Affinities among all products: what sells together, which products form a
family, and what to suggest to a customer.

Products are numbered from the rarest to the most frequent, and a pair belongs to
the rarer of its two.  A task turns some thousand invoices into one list per
product: the numbers of the products sold with it.  These lists, not pairs, are
dealt by product and counted there, so neither a frequent pair nor a frequent
product gathers in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators.basket import baskets
from albaran.operators.ranking import rank_rows
from albaran.session import checkpointed, stored

#: (invoice, product) rows that a task turns into pairs at a time.
CHUNK_ROWS = 65536
#: Pairs that a task holds before it sends them on.
HELD_PAIRS = 4_000_000
#: Links of each product that are looked at for every customer who bought it.
FIRST_LINKS = 5


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by invoice, joined so that no invoice is cut."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= CHUNK_ROWS:
            rows = pd.concat(held, ignore_index=True)
            last = rows["factura"] == rows["factura"].iloc[-1]
            yield rows[~last]
            held, size = [rows[last]], int(last.sum())
    if held:
        yield pd.concat(held, ignore_index=True)


def _partners_of_chunk(rows: pd.DataFrame) -> Iterator[pa.RecordBatch]:
    """For each product, the more frequent ones on its invoices, once per invoice."""
    invoices, codes = pd.factorize(rows["factura"])[0], rows["code"].to_numpy()
    order = np.lexsort((codes, invoices))
    codes, invoices = codes[order], invoices[order]

    def listed(found):
        rarer, other = np.concatenate(found, axis=1)
        order = np.lexsort((other, rarer))
        product, starts = np.unique(rarer[order], return_index=True)
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        partners = pa.ListArray.from_arrays(offsets, pa.array(other[order], pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(product, pa.int32()), partners], ["a", "partners"])

    # the pairs at distance d are the sorted products against themselves shifted by d
    found, held, at, step = [], 0, np.arange(len(codes)), 1
    while True:
        at = at[at + step < len(codes)]
        at = at[invoices[at] == invoices[at + step]]
        if not len(at):
            break
        found.append(np.stack([codes[at], codes[at + step]]))
        held += len(at)
        step += 1
        if held >= HELD_PAIRS:
            yield listed(found)
            found, held = [], 0
    if found:
        yield listed(found)


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(batch.to_pandas() for batch in batches):
        if len(rows):
            yield from _partners_of_chunk(rows)


def _count_partners(min_juntas: int):
    """Count the partners of each product; its lists follow one another."""

    def pairs(product, counts):
        often = np.flatnonzero(counts >= min_juntas)
        columns = [np.full(len(often), product, np.int32), often.astype(np.int32), counts[often]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "juntas"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, counts = None, np.zeros(0, np.int64)
        for batch in batches:
            products, lists = batch.column(0).to_numpy(), batch.column(1)
            starts = np.flatnonzero(np.diff(products, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(products))):
                if products[start] != product:
                    if product is not None:
                        yield pairs(product, counts)
                    product, counts = products[start], np.zeros(0, np.int64)
                found = np.bincount(lists.slice(start, end - start).flatten().to_numpy())
                if len(found) > len(counts):
                    found, counts = counts, found
                counts[: len(found)] += found
        if product is not None:
            yield pairs(product, counts)

    return count


def product_pairs(fact: DataFrame, min_juntas: int = 30) -> DataFrame:
    """Pairs sku_a < sku_b of all products sold together in at least
    ``min_juntas`` invoices, with their lift (2 decimals).

    A pair cannot be more frequent than its rarer product, so products on
    fewer invoices are left out before pairs are counted.
    """
    lines = stored(baskets(fact), "baskets")
    often = lines.groupBy("sku").agg(F.count("*").alias("n")).where(F.col("n") >= min_juntas)
    seen = checkpointed(
        rank_rows(often, [("n", False), ("sku", False)], position="code", size="all").select("sku", "n", F.col("code").cast("int"))
    )
    pairs = (
        lines.join(seen.select("sku", "code"), "sku").select("factura", "code")
        .repartition("factura")
        .sortWithinPartitions("factura")
        .mapInArrow(_partners, "a int, partners array<int>")
        .repartition("a")
        .sortWithinPartitions("a")
        .mapInArrow(_count_partners(min_juntas), "a int, b int, juntas long")
    )
    invoices = lines.agg(F.count_distinct("factura").cast("decimal(20,0)")).scalar()
    lift = C.exact_ratio(
        F.col("juntas").cast("decimal(18,0)") * invoices,
        F.col("n_a").cast("decimal(18,0)") * F.col("n_b").cast("decimal(18,0)"),
        2,
    )
    named = lambda code, sku, n: seen.select(F.col("code").alias(code), F.col("sku").alias(sku), F.col("n").alias(n))
    return (
        pairs.join(named("a", "sku_1", "n_a"), "a").join(named("b", "sku_2", "n_b"), "b")
        .select(F.least("sku_1", "sku_2").alias("sku_a"), F.greatest("sku_1", "sku_2").alias("sku_b"), "juntas", lift.alias("lift"))
    )


def connected(pairs: DataFrame) -> DataFrame:
    """(sku, familia): the first sku that a chain of (sku_a, sku_b) pairs reaches.

    Each round gives a product the smallest name among its neighbours' and then
    follows that name one step further, so long chains shorten quickly.
    """
    edges = checkpointed(
        pairs.select(F.col("sku_a").alias("sku"), F.col("sku_b").alias("other"))
        .union(pairs.select("sku_b", "sku_a"))
    )
    names = checkpointed(edges.groupBy("sku").agg(F.least("sku", F.min("other")).alias("familia")))
    while True:
        near = (
            edges.join(names.select(F.col("sku").alias("other"), "familia"), "other")
            .groupBy("sku").agg(F.min("familia").alias("near"))
        )
        step = names.join(near, "sku").select("sku", "familia", F.least("familia", "near").alias("next"))
        further = names.select(F.col("sku").alias("next"), F.col("familia").alias("further"))
        moved = checkpointed(
            step.join(further, "next").select("sku", "familia", F.least("next", "further").alias("next"))
        )
        names = moved.select("sku", F.col("next").alias("familia"))
        if moved.where("next != familia").isEmpty():
            return names


def product_families(fact: DataFrame, products: DataFrame, min_juntas: int = 30, min_lift: float = 10) -> DataFrame:
    """Products joined by chains of strong affinities, with the size of their
    family and the invoices that hold at least two of its products."""
    members = connected(product_pairs(fact, min_juntas).where(F.col("lift") >= min_lift))
    invoices = (
        baskets(fact).join(members, "sku").groupBy("familia", "factura").agg(F.count("*").alias("n"))
        .where("n > 1").groupBy("familia").agg(F.count("*").alias("facturas"))
    )
    sizes = members.groupBy("familia").agg(F.count("*").alias("productos"))
    return (
        members.join(sizes, "familia").join(invoices, "familia")
        .join(products.select("sku", "descripcion"), "sku", "left")
        .select("sku", "descripcion", "familia", "productos", "facturas")
    )


def customer_recommendations(
    fact: DataFrame, sales: DataFrame, products: DataFrame, min_juntas: int = 30, k: int = 5
) -> DataFrame:
    """For each identified customer, the ``k`` products it has never bought with
    the highest lift towards something it has bought.

    First only the ``FIRST_LINKS`` best links of each product bought are looked at.
    The lift of the last product found is then a limit: only products whose next
    link reaches it can still change the result, and their links are read down
    to that limit.
    """
    pairs = product_pairs(fact, min_juntas).select("sku_a", "sku_b", "lift")
    both_ways = pairs.union(pairs.select("sku_b", "sku_a", "lift")).toDF("por_sku", "sku", "lift")
    # a product has at most as many links as there are products
    links = checkpointed(
        both_ways.groupBy("por_sku").agg(
            F.sort_array(F.collect_list(F.struct((-F.col("lift")).alias("minus"), "sku"))).alias("links")
        )
    )
    bought = stored(
        sales.where(F.col("tipo_linea") == "producto").select("cliente_id", F.col("sku").alias("por_sku")).distinct(),
        "bought",
    )
    # Each product links to itself before all others, which marks it as bought.
    itself = F.array(F.struct(F.lit(float("-inf")).alias("minus"), F.col("por_sku").alias("sku")))
    first = links.select("por_sku", F.concat(itself, F.slice("links", 1, FIRST_LINKS)).alias("first"))
    order = W.partitionBy("cliente_id").orderBy("best.minus", "sku")

    def best_k(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("cliente_id", "sku").agg(F.min(F.struct("minus", "por_sku")).alias("best"))
        unknown = best.where(F.col("best.minus") > float("-inf"))
        return unknown.withColumn("posicion", F.row_number().over(order)).where(F.col("posicion") <= k)

    # one short list per product of the catalogue, so that customers stay where they are
    near = checkpointed(
        best_k(
            bought.repartition("cliente_id").join(F.broadcast(first), "por_sku")
            .select("cliente_id", "por_sku", F.inline("first"))
        )
    )
    limits = near.where(F.col("posicion") == k).select("cliente_id", F.col("best.minus").alias("limit"))
    following = links.where(F.size("links") > FIRST_LINKS).select(
        "por_sku", F.col("links")[FIRST_LINKS]["minus"].alias("next")
    )
    far = (
        bought.join(F.broadcast(following), "por_sku").join(limits, "cliente_id", "left")
        .withColumn("limit", F.coalesce("limit", F.lit(float("inf"))))
        .where(F.col("next") <= F.col("limit"))
        .join(links, "por_sku")
        .select("cliente_id", "por_sku", F.inline(F.filter("links", lambda link: link["minus"] <= F.col("limit"))))
        .join(bought.select("cliente_id", F.col("por_sku").alias("sku")), ["cliente_id", "sku"], "left_anti")
    )
    found = near.select("cliente_id", "sku", "best.minus", "best.por_sku")
    return (
        best_k(found.unionByName(far))
        .join(products.select("sku", "descripcion"), "sku", "left")
        .select(
            "cliente_id", "posicion", "sku", "descripcion", F.col("best.por_sku").alias("por_sku"),
            (-F.col("best.minus")).alias("lift"),
        )
    )
