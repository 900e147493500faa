"""Market basket: co-occurrence of frequent products in the same invoice.

Pairs are counted without listing them per invoice.  The ``top_k`` most
frequent products get an index 0..k-1; the invoices are hash-partitioned and
each task turns its invoices into a 0/1 matrix X (invoices x k) and adds up
``X^T X``, the k x k matrix of co-occurrence counts, in chunks.  Spark then sums
the per-task matrices by (i, j).  The work per invoice is a dense product of at
most k columns, the shuffle carries at most k x k counts per task, and no step
emits all pairs of an invoice as rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from albaran.functions import columns as C
from albaran.session import checkpointed, shuffle_partitions

#: Invoices turned into one dense block at a time inside a task.
CHUNK_INVOICES = 65536

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("juntas", T.LongType()),
    ]
)


def baskets(fact: DataFrame) -> DataFrame:
    """Distinct (invoice, product) pairs of revenue product sale lines."""
    return (
        fact.where(
            F.col("computa_ingreso") & (F.col("naturaleza") == "venta") & (F.col("tipo_linea") == "producto")
        )
        .select("factura", "sku")
        .distinct()
    )


def _cooccurrence_counts(k: int):
    def per_partition(batches):
        acc = np.zeros((k, k), dtype=np.int64)
        pending = []
        pending_rows = 0

        def flush(frames):
            nonlocal acc
            if not frames:
                return
            pdf = pd.concat(frames, ignore_index=True)
            codes, _ = pd.factorize(pdf["factura"], sort=False)
            n = int(codes.max()) + 1 if len(codes) else 0
            if n == 0:
                return
            x = np.zeros((n, k), dtype=np.float32)
            x[codes, pdf["idx"].to_numpy(dtype=np.int64)] = 1.0
            acc += np.rint(x.T @ x).astype(np.int64)

        for pdf in batches:
            if pdf.empty:
                continue
            pending.append(pdf)
            pending_rows += len(pdf)
            if pending_rows >= CHUNK_INVOICES:
                # Invoices are contiguous after the local sort, so a chunk may
                # only end where an invoice ends.
                merged = pd.concat(pending, ignore_index=True)
                last = merged["factura"].iloc[-1]
                tail_mask = merged["factura"] == last
                flush([merged[~tail_mask]])
                pending = [merged[tail_mask]]
                pending_rows = int(tail_mask.sum())
        flush(pending)
        ii, jj = np.nonzero(np.triu(acc, 1))
        if len(ii):
            yield pd.DataFrame(
                {"i": ii.astype(np.int32), "j": jj.astype(np.int32), "juntas": acc[ii, jj].astype(np.int64)}
            )

    return per_partition


def market_basket(
    fact: DataFrame, products: DataFrame, top_k: int = 150, min_juntas: int = 30
) -> DataFrame:
    """Pairs of frequent products (sku_a < sku_b) bought together in at least
    ``min_juntas`` invoices, with support, confidence and lift."""
    spark = fact.sparkSession
    # Dealt by invoice and written once: the counts of invoices and products and
    # the pairs all read this copy, whose partitions hold whole invoices.
    lines = fact.select("factura", "sku", "computa_ingreso", "naturaleza", "tipo_linea")
    b = checkpointed(baskets(lines.repartition(shuffle_partitions(spark), "factura")).sortWithinPartitions("factura"))
    n_baskets = b.agg(F.count_distinct("factura").alias("n_cestas"))
    appearances = b.groupBy("sku").agg(F.count(F.lit(1)).alias("apariciones"))
    # top-k by appearances, ties to the smaller code; k rows at most.
    frequent = (
        appearances.orderBy(F.col("apariciones").desc(), F.col("sku"))
        .limit(top_k)
        .withColumn("idx", F.row_number().over(W.orderBy("sku")) - 1)
    )
    frequent = frequent.select("sku", "apariciones", F.col("idx").cast("int").alias("idx"))

    members = (
        b.join(F.broadcast(frequent.select("sku", "idx")), "sku", "inner")
        .select("factura", "idx")
        .sortWithinPartitions("factura")
    )
    pair_counts = (
        members.mapInPandas(_cooccurrence_counts(top_k), _PAIR_SCHEMA)
        .groupBy("i", "j")
        .agg(F.sum("juntas").alias("juntas"))
        .where(F.col("juntas") >= min_juntas)
    )
    fa = frequent.select(F.col("idx").alias("i"), F.col("sku").alias("sku_a"), F.col("apariciones").alias("ap_a"))
    fb = frequent.select(F.col("idx").alias("j"), F.col("sku").alias("sku_b"), F.col("apariciones").alias("ap_b"))
    names_a = products.select(F.col("sku").alias("sku_a"), F.col("descripcion").alias("producto_a"))
    names_b = products.select(F.col("sku").alias("sku_b"), F.col("descripcion").alias("producto_b"))
    pairs = (
        pair_counts.join(F.broadcast(fa), "i")
        .join(F.broadcast(fb), "j")
        .withColumn("n_cestas", n_baskets.scalar())
        .join(names_a, "sku_a", "left")
        .join(names_b, "sku_b", "left")
    )
    support = C.exact_ratio(F.col("juntas"), F.col("n_cestas"), 3, factor=100)
    confidence = C.exact_ratio(F.col("juntas"), F.col("ap_a"), 1, factor=100)
    # lift = juntas * n / (ap_a * ap_b), exact on decimals.
    lift = C.exact_ratio(
        F.col("juntas").cast("decimal(20,0)") * F.col("n_cestas").cast("decimal(20,0)"),
        F.col("ap_a").cast("decimal(20,0)") * F.col("ap_b").cast("decimal(20,0)"),
        2,
    )
    return pairs.select(
        "sku_a",
        "producto_a",
        "sku_b",
        "producto_b",
        "juntas",
        support.alias("soporte_pct"),
        confidence.alias("confianza_pct"),
        lift.alias("lift"),
    )
