"""Orders entered twice under different invoice numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators.products import product_sales
from albaran.session import checkpointed, stored

#: Invoices with fewer products are too alike by chance.
MIN_PRODUCTS = 3
#: Days that two entries of one order may lie apart.
MAX_DAYS = 7
#: Days of a period by which invoices meet; most find all partners in their own.
PERIOD = 2 * MAX_DAYS


def _similar(common: Column, either: Column) -> Column:
    """At least four fifths, in whole numbers."""
    return 5 * common >= 4 * either


def _described(lines: DataFrame) -> DataFrame:
    """One row per invoice: products (rarest first), known customers, first day, amount.

    The lines of an invoice mostly lie side by side, so each task sends a row per
    invoice with the set of its products, not the lines. How often each product is
    sold is stored first: its size then tells Spark whether to send it to the lines.
    """
    spread = stored(lines.groupBy("sku").agg(F.count("*").alias("ventas")), "products")
    return (
        lines.join(spread, "sku")
        .groupBy("factura")
        .agg(
            F.array_sort(F.collect_set(F.struct("ventas", "sku"))).getField("sku").alias("skus"),
            F.collect_set(F.when(F.col("cliente_id") != -1, F.col("cliente_id"))).alias("clientes"),
            F.min("fecha").alias("dia"),
            F.sum("importe").cast(C.MONEY).alias("importe"),
        )
        .where((F.size("skus") >= MIN_PRODUCTS) & F.col("dia").isNotNull())
    )


def _rare_pairs(skus: Column) -> Column:
    """Hashes of the pairs among an invoice's rarest products, at least one of
    which every invoice that is similar enough has too.

    Similar invoices share four fifths of the products of each, so at most a
    fifth of an invoice's products is missing from the other. Of the first
    fifth plus two, in an order common to all invoices, two are then shared, and
    the other invoice has them among its own first ones.
    """
    first = F.slice(skus, F.lit(1), F.floor(F.size(skus) / 5).cast("int") + 2)
    return F.flatten(
        F.transform(first, lambda a, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda b: F.xxhash64(a, b)))
    )


def double_entered_invoices(fact: DataFrame) -> DataFrame:
    """Pairs of invoices that are probably one order: four fifths of their
    products in common, a week apart at most, and no two different customers.

    Candidates share two rare products, a period of days, and the customer where
    both have one; every pair that meets the conditions is among them. They meet
    by one hash of all three, and each pair is then compared in full.
    """
    invoices = checkpointed(_described(product_sales(fact)))
    period = lambda day: F.floor(F.unix_date(day) / PERIOD)
    keys = invoices.select("factura", "dia", "clientes", F.size("skus").alias("n"), F.explode(_rare_pairs(F.col("skus"))).alias("pair"))
    # invoices of a customer meet under its number; those without one meet all
    # others under a sign for which side of the pair is anonymous
    customers = F.transform("clientes", lambda c: c.cast("string"))
    anonymous = F.size("clientes") == 0

    def meets(named: str, *without: str) -> Column:
        also = F.concat(customers, F.array(F.lit(named)))
        return F.explode(F.when(anonymous, F.array(*map(F.lit, without))).otherwise(also)).alias("who")

    def met(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            F.xxhash64("pair", "period", "who").alias("key"), *[F.col(c).alias(f"{c}_{name}") for c in ("factura", "dia", "n")]
        )

    earlier = keys.select("*", period("dia").alias("period"), meets("later anonymous", "earlier anonymous"))
    periods = F.array_distinct(F.array(period("dia"), period(F.date_sub("dia", MAX_DAYS))))
    later = keys.select("*", F.explode(periods).alias("period")).select(
        "*", meets("earlier anonymous", "earlier anonymous", "later anonymous")
    )
    candidates = (
        met(earlier, "a").join(met(later, "b"), "key")
        .where((F.struct("dia_a", "factura_a") < F.struct("dia_b", "factura_b")) & (F.datediff("dia_b", "dia_a") <= MAX_DAYS))
        .where(_similar(F.least("n_a", "n_b"), F.greatest("n_a", "n_b")))
        .select(F.least("factura_a", "factura_b").alias("factura_a"), F.greatest("factura_a", "factura_b").alias("factura_b"))
        .distinct()
    )
    side = lambda name: invoices.select(F.col("factura").alias(f"factura_{name}"), F.struct("skus", "clientes", "dia", "importe").alias(name))
    same_customer = (F.size("a.clientes") == 0) | (F.size("b.clientes") == 0) | F.arrays_overlap("a.clientes", "b.clientes")
    common = F.size(F.array_intersect("a.skus", "b.skus"))
    return (
        candidates.join(side("a"), "factura_a").join(side("b"), "factura_b")
        .withColumn("comunes", common.cast("long"))
        .withColumn("either", F.size("a.skus") + F.size("b.skus") - F.col("comunes"))
        .where(_similar(F.col("comunes"), F.col("either")) & same_customer & (F.abs(F.datediff("a.dia", "b.dia")) <= MAX_DAYS))
        .select(
            "factura_a", "factura_b", "comunes", (F.col("comunes") / F.col("either")).alias("similitud"),
            F.abs(F.datediff("a.dia", "b.dia")).alias("dias"), F.least("a.importe", "b.importe").alias("importe"),
        )
    )
