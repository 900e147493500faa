"""Product analyses over the line fact: which first purchases bring customers
back, and why revenue changes from one trading year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.functions import columns as C


def product_sales(fact: DataFrame) -> DataFrame:
    """Sales of goods that count as revenue."""
    return fact.where(F.col("computa_ingreso") & (F.col("naturaleza") == "venta") & (F.col("tipo_linea") == "producto"))


def first_purchase_retention(sales: DataFrame, products: DataFrame, days: int = 90) -> DataFrame:
    """For each product, how many customers bought it on their first day, and
    which share of them came back within ``days`` days, beside the share among
    all other customers.

    Customers whose first day is less than ``days`` days before the last sale
    had no time to return and are left out.
    """
    dated = sales.where(F.col("fecha").isNotNull())
    last_day = dated.agg(F.max("fecha")).scalar()
    # a customer's set of days is bounded by the calendar
    visits = dated.groupBy("cliente_id").agg(F.array_sort(F.collect_set("fecha")).alias("visits"))
    customers = visits.select(
        "cliente_id",
        F.get("visits", 0).alias("fecha"),
        F.coalesce(F.datediff(F.get("visits", 1), F.get("visits", 0)) <= days, F.lit(False)).alias("back"),
    ).where(F.datediff(last_day, "fecha") >= days)
    everyone = customers.agg(F.struct(F.count("*").alias("n"), F.count_if("back").alias("back"))).scalar()
    # joined by customer and day, so that a customer with many lines is spread over its days
    first_baskets = (
        dated.where(F.col("tipo_linea") == "producto").select("cliente_id", "fecha", "sku").distinct()
        .join(customers, ["cliente_id", "fecha"])
    )
    per_sku = first_baskets.groupBy("sku").agg(F.count("*").alias("clientes"), F.count_if("back").alias("vuelven"))
    return per_sku.withColumn("all", everyone).join(products.select("sku", "descripcion"), "sku", "left").select(
        "sku", "descripcion", "clientes", "vuelven",
        C.exact_ratio(F.col("vuelven"), F.col("clientes"), None, factor=100).alias("vuelta_pct"),
        C.exact_ratio(F.col("all.back") - F.col("vuelven"), F.col("all.n") - F.col("clientes"), None, factor=100)
        .alias("vuelta_resto_pct"),
    )


def revenue_change_drivers(fact: DataFrame, sheets: DataFrame) -> DataFrame:
    """Change of each product's revenue from the year before, split into price,
    volume and assortment (products added or dropped).

    A year is the twelve months from the first day of a sheet. The price effect
    is what this year's units brought in beyond last year's mean price; the rest
    of the change is volume.
    """
    years = sheets.where(F.col("first_day").isNotNull()).select(
        F.row_number().over(W.orderBy("first_day", "source_sheet")).alias("ano"),  # a few sheets
        F.col("source_sheet").alias("ejercicio"),
        F.sequence("first_day", F.date_sub(F.add_months("first_day", 12), 1)).alias("days"),
    )
    days = years.select("ano", F.explode("days").alias("fecha"))
    # summed by day first, so that few rows meet the calendar
    daily = product_sales(fact).groupBy("fecha", "sku").agg(F.sum("cantidad").alias("units"), F.sum("importe").alias("amount"))
    sold = daily.join(F.broadcast(days), "fecha").groupBy("ano", "sku").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    # each year serves as this year and as the year before the next
    sides = sold.select(
        "sku", "units", "amount", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"), (F.col("ano") + F.col("later")).alias("ano")
    )
    total = lambda column, later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col(column))), F.lit(0))
    both = sides.groupBy("ano", "sku").agg(
        total("units", 1).alias("unidades_anterior"),
        total("units", 0).alias("unidades_actual"),
        total("amount", 1).cast(C.MONEY).alias("importe_anterior"),
        total("amount", 0).cast(C.MONEY).alias("importe_actual"),
    ).where("unidades_anterior > 0 OR unidades_actual > 0")

    whole = lambda c: c.cast("decimal(18,0)")
    before, now = whole(F.nullif("unidades_anterior", F.lit(0))), whole(F.col("unidades_actual"))
    cents = lambda column: whole(F.col(column) * 100)
    # the price effect in cents, times the units of the year before: a whole number
    scaled = cents("importe_actual") * before - cents("importe_anterior") * now
    rounded = F.call_function("div", F.abs(scaled) + F.call_function("div", before, F.lit(2)), before)
    price = (F.signum(scaled).cast("int") * rounded).cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")
    stayed = (F.col("unidades_anterior") > 0) & (F.col("unidades_actual") > 0)
    change = F.col("importe_actual") - F.col("importe_anterior")
    names = years.select("ano", "ejercicio").where("ano > 1")
    return (
        both.join(F.broadcast(names), "ano")
        .withColumn("efecto_precio", F.when(stayed, price).otherwise(0).cast(C.MONEY))
        .withColumn("efecto_volumen", F.when(stayed, change - F.col("efecto_precio")).otherwise(0).cast(C.MONEY))
        .withColumn("efecto_surtido", F.when(stayed, 0).otherwise(change).cast(C.MONEY))
        .drop("ano")
        .select(
            "ejercicio", "sku", "unidades_anterior", "unidades_actual", "importe_anterior", "importe_actual",
            "efecto_precio", "efecto_volumen", "efecto_surtido",
        )
    )
