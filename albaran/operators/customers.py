"""Customer and invoice analyses over the line fact: where returns come from,
how segments change from year to year, expected spend, and invoice sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators.marts import customer_activity, rfm_scores

NO_SALES = "Sin compras"
#: Days after which a purchase counts half in the expected spend.
HALF_LIFE_DAYS = 180


def return_origins(fact: DataFrame, sales: DataFrame) -> DataFrame:
    """Each returned (invoice, product, customer) with the customer's latest
    sale of that product up to then; null where there is none.

    Sales and returns are put in one order per customer and product, and each
    return takes the last sale before it: a running window instead of a range
    join.  Sales of one moment are reduced to one row first.
    """
    returns = (
        fact.where(F.col("computa_ingreso") & (F.col("naturaleza") == "devolucion") & (F.col("cliente_id") != -1))
        .groupBy("factura", "sku", "cliente_id")
        .agg(
            F.min("fecha_hora").alias("fecha_hora"),
            F.abs(F.sum("cantidad")).alias("unidades"),
            F.abs(F.sum("importe")).cast(C.MONEY).alias("importe"),
        )
        .withColumn("sale", F.lit(None).cast("struct<factura:string,fecha:date>"))
    )
    sold = (
        sales.where(F.col("fecha_hora").isNotNull())
        .groupBy("sku", "cliente_id", "fecha_hora")
        .agg(F.max(F.struct("factura", "fecha")).alias("sale"))
    )
    so_far = (
        W.partitionBy("cliente_id", "sku")
        .orderBy(F.col("fecha_hora").asc_nulls_first(), F.col("sale").isNull())
        .rowsBetween(W.unboundedPreceding, W.currentRow)
    )
    return (
        returns.unionByName(sold, allowMissingColumns=True)
        .withColumn("origin", F.last("sale", ignorenulls=True).over(so_far))
        .where(F.col("sale").isNull())
        .select(
            "factura", "sku", "cliente_id", "fecha_hora", "unidades", "importe",
            F.col("origin.factura").alias("factura_venta"),
            F.col("origin.fecha").alias("fecha_venta"),
            F.datediff(F.col("fecha_hora").cast("date"), F.col("origin.fecha")).alias("dias"),
        )
    )


def trading_years(sheets: DataFrame) -> DataFrame:
    """One row per day of each sheet's year, which ends where the next begins:
    dia, ano (position of the year), ejercicio (its sheet)."""
    order = W.orderBy("first_day", "source_sheet")  # a few sheets
    years = sheets.select(
        F.row_number().over(order).alias("ano"),
        F.col("source_sheet").alias("ejercicio"),
        "first_day",
        F.coalesce(F.date_sub(F.lead("first_day").over(order), 1), "last_day").alias("end"),
    )
    return years.where("first_day <= end").select(
        "ano", "ejercicio", F.explode(F.sequence("first_day", "end")).alias("dia")
    )


def rfm_segment_migration(sales: DataFrame, sheets: DataFrame) -> DataFrame:
    """Customers and spend by segment of the year before and of this year."""
    days = trading_years(sheets)
    dated = sales.join(F.broadcast(days.select("ano", F.col("dia").alias("fecha"))), "fecha")
    scored = rfm_scores(customer_activity(dated, ["ano"]), ["ano"]).select("ano", "cliente_id", "segmento", "monetario")
    # each customer's year serves as this year and as the year before the next
    year = F.struct("segmento", "monetario")
    both = (
        scored.select("ano", "cliente_id", year.alias("now"), F.lit(None).alias("before"))
        .unionByName(scored.select((F.col("ano") + 1).alias("ano"), "cliente_id", F.lit(None).alias("now"), year.alias("before")))
        .groupBy("ano", "cliente_id")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    names = days.select("ano", "ejercicio").distinct().where("ano > 1")
    spend = lambda side: F.coalesce(F.sum(f"{side}.monetario"), F.lit(0)).cast(C.MONEY)
    return (
        both.join(F.broadcast(names), "ano")
        .groupBy(
            "ejercicio",
            F.coalesce("before.segmento", F.lit(NO_SALES)).alias("segmento_anterior"),
            F.coalesce("now.segmento", F.lit(NO_SALES)).alias("segmento_actual"),
        )
        .agg(F.count("*").alias("clientes"), spend("before").alias("gasto_anterior"), spend("now").alias("gasto_actual"))
    )


def customer_value_forecast(sales: DataFrame, days: int = 90) -> DataFrame:
    """Expected spend of each customer in the next ``days`` days, and the same
    forecast made ``days`` days ago beside what the customer then spent.

    A customer's daily rate is its past spend with weights that halve every
    ``HALF_LIFE_DAYS`` days, so recent and regular buyers come first.
    """
    dated = sales.where(F.col("fecha").isNotNull())
    today = dated.agg(F.max("fecha")).scalar()
    daily = dated.groupBy("cliente_id", "fecha").agg(F.sum("importe").alias("importe")).withColumn(
        "age", F.datediff(today, "fecha")
    )
    fade = float(2 ** (-1 / HALF_LIFE_DAYS))

    def forecast(age):
        known = F.when(age >= 0, F.col("importe").cast("double") * F.pow(F.lit(fade), age))
        return F.greatest(F.sum(known) * F.lit(days * (1 - fade)), F.when(F.count(known) > 0, F.lit(0.0)))

    late = F.when(F.col("age") < days, F.col("importe"))
    return daily.groupBy("cliente_id").agg(
        forecast(F.col("age")).alias("gasto_previsto"),
        forecast(F.col("age") - days).alias("prueba_prevista"),
        F.coalesce(F.sum(late), F.lit(0)).cast(C.MONEY).alias("prueba_real"),
    )


def invoice_size_profile(fact: DataFrame) -> DataFrame:
    """How many invoices have so many lines or products, and how many lines so
    many units, with amounts and cumulative shares."""
    lines = fact.where(
        F.col("computa_ingreso") & (F.col("naturaleza") == "venta") & (F.col("tipo_linea") == "producto")
    )
    # one row per invoice and product, so that distinct products are a count
    invoices = (
        lines.groupBy("factura", "sku").agg(F.count("*").alias("n"), F.sum("importe").alias("importe"))
        .groupBy("factura").agg(F.sum("n").alias("n"), F.count("*").alias("skus"), F.sum("importe").alias("importe"))
    )
    by_invoice = invoices.select(
        F.explode(F.create_map(F.lit("lineas_por_factura"), "n", F.lit("productos_por_factura"), "skus"))
        .alias("medida", "valor"),
        "importe",
    )
    by_line = lines.select(F.lit("unidades_por_linea").alias("medida"), F.col("cantidad").alias("valor"), "importe")
    sizes = by_invoice.unionByName(by_line).groupBy("medida", "valor").agg(
        F.count("*").alias("casos"), F.sum("importe").cast(C.MONEY).alias("importe")
    )
    # a row per occurring size: far fewer than invoices
    up_to = W.partitionBy("medida").orderBy("valor").rowsBetween(W.unboundedPreceding, W.currentRow)
    share = C.exact_ratio(F.sum("casos").over(up_to), F.sum("casos").over(W.partitionBy("medida")), None, factor=100)
    return sizes.select("medida", "valor", "casos", "importe", share.alias("pct_acumulado"))
