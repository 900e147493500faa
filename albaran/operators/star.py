"""Star schema: calendar, customer, product and country dimensions and the line
and invoice facts, all derived from the staging lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from albaran.functions import columns as C


def calendar_dimension(staging: DataFrame) -> DataFrame:
    """Every day from the first to the last dated line, with or without sales.

    The span is found by one global aggregate (partially combined per task);
    the day list it expands to is bounded by the number of days covered.
    """
    span = staging.agg(F.min("fecha").alias("d0"), F.max("fecha").alias("d1"))
    days = span.where(F.col("d0").isNotNull()).select(
        F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("fecha")
    )
    dow = C.day_of_week(F.col("fecha"))
    return days.select(
        "fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        F.quarter("fecha").alias("trimestre"),
        C.month_start(F.col("fecha")).alias("inicio_mes"),
        C.year_month(F.col("fecha")).alias("anio_mes"),
        dow.alias("dia_semana"),
        C.day_name(dow).alias("nombre_dia"),
        C.month_name(F.month("fecha")).alias("nombre_mes"),
        dow.isin(0, 6).alias("es_fin_semana"),
        F.month("fecha").between(9, 12).alias("es_temporada_alta"),
    )


CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("cliente_id", T.LongType()),
        T.StructField("pais", T.StringType()),
        T.StructField("primera_compra", T.DateType()),
        T.StructField("ultima_compra", T.DateType()),
        T.StructField("dias_de_vida", T.IntegerType()),
        T.StructField("identificado", T.BooleanType()),
    ]
)


def customer_dimension(staging: DataFrame) -> DataFrame:
    """One row per identified customer plus the unknown-customer sentinel (-1).

    Main country: where the customer's net amount (all lines, returns and
    adjustments included) is largest.  Aggregated first by (customer, country)
    so that a customer with a large share of lines collapses map-side.
    """
    per_country = (
        staging.where(F.col("cliente_id").isNotNull())
        .groupBy(F.col("cliente_id").cast("bigint").alias("cliente_id"), "pais")
        .agg(
            F.sum("importe").alias("importe_pais"),
            F.min("fecha").alias("primera"),
            F.max("fecha").alias("ultima"),
        )
    )
    customers = per_country.groupBy("cliente_id").agg(
        F.max(F.struct("importe_pais", "pais")).alias("top"),
        F.min("primera").alias("primera_compra"),
        F.max("ultima").alias("ultima_compra"),
    )
    known = customers.select(
        "cliente_id",
        F.col("top.pais").alias("pais"),
        "primera_compra",
        "ultima_compra",
        F.datediff("ultima_compra", "primera_compra").alias("dias_de_vida"),
        F.lit(True).alias("identificado"),
    )
    sentinel = staging.sparkSession.createDataFrame(
        [(-1, "Desconocido", None, None, None, False)], CUSTOMER_SCHEMA
    )
    return known.unionByName(sentinel)


def _exact_median(value: str) -> F.Column:
    """Exact median of a column: mean of the lower and upper middle values.

    ``percentile_disc`` returns stored values, so the mean of the two middle
    prices is computed on decimals and rounds half away from zero.
    """
    lower = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")
    upper = -F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY -{value})")
    return (lower.cast(C.PRICE) + upper.cast(C.PRICE)) / 2


def product_dimension(staging: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """One row per stock code with name, line type, exact median valid price and
    first and last sale dates.

    ``names`` (StockCode, descripcion): for lines that carry no name yet; it is then
    looked up once per product instead of once per line.

    The median keeps a count per distinct price of each code (not the lines),
    and is combined across tasks, so popular codes stay cheap.
    """
    valid_price = F.when(F.col("precio_valido"), F.col("precio_unitario"))
    sale_day = F.when(F.col("naturaleza") == "venta", F.col("fecha"))
    name = F.min("descripcion") if names is None else F.lit(None).cast("string")
    products = (
        staging.withColumn("_p", valid_price)
        .groupBy("sku")
        .agg(
            name.alias("descripcion"),
            F.min("tipo_linea").alias("tipo_linea"),
            F.round(_exact_median("_p"), 2).cast("decimal(10,2)").alias("precio_mediano"),
            F.min(sale_day).alias("primera_venta"),
            F.max(sale_day).alias("ultima_venta"),
        )
    )
    if names is None:
        return products
    named = products.drop("descripcion").join(names.withColumnRenamed("StockCode", "sku"), "sku", "left")
    return named.withColumn("descripcion", F.coalesce("descripcion", F.lit(C.NO_NAME))).select(products.columns)


def country_dimension(staging: DataFrame, country_regions: DataFrame) -> DataFrame:
    """One row per country seen in the lines with its region and home flag.

    The region lookup is a fixed list of countries, broadcast to the tasks.
    """
    regions = country_regions.select("pais", "region")
    return (
        staging.select("pais")
        .distinct()
        .join(F.broadcast(regions), "pais", "left")
        .select(
            "pais",
            F.coalesce("region", F.lit(C.UNCLASSIFIED_REGION)).alias("region"),
            (F.col("pais") == C.HOME_MARKET).alias("es_mercado_local"),
        )
    )


LINE_FACT_COLUMNS = [
    "factura", "sku", "cliente_id", "fecha", "fecha_hora", "hora", "pais", "cantidad",
    "precio_unitario", "importe", "tipo_linea", "naturaleza", "precio_valido", "computa_ingreso",
]


def line_fact(labelled: DataFrame) -> DataFrame:
    """Every staged line with the customer sentinel, hour and revenue flag.

    Takes the labelled lines (the canonical name is not carried by the fact),
    so no name lookup is needed to build it.
    """
    return labelled.select(
        "factura",
        "sku",
        F.coalesce(F.col("cliente_id").cast("bigint"), F.lit(-1).cast("bigint")).alias("cliente_id"),
        "fecha",
        "fecha_hora",
        F.hour("fecha_hora").alias("hora"),
        "pais",
        "cantidad",
        "precio_unitario",
        "importe",
        "tipo_linea",
        "naturaleza",
        "precio_valido",
        (F.col("tipo_linea").isin("producto", "envio") & F.col("precio_valido")).alias("computa_ingreso"),
    )


#: What tells the slices of an invoice apart: everything that the analyses by
#: day, customer and country select or count by.
SLICE_KEYS = [
    "factura", "cliente_id", "fecha", "hora", "pais", "tipo_linea", "naturaleza", "precio_valido", "computa_ingreso",
]


def invoice_slices(fact: DataFrame) -> DataFrame:
    """The line fact with the lines of an invoice that differ in product and price
    only summed into one.

    An invoice of any length becomes a row or two, with the columns of a line.
    Sums, and distinct invoices, customers, days and countries, are those of the
    lines; distinct products and numbers of lines are not.
    """
    return fact.groupBy(*SLICE_KEYS).agg(
        F.sum("cantidad").alias("cantidad"), F.sum("importe").cast(C.MONEY).alias("importe")
    )


def invoice_header_fact(fact: DataFrame) -> DataFrame:
    """One row per invoice: first date, line and product counts, revenue units
    and amount, and whether it holds a return line.

    The lines of an invoice mostly lie side by side, so each task sends a row per
    invoice with the set of its products, not the lines.
    """
    revenue = F.col("computa_ingreso")
    return fact.groupBy("factura").agg(
        F.min("cliente_id").alias("cliente_id"),
        F.min("fecha").alias("fecha"),
        F.min("fecha_hora").alias("fecha_hora"),
        F.min("pais").alias("pais"),
        F.count(F.lit(1)).cast("int").alias("lineas"),
        F.size(F.collect_set("sku")).cast("int").alias("skus_distintos"),
        F.sum(F.when(revenue, F.col("cantidad"))).alias("unidades"),
        F.sum(F.when(revenue, F.col("importe"))).cast(C.MONEY).alias("importe"),
        F.bool_or(F.col("naturaleza") == "devolucion").alias("es_devolucion"),
    ).select(
        "factura", "cliente_id", "fecha", "fecha_hora", "pais", "lineas", "skus_distintos",
        "unidades", "importe", "es_devolucion",
    )


def identified_sales(fact: DataFrame) -> DataFrame:
    """Revenue sale lines of identified customers."""
    return fact.where(
        F.col("computa_ingreso") & (F.col("cliente_id") != -1) & (F.col("naturaleza") == "venta")
    )
