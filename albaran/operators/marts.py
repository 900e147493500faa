"""Published marts: global, batch-built summaries of the line fact.

Each function takes star-schema DataFrames and returns the mart.  Revenue means
``computa_ingreso`` sale lines unless a mart says otherwise; the three return
definitions (any price, valid price, products only) are kept as specified per
mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators import ranking
from albaran.session import checkpointed

def is_sale():
    return F.col("naturaleza") == "venta"


def is_return():
    return F.col("naturaleza") == "devolucion"


def known_customer():
    return F.col("cliente_id") != -1


def shipped():
    """Product and shipping lines (the lines that carry revenue)."""
    return F.col("tipo_linea").isin("producto", "envio")


def revenue():
    """Revenue lines: computa_ingreso sale lines."""
    return F.col("computa_ingreso") & is_sale()


def _sum_money(cond, col: str = "importe"):
    return F.sum(F.when(cond, F.col(col))).cast(C.MONEY)


def _abs_money(cond, col: str = "importe"):
    return F.abs(F.sum(F.when(cond, F.col(col)))).cast(C.MONEY)


def kpis_mart(fact: DataFrame, slices: DataFrame | None = None) -> DataFrame:
    """Headline indicators of the whole history.

    ``slices``: the lines summed by invoice (`star.invoice_slices`), if at hand;
    then only the products are counted on the lines themselves.
    """
    products = fact.where(revenue()).select("sku").distinct().agg(F.count("sku")).scalar()
    agg = (fact if slices is None else slices).agg(
        _sum_money(revenue()).alias("facturacion"),
        F.sum(F.when(revenue(), F.col("cantidad"))).alias("unidades"),
        F.count_distinct(F.when(revenue(), F.col("factura"))).alias("facturas"),
        F.count_distinct(F.when(revenue() & known_customer(), F.col("cliente_id"))).alias("clientes"),
        F.count_distinct(F.when(revenue(), F.col("pais"))).alias("paises"),
        F.min(F.when(revenue(), F.col("fecha"))).alias("desde"),
        F.max(F.when(revenue(), F.col("fecha"))).alias("hasta"),
        _abs_money(is_return() & shipped()).alias("importe_devuelto"),
        F.count_distinct(F.when(is_return() & shipped(), F.col("factura"))).alias("notas_credito"),
    )
    return agg.select(
        "facturacion", "unidades", "facturas", "clientes", products.alias("skus"), "paises", "desde", "hasta",
        C.exact_ratio(F.col("facturacion"), F.col("facturas"), 2).alias("ticket_medio"),
        C.exact_ratio(F.col("facturacion"), F.col("clientes"), 2).alias("ingreso_por_cliente"),
        C.exact_ratio(F.col("unidades"), F.col("facturas"), 1).alias("unidades_por_factura"),
        "importe_devuelto",
        "notas_credito",
        C.exact_ratio(F.col("importe_devuelto"), F.col("facturacion"), 2, factor=100).alias("tasa_devolucion_pct"),
    )


def monthly_sales_mart(fact: DataFrame) -> DataFrame:
    """Monthly sales and returns with ticket, month-on-month and year-on-year
    change and a three-month moving average.

    The fact is reduced to one row per month first; the positional comparisons
    then run over that small table (one row per month of history).
    """
    base = fact.where(shipped() & F.col("precio_valido") & F.col("fecha").isNotNull())
    monthly = base.groupBy(C.month_start(F.col("fecha")).alias("inicio_mes")).agg(
        _sum_money(is_sale()).alias("facturacion"),
        _abs_money(is_return()).alias("devoluciones"),
        F.count_distinct(F.when(is_sale(), F.col("factura"))).alias("facturas"),
        F.count_distinct(F.when(known_customer(), F.col("cliente_id"))).alias("clientes"),
        F.sum(F.when(is_sale(), F.col("cantidad"))).alias("unidades"),
    )
    w = W.orderBy("inicio_mes")
    prev = F.lag("facturacion", 1).over(w)
    prev12 = F.lag("facturacion", 12).over(w)
    last3 = w.rowsBetween(-2, 0)
    return monthly.select(
        "inicio_mes",
        C.year_month(F.col("inicio_mes")).alias("anio_mes"),
        F.concat_ws(" ", C.month_name(F.month("inicio_mes")), F.year("inicio_mes").cast("string")).alias("etiqueta"),
        "facturacion",
        "devoluciones",
        "facturas",
        "clientes",
        "unidades",
        (F.col("facturacion") - F.col("devoluciones")).cast(C.MONEY).alias("facturacion_neta"),
        C.exact_ratio(F.col("facturacion"), F.col("facturas"), 2).alias("ticket_medio"),
        C.exact_ratio(F.col("facturacion") - prev, prev, 1, factor=100).alias("var_mes_pct"),
        C.exact_ratio(F.col("facturacion") - prev12, prev12, 1, factor=100).alias("var_anual_pct"),
        C.exact_mean(F.sum("facturacion").over(last3), F.count("facturacion").over(last3), 2).alias("media_movil_3m"),
    )


def daily_sales_mart(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales of every calendar day, zero on days without sales.  The fact is
    aggregated by day before meeting the calendar."""
    daily = fact.where(revenue()).groupBy("fecha").agg(
        F.sum("importe").alias("_fact"),
        F.count_distinct("factura").alias("_inv"),
    )
    return calendar.select("fecha", "nombre_dia", "es_fin_semana", "es_temporada_alta").join(
        daily, "fecha", "left"
    ).select(
        "fecha",
        "nombre_dia",
        "es_fin_semana",
        "es_temporada_alta",
        F.coalesce(F.col("_fact"), F.lit(0)).cast(C.MONEY).alias("facturacion"),
        F.coalesce(F.col("_inv"), F.lit(0)).cast("bigint").alias("facturas"),
    )


def hourly_pattern_mart(fact: DataFrame) -> DataFrame:
    """Revenue and invoices by day of week (0 = Sunday) and hour."""
    dow = C.day_of_week(F.col("fecha"))
    return (
        fact.where(revenue() & F.col("fecha").isNotNull())
        .groupBy(dow.alias("dia_semana"), "hora")
        .agg(
            F.sum("importe").cast(C.MONEY).alias("facturacion"),
            F.count_distinct("factura").alias("facturas"),
        )
        .select(
            "dia_semana",
            C.day_name(F.col("dia_semana")).alias("nombre_dia"),
            "hora",
            "facturacion",
            "facturas",
        )
    )


SEGMENT_RULES = [
    # (segment, condition on r, f, m), first match wins.
    ("Campeones", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Nuevos prometedores", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("Leales", lambda r, f, m: (r >= 3) & (f >= 3)),
    ("Gran gasto reciente", lambda r, f, m: (r >= 3) & (m >= 4)),
    ("No se pueden perder", lambda r, f, m: (r <= 2) & (f >= 4)),
    ("En riesgo", lambda r, f, m: (r == 2) & (f >= 3)),
    ("Hibernando", lambda r, f, m: (r <= 2) & (f <= 2) & (m <= 2)),
    ("Perdidos", lambda r, f, m: r <= 1),
]
DEFAULT_SEGMENT = "Atencion requerida"


def segment(r, f, m):
    """Nine-way RFM segment from the three quintile scores."""
    expr = None
    for name, rule in SEGMENT_RULES:
        cond = rule(r, f, m)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def customer_activity(sales: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per customer (and group): last and first day, distinct invoices and
    spend, plus the group's reference day (latest day + 1)."""
    group = list(group or [])
    per_customer = sales.groupBy(*group, "cliente_id").agg(
        F.max("fecha").alias("ultima_compra"),
        F.min("fecha").alias("primera_compra"),
        F.count_distinct("factura").alias("frecuencia"),
        F.sum("importe").cast(C.MONEY).alias("monetario"),
    )
    if group:
        # one row per group (a saved selection): broadcast
        ref = per_customer.groupBy(*group).agg(F.date_add(F.max("ultima_compra"), 1).alias("hoy"))
        joined = per_customer.join(F.broadcast(ref), group, "inner")
    else:
        hoy = per_customer.agg(F.date_add(F.max("ultima_compra"), 1)).scalar()
        joined = per_customer.withColumn("hoy", hoy)
    return joined.withColumn("recencia_dias", F.datediff("hoy", "ultima_compra"))


#: The three measures that customers are scored by, and their order.
MEASURES = {"r": "recencia_dias", "f": "frecuencia", "m": "monetario"}


def rfm_scores(activity: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Quintile scores r, f, m and the segment of the customers of each group.

    The three measures are stacked and ranked together, so that customers are
    sorted once, as narrow rows, and never in a single task.
    """
    group = list(group or [])
    rest = F.struct(*[c for c in activity.columns if c not in (*group, "cliente_id")])
    # the other columns travel with one of the three rows
    stacked = activity.select(*group, "cliente_id", F.explode(F.array(*[
        F.struct(
            F.lit(score).alias("medida"), F.col(column).cast("decimal(20,2)").alias("valor"),
            F.when(F.lit(score == "m"), rest).alias("resto"),
        )
        for score, column in MEASURES.items()
    ])).alias("x")).select(*group, "cliente_id", "x.*")
    ranked = ranking.rank_rows(
        stacked, order=[("valor", False), ("cliente_id", False)], group=[*group, "medida"], position="_pos", size="_n"
    ).withColumn("quintil", ranking.tile(F.col("_pos"), F.col("_n"), 5))
    scored = ranked.groupBy(*group, "cliente_id").agg(
        F.any_value("resto", F.lit(True)).alias("resto"),
        *[F.max(F.when(F.col("medida") == score, F.col("quintil"))).alias(score) for score in MEASURES],
    )
    r = (6 - F.col("r")).cast("int").alias("r")
    return scored.select(*group, "cliente_id", "resto.*", r, "f", "m").withColumn(
        "segmento", segment(F.col("r"), F.col("f"), F.col("m"))
    )


def rfm_mart(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles and segment per customer."""
    scored = rfm_scores(customer_activity(sales))
    countries = customers.select("cliente_id", "pais")
    return scored.join(countries, "cliente_id", "left").select(
        "cliente_id",
        F.col("recencia_dias").cast("int").alias("recencia_dias"),
        "frecuencia",
        "monetario",
        "primera_compra",
        "ultima_compra",
        C.exact_ratio(F.col("monetario"), F.col("frecuencia"), 2).alias("ticket_medio"),
        "r",
        "f",
        "m",
        "pais",
        (F.col("r") * 100 + F.col("f") * 10 + F.col("m")).cast("int").alias("codigo_rfm"),
        C.exact_ratio(F.col("r") + F.col("f") + F.col("m"), F.lit(3), 2).alias("rfm_medio"),
        "segmento",
    )


def segment_summary_mart(rfm: DataFrame) -> DataFrame:
    """Size, revenue share and average behaviour per segment (at most nine
    rows, so the share totals are a plain window)."""
    seg = rfm.groupBy("segmento").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("monetario").alias("_fact"),
        F.sum("recencia_dias").alias("_rec"),
        F.sum("frecuencia").alias("_freq"),
    )
    everything = W.partitionBy()
    return seg.select(
        "segmento",
        "clientes",
        C.exact_ratio(F.col("clientes"), F.sum("clientes").over(everything), 1, factor=100).alias("pct_clientes"),
        F.col("_fact").cast(C.MONEY).alias("facturacion"),
        C.exact_ratio(F.col("_fact"), F.sum("_fact").over(everything), 1, factor=100).alias("pct_facturacion"),
        C.exact_mean(F.col("_rec"), F.col("clientes"), 0).alias("recencia_media"),
        C.exact_mean(F.col("_freq"), F.col("clientes"), 1).alias("frecuencia_media"),
        C.exact_mean(F.col("_fact"), F.col("clientes"), 2).alias("gasto_medio"),
    )


def customer_pareto_mart(rfm: DataFrame) -> DataFrame:
    """Customers by spend (descending) with cumulative customer and revenue
    shares; ties in spend are ordered by customer id."""
    ranked = ranking.rank_rows(
        rfm.select("cliente_id", "pais", "monetario", "frecuencia", "segmento"),
        order=[("monetario", True), ("cliente_id", False)],
        measure="monetario",
    )
    return ranked.select(
        "cliente_id",
        "pais",
        "monetario",
        "frecuencia",
        "segmento",
        F.col("posicion").cast("bigint").alias("posicion"),
        C.exact_ratio(F.col("posicion"), F.col("n"), 3, factor=100).alias("pct_clientes_acum"),
        C.exact_ratio(F.col("acumulado"), F.col("total"), 3, factor=100).alias("pct_facturacion_acum"),
    )


def cohort_counts(sales: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Distinct active customers per (cohort month, month index), where a
    customer's cohort is the month of its first purchase.

    Customers are reduced to distinct (customer, month) pairs before anything
    else, so a heavy buyer weighs one row per active month.  Undated sales
    belong to no month and are left out.
    """
    group = list(group or [])
    dated = sales.where(F.col("fecha").isNotNull())
    active = dated.select(*group, "cliente_id", C.month_start(F.col("fecha")).alias("mes_activo")).distinct()
    first = active.groupBy(*group, "cliente_id").agg(F.min("mes_activo").alias("cohorte"))
    pairs = active.join(first, [*group, "cliente_id"], "inner").withColumn(
        "mes_indice",
        (C.month_number(F.col("mes_activo")) - C.month_number(F.col("cohorte"))).cast("int"),
    )
    counts = pairs.groupBy(*group, "cohorte", "mes_indice").agg(F.count(F.lit(1)).alias("clientes"))
    sizes = counts.where(F.col("mes_indice") == 0).select(*group, "cohorte", F.col("clientes").alias("tamano"))
    return counts.join(sizes, [*group, "cohorte"], "inner")


def cohort_retention_mart(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort active N months later."""
    c = cohort_counts(sales)
    return c.select(
        "cohorte",
        C.year_month(F.col("cohorte")).alias("etiqueta_cohorte"),
        "mes_indice",
        "clientes",
        F.col("tamano").alias("tamano_cohorte"),
        C.exact_ratio(F.col("clientes"), F.col("tamano"), 1, factor=100).alias("retencion_pct"),
    )


def product_sales(lines: DataFrame, group: list[str] | None = None, zero_fill: bool = False) -> DataFrame:
    """Per product (and group) over product lines with a valid price: sales,
    units, invoices, customers and returned amount; products with sales only."""
    group = list(group or [])
    base = lines.where((F.col("tipo_linea") == "producto") & F.col("precio_valido"))
    sales_sum = F.sum(F.when(is_sale(), F.col("importe")))
    units = F.sum(F.when(is_sale(), F.col("cantidad")))
    if zero_fill:
        sales_sum = F.coalesce(sales_sum, F.lit(0))
        units = F.coalesce(units, F.lit(0))
    sums = base.groupBy(*group, "sku").agg(
        sales_sum.cast(C.MONEY).alias("facturacion"),
        units.cast("bigint").alias("unidades"),
        F.coalesce(F.abs(F.sum(F.when(is_return(), F.col("importe")))), F.lit(0)).cast(C.MONEY).alias("devuelto"),
    ).where(F.col("facturacion") > 0)

    def counted(rows: DataFrame, key: str, name: str) -> DataFrame:
        """Distinct keys per product. Dealt by key alone, the rows of an invoice or
        customer stay side by side and take little room in the shuffle."""
        pairs = rows.select(*group, "sku", key).repartition(key).distinct()
        return pairs.groupBy(*group, "sku").agg(F.count(F.lit(1)).alias(name))

    parts = (
        sums.unionByName(counted(base.where(is_sale()), "factura", "facturas"), allowMissingColumns=True)
        .unionByName(counted(base.where(known_customer()), "cliente_id", "clientes"), allowMissingColumns=True)
    )
    # each figure comes from one part; a union keeps products without a code, too
    whole = parts.groupBy(*group, "sku").agg(
        F.max("facturacion").alias("facturacion"),
        F.max("unidades").alias("unidades"),
        F.coalesce(F.max("facturas"), F.lit(0)).alias("facturas"),
        F.coalesce(F.max("clientes"), F.lit(0)).alias("clientes"),
        F.max("devuelto").alias("devuelto"),
    )
    return whole.where(F.col("facturacion") > 0)


def abc_class(pct: str = "pct_acumulado"):
    return (
        F.when(F.col(pct) <= 80, F.lit("A"))
        .when(F.col(pct) <= 95, F.lit("B"))
        .otherwise(F.lit("C"))
    )


def rank_products(sales: DataFrame, products: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Cumulative revenue share (peers included) and ABC class per product."""
    group = list(group or [])
    sales = checkpointed(sales)  # a row per product, read for the running sums and again for the result
    shares = ranking.running_sum_with_peers(sales, "facturacion", group=group, running="_acum", total="_total")
    names = products.select("sku", "descripcion", "precio_mediano")
    return shares.join(names, "sku", "left").select(
        *group,
        "sku",
        "facturacion",
        "unidades",
        "facturas",
        "clientes",
        "devuelto",
        "descripcion",
        "precio_mediano",
        C.exact_ratio(F.col("devuelto"), F.col("facturacion"), 2, factor=100).alias("tasa_devolucion_pct"),
        C.exact_ratio(F.col("_acum"), F.col("_total"), 2, factor=100).alias("pct_acumulado"),
    ).withColumn("clase_abc", abc_class())


def product_abc_mart(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Product ranking with sales, returns, cumulative share and ABC class."""
    return rank_products(product_sales(fact), products)


def market_sales(lines: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per country (and group) over shipped lines with a valid price."""
    group = list(group or [])
    base = lines.where(shipped() & F.col("precio_valido"))
    return base.groupBy(*group, "pais").agg(
        F.sum(F.when(is_sale(), F.col("importe"))).cast(C.MONEY).alias("facturacion"),
        F.count_distinct(F.when(is_sale(), F.col("factura"))).alias("facturas"),
        F.count_distinct(F.when(known_customer(), F.col("cliente_id"))).alias("clientes"),
        F.sum(F.when(is_sale(), F.col("cantidad"))).alias("unidades"),
        F.coalesce(F.abs(F.sum(F.when(is_return(), F.col("importe")))), F.lit(0)).cast(C.MONEY).alias("devuelto"),
    ).where(F.col("facturacion") > 0)


def country_sales_mart(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Per-country sales, invoices, customers, units and returns."""
    m = market_sales(fact)
    return m.join(countries, "pais", "left").select(
        "pais", "region", "es_mercado_local", "facturacion", "facturas", "clientes", "unidades", "devuelto"
    )


def country_summary_mart(country_sales: DataFrame) -> DataFrame:
    """Country sales with ticket, revenue per customer, return rate and share
    (one row per country, so the share total is a plain window)."""
    everything = W.partitionBy()
    return country_sales.select(
        "*",
        C.exact_ratio(F.col("facturacion"), F.col("facturas"), 2).alias("ticket_medio"),
        C.exact_ratio(F.col("facturacion"), F.col("clientes"), 2).alias("ingreso_por_cliente"),
        C.exact_ratio(F.col("devuelto"), F.col("facturacion"), 2, factor=100).alias("tasa_devolucion_pct"),
        C.exact_ratio(F.col("facturacion"), F.sum("facturacion").over(everything), 2, factor=100).alias("cuota_pct"),
    )


def monthly_returns_mart(fact: DataFrame) -> DataFrame:
    """Returned amount, units and credit notes per month (any price)."""
    base = fact.where(is_return() & shipped() & F.col("fecha").isNotNull())
    return base.groupBy(C.month_start(F.col("fecha")).alias("inicio_mes")).agg(
        F.abs(F.sum("importe")).cast(C.MONEY).alias("importe_devuelto"),
        F.abs(F.sum("cantidad")).alias("unidades_devueltas"),
        F.count_distinct("factura").alias("notas_credito"),
    ).select(
        "inicio_mes",
        C.year_month(F.col("inicio_mes")).alias("anio_mes"),
        "importe_devuelto",
        "unidades_devueltas",
        "notas_credito",
    )


def top_returns_mart(product_abc: DataFrame, limit: int = 40) -> DataFrame:
    """The products with the most returned amount among those selling over
    1,000 (a top-k: Spark keeps only ``limit`` rows per task)."""
    return (
        product_abc.where((F.col("devuelto") > 0) & (F.col("facturacion") > 1000))
        .orderBy(F.col("devuelto").desc(), F.col("sku"))
        .limit(limit)
        .select("sku", "descripcion", "facturacion", "devuelto", "tasa_devolucion_pct", "clase_abc")
    )
