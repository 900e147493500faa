"""Tables shaped for presentation and the worked example reports.

Summaries, grids and top-k lists derived from the live views and the marts.
All of them are small relative to the facts they come from, but they are still
computed as Spark DataFrames so that nothing is pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators import ranking

HOME = C.HOME_MARKET
ABC_CLASSES = ["A", "B", "C"]


def live_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per selection and segment: customers, revenue, unrounded means and
    shares of customers and revenue."""
    seg = rfm.groupBy("filter_id", "segmento").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("monetario").alias("_fact"),
        F.sum("recencia_dias").alias("_rec"),
        F.sum("frecuencia").alias("_freq"),
    )
    per_filter = W.partitionBy("filter_id")
    return seg.select(
        "filter_id",
        "segmento",
        "clientes",
        F.col("_fact").cast(C.MONEY).alias("facturacion"),
        C.exact_mean(F.col("_rec"), F.col("clientes"), None).alias("recencia_media"),
        C.exact_mean(F.col("_freq"), F.col("clientes"), None).alias("frecuencia_media"),
        C.exact_mean(F.col("_fact"), F.col("clientes"), None).alias("gasto_medio"),
        C.exact_ratio(F.col("_fact"), F.sum("_fact").over(per_filter), None, factor=100).alias("pct_facturacion"),
        C.exact_ratio(F.col("clientes"), F.sum("clientes").over(per_filter), None, factor=100).alias("pct_clientes"),
    )


def champions_share(segments: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Revenue share and number of Champion customers; zeros when absent."""
    champs = segments.where(F.col("segmento") == "Campeones").select(
        "filter_id", F.col("pct_facturacion").alias("_pct"), F.col("clientes").alias("_n")
    )
    return view_filters.select("filter_id").join(champs, "filter_id", "left").select(
        "filter_id",
        F.coalesce(F.col("_pct"), F.lit(0.0)).alias("pct_campeones"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_campeones"),
    )


def exact_median(df: DataFrame, value: str, group: list[str], out: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for
    an even count), by distributed ranking: no group is gathered in one task."""
    ranked = ranking.rank_rows(df.select(*group, value, "_tie"), order=[(value, False), ("_tie", False)], group=group)
    lower = F.floor((F.col("n") + 1) / 2)
    upper = F.ceil((F.col("n") + 1) / 2)
    middle = ranked.where((F.col("posicion") == lower) | (F.col("posicion") == upper))
    return middle.groupBy(*group).agg(
        C.exact_mean(F.sum(F.when(F.col("posicion") == lower, F.col(value)))
                     + F.sum(F.when(F.col("posicion") == upper, F.col(value))), F.lit(2), None).alias(out)
    )


def customer_spend_stats(rfm: DataFrame) -> DataFrame:
    """Customers, mean and exact median spend per selection."""
    counts = rfm.groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("monetario").alias("_sum"),
    )
    median = exact_median(rfm.withColumn("_tie", F.col("cliente_id")), "monetario", ["filter_id"], "gasto_mediano")
    return counts.join(median, "filter_id", "inner").select(
        "filter_id",
        "clientes",
        C.exact_mean(F.col("_sum"), F.col("clientes"), None).alias("gasto_medio"),
        "gasto_mediano",
    )


def abc_class_summary(products: DataFrame) -> DataFrame:
    """Products and revenue per ABC class per selection, every class shown."""
    classes = (
        products.select("filter_id")
        .distinct()
        .select("filter_id", F.explode(F.array(*[F.lit(c) for c in ABC_CLASSES])).alias("clase_abc"))
    )
    agg = products.groupBy("filter_id", "clase_abc").agg(
        F.count(F.lit(1)).alias("_skus"), F.sum("facturacion").alias("_fact")
    )
    return classes.join(agg, ["filter_id", "clase_abc"], "left").select(
        "filter_id",
        "clase_abc",
        F.coalesce(F.col("_skus"), F.lit(0)).cast("bigint").alias("skus"),
        F.coalesce(F.col("_fact"), F.lit(0)).cast(C.MONEY).alias("facturacion"),
    )


def abc_headline(products: DataFrame) -> DataFrame:
    """Products sold, class A count and share, mean and exact median revenue
    per product, per selection."""
    agg = products.groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("referencias"),
        F.count(F.when(F.col("clase_abc") == "A", F.lit(1))).alias("clase_a"),
        F.sum("facturacion").alias("_sum"),
    )
    median = exact_median(products.withColumn("_tie", F.col("sku")), "facturacion", ["filter_id"], "facturacion_mediana")
    return agg.join(median, "filter_id", "inner").select(
        "filter_id",
        "referencias",
        "clase_a",
        C.exact_ratio(F.col("clase_a"), F.col("referencias"), None, factor=100).alias("pct_clase_a"),
        C.exact_mean(F.col("_sum"), F.col("referencias"), None).alias("facturacion_media"),
        "facturacion_mediana",
    )


def top_per_filter(df: DataFrame, value: str, k: int, tie: str, rank_col: str = "rango") -> DataFrame:
    """The ``k`` rows with the largest ``value`` per selection, numbered 1..k.

    ``row_number() <= k`` lets Spark keep only k rows per selection in every
    task before the shuffle, so a large selection never reaches one task whole.
    """
    w = W.partitionBy("filter_id").orderBy(F.col(value).desc(), F.col(tie))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_products(products: DataFrame, k: int = 15) -> DataFrame:
    return top_per_filter(products, "facturacion", k, "sku").select(
        "filter_id", F.col("rango").cast("int").alias("rango"), "sku", "descripcion", "facturacion"
    )


def problem_products(products: DataFrame, k: int = 25) -> DataFrame:
    qualifying = products.where((F.col("devuelto") > 0) & (F.col("facturacion") > 1000))
    return top_per_filter(qualifying, "devuelto", k, "sku").select(
        "filter_id", "sku", "descripcion", "facturacion", "devuelto", "tasa_devolucion_pct"
    )


def home_vs_export(markets: DataFrame) -> DataFrame:
    """Home market against export per selection."""
    home = F.col("pais") == HOME
    agg = markets.groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("mercados"),
        F.coalesce(F.sum(F.when(home, F.col("facturacion"))), F.lit(0)).alias("_local"),
        F.sum("facturacion").alias("_total"),
        F.count(F.when(~home, F.lit(1))).alias("paises_exportacion"),
    )
    return agg.select(
        "filter_id",
        "mercados",
        F.col("_local").cast(C.MONEY).alias("local"),
        (F.col("_total") - F.col("_local")).cast(C.MONEY).alias("exportacion"),
        C.exact_ratio(F.col("_local"), F.col("_total"), None, factor=100).alias("pct_local"),
        "paises_exportacion",
    )


def top_export_markets(markets: DataFrame, k: int = 15) -> DataFrame:
    export = markets.where(F.col("pais") != HOME)
    return top_per_filter(export, "facturacion", k, "pais").select(
        "filter_id", F.col("rango").cast("int").alias("rango"), "pais", "region", "facturacion", "cuota_pct"
    )


def region_month_pivot(region_mix: DataFrame) -> DataFrame:
    """Month x region grid per selection, zero-filled; regions whose revenue
    over the selection is zero are dropped."""
    months = region_mix.select("filter_id", "mes").distinct()
    regions = (
        region_mix.groupBy("filter_id", "region")
        .agg(F.sum("facturacion").alias("_t"))
        .where(F.col("_t") != 0)
        .select("filter_id", "region")
    )
    grid = months.join(regions, "filter_id", "inner")
    return grid.join(region_mix, ["filter_id", "mes", "region"], "left").select(
        "filter_id", "mes", "region", F.coalesce(F.col("facturacion"), F.lit(0)).cast(C.MONEY).alias("facturacion")
    )


#: Display order of days, Monday first.
WEEK_ORDER = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]


def weekday_hour_pivot(hourly: DataFrame) -> DataFrame:
    """Day x hour grid per selection, zero-filled, Monday first."""
    days = hourly.select("filter_id", "nombre_dia").distinct()
    hours = hourly.select("filter_id", "hora").distinct()
    grid = days.join(hours, "filter_id", "inner")
    order = F.array_position(F.array(*[F.lit(d) for d in WEEK_ORDER]), F.col("nombre_dia")).cast("int")
    values = hourly.select("filter_id", "nombre_dia", "hora", "facturacion")
    return grid.join(values, ["filter_id", "nombre_dia", "hora"], "left").select(
        "filter_id",
        order.alias("orden_dia"),
        "nombre_dia",
        "hora",
        F.coalesce(F.col("facturacion"), F.lit(0)).cast(C.MONEY).alias("facturacion"),
    )


def cohort_month_pivot(cohorts: DataFrame, months: int = 12) -> DataFrame:
    """One row per (selection, cohort): retention at month index 0..12."""
    cols = [
        F.max(F.when(F.col("mes_indice") == i, F.col("retencion_pct"))).alias(f"mes_{i}")
        for i in range(months + 1)
    ]
    return cohorts.groupBy("filter_id", "cohorte").agg(*cols)


def pareto_milestone(rfm: DataFrame) -> DataFrame:
    """Revenue share held by the top 20 % of customers, per selection.

    Spend is never negative (sale lines at a valid price), so the running share
    is non-decreasing and its largest value within the top 20 % is the share
    of all places with ``100 * place <= 20 * n``: a filtered sum over the
    distributed ranking, no running sum needed.
    """
    ranked = ranking.rank_rows(
        rfm.select("filter_id", "cliente_id", "monetario"),
        order=[("monetario", True), ("cliente_id", False)],
        group=["filter_id"],
    )
    within = ranked.where(F.col("posicion") * 100 <= F.col("n") * 20)
    best = within.groupBy("filter_id").agg(F.sum("monetario").alias("_acum"))
    sizes = rfm.groupBy("filter_id").agg(F.count(F.lit(1)).alias("clientes"), F.sum("monetario").alias("_total"))
    return sizes.join(best, "filter_id", "left").select(
        "filter_id",
        "clientes",
        C.exact_ratio(F.col("_acum"), F.col("_total"), None, factor=100).alias("hito"),
    )


def monthly_return_rate(series: DataFrame) -> DataFrame:
    """Monthly return rate over gross sales and its plain mean per selection."""
    rate = C.exact_ratio(F.col("devoluciones"), F.col("facturacion"), 2, factor=100)
    with_rate = series.select("filter_id", "mes", rate.alias("tasa"))
    return with_rate.withColumn("tasa_media", F.avg("tasa").over(W.partitionBy("filter_id")))


def rfm_scatter_points(rfm: DataFrame) -> DataFrame:
    """Scatter points with positive spend and the frequency colour cap: the
    97th percentile of frequency (linear between order statistics), capped at
    the maximum."""
    points = rfm.where(F.col("monetario") > 0).select(
        "filter_id", "cliente_id", "recencia_dias", "monetario", "frecuencia", "segmento"
    )
    ranked = ranking.rank_rows(
        points.select("filter_id", "cliente_id", "frecuencia"),
        order=[("frecuencia", False), ("cliente_id", False)],
        group=["filter_id"],
    )
    # position (1-based) h = 0.97 * (k - 1) + 1; interpolate between floor and ceil.
    h = F.lit(0.97) * (F.col("n") - 1) + 1
    lo = F.floor(h)
    hi = F.ceil(h)
    parts = ranked.where((F.col("posicion") == lo) | (F.col("posicion") == hi)).groupBy("filter_id").agg(
        F.max(F.when(F.col("posicion") == lo, F.col("frecuencia"))).alias("_lo"),
        F.max(F.when(F.col("posicion") == hi, F.col("frecuencia"))).alias("_hi"),
        F.first(h).alias("_h"),
        F.first(lo).alias("_flo"),
    )
    maxima = points.groupBy("filter_id").agg(F.max("frecuencia").alias("_max"))
    cap = parts.join(maxima, "filter_id").select(
        "filter_id",
        F.least(
            F.col("_lo") + (F.col("_h") - F.col("_flo")) * (F.col("_hi") - F.col("_lo")),
            F.col("_max").cast("double"),
        ).alias("tope_color"),
    )
    return points.join(cap, "filter_id", "inner")


def peak_month(series: DataFrame) -> DataFrame:
    """Month with the largest sales per selection, earliest on ties."""
    best = series.groupBy("filter_id").agg(
        F.max_by(F.struct("mes", "facturacion"), F.struct(F.col("facturacion"), -F.unix_date("mes"))).alias("b")
    )
    return best.select("filter_id", F.col("b.mes").alias("mes"), F.col("b.facturacion").alias("facturacion"))


def product_ranking_labels(top: DataFrame) -> DataFrame:
    """Truncated product names and compact currency amounts for the ranking."""
    return top.select(
        "filter_id",
        "rango",
        "sku",
        C.truncated_label(F.col("descripcion")).alias("etiqueta"),
        C.compact_gbp(F.col("facturacion")).alias("importe_compacto"),
    )


def monthly_revenue_thousands(fact: DataFrame) -> DataFrame:
    """Monthly revenue in thousands with a three-month moving average."""
    from albaran.operators.marts import revenue

    monthly = (
        fact.where(revenue() & F.col("fecha").isNotNull())
        .groupBy(C.year_month(F.col("fecha")).alias("mes"))
        .agg(F.count_distinct("factura").alias("facturas"), F.sum("importe").alias("_sum"))
    )
    w = W.orderBy("mes").rowsBetween(-2, 0)
    return monthly.select(
        "mes",
        "facturas",
        C.exact_ratio(F.col("_sum"), F.lit(1000), 1).alias("miles_gbp"),
        C.exact_ratio(F.sum("_sum").over(w), F.count("_sum").over(w) * 1000, 1).alias("media_movil_3m"),
    )


def customer_deciles(sales: DataFrame) -> DataFrame:
    """Revenue concentration per tenth of customers (by spend, descending).

    Customers are numbered by the distributed ranking; the cumulative shares
    are then taken over the ten decile rows.
    """
    spend = sales.groupBy("cliente_id").agg(F.sum("importe").alias("gasto"))
    ranked = ranking.rank_rows(spend, order=[("gasto", True), ("cliente_id", False)])
    deciles = ranked.withColumn("decil", ranking.tile(F.col("posicion"), F.col("n"), 10))
    per = deciles.groupBy("decil").agg(F.count(F.lit(1)).alias("clientes"), F.sum("gasto").alias("_g"))
    upto = W.orderBy("decil").rowsBetween(W.unboundedPreceding, 0)
    everything = W.partitionBy()
    return per.select(
        "decil",
        "clientes",
        C.exact_ratio(F.col("_g"), F.lit(1000), 0).alias("miles_gbp"),
        C.exact_ratio(F.col("_g"), F.sum("_g").over(everything), 1, factor=100).alias("cuota_pct"),
        C.exact_ratio(F.sum("_g").over(upto), F.sum("_g").over(everything), 1, factor=100).alias("cuota_acumulada_pct"),
    )


def rfm_segment_report(rfm: DataFrame) -> DataFrame:
    """Segment report in thousands (at most nine rows)."""
    seg = rfm.groupBy("segmento").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("monetario").alias("_m"),
        F.sum("recencia_dias").alias("_rec"),
    )
    everything = W.partitionBy()
    return seg.select(
        "segmento",
        "clientes",
        C.exact_ratio(F.col("clientes"), F.sum("clientes").over(everything), 1, factor=100).alias("clientes_pct"),
        C.exact_ratio(F.col("_m"), F.lit(1000), 0).alias("miles_gbp"),
        C.exact_ratio(F.col("_m"), F.sum("_m").over(everything), 1, factor=100).alias("facturacion_pct"),
        C.exact_mean(F.col("_rec"), F.col("clientes"), 0).alias("recencia_media_dias"),
    )


def cohort_retention_wide(cohorts: DataFrame, desde: str | None = None, hasta: str | None = None) -> DataFrame:
    """Cohorts side by side with size and retention after 1, 2, 3, 6 and 12
    months; by default the first cohort and the ten months after it."""
    first = cohorts.agg(F.min("cohorte")).scalar()
    lo = F.lit(desde) if desde else C.year_month(first)
    hi = F.lit(hasta) if hasta else C.year_month(F.add_months(first, 10))
    bounded = cohorts.where(F.col("etiqueta_cohorte").between(lo, hi))
    pick = lambda i: F.max(F.when(F.col("mes_indice") == i, F.col("retencion_pct"))).alias(f"mes_{i}")
    return bounded.groupBy(F.col("etiqueta_cohorte").alias("cohorte")).agg(
        F.max(F.when(F.col("mes_indice") == 0, F.col("clientes"))).alias("clientes"),
        pick(1), pick(2), pick(3), pick(6), pick(12),
    )


def top_pairs_by_cooccurrence(basket: DataFrame, k: int = 10) -> DataFrame:
    return (
        basket.orderBy(F.col("juntas").desc(), "sku_a", "sku_b")
        .limit(k)
        .select(
            "sku_a", "producto_a", "sku_b", "producto_b",
            F.col("juntas").alias("facturas_juntas"),
            "confianza_pct",
            C.round_double(F.col("lift"), 1).alias("lift"),
        )
    )


def top_basket_pairs(basket: DataFrame, k: int = 25) -> DataFrame:
    return basket.orderBy(F.col("lift").desc(), "sku_a", "sku_b").limit(k)


def region_markets(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Sales, countries, customers and return rate per region.

    Lines are first reduced to one row per (country, customer) with partial
    sums, so the region lookup never joins individual lines.
    """
    from albaran.operators.marts import is_return, is_sale, shipped

    per_customer = (
        fact.where(shipped() & F.col("precio_valido"))
        .groupBy("pais", "cliente_id")
        .agg(
            F.sum(F.when(is_sale(), F.col("importe"))).alias("_s"),
            F.sum(F.when(is_return(), F.col("importe"))).alias("_r"),
        )
    )
    base = per_customer.join(countries.select("pais", "region"), "pais", "left")
    agg = base.groupBy("region").agg(
        F.count_distinct("pais").alias("paises"),
        F.sum("_s").alias("_sales"),
        F.count_distinct(F.when(F.col("cliente_id") != -1, F.col("cliente_id"))).alias("clientes"),
        F.abs(F.sum("_r")).alias("_ret"),
    )
    return agg.select(
        "region",
        "paises",
        C.exact_ratio(F.col("_sales"), F.lit(1000), 0).alias("miles_gbp"),
        "clientes",
        C.exact_ratio(F.col("_ret"), F.col("_sales"), 2, factor=100).alias("devolucion_pct"),
    )


def customer_history(fact: DataFrame, cliente: int = 20011) -> DataFrame:
    """Every line of one customer, by date (a point lookup: the filter reaches
    the Parquet scan and its row-group statistics)."""
    return fact.where(F.col("cliente_id") == F.lit(cliente).cast("bigint")).select("fecha", "factura", "importe").orderBy("fecha")


def approx_monthly_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month (HyperLogLog++ sketches, merged
    across tasks; relative standard deviation ``rsd``)."""
    return (
        sales.where(F.col("fecha").isNotNull())
        .groupBy(C.month_start(F.col("fecha")).alias("inicio_mes"))
        .agg(F.approx_count_distinct("cliente_id", rsd).cast("double").alias("clientes_aprox"))
    )


def approx_median_price(staging: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median valid unit price per product (Greenwald-Khanna
    summaries merged across tasks; rank error at most n / accuracy)."""
    return (
        staging.where(F.col("precio_valido"))
        .groupBy("sku")
        .agg(F.percentile_approx("precio_unitario", 0.5, accuracy).alias("precio_aprox"))
    )
