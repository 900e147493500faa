"""Dashboard views recomputed inside saved date windows and country selections.

A saved selection (``view_filters``) is a date window plus either chosen
countries, chosen regions, or nothing (all countries).  ``window_lines`` pairs
every line-fact row with each selection it falls into, so one grouped query
answers every selection at once (``filter_id`` is the first grouping key).

The selections are a short list, written into the expression that finds those a
line belongs to: no join, no shuffle.  When the line fact is stored partitioned
by month, their overall span also prunes files.  Views that do not look at
products give the same results on the lines summed by invoice
(`star.invoice_slices`), which are far fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators import marts as M

from albaran.operators.marts import is_return, is_sale, known_customer, revenue, shipped

#: Column of a stored line fact holding the month partition, when present.
MONTH_PARTITION = "mes_particion"


def selection(
    spark,
    desde,
    hasta,
    paises: list[str] | None = None,
    regiones: list[str] | None = None,
    filter_id: int = 0,
    etiqueta: str = "",
) -> DataFrame:
    """A one-row selection table from parameters (inclusive date window,
    optional countries, optional regions), for ad-hoc dashboard queries with
    the same views as saved selections."""
    from albaran.sources.tables import VIEW_FILTERS_SCHEMA

    return spark.createDataFrame([(filter_id, etiqueta, desde, hasta, paises, regiones)], VIEW_FILTERS_SCHEMA)


def _nonempty(arr: Column) -> Column:
    return arr.isNotNull() & (F.size(arr) > 0)


def filter_countries(view_filters: DataFrame, countries: DataFrame) -> DataFrame:
    """Country restriction of each saved selection: its chosen countries, else
    the countries (seen in the lines) of its chosen regions, else none (all).

    Columns: filter_id, todos, paises (sorted array).
    """
    f = view_filters.select("filter_id", "paises", "regiones")
    by_region = (
        f.where(~_nonempty(F.col("paises")) & _nonempty(F.col("regiones")))
        .select("filter_id", F.explode(F.array_distinct("regiones")).alias("region"))
        .join(countries.select("pais", "region"), "region", "inner")
        .groupBy("filter_id")
        .agg(F.collect_set("pais").alias("_region_countries"))
    )
    joined = f.join(by_region, "filter_id", "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        "filter_id",
        (~_nonempty(F.col("paises")) & ~_nonempty(F.col("regiones"))).alias("todos"),
        F.array_sort(
            F.when(_nonempty(F.col("paises")), F.array_distinct(F.array_compact("paises")))
            .when(_nonempty(F.col("regiones")), F.coalesce(F.col("_region_countries"), empty))
            .otherwise(empty)
        ).alias("paises"),
    )


#: Column holding the ids of the selections a tagged line belongs to.
SELECTIONS = "filtros"


def _selection_specs(view_filters: DataFrame, countries: DataFrame) -> list:
    """The saved selections, a configuration list, as rows with their countries."""
    resolved = filter_countries(view_filters, countries)
    return resolved.join(view_filters.select("filter_id", "desde", "hasta"), "filter_id", "inner").collect()


def tag_selections(fact: DataFrame, view_filters: DataFrame, countries: DataFrame) -> DataFrame:
    """Fact rows that belong to at least one saved selection, each once, with
    the array of those selections' ids (``filtros``).

    The selections are evaluated on each line as a literal list (no join, no
    shuffle), the overall date span becomes a filter Spark pushes to the scan
    (and to the month partitions of a stored fact), and the result is never
    larger than the fact, however many selections overlap.
    """
    specs = _selection_specs(view_filters, countries)
    if not specs:
        return fact.where(F.lit(False)).withColumn(SELECTIONS, F.array().cast("array<bigint>"))
    literal = F.array(
        *[
            F.struct(
                F.lit(r["filter_id"]).cast("bigint").alias("id"),
                F.lit(r["desde"]).cast("date").alias("desde"),
                F.lit(r["hasta"]).cast("date").alias("hasta"),
                F.lit(r["todos"]).alias("todos"),
                F.array(*[F.lit(p) for p in r["paises"]]).cast("array<string>").alias("paises"),
            )
            for r in specs
        ]
    )
    matching = F.filter(
        literal,
        lambda sel: (F.col("fecha") >= sel["desde"])
        & (F.col("fecha") <= sel["hasta"])
        & (sel["todos"] | F.array_contains(sel["paises"], F.col("pais"))),
    )
    lo = min(r["desde"] for r in specs)
    hi = max(r["hasta"] for r in specs)
    span = F.col("fecha").between(F.lit(lo), F.lit(hi))
    if MONTH_PARTITION in fact.columns:
        span = span & F.col(MONTH_PARTITION).between(F.lit(lo.replace(day=1)), F.lit(hi))
    tagged = fact.where(span).withColumn(SELECTIONS, F.transform(matching, lambda sel: sel["id"]))
    return tagged.where(F.size(SELECTIONS) > 0)


def explode_selections(tagged: DataFrame) -> DataFrame:
    """One row per (selection, line) from tagged lines; the explode runs in
    the same stage as the aggregation that follows, so the repeated rows are
    never stored."""
    cols = [c for c in tagged.columns if c not in (SELECTIONS, MONTH_PARTITION)]
    return tagged.select(F.explode(SELECTIONS).alias("filter_id"), *cols)


def window_lines(fact: DataFrame, view_filters: DataFrame, countries: DataFrame) -> DataFrame:
    """Line-fact rows of every saved selection, tagged with ``filter_id``.

    A line belongs to a selection when ``desde <= fecha <= hasta`` and, unless
    the selection covers all countries, its country is one of the chosen ones.
    """
    return explode_selections(tag_selections(fact, view_filters, countries))


def live_kpis(lines: DataFrame, view_filters: DataFrame, slices: DataFrame | None = None) -> DataFrame:
    """Headline indicators per selection; a selection without lines gets a row
    of zeros.  ``slices``: the same lines summed by invoice, if at hand; then
    only the products are counted on the lines themselves."""
    counted = shipped() & F.col("precio_valido")
    products = lines.where(counted).select("filter_id", "sku").distinct().groupBy("filter_id").agg(F.count("sku").alias("_skus"))
    agg = (lines if slices is None else slices).where(counted).groupBy("filter_id").agg(
        F.sum(F.when(is_sale(), F.col("importe"))).alias("_fact"),
        F.sum(F.when(is_sale(), F.col("cantidad"))).alias("_units"),
        F.count_distinct(F.when(is_sale(), F.col("factura"))).alias("_inv"),
        F.count_distinct(F.when(known_customer(), F.col("cliente_id"))).alias("_cust"),
        F.count_distinct("pais").alias("_countries"),
        F.abs(F.sum(F.when(is_return(), F.col("importe")))).alias("_ret"),
    )
    all_filters = view_filters.select("filter_id").join(agg, "filter_id", "left").join(products, "filter_id", "left")
    fact = F.coalesce(F.col("_fact"), F.lit(0)).cast(C.MONEY)
    ret = F.coalesce(F.col("_ret"), F.lit(0)).cast(C.MONEY)
    inv = F.coalesce(F.col("_inv"), F.lit(0)).cast("bigint")
    return all_filters.select(
        "filter_id",
        fact.alias("facturacion"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("unidades"),
        inv.alias("facturas"),
        F.coalesce(F.col("_cust"), F.lit(0)).cast("bigint").alias("clientes"),
        F.coalesce(F.col("_skus"), F.lit(0)).cast("bigint").alias("skus"),
        F.coalesce(F.col("_countries"), F.lit(0)).cast("bigint").alias("paises"),
        ret.alias("devuelto"),
        F.coalesce(C.exact_ratio(fact, inv, None), F.lit(0.0)).alias("ticket_medio"),
        F.coalesce(C.exact_ratio(ret, fact, None, factor=100), F.lit(0.0)).alias("tasa_devolucion"),
    )


def live_monthly_series(lines: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Monthly sales, returns, invoices and customers per selection, with a
    three-row moving average and a flag for months the window covers only in
    part."""
    base = lines.where(shipped() & F.col("precio_valido"))
    monthly = base.groupBy("filter_id", C.month_start(F.col("fecha")).alias("mes")).agg(
        F.coalesce(F.sum(F.when(is_sale(), F.col("importe"))), F.lit(0)).cast(C.MONEY).alias("facturacion"),
        F.coalesce(F.abs(F.sum(F.when(is_return(), F.col("importe")))), F.lit(0)).cast(C.MONEY).alias("devoluciones"),
        F.count_distinct(F.when(is_sale(), F.col("factura"))).alias("facturas"),
        F.count_distinct(F.when(known_customer(), F.col("cliente_id"))).alias("clientes"),
    )
    w = W.partitionBy("filter_id").orderBy("mes").rowsBetween(-2, 0)
    windows = view_filters.select("filter_id", "desde", "hasta")
    partial = (
        (C.month_start(F.col("desde")) == F.col("mes")) & (F.dayofmonth("desde") != 1)
    ) | ((C.month_start(F.col("hasta")) == F.col("mes")) & (F.col("hasta") != F.last_day("hasta")))
    return monthly.join(windows, "filter_id", "inner").select(
        "filter_id",
        "mes",
        C.year_month(F.col("mes")).alias("anio_mes"),
        "facturacion",
        "devoluciones",
        "facturas",
        "clientes",
        C.exact_ratio(F.col("facturacion"), F.col("facturas"), 2).alias("ticket_medio"),
        C.exact_mean(F.sum("facturacion").over(w), F.count("facturacion").over(w), 2).alias("media_movil_3m"),
        partial.alias("mes_parcial"),
    )


def live_region_mix(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly revenue by region per selection.

    Lines are summed per (selection, month, country) first, so the region
    lookup joins a few rows per country instead of every line (the home market
    alone holds most lines).
    """
    regions = countries.select("pais", "region")
    per_country = (
        lines.where(revenue())
        .groupBy("filter_id", C.month_start(F.col("fecha")).alias("mes"), "pais")
        .agg(F.sum("importe").alias("_s"))
    )
    return (
        per_country.join(regions, "pais", "left")
        .groupBy("filter_id", "mes", "region")
        .agg(F.sum("_s").cast(C.MONEY).alias("facturacion"))
    )


def live_hourly_pattern(lines: DataFrame) -> DataFrame:
    """Revenue by day of week and hour per selection."""
    dow = C.day_of_week(F.col("fecha"))
    return (
        lines.where(revenue())
        .groupBy("filter_id", dow.alias("dia_semana"), "hora")
        .agg(F.sum("importe").cast(C.MONEY).alias("facturacion"))
        .select("filter_id", "dia_semana", C.day_name(F.col("dia_semana")).alias("nombre_dia"), "hora", "facturacion")
    )


def live_rfm(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """RFM scores and segments with recency and quintiles relative to each
    selection's own window and customers."""
    sales = lines.where(revenue() & known_customer())
    scored = M.rfm_scores(M.customer_activity(sales, ["filter_id"]), ["filter_id"])
    return scored.join(customers.select("cliente_id", "pais"), "cliente_id", "left").select(
        "filter_id",
        "cliente_id",
        F.col("recencia_dias").cast("int").alias("recencia_dias"),
        "frecuencia",
        "monetario",
        "r",
        "f",
        "m",
        "pais",
        C.exact_ratio(F.col("monetario"), F.col("frecuencia"), 2).alias("ticket_medio"),
        "segmento",
    )


def live_cohorts(lines: DataFrame) -> DataFrame:
    """Retention cohorts per selection, cohorts starting at the first purchase
    inside the window."""
    sales = lines.where(revenue() & known_customer())
    c = M.cohort_counts(sales, ["filter_id"])
    return c.select(
        "filter_id",
        C.year_month(F.col("cohorte")).alias("cohorte"),
        "mes_indice",
        "clientes",
        "tamano",
        C.exact_ratio(F.col("clientes"), F.col("tamano"), 1, factor=100).alias("retencion_pct"),
    )


def live_products_abc(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Product ranking and ABC classes per selection."""
    sales = M.product_sales(lines, ["filter_id"], zero_fill=True)
    return M.rank_products(sales, products, ["filter_id"])


def live_markets(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Per-country sales, invoices, customers, returns and market share per
    selection (one row per country, so the per-selection total is a window over
    at most the number of countries)."""
    m = M.market_sales(lines, ["filter_id"])
    per_filter = W.partitionBy("filter_id")
    return m.join(countries.select("pais", "region"), "pais", "left").select(
        "filter_id",
        "pais",
        "region",
        "facturacion",
        "facturas",
        "clientes",
        "devuelto",
        C.exact_ratio(F.col("facturacion"), F.sum("facturacion").over(per_filter), 2, factor=100).alias("cuota_pct"),
        C.exact_ratio(F.col("facturacion"), F.col("facturas"), 2).alias("ticket_medio"),
        C.exact_ratio(F.col("devuelto"), F.col("facturacion"), 2, factor=100).alias("tasa_devolucion_pct"),
    )


def date_range(fact: DataFrame) -> DataFrame:
    """First and last day with lines: the date picker bounds."""
    return fact.agg(F.min("fecha").alias("desde"), F.max("fecha").alias("hasta"))


def country_catalog(countries: DataFrame) -> DataFrame:
    """Countries with their region, ordered by region then country."""
    return countries.select("pais", "region").orderBy("region", "pais")
