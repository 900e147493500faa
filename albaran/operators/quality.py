"""Data quality: build invariants, published constraints and the cleaning
trace.

Checks are folded into as few passes as possible: conditional counts in one
aggregation per table, and anti joins for references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.operators import staging as S
from albaran.sources.tables import LINE_COLUMNS

LINE_TYPES = ["producto", "envio", "ajuste", "voucher", "prueba"]
NATURES = ["venta", "devolucion", "baja_inventario"]


class BuildCheckError(RuntimeError):
    """Raised when one or more build invariants fail."""

    def __init__(self, failures: list[tuple[str, int, int]]):
        self.failures = failures
        detail = ", ".join(f"{name}: expected {exp}, got {got}" for name, exp, got in failures)
        super().__init__(f"build checks failed: {detail}")


def _missing_rows(df: DataFrame, key: str, dim: DataFrame, dim_key: str):
    """Number of rows of ``df`` whose ``key`` has no equal in ``dim`` (null
    never matches), as a scalar column.

    Rows are counted per key first, so the anti join sees one row per
    distinct key instead of every line.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    keys = dim.select(F.col(dim_key).alias(key)).distinct()
    missing = per_key.join(keys, per_key[key] == keys[key], "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0))).scalar()


def build_checks(
    fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    sheets: DataFrame,
    raw: DataFrame,
) -> DataFrame:
    """One row per invariant: chequeo, esperado (0), obtenido, ok."""
    # from the first sheet's first day to the last sheet's last day
    d0 = sheets.agg(F.min("first_day")).scalar()
    d1 = sheets.agg(F.max_by("last_day", "first_day")).scalar()
    line_counts = fact.agg(
        F.count_if((F.col("fecha") < d0) | (F.col("fecha") > d1)).alias("fuera_de_rango"),
        F.count_if(F.col("importe").isNull()).alias("importes_nulos"),
        F.count_if(F.col("computa_ingreso") & (F.col("precio_unitario") <= 0)).alias("precio_no_positivo"),
    )
    values = {
        "fuera_de_rango": line_counts.select("fuera_de_rango").scalar(),
        "importes_nulos": line_counts.select("importes_nulos").scalar(),
        "ri_producto": _missing_rows(fact, "sku", products, "sku"),
        "ri_cliente": _missing_rows(fact, "cliente_id", customers, "cliente_id"),
        "ri_fecha": _missing_rows(fact, "fecha", calendar, "fecha"),
        "clientes_duplicados": customers.agg(F.count(F.lit(1)) - F.count_distinct("cliente_id")).scalar(),
        "solape": overlap_check(fact, sheets, raw).scalar(),
        "precio_no_positivo": line_counts.select("precio_no_positivo").scalar(),
    }
    stacked = fact.sparkSession.range(1).select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("chequeo"), v.cast("bigint").alias("obtenido")) for n, v in values.items()])
        ).alias("c")
    )
    return stacked.select(
        F.col("c.chequeo").alias("chequeo"),
        F.lit(0).cast("bigint").alias("esperado"),
        F.col("c.obtenido").alias("obtenido"),
        (F.col("c.obtenido") == 0).alias("ok"),
    )


def overlap_check(fact: DataFrame, sheets: DataFrame, raw: DataFrame) -> DataFrame:
    """Fact lines inside each overlap window minus the distinct lines of the
    newer sheet there, summed over windows (0 when the trim kept exactly the
    newer sheet's copy)."""
    b = S.sheet_boundaries(sheets).select(
        "frontera", "last_day", "next_sheet",
        F.date_add("last_day", 1).cast("timestamp_ntz").alias("_t1"),
    )
    in_fact = fact.join(
        F.broadcast(S.overlap_days(sheets)), F.col("fecha") == F.col("dia"), "inner"
    ).agg(F.count(F.lit(1)))
    newer = (
        raw.join(
            F.broadcast(b),
            (F.col("source_sheet") == F.col("next_sheet")) & (F.col("InvoiceDate") < F.col("_t1")),
            "inner",
        )
        .select("frontera", *LINE_COLUMNS)
        .distinct()
        .agg(F.count(F.lit(1)))
    )
    return fact.sparkSession.range(1).select((in_fact.scalar() - newer.scalar()).alias("solape"))


#: Primary key of each table of the star schema that has one.
STAR_KEYS = {
    "calendar_dimension": "fecha",
    "customer_dimension": "cliente_id",
    "product_dimension": "sku",
    "country_dimension": "pais",
    "invoice_header_fact": "factura",
}


def star_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and repeated primary keys of the star tables, a row per table."""
    counted = [
        tables[name].agg(
            F.lit(name).alias("tabla"),
            F.lit(key).alias("clave"),
            F.count(F.lit(1)).alias("filas"),
            F.count_if(F.col(key).isNull()).alias("claves_nulas"),
            (F.count(key) - F.count_distinct(key)).alias("claves_repetidas"),
        )
        for name, key in STAR_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, counted).withColumn(
        "ok", (F.col("claves_nulas") == 0) & (F.col("claves_repetidas") == 0)
    )


#: References to tables that the calendar and the map bound. They are sent to
#: every task, as most lines share one country and would otherwise meet in one.
SHORT_KEYS = ["fecha", "pais"]


def _not_true(cond):
    """A rule on a null value passes (as SQL CHECK does)."""
    return ~F.coalesce(cond, F.lit(True))


def row_constraint_violations(
    calendar: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    countries: DataFrame,
    fact: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Rows breaking at least one published row, key or reference rule, per
    star table."""
    cal_bad = calendar.agg(
        F.count_if(
            _not_true(F.col("mes").between(1, 12))
            | _not_true(F.col("trimestre").between(1, 4))
            | _not_true(F.col("dia_semana").between(0, 6))
        ).alias("n")
    ).select(F.lit("calendar_dimension").alias("tabla"), "n")
    cust_bad = customers.agg(
        F.count_if(
            F.col("pais").isNull()
            | _not_true(F.col("dias_de_vida") >= 0)
            | _not_true(F.col("ultima_compra") >= F.col("primera_compra"))
            | _not_true((F.col("cliente_id") == -1) == ~F.col("identificado"))
        ).alias("n")
    ).select(F.lit("customer_dimension").alias("tabla"), "n")
    prod_bad = products.agg(
        F.count_if(_not_true(F.col("tipo_linea").isin(LINE_TYPES)) | _not_true(F.col("precio_mediano") >= 0)).alias("n")
    ).select(F.lit("product_dimension").alias("tabla"), "n")

    def flag_ref(df, key, dim, dim_key, flag):
        keys = dim.select(F.col(dim_key).alias("_k")).distinct().withColumn(flag, F.lit(True))
        if key in SHORT_KEYS:
            keys = F.broadcast(keys)
        return df.join(keys, df[key] == keys["_k"], "left").drop("_k")

    inv = invoices.select("factura", "cliente_id", "fecha", "pais", "lineas", "skus_distintos")
    inv = flag_ref(inv, "cliente_id", customers, "cliente_id", "_c")
    inv = flag_ref(inv, "fecha", calendar, "fecha", "_f")
    inv = flag_ref(inv, "pais", countries, "pais", "_p")
    inv_bad = inv.agg(
        F.count_if(
            _not_true(F.col("lineas") > 0)
            | _not_true(F.col("skus_distintos") > 0)
            | (F.col("cliente_id").isNotNull() & F.col("_c").isNull())
            | (F.col("fecha").isNotNull() & F.col("_f").isNull())
            | (F.col("pais").isNotNull() & F.col("_p").isNull())
        ).alias("n")
    ).select(F.lit("invoice_header_fact").alias("tabla"), "n")

    # Row rules and the small dimensions (products, calendar, countries) are
    # checked per line; lines are then counted per (invoice, customer) so the
    # two large references are checked on that reduced table.  A missing
    # invoice or customer makes every line of its group invalid.
    lf = fact.select("factura", "sku", "cliente_id", "fecha", "fecha_hora", "hora", "pais", "tipo_linea", "naturaleza")
    lf = flag_ref(lf, "sku", products, "sku", "_s")
    lf = flag_ref(lf, "fecha", calendar, "fecha", "_f")
    lf = flag_ref(lf, "pais", countries, "pais", "_p")
    local_bad = (
        F.col("hora").isNull()
        | _not_true(F.col("hora").between(0, 23))
        | F.col("fecha").isNull()
        | _not_true(F.col("fecha") == F.to_date("fecha_hora"))
        | _not_true(F.col("tipo_linea").isin(LINE_TYPES))
        | _not_true(F.col("naturaleza").isin(NATURES))
        | _not_true((F.col("naturaleza") != "devolucion") | F.col("factura").startswith("C"))
        | (F.col("sku").isNotNull() & F.col("_s").isNull())
        | (F.col("fecha").isNotNull() & F.col("_f").isNull())
        | (F.col("pais").isNotNull() & F.col("_p").isNull())
    )
    groups = lf.groupBy("factura", "cliente_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(local_bad).alias("_bad")
    )
    groups = flag_ref(groups, "cliente_id", customers, "cliente_id", "_c")
    groups = flag_ref(groups, "factura", invoices, "factura", "_i")
    missing_ref = (F.col("cliente_id").isNotNull() & F.col("_c").isNull()) | (
        F.col("factura").isNotNull() & F.col("_i").isNull()
    )
    line_bad = groups.agg(
        F.coalesce(F.sum(F.when(missing_ref, F.col("_rows")).otherwise(F.col("_bad"))), F.lit(0)).alias("n")
    ).select(F.lit("line_fact").alias("tabla"), "n")
    out = cal_bad.unionByName(cust_bad).unionByName(prod_bad).unionByName(inv_bad).unionByName(line_bad)
    return out.select("tabla", F.col("n").cast("bigint").alias("filas_invalidas"))


#: The eight ordered stages of the cleaning trace and what each one counts.
TRACE_STAGES = [
    (1, "Filas en el Excel original", "Todo lo recibido, sin tocar"),
    (2, "Tras eliminar el solape entre hojas", "Cada dia queda solo en la hoja mas reciente que lo cubre"),
    (3, "Tras eliminar duplicados exactos", "Una fila por linea distinta"),
    (4, "Lineas que computan como ingreso", "Base de todas las cifras de ventas"),
    (5, "Lineas de devolucion", "Base de las cifras de devoluciones"),
    (6, "Bajas de inventario", "Fuera de ventas y de devoluciones"),
    (7, "Ajustes, comisiones y vouchers", "Cargos y abonos que no son mercancia"),
    (8, "Lineas sin cliente identificado", "Cuentan en ventas, no en los analisis de clientes"),
]


def cleaning_trace(raw: DataFrame, trimmed: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts at each of the eight cleaning stages."""
    c3 = fact.agg(
        F.count(F.lit(1)).alias("s3"),
        F.count_if(F.col("computa_ingreso") & (F.col("naturaleza") == "venta")).alias("s4"),
        F.count_if(F.col("naturaleza") == "devolucion").alias("s5"),
        F.count_if(F.col("naturaleza") == "baja_inventario").alias("s6"),
        F.count_if(~F.col("tipo_linea").isin("producto", "envio")).alias("s7"),
        F.count_if(F.col("cliente_id") == -1).alias("s8"),
    )
    wide = c3.withColumn("s1", raw.agg(F.count(F.lit(1))).scalar()).withColumn(
        "s2", trimmed.agg(F.count(F.lit(1))).scalar()
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(o).cast("int").alias("orden"),
                F.lit(name).alias("etapa"),
                F.col(f"s{o}").cast("bigint").alias("filas"),
                F.lit(detail).alias("detalle"),
            )
            for o, name, detail in TRACE_STAGES
        ]
    )
    return wide.select(F.explode(rows).alias("t")).select("t.*")


def cleaning_trace_diff(trace: DataFrame) -> DataFrame:
    """Difference of each stage with the previous one (eight rows)."""
    w = W.orderBy("orden")
    return trace.select(
        "orden", "etapa", "filas", (F.col("filas") - F.lag("filas").over(w)).alias("diferencia"), "detalle"
    )
