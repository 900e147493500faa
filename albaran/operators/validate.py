"""Validation of offered line-fact rows before they are appended.

Each offered row (one per ``entrada_id``; a re-sent row is the same row) is
checked against the dimension keys and the published row rules.  Keys are
checked with left joins against the distinct dimension keys, so the checks are
distributed joins, not lookups on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from albaran.operators.quality import LINE_TYPES, NATURES, SHORT_KEYS

FLAGS = [
    "ok_sku", "ok_cliente", "ok_fecha", "ok_pais", "ok_hora", "ok_fecha_hora", "ok_tipo",
    "ok_naturaleza", "ok_devolucion",
]


def _has_key(df: DataFrame, col: str, dim: DataFrame, dim_col: str, flag: str) -> DataFrame:
    keys = dim.select(F.col(dim_col).alias("_key")).distinct().withColumn(flag, F.lit(True))
    if col in SHORT_KEYS:
        keys = F.broadcast(keys)
    joined = df.join(keys, df[col] == keys["_key"], "left").drop("_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def incoming_flags(
    incoming: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Offered rows, once per entrada_id, with one flag per rule and
    ``aceptada`` when every rule holds."""
    rows = incoming.dropDuplicates(["entrada_id"])
    rows = _has_key(rows, "sku", products, "sku", "ok_sku")
    rows = _has_key(rows, "cliente_id", customers, "cliente_id", "ok_cliente")
    rows = _has_key(rows, "fecha", calendar, "fecha", "ok_fecha")
    rows = _has_key(rows, "pais", countries, "pais", "ok_pais")
    rule = lambda c: F.coalesce(c, F.lit(False))
    rows = rows.select(
        "*",
        rule(F.col("hora").between(0, 23)).alias("ok_hora"),
        rule(F.col("fecha") == F.to_date("fecha_hora")).alias("ok_fecha_hora"),
        rule(F.col("tipo_linea").isin(LINE_TYPES)).alias("ok_tipo"),
        rule(F.col("naturaleza").isin(NATURES)).alias("ok_naturaleza"),
        rule((F.col("naturaleza") != "devolucion") | F.col("factura").startswith("C")).alias("ok_devolucion"),
    )
    accepted = F.lit(True)
    for flag in FLAGS:
        accepted = accepted & F.col(flag)
    return rows.withColumn("aceptada", accepted)


def failed_rules(flagged: DataFrame) -> DataFrame:
    """Rejected rows with the names of the rules they break."""
    names = F.array_compact(
        F.array(*[F.when(~F.col(flag), F.lit(flag[3:])) for flag in FLAGS])
    )
    return flagged.where(~F.col("aceptada")).withColumn("motivos", names)
