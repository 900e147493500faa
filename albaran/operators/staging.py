"""Staging: from raw sheet rows to cleaned, labelled invoice lines.

Nothing is deleted for being a return, an adjustment or a line without a
customer: lines are only labelled, each analysis filters for itself.  Only two
kinds of rows go away: the older sheet's copy of days a newer sheet also covers,
and exact rescans of the same line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.sources.tables import LINE_COLUMNS


def ordered_sheets(sheets: DataFrame) -> DataFrame:
    """Every sheet by first day, with the first day of the next sheet.

    Columns: source_sheet, first_day, last_day, frontera (date), next_sheet;
    the last two are null for the last sheet.  The catalogue holds one row per
    export sheet, so this plain window runs on a handful of rows.
    """
    w = W.orderBy("first_day", "source_sheet")
    return sheets.select(
        "source_sheet",
        "first_day",
        "last_day",
        F.lead("first_day").over(w).alias("frontera"),
        F.lead("source_sheet").over(w).alias("next_sheet"),
    ).orderBy("first_day", "source_sheet")


def sheet_boundaries(sheets: DataFrame) -> DataFrame:
    """Every sheet except the last, with the first day of the next sheet."""
    return ordered_sheets(sheets).where(F.col("frontera").isNotNull())


def overlap_days(sheets: DataFrame) -> DataFrame:
    """Each day that a sheet shares with the next one (dia, frontera)."""
    shared = sheet_boundaries(sheets).where("frontera <= last_day")
    return shared.select("frontera", F.explode(F.sequence("frontera", "last_day")).alias("dia"))


def literal_boundaries(sheets: DataFrame) -> list[tuple[str, object]]:
    """The (sheet, boundary) pairs of the catalogue, one per exported sheet, to
    be written into the predicate."""
    rows = sheet_boundaries(sheets).select("source_sheet", "frontera").collect()
    return [(r["source_sheet"], r["frontera"]) for r in rows]


def overlap_keep_condition(sheet: Column, ts: Column, boundaries: list[tuple[str, object]]) -> Column:
    """``AND`` over the sheets of ``NOT (sheet = S AND ts >= boundary(S))``,
    with SQL three-valued logic (an unknown result drops the row)."""
    terms = [
        ~((sheet == F.lit(name)) & (ts >= F.lit(boundary).cast("timestamp_ntz")))
        for name, boundary in boundaries
    ]
    if not terms:
        return F.lit(True)
    return F.coalesce(reduce(lambda a, b: a & b, terms), F.lit(False))


def overlap_keep_filter(sheet: Column, ts: Column, boundaries: list[tuple[str, object]]) -> Column:
    """The same rule as a filter predicate: ``sheet <> S OR ts < boundary(S)``
    for every sheet S.  A filter drops rows whose predicate is unknown, which
    is exactly the three-valued rule, and the plain comparisons can be pushed
    into the Parquet scan (no ``coalesce`` around them)."""
    terms = [(sheet != F.lit(name)) | (ts < F.lit(boundary).cast("timestamp_ntz")) for name, boundary in boundaries]
    if not terms:
        return F.lit(True)
    return reduce(lambda a, b: a & b, terms)


def overlap_trim(raw: DataFrame, sheets: DataFrame) -> DataFrame:
    """Drop the older sheet's copy of the days that the next sheet also covers.

    The catalogue of sheets becomes one literal predicate that Spark pushes
    into the Parquet scan; no join, no shuffle.
    """
    return raw.where(overlap_keep_filter(F.col("source_sheet"), F.col("InvoiceDate"), literal_boundaries(sheets)))


def exact_dedupe(trimmed: DataFrame, *derived: str, by_time: bool = False) -> DataFrame:
    """One row per distinct line over the eight line columns (sheet dropped);
    columns ``derived`` from them, such as the month, are kept.

    Lines are dealt by invoice, whose copies then meet.  The lines of an invoice
    stay side by side, so what they have in common takes little room in the
    shuffle and in tables written from it.  ``by_time``: each part holds a stretch
    of time, so that tables stored by month can be written from it as it is.
    """
    lines = trimmed.select(*LINE_COLUMNS, *derived)
    dealt = lines.repartitionByRange("InvoiceDate", "Invoice") if by_time else lines.repartition("Invoice")
    return dealt.distinct()


def name_counts(lines: DataFrame) -> DataFrame:
    """How often each normalised name stands for a stock code.

    Texts are counted as they stand first, and each different one is then tested
    and normalised once.
    """
    texts = lines.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("n"))
    return (
        texts.where(C.is_name_candidate(F.col("Description")))
        .groupBy("StockCode", C.normalised_description(F.col("Description")).alias("descripcion"))
        .agg(F.sum("n").alias("count"))
    )


def canonical_description(lines: DataFrame) -> DataFrame:
    """Most frequent normalised name per stock code; ties to the smallest name.

    All aggregations are partially combined before the shuffle, so a stock code
    holding a large share of the lines still reduces to one row per task and text.
    """
    counts = name_counts(lines)
    best = counts.groupBy("StockCode").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("descripcion").alias("d"))).alias("best")
    )
    return best.select("StockCode", F.col("best.d").alias("descripcion"))


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Typed and labelled lines, without the canonical product name."""
    return lines.select(
        F.col("Invoice").alias("factura"),
        F.col("StockCode").alias("sku"),
        F.col("Quantity").alias("cantidad"),
        F.col("Price").alias("precio_unitario"),
        F.col("InvoiceDate").alias("fecha_hora"),
        F.to_date("InvoiceDate").alias("fecha"),
        F.col("Customer_ID").alias("cliente_id"),
        F.trim(F.col("Country")).alias("pais"),
        C.line_amount(F.col("Quantity"), F.col("Price")).alias("importe"),
        C.line_type(F.col("StockCode")).alias("tipo_linea"),
        C.nature(F.col("Invoice"), F.col("Quantity")).alias("naturaleza"),
        F.col("Customer_ID").isNotNull().alias("cliente_identificado"),
        (F.col("Price") > 0).alias("precio_valido"),
    )


STAGING_COLUMNS = [
    "factura", "sku", "descripcion", "cantidad", "precio_unitario", "fecha_hora", "fecha",
    "cliente_id", "pais", "importe", "tipo_linea", "naturaleza", "cliente_identificado",
    "precio_valido",
]


def attach_description(labelled: DataFrame, canonical: DataFrame) -> DataFrame:
    """Add the canonical name of each line's stock code, 'SIN DESCRIPCION' when
    the code has none.

    The name table has one row per stock code.  Spark picks the join by its
    measured size, and splits the codes that hold a large share of the lines.
    """
    names = canonical.select(F.col("StockCode").alias("sku"), "descripcion")
    joined = labelled.join(names, "sku", "left")
    return joined.select(
        *[
            F.coalesce(F.col("descripcion"), F.lit(C.NO_NAME)).alias("descripcion")
            if c == "descripcion"
            else F.col(c)
            for c in STAGING_COLUMNS
        ]
    )


def staging_lines(deduped: DataFrame, canonical: DataFrame | None = None) -> DataFrame:
    """Cleaned, typed and labelled lines with their canonical product name."""
    if canonical is None:
        canonical = canonical_description(deduped)
    return attach_description(labelled_lines(deduped), canonical)
