"""Cleaning and labelling rules on small hand-written lines, odd rows included.

The invoice lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators import staging as S
from albaran.operators import star
from albaran.sources.tables import RAW_SCHEMA, SHEETS_SCHEMA

T0 = dt.datetime(2022, 11, 30, 10, 0)
T_OVERLAP = dt.datetime(2022, 12, 3, 10, 0)
T_LATE = dt.datetime(2023, 12, 5, 9, 0)


def raw(spark, rows):
    full = []
    for r in rows:
        d = dict(Invoice="1", StockCode="10000", Description="MUG", Quantity=1, InvoiceDate=T0, Price=1.0,
                 Customer_ID=1.0, Country="United Kingdom", source_sheet="Year 2021-2022")
        d.update(r)
        full.append(tuple(d[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


def sheets(spark):
    # listed out of order on purpose: the rule orders by first day
    return spark.createDataFrame(
        [
            ("Year 2023-2024", dt.date(2023, 12, 1), dt.date(2024, 12, 9)),
            ("Year 2021-2022", dt.date(2021, 12, 1), dt.date(2022, 12, 9)),
            ("Year 2022-2023", dt.date(2022, 12, 1), dt.date(2023, 12, 9)),
        ],
        SHEETS_SCHEMA,
    )


def test_overlap_trim_three_valued_logic(spark):
    rows = raw(
        spark,
        [
            dict(Invoice="keep_old_before", InvoiceDate=T0),
            dict(Invoice="drop_old_overlap", InvoiceDate=T_OVERLAP),
            dict(Invoice="keep_new_overlap", InvoiceDate=T_OVERLAP, source_sheet="Year 2022-2023"),
            dict(Invoice="drop_old_undated", InvoiceDate=None),
            dict(Invoice="keep_last_undated", InvoiceDate=None, source_sheet="Year 2023-2024"),
            dict(Invoice="keep_null_sheet_early", source_sheet=None, InvoiceDate=T0),
            dict(Invoice="drop_null_sheet_late", source_sheet=None, InvoiceDate=T_LATE),
            dict(Invoice="drop_null_sheet_undated", source_sheet=None, InvoiceDate=None),
            dict(Invoice="keep_unknown_sheet", source_sheet="year 2021-2022", InvoiceDate=T_LATE),
        ],
    )
    kept = {r["Invoice"] for r in S.overlap_trim(rows, sheets(spark)).collect()}
    assert kept == {
        "keep_old_before", "keep_new_overlap", "keep_last_undated", "keep_null_sheet_early", "keep_unknown_sheet",
    }


def test_overlap_trim_join_fallback_agrees(spark):
    rows = raw(
        spark,
        [
            dict(Invoice="a", InvoiceDate=T0),
            dict(Invoice="b", InvoiceDate=T_OVERLAP),
            dict(Invoice="c", InvoiceDate=None),
            dict(Invoice="d", source_sheet=None, InvoiceDate=T0),
            dict(Invoice="e", source_sheet=None, InvoiceDate=T_LATE),
            dict(Invoice="f", source_sheet="Year 2023-2024", InvoiceDate=None),
        ],
    )
    assert {r["Invoice"] for r in S.overlap_trim(rows, sheets(spark)).collect()} == {"a", "d", "f"}


def test_exact_dedupe_keeps_distinct_lines_and_drops_sheet(spark):
    rows = raw(
        spark,
        [
            dict(Invoice="1"),
            dict(Invoice="1"),
            dict(Invoice="1", source_sheet="Year 2022-2023"),
            dict(Invoice="1", Country="United Kingdom "),
            dict(Invoice="1", Customer_ID=None),
            dict(Invoice="1", Customer_ID=None),
            dict(Invoice="1", Description=None),
        ],
    )
    out = S.exact_dedupe(rows)
    assert "source_sheet" not in out.columns
    assert out.count() == 4


def test_line_type_and_nature(spark):
    codes = {
        "POST": "envio", "post": "envio", "Dot": "envio", "C2": "envio",
        "gift_0001_20": "voucher", "GIFTX": "producto", "m": "ajuste", "ADJUST": "ajuste",
        "ADJUST2": "producto", "BANK CHARGES": "ajuste", "TEST001": "prueba", "85123A": "producto",
    }
    df = spark.createDataFrame([(k,) for k in codes], "code string")
    got = {r["code"]: r["t"] for r in df.select("code", C.line_type(F.col("code")).alias("t")).collect()}
    assert got == codes

    cases = [("C100", -1, "devolucion"), ("C100", 2, "devolucion"), ("c100", -1, "baja_inventario"),
             ("c100", 1, "venta"), ("A5", 1, "venta"), ("100", -3, "baja_inventario"), ("100", 0, "venta")]
    df = spark.createDataFrame([(i, q) for i, q, _ in cases], "inv string, q bigint")
    got = [r["n"] for r in df.select(C.nature(F.col("inv"), F.col("q")).alias("n")).collect()]
    assert got == [n for _, _, n in cases]


def test_amount_rounds_half_away_from_zero(spark):
    rows = [(3, 0.335), (-3, 0.335), (1, 0.005), (7, 0.001), (80000, 1.25), (1, 1.005), (1, 2.675), (-1, 1.005)]
    df = spark.createDataFrame(rows, "q bigint, p double")
    got = [r["a"] for r in df.select(C.line_amount(F.col("q"), F.col("p")).alias("a")).collect()]
    # 1.005 and 2.675 are stored as doubles slightly below the half cent; the
    # price is taken as written, so they round up.
    assert got == [Decimal(x) for x in ("1.01", "-1.01", "0.01", "0.01", "100000.00", "1.01", "2.68", "-1.01")]


def test_canonical_description(spark):
    nbsp = " "
    rows = raw(
        spark,
        [
            dict(StockCode="A", Description="red  mug", Quantity=1),
            dict(StockCode="A", Description="RED\tMUG ", Quantity=2),
            dict(StockCode="A", Description="blue mug", Quantity=3),
            dict(StockCode="A", Description="check", Quantity=4),
            dict(StockCode="A", Description=" ?? ", Quantity=5),
            dict(StockCode="A", Description="damaged", Quantity=6),
            dict(StockCode="A", Description="Damages", Quantity=7),
            dict(StockCode="B", Description="zeta", Quantity=1),
            dict(StockCode="B", Description="alfa", Quantity=2),
            dict(StockCode="C", Description="found", Quantity=1),
            dict(StockCode="C", Description="   ", Quantity=2),
            dict(StockCode="C", Description=None, Quantity=3),
            dict(StockCode="D", Description=f"tea{nbsp}pot", Quantity=1),
            dict(StockCode="d", Description="other", Quantity=1),
        ],
    )
    canon = {r["StockCode"]: r["descripcion"] for r in S.canonical_description(S.exact_dedupe(rows)).collect()}
    assert canon == {"A": "RED MUG", "B": "ALFA", "D": f"TEA{nbsp}POT", "d": "OTHER"}
    staged = S.staging_lines(S.exact_dedupe(rows))
    names = {r["sku"]: r["descripcion"] for r in staged.collect()}
    assert names["C"] == "SIN DESCRIPCION"


def test_staging_and_line_fact_columns(spark):
    rows = raw(
        spark,
        [
            dict(Invoice="C9", StockCode="POST", Quantity=-1, Price=5.0, Customer_ID=None, Country=" France"),
            dict(Invoice="9", Price=0.0, InvoiceDate=None),
        ],
    )
    staged = S.staging_lines(S.exact_dedupe(rows))
    fact = star.line_fact(staged)
    by_inv = {r["factura"]: r for r in fact.collect()}
    ret = by_inv["C9"]
    assert ret["cliente_id"] == -1 and ret["pais"] == "France" and ret["naturaleza"] == "devolucion"
    assert ret["computa_ingreso"] is True and ret["importe"] == Decimal("-5.00") and ret["hora"] == 10
    free = by_inv["9"]
    assert free["hora"] is None and free["fecha"] is None and free["computa_ingreso"] is False


def test_customer_dimension_main_country_and_sentinel(spark):
    rows = raw(
        spark,
        [
            dict(Invoice="1", Customer_ID=7.0, Country="France", Quantity=10, Price=1.0, InvoiceDate=dt.datetime(2022, 1, 1)),
            dict(Invoice="2", Customer_ID=7.0, Country="Spain", Quantity=5, Price=1.0, InvoiceDate=dt.datetime(2022, 1, 5)),
            dict(Invoice="C3", Customer_ID=7.0, Country="France", Quantity=-8, Price=1.0, InvoiceDate=dt.datetime(2022, 2, 1)),
            dict(Invoice="4", Customer_ID=None, Country="Spain"),
        ],
    )
    dim = {r["cliente_id"]: r for r in star.customer_dimension(S.staging_lines(S.exact_dedupe(rows))).collect()}
    assert dim[7]["pais"] == "Spain"  # France nets 2 after the return, Spain 5
    assert dim[7]["dias_de_vida"] == 31
    assert dim[-1]["pais"] == "Desconocido" and dim[-1]["identificado"] is False
    assert set(dim) == {7, -1}


def test_product_median_price(spark):
    rows = raw(
        spark,
        [dict(StockCode="P", Invoice=str(i), Price=p) for i, p in enumerate([1.25, 1.26, 9.0, 0.5, -1.0, 0.0])]
        + [dict(StockCode="Q", Invoice="q", Price=0.0)]
        + [dict(StockCode="R", Invoice=f"r{i}", Price=p) for i, p in enumerate([2.0, 2.0, 3.0])],
    )
    dim = {r["sku"]: r["precio_mediano"] for r in star.product_dimension(S.staging_lines(S.exact_dedupe(rows))).collect()}
    # P valid prices 0.5, 1.25, 1.26, 9.0: mean of 1.25 and 1.26 = 1.255 -> 1.26
    assert dim == {"P": Decimal("1.26"), "Q": None, "R": Decimal("2.00")}


def test_calendar_is_continuous(spark):
    rows = raw(
        spark,
        [dict(InvoiceDate=dt.datetime(2022, 12, 30)), dict(InvoiceDate=dt.datetime(2023, 1, 2)), dict(InvoiceDate=None)],
    )
    cal = star.calendar_dimension(S.labelled_lines(S.exact_dedupe(rows))).orderBy("fecha").collect()
    assert [r["fecha"].day for r in cal] == [30, 31, 1, 2]
    first = cal[0]
    assert (first["nombre_dia"], first["dia_semana"], first["nombre_mes"], first["es_temporada_alta"]) == (
        "Viernes", 5, "Diciembre", True,
    )
    assert cal[1]["es_fin_semana"] is True and cal[1]["nombre_dia"] == "Sabado"


def test_lines_get_their_name_or_none(spark):
    rows = raw(spark, [dict(StockCode="A", Description="mug"), dict(StockCode="B", Description="check")])
    lines = S.exact_dedupe(rows)
    canon = S.canonical_description(lines)
    named = {r["sku"]: r["descripcion"] for r in S.attach_description(S.labelled_lines(lines), canon).collect()}
    assert named == {"A": "MUG", "B": "SIN DESCRIPCION"}
