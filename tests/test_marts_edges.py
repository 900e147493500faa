"""Marts and dashboard views on small line facts built here (made up for the
tests), covering the edge cases: missing months, months without returns, one
product above 80 %, few customers, empty selections."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from albaran.operators import live as LV
from albaran.operators import marts as M
from albaran.operators import shapes as H

FACT_SCHEMA = (
    "factura string, sku string, cliente_id bigint, fecha date, fecha_hora timestamp_ntz, hora int, "
    "pais string, cantidad bigint, precio_unitario double, importe decimal(18,2), tipo_linea string, "
    "naturaleza string, precio_valido boolean, computa_ingreso boolean"
)


def fact(spark, rows):
    out = []
    for r in rows:
        d = dict(factura="1", sku="A", cliente_id=1, fecha=dt.date(2023, 1, 10), hora=10, pais="United Kingdom",
                 cantidad=1, precio_unitario=1.0, importe=Decimal("1.00"), tipo_linea="producto",
                 naturaleza="venta", precio_valido=True)
        d.update(r)
        d["fecha_hora"] = dt.datetime.combine(d["fecha"], dt.time(d["hora"])) if d["fecha"] else None
        d["computa_ingreso"] = d["tipo_linea"] in ("producto", "envio") and d["precio_valido"]
        out.append(tuple(d[c.split()[0]] for c in FACT_SCHEMA.split(", ")))
    return spark.createDataFrame(out, FACT_SCHEMA)


def test_monthly_mart_positional_and_null_returns(spark):
    f = fact(
        spark,
        [
            dict(factura="1", fecha=dt.date(2023, 1, 5), importe=Decimal("100.00")),
            dict(factura="C1", fecha=dt.date(2023, 1, 6), importe=Decimal("-10.00"), naturaleza="devolucion", cantidad=-1),
            dict(factura="2", fecha=dt.date(2023, 3, 5), importe=Decimal("150.00")),
            dict(factura="3", fecha=dt.date(2023, 4, 5), importe=Decimal("0.01"), cliente_id=-1),
        ],
    )
    rows = {r["anio_mes"]: r for r in M.monthly_sales_mart(f).collect()}
    assert set(rows) == {"2023-01", "2023-03", "2023-04"}
    assert rows["2023-01"]["facturacion_neta"] == Decimal("90.00")
    assert rows["2023-03"]["devoluciones"] is None and rows["2023-03"]["facturacion_neta"] is None
    assert rows["2023-03"]["var_mes_pct"] == 50.0  # February is missing: compared with January
    assert rows["2023-01"]["var_mes_pct"] is None and rows["2023-04"]["clientes"] == 0
    assert rows["2023-03"]["media_movil_3m"] == 125.0
    assert rows["2023-01"]["etiqueta"] == "Enero 2023"


def test_abc_with_dominant_product(spark):
    f = fact(
        spark,
        [
            dict(sku="BIG", importe=Decimal("900.00")),
            dict(sku="T1", importe=Decimal("40.00")),
            dict(sku="T2", importe=Decimal("40.00")),
            dict(sku="S", importe=Decimal("20.00")),
            dict(sku="NEG", importe=Decimal("-5.00"), naturaleza="devolucion", factura="C9"),
        ],
    )
    products = spark.createDataFrame([("BIG", "BIG ONE", Decimal("1.00"))], "sku string, descripcion string, precio_mediano decimal(10,2)")
    rows = {r["sku"]: r for r in M.product_abc_mart(f, products).collect()}
    assert set(rows) == {"BIG", "T1", "T2", "S"}
    assert rows["BIG"]["pct_acumulado"] == 90.0 and rows["BIG"]["clase_abc"] == "B"
    assert rows["T1"]["pct_acumulado"] == rows["T2"]["pct_acumulado"] == 98.0
    assert rows["S"]["clase_abc"] == "C" and rows["T1"]["descripcion"] is None


def test_rfm_with_one_customer(spark):
    f = fact(spark, [dict(cliente_id=5, factura="1"), dict(cliente_id=5, factura="2", fecha=dt.date(2023, 1, 12))])
    customers = spark.createDataFrame([(5, "Spain")], "cliente_id bigint, pais string")
    (row,) = M.rfm_mart(f, customers).collect()
    assert (row["r"], row["f"], row["m"], row["segmento"]) == (5, 1, 1, "Nuevos prometedores")
    assert row["recencia_dias"] == 1 and row["frecuencia"] == 2 and row["pais"] == "Spain"


def test_selection_windows_and_empty_selection(spark):
    f = fact(
        spark,
        [
            dict(factura="1", fecha=dt.date(2023, 1, 31), pais="France", importe=Decimal("10.00")),
            dict(factura="2", fecha=dt.date(2023, 2, 1), pais="France", importe=Decimal("20.00")),
            dict(factura="3", fecha=dt.date(2023, 2, 1), pais="Japan", importe=Decimal("30.00")),
            dict(factura="4", fecha=None, pais="France", importe=Decimal("40.00")),
        ],
    )
    countries = spark.createDataFrame(
        [("France", "Resto de Europa", False), ("Japan", "Asia-Pacifico", False)],
        "pais string, region string, es_mercado_local boolean",
    )
    filters = spark.createDataFrame(
        [
            (1, "all", dt.date(2023, 1, 1), dt.date(2023, 12, 31), None, None),
            (2, "france", dt.date(2023, 1, 15), dt.date(2023, 2, 1), ["France", "France"], ["Asia-Pacifico"]),
            (3, "asia", dt.date(2023, 2, 1), dt.date(2023, 2, 1), [], ["Asia-Pacifico"]),
            (4, "nowhere", dt.date(2023, 1, 1), dt.date(2023, 12, 31), None, ["America"]),
            (5, "empty", dt.date(2030, 1, 1), dt.date(2030, 1, 31), None, None),
        ],
        "filter_id bigint, etiqueta string, desde date, hasta date, paises array<string>, regiones array<string>",
    )
    resolved = {r["filter_id"]: (r["todos"], r["paises"]) for r in LV.filter_countries(filters, countries).collect()}
    assert resolved == {1: (True, []), 2: (False, ["France"]), 3: (False, ["Japan"]), 4: (False, []), 5: (True, [])}
    lines = LV.window_lines(f, filters, countries)
    kpis = {r["filter_id"]: r for r in LV.live_kpis(lines, filters).collect()}
    assert kpis[1]["facturacion"] == Decimal("60.00")
    assert kpis[2]["facturacion"] == Decimal("30.00") and kpis[2]["facturas"] == 2
    assert kpis[3]["facturacion"] == Decimal("30.00")
    assert kpis[4]["facturacion"] == Decimal("0.00") and kpis[5]["ticket_medio"] == 0.0
    series = {(r["filter_id"], r["mes"].month): r["mes_parcial"] for r in LV.live_monthly_series(lines, filters).collect()}
    assert series[(2, 1)] is True and series[(2, 2)] is True and series[(1, 1)] is False
    champs = {r["filter_id"]: r["n_campeones"] for r in H.champions_share(H.live_segment_summary(LV.live_rfm(lines, spark.createDataFrame([(1, "France")], "cliente_id bigint, pais string"))), filters).collect()}
    assert set(champs) == {1, 2, 3, 4, 5} and champs[5] == 0


def test_ad_hoc_selection(spark):
    f = fact(
        spark,
        [
            dict(factura="1", fecha=dt.date(2023, 1, 31), pais="France", importe=Decimal("10.00")),
            dict(factura="2", fecha=dt.date(2023, 2, 1), pais="Japan", importe=Decimal("30.00")),
        ],
    )
    countries = spark.createDataFrame(
        [("France", "Resto de Europa", False), ("Japan", "Asia-Pacifico", False)],
        "pais string, region string, es_mercado_local boolean",
    )
    sel = LV.selection(spark, dt.date(2023, 1, 1), dt.date(2023, 3, 31), regiones=["Asia-Pacifico"])
    (row,) = LV.live_kpis(LV.window_lines(f, sel, countries), sel).collect()
    assert row["facturacion"] == Decimal("30.00") and row["paises"] == 1


def test_row_constraints_count_lines_with_missing_references(spark):
    from albaran.operators import quality as Q
    from albaran.operators import star

    f = fact(
        spark,
        [
            dict(factura="1", cliente_id=5, importe=Decimal("1.00")),
            dict(factura="1", cliente_id=5, sku="B", importe=Decimal("2.00")),
            dict(factura="2", cliente_id=6, importe=Decimal("3.00")),   # customer 6 missing
            dict(factura="3", cliente_id=5, hora=10, naturaleza="devolucion"),  # return without C
        ],
    )
    invoices = star.invoice_header_fact(f).where("factura <> '1'")   # invoice 1 missing
    calendar = spark.createDataFrame([(dt.date(2023, 1, 10), 2023, 1, 1, 0)], "fecha date, anio int, mes int, trimestre int, dia_semana int")
    customers = spark.createDataFrame(
        [(5, "France", None, None, None, True), (-1, "Desconocido", None, None, None, False)],
        "cliente_id bigint, pais string, primera_compra date, ultima_compra date, dias_de_vida int, identificado boolean",
    )
    products = spark.createDataFrame([("A", "producto", None)], "sku string, tipo_linea string, precio_mediano decimal(10,2)")
    countries = spark.createDataFrame([("United Kingdom",)], "pais string")
    out = {r["tabla"]: r["filas_invalidas"] for r in Q.row_constraint_violations(calendar, customers, products, countries, f, invoices).collect()}
    # invoice 1 (2 lines) missing, customer 6 (1 line) missing, return without C (1 line)
    assert out["line_fact"] == 4
