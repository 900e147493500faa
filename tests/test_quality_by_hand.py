"""Profiles, checks and traces on raw lines and star tables written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators import quality as Q
from albaran.operators import staging as S
from albaran.operators import star
from albaran.sources.tables import RAW_SCHEMA, SHEETS_SCHEMA
from tests.plain import COUNTRIES, check

AT = lambda month, day, hour=9: dt.datetime(2022, month, day, hour)
A, B = "first half", "second half"
SHEETS = [(A, dt.date(2022, 1, 1), dt.date(2022, 7, 3)), (B, dt.date(2022, 7, 1), dt.date(2022, 12, 31))]
RAW = [
    ("1", "10000", "CUP", 2, AT(1, 5), 1.5, 7.0, "France", A),
    ("1", "10000", "CUP", 2, AT(1, 5), 1.5, 7.0, "France", A),  # rescanned
    ("1", "10001", " cup ", 1, AT(1, 5), 0.0, 7.0, "France", A),
    ("2", "10001", "Saucer", 3, AT(7, 2), 2.0, None, "Japan", A),  # again in the next sheet
    ("2", "10001", "Saucer", 3, AT(7, 2), 2.0, None, "Japan", B),
    ("3", "10000", "Cup", 4, AT(7, 9), 0.0499, 8.0, "France", B),
    ("C4", "10000", "cup", -1, AT(8, 1), 1.5, 7.0, "France", B),
    ("5", "10001", "damaged", -5, AT(8, 2), 0.0, None, "France", B),
    ("6", "POST", "Postage", 1, AT(8, 3), 4.0, 8.0, "France", None),
    ("7", "M", None, 1, AT(8, 3, 10), -9.0, None, "France", B),
    ("8", "M", "Manual", 1, None, 2.0, None, "France", A),
    ("9", "10002", "Damaged", 1, AT(9, 1), 1.0, None, "France", B),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA)


@pytest.fixture(scope="module")
def sheets(spark):
    return spark.createDataFrame(SHEETS, SHEETS_SCHEMA)


def test_amounts_round_once(spark):
    prices = spark.createDataFrame([(1, 0.00499999), (1, 0.005), (-1, 0.005), (3, 1.00499999), (10**12, 0.00000001)], "q long, p double")
    found = [r[0] for r in prices.select(C.line_amount(F.col("q"), F.col("p"))).collect()]
    assert found == [Decimal(x) for x in ("0.00", "0.01", "-0.01", "3.01", "10000.00")]


@pytest.fixture(scope="module")
def tables(spark, raw, sheets):
    lines = S.exact_dedupe(S.overlap_trim(raw, sheets))
    staging = S.staging_lines(lines).cache()
    return staging, star.line_fact(staging)


def test_cleaning_trace(raw, sheets, tables):
    trace = Q.cleaning_trace(raw, S.overlap_trim(raw, sheets), tables[1])
    # gone: the copy of 2 July, the undated line of the older sheet and the line
    # without a sheet dated after the boundary; then the rescan
    counts = [12, 9, 8, 4, 1, 1, 1, 4]
    assert [(r.orden, r.filas) for r in trace.orderBy("orden").collect()] == list(enumerate(counts, 1))
    steps = [r.diferencia for r in Q.cleaning_trace_diff(trace).orderBy("orden").collect()]
    assert steps == [None, *(b - a for a, b in zip(counts, counts[1:]))]


def test_countries_and_invoices(spark, tables):
    regions = spark.createDataFrame(COUNTRIES[:2], "pais string, region string, es_mercado_local boolean")
    check(star.country_dimension(tables[0], regions), [("France", "Resto de Europa", False), ("Japan", "Sin clasificar", False)])
    found = {r.factura: tuple(r)[1:] for r in star.invoice_header_fact(tables[1]).collect()}
    assert found["1"] == (7, dt.date(2022, 1, 5), AT(1, 5), "France", 2, 2, 2, Decimal("3.00"), False)
    assert found["C4"] == (7, dt.date(2022, 8, 1), AT(8, 1), "France", 1, 1, -1, Decimal("-1.50"), True)
    assert found["7"] == (-1, dt.date(2022, 8, 3), AT(8, 3, 10), "France", 1, 1, None, None, False)


def dimensions(staging):
    return star.product_dimension(staging), star.customer_dimension(staging), star.calendar_dimension(staging)


def test_build_checks_find_each_fault(raw, sheets, tables):
    staging, fact = tables
    products, customers, days = dimensions(staging)

    def failed(fact=fact, products=products, customers=customers, days=days):
        return {r.chequeo: r.obtenido for r in Q.build_checks(fact, products, customers, days, sheets, raw).collect() if not r.ok}

    assert failed() == {}
    late = fact.withColumn("fecha", F.when(F.col("factura") == "3", F.lit(dt.date(2031, 1, 1))).otherwise(F.col("fecha")))
    assert failed(late) == {"fuera_de_rango": 1, "ri_fecha": 1}
    assert failed(fact.withColumn("importe", F.nullif("importe", F.lit(Decimal("3.00"))))) == {"importes_nulos": 1}
    assert failed(products=products.where("sku <> '10000'")) == {"ri_producto": 3}
    assert failed(customers=customers.where("cliente_id <> 7")) == {"ri_cliente": 3}
    assert failed(customers=customers.union(customers.where("cliente_id = 7"))) == {"clientes_duplicados": 1}
    assert failed(fact.where("factura <> '2'")) == {"solape": -1}
    free = fact.withColumn("precio_unitario", F.when(F.col("factura") == "3", 0.0).otherwise(F.col("precio_unitario")))
    assert failed(free) == {"precio_no_positivo": 1}


def test_row_rules_find_each_fault(spark, tables):
    staging, fact = tables
    products, customers, days = dimensions(staging)
    countries = spark.createDataFrame(COUNTRIES, "pais string, region string, es_mercado_local boolean")
    invoices = star.invoice_header_fact(fact)

    def broken(**new):
        own = {"days": days, "customers": customers, "products": products, "countries": countries, "fact": fact, "invoices": invoices} | new
        return {r.tabla: r.filas_invalidas for r in Q.row_constraint_violations(*own.values()).collect() if r.filas_invalidas}

    assert broken() == {}
    assert broken(days=days.withColumn("mes", F.when(F.col("fecha") == dt.date(2022, 2, 1), 13).otherwise(F.col("mes")))) == {"calendar_dimension": 1}
    assert broken(customers=customers.withColumn("dias_de_vida", F.lit(-1))) == {"customer_dimension": 3}
    assert broken(products=products.withColumn("tipo_linea", F.lit("otro"))) == {"product_dimension": products.count()}
    assert broken(countries=countries.where("pais <> 'Japan'")) == {"line_fact": 1, "invoice_header_fact": 1}
    assert broken(invoices=invoices.where("factura <> '1'")) == {"line_fact": 2}
    assert broken(fact=fact.withColumn("hora", F.when(F.col("factura") == "3", 24).otherwise(F.col("hora")))) == {"line_fact": 1}
    assert broken(fact=fact.withColumn("naturaleza", F.lit("devolucion"))) == {"line_fact": 7}
