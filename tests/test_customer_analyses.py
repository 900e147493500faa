"""Affinities, return origins, segment migration, forecasts, invoice sizes and
transfer files against plain Python on small invented rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from random import Random

import pandas as pd
import pytest

from albaran.operators import affinity, customers, quality

FACT = (
    "factura string, sku string, cliente_id long, fecha date, fecha_hora timestamp_ntz, cantidad long, "
    "importe decimal(18,2), tipo_linea string, naturaleza string, computa_ingreso boolean"
)


def line(factura, sku, customer=1, at=None, units=1, amount=1, nature="venta"):
    return (factura, sku, customer, at and at.date(), at, units, Decimal(amount), "producto", nature, True)


def sales_of(fact):
    return fact.where("naturaleza = 'venta' AND cliente_id <> -1")


@pytest.fixture(scope="module")
def shop(spark):
    """Invented invoices over products of mixed case, with repeated lines."""
    pick = Random(7)
    skus = ["a", "B", "b", "C1", "C2", "ñ", "Z", "z9"]
    rows = []
    for i in range(300):
        for sku in pick.choices(skus, weights=[9, 8, 7, 5, 4, 3, 2, 1], k=pick.randint(1, 7)):
            rows.append(line(f"f{i}", sku, i % 23))
    products = spark.createDataFrame([(s, f"name {s}") for s in skus], "sku string, descripcion string")
    return rows, spark.createDataFrame(rows, FACT), products


def expected_pairs(rows, least):
    held = defaultdict(set)
    for r in rows:
        held[r[0]].add(r[1])
    seen = Counter(s for skus in held.values() for s in skus)
    pairs = Counter(p for skus in held.values() for p in combinations(sorted(skus), 2))
    half_up = lambda num, den: int((Decimal(num * 100) / den) + Decimal("0.5")) / 100
    return held, {
        (a, b): (n, half_up(n * len(held), seen[a] * seen[b])) for (a, b), n in pairs.items() if n >= least
    }


@pytest.mark.parametrize("chunk, held", [(65536, 4_000_000), (40, 10)])
def test_pairs_of_all_products(shop, chunk, held, monkeypatch):
    monkeypatch.setattr(affinity, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(affinity, "HELD_PAIRS", held)
    rows, fact, _ = shop
    got = {(r.sku_a, r.sku_b): (r.juntas, r.lift) for r in affinity.product_pairs(fact, 20).collect()}
    assert got == expected_pairs(rows, 20)[1]


def test_recommendations_are_the_best_products_not_bought(shop):
    rows, fact, products = shop
    links = defaultdict(list)
    for (a, b), (_, lift) in expected_pairs(rows, 5)[1].items():
        links[a].append((b, lift))
        links[b].append((a, lift))
    bought = defaultdict(set)
    for r in rows:
        bought[r[2]].add(r[1])
    want = set()
    for customer, own in bought.items():
        best = {}
        for sku in own:
            for other, lift in links[sku]:
                if other not in own:
                    best[other] = min(best.get(other, (0, "")), (-lift, sku))
        for i, (other, (minus, sku)) in enumerate(sorted(best.items(), key=lambda x: (x[1][0], x[0]))[:2], 1):
            want.add((customer, i, other, f"name {other}", sku, -minus))
    got = affinity.customer_recommendations(fact, fact, products, 5, k=2)
    assert {tuple(r) for r in got.collect()} == want


def test_recommendations_do_not_depend_on_how_many_links_are_looked_at_first(shop, monkeypatch):
    _, fact, products = shop
    found = []
    for first in (1, 3, 1000):
        monkeypatch.setattr(affinity, "FIRST_LINKS", first)
        found.append({tuple(r) for r in affinity.customer_recommendations(fact, fact, products, 5, k=2).collect()})
    assert found[0] and found[0] == found[1] == found[2]


def test_invoices_become_one_list_per_product_not_a_row_per_pair():
    rows = pd.DataFrame([(f"{n}", code) for n in range(50) for code in range(20)], columns=["factura", "code"])
    (lists,) = affinity._partners_of_chunk(rows)
    assert lists.num_rows == 19 and len(lists.column(1).flatten()) == 50 * 190


def test_families_follow_chains(spark):
    chain = [f"p{i:02}" for i in range(20)]
    rows = [line(f"{a}-{n}", s) for a, b in zip(chain, chain[1:]) for n in range(2) for s in (a, b)]
    rows += [line(f"x{n}", s) for n in range(2) for s in ("X", "x")] + [line("alone", "Q")]
    products = spark.createDataFrame([("X", "big x")], "sku string, descripcion string")
    got = {r.sku: tuple(r)[1:] for r in affinity.product_families(
        spark.createDataFrame(rows, FACT), products, min_juntas=2, min_lift=1).collect()}
    assert got == {s: (None, "p00", 20, 38) for s in chain} | {"X": ("big x", "X", 2, 2), "x": (None, "X", 2, 2)}


def test_returns_meet_the_latest_earlier_sale(spark):
    t = lambda day, hour=9: dt.datetime(2024, 1, day, hour)
    back = lambda *a, **k: line(*a, units=-2, amount=-3, nature="devolucion", **k)
    fact = spark.createDataFrame([
        line("1", "a", at=t(1)), line("2", "a", at=t(5)), line("3", "a", at=t(5)), line("4", "a", at=t(9)),
        line("5", "A", at=t(6)), line("6", "a", at=None), line("7", "a", customer=2, at=t(6)),
        back("C1", "a", at=t(7, 1)), back("C1", "a", at=t(8)), back("C2", "a", at=t(5)), back("C3", "b", at=t(7)),
        back("C4", "a", at=None), back("C5", "a", customer=-1, at=t(7)),
    ], FACT)
    got = {r.factura: (r.unidades, r.importe, r.factura_venta, r.dias)
           for r in customers.return_origins(fact, sales_of(fact)).collect()}
    assert got == {"C1": (4, 6, "3", 2), "C2": (2, 3, "3", 0), "C3": (2, 3, None, None), "C4": (2, 3, None, None)}


def test_segments_between_years(spark):
    d = dt.date
    sheets = spark.createDataFrame(
        [("one", d(2021, 1, 1), d(2022, 1, 9)), ("two", d(2022, 1, 1), d(2022, 12, 31))],
        "source_sheet string, first_day date, last_day date",
    )
    at = lambda y, m=6: dt.datetime(y, m, 1)
    rows = [line("1", "a", 1, at(2021), amount=5), line("2", "a", 1, at(2022), amount=7),
            line("3", "a", 2, at(2021), amount=2), line("4", "a", 3, at(2022, 1), amount=4), line("5", "a", 4)]
    got = customers.rfm_segment_migration(spark.createDataFrame(rows, FACT), sheets).collect()
    assert {r.ejercicio for r in got} == {"two"} and sum(r.clientes for r in got) == 3
    assert sum(r.gasto_anterior for r in got) == 7 and sum(r.gasto_actual for r in got) == 11
    lost = [r for r in got if r.segmento_actual == customers.NO_SALES]
    assert [(r.clientes, r.gasto_anterior, r.gasto_actual) for r in lost] == [(1, 2, 0)]


def test_back_test_ignores_later_amounts(spark):
    at = lambda month: dt.datetime(2024, month, 1)
    base = [line("1", "a", 1, at(1), amount=100), line("2", "a", 2, at(2), amount=10)]
    run = lambda late: {r.cliente_id: r for r in customers.customer_value_forecast(
        spark.createDataFrame(base + late, FACT)).collect()}
    one = run([line("3", "a", 3, at(12), amount=5)])
    two = run([line("3", "a", 1, at(12), amount=900)])
    assert one[1].prueba_prevista == two[1].prueba_prevista > one[2].prueba_prevista > 0
    assert one[3].prueba_prevista is None and one[3].prueba_real == 5 and one[1].prueba_real == 0
    assert two[1].gasto_previsto > one[1].gasto_previsto


def test_invoice_sizes(spark):
    rows = [line("1", "a", units=5), line("1", "a", units=5), line("1", "b"), line("2", "a", amount=4)]
    got = {(r.medida, r.valor): (r.casos, r.importe, r.pct_acumulado)
           for r in customers.invoice_size_profile(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {
        ("lineas_por_factura", 1): (1, 4, 50.0), ("lineas_por_factura", 3): (1, 3, 100.0),
        ("productos_por_factura", 1): (1, 4, 50.0), ("productos_por_factura", 2): (1, 3, 100.0),
        ("unidades_por_linea", 1): (2, 5, 50.0), ("unidades_por_linea", 5): (2, 2, 100.0),
    }


def test_null_and_repeated_keys_are_counted(spark):
    tables = {name: spark.createDataFrame([("x",)], f"{key} string") for name, key in quality.STAR_KEYS.items()}
    tables["product_dimension"] = spark.createDataFrame([("a",), ("A",), ("a",), (None,), ("a ",)], "sku string")
    got = {r.tabla: tuple(r)[2:] for r in quality.star_key_check(tables).collect()}
    assert got.pop("product_dimension") == (5, 1, 1, False)
    assert set(got.values()) == {(1, 0, 0, True)}
