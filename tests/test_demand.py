"""Demand forecasts on made-up sales whose future is known."""

from __future__ import annotations

import datetime as dt
from random import Random

import pytest

from albaran.operators import demand

SCHEMA = "sku string, fecha date, cantidad long, tipo_linea string, naturaleza string, computa_ingreso boolean"
END = dt.date(2024, 12, 9)


def forecast(spark, sales) -> dict:
    rows = [(sku, age is not None and END - dt.timedelta(days=age) or None, n, "producto", "venta", True) for sku, age, n in sales]
    out = demand.product_demand_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len({r.sku for r in out})
    return {r.sku: r for r in out}


def test_steady_new_and_undated_products(spark):
    steady = [("steady", age, 2) for age in range(1000)]
    got = forecast(spark, [*steady, ("new", 5, 40), ("old", 900, 7), ("never dated", None, 5)])
    assert set(got) == {"steady", "new", "old"}
    assert got["steady"].unidades_previstas == pytest.approx(180, rel=0.01) and got["steady"].prueba_real == 180
    assert got["steady"].prueba_prevista == pytest.approx(180, rel=0.01)
    assert got["new"].prueba_prevista is None and got["new"].prueba_stock is None and got["new"].prueba_real == 40
    assert got["old"].prueba_real == 0 and 0 < got["old"].unidades_previstas < 2
    assert all(r.stock >= 0 for r in got.values())


def test_short_history_and_no_sales(spark):
    assert forecast(spark, []) == {}
    (row,) = forecast(spark, [("a", 0, 1)]).values()
    assert row.unidades_previstas == pytest.approx(90) and row.stock > 90 and row.prueba_prevista is None


def test_seasonal_demand_is_closer_than_last_year_and_covered(spark):
    pick, sales = Random(1), []
    for i in range(300):
        rate = pick.uniform(0.02, 0.3)
        for age in range(1090):
            busy = 2 if (END - dt.timedelta(days=age)).month >= 10 else 1
            if pick.random() < rate * busy:
                sales.append((f"p{i}", age, pick.randint(1, 12)))
    year_before = {}
    for sku, age, n in sales:
        if 364 <= age < 454:
            year_before[sku] = year_before.get(sku, 0) + n
    rows = [r for r in forecast(spark, sales).values() if r.prueba_prevista is not None]
    closer = [abs(r.prueba_prevista - r.prueba_real) < abs(year_before.get(r.sku, 0) - r.prueba_real) for r in rows]
    assert sum(closer) / len(rows) >= 0.55
    assert 0.8 <= sum(r.prueba_real <= r.prueba_stock for r in rows) / len(rows) <= 0.97
