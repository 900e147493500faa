"""Invariants of the marts on the test tables: tile sizes, shares ending at
100, cohorts starting at 100 %, and the same revenue whichever way it is cut."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from albaran.operators import marts as M
from albaran.operators import shapes as H
from albaran.plans.layers import Layers
from albaran.sources.tables import load_inputs


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers(load_inputs(spark, f"{data_root}/sf0.01"))


@pytest.fixture(scope="module")
def rfm(layers):
    return M.rfm_mart(layers.identified_sales, layers.customers).checkpoint()


def test_quintiles_differ_by_at_most_one(rfm):
    rows = rfm.select("r", "f", "m").collect()
    for score in ("r", "f", "m"):
        sizes = Counter(r[score] for r in rows)
        assert set(sizes) == {1, 2, 3, 4, 5}
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_pareto_ends_at_one_hundred(rfm):
    last = M.customer_pareto_mart(rfm).orderBy(F.col("posicion").desc()).first()
    assert last["pct_clientes_acum"] == 100.0 and last["pct_facturacion_acum"] == 100.0


def test_deciles_cover_everything(layers):
    rows = H.customer_deciles(layers.identified_sales).orderBy("decil").collect()
    assert [r["decil"] for r in rows] == list(range(1, 11))
    assert rows[-1]["cuota_acumulada_pct"] == 100.0
    assert max(r["clientes"] for r in rows) - min(r["clientes"] for r in rows) <= 1


def test_cohorts_start_at_one_hundred(layers):
    zero = M.cohort_retention_mart(layers.identified_sales).where("mes_indice = 0").collect()
    assert zero and all(r["retencion_pct"] == 100.0 and r["clientes"] == r["tamano_cohorte"] for r in zero)


def test_abc_shares_end_at_one_hundred(layers):
    top = M.product_abc_mart(layers.line_fact, layers.products).agg(F.max("pct_acumulado")).first()[0]
    assert top == 100.0


def test_revenue_is_the_same_whichever_way_it_is_cut(layers):
    fact = layers.line_fact
    kpis = M.kpis_mart(fact).first()["facturacion"]
    by_country = M.country_sales_mart(fact, layers.countries).agg(F.sum("facturacion")).first()[0]
    by_month = M.monthly_sales_mart(fact).agg(F.sum("facturacion")).first()[0]
    by_day = M.daily_sales_mart(fact, layers.calendar).agg(F.sum("facturacion")).first()[0]
    by_hour = M.hourly_pattern_mart(fact).agg(F.sum("facturacion")).first()[0]
    undated = fact.where(M.revenue() & F.col("fecha").isNull()).agg(F.sum("importe")).first()[0] or Decimal(0)
    assert kpis == by_country
    assert by_month == by_day == by_hour == kpis - undated
