"""Distributed ranking, tiles, peer running sums, medians and pair counting
against brute-force Python on small inputs built here."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators import basket as B
from albaran.operators import marts as M
from albaran.operators import ranking
from albaran.operators import shapes as H


def brute_ntile(n: int, k: int) -> list[int]:
    q, rem = divmod(n, k)
    out = []
    for g in range(k):
        out += [g + 1] * (q + (1 if g < rem else 0))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 23, 101])
@pytest.mark.parametrize("k", [5, 10])
def test_rank_rows_and_tile(spark, n, k):
    rnd = random.Random(n * 31 + k)
    values = [rnd.randint(0, 5) for _ in range(n)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    ranked = ranking.rank_rows(df, order=[("v", False), ("id", False)], measure="v", partitions=4)
    tiles = ranked.withColumn("t", ranking.tile(F.col("posicion"), F.col("n"), k)).orderBy("posicion").collect()
    expected_order = sorted(range(n), key=lambda i: (values[i], i))
    assert [r["id"] for r in tiles] == expected_order
    assert [r["t"] for r in tiles] == brute_ntile(n, k)
    assert [r["acumulado"] for r in tiles] == list(itertools.accumulate(values[i] for i in expected_order))
    assert all(r["n"] == n and r["total"] == sum(values) for r in tiles)


def test_rank_rows_per_group_descending(spark):
    rows = [(g, i, (i * 7) % 5) for g in (1, 2, 3) for i in range(g * 4)]
    df = spark.createDataFrame(rows, "g bigint, id bigint, v bigint")
    ranked = ranking.rank_rows(df, order=[("v", True), ("id", False)], group=["g"], partitions=3).collect()
    for g in (1, 2, 3):
        mine = sorted([r for r in ranked if r["g"] == g], key=lambda r: r["posicion"])
        expect = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        assert [r["id"] for r in mine] == [e[1] for e in expect]
        assert all(r["n"] == len(expect) for r in mine)


def test_running_sum_with_peers(spark):
    values = [5, 3, 5, 1, 3, 3, 8]
    df = spark.createDataFrame([(str(i), Decimal(v)) for i, v in enumerate(values)], "sku string, v decimal(18,2)")
    out = {r["sku"]: r["acumulado"] for r in ranking.running_sum_with_peers(df, "v").collect()}
    for i, v in enumerate(values):
        assert out[str(i)] == sum(x for x in values if x >= v)


def test_exact_median(spark):
    for values in ([3], [1, 2], [5, 1, 4, 2], [Decimal("1.25"), Decimal("1.26")], [7, 7, 7, 1]):
        df = spark.createDataFrame(
            [(1, i, Decimal(v)) for i, v in enumerate(values)], "filter_id bigint, _tie bigint, v decimal(18,2)"
        )
        got = H.exact_median(df, "v", ["filter_id"], "med").first()["med"]
        assert got == pytest.approx(float(statistics.median(values)))


def test_segment_truth_table(spark):
    combos = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(combos, "r int, f int, m int")
    counts = Counter(r["s"] for r in df.select(M.segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect())
    assert counts == {
        "Leales": 37, "No se pueden perder": 20, "Nuevos prometedores": 20, "Atencion requerida": 12,
        "Perdidos": 11, "Campeones": 8, "Hibernando": 8, "En riesgo": 5, "Gran gasto reciente": 4,
    }


def _fact_rows(spark, baskets):
    rows = [
        (inv, sku, 1, None, None, None, "United Kingdom", 1, 1.0, Decimal("1.00"), "producto", "venta", True, True)
        for inv, skus in baskets.items()
        for sku in skus
    ]
    schema = (
        "factura string, sku string, cliente_id bigint, fecha date, fecha_hora timestamp_ntz, hora int, "
        "pais string, cantidad bigint, precio_unitario double, importe decimal(18,2), tipo_linea string, "
        "naturaleza string, precio_valido boolean, computa_ingreso boolean"
    )
    return spark.createDataFrame(rows, schema)


def test_market_basket_against_brute_force(spark):
    rnd = random.Random(7)
    skus = [f"S{i:02d}" for i in range(12)]
    baskets = {f"F{i}": sorted(set(rnd.sample(skus, rnd.randint(1, 6)))) for i in range(300)}
    # a repeated line of the same product in one invoice counts once
    baskets["F0"] = baskets["F0"] + baskets["F0"][:1]
    fact = _fact_rows(spark, baskets)
    products = spark.createDataFrame([(s, f"NAME {s}") for s in skus], "sku string, descripcion string")
    top_k, min_juntas = 8, 10
    got = {(r["sku_a"], r["sku_b"]): r for r in B.market_basket(fact, products, top_k, min_juntas).collect()}

    sets = {inv: set(s) for inv, s in baskets.items()}
    n = len(sets)
    ap = Counter(s for v in sets.values() for s in v)
    top = sorted(ap, key=lambda s: (-ap[s], s))[:top_k]
    expect = {}
    for a, b in itertools.combinations(sorted(top), 2):
        j = sum(1 for v in sets.values() if a in v and b in v)
        if j >= min_juntas:
            expect[(a, b)] = (j, round(100 * j / n, 3), round(100 * j / ap[a], 1), round(j * n / (ap[a] * ap[b]), 2))
    assert set(got) == set(expect)
    for key, (j, sup, conf, lift) in expect.items():
        r = got[key]
        assert r["juntas"] == j and r["producto_a"] == f"NAME {key[0]}"
        assert r["soporte_pct"] == pytest.approx(sup, abs=0.0011)
        assert r["confianza_pct"] == pytest.approx(conf, abs=0.11)
        assert r["lift"] == pytest.approx(lift, abs=0.011)


def test_compact_labels(spark):
    values = [None, 0, 999.4, -999.5, 1000, 1234.56, -1050, 999999, 1_500_000.0, 2_049_999_999.99, 12345678901.0]

    def python_label(v):
        if v is None:
            return "-"
        for cut, suffix in ((1e9, "B"), (1e6, "M"), (1e3, "K")):
            if abs(v) >= cut:
                return f"£{v / cut:,.1f}{suffix}"
        return f"£{v:,.0f}"

    df = spark.createDataFrame([(None if v is None else Decimal(str(v)),) for v in values], "v decimal(18,2)")
    got = [r["l"] for r in df.select(C.compact_gbp(F.col("v")).alias("l")).collect()]
    assert got == [python_label(None if v is None else float(Decimal(str(v)))) for v in values]

    texts = ["x" * 34, "y" * 35, "ñ" * 40, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["l"] for r in df.select(C.truncated_label(F.col("t")).alias("l")).collect()]
    assert got == ["x" * 34, "y" * 33 + "…", "ñ" * 33 + "…", None]
