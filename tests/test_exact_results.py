"""Results with known values on hand-written rows, compared exactly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from albaran.functions import columns as C
from albaran.operators import marts, staging


def test_ratios_round_once_and_half_away_from_zero(spark):
    pick = Random(4)
    pairs = [(pick.randint(-10**9, 10**9), pick.randint(1, 10**6)) for _ in range(300)]
    pairs += [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (2, 3), (54434499, 10**8), (0, 7)]
    rows = spark.createDataFrame([(i, Decimal(a), Decimal(b)) for i, (a, b) in enumerate(pairs)], "i int, a decimal(18,2), b decimal(18,2)")
    for scale, factor in ((3, 100), (2, 1), (1, 100), (0, 1)):
        got = {r.i: r.x for r in rows.select("i", C.exact_ratio(F.col("a"), F.col("b"), scale, factor).alias("x")).collect()}
        for i, (a, b) in enumerate(pairs):
            exact = abs(Fraction(a * factor * 10**scale, b))
            whole = int(exact + Fraction(1, 2))
            assert got[i] == (whole if a >= 0 else -whole) / 10**scale


def test_unrounded_ratios_keep_every_digit(spark):
    row = spark.range(1).select(
        C.exact_ratio(F.lit(1), F.lit(3), None, 100).alias("x"), C.exact_ratio(F.lit(1), F.lit(0), None).alias("none"),
        C.exact_ratio(F.lit(1), F.lit(0), 2).alias("rounded"),
    ).head()
    assert abs(row.x - 100 / 3) < 1e-12 and row.none is None and row.rounded is None


def test_undated_sales_belong_to_no_cohort(spark):
    day = lambda m: dt.date(2024, m, 5)
    sales = spark.createDataFrame(
        [(1, day(1)), (1, day(3)), (1, None), (2, day(1)), (3, None)], "cliente_id long, fecha date"
    )
    got = {(r.cohorte.month, r.mes_indice, r.clientes, r.retencion_pct) for r in marts.cohort_retention_mart(sales).collect()}
    assert got == {(1, 0, 2, 100.0), (1, 2, 1, 50.0)}


def test_overlap_rule_holds_for_a_hundred_sheets(spark):
    first = dt.date(2000, 1, 1)
    days = [first + dt.timedelta(days=30 * i) for i in range(101)]
    sheets = spark.createDataFrame(
        [(f"s{i:03}", days[i], days[i + 1] + dt.timedelta(days=5)) for i in range(100)],
        "source_sheet string, first_day date, last_day date",
    )
    at = lambda d, n: dt.datetime.combine(d + dt.timedelta(days=n), dt.time(9))
    lines = [(f"s{i:03}", at(days[i], 1)) for i in range(100)] + [(f"s{i:03}", at(days[i + 1], 2)) for i in range(99)]
    raw = spark.createDataFrame(lines, "source_sheet string, InvoiceDate timestamp_ntz")
    assert staging.overlap_trim(raw, sheets).count() == 100
