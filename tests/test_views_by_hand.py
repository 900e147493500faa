"""Marts and dashboard views against plain Python over made-up lines."""

from __future__ import annotations

import calendar as months_of
import datetime as dt
from decimal import Decimal

import pytest

from albaran.operators import live as LV
from albaran.operators import marts as M
from albaran.operators import shapes as H
from albaran.operators import star
from albaran.sources.tables import VIEW_FILTERS_SCHEMA
from tests.plain import (
    COUNTRIES, DAYS, REGIONS, check, distinct, fact, grouped, made_up_lines, median, ratio, tiles, total,
)

ZERO = Decimal("0.00")
#: A window that cuts months, one by region, one by country, one without sales.
SELECTIONS = [
    (1, "cortada", dt.date(2024, 1, 10), dt.date(2024, 4, 20), None, None),
    (2, "Europa", dt.date(2024, 1, 1), dt.date(2024, 5, 31), [], ["Resto de Europa"]),
    (3, "local", dt.date(2024, 2, 1), dt.date(2024, 2, 29), ["United Kingdom"], ["Asia-Pacifico"]),
    (4, "nada", dt.date(2030, 1, 1), dt.date(2030, 12, 31), None, None),
]


@pytest.fixture(scope="module")
def lines():
    return made_up_lines()


@pytest.fixture(scope="module")
def table(spark, lines):
    return fact(spark, lines).cache()


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame(COUNTRIES, "pais string, region string, es_mercado_local boolean")


@pytest.fixture(scope="module")
def filters(spark):
    return spark.createDataFrame(SELECTIONS, VIEW_FILTERS_SCHEMA)


@pytest.fixture(scope="module")
def selected(table, filters, countries):
    return LV.window_lines(table, filters, countries).cache()


@pytest.fixture(scope="module")
def chosen(lines):
    """The lines of each selection."""

    def inside(x, desde, hasta, paises, regiones):
        place = x.pais in paises if paises else REGIONS.get(x.pais, "Sin clasificar") in regiones if regiones else True
        return x.fecha is not None and desde <= x.fecha <= hasta and place

    return {i: [x for x in lines if inside(x, *rest)] for i, _, *rest in SELECTIONS}


def money(x):
    return ZERO if x is None else x


def known(lines):
    return [x for x in lines if x.cliente_id != -1]


def valid(lines):
    return [x for x in lines if x.shipped and x.precio_valido]


def test_kpis(table, lines):
    sold = [x for x in lines if x.revenue]
    back = [x for x in lines if x.returned and x.shipped]
    income, invoices, customers = total(sold), distinct(sold, "factura"), distinct(known(sold), "cliente_id")
    units, days = total(sold, "cantidad"), [x.fecha for x in sold if x.fecha]
    want = (
        income, units, invoices, customers, distinct(sold, "sku"), distinct(sold, "pais"), min(days), max(days),
        ratio(income, invoices, 2), ratio(income, customers, 2), ratio(units, invoices, 1),
        -total(back), distinct(back, "factura"), ratio(-total(back), income, 2, 100),
    )
    check(M.kpis_mart(table), [want])
    check(M.kpis_mart(table, star.invoice_slices(table)), [want])


def test_marts_by_day_hour_month_and_country(table, lines, countries):
    slices = star.invoice_slices(table)
    assert slices.count() < table.count()
    dated = [x for x in lines if x.fecha]
    sold = [x for x in dated if x.revenue]
    by_hour = [
        ((d + 1) % 7, DAYS[d], h, total(g), distinct(g, "factura"))
        for (d, h), g in grouped(sold, lambda x: (x.fecha.weekday(), x.hora)).items()
    ]
    days = star.calendar_dimension(table)
    by_day, first = grouped(sold, lambda x: x.fecha), min(x.fecha for x in dated)
    span = [first + dt.timedelta(days=i) for i in range((max(x.fecha for x in dated) - first).days + 1)]
    daily = [
        (d, DAYS[d.weekday()], d.weekday() > 4, d.month > 8, money(total(by_day.get(d, []))), distinct(by_day.get(d, []), "factura"))
        for d in span
    ]
    back = [x for x in dated if x.returned and x.shipped]
    returns = [
        (m, f"{m:%Y-%m}", -total(g), -total(g, "cantidad"), distinct(g, "factura"))
        for m, g in grouped(back, lambda x: x.fecha.replace(day=1)).items()
    ]
    markets = []
    for country, g in grouped(valid(lines), lambda x: x.pais).items():
        out, back = [x for x in g if x.sale], [x for x in g if x.returned]
        region = REGIONS.get(country, "Sin clasificar")
        markets.append((country, region, country == "United Kingdom", total(out), distinct(out, "factura"),
                        distinct(known(g), "cliente_id"), total(out, "cantidad"), -money(total(back))))
    all_sales = sum(m[3] for m in markets)
    summary = [
        (*m, ratio(m[3], m[4], 2), ratio(m[3], m[5], 2), ratio(m[7], m[3], 2, 100), ratio(m[3], all_sales, 2, 100)) for m in markets
    ]
    for source in (table, slices):
        check(M.hourly_pattern_mart(source), by_hour)
        check(M.daily_sales_mart(source, days), daily)
        check(M.monthly_returns_mart(source), returns)
        check(M.country_sales_mart(source, countries), markets)
    check(M.country_summary_mart(M.country_sales_mart(slices, countries)), summary)


def test_headline_figures_of_selections(selected, filters, chosen):
    want = []
    for i, own in chosen.items():
        g = valid(own)
        out, back = [x for x in g if x.sale], [x for x in g if x.returned]
        income, invoices, returned = money(total(out)), distinct(out, "factura"), -money(total(back))
        want.append((i, income, total(out, "cantidad") or 0, invoices, distinct(known(g), "cliente_id"), distinct(g, "sku"),
                     distinct(g, "pais"), returned, ratio(income, invoices, None) or 0.0, ratio(returned, income, None, 100) or 0.0))
    check(LV.live_kpis(selected, filters), want, ("ticket_medio", "tasa_devolucion"))


def monthly(chosen):
    out = []
    for i, own in chosen.items():
        window, sums = SELECTIONS[i - 1][2:4], []
        for m, g in sorted(grouped(valid(own), lambda x: x.fecha.replace(day=1)).items()):
            sold = [x for x in g if x.sale]
            income, invoices = money(total(sold)), distinct(sold, "factura")
            last = m.replace(day=months_of.monthrange(m.year, m.month)[1])
            sums.append(income)
            out.append((i, m, f"{m:%Y-%m}", income, -money(total([x for x in g if x.returned])), invoices,
                        distinct(known(g), "cliente_id"), ratio(income, invoices, 2), ratio(sum(sums[-3:]), len(sums[-3:]), 2),
                        window[0] > m or window[1] < last))
    return out


def test_monthly_series_of_selections(selected, filters, chosen):
    series, want = LV.live_monthly_series(selected, filters), monthly(chosen)
    # a part of a month counts only where the window begins or ends in it
    check(series, want)
    best = {i: max((r for r in want if r[0] == i), key=lambda r: (r[3], -r[1].toordinal())) for i in {r[0] for r in want}}
    check(H.peak_month(series), [(i, r[1], r[3]) for i, r in best.items()])
    rates = [(r[0], r[1], ratio(r[4], r[3], 2, 100)) for r in want]
    mean = {i: sum(x for j, _, x in rates if j == i) / sum(j == i for j, _, _ in rates) for i in best}
    check(H.monthly_return_rate(series), [(*r, mean[r[0]]) for r in rates], ("tasa_media",))


def test_regions_and_hours_of_selections(selected, countries, chosen):
    mix = {
        (i, m, r): total(g)
        for i, own in chosen.items()
        for (m, r), g in grouped(
            [x for x in own if x.revenue], lambda x: (x.fecha.replace(day=1), REGIONS.get(x.pais, "Sin clasificar"))
        ).items()
    }
    found = LV.live_region_mix(selected, countries)
    check(found, [(*k, v) for k, v in mix.items()])
    check(H.region_month_pivot(found), {
        (i, m, r, mix.get((i, m, r), ZERO)) for i, m, _ in mix for j, _, r in mix if i == j
    })
    hours = {
        (i, d, h): total(g)
        for i, own in chosen.items()
        for (d, h), g in grouped([x for x in own if x.revenue], lambda x: (x.fecha.weekday(), x.hora)).items()
    }
    found = LV.live_hourly_pattern(selected)
    check(found, [(i, (d + 1) % 7, DAYS[d], h, v) for (i, d, h), v in hours.items()])
    check(H.weekday_hour_pivot(found), {
        (i, d + 1, DAYS[d], h, hours.get((i, d, h), ZERO)) for i, d, _ in hours for j, _, h in hours if i == j
    })


def test_markets_of_selections(selected, countries, chosen):
    want = []
    for i, own in chosen.items():
        markets = []
        for country, g in grouped(valid(own), lambda x: x.pais).items():
            out, back = [x for x in g if x.sale], [x for x in g if x.returned]
            if money(total(out)) > 0:
                markets.append((country, total(out), distinct(out, "factura"), distinct(known(g), "cliente_id"), -money(total(back))))
        everything = sum(m[1] for m in markets)
        want += [
            (i, c, REGIONS.get(c, "Sin clasificar"), s, n, k, b, ratio(s, everything, 2, 100), ratio(s, n, 2), ratio(b, s, 2, 100))
            for c, s, n, k, b in markets
        ]
    found = LV.live_markets(selected, countries)
    check(found, want)
    home, export = "United Kingdom", []
    for i in {r[0] for r in want}:
        own = [r for r in want if r[0] == i]
        local, everything = sum((r[3] for r in own if r[1] == home), ZERO), sum(r[3] for r in own)
        export.append((i, len(own), local, everything - local, ratio(local, everything, None, 100), sum(r[1] != home for r in own)))
    check(H.home_vs_export(found), export, ("pct_local",))
    ranked = []
    for i in {r[0] for r in want}:
        own = sorted((r for r in want if r[0] == i and r[1] != home), key=lambda r: (-r[3], r[1]))
        ranked += [(i, n, r[1], r[2], r[3], r[7]) for n, r in enumerate(own[:2], 1)]
    check(H.top_export_markets(found, 2), ranked)


def scores(lines):
    """Per customer: recency, invoices, spend and the three quintiles."""
    own = grouped([x for x in known(lines) if x.revenue], lambda x: x.cliente_id)
    if not own:
        return {}
    today = max(x.fecha for g in own.values() for x in g if x.fecha) + dt.timedelta(days=1)
    base = {c: ((today - max(x.fecha for x in g if x.fecha)).days, distinct(g, "factura"), total(g)) for c, g in own.items()}
    r, f, m = (tiles(sorted(base, key=lambda c: (base[c][k], c)), 5) for k in range(3))
    return {c: (*base[c], 6 - r[c], f[c], m[c]) for c in base}


def test_rfm_of_selections_and_what_follows_from_it(spark, selected, filters, chosen):
    customers = spark.createDataFrame([(c, "France") for c in range(1, 31)], "cliente_id long, pais string")
    found = LV.live_rfm(selected, customers).cache()
    want = {(i, c): s for i, own in chosen.items() for c, s in scores(own).items()}
    segment = {(r.filter_id, r.cliente_id): r.segmento for r in found.collect()}
    check(found.drop("segmento"), [(i, c, *s, "France", ratio(s[2], s[1], 2)) for (i, c), s in want.items()])
    assert all(segment[k] == "Campeones" for k, s in want.items() if min(s[3:]) >= 4)

    groups = grouped(want, lambda k: (k[0], segment[k]))
    sums = {i: sum(s[2] for (j, _), s in want.items() if i == j) for i, _ in want}
    sizes = {i: sum(i == j for j, _ in want) for i, _ in want}
    summary = []
    for (i, name), keys in groups.items():
        n, spend = len(keys), sum(want[k][2] for k in keys)
        summary.append((i, name, n, spend, *(ratio(sum(want[k][c] for k in keys), n, None) for c in (0, 1, 2)),
                        ratio(spend, sums[i], None, 100), ratio(n, sizes[i], None, 100)))
    unrounded = ("recencia_media", "frecuencia_media", "gasto_medio", "pct_facturacion", "pct_clientes")
    segments = H.live_segment_summary(found)
    check(segments, summary, unrounded)
    best = {r[0]: (r[7], r[2]) for r in summary if r[1] == "Campeones"}
    check(H.champions_share(segments, filters), [(i, *best.get(i, (0.0, 0))) for i, *_ in SELECTIONS], ("pct_campeones",))
    spend = {i: [s[2] for (j, _), s in want.items() if i == j] for i in sizes}
    check(H.customer_spend_stats(found), [(i, len(v), ratio(sum(v), len(v), None), median(v)) for i, v in spend.items()],
          ("gasto_medio", "gasto_mediano"))
    top = {i: sum(sorted(v, reverse=True)[: len(v) * 20 // 100]) for i, v in spend.items()}
    check(H.pareto_milestone(found), [(i, len(v), ratio(top[i], sum(v), None, 100)) for i, v in spend.items()], ("hito",))
    caps = {}
    for i in sizes:
        f = sorted(s[1] for (j, _), s in want.items() if i == j)
        at = 0.97 * (len(f) - 1)
        caps[i] = f[int(at)] + (at - int(at)) * (f[min(int(at) + 1, len(f) - 1)] - f[int(at)])
    check(H.rfm_scatter_points(found), [(*k, s[0], s[2], s[1], segment[k], caps[k[0]]) for k, s in want.items()], ("tope_color",))


def test_segment_reports_of_the_whole_history(spark, table, lines):
    customers = spark.createDataFrame([(c, "France") for c in range(1, 31)], "cliente_id long, pais string")
    rfm = M.rfm_mart(star.identified_sales(table), customers).cache()
    want = scores(lines)
    names = {r.cliente_id: r.segmento for r in rfm.collect()}
    assert {r.cliente_id: (r.recencia_dias, r.frecuencia, r.monetario, r.r, r.f, r.m) for r in rfm.collect()} == want
    everyone, everything = len(want), sum(s[2] for s in want.values())
    summary, report = [], []
    for name, keys in grouped(want, names.get).items():
        n, (days, invoices, spend) = len(keys), (sum(want[k][c] for k in keys) for c in range(3))
        shares = ratio(n, everyone, 1, 100), ratio(spend, everything, 1, 100)
        summary.append((name, n, shares[0], spend, shares[1], ratio(days, n, 0), ratio(invoices, n, 1), ratio(spend, n, 2)))
        report.append((name, n, shares[0], ratio(spend, 1000, 0), shares[1], ratio(days, n, 0)))
    check(M.segment_summary_mart(rfm), summary)
    check(H.rfm_segment_report(rfm), report)


def test_cohorts_of_selections(selected, chosen):
    want, month = [], lambda x: x.fecha.year * 12 + x.fecha.month
    for i, own in chosen.items():
        active = {c: {month(x) for x in g} for c, g in grouped([x for x in known(own) if x.revenue], lambda x: x.cliente_id).items()}
        for first, group in grouped(active, lambda c: min(active[c])).items():
            for k in range(12):
                if n := sum(first + k in active[c] for c in group):
                    label = f"{(first - 1) // 12}-{(first - 1) % 12 + 1:02}"
                    want.append((i, label, k, n, len(group), ratio(n, len(group), 1, 100)))
    found = LV.live_cohorts(selected)
    check(found, want)
    kept = {(r[0], r[1], r[2]): r[5] for r in want}
    check(H.cohort_month_pivot(found), {(i, c, *(kept.get((i, c, k)) for k in range(13))) for i, c, _ in kept})


def test_products_of_selections_and_what_follows_from_it(spark, selected, chosen):
    names = {str(10000 + k): (f"PRODUCTO {k} " + "X" * k, Decimal("1.50")) for k in range(18)}
    products = spark.createDataFrame([(s, *v) for s, v in names.items()], "sku string, descripcion string, precio_mediano decimal(10,2)")
    want = []
    for i, own in chosen.items():
        sold = {}
        for sku, g in grouped([x for x in valid(own) if x.tipo_linea == "producto"], lambda x: x.sku).items():
            out, back = [x for x in g if x.sale], [x for x in g if x.returned]
            if money(total(out)) > 0:
                sold[sku] = (total(out), total(out, "cantidad"), distinct(out, "factura"), distinct(known(g), "cliente_id"), -money(total(back)))
        everything = sum(v[0] for v in sold.values())
        for sku, v in sold.items():
            share = ratio(sum(w[0] for w in sold.values() if w[0] >= v[0]), everything, 2, 100)
            want.append((i, sku, *v, *names[sku], ratio(v[4], v[0], 2, 100), share, "A" if share <= 80 else "B" if share <= 95 else "C"))
    found = LV.live_products_abc(selected, products).cache()
    check(found, want)
    by_filter = grouped(want, lambda r: r[0])
    check(H.abc_class_summary(found), [
        (i, k, sum(r[-1] == k for r in g), sum((r[2] for r in g if r[-1] == k), ZERO)) for i, g in by_filter.items() for k in "ABC"
    ])
    check(H.abc_headline(found), [
        (i, len(g), a := sum(r[-1] == "A" for r in g), ratio(a, len(g), None, 100), ratio(sum(r[2] for r in g), len(g), None),
         median([r[2] for r in g])) for i, g in by_filter.items()
    ], ("pct_clase_a", "facturacion_media", "facturacion_mediana"))
    best = {i: sorted(g, key=lambda r: (-r[2], r[1]))[:5] for i, g in by_filter.items()}
    top = H.top_products(found, 5)
    check(top, [(i, n, r[1], r[7], r[2]) for i, g in best.items() for n, r in enumerate(g, 1)])
    assert all(len(r.etiqueta) <= 34 for r in H.product_ranking_labels(top).collect())
    bad = {i: sorted((r for r in g if r[6] > 0 and r[2] > 1000), key=lambda r: (-r[6], r[1]))[:3] for i, g in by_filter.items()}
    assert any(bad.values())
    check(H.problem_products(found, 3), [(i, r[1], r[7], r[2], r[6], r[9]) for i, g in bad.items() for r in g])
    one = found.where("filter_id = 1").drop("filter_id")
    worst = sorted((r for r in by_filter[1] if r[6] > 0 and r[2] > 1000), key=lambda r: (-r[6], r[1]))[:2]
    check(M.top_returns_mart(one, 2), [(r[1], r[7], r[2], r[6], r[9], r[11]) for r in worst])


def test_worked_reports(table, lines, countries):
    sold = [x for x in lines if x.revenue and x.fecha]
    sums, want = [], []
    for m, g in sorted(grouped(sold, lambda x: f"{x.fecha:%Y-%m}").items()):
        sums.append(total(g))
        want.append((m, distinct(g, "factura"), ratio(sums[-1], 1000, 1), ratio(sum(sums[-3:]), 1000 * len(sums[-3:]), 1)))
    check(H.monthly_revenue_thousands(table), want)
    regions = []
    for region, g in grouped(valid(lines), lambda x: REGIONS.get(x.pais, "Sin clasificar")).items():
        income, back = total([x for x in g if x.sale]), -money(total([x for x in g if x.returned]))
        regions.append((region, distinct(g, "pais"), ratio(income, 1000, 0), distinct(known(g), "cliente_id"), ratio(back, income, 2, 100)))
    check(H.region_markets(table, countries), regions)
    check(H.customer_history(table, 3), [(x.fecha, x.factura, x.importe) for x in lines if x.cliente_id == 3])
    days = [x.fecha for x in lines if x.fecha]
    check(LV.date_range(table), [(min(days), max(days))])
    assert [tuple(r) for r in LV.country_catalog(countries).collect()] == sorted(((p, r) for p, r, _ in COUNTRIES), key=lambda x: x[::-1])


def test_wide_cohorts_and_basket_lists(spark):
    day = lambda m: dt.date(2024, m, 1)
    rows = [(day(1), "2024-01", 0, 4, 4, 100.0), (day(1), "2024-01", 1, 2, 4, 50.0), (day(1), "2024-01", 4, 1, 4, 25.0),
            (day(3), "2024-03", 0, 2, 2, 100.0), (day(3), "2024-03", 6, 1, 2, 50.0), (dt.date(2025, 1, 1), "2025-01", 0, 9, 9, 100.0)]
    cohorts = spark.createDataFrame(rows, "cohorte date, etiqueta_cohorte string, mes_indice int, clientes long, tamano_cohorte long, retencion_pct double")
    check(H.cohort_retention_wide(cohorts), [("2024-01", 4, 50.0, None, None, None, None), ("2024-03", 2, None, None, None, 50.0, None)])
    pairs = [("a", "b", 30, 10.0, 2.25), ("a", "c", 50, 20.0, 1.5), ("b", "c", 50, 15.0, 9.95)]
    basket = spark.createDataFrame([(a, a.upper(), b, b.upper(), n, c, x) for a, b, n, c, x in pairs],
                                   "sku_a string, producto_a string, sku_b string, producto_b string, juntas long, confianza_pct double, lift double")
    assert [tuple(r) for r in H.top_pairs_by_cooccurrence(basket, 2).collect()] == [("a", "A", "c", "C", 50, 20.0, 1.5), ("b", "B", "c", "C", 50, 15.0, 10.0)]
    assert [(r.sku_a, r.sku_b) for r in H.top_basket_pairs(basket, 2).collect()] == [("b", "c"), ("a", "b")]
