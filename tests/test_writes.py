"""Jobs that write: ingestion, build, publication, appending offered rows,
approximate summaries and the dashboard refresh, on the smallest tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from albaran.operators import shapes as H
from albaran.plans import runs
from albaran.plans import warehouse as WH
from albaran.plans.layers import Layers
from albaran.sources.tables import load_inputs


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_root):
    folder = f"{data_root}/sf0.001"
    root = f"{tmp_root}/warehouse"
    report = WH.build_warehouse(load_inputs(spark, folder), root, basket_min_juntas=5)
    return folder, root, report


def test_build_reports_every_table(spark, built):
    folder, root, report = built
    rows = {r["tabla"]: (r["capa"], r["filas"]) for r in report.collect()}
    assert len(rows) == 23
    lazy = Layers(load_inputs(spark, folder))
    assert rows["line_fact"] == ("core", lazy.line_fact.count())
    assert rows["customer_dimension"][1] == lazy.customers.count()
    assert rows["market_basket_mart"][1] > 0


def test_rebuild_gives_same_tables(spark, built):
    folder, root, report = built
    again = WH.build_warehouse(load_inputs(spark, folder), root, basket_min_juntas=5)
    assert sorted(again.collect()) == sorted(report.collect())


def test_ingest_skips_unless_forced(spark, data_root, tmp_root):
    source = f"{data_root}/sf0.001/invoice_lines.parquet"
    target = f"{tmp_root}/raw"
    first = runs.ingest(spark, source, target)
    n = first.count()
    assert n == spark.read.parquet(source).count()
    other = f"{data_root}/sf0.01/invoice_lines.parquet"
    assert runs.ingest(spark, other, target).count() == n
    assert runs.ingest(spark, source, target, force=True).count() == n


def test_incoming_rows_appended_once(spark, built, data_root):
    folder, root, _ = built
    incoming = load_inputs(spark, folder).incoming_lines
    flags = runs.append_incoming(spark, incoming, root, run_id="a")
    distinct_ids = incoming.select("entrada_id").distinct().count()
    assert flags.count() == distinct_ids
    accepted = flags.where("aceptada").count()
    appended = WH.appended_lines(spark, root)
    assert appended.count() == accepted
    runs.append_incoming(spark, incoming, root, run_id="b")
    assert WH.appended_lines(spark, root).count() == accepted
    quarantine = spark.read.parquet(WH.table_path(root, "core", "quarantine"))
    assert quarantine.where(F.size("motivos") == 0).count() == 0
    base = spark.read.parquet(WH.table_path(root, "core", "line_fact")).count()
    assert WH.read_layers(spark, root).line_fact.count() == base + accepted


def test_approximate_summaries(spark, data_root):
    folder = f"{data_root}/sf0.01"
    layers = Layers(load_inputs(spark, folder))
    sales = layers.identified_sales
    approx = {r["inicio_mes"]: r["clientes_aprox"] for r in H.approx_monthly_customers(sales).collect()}
    exact = {
        r["m"]: r["n"]
        for r in sales.groupBy(F.trunc("fecha", "MM").alias("m")).agg(F.count_distinct("cliente_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    prices = layers.staging.where("precio_valido").select("sku", "precio_unitario")
    by_sku: dict[str, list[float]] = {}
    for r in prices.collect():
        by_sku.setdefault(r["sku"], []).append(r["precio_unitario"])
    for r in H.approx_median_price(layers.staging).collect():
        values = sorted(by_sku[r["sku"]])
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == r["precio_aprox"]]
        assert positions and any(abs(p - (n + 1) / 2) <= 0.01 * n + 1 for p in positions)


def test_dashboard_refresh(spark, built, data_root, tmp_root):
    folder, root, _ = built
    filters = load_inputs(spark, folder).view_filters
    report = {r["vista"]: r["filas"] for r in runs.refresh_dashboard(spark, root, filters, f"{tmp_root}/dash").collect()}
    assert set(report) == set(runs.DASHBOARD_VIEWS)
    assert report["live_kpis"] == filters.count()
    assert report["champions_share"] == filters.count()
    assert not math.isnan(float(report["live_rfm"]))


def test_sheet_batches_are_tagged_and_names_normalised(spark, tmp_root):
    import datetime as dt

    # two made-up sheet exports, one with blanks in its column names
    first = spark.createDataFrame(
        [("1", "A", "MUG", 1, dt.datetime(2022, 1, 1), 1.0, 5.0, "France")],
        "Invoice string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
        "Price double, `Customer ID` double, Country string",
    ).withColumnRenamed("Invoice", " Invoice ")
    second = spark.createDataFrame(
        [("2", "B", None, 2, dt.datetime(2023, 1, 1), 2.0, None, "Spain")],
        "Invoice string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
        "Price double, Customer_ID double, Country string",
    )
    first.write.mode("overwrite").parquet(f"{tmp_root}/sheet_a")
    second.write.mode("overwrite").parquet(f"{tmp_root}/sheet_b")
    from albaran.sources.tables import RAW_SCHEMA, read_sheet_batches

    raw = read_sheet_batches(spark, [("Year A", f"{tmp_root}/sheet_a"), ("Year B", f"{tmp_root}/sheet_b")])
    assert [(f.name, f.dataType) for f in raw.schema] == [(f.name, f.dataType) for f in RAW_SCHEMA]
    rows = {r["Invoice"]: r for r in raw.collect()}
    assert rows["1"]["Customer_ID"] == 5.0 and rows["1"]["source_sheet"] == "Year A"
    assert rows["2"]["Quantity"] == 2 and rows["2"]["source_sheet"] == "Year B"


def test_dashboard_session_matches_direct_views(spark, built):
    from albaran.operators import live as LV
    from albaran.plans.dashboard import Dashboard

    folder, root, _ = built
    filters = load_inputs(spark, folder).view_filters
    layers = WH.read_layers(spark, root)
    direct = LV.window_lines(layers.line_fact, filters, layers.countries)
    board = Dashboard(spark, root, filters).open()
    try:
        assert sorted(board.kpis().collect()) == sorted(LV.live_kpis(direct, filters).collect())
        assert sorted(board.markets().collect()) == sorted(LV.live_markets(direct, layers.countries).collect())
        assert board.rfm.count() == LV.live_rfm(direct, layers.customers).count()
    finally:
        board.close()


def test_failed_check_stops_the_build(spark, tmp_root):
    import datetime as dt

    from albaran.operators.quality import BuildCheckError
    from albaran.sources.tables import (
        COUNTRY_REGIONS_SCHEMA,
        INCOMING_SCHEMA,
        RAW_SCHEMA,
        SHEETS_SCHEMA,
        VIEW_FILTERS_SCHEMA,
        Inputs,
    )

    # made-up lines: one undated line in the newest sheet survives the trim
    lines = spark.createDataFrame(
        [
            ("1", "10001", "MUG", 2, dt.datetime(2022, 1, 3, 10), 1.5, 7.0, "France", "Year A"),
            ("2", "10002", "CUP", 1, dt.datetime(2023, 1, 3, 10), 2.0, 8.0, "France", "Year B"),
            ("3", "10002", "CUP", 1, None, 2.0, 8.0, "France", "Year B"),
        ],
        RAW_SCHEMA,
    )
    sheets = spark.createDataFrame(
        [("Year A", dt.date(2022, 1, 1), dt.date(2022, 12, 31)), ("Year B", dt.date(2023, 1, 1), dt.date(2023, 12, 31))],
        SHEETS_SCHEMA,
    )
    inputs = Inputs(
        invoice_lines=lines,
        sheets=sheets,
        country_regions=spark.createDataFrame([("France", "Resto de Europa", False)], COUNTRY_REGIONS_SCHEMA),
        incoming_lines=spark.createDataFrame([], INCOMING_SCHEMA),
        view_filters=spark.createDataFrame([], VIEW_FILTERS_SCHEMA),
    )
    with pytest.raises(BuildCheckError) as err:
        WH.build_warehouse(inputs, f"{tmp_root}/failing", basket_min_juntas=1)
    assert [name for name, _, _ in err.value.failures] == ["ri_fecha"]
    report = WH.build_warehouse(inputs, f"{tmp_root}/failing", basket_min_juntas=1, checks=False)
    assert {r["tabla"]: r["filas"] for r in report.collect()}["line_fact"] == 3


def test_table_inventory(spark, built):
    _, root, report = built
    inventory = {r["tabla"]: r for r in WH.table_inventory(spark, root).collect()}
    counts = {r["tabla"]: r["filas"] for r in report.collect()}
    assert {k: v["filas"] for k, v in inventory.items()} == counts
    assert all(v["bytes"] > 0 for v in inventory.values())
