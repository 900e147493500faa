"""The streaming staging and monthly revenue over files that arrive in waves
(lines made up for the test): rescans and invoices split across waves count
once, older-sheet overlap copies never count, a restart resumes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from albaran.plans import jobs
from albaran.streaming import jobs as streams
from albaran.sources.tables import RAW_SCHEMA, SHEETS_SCHEMA
from albaran.streaming import staging_stream as SS


def line(invoice, code, qty, price, day, sheet, customer=1.0):
    return (invoice, code, f"ITEM {code}", qty, dt.datetime(2023, 1, day, 10), price, customer, "France", sheet)


def test_stream_waves_and_restart(spark, tmp_root):
    base = f"{tmp_root}/stream_test"
    sheets = spark.createDataFrame(
        [("old", dt.date(2022, 1, 1), dt.date(2023, 1, 9)), ("new", dt.date(2023, 1, 1), dt.date(2023, 12, 31))],
        SHEETS_SCHEMA,
    )
    waves = [
        [line("1", "10001", 2, 1.5, 2, "new"), line("C9", "10001", -1, 1.5, 3, "new")],
        [
            line("1", "10002", 1, 4.0, 2, "new"),          # same invoice, second wave
            line("1", "10001", 2, 1.5, 2, "new"),          # rescan of a first-wave line
            line("2", "10001", 5, 1.0, 4, "old"),          # older sheet inside the overlap
            line("3", "10002", 1, 2.0, 1, "new"),
        ],
    ]
    for rows in waves:
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        SS.start_line_stream(spark, f"{base}/in", sheets, f"{base}/out", f"{base}/ck").awaitTermination()

    staged = SS.staging_view(spark, f"{base}/out").collect()
    assert sorted((r["factura"], r["sku"]) for r in staged) == [("1", "10001"), ("1", "10002"), ("3", "10002"), ("C9", "10001")]
    (month,) = SS.monthly_revenue_view(spark, f"{base}/out").collect()
    assert month["inicio_mes"] == dt.date(2023, 1, 1)
    assert month["facturacion"] == Decimal("9.00") and month["devoluciones"] == Decimal("1.50")
    assert month["facturas"] == 2
    # each wave's lines are summed by invoice once, and the months from these sums
    sums = spark.read.parquet(f"{base}/out/invoice_sums").collect()
    assert sorted((r["batch"], r["factura"], r["lineas_venta"], r["lineas_devolucion"]) for r in sums) == [
        (0, "1", 1, 0), (0, "C9", 0, 1), (1, "1", 1, 0), (1, "3", 1, 0),
    ]


def test_streamed_lines_equal_the_batch_ones(spark, data_root):
    folder = f"{data_root}/sf0.001"
    streamed, batch = streams.stream_staging_lines(spark, folder), jobs.staging_lines(spark, folder)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch.select(streamed.columns)).isEmpty()
    monthly = streams.stream_monthly_revenue(spark, folder).collect()
    months = {r["inicio_mes"] for r in jobs.monthly_sales_mart(spark, folder).collect()}
    assert monthly and {r["inicio_mes"] for r in monthly} >= months


def test_lines_seen_are_read_from_the_output_not_held_in_memory(spark, tmp_root):
    base = f"{tmp_root}/stream_memory"
    sheets = spark.createDataFrame([("new", dt.date(2023, 1, 1), dt.date(2023, 12, 31))], SHEETS_SCHEMA)
    dated = line("1", "10001", 2, 1.5, 2, "new", customer=None)
    undated = (*dated[:4], None, *dated[5:])
    # the same two lines, then one of them alone, then both with a new one
    for rows in ([dated, undated], [undated], [undated, dated, line("2", "10001", 1, 1.5, 1, "new")]):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        query = SS.start_line_stream(spark, f"{base}/in", sheets, f"{base}/out", f"{base}/ck")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    found = [(r["factura"], r["fecha_hora"] is None) for r in SS.staging_view(spark, f"{base}/out").collect()]
    assert sorted(found) == [("1", False), ("1", True), ("2", False)]
