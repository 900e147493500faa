"""Continuous staging of invoice lines as sheet files arrive.

A Structured Streaming query reads raw sheet files from a folder (any order,
rows of a sheet split over several files), drops the older sheet's copy of
overlapping days (a stateless filter: the sheet catalogue is known in
advance), and removes rescans by comparing each batch with the lines stored
before, so a line seen once is never stored again, however late its copy
arrives.  The stored lines are the only record of what was seen: no executor
holds them in memory, and only those in the time range of the batch are read.
A restart resumes exactly where the last committed batch ended.

Each micro-batch writes, under its batch id (overwritten if the batch is
replayed, so a retry never doubles anything):

* ``lines/batch=<id>``: the new distinct lines, labelled (without the name);
* ``name_counts/batch=<id>``: counts of candidate product names in them;
* ``invoice_sums/batch=<id>``: its revenue lines summed by month and invoice, from
  which the two tables below are derived without going through the lines again;
* ``invoice_pairs/inicio_mes=<m>/batch=<id>``: the (month, invoice) sale pairs
  of this batch, so later batches count an invoice only once;
* ``monthly/batch=<id>``: the monthly revenue snapshot after this batch
  (previous snapshot plus this batch's increments).

The staging view joins the stored lines with the canonical names derived from
all name counts, so earlier lines show a new canonical name as soon as it
changes.  The monthly snapshot keeps gross sales, returns and invoice counts
current: invoice counts are made additive by recording the (month, invoice)
pairs already counted, so an invoice whose lines arrive in several batches is
counted once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from albaran.functions import columns as C
from albaran.operators import staging as S
from albaran.operators import star
from albaran.sources.tables import LINE_COLUMNS, RAW_SCHEMA

BATCH = "batch"

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("inicio_mes", T.DateType()),
        T.StructField("facturacion", T.DecimalType(28, 2)),
        T.StructField("lineas_venta", T.LongType()),
        T.StructField("devoluciones", T.DecimalType(28, 2)),
        T.StructField("lineas_devolucion", T.LongType()),
        T.StructField("facturas", T.LongType()),
    ]
)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> DataFrame:
    path = f"{root}/{table}/{BATCH}={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _earlier(df: DataFrame | None, batch_id: int) -> DataFrame | None:
    if df is None:
        return None
    return df.where(F.col(BATCH) < batch_id)


def _invoice_sums(fact: DataFrame) -> DataFrame:
    """Sales and returns of the revenue-carrying lines per month and invoice."""
    sale = F.col("naturaleza") == "venta"
    ret = F.col("naturaleza") == "devolucion"
    return (
        fact.where(F.col("computa_ingreso") & F.col("fecha").isNotNull())
        .groupBy(C.month_start(F.col("fecha")).alias("inicio_mes"), "factura")
        .agg(
            F.sum(F.when(sale, F.col("importe"))).alias("facturacion"),
            F.count(F.when(sale, F.lit(1))).alias("lineas_venta"),
            F.sum(F.when(ret, F.col("importe"))).alias("devoluciones"),
            F.count(F.when(ret, F.lit(1))).alias("lineas_devolucion"),
        )
    )


def _monthly_increment(invoices: DataFrame, pairs: DataFrame, seen_pairs: DataFrame | None) -> DataFrame:
    """Per month: sales and returns of the batch's invoices and the number of
    (month, invoice) sale pairs not counted before."""
    sums = invoices.groupBy("inicio_mes").agg(
        *[F.sum(c).alias(c) for c in ("facturacion", "lineas_venta", "devoluciones", "lineas_devolucion")]
    )
    if seen_pairs is not None:
        pairs = pairs.join(seen_pairs.select("inicio_mes", "factura"), ["inicio_mes", "factura"], "left_anti")
    new_invoices = pairs.groupBy("inicio_mes").agg(F.count(F.lit(1)).alias("facturas"))
    return sums.join(new_invoices, "inicio_mes", "full")


def _merge_monthly(previous: DataFrame | None, increment: DataFrame) -> DataFrame:
    inc = increment.select(
        "inicio_mes",
        F.col("facturacion").alias("_f"),
        F.col("lineas_venta").alias("_lv"),
        F.col("devoluciones").alias("_d"),
        F.col("lineas_devolucion").alias("_ld"),
        F.col("facturas").alias("_n"),
    )
    if previous is None:
        merged = inc.select(
            "inicio_mes",
            F.col("_f").alias("facturacion"),
            F.coalesce("_lv", F.lit(0)).alias("lineas_venta"),
            F.col("_d").alias("devoluciones"),
            F.coalesce("_ld", F.lit(0)).alias("lineas_devolucion"),
            F.coalesce("_n", F.lit(0)).alias("facturas"),
        )
    else:
        def add(a, b):
            return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.col(a) + F.col(b))

        merged = previous.drop(BATCH).join(inc, "inicio_mes", "full").select(
            "inicio_mes",
            add("facturacion", "_f").alias("facturacion"),
            (F.coalesce("lineas_venta", F.lit(0)) + F.coalesce("_lv", F.lit(0))).alias("lineas_venta"),
            add("devoluciones", "_d").alias("devoluciones"),
            (F.coalesce("lineas_devolucion", F.lit(0)) + F.coalesce("_ld", F.lit(0))).alias("lineas_devolucion"),
            (F.coalesce("facturas", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("facturas"),
        )
    return merged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MONTHLY_SCHEMA.fields])


def _new_lines(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The distinct lines of a batch that were not stored before."""
    lines = S.exact_dedupe(batch)
    if earlier is None:
        return lines
    day = F.col("InvoiceDate")
    first, last = batch.agg(F.min(day), F.max(day)).first()
    seen = earlier.where(day.isNull() if first is None else day.isNull() | day.between(F.lit(first), F.lit(last)))
    seen = seen.select(*[F.col(c).alias(f"seen_{c}") for c in LINE_COLUMNS])
    return lines.join(seen, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in LINE_COLUMNS], "left_anti")


def _process_batch(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _earlier(_read_or_none(spark, f"{root}/lines"), batch_id)
        lines = _write_batch(_new_lines(batch, earlier), root, "lines", batch_id).drop(BATCH)
        _write_batch(S.name_counts(lines).withColumnRenamed("count", "n"), root, "name_counts", batch_id)

        fact = star.line_fact(S.labelled_lines(lines))
        invoices = _write_batch(_invoice_sums(fact), root, "invoice_sums", batch_id).drop(BATCH)
        pairs = invoices.where("lineas_venta > 0").select("inicio_mes", "factura")
        # Invoice pairs are stored by month, so only the months this batch
        # touches (a handful: lines arrive roughly in date order) are read.
        months = [r["inicio_mes"] for r in pairs.select("inicio_mes").distinct().collect()]
        earlier_pairs = _earlier(_read_or_none(spark, f"{root}/invoice_pairs"), batch_id)
        if earlier_pairs is not None:
            earlier_pairs = earlier_pairs.where(F.col("inicio_mes").isin(months))
        increment = _monthly_increment(invoices, pairs, earlier_pairs)
        # Overwrites only the (month, batch) folders written here, so a replayed
        # batch replaces its own pairs and nothing else.
        pairs.withColumn(BATCH, F.lit(batch_id)).hint("rebalance", F.col("inicio_mes")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("inicio_mes", BATCH).parquet(f"{root}/invoice_pairs")

        snapshots = _earlier(_read_or_none(spark, f"{root}/monthly"), batch_id)
        previous = None
        if snapshots is not None:
            last = snapshots.agg(F.max(BATCH).alias("b")).first()["b"]
            if last is not None:
                previous = snapshots.where(F.col(BATCH) == last)
        _write_batch(_merge_monthly(previous, increment), root, "monthly", batch_id)

    return run


def start_line_stream(
    spark: SparkSession,
    source: str,
    sheets: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over raw sheet files arriving in ``source``.

    ``sheets`` is the sheet catalogue, known in advance.  Outputs go under
    ``root``; ``checkpoint`` keeps the stream's progress.
    With ``available_now`` the query processes what has arrived and stops.
    """
    boundaries = S.literal_boundaries(sheets)
    raw = spark.readStream.schema(RAW_SCHEMA).parquet(source)
    kept = raw.where(S.overlap_keep_condition(F.col("source_sheet"), F.col("InvoiceDate"), boundaries))
    writer = kept.select(*LINE_COLUMNS).writeStream.foreachBatch(_process_batch(root)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def staging_view(spark: SparkSession, root: str) -> DataFrame:
    """Current staging lines: every distinct line received so far with the
    canonical name derived from all names received so far."""
    lines = spark.read.parquet(f"{root}/lines").drop(BATCH)
    counts = spark.read.parquet(f"{root}/name_counts").groupBy("StockCode", "descripcion").agg(
        F.sum("n").alias("count")
    )
    canonical = counts.groupBy("StockCode").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("descripcion").alias("d"))).alias("best")
    ).select("StockCode", F.col("best.d").alias("descripcion"))
    return S.attach_description(S.labelled_lines(lines), canonical)


def monthly_revenue_view(spark: SparkSession, root: str) -> DataFrame:
    """Current monthly gross sales, returns and invoice counts (latest
    snapshot)."""
    snapshots = spark.read.parquet(f"{root}/monthly")
    last = snapshots.agg(F.max(BATCH).alias("b"))
    latest = snapshots.join(last, snapshots[BATCH] == last["b"], "inner")
    return latest.select(
        "inicio_mes",
        F.when(F.col("lineas_venta") > 0, F.col("facturacion")).cast(C.MONEY).alias("facturacion"),
        F.when(F.col("lineas_devolucion") > 0, F.abs(F.col("devoluciones"))).cast(C.MONEY).alias("devoluciones"),
        F.col("facturas").cast("bigint").alias("facturas"),
    )
