"""Jobs that write: ingestion, warehouse build, publication, appending offered
rows and the batch refresh of every dashboard view.

Each takes (spark, folder) like the read-only jobs; their outputs go to a new
folder under the session's shared checkpoint location (``spark.checkpoint.dir``)
and they return a report DataFrame read back from what was written.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from albaran.functions import columns as C
from albaran.operators import compare as CV
from albaran.operators import live as LV
from albaran.operators import quality as Q
from albaran.operators import shapes as H
from albaran.operators import validate as V
from albaran.operators.star import LINE_FACT_COLUMNS
from albaran.plans import publish as PB
from albaran.plans import warehouse as WH
from albaran.plans.upkeep import Warehouse
from albaran.session import checkpointed, scratch_path
from albaran.sources.sinks import contents, read_csv_without_header, write_csv_without_header
from albaran.sources.tables import RAW_SCHEMA, conform, load_inputs, read_invoice_lines, read_sheet_batches


def ingest(spark: SparkSession, source: str, target: str, force: bool = False, fmt: str = "parquet") -> DataFrame:
    """Write the raw layer: every row of the source sheets, unchanged, with the
    fixed raw schema.  An existing raw table is left untouched unless
    ``force``; a forced rebuild writes the same rows."""
    raw = read_invoice_lines(spark, source, fmt)
    raw.write.mode("overwrite" if force else "ignore").parquet(target)
    return conform(spark.read.parquet(target), RAW_SCHEMA)


def ingest_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw layer of the input sheets to a new folder and read it back."""
    target = scratch_path(spark, "raw")
    return ingest(spark, f"{folder.rstrip('/')}/invoice_lines.parquet", target)


def combine_sheets(spark: SparkSession, exports: list[tuple[str | None, str]], target: str) -> DataFrame:
    """Write the raw layer from separate sheet exports (name, path) and read it back."""
    read_sheet_batches(spark, exports).write.parquet(target)
    return conform(spark.read.parquet(target), RAW_SCHEMA)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole warehouse into a new folder; returns rows per table."""
    root = scratch_path(spark, "warehouse")
    return WH.build_warehouse(load_inputs(spark, folder), root)


def load_new_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Build from all sheets but the newest, then load that one into the stored
    warehouse; returns the line fact's lines and amount by month before and after.

    The newest sheet takes over the days that it shares with the one before.  A
    state that fails a build check is described, but not put into service.
    """
    inputs = load_inputs(spark, folder)
    newest = inputs.sheets.orderBy(F.desc("first_day"), F.desc("source_sheet")).limit(1).select("source_sheet")
    newest = [r[0] for r in newest.collect()]
    older = dataclasses.replace(
        inputs,
        sheets=inputs.sheets.where(~F.col("source_sheet").isin(newest)),
        invoice_lines=inputs.invoice_lines.where(~F.coalesce(F.col("source_sheet").isin(newest), F.lit(False))),
    )
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    before = warehouse.load(older, checks=False)
    return warehouse.month_changes(before, warehouse.load(inputs))


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Build, then list every stored table with its rows and bytes."""
    root = scratch_path(spark, "warehouse")
    WH.build_warehouse(load_inputs(spark, folder), root)
    return WH.table_inventory(spark, root)


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build, then publish to a new serving copy; returns the reconciliation."""
    root = scratch_path(spark, "warehouse")
    WH.build_warehouse(load_inputs(spark, folder), root)
    return PB.publish(spark, root, scratch_path(spark, "serving"))


def star_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and count the null and repeated keys of its tables."""
    stars = WH.build_star(load_inputs(spark, folder), scratch_path(spark, "warehouse"))
    return Q.star_key_check(stars.keyed_tables)


def read_published_mart(spark: SparkSession, folder: str, nombre: str = "market_basket_mart") -> DataFrame:
    """Build, publish the marts and read one of them from the serving copy."""
    PB.check_mart_name(nombre)
    root, serving = scratch_path(spark, "warehouse"), scratch_path(spark, "serving")
    WH.build_warehouse(load_inputs(spark, folder), root, checks=False)
    PB.publish_marts(spark, root, serving)
    return PB.read_published(spark, serving, nombre)


class TransferError(RuntimeError):
    """A table loaded from its transfer file differs from its source."""


def transfer_csv(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Write the star tables and marts of a warehouse as CSV files without
    header and load them back; fails naming the tables that changed."""
    sources = {t: spark.read.parquet(WH.table_path(root, "core", t)) for t in WH.CORE_TABLES}
    sources["line_fact"] = WH.fact_columns(WH.stored_line_fact(spark, root))
    sources |= {t: spark.read.parquet(WH.table_path(root, "mart", t)) for t in WH.MART_TABLES}

    def transfer(item):
        name, source = item
        write_csv_without_header(source, f"{target}/{name}")
        loaded = read_csv_without_header(spark, f"{target}/{name}", source.schema)
        return name, loaded, contents(source) == contents(loaded)

    with ThreadPoolExecutor(max_workers=4) as pool:
        done = list(pool.map(transfer, sources.items()))
    changed = [name for name, _, same in done if not same]
    if changed:
        raise TransferError(f"changed on the way: {', '.join(changed)}")
    return {name: loaded for name, loaded, _ in done}


def transfer_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build, hand every table over as CSV and return the line fact as loaded back."""
    root = scratch_path(spark, "warehouse")
    WH.build_warehouse(load_inputs(spark, folder), root, checks=False)
    return transfer_csv(spark, root, scratch_path(spark, "transfer"))["line_fact"]


APPENDED_RUN = "lote"


def append_incoming(spark: SparkSession, incoming: DataFrame, root: str, run_id: str) -> DataFrame:
    """Validate offered rows against a built warehouse, append the accepted
    ones (each entrada_id at most once, also across runs) to the line fact and
    quarantine the rejected ones with the rules they break.

    The accepted rows of one run are written in a single job, so they appear
    all together or not at all; the appended rows themselves are the record of
    what was applied, so a rerun never appends a row twice.
    """
    layers = WH.read_layers(spark, root)
    flagged = V.incoming_flags(incoming, layers.products, layers.customers, layers.calendar, layers.countries)
    # Stored once (reliable checkpoint) so that the append, the quarantine and
    # the returned flags all see the same evaluation.
    flagged = flagged.checkpoint(eager=True)
    accepted = flagged.where(F.col("aceptada"))
    already = WH.appended_lines(spark, root)
    if already is not None:
        accepted = accepted.join(already.select("entrada_id").distinct(), "entrada_id", "left_anti")
    rows = accepted.select(
        "entrada_id",
        *[
            F.col(c).cast(C.MONEY).alias(c) if c == "importe" else F.col(c)
            for c in LINE_FACT_COLUMNS
        ],
        C.month_start(F.col("fecha")).alias(LV.MONTH_PARTITION),
        F.lit(run_id).alias(APPENDED_RUN),
    )
    rows.write.mode("append").partitionBy(APPENDED_RUN).parquet(WH.table_path(root, "core", WH.APPENDED_LINES))
    rejected, known = V.failed_rules(flagged), WH.appended_lines(spark, root, WH.QUARANTINE)
    if known is not None:
        rejected = rejected.join(known.select("entrada_id").distinct(), "entrada_id", "left_anti")
    rejected.withColumn(APPENDED_RUN, F.lit(run_id)).write.mode("append").partitionBy(APPENDED_RUN).parquet(
        WH.table_path(root, "core", WH.QUARANTINE)
    )
    return flagged.select("entrada_id", *V.FLAGS, "aceptada")


def validate_incoming_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build, then validate and append the offered rows; returns their flags."""
    inputs = load_inputs(spark, folder)
    root = scratch_path(spark, "warehouse")
    WH.build_star(inputs, root)
    return append_incoming(spark, inputs.incoming_lines, root, run_id="1")


#: Dashboard views recomputed for every saved selection.
DASHBOARD_VIEWS = [
    "live_kpis", "live_monthly_series", "live_region_mix", "live_hourly_pattern", "live_rfm",
    "live_cohorts", "live_products_abc", "live_markets", "live_segment_summary", "champions_share",
    "customer_spend_stats", "abc_class_summary", "abc_headline", "top_products", "problem_products",
    "home_vs_export", "top_export_markets", "region_month_pivot", "weekday_hour_pivot",
    "cohort_month_pivot", "pareto_milestone", "monthly_return_rate", "rfm_scatter_points", "peak_month",
    "product_ranking_labels",
]

REFRESH_SCHEMA = T.StructType(
    [T.StructField("vista", T.StringType()), T.StructField("filas", T.LongType())]
)


def store_live_views(
    layers: WH.StoredLayers, view_filters: DataFrame, out: str, threads: int = 4
) -> dict[str, DataFrame]:
    """Compute the eight live views for every saved selection and store each
    under ``out/<view>``.

    The lines of the selections are stored once (each line once, tagged with
    the selections it belongs to); the views are written as concurrent jobs.
    """
    select = lambda rows, name: LV.explode_selections(
        WH.write_table(LV.tag_selections(rows, view_filters, layers.countries), f"{out}/{name}")
    )
    lines, slices = select(layers.line_fact, "_selected_lines"), select(layers.slices, "_selected_slices")
    views = {
        "live_kpis": lambda: LV.live_kpis(lines, view_filters, slices),
        "live_monthly_series": lambda: LV.live_monthly_series(slices, view_filters),
        "live_region_mix": lambda: LV.live_region_mix(slices, layers.countries),
        "live_hourly_pattern": lambda: LV.live_hourly_pattern(slices),
        "live_rfm": lambda: LV.live_rfm(slices, layers.customers),
        "live_cohorts": lambda: LV.live_cohorts(slices),
        "live_products_abc": lambda: LV.live_products_abc(lines, layers.products),
        "live_markets": lambda: LV.live_markets(slices, layers.countries),
    }
    return WH.write_tables({name: (f"{out}/{name}", build, None) for name, build in views.items()}, threads)


def refresh_dashboard(
    spark: SparkSession, root: str, view_filters: DataFrame, out: str, threads: int = 4
) -> DataFrame:
    """Recompute every dashboard view for every saved selection from a built
    warehouse and store each under ``out/<view>``: first the live views, then
    the tables derived from those, each reading the stored view.
    """
    base = store_live_views(WH.read_layers(spark, root), view_filters, out, threads)

    def task(name, build):
        return f"{out}/{name}", build, None

    derived = WH.write_tables(
        {
            "live_segment_summary": task("live_segment_summary", lambda: H.live_segment_summary(base["live_rfm"])),
            "customer_spend_stats": task("customer_spend_stats", lambda: H.customer_spend_stats(base["live_rfm"])),
            "abc_class_summary": task("abc_class_summary", lambda: H.abc_class_summary(base["live_products_abc"])),
            "abc_headline": task("abc_headline", lambda: H.abc_headline(base["live_products_abc"])),
            "top_products": task("top_products", lambda: H.top_products(base["live_products_abc"])),
            "problem_products": task("problem_products", lambda: H.problem_products(base["live_products_abc"])),
            "home_vs_export": task("home_vs_export", lambda: H.home_vs_export(base["live_markets"])),
            "top_export_markets": task("top_export_markets", lambda: H.top_export_markets(base["live_markets"])),
            "region_month_pivot": task("region_month_pivot", lambda: H.region_month_pivot(base["live_region_mix"])),
            "weekday_hour_pivot": task(
                "weekday_hour_pivot", lambda: H.weekday_hour_pivot(base["live_hourly_pattern"])
            ),
            "cohort_month_pivot": task("cohort_month_pivot", lambda: H.cohort_month_pivot(base["live_cohorts"])),
            "pareto_milestone": task("pareto_milestone", lambda: H.pareto_milestone(base["live_rfm"])),
            "monthly_return_rate": task(
                "monthly_return_rate", lambda: H.monthly_return_rate(base["live_monthly_series"])
            ),
            "rfm_scatter_points": task("rfm_scatter_points", lambda: H.rfm_scatter_points(base["live_rfm"])),
            "peak_month": task("peak_month", lambda: H.peak_month(base["live_monthly_series"])),
        },
        threads,
    )
    WH.write_tables(
        {
            "champions_share": task(
                "champions_share", lambda: H.champions_share(derived["live_segment_summary"], view_filters)
            ),
            "product_ranking_labels": task(
                "product_ranking_labels", lambda: H.product_ranking_labels(derived["top_products"])
            ),
        },
        threads,
    )
    report = [(name, spark.read.parquet(f"{out}/{name}").count()) for name in DASHBOARD_VIEWS]
    return spark.createDataFrame(report, REFRESH_SCHEMA)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build, then store every dashboard view for every saved selection."""
    inputs = load_inputs(spark, folder)
    root = scratch_path(spark, "warehouse")
    WH.build_star(inputs, root)
    return refresh_dashboard(spark, root, inputs.view_filters, scratch_path(spark, "dashboard"))


class ServingMismatch(RuntimeError):
    """A dashboard view shows other figures from the serving copy than from the build."""


def published_views_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write the serving copy of the star tables, and compare every live
    view of both for every saved selection; fails naming those that differ."""
    inputs = load_inputs(spark, folder)
    built = WH.build_star(inputs, scratch_path(spark, "warehouse"))
    served = PB.served_layers(built, scratch_path(spark, "serving"))
    views = [store_live_views(x, inputs.view_filters, scratch_path(spark, "dashboard")) for x in (built, served)]
    report = checkpointed(CV.compare_views(*views, inputs.view_filters))
    wrong = report.where("NOT ok").orderBy("vista", "filter_id").collect()  # views times saved selections at most
    if wrong:
        raise ServingMismatch(", ".join(f"{r['vista']} of selection {r['filter_id']}: {r['distintas']} rows" for r in wrong))
    return report
