"""Full warehouse build: raw sheets to staging, star schema and marts.

Tables are written layer by layer (``<root>/<capa>/<tabla>``), each one read
back before the next layer uses it, so every layer is computed once and the
lineage of later layers starts at stored files.  The staging lines feed five
consumers (calendar, customers, products, countries, line fact) and are
therefore stored first.  The line fact is stored partitioned by month, so
dashboard views restricted to a date window read only the months they cover.

Writes overwrite whole table folders, so a rerun after a failure at any point
produces the same tables.  The build checks run at the end; a failed check
stops the build and names every failure.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from albaran.functions import columns as C
from albaran.operators import basket as B
from albaran.operators import marts as M
from albaran.operators import quality as Q
from albaran.operators import staging as S
from albaran.operators import star
from albaran.operators.live import MONTH_PARTITION
from albaran.sources.tables import Inputs

#: Layer and table names of the warehouse, in build order.
STAGING_TABLES = ["staging_lines", "canonical_description"]
CORE_TABLES = [
    "calendar_dimension", "customer_dimension", "product_dimension", "country_dimension",
    "line_fact", "invoice_header_fact",
]
MART_TABLES = [
    "kpis_mart", "cleaning_trace", "monthly_sales_mart", "daily_sales_mart", "hourly_pattern_mart",
    "rfm_mart", "segment_summary_mart", "customer_pareto_mart", "cohort_retention_mart",
    "product_abc_mart", "market_basket_mart", "country_sales_mart", "country_summary_mart",
    "monthly_returns_mart", "top_returns_mart",
]
LAYERS = [("stg", STAGING_TABLES), ("core", CORE_TABLES), ("mart", MART_TABLES)]
#: Working table of distinct raw lines (not part of the published warehouse).
DEDUPED_LINES = "distinct_lines"
#: Lines summed by invoice, from which most marts and views are computed.
SLICES = "invoice_slices"
#: Line-fact rows appended after the build from offered incoming rows.
APPENDED_LINES = "line_fact_appended"


def table_path(root: str, capa: str, tabla: str) -> str:
    return f"{root.rstrip('/')}/{capa}/{tabla}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored copy (the jobs are
    labelled with the table written, for the event log)."""
    df.sparkSession.sparkContext.setJobDescription(f"write {path.rstrip('/').split('/')[-1]}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class StoredLayers:
    """Star schema read back from a built warehouse; same attribute names as
    ``albaran.plans.layers.Layers``."""

    staging: DataFrame
    canonical: DataFrame
    calendar: DataFrame
    customers: DataFrame
    products: DataFrame
    countries: DataFrame
    line_fact: DataFrame
    invoices: DataFrame
    slices: DataFrame

    @property
    def keyed_tables(self) -> dict[str, DataFrame]:
        """The star tables that have a primary key, by name."""
        return {
            "calendar_dimension": self.calendar,
            "customer_dimension": self.customers,
            "product_dimension": self.products,
            "country_dimension": self.countries,
            "invoice_header_fact": self.invoices,
        }

    @property
    def identified_sales(self) -> DataFrame:
        return star.identified_sales(self.line_fact)


#: Offered rows that broke a rule, with the rules they broke.
QUARANTINE = "quarantine"


def appended_lines(spark: SparkSession, root: str, table: str = APPENDED_LINES) -> DataFrame | None:
    """Rows appended to the line fact (or another growing table) after the build,
    with their entrada_id, or None when nothing was appended yet."""
    path = table_path(root, "core", table)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored_line_fact(spark: SparkSession, root: str) -> DataFrame:
    """The built line fact plus the rows appended to it since, keeping the month
    partition column for pruning."""
    base = spark.read.parquet(table_path(root, "core", "line_fact"))
    extra = appended_lines(spark, root)
    if extra is None:
        return base
    return base.unionByName(extra.select(*base.columns))


def stored_slices(spark: SparkSession, root: str) -> DataFrame:
    """The lines summed by invoice, with those appended since."""
    base = spark.read.parquet(table_path(root, "core", SLICES))
    extra = appended_lines(spark, root)
    return base if extra is None else base.unionByName(star.invoice_slices(extra))


def read_layers(spark: SparkSession, root: str) -> StoredLayers:
    """Open a built warehouse.  The line fact keeps its month partition column
    (used for pruning by the dashboard views)."""

    def r(capa: str, tabla: str) -> DataFrame:
        return spark.read.parquet(table_path(root, capa, tabla))

    return StoredLayers(
        staging=r("stg", "staging_lines"),
        canonical=r("stg", "canonical_description"),
        calendar=r("core", "calendar_dimension"),
        customers=r("core", "customer_dimension"),
        products=r("core", "product_dimension"),
        countries=r("core", "country_dimension"),
        line_fact=stored_line_fact(spark, root),
        invoices=r("core", "invoice_header_fact"),
        slices=stored_slices(spark, root),
    )


def fact_columns(fact: DataFrame) -> DataFrame:
    """The line fact without its storage partition column."""
    return fact.drop(MONTH_PARTITION)


def write_tables(tasks: dict[str, tuple[str, Callable[[], DataFrame], list[str] | None]], threads: int) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs.

    ``tasks`` maps a name to (path, function building the DataFrame, partition
    columns).  Each table is built and written in its own thread, so small jobs
    overlap instead of queueing; the first failure is raised once every started
    write has finished.  Returns the stored copies by name.
    """
    def run(item):
        name, (path, build, partition_by) = item
        return name, write_table(build(), path, partition_by)

    if threads <= 1 or len(tasks) == 1:
        return dict(run(item) for item in tasks.items())
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        futures = [pool.submit(run, item) for item in tasks.items()]
        wait(futures)
    return dict(f.result() for f in futures)


def _write_star(inputs: Inputs, root: str, threads: int) -> dict[str, DataFrame]:
    """Staging, the dimensions and the line fact; returns the stored copies."""
    # The distinct lines feed both the name table and the staging lines: stored
    # once so that the deduplicating shuffle runs once.
    trimmed = S.overlap_trim(inputs.invoice_lines, inputs.sheets)
    deduped = write_table(S.exact_dedupe(trimmed, by_time=True), table_path(root, "stg", DEDUPED_LINES))
    canonical = write_table(S.canonical_description(deduped), table_path(root, "stg", "canonical_description"))
    staging = write_table(
        S.attach_description(S.labelled_lines(deduped), canonical), table_path(root, "stg", "staging_lines")
    )

    def fact():
        """Staged lines lie in order of time, so that a task has few months to write."""
        return star.line_fact(staging).withColumn(MONTH_PARTITION, C.month_start(F.col("fecha")))

    return write_tables(
        {
            "fact": (table_path(root, "core", "line_fact"), fact, [MONTH_PARTITION]),
            "slices": (table_path(root, "core", SLICES), lambda: star.invoice_slices(star.line_fact(staging)), None),
            **dimension_tasks(staging, inputs, root),
        },
        threads,
    )


def dimension_tasks(staging: DataFrame, inputs: Inputs, root: str) -> dict[str, tuple]:
    """The dimensions, as tasks for `write_tables`."""
    core = lambda name: table_path(root, "core", name)
    return {
        "products": (core("product_dimension"), lambda: star.product_dimension(staging), None),
        "customers": (core("customer_dimension"), lambda: star.customer_dimension(staging), None),
        "calendar": (core("calendar_dimension"), lambda: star.calendar_dimension(staging), None),
        "countries": (
            core("country_dimension"), lambda: star.country_dimension(staging, inputs.country_regions), None,
        ),
    }


def build_star(inputs: Inputs, root: str, threads: int = 4) -> StoredLayers:
    """Staging and star schema only, for jobs that need no mart."""
    fact = fact_columns(_write_star(inputs, root, threads)["fact"])
    write_table(star.invoice_header_fact(fact), table_path(root, "core", "invoice_header_fact"))
    return read_layers(fact.sparkSession, root)


def write_marts(
    inputs: Inputs,
    root: str,
    fact: DataFrame,
    slices: DataFrame,
    dims: dict[str, DataFrame],
    basket_top_k: int = 150,
    basket_min_juntas: int = 30,
    checks: bool = True,
    threads: int = 4,
) -> list[tuple[str, int, int]]:
    """Write the invoice headers and the marts from the stored facts and
    dimensions, and run the build checks alongside, which read the same tables.

    Analyses by day, hour, customer and country read the ``slices``, about one
    row per invoice, instead of the lines.  Returns the failed checks (name,
    expected, found); none with ``checks=False``.
    """
    raw = inputs.invoice_lines
    trimmed = S.overlap_trim(raw, inputs.sheets)
    calendar, customers, products, countries = (dims[k] for k in ("calendar", "customers", "products", "countries"))
    sales = star.identified_sales(slices)
    core = lambda name: table_path(root, "core", name)
    mart = lambda name: table_path(root, "mart", name)

    checker = ThreadPoolExecutor(max_workers=1)
    check = lambda: Q.build_checks(fact, products, customers, calendar, inputs.sheets, raw).where("NOT ok").collect()
    running = checker.submit(check) if checks else None
    # the longest first
    first = write_tables(
        {
            "market_basket_mart": (
                mart("market_basket_mart"),
                lambda: B.market_basket(fact, products, basket_top_k, basket_min_juntas),
                None,
            ),
            "product_abc_mart": (mart("product_abc_mart"), lambda: M.product_abc_mart(fact, products), None),
            "rfm_mart": (mart("rfm_mart"), lambda: M.rfm_mart(sales, customers), None),
            "invoice_header_fact": (core("invoice_header_fact"), lambda: star.invoice_header_fact(fact), None),
            "cleaning_trace": (mart("cleaning_trace"), lambda: Q.cleaning_trace(raw, trimmed, fact), None),
            "kpis_mart": (mart("kpis_mart"), lambda: M.kpis_mart(fact, slices), None),
            "cohort_retention_mart": (mart("cohort_retention_mart"), lambda: M.cohort_retention_mart(sales), None),
            "monthly_sales_mart": (mart("monthly_sales_mart"), lambda: M.monthly_sales_mart(slices), None),
            "daily_sales_mart": (mart("daily_sales_mart"), lambda: M.daily_sales_mart(slices, calendar), None),
            "hourly_pattern_mart": (mart("hourly_pattern_mart"), lambda: M.hourly_pattern_mart(slices), None),
            "country_sales_mart": (mart("country_sales_mart"), lambda: M.country_sales_mart(slices, countries), None),
            "monthly_returns_mart": (mart("monthly_returns_mart"), lambda: M.monthly_returns_mart(slices), None),
        },
        threads,
    )
    write_tables(
        {
            "customer_pareto_mart": (
                mart("customer_pareto_mart"), lambda: M.customer_pareto_mart(first["rfm_mart"]), None,
            ),
            "segment_summary_mart": (
                mart("segment_summary_mart"), lambda: M.segment_summary_mart(first["rfm_mart"]), None,
            ),
            "country_summary_mart": (
                mart("country_summary_mart"), lambda: M.country_summary_mart(first["country_sales_mart"]), None,
            ),
            "top_returns_mart": (mart("top_returns_mart"), lambda: M.top_returns_mart(first["product_abc_mart"]), None),
        },
        threads,
    )
    failed = running.result() if running else []
    checker.shutdown()
    return [(r["chequeo"], r["esperado"], r["obtenido"]) for r in failed]


def build_warehouse(
    inputs: Inputs,
    root: str,
    basket_top_k: int = 150,
    basket_min_juntas: int = 30,
    checks: bool = True,
    threads: int = 4,
) -> DataFrame:
    """Build every table under ``root`` and run the build checks.

    Tables are written in dependency order; tables of the same wave (the
    dimensions, then the marts) are written as concurrent jobs (``threads``).
    Returns one row per written table (capa, tabla, filas).  Raises
    ``BuildCheckError`` naming every failed check; ``checks=False`` skips them,
    for copies that are read whatever the checks say.
    """
    dims = _write_star(inputs, root, threads)
    fact = fact_columns(dims["fact"])
    failed = write_marts(inputs, root, fact, dims["slices"], dims, basket_top_k, basket_min_juntas, checks, threads)
    if failed:
        raise Q.BuildCheckError(failed)
    return table_report(fact.sparkSession, root, threads)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("capa", T.StringType()),
        T.StructField("tabla", T.StringType()),
        T.StructField("filas", T.LongType()),
    ]
)


def table_report(spark: SparkSession, root: str, threads: int = 4) -> DataFrame:
    """Row count of every table of a built warehouse (one count per table,
    answered from Parquet metadata; the counts run as concurrent jobs)."""
    names = [(capa, tabla) for capa, tables in LAYERS for tabla in tables]

    def count(name):
        capa, tabla = name
        return capa, tabla, spark.read.parquet(table_path(root, capa, tabla)).count()

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        rows = list(pool.map(count, names))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("capa", T.StringType()),
        T.StructField("tabla", T.StringType()),
        T.StructField("filas", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows and stored size of every table of a built warehouse, by layer.

    Row counts come from Parquet metadata; sizes from a listing of the data
    files (the ``binaryFile`` source without reading their content).
    """
    counts = table_report(spark, root)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "length")
    )
    prefix = "^.*?" + re.escape(root.rstrip("/").split("/")[-1]) + "/"
    parts = F.split(F.regexp_replace("path", prefix, ""), "/")
    sizes = files.select(
        parts.getItem(0).alias("capa"), parts.getItem(1).alias("tabla"), F.col("length")
    ).groupBy("capa", "tabla").agg(F.sum("length").alias("bytes"))
    return counts.join(sizes, ["capa", "tabla"], "left").select(
        "capa", "tabla", "filas", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")
    )
