"""An interactive dashboard session over a built warehouse.

Opening a session selects the lines of every saved selection once, each line
once with the ids of the selections it belongs to, and keeps them cached
(memory, spilling to disk; never larger than the fact however many selections
overlap); each view then expands and aggregates them instead of scanning the
line fact again.  The same is done with the lines summed by invoice, about one
row for each, from which all views but those of products are computed.  A lost
cached block is recomputed from the stored warehouse by Spark.  Close the session
to release the cache.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from albaran.operators import live as LV
from albaran.operators import shapes as H
from albaran.plans.warehouse import read_layers

#: What the views of products need of a line.
PRODUCT_COLUMNS = [
    "factura", "sku", "cliente_id", "fecha", "pais", "cantidad", "importe", "tipo_linea", "naturaleza", "precio_valido",
]


class Dashboard:
    """Views of the saved selections in ``view_filters`` over the warehouse
    stored at ``root``."""

    def __init__(self, spark: SparkSession, root: str, view_filters: DataFrame, cache: bool = True):
        self.layers = read_layers(spark, root)
        self.view_filters = view_filters
        lines = self.layers.line_fact.select(*PRODUCT_COLUMNS, LV.MONTH_PARTITION)
        tagged = [LV.tag_selections(x, view_filters, self.layers.countries) for x in (lines, self.layers.slices)]
        self._tagged = [x.persist(StorageLevel.MEMORY_AND_DISK) if cache else x for x in tagged]
        self.lines, self.slices = map(LV.explode_selections, self._tagged)
        self.cached = cache

    def open(self) -> "Dashboard":
        """Materialise the cached slice now (otherwise the first view does)."""
        if self.cached:
            for tagged in self._tagged:
                tagged.count()
        return self

    def close(self) -> None:
        if self.cached:
            for tagged in self._tagged:
                tagged.unpersist()

    def kpis(self) -> DataFrame:
        return LV.live_kpis(self.lines, self.view_filters, self.slices)

    def monthly_series(self) -> DataFrame:
        return LV.live_monthly_series(self.slices, self.view_filters)

    def region_mix(self) -> DataFrame:
        return LV.live_region_mix(self.slices, self.layers.countries)

    def hourly_pattern(self) -> DataFrame:
        return LV.live_hourly_pattern(self.slices)

    @cached_property
    def rfm(self) -> DataFrame:
        return LV.live_rfm(self.slices, self.layers.customers)

    def cohorts(self) -> DataFrame:
        return LV.live_cohorts(self.slices)

    @cached_property
    def products_abc(self) -> DataFrame:
        return LV.live_products_abc(self.lines, self.layers.products)

    def markets(self) -> DataFrame:
        return LV.live_markets(self.slices, self.layers.countries)

    def segment_summary(self) -> DataFrame:
        return H.live_segment_summary(self.rfm)

    def top_products(self, k: int = 15) -> DataFrame:
        return H.top_products(self.products_abc, k)

    def home_vs_export(self) -> DataFrame:
        return H.home_vs_export(self.markets())
