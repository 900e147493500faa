"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the resulting DataFrame.

The jobs derive every layer they need from the raw inputs, lazily, so each
one reads the whole tables and its cost grows with them.  To serve many views
from one build, run ``albaran.plans.warehouse.build_warehouse`` once and call
the operators on the stored tables instead (``read_layers``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from albaran.operators import affinity as A
from albaran.operators import basket as B
from albaran.operators import customers as K
from albaran.operators import demand as D
from albaran.operators import live as LV
from albaran.operators import marts as M
from albaran.operators import products as PR
from albaran.operators import profile as P
from albaran.operators import quality as Q
from albaran.operators import shapes as H
from albaran.plans.layers import Layers
from albaran.plans.warehouse import write_table
from albaran.session import scratch_path
from albaran.sources.tables import load_inputs


def layers(spark: SparkSession, folder: str, materialize: bool = False) -> Layers:
    """``materialize``: for jobs that read the lines more than once."""
    return Layers(load_inputs(spark, folder), materialize)


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table of the warehouse to a new folder and read it back."""
    return write_table(table, scratch_path(table.sparkSession, name))


# -- staging and star schema -------------------------------------------------

def overlap_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without the older sheet's copy of the days the next sheet also covers."""
    return layers(spark, folder).trimmed


def exact_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw line (eight columns), rescans removed, sheet name dropped."""
    return layers(spark, folder).deduped


def canonical_description(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent normalised name per stock code, warehouse notes ignored."""
    return layers(spark, folder).canonical


def staging_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every distinct line typed and labelled, with its canonical product name."""
    return stored(layers(spark, folder).staging, "staging_lines")


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last dated line, with Spanish names and flags."""
    return layers(spark, folder).calendar


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Identified customers with main country and activity span, plus the -1 sentinel."""
    return layers(spark, folder).customers


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stock codes with name, line type, exact median valid price and sale dates."""
    return layers(spark, folder).products


def country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Countries seen in the lines with their region and home-market flag."""
    return layers(spark, folder).countries


def line_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write every staged line with customer sentinel, hour and revenue flag."""
    return stored(layers(spark, folder).line_fact, "line_fact")


def invoice_header_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per invoice: date, line and product counts, revenue and return flag."""
    return stored(layers(spark, folder).invoices, "invoice_header_fact")


def identified_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue sale lines of identified customers."""
    return layers(spark, folder).identified_sales


# -- quality and profiling ---------------------------------------------------

def build_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The build invariants with expected and actual counts."""
    L = layers(spark, folder)
    return Q.build_checks(L.line_fact, L.products, L.customers, L.calendar, L.inputs.sheets, L.inputs.invoice_lines)


def row_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking a published row, key or reference rule, per star table."""
    L = layers(spark, folder)
    return Q.row_constraint_violations(L.calendar, L.customers, L.products, L.countries, L.line_fact, L.invoices)


def cleaning_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at the eight cleaning stages."""
    L = layers(spark, folder)
    return Q.cleaning_trace(L.inputs.invoice_lines, L.trimmed, L.line_fact)


def cleaning_trace_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning trace with the change from the previous stage."""
    return Q.cleaning_trace_diff(cleaning_trace(spark, folder))


def profile_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct invoices, codes, customers, countries and time range of the raw lines."""
    return P.profile_overview(load_inputs(spark, folder).invoice_lines)


def problem_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with each kind of problem value."""
    return P.problem_value_counts(load_inputs(spark, folder).invoice_lines)


def batch_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Time range and row count of each raw sheet."""
    return P.batch_ranges(load_inputs(spark, folder).invoice_lines)


def overlap_batch_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, invoices and amount of each sheet inside each overlap window."""
    i = load_inputs(spark, folder)
    return P.overlap_batch_compare(i.invoice_lines, i.sheets)


def overlap_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """How much concatenating the sheets would inflate each boundary month."""
    i = load_inputs(spark, folder)
    return P.overlap_inflation(i.invoice_lines, i.sheets)


def repeated_lines_top(spark: SparkSession, folder: str) -> DataFrame:
    """The five raw line identities repeated most often."""
    return P.repeated_lines_top(load_inputs(spark, folder).invoice_lines)


def odd_stock_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve non-product codes carrying the largest absolute amounts."""
    return P.odd_stock_codes(load_inputs(spark, folder).invoice_lines)


def multi_description_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Number of codes with two or more description forms."""
    return P.multi_description_skus(load_inputs(spark, folder).invoice_lines)


def annotation_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent warehouse annotations in descriptions."""
    return P.annotation_frequency(load_inputs(spark, folder).invoice_lines)


# -- marts ---------------------------------------------------------------------

def kpis_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Headline indicators of the whole history."""
    return M.kpis_mart(layers(spark, folder).line_fact)


def monthly_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and returns with ticket, changes and moving average."""
    return M.monthly_sales_mart(layers(spark, folder).line_fact)


def daily_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of every calendar day, zero on days without sales."""
    L = layers(spark, folder)
    return M.daily_sales_mart(L.line_fact, L.calendar)


def hourly_pattern_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and invoices by day of week and hour."""
    return M.hourly_pattern_mart(layers(spark, folder).line_fact)


def rfm_mart(spark: SparkSession, folder: str) -> DataFrame:
    """RFM quintiles and segment of every identified customer."""
    L = layers(spark, folder)
    return M.rfm_mart(L.identified_sales, L.customers)


def segment_summary_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Size, revenue share and averages of each RFM segment."""
    return M.segment_summary_mart(rfm_mart(spark, folder))


def customer_pareto_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by spend with cumulative customer and revenue shares."""
    return M.customer_pareto_mart(rfm_mart(spark, folder))


def cohort_retention_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of each first-purchase cohort by month index."""
    return M.cohort_retention_mart(layers(spark, folder).identified_sales)


def product_abc_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Products with sales, returns, cumulative share and ABC class."""
    L = layers(spark, folder, materialize=True)
    return M.product_abc_mart(L.line_fact, L.products)


def market_basket_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent product pairs bought together, with support, confidence and lift."""
    L = layers(spark, folder, materialize=True)
    return B.market_basket(L.line_fact, L.products)


def country_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country sales, invoices, customers, units and returns."""
    L = layers(spark, folder)
    return M.country_sales_mart(L.line_fact, L.countries)


def country_summary_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Country sales with ticket, revenue per customer, return rate and share."""
    return M.country_summary_mart(country_sales_mart(spark, folder))


def monthly_returns_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Returned amount, units and credit notes per month."""
    return M.monthly_returns_mart(layers(spark, folder).line_fact)


def top_returns_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The forty most-returned products among those selling over 1,000."""
    return M.top_returns_mart(product_abc_mart(spark, folder))


# -- dashboard views over saved selections ----------------------------------

def _window(spark: SparkSession, folder: str, materialize: bool = False):
    L = layers(spark, folder, materialize)
    lines = LV.window_lines(L.line_fact, L.inputs.view_filters, L.countries)
    return L, lines


def filter_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country restriction of each saved selection."""
    L = layers(spark, folder)
    return LV.filter_countries(L.inputs.view_filters, L.countries)


def live_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline indicators of each saved selection."""
    L, lines = _window(spark, folder)
    return LV.live_kpis(lines, L.inputs.view_filters)


def live_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of each saved selection with moving average and partial months."""
    L, lines = _window(spark, folder)
    return LV.live_monthly_series(lines, L.inputs.view_filters)


def live_region_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by region of each saved selection."""
    L, lines = _window(spark, folder)
    return LV.live_region_mix(lines, L.countries)


def live_hourly_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by day of week and hour of each saved selection."""
    _, lines = _window(spark, folder)
    return LV.live_hourly_pattern(lines)


def live_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores within each saved selection."""
    L, lines = _window(spark, folder)
    return LV.live_rfm(lines, L.customers)


def live_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention cohorts within each saved selection."""
    _, lines = _window(spark, folder)
    return LV.live_cohorts(lines)


def live_products_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Product ranking and ABC classes within each saved selection."""
    L, lines = _window(spark, folder, materialize=True)
    return LV.live_products_abc(lines, L.products)


def live_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country figures and shares within each saved selection."""
    L, lines = _window(spark, folder)
    return LV.live_markets(lines, L.countries)


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day with lines."""
    return LV.date_range(layers(spark, folder).line_fact)


def country_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Countries and regions offered by the pickers."""
    return LV.country_catalog(layers(spark, folder).countries)


# -- presentation tables -----------------------------------------------------

def live_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Segment summary of each selection's RFM."""
    return H.live_segment_summary(live_rfm(spark, folder))


def champions_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share and count of Champion customers per selection."""
    return H.champions_share(live_segment_summary(spark, folder), load_inputs(spark, folder).view_filters)


def customer_spend_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, mean and median spend per selection."""
    return H.customer_spend_stats(live_rfm(spark, folder))


def abc_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products and revenue per ABC class per selection."""
    return H.abc_class_summary(live_products_abc(spark, folder))


def abc_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue headline per selection."""
    return H.abc_headline(live_products_abc(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen best-selling products per selection."""
    return H.top_products(live_products_abc(spark, folder))


def problem_products(spark: SparkSession, folder: str) -> DataFrame:
    """The most-returned products selling over 1,000 per selection."""
    return H.problem_products(live_products_abc(spark, folder))


def top_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 basket pairs with the highest lift."""
    return H.top_basket_pairs(market_basket_mart(spark, folder))


def home_vs_export(spark: SparkSession, folder: str) -> DataFrame:
    """Home market against export per selection."""
    return H.home_vs_export(live_markets(spark, folder))


def top_export_markets(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen largest export markets per selection."""
    return H.top_export_markets(live_markets(spark, folder))


def region_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled month by region grid per selection."""
    return H.region_month_pivot(live_region_mix(spark, folder))


def weekday_hour_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled day by hour grid per selection, Monday first."""
    return H.weekday_hour_pivot(live_hourly_pattern(spark, folder))


def cohort_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort by month-index retention grid per selection."""
    return H.cohort_month_pivot(live_cohorts(spark, folder))


def pareto_milestone(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share of the top 20 % of customers per selection."""
    return H.pareto_milestone(live_rfm(spark, folder))


def monthly_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly return rate and its mean per selection."""
    return H.monthly_return_rate(live_monthly_series(spark, folder))


def rfm_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Recency-spend points with the frequency colour cap per selection."""
    return H.rfm_scatter_points(live_rfm(spark, folder))


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month with the highest sales per selection."""
    return H.peak_month(live_monthly_series(spark, folder))


def product_ranking_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated names and compact amounts for the product ranking."""
    return H.product_ranking_labels(top_products(spark, folder))


# -- worked example reports --------------------------------------------------

def monthly_revenue_thousands(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue in thousands with a moving average."""
    return H.monthly_revenue_thousands(layers(spark, folder).line_fact)


def customer_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue concentration per tenth of customers."""
    return H.customer_deciles(layers(spark, folder).identified_sales)


def rfm_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """RFM segment report in thousands."""
    return H.rfm_segment_report(rfm_mart(spark, folder))


def cohort_retention_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Early cohorts with retention after 1, 2, 3, 6 and 12 months."""
    return H.cohort_retention_wide(cohort_retention_mart(spark, folder))


def top_pairs_by_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product pairs bought together most often."""
    return H.top_pairs_by_cooccurrence(market_basket_mart(spark, folder))


def region_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, countries, customers and return rate per region."""
    L = layers(spark, folder)
    return H.region_markets(L.line_fact, L.countries)


def customer_history(spark: SparkSession, folder: str, cliente: int = 20011) -> DataFrame:
    """Every line of one identified customer; only its raw lines are read and cleaned."""
    inputs, number = load_inputs(spark, folder), F.col("Customer_ID")
    own = inputs.invoice_lines.where((number >= float(cliente)) & (number < float(cliente + 1)))
    return H.customer_history(Layers(replace(inputs, invoice_lines=own)).line_fact, cliente)


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per month."""
    return H.approx_monthly_customers(layers(spark, folder).identified_sales)


def approx_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median valid price per product."""
    return H.approx_median_price(layers(spark, folder).staging)


def invoice_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of lines and products per invoice and of units per line."""
    return K.invoice_size_profile(layers(spark, folder).line_fact)


def return_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Each return of an identified customer with the sale it most likely reverses."""
    L = layers(spark, folder)
    return K.return_origins(L.line_fact, L.identified_sales)


def rfm_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and spend moving between segments from one trading year to the next."""
    L = layers(spark, folder)
    return K.rfm_segment_migration(L.identified_sales, L.inputs.sheets)


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected spend of each customer in the next 90 days, with a back-test."""
    return K.customer_value_forecast(layers(spark, folder).identified_sales)


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Products that sell as a collection, found by chains of strong affinities."""
    L = layers(spark, folder, materialize=True)
    return A.product_families(L.line_fact, L.products)


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for each customer that go best with what it buys."""
    L = layers(spark, folder, materialize=True)
    return A.customer_recommendations(L.line_fact, L.identified_sales, L.products)


def first_purchase_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Products of first purchases, and how many of their buyers came back within 90 days."""
    L = layers(spark, folder)
    return PR.first_purchase_retention(L.identified_sales, L.products)


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each product's revenue from year to year by price, volume and assortment."""
    L = layers(spark, folder)
    return PR.revenue_change_drivers(L.line_fact, L.inputs.sheets)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected in the next 90 days and the stock to cover them, with a back-test."""
    return D.product_demand_forecast(layers(spark, folder).line_fact)
