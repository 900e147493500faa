"""Expected demand of each product, and the stock that will probably cover it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from albaran.operators.products import product_sales
from albaran.session import checkpointed

#: Days after which a sale counts half in a product's daily rate.
HALF_LIFE_DAYS = 500
#: 52 weeks: the same weekdays and season a year before.
YEAR = 364
#: Share of products whose demand the stock covers.
COVERED = 0.9
#: Stock per expected unit while there is no year to learn it from.
FIRST_YEAR_STOCK = 2.5
#: Units added to both sides of a ratio, so that rarely sold products don't dominate it.
FEW = 3


def product_demand_forecast(fact: DataFrame, days: int = 90) -> DataFrame:
    """Units of each product expected in the next ``days`` days, the stock that
    covers them with 90 % probability, and the same forecast made ``days`` days
    ago beside what was then sold.

    A product's expected units are its mean daily units, recent sales weighing
    more, times how busy the coming days were a year ago against that whole
    year. How far demand exceeds such forecasts is learned from the forecast
    made for the same season a year before, over all products.
    """
    sold = product_sales(fact).where(F.col("fecha").isNotNull())
    daily = checkpointed(sold.groupBy("sku", "fecha").agg(F.sum("cantidad").alias("units")))
    age = F.datediff(daily.agg(F.max("fecha")).scalar(), "fecha")
    origins = [0, days, YEAR, days + YEAR]
    fade = 2 ** (-1 / HALF_LIFE_DAYS)

    def history(origin: int) -> list[Column]:
        """What a forecast made ``origin`` days ago knows, and what came after it."""
        past = F.col("age") - origin
        return [
            F.sum(F.when(past >= 0, F.col("units") * F.pow(F.lit(fade), past))).alias(f"faded_{origin}"),
            F.count_if(past.between(0, YEAR - 1)).alias(f"year_{origin}"),
            F.count_if(past.between(YEAR - days, YEAR - 1)).alias(f"season_{origin}"),
            F.coalesce(F.sum(F.when(past.between(-days, -1), F.col("units"))), F.lit(0)).alias(f"sold_{origin}"),
        ]

    columns = [c for origin in origins for c in history(origin)]
    # one row per product from here on
    products = checkpointed(daily.withColumn("age", age).groupBy("sku").agg(F.max("age").alias("oldest"), *columns))
    totals = products.agg(
        F.struct(F.max("oldest").alias("oldest"), *[F.sum(f"{c}_{o}").alias(f"{c}_{o}") for o in origins for c in ("year", "season")])
    ).scalar()

    def forecast(table: DataFrame, origin: int) -> DataFrame:
        known = F.col("total.oldest") - origin + 1
        weights = (1 - F.pow(F.lit(fade), known)) / (1 - fade)
        busy = F.col(f"total.season_{origin}") / F.nullif(F.col(f"total.year_{origin}"), F.lit(0)) * (YEAR / days)
        # without a whole year behind it, a forecast knows no season
        season = F.when((known >= YEAR) & (busy > 0), busy).otherwise(1.0)
        return table.withColumn(f"expected_{origin}", F.col(f"faded_{origin}") / F.nullif(weights, F.lit(0.0)) * days * season)

    expected = reduce(forecast, origins, products.withColumn("total", totals))

    def stock(origin: int) -> Column:
        before = origin + YEAR
        excess = (F.col(f"sold_{before}") + FEW) / (F.col(f"expected_{before}") + FEW)
        factor = F.coalesce(expected.agg(F.percentile_approx(excess, COVERED, 10_000)).scalar(), F.lit(FIRST_YEAR_STOCK))
        return F.when(F.col(f"expected_{origin}").isNotNull(), F.greatest((F.col(f"expected_{origin}") + FEW) * factor - FEW, F.lit(0.0)))

    return expected.select(
        "sku",
        F.col("expected_0").alias("unidades_previstas"),
        stock(0).alias("stock"),
        F.col(f"expected_{days}").alias("prueba_prevista"),
        stock(days).alias("prueba_stock"),
        F.col(f"sold_{days}").cast("long").alias("prueba_real"),
    )
