"""Retail sales analytics on Spark.

Raw invoice lines exported in overlapping yearly sheets become a cleaned staging
layer, a star schema (calendar, customer, product and country dimensions; line and
invoice facts), published marts and dashboard views recomputed for saved date and
country selections.  Every step is a DataFrame transformation built from Spark's
own operators, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
