"""basketlens: household segmentation and promotion analytics on Spark.

The library turns retail purchase lines, household demographics, products and
coupon redemptions into basket and household tables, spend and frequency tiers,
product breakdowns by tier, a model matrix, K-Means segments and segment reports.
Every operator is a function from DataFrames to DataFrames built on Spark SQL and
MLlib, so the optimizer plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
