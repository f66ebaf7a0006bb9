"""shelfcast: retail demand analytics and forecasting on Apache Spark.

The library turns raw invoice-line exports of a wholesaler into a product
dimension and a daily sales fact, checks their quality, derives leakage-safe
lag and rolling features, trains a boosted-tree forecaster against a
seasonal-naive baseline and promotes a model only when it beats the current
champion. Every step is a ``DataFrame -> DataFrame`` function so steps chain
with ``DataFrame.transform`` and run on any Spark cluster.

Layout:

- ``functions``: column expressions (text, calendar and number helpers).
- ``sources``: schemas, header normalisation, table reads and writes.
- ``operators``: cleaning, marts, features, quality checks, evaluation,
  forecasting and promotion, as DataFrame operators.
- ``plans``: jobs that read a folder of Parquet tables and run operators.
- ``streaming``: Structured Streaming versions of ingest, daily sales,
  quality counts and promotion.
"""

__version__ = "0.2.0"
