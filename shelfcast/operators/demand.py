"""Own sales and an external demand feed side by side, per own product and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.features import distinct_daily_rows

KEY = ("stock_code", "invoice_date")


def linked_feed(feed: DataFrame, links: DataFrame) -> DataFrame:
    """The feed's distinct rows with the own ``product_code``, NULL where none is linked.

    ``links`` has one row per ``feed_code``. Codes compare exactly.
    """
    codes = links.select(F.col("feed_code").alias("stock_code"), "product_code")
    return distinct_daily_rows(feed).join(codes, "stock_code", "left")


def combined_daily_demand(own: DataFrame, linked: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per own product and day that either source has.

    Both sources are stacked and summed, so that one aggregate with partial
    sums does the work of a full outer join. A source without a row counts 0.
    """
    none = F.lit(0).cast("bigint")
    sold = own.select(*KEY, F.col("units_sold").alias("own_units"), none.alias("feed_units"))
    fed = linked.where("product_code IS NOT NULL").select(
        F.col("product_code").alias("stock_code"),
        "invoice_date",
        none.alias("own_units"),
        F.coalesce("units_sold", none).alias("feed_units"),
    )
    daily = sold.unionByName(fed).groupBy(*KEY).agg(
        F.sum("own_units").alias("own_units"), F.sum("feed_units").alias("feed_units")
    )
    return daily.join(dimension, "stock_code", "left").select(
        *KEY,
        "description",
        "own_units",
        "feed_units",
        (F.col("own_units") + F.col("feed_units")).alias("units_sold"),
    )
