"""Demand jobs: own sales beside the external feed, and forecasts of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, forecasting, marts
from shelfcast.operators.features import series_ids
from shelfcast.plans import inputs
from shelfcast.plans.forecasting import PRODUCTION, fit_on_history
from shelfcast.plans.oracle_sql import STAGED_LINES
from shelfcast.sources import storage


def combined_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store own and external demand per own product and day.

    Feed rows without an own product go to a table of their own,
    ``unlinked_feed``, where they wait for a link.
    """
    base = storage.job_location(spark, tables_dir, "combined_demand")
    linked = demand.linked_feed(inputs.demand_feed(spark, tables_dir), inputs.feed_products(spark, tables_dir))
    unlinked = linked.where("product_code IS NULL").drop("product_code")
    storage.write_version(unlinked, f"{base}/unlinked_feed")
    staged = inputs.staged_lines(spark, tables_dir)
    combined = demand.combined_daily_demand(
        marts.daily_units_revenue(staged), linked, marts.product_dimension(staged)
    )
    return storage.store(spark, combined, f"{base}/daily_demand")


def demand_forecast(spark: SparkSession, tables_dir: str,
                    params: forecasting.ForecasterParams = PRODUCTION) -> DataFrame:
    """Store the next 28 days of every series of the feed, replacing the last forecast."""
    _, model = fit_on_history(spark, tables_dir, params)
    feed = inputs.demand_feed(spark, tables_dir)
    ahead = forecasting.forecast_ahead(model, feed, series_ids(feed))
    return storage.store(spark, ahead, storage.job_location(spark, tables_dir, "demand_forecast"))


COMBINED_DAILY_DEMAND_SQL = "with" + STAGED_LINES + """,
counts as (select stock_code, description, count(*) as n from staged group by all),
dimension as (
  select stock_code, description from counts
  qualify row_number() over (partition by stock_code
                             order by n desc, description asc nulls last) = 1),
own as (select stock_code, invoice_date, sum(quantity) as units from staged group by all),
feed as (
  select product_code as stock_code, invoice_date, sum(units_sold) as units
  from (select distinct * from demand_history) d join feed_products p on d.stock_code = p.feed_code
  where product_code is not null group by all)
select stock_code, invoice_date, description, coalesce(own.units, 0)::bigint as own_units,
       coalesce(feed.units, 0)::bigint as feed_units,
       (coalesce(own.units, 0) + coalesce(feed.units, 0))::bigint as units_sold
from own full join feed using (stock_code, invoice_date) left join dimension using (stock_code)"""

# Days and baseline of the forecast; its predictions depend on the fitted model.
DEMAND_BASELINE_SQL = """
with demand as (
  select *, row_number() over (partition by stock_code order by invoice_date desc) as back,
         count(*) over (partition by stock_code) as n
  from (select distinct * from demand_history))
select stock_code,
       cast((select max(invoice_date) from demand_history) + cast(8 - back + 7 * week as integer) as date)
         as forecast_date,
       cast(units_sold as double) as baseline
from demand, range(4) weeks(week) where back <= 7 and n >= 28"""
