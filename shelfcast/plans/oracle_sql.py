"""Shared SQL fragments for the DuckDB statements of expected results.

The statements run over views named like the input tables. They restate
each job's result in plain SQL, independent of the Spark code.
"""

# Normalised current export: exact renames, NaN price as NULL. The NaN test
# goes through text because DuckDB can fold isnan() to false from Parquet
# statistics.
NORMALISED_LINES = """
raw as (
  select Invoice as invoice, StockCode as stock_code, Description as description,
         Quantity as quantity, InvoiceDate as invoice_ts,
         case when cast(Price as varchar) ilike '%nan%' then null else Price end as price,
         CustomerID as customer_id, Country as country
  from invoice_lines
)"""

# Normalised older extract: text timestamps parsed, other customer header.
NORMALISED_LEGACY = """
legacy as (
  select Invoice as invoice, StockCode as stock_code, Description as description,
         Quantity as quantity, strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') as invoice_ts,
         case when cast(Price as varchar) ilike '%nan%' then null else Price end as price,
         Customer_ID as customer_id, Country as country
  from invoice_lines_legacy
)"""


def staged_from(source: str) -> str:
    """Clean lines of a normalised relation, as a CTE named ``staged``."""
    return f"""
staged as (
  select invoice, stock_code,
         regexp_replace(description, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g') as description,
         quantity, invoice_ts, cast(invoice_ts as date) as invoice_date, price,
         quantity * price as revenue, customer_id, country
  from {source}
  where quantity > 0 and price > 0 and not starts_with(invoice, 'C')
    and regexp_matches(stock_code, '^[0-9]{{5}}')
)"""


STAGED_LINES = NORMALISED_LINES + "," + staged_from("raw")

# The 50 best sellers, ties by code.
TOP_PRODUCTS = """
totals as (
  select stock_code, cast(sum(quantity) as bigint) as total_quantity
  from staged group by stock_code
),
top as (
  select * from totals order by total_quantity desc, stock_code limit 50
)"""

# Distinct rows of the demand feed.
DISTINCT_DEMAND = """
demand as (select distinct * from demand_history)"""



def features_of(source: str) -> str:
    """Feature CTEs ``ids`` and ``feat`` over a daily relation (warm-up kept)."""
    return f"""
ids as (
  select stock_code, cast(dense_rank() over (order by stock_code) - 1 as integer) as series_id
  from (select distinct stock_code from {source})
),
feat as (
  select d.stock_code, d.invoice_date, d.units_sold, d.revenue, d.n_orders,
    cast(lag(units_sold, 1) over w as double) as lag_1,
    cast(lag(units_sold, 7) over w as double) as lag_7,
    cast(lag(units_sold, 28) over w as double) as lag_28,
    avg(units_sold) over (w rows between 7 preceding and 1 preceding) as rolling_mean_7,
    avg(units_sold) over (w rows between 28 preceding and 1 preceding) as rolling_mean_28,
    cast(isodow(d.invoice_date) - 1 as integer) as day_of_week,
    cast(month(d.invoice_date) as integer) as month,
    ids.series_id
  from {source} d join ids using (stock_code)
  window w as (partition by d.stock_code order by d.invoice_date)
)"""


def split_of(source: str) -> str:
    """``frame`` (warm-up dropped) and ``split`` CTEs over a daily relation."""
    return features_of(source) + """,
frame as (select * from feat where lag_28 is not null),
cut as (select max(invoice_date) - interval 28 day as cutoff from frame),
split as (
  select frame.*, frame.invoice_date > cut.cutoff as is_test from frame, cut
)"""


# Feature frame of the demand feed, before the warm-up rows are dropped.
DEMAND_FEATURES_ALL = DISTINCT_DEMAND + "," + features_of("demand")

# Demand feature frame with the warm-up dropped, split at the global cutoff.
DEMAND_SPLIT = DISTINCT_DEMAND + "," + split_of("demand")

# Top-50 daily fact of the current export.
TOP_FACT = STAGED_LINES + "," + TOP_PRODUCTS + """,
fact as (
  select stock_code, invoice_date, sum(quantity)::bigint as units_sold, sum(revenue) as revenue,
         count(distinct invoice)::bigint as n_orders
  from staged where stock_code in (select stock_code from top)
  group by stock_code, invoice_date
)"""
