"""Streaming jobs over the export and report tables of a tables folder.

Each job streams the table's files with ``availableNow`` and returns the
table it maintains. Checkpoints live in a stable folder per input folder,
so rerunning a job resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import inputs
from shelfcast.sources import storage
from shelfcast.sources.tables import table_path
from shelfcast.streaming.daily_sales import maintain_daily_sales
from shelfcast.streaming.promotion import maintain_champions
from shelfcast.streaming.quality_counts import count_rejections
from shelfcast.streaming.raw_ingest import ingest_raw


def streaming_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = storage.job_location(spark, tables_dir, "streaming", "raw_ingest")
    return ingest_raw(spark, table_path(tables_dir, "invoice_lines"),
                      f"{location}/raw_transactions", f"{location}/checkpoint")


def streaming_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = storage.job_location(spark, tables_dir, "streaming", "quality_counts")
    return count_rejections(spark, table_path(tables_dir, "invoice_lines"),
                            f"{location}/counts", f"{location}/checkpoint")


def streaming_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = storage.job_location(spark, tables_dir, "streaming", "daily_sales")
    return maintain_daily_sales(spark, table_path(tables_dir, "invoice_lines"), location)


def streaming_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = storage.job_location(spark, tables_dir, "streaming", "promotion")
    return maintain_champions(spark, table_path(tables_dir, "challenger_reports"),
                              inputs.champion_metrics(spark, tables_dir), location)


STREAMING_QUALITY_COUNTS_SQL = """
with raw as (
  select Invoice as invoice, StockCode as stock_code, Quantity as quantity,
         case when cast(Price as varchar) ilike '%nan%' then null else Price end as price
  from invoice_lines
),
flags as (
  select coalesce(quantity > 0, false) = false as q,
         coalesce(price > 0, false) = false as p,
         coalesce(starts_with(invoice, 'C'), true) as c,
         coalesce(regexp_matches(stock_code, '^[0-9]{5}'), false) = false as s
  from raw
)
select 'rows_seen' as rule, count(*)::bigint as rows_failed from flags
union all select 'quantity_not_positive', count(*) filter (where q) from flags
union all select 'price_not_positive', count(*) filter (where p) from flags
union all select 'cancellation', count(*) filter (where c) from flags
union all select 'not_a_product_code', count(*) filter (where s) from flags
union all select 'any', count(*) filter (where q or p or c or s) from flags"""

STREAMING_PROMOTION_SQL = """
with recursive
runs as (select distinct * from challenger_reports),
ordered as (
  select *, row_number() over (partition by model_key order by trained_at, run_id) as rn
  from runs
),
walk(model_key, rn, champ_mae, champ_trained_at, champ_path, champ_run_id) as (
  select o.model_key, o.rn,
         case when p then o.mae else h.mae end,
         case when p then o.trained_at else h.trained_at end,
         case when p then coalesce(o.model_path, h.model_path) else h.model_path end,
         case when p then o.run_id else null end
  from (
    select o.*, h.mae is null
             or (case when h.mae = 0 then 0.0 else 100 * (1 - o.mae / h.mae) end) >= 1.0 as p
    from ordered o left join champion_metrics h using (model_key)
    where o.rn = 1
  ) o left join champion_metrics h using (model_key)
  union all
  select o.model_key, o.rn,
         case when p then o.mae else w.champ_mae end,
         case when p then o.trained_at else w.champ_trained_at end,
         case when p then coalesce(o.model_path, w.champ_path) else w.champ_path end,
         case when p then o.run_id else w.champ_run_id end
  from walk w join (
    select o2.*, w2.model_key as k, w2.rn as wrn,
           (case when w2.champ_mae = 0 then 0.0
                 else 100 * (1 - o2.mae / w2.champ_mae) end) >= 1.0 as p
    from walk w2 join ordered o2 on o2.model_key = w2.model_key and o2.rn = w2.rn + 1
  ) o on o.k = w.model_key and o.wrn = w.rn
),
final as (
  select * from walk
  qualify row_number() over (partition by model_key order by rn desc) = 1
)
select model_key, champ_mae as mae, champ_trained_at as trained_at, champ_path as model_path,
       champ_run_id as champion_run_id
from final
union all
select model_key, mae, trained_at, model_path, null
from champion_metrics where model_key not in (select model_key from final)"""
