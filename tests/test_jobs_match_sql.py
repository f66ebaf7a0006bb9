"""Each job over the sf0.01 tables equals its DuckDB statement of results."""

from __future__ import annotations

import pytest

from shelfcast.plans import cleaning, demand, evaluation, features, ingest, marts, promotion, quality
from tests.conftest import assert_same_rows

CASES = [
    (ingest.normalise_transactions, ingest.RAW_LINES_SQL),
    (ingest.rename_aliases, ingest.LEGACY_RENAMED_SQL),
    (ingest.coerce_types, ingest.LEGACY_COERCED_SQL),
    (ingest.union_extracts, ingest.UNION_EXTRACTS_SQL),
    (ingest.raw_snapshot, ingest.RAW_SNAPSHOT_SQL),
    (ingest.load_raw_table, ingest.LOAD_RAW_TABLE_SQL),
    (ingest.scan_table, ingest.SCAN_TABLE_SQL),
    (cleaning.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    (cleaning.filter_positive_quantity, cleaning.FILTER_POSITIVE_QUANTITY_SQL),
    (cleaning.filter_positive_price, cleaning.FILTER_POSITIVE_PRICE_SQL),
    (cleaning.filter_cancellations, cleaning.FILTER_CANCELLATIONS_SQL),
    (cleaning.filter_product_codes, cleaning.FILTER_PRODUCT_CODES_SQL),
    (cleaning.derive_line_columns, cleaning.DERIVE_LINE_COLUMNS_SQL),
    (cleaning.cleaning_rejects, cleaning.CLEANING_REJECTS_SQL),
    (marts.description_counts, marts.DESCRIPTION_COUNTS_SQL),
    (marts.product_dimension, marts.PRODUCT_DIMENSION_SQL),
    (marts.description_conflicts, marts.DESCRIPTION_CONFLICTS_SQL),
    (marts.product_totals, marts.PRODUCT_TOTALS_SQL),
    (marts.top_products, marts.TOP_PRODUCTS_SQL),
    (marts.approx_top_products, marts.TOP_PRODUCTS_SQL),
    (marts.restrict_to_top_products, marts.RESTRICT_TO_TOP_PRODUCTS_SQL),
    (marts.daily_units_revenue, marts.DAILY_UNITS_REVENUE_SQL),
    (marts.daily_distinct_orders, marts.DAILY_DISTINCT_ORDERS_SQL),
    (marts.daily_sales, marts.DAILY_SALES_SQL),
    (marts.daily_sales_all_products, marts.DAILY_SALES_ALL_PRODUCTS_SQL),
    (marts.materialize_marts, marts.MATERIALIZE_MARTS_SQL),
    (marts.history_backfill, marts.HISTORY_BACKFILL_SQL),
    (marts.daily_sales_upsert, marts.DAILY_SALES_UPSERT_SQL),
    (demand.combined_daily_demand, demand.COMBINED_DAILY_DEMAND_SQL),
    (features.history_feature_frame, features.HISTORY_FEATURE_FRAME_SQL),
    (features.feature_frame, features.FEATURE_FRAME_SQL),
    (features.lag_features, features.LAG_FEATURES_SQL),
    (features.rolling_mean_features, features.ROLLING_MEAN_FEATURES_SQL),
    (features.calendar_features, features.CALENDAR_FEATURES_SQL),
    (features.series_ids, features.SERIES_IDS_SQL),
    (features.attach_series_id, features.ATTACH_SERIES_ID_SQL),
    (features.drop_warmup, features.DROP_WARMUP_SQL),
    (features.feature_matrix, features.FEATURE_MATRIX_SQL),
    (features.distinct_series, features.DISTINCT_SERIES_SQL),
    (features.frame_profile, features.FRAME_PROFILE_SQL),
    (evaluation.time_holdout_split, evaluation.TIME_HOLDOUT_SPLIT_SQL),
    (evaluation.split_sufficiency, evaluation.SPLIT_SUFFICIENCY_SQL),
    (evaluation.seasonal_naive, evaluation.SEASONAL_NAIVE_SQL),
    (evaluation.forecast_errors, evaluation.FORECAST_ERRORS_SQL),
    (evaluation.baseline_improvement, evaluation.BASELINE_IMPROVEMENT_SQL),
    (evaluation.per_series_holdout_errors, evaluation.PER_SERIES_HOLDOUT_ERRORS_SQL),
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_accepted_range, quality.CHECK_ACCEPTED_RANGE_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_unique_combination, quality.CHECK_UNIQUE_COMBINATION_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.history_quality_checks, quality.HISTORY_QUALITY_CHECKS_SQL),
    (promotion.promotion_decision, promotion.PROMOTION_DECISION_SQL),
    (promotion.apply_promotion, promotion.APPLY_PROMOTION_SQL),
    (promotion.promotion_gate, promotion.PROMOTION_GATE_SQL),
    (promotion.promotion_replay, promotion.PROMOTION_REPLAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql(spark, duck, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def test_series_order_is_sorted(spark, duck, tables_dir):
    assert_same_rows(
        features.series_order(spark, tables_dir), duck, features.SERIES_ORDER_SQL, ordered=True
    )


def test_upsert_rerun_changes_nothing(spark, duck, tables_dir):
    first = sorted(tuple(r) for r in marts.daily_sales_upsert(spark, tables_dir).collect())
    second = sorted(tuple(r) for r in marts.daily_sales_upsert(spark, tables_dir).collect())
    assert first == second
