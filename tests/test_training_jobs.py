"""Jobs whose results are partly open: their fixed parts against exact ones."""

from __future__ import annotations

import pytest

from shelfcast.operators import features as feature_operators
from shelfcast.operators.forecasting import ForecasterParams, load_bundle
from shelfcast.plans import evaluation, features, forecasting, ingest, inputs, marts

SHORT = ForecasterParams(max_iter=5, step_size=0.3, max_depth=4, cache_node_ids=False)


def test_require_columns_reports_each_table(spark, tables_dir):
    rows = {(r["table_name"], r["column_name"]): r["present"]
            for r in ingest.require_columns(spark, tables_dir).collect()}
    assert len(rows) == 15
    for table in ("invoice_lines", "invoice_lines_legacy"):
        assert all(rows[(table, c)] for c in
                   ("invoice", "stock_code", "quantity", "invoice_ts", "price"))
    assert rows[("demand_history", "stock_code")] is True
    assert rows[("demand_history", "invoice")] is False


def test_history_challenger_report_fixed_fields(spark, tables_dir):
    report = forecasting.history_train_challenger(spark, tables_dir, SHORT).first()
    exact = evaluation.training_report(spark, tables_dir).first()
    for field in ("baseline_mae", "n_train", "n_test", "n_series"):
        assert report[field] == exact[field], field
    assert 0 <= report["mae"] <= report["rmse"]
    assert report["trained_at"] > 1.7e9


def test_score_holdout_covers_the_holdout(spark, tables_dir):
    scored = forecasting.score_holdout(spark, tables_dir, SHORT)
    holdout = evaluation.seasonal_naive(spark, tables_dir)
    assert sorted((r[0], r[1]) for r in scored.select("stock_code", "invoice_date").collect()) \
        == sorted((r[0], r[1]) for r in holdout.select("stock_code", "invoice_date").collect())
    assert scored.where("prediction is null or prediction < 0").count() == 0


def test_model_store_reads_back_the_predictor_order(spark, tables_dir):
    assert [r["feature"] for r in forecasting.model_store(spark, tables_dir, SHORT)
            .orderBy("position").collect()] == [
        "lag_1", "lag_7", "lag_28", "rolling_mean_7", "rolling_mean_28", "day_of_week",
        "month", "series_id"]


def test_returned_tables_stay_readable_after_reruns(spark, tables_dir):
    frame = features.history_feature_frame(spark, tables_dir)
    dim = marts.product_dimension(spark, tables_dir)
    n_frame, n_dim = frame.count(), dim.count()
    # Rebuilding writes new versions; DataFrames already returned keep working.
    features.history_feature_frame(spark, tables_dir).count()
    marts.product_dimension(spark, tables_dir).count()
    assert (frame.count(), dim.count()) == (n_frame, n_dim)


def test_bundle_numbers_short_series_too(spark, tables_dir, monkeypatch):
    saved = []
    save = forecasting.forecasting.save_bundle
    monkeypatch.setattr(
        forecasting.forecasting, "save_bundle", lambda *a: saved.append(save(*a)) or saved[-1]
    )
    forecasting.model_store(spark, tables_dir, SHORT)
    _, _, dictionary = load_bundle(spark, saved[0])
    everything = feature_operators.series_ids(inputs.demand_feed(spark, tables_dir))
    assert sorted(map(tuple, dictionary.collect())) == sorted(map(tuple, everything.collect()))


def test_exports_are_read_with_their_own_columns(spark, tables_dir, tmp_path):
    export = spark.read.parquet(f"{tables_dir}/invoice_lines.parquet").limit(50)
    renamed = export.withColumnRenamed("CustomerID", "Customer ID").withColumn("Channel", export["Country"])
    renamed.write.parquet(str(tmp_path / "good" / "invoice_lines.parquet"))
    lines = ingest.normalise_transactions(spark, str(tmp_path / "good"))
    assert "Channel" in lines.columns
    assert lines.where("customer_id IS NOT NULL").count() == export.where("CustomerID IS NOT NULL").count()
    export.drop("Price").write.parquet(str(tmp_path / "bad" / "invoice_lines.parquet"))
    with pytest.raises(ValueError, match="missing"):
        ingest.normalise_transactions(spark, str(tmp_path / "bad"))
