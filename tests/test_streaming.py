"""Streams give the batch result, also across a stop and restart."""

from __future__ import annotations

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfcast.operators.cleaning import clean_transactions, rejection_counts
from shelfcast.operators.marts import daily_sales
from shelfcast.operators.promotion import distinct_runs
from shelfcast.operators.replay import final_champions, replay_contenders
from shelfcast.sources.invoices import normalise_transactions
from shelfcast.sources.tables import read_table
from shelfcast.streaming import daily_sales as daily_stream
from shelfcast.streaming.daily_sales import maintain_daily_sales
from shelfcast.streaming.promotion import maintain_champions
from shelfcast.streaming.quality_counts import count_rejections
from shelfcast.streaming.raw_ingest import ingest_raw


def _split_files(src: str, dest: str, parts: int) -> list[str]:
    """Write a table as several files, latest rows first (out of time order)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice((parts - 1 - i) * step, step)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _arrive_in_two_steps(src: str, tmp_path, parts: int = 4):
    staging, inbox = tmp_path / "staging", tmp_path / "inbox"
    staging.mkdir()
    inbox.mkdir()
    files = _split_files(src, str(staging), parts)
    return files, str(inbox)


def _deliver(files, inbox):
    for f in files:
        os.replace(f, os.path.join(inbox, os.path.basename(f)))


def _rows(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_raw_ingest_and_counts_survive_restart(spark, small_tables_dir, tmp_path):
    src = f"{small_tables_dir}/invoice_lines.parquet"
    files, inbox = _arrive_in_two_steps(src, tmp_path)
    raw_path, ck = str(tmp_path / "raw"), str(tmp_path / "ck")
    counts_path, ck2 = str(tmp_path / "counts"), str(tmp_path / "ck2")
    _deliver(files[:2], inbox)
    ingest_raw(spark, inbox, raw_path, ck)
    count_rejections(spark, inbox, counts_path, ck2)
    _deliver(files[2:], inbox)  # the job was stopped; more files arrive
    raw = ingest_raw(spark, inbox, raw_path, ck)
    counts = count_rejections(spark, inbox, counts_path, ck2)
    batch = normalise_transactions(read_table(spark, small_tables_dir, "invoice_lines"))
    assert _rows(raw) == _rows(batch)
    want = {r["rule"]: r["rows_failed"] for r in rejection_counts(batch).collect()}
    want["rows_seen"] = batch.count()
    assert {r["rule"]: r["rows_failed"] for r in counts.collect()} == want


def test_daily_sales_stream_counts_late_lines(spark, small_tables_dir, tmp_path):
    src = f"{small_tables_dir}/invoice_lines.parquet"
    files, inbox = _arrive_in_two_steps(src, tmp_path)
    location = str(tmp_path / "daily")
    _deliver(files[:3], inbox)
    maintain_daily_sales(spark, inbox, location)
    _deliver(files[3:], inbox)  # earliest lines arrive last
    fact = maintain_daily_sales(spark, inbox, location)
    batch = daily_sales(clean_transactions(
        normalise_transactions(read_table(spark, small_tables_dir, "invoice_lines"))))
    assert _rows(fact) == _rows(batch)


def test_promotion_stream_equals_replay(spark, tables_dir, tmp_path):
    src = f"{tables_dir}/challenger_reports.parquet"
    files, inbox = _arrive_in_two_steps(src, tmp_path, parts=3)
    champions = read_table(spark, tables_dir, "champion_metrics")
    location = str(tmp_path / "promotion")
    _deliver(files[:1], inbox)
    maintain_champions(spark, inbox, champions, location)
    _deliver(files[1:], inbox)
    state = maintain_champions(spark, inbox, champions, location)
    runs = distinct_runs(read_table(spark, tables_dir, "challenger_reports"))
    want = final_champions(replay_contenders(runs, champions), champions)
    assert _rows(state) == _rows(want.select(*state.columns))


def _deliver_sorted(src: str, tmp_path, descending: bool, parts: int = 4):
    """Reports in training-time order (or reversed), one file per part."""
    table = pq.read_table(src)
    order = "descending" if descending else "ascending"
    table = table.sort_by([("trained_at", order), ("run_id", order)])
    inbox = tmp_path / f"inbox-{order}"
    inbox.mkdir()
    step = -(-table.num_rows // parts)
    for i in range(parts):
        yield str(inbox), table.slice(i * step, step), os.path.join(inbox, f"part-{i:03d}.parquet")


def test_promotion_stream_in_order_and_late(spark, tables_dir, tmp_path):
    src = f"{tables_dir}/challenger_reports.parquet"
    champions = read_table(spark, tables_dir, "champion_metrics")
    runs = distinct_runs(read_table(spark, tables_dir, "challenger_reports"))
    want = _rows(final_champions(replay_contenders(runs, champions), champions))
    for descending in (False, True):
        location = str(tmp_path / f"state-{descending}")
        state = None
        for inbox, chunk, path in _deliver_sorted(src, tmp_path, descending):
            pq.write_table(chunk, path)
            state = maintain_champions(spark, inbox, champions, location)
        assert _rows(state) == want


def test_stopped_and_replayed_batches_count_once(spark, tmp_path, monkeypatch):
    schema = "stock_code string, invoice_date date, invoice string, units bigint, revenue double"
    first = spark.createDataFrame([("A", date(2024, 7, 5), "1", 2, 2.0),
                                   ("B", date(2024, 7, 5), "2", 3, 3.0),
                                   ("A", date(2024, 7, 6), "3", 1, 1.0)], schema)
    late = spark.createDataFrame([("A", date(2024, 7, 5), "4", 5, 5.0),
                                  ("A", date(2024, 7, 4), "5", 1, 1.0)], schema)
    inv, fact = str(tmp_path / "inv"), str(tmp_path / "fact")

    def rows():
        return sorted((r["stock_code"], r["invoice_date"], r["units_sold"], r["n_orders"])
                      for r in daily_stream.current_fact(spark, fact).collect())

    def stop(invoices):
        raise InterruptedError

    daily_stream.merge_batch(spark, first, 0, inv, fact)
    before = rows()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_stream, "fact_from_invoices", stop)
        daily_stream.merge_batch(spark, late, 1, inv, fact)
    assert rows() == before  # stopped between the two writes: no day is lost
    for _ in range(2):  # the restart runs the batch again, even if it had finished
        daily_stream.merge_batch(spark, late, 1, inv, fact)
        assert rows() == [("A", date(2024, 7, 4), 1, 1), ("A", date(2024, 7, 5), 7, 2),
                          ("A", date(2024, 7, 6), 1, 1), ("B", date(2024, 7, 5), 3, 1)]
