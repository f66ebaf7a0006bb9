"""Cleaning rules, the product dimension and the daily fact on odd rows."""

from __future__ import annotations

from datetime import date, datetime

from shelfcast.operators import cleaning, marts
from shelfcast.sources.schemas import RAW_SCHEMA

D1 = datetime(2024, 3, 4, 9, 0)
D2 = datetime(2024, 3, 5, 9, 0)

# Made-up lines, each exercising one rule or edge case.
LINES = [
    ("500001", "85123A", " RED MUG ", 6, D1, 2.5, 1.0, "UK"),    # kept, trimmed
    ("500001", "85123A", " RED MUG ", 6, D1, 2.5, 1.0, "UK"),    # repeat, kept
    ("500002", "85123A", "red mug", 2, D1, 2.5, None, "UK"),               # kept, NULL customer
    ("C500003", "85123A", "RED MUG", 4, D1, 2.5, 1.0, "UK"),               # credit note, positive
    ("c500004", "123456", "BOX", 1, D1, 1.0, 1.0, "UK"),                   # lower-case c kept
    ("500005", "12345", "FREE", 3, D1, 0.0, 1.0, "UK"),                    # zero price
    ("500006", "POST", "POSTAGE", 1, D1, 18.0, 1.0, "UK"),                 # not a product
    ("500007", "1234", "SHORT", 1, D1, 1.0, 1.0, "UK"),                    # four digits
    ("500008", "12345", "BOX", -2, D2, 1.0, 1.0, "UK"),                    # return
    ("500009", "12345", "\tBOX", 5, D2, 1.0, 1.0, "UK"),                   # tab stays
    ("500010", "12345", None, 1, D2, 1.0, 1.0, "UK"),                      # NULL description
    ("500011", "12345", None, 1, D2, 1.0, 1.0, "UK"),
    ("500012", None, "X", 1, D2, 1.0, 1.0, "UK"),                          # NULL code fails
]


def _raw(spark):
    return spark.createDataFrame(LINES, RAW_SCHEMA)


def test_clean_transactions(spark):
    rows = cleaning.clean_transactions(_raw(spark)).collect()
    assert sorted(r["invoice"] for r in rows) == [
        "500001", "500001", "500002", "500009", "500010", "500011", "c500004"]
    first = [r for r in rows if r["invoice"] == "500001"][0]
    assert first["description"] == "RED MUG"
    assert first["invoice_date"] == date(2024, 3, 4) and first["revenue"] == 15.0
    assert [r["description"] for r in rows if r["invoice"] == "500009"] == ["\tBOX"]


def test_rejection_counts_match_clean_rows(spark):
    counts = {r["rule"]: r["rows_failed"] for r in cleaning.rejection_counts(_raw(spark)).collect()}
    assert counts == {"quantity_not_positive": 1, "price_not_positive": 1, "cancellation": 1,
                      "not_a_product_code": 3, "any": 6}
    assert cleaning.rejected_lines(_raw(spark)).count() == 6


def test_product_dimension_counts_lines_and_breaks_ties(spark):
    staged = cleaning.clean_transactions(_raw(spark))
    dim = {r["stock_code"]: r["description"] for r in marts.product_dimension(staged).collect()}
    # 85123A: "RED MUG" twice beats "red mug" once; 12345: NULL twice beats "\tBOX" once.
    assert dim == {"85123A": "RED MUG", "123456": "BOX", "12345": None}
    conflicts = {r["stock_code"]: (r["n_descriptions"], r["n_lines"])
                 for r in marts.description_conflicts(staged).collect()}
    assert conflicts == {"85123A": (2, 3), "12345": (2, 3)}


def test_tied_descriptions_pick_the_smallest_text(spark):
    lines = [("1", "11111", "B", 1, D1, 1.0, None, "UK"), ("2", "11111", "A", 1, D1, 1.0, None, "UK"),
             ("3", "22222", None, 1, D1, 1.0, None, "UK"), ("4", "22222", "Z", 1, D1, 1.0, None, "UK")]
    staged = cleaning.clean_transactions(spark.createDataFrame(lines, RAW_SCHEMA))
    dim = {r["stock_code"]: r["description"] for r in marts.product_dimension(staged).collect()}
    assert dim == {"11111": "A", "22222": "Z"}


def test_daily_fact_counts_distinct_invoices(spark):
    staged = cleaning.clean_transactions(_raw(spark))
    fact = {(r["stock_code"], r["invoice_date"]): (r["units_sold"], r["revenue"], r["n_orders"])
            for r in marts.daily_sales(staged).collect()}
    assert fact[("85123A", date(2024, 3, 4))] == (14, 35.0, 2)
    assert fact[("12345", date(2024, 3, 5))] == (7, 7.0, 3)


def test_top_k_tie_at_the_cut(spark):
    lines = [(str(i), code, "X", qty, D1, 1.0, None, "UK")
             for i, (code, qty) in enumerate([("11111", 5), ("22222", 3), ("33333", 3), ("44444", 1)])]
    staged = cleaning.clean_transactions(spark.createDataFrame(lines, RAW_SCHEMA))
    top = marts.top_products(staged, k=2).collect()
    assert [r["stock_code"] for r in top] == ["11111", "22222"]
    kept = marts.restrict_to_top_products(staged, k=2)
    assert sorted(r["stock_code"] for r in kept.collect()) == ["11111", "22222"]
    assert kept.columns == staged.columns
