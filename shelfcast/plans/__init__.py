"""Jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
dataset per input table (``invoice_lines.parquet`` and so on). Jobs read
the whole tables, run the operators and return a DataFrame; jobs that
store results write them under the session's shared
folder (see ``shelfcast.sources.storage``).

Modules hold, beside the jobs, DuckDB SQL that states the same results
independently; the test suite compares the two.
"""
