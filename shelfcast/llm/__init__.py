"""Preparation of text corpora for language-model training.

Each module holds one operator over documents or conversations; ``queries``
holds the jobs of ``(spark, tables_dir)`` that run them over whole tables.
Nothing else in the library imports this subpackage.
"""
