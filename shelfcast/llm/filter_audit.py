"""Which of several filters removes which documents, in every order of them.

Filters overlap: what one removes, the next would often have removed too. The
audit counts, for every order in which the filters could run, what each step
removes, what an earlier step removed already and what is lost by it.

None of that needs the filters to run in each order. It is enough to know how
many documents fail exactly which filters, so documents are counted once by
their set of failed filters, and the orders are worked out from those counts.

Whether a text is a copy depends on all other documents, in files that may come
later. So the files are read as a stream, and the least id of each text is kept
as keyed state. A document counts as an original until a smaller id with its text
arrives: then its earlier count is retracted and it is counted as a copy. The
stream can be stopped, resumed, and continued when files are added.

Copies within a task are settled there. A text that a third of all documents
share sends one row per task to its state. Texts are kept in shelves, by a hash,
and a shelf is updated as a whole: one call for each text would take far longer
than the update itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfcast.session import ship_package
from shelfcast.streaming.sources import (
    MAX_FILES_PER_TRIGGER,
    batch_folder,
    committed_batches,
    run_to_completion,
    stream_files,
)

FILTERS = "ABCDE"
COPY = "E"
_CLASS = ["part", "failed", "good", "toxic"]
_CLASS_SCHEMA = "part string, failed string, good boolean, toxic boolean, n long"
_ROW = ["shelf", "text_key", "doc_id", *_CLASS, "n"]
_ROW_SCHEMA = "shelf int, text_key binary, doc_id long, " + _CLASS_SCHEMA
# Shelf of the rows that only carry counts and are no text.
_COUNTED = -1
# A shelf is read into memory when it changes: some 100,000 texts are a good size.
SHELVES = 1 << 12


def failed_filters(text: Column) -> Column:
    """The letters of the filters that a text fails by itself.

    A: fewer than 200 words. B: fewer than half of the words are distinct.
    C: over 3% capitals A-Z. D: a character of ``#$%&*|``.
    """
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    measured = F.struct(F.size(words).alias("all"), F.size(F.array_distinct(words)).alias("distinct"))
    # A transform over one element lets the words be split once.
    of_words = F.transform(
        F.array(measured),
        lambda n: F.concat(
            F.when(n["all"] < 200, "A").otherwise(""),
            F.when(100 * n["distinct"] < 50 * n["all"], "B").otherwise(""),
        ),
    )
    return F.concat(
        of_words[0],
        F.when(100 * capitals > 3 * F.length(text), "C").otherwise(""),
        F.when(text.rlike("[#$%&*|]"), "D").otherwise(""),
    )


def _settle_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count a task's documents, and pass on the first document of each text.

    All rows are counted here; those passed on have to be counted anew only if
    another task or an earlier batch holds a smaller id.
    """
    frames = [pdf for pdf in batches if len(pdf)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    least = rows.groupby("text_key")["doc_id"].transform("min")
    is_copy = rows["doc_id"].notna() & (rows["doc_id"] > least)
    rows.loc[is_copy, "failed"] += COPY
    first = rows[rows["doc_id"].notna() & ~is_copy]
    counted = rows.groupby(_CLASS, as_index=False).size().rename(columns={"size": "n"})
    yield counted.assign(shelf=_COUNTED, text_key=None, doc_id=None)[_ROW]
    yield first.assign(n=1)[_ROW]


def _correct_counts(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the least id of each text; documents that it turns into copies are counted anew."""
    if key[0] == _COUNTED:
        for pdf in frames:
            yield pdf[[*_CLASS, "n"]]
        return
    held = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
    rows = pd.concat([*held, *(pdf[_ROW[1:]] for pdf in frames)], ignore_index=True)
    is_copy = rows["doc_id"] > rows.groupby("text_key")["doc_id"].transform("min")
    first = pa.RecordBatch.from_pandas(rows[~is_copy], preserve_index=False)
    stored = pa.BufferOutputStream()
    with pa.ipc.new_stream(stored, first.schema) as writer:
        writer.write_batch(first)
    state.update((stored.getvalue().to_pybytes(),))
    if is_copy.any():
        copies = rows.loc[is_copy, [*_CLASS, "n"]]
        yield copies.assign(n=-copies["n"])
        yield copies.assign(failed=copies["failed"] + COPY)


def count_failures(spark: SparkSession, documents_path: str, labels: DataFrame, location: str,
                   max_files: int = MAX_FILES_PER_TRIGGER, shelves: int = SHELVES) -> DataFrame:
    """(part, failed, good, toxic, n): documents by language, failed filters and labels.

    Streams all files of ``documents_path`` that ``location`` has not seen yet.
    A ``location`` keeps the number of ``shelves`` it was begun with.
    """
    ship_package(spark)
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    schema = spark.read.parquet(documents_path).select("doc_id", "text", "lang").schema
    text = F.coalesce("text", F.lit(""))
    judged = stream_files(spark, documents_path, schema, max_files).select(
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_filters(text).alias("failed"),
    )
    labelled = judged.join(marks, "doc_id", "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(shelves)).cast("int").alias("shelf"),
        "text_key",
        F.col("doc_id").cast("long"),
        "part",
        "failed",
        F.coalesce("is_good", F.lit(False)).alias("good"),
        F.coalesce("is_toxic", F.lit(False)).alias("toxic"),
    )
    changes = (
        labelled.mapInPandas(_settle_copies, _ROW_SCHEMA)
        .groupBy("shelf")
        .applyInPandasWithState(
            _correct_counts, _CLASS_SCHEMA, "texts binary", "append", GroupStateTimeout.NoTimeout
        )
    )
    counters = f"{location}/counters"

    def add(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a stop replaces its own folder only.
        summed = batch.groupBy(*_CLASS).agg(F.sum("n").alias("n"))
        summed.coalesce(1).write.mode("overwrite").parquet(batch_folder(counters, batch_id))

    run_to_completion(
        changes.writeStream.outputMode("append").foreachBatch(add).option(
            "checkpointLocation", f"{location}/checkpoint"
        )
    )
    folders = committed_batches(spark, counters)
    if not folders:
        return spark.createDataFrame([], _CLASS_SCHEMA)
    total = spark.read.parquet(*folders).groupBy(*_CLASS).agg(F.sum("n").alias("n"))
    return total.where("n <> 0")


def every_order(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at its step, for each part and each order of the filters."""
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = counts.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    )
    steps = steps.select(
        "*",
        F.expr("substring(filter_order, step, 1)").alias("letter"),
        # The filters before this step that the documents fail.
        F.expr("length(translate(substring(filter_order, 1, step - 1), failed, '')) < step - 1").alias("gone"),
    )
    fails = F.expr("contains(failed, letter)")
    gone = F.col("gone")

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    audited = steps.groupBy("part", "filter_order", "step", "letter").agg(
        count(~gone & ~fails).alias("kept"),
        count(~gone & fails).alias("removed"),
        count(gone & fails).alias("redundant"),
        count(F.col("failed") == F.col("letter")).alias("unique_fails"),
        count(~gone & fails & F.col("good")).alias("good_lost"),
        count(~gone & fails & F.col("toxic")).alias("toxic_lost"),
    )
    in_all_orders = Window.partitionBy("part", "letter")
    return audited.withColumn("shapley", F.sum("removed").over(in_all_orders)).drop("letter")


def audit_filters(spark: SparkSession, documents_path: str, labels: DataFrame, location: str,
                  max_files: int = MAX_FILES_PER_TRIGGER, shelves: int = SHELVES) -> DataFrame:
    """The audit of all documents of a table of Parquet files, by language.

    One row for each part, order and step: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but gone before),
    failing it alone (``unique_fails``), removed although labelled good or toxic
    (``good_lost``, ``toxic_lost``), and ``shapley``, its removals summed over
    all orders. Call again with the same ``location`` to add new files; give a
    corpus of billions of documents more ``shelves``.

    A NULL text is an empty one, and a NULL language the part ``''``. Rows that
    share an id are no copies of each other, but both are copies of a smaller id
    with their text; rows without an id are never copies and make no copies. A
    document with several labels counts as good or toxic if one says so. An
    empty table has no parts and gives no rows.
    """
    return every_order(count_failures(spark, documents_path, labels, location, max_files, shelves))
