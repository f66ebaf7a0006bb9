"""Shingle sets of chosen documents, made where the texts lie.

Only few documents resemble another one. Shuffling all texts to meet the ids of
those would move the whole corpus, so a bitmap of the ids goes to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrow import slices, utf8
from shelfcast.session import ship_package

_ID_CELLS = 1 << 27  # bits of the table that marks documents


def long_lists(rows: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit numbers as one list column; unsigned ones keep their bits."""
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    flat = np.concatenate(rows).astype(np.int64) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _cell(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(_ID_CELLS))


def _marked_cells(ids: DataFrame) -> np.ndarray:
    """Bytes of a bitmap of fixed size in which the cell of every ``id`` is set."""
    cell = _cell(F.col("id")) + 1  # bitmap positions count from one
    marked = ids.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")
    )
    bitmap = np.zeros((_ID_CELLS >> 15, 1 << 12), np.uint8)
    for block, bits in marked.collect():  # the whole bitmap, 16 MB whatever the corpus
        bitmap[block - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def sets_of(documents: DataFrame, ids: DataFrame, make: Callable[[], Callable[[bytes], np.ndarray]]) -> DataFrame:
    """(id, shingles) of the documents in ``ids``, and of a few others.

    ``make`` is called once per task and returns the function from a text to its set.
    """
    ship_package(documents.sparkSession)
    marked = documents.sparkSession.sparkContext.broadcast(_marked_cells(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, bits = make(), marked.value
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            wanted = batch.filter(pa.array((bits[cells >> 3] >> (cells & 7) & 1).astype(bool)))
            for part in slices(wanted):
                sets = [shingles(t) for t in utf8(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), long_lists(sets)], ["id", "shingles"])

    own = F.col("doc_id").cast("long").alias("doc_id")
    rows = documents.where("doc_id IS NOT NULL").select(own, "text").withColumn("cell", _cell(F.col("doc_id")))
    return rows.mapInArrow(run, "id long, shingles array<long>")
