"""Running a text function over Arrow batches of bounded size.

Functions here see raw UTF-8 bytes. Spark partitions and ships the rows; a
function keeps nothing between batches except its own bounded tables, so a
task lost with its executor is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from shelfcast.session import ship_package

SLICE_BYTES = 16 << 20


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes (one row at least)."""
    rows = batch.num_rows
    step = max(1, min(rows, rows * limit // max(batch.nbytes, 1)))
    for start in range(0, rows, step):
        yield batch.slice(start, step)


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL gives no bytes."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def annotate(
    df: DataFrame,
    columns: str | tuple[str, ...],
    make: Callable[[], Callable[..., list[pa.Array]]],
    fields: list[StructField],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``fields``, computed from ``columns``, to every row.

    ``make`` is called once per task and returns the function that turns the
    columns of a batch into one array per field. Other columns pass through,
    except those named in ``drop``; a column named like a new field is
    replaced.
    """
    ship_package(df.sparkSession)
    gone = {f.name.lower() for f in fields} | {name.lower() for name in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]
    columns = (columns,) if isinstance(columns, str) else columns
    read = [f.name for c in columns for f in df.schema.fields if f.name.lower() == c.lower()]
    new_names = [f.name for f in fields]

    def run(batches):
        compute = make()
        for batch in batches:
            for part in slices(batch):
                arrays = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    arrays + compute(*map(part.column, read)), names + new_names
                )

    return df.mapInArrow(run, StructType(kept + fields))
