"""Moving a table to other shards while rewriting as few bytes as possible.

The files of a table are its old shards. New shards have given capacities, and
each may take over one old file, whichever suits it best. How many bytes go from
each old shard to each new one is a minimum-cost flow: bytes that stay in their
file cost nothing, bytes that move cost one each.

The flow is then carried out in blocks, runs of neighbouring rows of one file.
Block sizes are summed by Spark; the driver sees one row per block, whose
number is bounded. Rows find their shard and place from their block, without a
shuffle. A file that loses no row stays where it is, even if its shard gets more
rows beside it; only the rows of all other files are written anew.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 16


def even_capacities(total: int, shards: int) -> np.ndarray:
    """``total`` bytes split as evenly as whole bytes allow."""
    return np.array([total // shards + (j < total % shards) for j in range(shards)], np.int64)


def takeovers(sizes: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """The new shard that takes over each old one, or -1, so that most bytes stay.

    An old shard keeps the smaller of its size and its new capacity. Swapping two
    pairs so that the larger size gets the larger capacity never keeps less, so
    both are paired in order of size.
    """
    taken = np.full(len(sizes), -1, np.int64)
    largest = np.argsort(-sizes, kind="stable")[: len(capacities)]
    taken[largest] = np.argsort(-capacities, kind="stable")[: len(largest)]
    return taken


def least_moves(sizes: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Bytes from each old to each new shard, moving the fewest in total.

    Every moved byte costs the same, so this minimum-cost flow needs no search:
    first each new shard keeps all it can of the old shard it takes over, at no
    cost, then what is left goes wherever there is room, at a cost of one per
    byte. No flow is cheaper, as no choice of ``takeovers`` keeps more.
    Capacities must have room for all sizes.
    """
    if capacities.sum() < sizes.sum():
        raise ValueError("the new shards can't hold the table")
    flow = np.zeros((len(sizes), len(capacities)), np.int64)
    taken = takeovers(sizes, capacities)
    old = np.flatnonzero(taken >= 0)
    flow[old, taken[old]] = np.minimum(sizes[old], capacities[taken[old]])
    left, room = sizes - flow.sum(axis=1), capacities - flow.sum(axis=0)
    # Both laid out along one line of bytes; the overlaps are the transfers.
    supply, demand = np.cumsum(left), np.cumsum(room)
    new = 0
    for old in np.flatnonzero(left):
        sent = supply[old] - left[old]
        while sent < supply[old]:
            while demand[new] <= sent:
                new += 1
            until = min(supply[old], demand[new])
            flow[old, new] += until - sent
            sent = until
    return flow


def assign_blocks(old: np.ndarray, sizes: np.ndarray, flow: np.ndarray) -> np.ndarray:
    """The new shard of each block, following ``flow`` as closely as whole blocks can.

    What rounding leaves over in one old shard is made up for in the next.
    """
    shard = np.empty(len(sizes), np.int64)
    carried = np.zeros(flow.shape[1])
    order = np.lexsort((-sizes, old))
    bounds = np.searchsorted(old[order], np.arange(len(flow) + 1))
    for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
        open_shards = np.flatnonzero(flow[i])
        wanted = flow[i, open_shards] + carried[open_shards]
        for block in order[start:end]:
            best = int(wanted.argmax())
            wanted[best] -= sizes[block]
            shard[block] = open_shards[best]
        carried[open_shards] = wanted
    return shard


def reshard(spark: SparkSession, source: str, folder: str, shards: int) -> DataFrame:
    """Spread the Parquet table at ``source`` over ``shards`` shards of nearly equal size.

    A row's size is the UTF-8 bytes of its ``text`` (NULL: none) plus one.
    Returns the table as it is afterwards, read from the new files in
    ``folder`` and from old files that stay, with the columns ``shard`` and
    ``slot``, a row's place in its shard from 0 without gaps. Columns of these
    names are replaced. An empty table has no shards to fill.
    """
    table = spark.read.parquet(source).drop("shard", "slot")
    place = table.metadataColumn("_metadata")
    # The row travels as one struct, so that its columns may have any name.
    rows = table.select(
        F.struct("*").alias("row"),
        place["file_path"].alias("file_path"),
        place["row_index"].alias("row_index"),
    )
    per_block = max(1, -(-table.count() // MAX_BLOCKS))
    block = F.floor(F.col("row_index") / per_block)
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + 1
    summed = rows.groupBy("file_path", block.alias("block")).agg(
        F.sum(size).alias("bytes"), F.count("*").alias("rows")
    )
    blocks = summed.orderBy("file_path", "block").toPandas()  # bounded by MAX_BLOCKS and the files
    if blocks.empty:
        return table.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    old, files = blocks["file_path"].factorize()
    sizes = blocks["bytes"].to_numpy(np.int64)
    old_sizes = np.bincount(old, sizes, len(files)).astype(np.int64)
    capacities = even_capacities(int(sizes.sum()), shards)
    blocks["shard"] = assign_blocks(old, sizes, least_moves(old_sizes, capacities))
    blocks["first_slot"] = blocks.groupby("shard")["rows"].cumsum() - blocks["rows"]
    leaves = blocks["shard"] != takeovers(old_sizes, capacities)[old]
    blocks["stays"] = ~leaves.groupby(old).transform("any")

    places = spark.createDataFrame(blocks[["file_path", "block", "shard", "first_slot", "stays"]])
    placed = rows.withColumn("block", block).join(F.broadcast(places), ["file_path", "block"])
    slot = F.col("first_slot") + F.col("row_index") - F.col("block") * per_block

    def rows_that(stay: bool) -> DataFrame:
        chosen = placed.where(F.col("stays") == stay)
        return chosen.select("row.*", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))

    moved = rows_that(stay=False)
    if blocks["stays"].all():
        return rows_that(stay=True)
    moved.write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(moved.schema).parquet(folder).select(moved.columns)
    return written.union(rows_that(stay=True)) if blocks["stays"].any() else written
