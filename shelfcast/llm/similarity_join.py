"""Exact similarity join of texts on word n-grams, by prefix filtering on blocks of shingles.

A text is the set of its three-word shingles. Two linked sets differ in few of
them, at most ``d`` for sets of about their size. So the shingles are dealt to a
few more than ``d`` blocks by their hash, and linked sets have all but ``d``
blocks in common. A prefix filter on the blocks follows: sorted from rare to
frequent, linked sets share one of their first ``d + 1``.

A block is rarer the more shingles it holds, however large the corpus, while a
single shingle turns up in more and more texts that have nothing else in common.
So texts that meet in a bucket are nearly always near copies. The length filter
and, on the full sets, a suffix filter rule out others before they are verified.

**Large buckets.** A few thousand near copies of one text meet in every bucket,
and comparing all of them with each other would cost the square of their number.
A larger bucket is compared with one member only, its centre, and then divided:

    Let D(x) be the shingles that x has and the centre c lacks, or the reverse.
    If D(x) and D(y) have nothing in common, x and y are at most as similar to
    each other as each of them is to c.

So a link between x and y that doesn't already follow from links to c needs a
common difference from c, and how many they need follows from the sizes. That is
a prefix filter again, now on the differences: the members are dealt to new
buckets by their rarest ones, and the positional filter applies as before. Near
copies differ from their original in few and mostly different places, so the new
buckets hold few candidates; large ones are divided further. The first buckets
are the case where c is the empty set.

The members of a small bucket are compared with one of them first, and then only
those with each other that links don't join yet. No link between different groups is
lost, and no bucket is ever paired out beyond a fixed number of members. Equal sets are merged before any of this.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from shelfcast.llm.arrow import annotate, slices, utf8
from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import Shingler, mix
from shelfcast.llm.shingle_sets import long_lists, sets_of
from shelfcast.session import ship_package
from shelfcast.sources import storage

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 80
# Buckets of up to so many members are paired out; larger ones are divided.
PAIRED_MEMBERS = 64

# How often shingles occur is counted in a table of fixed size, so that it can be
# broadcast. Shingles that share a cell look more frequent than they are, which
# makes buckets larger but loses nothing: any order of the shingles is right.
_CELL_BITS, _BLOCK_BITS = 22, 16
_LEVEL_SHIFT = 55  # a shingle's frequency level stands above 55 bits of its hash
_STEPS = 8  # frequency levels for each doubling
# Sizes of sets fall into classes; the largest of a class is so many times as far from
# its smallest as two linked sets can be, on a logarithmic scale.
_CLASS_WIDTH = 3
_U = np.uint64


class NgramHasher:
    """Texts to the distinct hashes of their shingles."""

    def __init__(self):
        self._shingler = Shingler()

    def hashes(self, text: bytes) -> np.ndarray:
        """Fewer than three words are one shingle, no words none."""
        words = self._shingler.words(text)
        if not len(words):
            return words
        width = min(SHINGLE_WORDS, len(words))
        count = len(words) - width + 1
        hashed = np.full(count, width, _U)
        for k in range(width):
            hashed = mix(hashed + words[k : k + count])
        return np.unique(hashed)


def ranked(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Shingles as numbers whose order is from rare to frequent."""
    level = levels[(hashes >> _U(64 - _CELL_BITS)).astype(np.int64)].astype(np.int64)
    return np.sort((level << _LEVEL_SHIFT) | (hashes >> _U(64 - _LEVEL_SHIFT)).astype(np.int64))


def frequency_levels(documents: DataFrame) -> np.ndarray:
    """Eight times the binary logarithm of each cell's count, over all documents."""
    width = 1 << _BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, cells = NgramHasher(), np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                found = [hasher.hashes(text) for text in utf8(part.column("text"))]
                at = (np.concatenate(found) >> _U(64 - _CELL_BITS)).astype(np.int64) if found else []
                np.add.at(cells, at, 1)
        for block, counts in enumerate(cells.reshape(-1, width)):
            used = np.flatnonzero(counts)
            row = [[block], [used.astype(np.uint16).tobytes()], [counts[used].astype(np.uint32).tobytes()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[0], pa.int64()), *(pa.array(r, pa.binary()) for r in row[1:])], ["block", "cells", "n"]
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total = totals.setdefault(block, np.zeros(width, np.int64))
                total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint32)
        levels = [np.rint(_STEPS * np.log2(np.maximum(t, 1))).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(levels, pa.binary())], ["block", "levels"]
        )

    counted = documents.select("text").mapInArrow(count, "block long, cells binary, n binary")
    summed = counted.repartition("block").mapInArrow(add, "block long, levels binary")
    table = np.zeros((1 << (_CELL_BITS - _BLOCK_BITS), width), np.uint8)
    for block, levels in summed.collect():  # the whole table, 4 MB whatever the corpus
        table[block] = np.frombuffer(levels, np.uint8)
    return table.reshape(-1)


def least_common(a: int, b: int, percent: int) -> int:
    """How many shingles sets of sizes ``a`` and ``b`` must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def commonness(shingles: np.ndarray, percent: int) -> int:
    """Mean frequency level of the prefix, in thousandths.

    High for an original that many copies share, lower for each change in a copy.
    """
    prefix = shingles[: prefix_length(len(shingles), percent)]
    return int(1000 * (prefix >> _LEVEL_SHIFT).sum() // len(prefix))


def _size_class(size: float, percent: int) -> int:
    return int(math.log(size) / (_CLASS_WIDTH * math.log(100 / percent)))


def block_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The buckets of a set, given as sorted hashes; linked sets that differ share one.

    The smaller set of a pair decides on the number of blocks, by its size class.
    So a set that can have a partner in the class below has keys for that one, too.
    """
    if percent == 100:
        return np.empty(0, _U)  # only equal sets are linked
    size = len(hashes)
    # The margin keeps rounding errors from parting sets at the edge of a class.
    low, high = (_size_class(max(s, 1), percent) for s in (size * percent / 100 - 1e-6, size + 1e-6))
    keys = []
    for at in range(low, high + 1):
        largest = (100 / percent) ** (_CLASS_WIDTH * (at + 1)) + 1e-6
        differences = int(largest * (100 - percent) / percent + 1e-6)
        if not differences:
            continue  # only equal sets are linked
        blocks = differences + differences // 8 + 2
        block = ((hashes >> _U(32)) * _U(blocks) >> _U(32)).astype(np.int64)  # in order, as the hashes are
        held = np.bincount(block, minlength=blocks)
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(hashes)))
        ends = np.cumsum(held)
        content = mix(sums[ends] - sums[ends - held]) + _U(at << 32) + np.arange(blocks, dtype=_U)
        content = mix(content)
        keys.append(content[np.lexsort((content, -held))[: differences + 1]])
    return np.concatenate(keys) if keys else np.empty(0, _U)


def _described(documents: DataFrame, levels, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_digest, commonness, buckets) of every document."""

    def make():
        hasher = NgramHasher()

        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = [hasher.hashes(t) for t in utf8(texts)]
            common = [commonness(ranked(s, levels.value), percent) if len(s) else None for s in sets]
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(common, pa.int64()),
                long_lists([block_keys(s, percent) if len(s) else s for s in sets]),
            ]

        return compute

    fields = [
        StructField("n_shingles", LongType()),
        StructField("set_digest", BinaryType()),
        StructField("commonness", LongType()),
        StructField("buckets", ArrayType(LongType())),
    ]
    return annotate(documents, "text", make, fields, drop=("text",))


def _full_sets(documents: DataFrame, ids: DataFrame, levels) -> DataFrame:
    """(id, shingles) of the documents in ``ids``, and of a few others; rare shingles first."""

    def make():
        hasher = NgramHasher()
        return lambda text: ranked(hasher.hashes(text), levels.value)

    return sets_of(documents, ids, make)


def too_different(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Suffix filter: parts of different sizes, between the same points, can't be equal."""
    probes = x[len(x) // 16 :: max(1, len(x) // 16)]
    parts = [np.diff(np.searchsorted(s, probes), prepend=0, append=len(s)) for s in (x, y)]
    apart = int(np.abs(parts[0] - parts[1]).sum())
    return apart > len(x) + len(y) - 2 * least_common(len(x), len(y), percent)


def difference_keys(x: np.ndarray, centre: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray]:
    """Whether ``x`` is linked with the centre, what they share, and ``x``'s rarest differences.

    Every set that is linked with ``x``, but not like ``x`` with the centre, has one
    of them among its own. See the module's text; ``needed`` is how many
    differences the two must have in common.
    """
    at = np.minimum(np.searchsorted(centre, x), len(centre) - 1)
    inside = centre[at] == x
    common, size, other = int(inside.sum()), len(x), len(centre)
    lacked = np.ones(other, bool)
    lacked[at[inside]] = False
    differences = np.concatenate((x[~inside], centre[lacked]))
    # Sizes that a partner of x can have.
    low, high = -(-percent * size // 100), 100 * size // percent
    linked = common >= least_common(size, other, percent)
    if linked:  # then the partner is not linked with the centre
        needed = other - common + 1 + percent * (size - other) // (100 + percent)
    else:
        partner = min(max(other, low), high)
        needed = least_common(size, partner, percent) - common + max(0, other - partner)
        # What the partner shares with x, it shares with the centre at most as x does.
        far = 2 * percent * size - (100 - percent) * high
        needed = max(needed, -(-far // (100 + percent)) + other - 2 * common)
    keep = len(differences) - max(needed, 1) + 1
    if keep <= 0:
        return linked, common, differences[:0]
    frequency = np.exp2((differences >> _LEVEL_SHIFT) / _STEPS)
    # A shingle of the centre is seldom lacked if it is frequent.
    most = np.exp2((centre[-1] >> _LEVEL_SHIFT) / _STEPS)
    frequency[size - common :] = most - frequency[size - common :]
    return linked, common, differences[np.lexsort((differences, frequency))[:keep]]


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.split(flat, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))[:-1])


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    of_a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    of_b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.select("a", "b").join(of_a, "a").join(of_b, "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) that are linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                linked = []
                for x, y in zip(_lists(part.column("of_a")), _lists(part.column("of_b"))):
                    common = 0 if too_different(x, y, percent) else len(x) + len(y) - len(np.union1d(x, y))
                    linked.append(common >= least_common(len(x), len(y), percent))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _with_sets(pairs, sets).mapInArrow(run, "a long, b long")


_DIVIDED = {
    "a": "long", "b": "long", "linked": "boolean", "commonness": "long", "n_shingles": "long",
    "of_centre": "long", "common": "long", "keys": "array<long>",
}


def _divided(around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every ``a`` compared with its centre ``b``, and the next buckets of ``a``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns: list[list] = [[] for _ in range(6)]
                centres = part.column("b").to_pylist()
                for b, x, centre in zip(centres, _lists(part.column("of_a")), _lists(part.column("of_b"))):
                    linked, common, rarest = difference_keys(x, centre, percent)
                    salt = mix(np.array([b], np.int64).view(_U))
                    keys = mix(rarest.view(_U) ^ salt).view(np.int64)
                    row = (linked, commonness(x, percent), len(x), len(centre), common, keys)
                    for column, value in zip(columns, row):
                        column.append(value)
                found = [pa.array(columns[0], pa.bool_()), *(pa.array(c, pa.int64()) for c in columns[1:5])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), *found, long_lists(columns[5])], list(_DIVIDED)
                )

    schema = ", ".join(f"{name} {kind}" for name, kind in _DIVIDED.items())
    return _with_sets(around, sets).mapInArrow(run, schema)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    return storage.store(df.sparkSession, df, storage.fresh_location(df.sparkSession, name))


def _sorted_out(members: DataFrame, borrow: bool = False) -> tuple[DataFrame, DataFrame]:
    """Members of the buckets to pair out, and (a, b) of the others with their centres.

    A bucket in which nobody is ``apart`` from the last centre holds no link
    that isn't known already. With ``borrow``, a large bucket takes the first
    centre that any of its members meets in another one: copies that share a
    change meet without their original, but each meets it elsewhere.
    """
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.max("apart").alias("open"),
        # An order of all documents, so that buckets with the same members share
        # their centre. All others in them come later in it, and so do the next
        # centres: the division ends.
        F.min(F.struct(-F.col("commonness"), F.xxhash64("id"), "id")).alias("first"),
    )
    buckets = _stored(buckets.where("size > 1 AND open"), "buckets")
    # Most members are alone in their bucket, so what is left of them is small.
    members = _stored(members.join(buckets.select("bucket", "size", "first"), "bucket"), "members")
    around = members.where(F.col("size") > PAIRED_MEMBERS).select("id", "bucket", "first")
    if borrow:
        met = around.groupBy("id").agg(F.min("first").alias("first"))
        shared = around.select("id", "bucket").join(met, "id").groupBy("bucket").agg(F.min("first").alias("first"))
        around = around.select("id", "bucket").join(shared, "bucket")
    around = around.select(F.col("id").alias("a"), F.col("first.id").alias("b")).where("a <> b").distinct()
    return members.where(F.col("size") <= PAIRED_MEMBERS), around


def _paired(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a bucket's members that pass the length and the positional filter.

    A link inside a ``component`` would join nothing, so it isn't looked for.

    Members have their differences from the last centre in the same order, and
    the bucket's own at ``place``. Before the first one that a pair has in
    common there is none, so the fewest left after it must do.
    """
    x, y = members.alias("x"), members.alias("y")

    def both(template: str) -> Column:
        return F.expr(template.format("x")) + F.expr(template.format("y"))

    similar_length = F.expr(
        f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)"
    )
    shared = F.ceil(percent * both("{}.n_shingles") / (100 + percent))
    needed = shared + both("({0}.of_centre - {0}.common)") - F.col("x.of_centre")
    left = [F.expr(f"{m}.n_shingles + {m}.of_centre - 2 * {m}.common - {m}.place") for m in "xy"]
    return (
        x.join(y, F.col("x.bucket") == F.col("y.bucket"))
        .where((F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")))
        .where(F.col("x.apart") | F.col("y.apart"))
        .where(similar_length & (F.least(*left) >= needed))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )


_MEMBER = ["id", "apart", "commonness", "n_shingles", "of_centre", "common"]


def _links(sets: DataFrame, documents: DataFrame, levels, percent: int) -> DataFrame:
    """(a, b) of linked sets, enough to connect all that links connect."""
    # Nothing is linked with the first centre, the empty set.
    none = F.lit(0)
    first = sets.select("*", F.lit(True).alias("apart"), none.alias("of_centre"), none.alias("common"))
    members = first.select(*_MEMBER, none.alias("place"), F.explode("buckets").alias("bucket"))
    small, around = _sorted_out(members, borrow=True)
    around = _stored(around, "around-centres")
    met = [small.select("id"), around.select("a"), around.select("b")]
    shingles = _stored(_full_sets(documents, reduce(DataFrame.union, met), levels), "shingle-sets")

    links, seen = [], []
    while not around.isEmpty():
        tested = _stored(_divided(around, shingles, percent), "tested")
        links.append(tested.where("linked").select("a", "b"))
        seen.append(tested.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        dealt = tested.select("*", F.col("a").alias("id"), (~F.col("linked")).alias("apart"))
        more, around = _sorted_out(dealt.select(*_MEMBER, F.posexplode("keys").alias("place", "bucket")))
        small = small.unionByName(more)
        around = _stored(around, "around-centres")

    # One comparison per member joins most groups; only what is still apart is paired out.
    stars = small.select(F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b"))
    stars = stars.where("a < b").distinct()
    if seen:
        stars = stars.join(reduce(DataFrame.union, seen), ["a", "b"], "left_anti")
    stars = _stored(stars, "stars")
    seen.append(stars)
    joined = connected_components(reduce(DataFrame.union, links, _verified(stars, shingles, percent)))
    small = small.join(joined.withColumnRenamed("node", "id"), "id", "left")
    pairs = _paired(small.withColumn("component", F.coalesce("component", "id")), percent)
    pairs = _stored(pairs.join(reduce(DataFrame.union, seen), ["a", "b"], "left_anti"), "pairs")
    return joined.toDF("a", "b").union(_verified(pairs, shingles, percent))


def similar_groups(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Documents are linked when they share ``percent`` of their joint shingles;
    ``component_id`` is the smallest id that links reach. A document without
    words, or with a NULL text, is linked with nothing. Ids should be unique: rows
    that share one are grouped each by its own text, but a link of the id's texts
    is a link of all of them. A row without an id can only be an exact copy.
    Other columns are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    levels = spark.sparkContext.broadcast(frequency_levels(rows))
    marked = _stored(_described(rows, levels, percent), "described")
    sets = marked.where("n_shingles > 0").groupBy("set_digest").agg(
        F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "commonness", "buckets"))
    )
    sets = _stored(sets, "distinct-sets")
    known = sets.where("id IS NOT NULL")
    components = connected_components(_links(known, rows, levels, percent))
    groups = sets.select("set_digest", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select("set_digest", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
