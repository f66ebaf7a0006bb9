"""Near-duplicate groups by one-permutation MinHash and star-shaped candidates.

A document is the set of its five-word shingles. One hash of each shingle is
enough for the whole signature: its top bits choose one of 256 bins, and each
bin keeps its least hash. An empty bin borrows from another one that a hash of
the bin number chooses, the same way in every document, so short documents
keep comparable signatures.

Runs of bins form bands, and documents that agree on a band share a bucket.
Inside a bucket only edges to one centre are made, a star instead of all
pairs, so candidates grow with the number of documents. Every candidate is
confirmed on the full shingle sets.

A near copy can be linked to some member of its buckets without being linked
to any centre. So wherever a centre was refused, the documents of its star are
compared again in finer buckets, on two or three bands at once. Those hold
only closer documents, and each draws a centre of its own. Documents that links
already join are not compared with each other again.

Copies of one original are often closer to it than to each other, and in a large
group the original is hardly ever drawn. But it is linked to every centre it
meets, which its copies are not. So the finer buckets are compared again with
the document that has the most links as their centre, and then with the next
one, until a pass joins no more groups.

Equal sets are merged before any of this, whatever their number.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from shelfcast.llm.arrow import annotate, utf8
from shelfcast.llm.components import connected_components
from shelfcast.llm.shingle_sets import long_lists, sets_of
from shelfcast.sources import storage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BINS, BANDS, BAND_BINS = 256, 42, 6
# Bands that a finer bucket joins, as distances from its first one.
FINER = ((1,), (5,), (9,), (14,), (1, 2), (3, 7), (5, 11), (9, 13))
_PIECE = 1 << 20  # bytes hashed at once

_LOWERED = bytes(
    0x20 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Shingler:
    """Texts to sets of shingle hashes, for one Python worker."""

    def __init__(self):
        self._powers = self._inverses = np.ones(1, _U)

    def _grow(self, size: int) -> None:
        if len(self._powers) <= size:
            steps = np.full(max(size, _PIECE) + 1, _BASE, _U)
            back = np.full(len(steps), pow(_BASE, -1, 1 << 64), _U)
            steps[0] = back[0] = 1
            self._powers, self._inverses = np.cumprod(steps), np.cumprod(back)

    def words(self, text: bytes) -> np.ndarray:
        """A hash of each word, from differences of one running sum over the bytes."""
        text = text.translate(_LOWERED)
        found, start = [], 0
        while start < len(text):
            end = text.find(b" ", start + _PIECE)
            end = len(text) if end < 0 else end
            found.append(self._piece_words(np.frombuffer(text[start:end], np.uint8)))
            start = end
        return np.concatenate(found) if found else np.empty(0, _U)

    def _piece_words(self, raw: np.ndarray) -> np.ndarray:
        self._grow(len(raw))
        inside = np.concatenate(([False], raw != 0x20, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, _U)
        np.cumsum((raw.astype(_U) + _U(1)) * self._powers[: len(raw)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted distinct hashes; fewer than five words are one shingle, no words none."""
        words = self.words(text)
        if not len(words):
            return words
        width = min(SHINGLE_WORDS, len(words))
        count = len(words) - width + 1
        hashed = np.full(count, width, _U)
        for k in range(width):
            hashed = mix(hashed + words[k : k + count])
        return np.unique(hashed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of each bin; empty bins take that of a bin chosen by hashing."""
    bins = (shingles >> _U(56)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    source = np.full(BINS, -1)
    source[bins[first]] = first  # sorted, so the first hash of a bin is its least
    filled = source.copy()
    attempt = 0
    while (empty := np.flatnonzero(filled < 0)).size:
        attempt += 1
        donors = (mix(empty.astype(_U) + _U(attempt << 8)) >> _U(56)).astype(np.int64)
        filled[empty] = source[donors]
    return shingles[filled]


def bucket_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band."""
    rows = least[: BANDS * BAND_BINS].reshape(BANDS, BAND_BINS)
    keys = np.arange(1, BANDS + 1, dtype=_U)
    for k in range(BAND_BINS):
        keys = mix(keys + rows[:, k])
    return keys


def _signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_digest, buckets) of every document."""

    def make():
        shingler = Shingler()

        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = [shingler.shingles(t) for t in utf8(texts)]
            none = np.empty(0, _U)
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                long_lists([bucket_keys(signature(s)) if len(s) else none for s in sets]),
            ]

        return compute

    fields = [
        StructField("n_shingles", LongType()),
        StructField("set_digest", BinaryType()),
        StructField("buckets", ArrayType(LongType())),
    ]
    return annotate(documents, "text", make, fields, drop=("text",))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    return storage.store(df.sparkSession, df, storage.fresh_location(df.sparkSession, name))


def _open_bands(members: DataFrame) -> DataFrame:
    """(id, open): one bit for each band on which a document meets another component.

    ``members`` has (id, component, buckets).
    """
    banded = members.select("id", "component", F.posexplode("buckets").alias("band", "bucket"))
    met = banded.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    met = _stored(met.where("low < high").select("bucket"), "open-bands")
    return banded.join(met, "bucket").groupBy("id").agg(F.expr("bit_or(shiftleft(1L, band))").alias("open"))


def _finer_buckets() -> Column:
    """Keys of the finer buckets whose bands are all open; no other one holds two components."""

    def joined(number: int, distances: tuple[int, ...]) -> Column:
        def bands(at: Column) -> list[Column]:
            return [at, *((at + d) % BANDS for d in distances)]

        def is_open(at: Column) -> Column:
            return reduce(and_, (F.getbit("open", band) == 1 for band in bands(at)))

        def key(at: Column) -> Column:
            return F.xxhash64(F.lit(number), *(F.get("buckets", band) for band in bands(at)))

        return F.transform(F.filter(F.sequence(F.lit(0), F.lit(BANDS - 1)), is_open), key)

    return F.flatten(F.array(*(joined(n, distances) for n, distances in enumerate(FINER))))


def finer_members(banded: DataFrame) -> DataFrame:
    """(id, component, bucket) of the finer buckets in which components can meet.

    ``banded`` has (id, component, buckets).
    """
    return banded.join(_open_bands(banded), "id").select(
        "id", "component", F.explode(_finer_buckets()).alias("bucket")
    )


def star_edges(members: DataFrame) -> DataFrame:
    """Distinct (a, b), a < b: each member of a bucket with its smallest id.

    ``members`` has (id, bucket).
    """
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("high"))
    centres = _stored(centres.where("centre < high").select("bucket", "centre"), "centres")
    return _edges(members.join(centres, "bucket").where("id <> centre"))


def drawn_edges(members: DataFrame) -> DataFrame:
    """Distinct (a, b), a < b: members of a bucket with a centre from another component.

    ``members`` has (id, bucket, component). The centre depends on the bucket: XOR
    with the key is an order of its own for each bucket. A link inside a component
    would join nothing, so it isn't looked for.
    """
    rank = F.struct(F.col("id").bitwiseXOR(F.col("bucket")), "id", "component")
    centres = members.groupBy("bucket").agg(
        F.min(rank).alias("drawn"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    centres = centres.where("low < high").select(
        "bucket", F.col("drawn.id").alias("centre"), F.col("drawn.component").alias("centre_component")
    )
    met = members.join(_stored(centres, "centres"), "bucket").where("component <> centre_component")
    return _edges(met)


def _edges(met: DataFrame) -> DataFrame:
    return met.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def compared(edges: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(a, b, linked): whether two documents share ``percent`` of their joint shingles."""
    left = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = F.size("of_a") + F.size("of_b")
    sized = edges.join(right, "b").join(left, "a").select("a", "b", both.alias("both"), shared.alias("n"))
    return sized.select(
        "a", "b", (100 * F.col("n") >= percent * (F.col("both") - F.col("n"))).alias("linked")
    )


def _compared_again(edges: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """As ``compared``, for few edges: only the sets at their ends are shuffled."""
    edges = _stored(edges, "candidates")
    ends = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    return _stored(compared(edges, shingles.join(ends, "id", "left_semi"), percent), "compared")


def _components(sets: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all linked documents."""
    members = sets.select(F.col("first_id").alias("id"), F.explode("buckets").alias("bucket"))
    edges = _stored(star_edges(members), "candidates")
    ends = edges.select(F.explode(F.array("a", "b")).alias("id"))
    shingles = _stored(sets_of(documents, ends, lambda: Shingler().shingles), "shingle-sets")
    tested = _stored(compared(edges, shingles, percent), "compared")

    refused = tested.where("NOT linked").select("a").distinct()
    unsettled = tested.join(refused, "a", "left_semi")
    unsettled = unsettled.select(F.explode(F.array("a", "b")).alias("first_id")).distinct()
    components = connected_components(tested.where("linked").select("a", "b"))
    known = components.withColumnRenamed("node", "first_id")
    banded = sets.join(unsettled, "first_id", "left_semi").join(known, "first_id", "left").select(
        F.col("first_id").alias("id"), F.coalesce("component", "first_id").alias("component"), "buckets"
    )
    finer = _stored(finer_members(banded), "finer-buckets")
    more = drawn_edges(finer).join(tested, ["a", "b"], "left_anti")
    more = _compared_again(more, shingles, percent)
    tested = tested.union(more)

    links = more.where("linked").select("a", "b")
    components = connected_components(components.toDF("a", "b").union(links))
    while True:
        finer = _stored(_with_busiest_centres(finer, tested, components), "open-buckets")
        more = finer.where("component <> centre_component").select(
            F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")
        )
        more = more.distinct().join(tested, ["a", "b"], "left_anti")
        more = _compared_again(more, shingles, percent)
        links = more.where("linked").select("a", "b")
        if links.isEmpty():
            return components
        tested = tested.union(more)
        components = connected_components(components.toDF("a", "b").union(links))


def _with_busiest_centres(members: DataFrame, tested: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with the centre to compare them with.

    The centre is the member with the most links. It is not among the rows, so
    that the next call with them chooses another one.
    """
    ends = tested.where("linked").select(F.explode(F.array("a", "b")).alias("id"))
    degrees = ends.groupBy("id").agg(F.count("*").alias("n_links"))
    standing = degrees.join(components.withColumnRenamed("node", "id"), "id")
    seen = members.select("id", "bucket").join(standing, "id", "left").select(
        "id",
        "bucket",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    drawn = F.col("id").bitwiseXOR(F.col("bucket"))  # settles ties in an order of each bucket
    centres = seen.groupBy("bucket").agg(
        F.max(F.struct("n_links", drawn.alias("drawn"), "id", "component")).alias("busiest"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    centres = centres.where("low < high").select(
        "bucket",
        F.col("busiest.id").alias("centre"),
        F.col("busiest.component").alias("centre_component"),
    )
    return seen.join(_stored(centres, "centres"), "bucket").where("id <> centre").drop("n_links")


def near_duplicate_groups(
    documents: DataFrame, percent: int = SIMILARITY_PERCENT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id that links reach,
    and only that document is ``kept``. A document without words is linked
    with nothing. Rows that share an id count as one document, so their links
    are joined and they share their verdict. A row without an id can only be
    an exact copy: it is kept unless a document with an id has its words.
    Columns of ``documents`` named in ``keep`` follow in the result.
    """
    own = documents.select("doc_id", "text")
    marked = _stored(_signatures(documents.select("doc_id", "text", *keep)), "signatures")
    sets = marked.where("n_shingles > 0").groupBy("set_digest").agg(
        F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets")
    )
    sets = _stored(sets, "distinct-sets")
    components = _components(sets.where("first_id IS NOT NULL"), own, percent)
    groups = sets.select("set_digest", "first_id").join(
        components.withColumnRenamed("node", "first_id"), "first_id", "left"
    )
    groups = groups.select("set_digest", F.coalesce("component", "first_id").alias("component_id"))
    found = marked.drop("buckets").join(groups, "set_digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
        *keep,
    )
