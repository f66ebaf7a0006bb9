"""Ranked search of a corpus for many items at once, without an index of it.

Every word of every item goes into one Aho-Corasick automaton, each between two
spaces that guard its boundaries. A document, with its separators turned into
spaces, runs through the automaton once, and every match counts towards the
frequency of a word. Each word leads to the items that have it, so one scan
scores a document for all items.

The corpus is scanned twice where it lies: once to count in how many documents
each word occurs, and once to score with those counts. Each task keeps the best
documents of each item, so what is shuffled depends on the number of items and
tasks, not on the corpus. Items reach the executors in blocks of bounded size;
more items need more scans, not more memory.

The score is a saturated word frequency, dampened by the document's length and
weighted by the word's rarity, in whole numbers, so that it is the same
everywhere.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm.arrow import slices, utf8
from shelfcast.session import ship_package

BEST = 10
ITEM_BYTES_PER_SCAN = 8 << 20
# Percentage by which a document's length dampens its word frequencies.
LENGTH_PERCENT = 90

_KEPT = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_LOWERED = bytes(0x20 if b not in _KEPT else b + 32 if 65 <= b <= 90 else b for b in range(256))
# Rows of the statistics that are no word: documents with a word, and all their words.
_DOCUMENTS, _WORDS = -1, -2


class ItemScanner:
    """Counts in texts the words of a set of items."""

    def __init__(self, terms: list[bytes]):
        self._automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self._automaton.add_word(f" {term.decode('latin-1')} ", number)
        if terms:
            self._automaton.make_automaton()

    def count(self, text: bytes) -> tuple[int, Counter]:
        """The number of words in ``text``, and how often each item word occurs."""
        spaced = b" " + text.translate(_LOWERED) + b" "
        blank = np.frombuffer(spaced, np.uint8) == 0x20
        n_words = int(np.count_nonzero(blank[:-1] & ~blank[1:]))
        if not n_words or not len(self._automaton):
            return n_words, Counter()
        matches = self._automaton.iter(spaced.decode("latin-1"))
        return n_words, Counter(map(itemgetter(1), matches))


def item_terms(items: list[tuple]) -> tuple[list, list[bytes], list[np.ndarray]]:
    """(ids, words, items of each word) of (id, text) pairs; rows that share an id are one item."""
    ids: dict = {}
    holders = defaultdict(set)
    for item, text in items:
        number = ids.setdefault(item, len(ids))
        for term in text.translate(_LOWERED).split():
            holders[term].add(number)
    terms = sorted(holders)
    return list(ids), terms, [np.array(sorted(holders[t])) for t in terms]


def _statistics(documents: DataFrame, shared) -> dict[int, int]:
    """In how many documents each word occurs, by its number, and the two totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = ItemScanner(shared.value[1])
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in utf8(part.column("text")):
                    n_words, found = scanner.count(text)
                    seen.update(found.keys())
                    seen[_DOCUMENTS] += n_words > 0
                    seen[_WORDS] += n_words
        columns = [pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    counted = documents.select("text").mapInArrow(run, "term long, n long")
    # One row for each word of the items, which are a block of bounded size.
    return dict(map(tuple, counted.groupBy("term").agg(F.sum("n")).collect()))


class Leaders:
    """The best documents of each item: highest score, then lowest id, those without id last."""

    def __init__(self, n_items: int, best: int):
        self._best = best
        self._heaps: list[list] = [[] for _ in range(n_items)]
        self._least = np.ones(n_items, np.int64)  # a score of 0 never counts

    def add(self, doc_id: int | None, scores: np.ndarray) -> None:
        entry_id = (doc_id is not None, -(doc_id or 0))
        for item in np.flatnonzero(scores >= self._least).tolist():
            heap, entry = self._heaps[item], (int(scores[item]), *entry_id)
            if len(heap) < self._best:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self._best:
                self._least[item] = heap[0][0]

    def rows(self) -> Iterator[tuple[int, int | None, int]]:
        """(item, document, score), in no order."""
        for item, heap in enumerate(self._heaps):
            for score, has_id, negated in heap:
                yield item, -negated if has_id else None, score


def _leading(documents: DataFrame, shared, statistics: dict[int, int], schema: StructType, best: int) -> DataFrame:
    """Each task's best documents of each item."""
    n_docs, n_all = statistics.get(_DOCUMENTS, 0), statistics.get(_WORDS, 0)
    id_type = to_arrow_type(schema["item_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, holders = shared.value
        scanner = ItemScanner(terms)
        weights = [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * statistics.get(t, 0) + 1)))
            for t in range(len(terms))
        ]
        leaders = Leaders(len(ids), best)
        for batch in batches:
            for part in slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), utf8(part.column("text"))):
                    n_words, found = scanner.count(text)
                    if not found:
                        continue
                    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n_words * n_docs // n_all
                    values = [
                        weights[t] * (1_000_000_000 * tf // (1000 * tf + 8 * length)) for t, tf in found.items()
                    ]
                    lists = [holders[t] for t in found]
                    scores = np.zeros(len(ids), np.int64)
                    np.add.at(scores, np.concatenate(lists), np.repeat(values, [len(held) for held in lists]))
                    leaders.add(doc_id, scores)
        rows = list(leaders.rows())
        columns = [
            pa.array([ids[r[0]] for r in rows], id_type),
            pa.array([r[1] for r in rows], pa.int64()),
            pa.array([r[2] for r in rows], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, schema.names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def search(documents: DataFrame, items: DataFrame, best: int = BEST,
           item_bytes_per_scan: int = ITEM_BYTES_PER_SCAN) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of every item.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased; an item's words count once each. Only documents that share a
    word with the item are ranked, equal scores by ascending ``doc_id``. NULL
    and empty texts have no words, so they match nothing. Repeated documents
    are ranked one by one, those without an id after their equals. Rows of
    ``items`` that share an id, or have none, are one item. Other columns are
    not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    schema = StructType([
        StructField("item_id", items.schema["item_id"].dataType),
        StructField("doc_id", LongType()),
        StructField("score", LongType()),
    ])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scans = 1 + size // item_bytes_per_scan
    turn = F.pmod(F.xxhash64("item_id"), F.lit(scans))
    found = []
    for k in range(scans):
        rows = items.where(turn == k).where("text IS NOT NULL").select("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(item_terms([(r[0], r[1].encode()) for r in rows]))
        found.append(_leading(documents, shared, _statistics(documents, shared), schema, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
