"""Finding benchmark passages in documents with Wu-Manber search over words.

Texts are compared as words: A-Z lower-cased, then runs of digits, letters and
characters beyond ASCII. A benchmark item is searched for by its windows of
ten consecutive words; a shorter item is one window of its own.

The search slides a window over a document's words. The last two words under
it form a block. The shift table says how far the window can move until that
block fits a test string; most blocks occur in none, and the window jumps nine
words. At shift zero, the bucket of the block names the few test strings that
end with it, and comparing word by word confirms or rejects each.

Documents are searched where they lie, without a shuffle. Test strings reach
the executors in blocks of items of bounded size, one pass per block, so a
large set of benchmarks needs more passes but no more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfcast.llm.arrow import annotate, utf8

WINDOW = 10
ITEM_BYTES_PER_PASS = 8 << 20

_SEPARATORS = {*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)} - set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWERED = bytes(0x20 if b in _SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))

SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def words(text: bytes) -> list[bytes]:
    return text.translate(_LOWERED).split()


class WuManber:
    """Search for many word sequences at once; ``found`` values may repeat."""

    def __init__(self, strings: dict[tuple[bytes, ...], set[str | None]]):
        by_length = defaultdict(list)
        for string, found in strings.items():
            by_length[len(string)].append((list(string), found))
        self._searches = [self._tables(n, group) for n, group in sorted(by_length.items())]

    @staticmethod
    def _tables(length: int, group: list) -> tuple:
        width = min(2, length)
        shifts: dict = {}
        buckets = defaultdict(list)
        for string, found in group:
            for end in range(width, length + 1):
                block = tuple(string[end - width : end])
                shifts[block] = min(shifts.get(block, length), length - end)
            buckets[tuple(string[-width:])].append((string, found))
        return length, width, shifts, buckets

    def search(self, text: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Every occurrence as (first word, word after it, what was found)."""
        for length, width, shifts, buckets in self._searches:
            free = length - width + 1
            end = length
            while end <= len(text):
                block = tuple(text[end - width : end])
                shift = shifts.get(block, free)
                if shift:
                    end += shift
                    continue
                here = text[end - length : end]
                for string, found in buckets[block]:
                    if string == here:
                        yield end - length, end, found
                end += 1


def windows(items: list[tuple[str | None, bytes]], size: int) -> dict[tuple[bytes, ...], set]:
    """The test strings of the items, each with the ids of its items."""
    strings = defaultdict(set)
    for item, text in items:
        item_words = words(text)
        for start in range(max(1, len(item_words) - size + 1) if item_words else 0):
            strings[tuple(item_words[start : start + size])].add(item)
    return strings


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching spans joined, in order."""
    joined: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1]["end"]:
            joined[-1]["end"] = max(end, joined[-1]["end"])
        else:
            joined.append({"start": start, "end": end})
    return joined


def find_benchmarks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    drop: tuple[str, ...] = (),
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to every document.

    ``hits`` are the spans of words covered by benchmark windows; ``items``
    are the ids (as text, sorted) of the items they belong to. NULL texts and
    items have no words and match nothing; an item without an id marks words
    but is not listed; items that share an id count as one. Repeated rows get
    equal results. Columns of those three names are replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // item_bytes_per_pass
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    listed = benchmark.select(F.col("item_id").cast("string"), "text")
    found = documents.drop("n_words", "hits", "items")
    for k in range(passes):
        rows = listed.where(turn == k).where("text IS NOT NULL").collect()  # bounded by the pass
        items = [(row[0], row[1].encode()) for row in rows]
        found = _one_pass(found, items, window, first=k == 0, drop=drop if k == passes - 1 else ())
    return found


def _one_pass(df: DataFrame, items: list, window: int, first: bool, drop: tuple) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(items)

    def make():
        search = WuManber(windows(shared.value, window)).search

        def compute(texts: pa.Array, *earlier: pa.Array) -> list[pa.Array]:
            counts, hits, ids = [], [], []
            before = zip(*(column.to_pylist() for column in earlier)) if earlier else None
            for text in utf8(texts):
                text_words = words(text)
                spans, found = [], set()
                if before:
                    old_spans, old_items = next(before)
                    spans, found = [(s["start"], s["end"]) for s in old_spans], set(old_items)
                for start, end, items_here in search(text_words):
                    spans.append((start, end))
                    found |= items_here
                counts.append(len(text_words))
                hits.append(merged(spans))
                ids.append(sorted(found - {None}))
            return [
                pa.array(counts, pa.int64()),
                pa.array(hits, _ARROW_SPANS),
                pa.array(ids, pa.list_(pa.string())),
            ]

        return compute

    fields = [
        StructField("n_words", LongType()),
        StructField("hits", SPANS),
        StructField("items", ArrayType(StringType())),
    ]
    return annotate(df, ("text",) if first else ("text", "hits", "items"), make, fields, drop)


def clean_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    # The row travels as a struct, so that no column of its own is replaced.
    rows = documents.select(F.struct("*").alias("document"), "text")
    found = find_benchmarks(rows, benchmark, window, drop=("text",))
    return found.where(F.size("hits") == 0).select("document.*")
