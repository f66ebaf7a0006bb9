"""Removing passages of several lines that repeat across documents.

Fixed blocks of lines would miss a passage that starts one line later in
another document. So the content decides where a text is cut: each line gets a
hash, a rolling hash covers every two neighbouring lines, and a chunk reaches as
far as its rolling hashes follow each other in the same earlier place, too.
Whatever stands around a passage, its chunk starts and ends at the passage's own
first and last line, even if it has only two.

Rolling hashes are counted over all documents. Only lines under a repeated one
are compared, byte by byte. Lines where a repeated hash occurs first always stay,
and chunks never share a line, so each chunk that goes still stands in one piece
where it occurred first. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources import storage

ROLLING = ["hash", "next_hash"]


def let(value: Column, body) -> Column:
    """``body`` of ``value``, with the value computed once per row."""
    return F.transform(F.array(value), body).getItem(0)


def rolling_hashes(text: Column) -> Column:
    """Array of (at, start, end, hash, next_hash), one for each two neighbouring lines.

    Blank lines are passed over, so a pair may have some between its lines:
    ``at`` counts the other lines, ``start`` and ``end`` are line numbers. The
    hash that rolls is the two line hashes side by side.
    """

    def hashed(line: Column, at: Column) -> Column:
        filled = line.rlike(r"[^\x20\x09-\x0D]")
        return F.when(filled, F.struct(at.alias("at"), F.xxhash64(line).alias("hash")))

    def pairs(lines: Column) -> Column:
        def pair(line: Column, k: Column) -> Column:
            before = F.get(lines, k)
            return F.struct(
                k.alias("at"),
                before["at"].alias("start"),
                line["at"].alias("end"),
                before["hash"].alias("hash"),
                line["hash"].alias("next_hash"),
            )

        return F.transform(F.slice(lines, 2, F.size(lines)), pair)

    lines = F.transform(F.split(text, "\n"), hashed)
    return let(F.filter(lines, lambda line: line.isNotNull()), pairs)


def _same_document(documents: DataFrame, found: DataFrame) -> Column:
    same_id = documents["doc_id"].eqNullSafe(found["_id"])
    return same_id & (F.xxhash64(documents["text"]) == found["_hash"])


def _ambiguous_hashes(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Line hashes that different lines share, found by comparing the lines themselves."""
    places = repeated.groupBy("_id", "_hash").agg(
        F.array_union(F.collect_set("start"), F.collect_set("end")).alias("_places")
    )
    own = documents.select("doc_id", "text")
    lines = own.join(places, _same_document(own, places)).select(
        F.explode(
            let(F.split("text", "\n"), lambda x: F.transform("_places", lambda at: F.get(x, at)))
        ).alias("line")
    )
    lines = lines.distinct().groupBy(F.xxhash64("line").alias("hash"))
    return lines.agg(F.count("*").alias("n")).where("n > 1").select("hash")


def chunks(pairs: Column) -> Column:
    """Runs of pairs that follow each other both here and where they occurred first.

    ``pairs`` are a document's repeated pairs in order. A chunk has its first and
    last pair, and whether the next chunk must keep the line that both share.
    """

    def follows(pair: Column, before: Column) -> Column:
        together = (pair["at"] == before["at"] + 1) & pair["origin"].eqNullSafe(before["origin"])
        return F.coalesce(together, F.lit(False))

    def bounds(pairs: Column) -> Column:
        first = F.filter(pairs, lambda p, i: (i == 0) | ~follows(p, F.get(pairs, i - 1)))
        last = F.filter(pairs, lambda p, i: ~follows(F.get(pairs, i + 1), p))
        return F.zip_with(first, last, lambda p, q: F.struct(p.alias("first"), q.alias("last")))

    def with_next(found: Column) -> Column:
        def add(chunk: Column, i: Column) -> Column:
            after = F.get(found, i + 1)["first"]
            yields = ~after["later"] & (after["at"] == chunk["last"]["at"] + 1)
            return F.struct(
                chunk["first"].alias("first"),
                chunk["last"].alias("last"),
                F.coalesce(yields, F.lit(False)).alias("yields"),
            )

        return F.transform(found, add)

    return let(let(pairs, bounds), with_next)


def removable_lines(pairs: Column) -> Column:
    """Numbers of the lines in later chunks, after giving each shared line to one chunk.

    A line goes to the chunk that stays, else to the earlier one. A chunk with a
    single line left is no passage of several lines any more and stays.
    """

    def take(state: Column, chunk: Column) -> Column:
        first, last, yields = chunk["first"], chunk["last"], chunk["yields"]
        shared = state["taken"] >= first["at"]
        n_lines = last["at"] - first["at"] + 2 - shared.cast("int") - yields.cast("int")
        goes = first["later"] & (n_lines >= 2)
        lines = F.sequence(
            F.when(shared, first["end"]).otherwise(first["start"]),
            F.when(yields, last["start"]).otherwise(last["end"]),
        )
        return F.struct(
            F.when(goes | ~first["later"], last["at"] + 1).otherwise(state["taken"]).alias("taken"),
            F.when(goes, F.concat(state["removed"], F.array(lines)))
            .otherwise(state["removed"])
            .alias("removed"),
        )

    nothing = F.struct(
        F.lit(-1).alias("taken"), F.array().cast("array<array<int>>").alias("removed")
    )
    return F.aggregate(chunks(pairs), nothing, take, lambda state: F.flatten(state["removed"]))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(_id, _hash, _removed): line numbers that lie in later occurrences of a passage."""
    spark = documents.sparkSession
    rolled = documents.where("text IS NOT NULL").select(
        F.col("doc_id").alias("_id"),
        F.xxhash64("text").alias("_hash"),
        F.inline(rolling_hashes(F.col("text"))),
    )
    place = F.struct("_id", "_hash", "at")
    first = rolled.groupBy(ROLLING).agg(F.min(place).alias("source"), F.max(place).alias("last"))
    first = first.where("source <> last").select(*ROLLING, "source")
    # Neighbouring pairs have one origin if they are neighbours in their first place, too.
    origin = F.struct("source._id", "source._hash", (F.col("source.at") - F.col("at")).alias("shift"))
    repeated = rolled.join(first, ROLLING).select(
        *rolled.columns, (place != F.col("source")).alias("later"), origin.alias("origin")
    )
    repeated = storage.store(spark, repeated, storage.fresh_location(spark, "repeated-lines"))
    ambiguous = storage.store(
        spark,
        _ambiguous_hashes(documents, repeated),
        storage.fresh_location(spark, "ambiguous-lines"),
    )
    certain = repeated.join(ambiguous, "hash", "left_anti")
    certain = certain.join(ambiguous.withColumnRenamed("hash", "next_hash"), "next_hash", "left_anti")
    pair = F.struct("at", "start", "end", "later", "origin")
    found = certain.groupBy("_id", "_hash").agg(
        F.max("later").alias("any_later"), F.array_sort(F.collect_set(pair)).alias("pairs")
    )
    found = found.where("any_later").select(
        "_id", "_hash", removable_lines(F.col("pairs")).alias("_removed")
    )
    return found.where(F.size("_removed") > 0)


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """The documents without repeated chunks, plus ``n_removed_lines``.

    Repeats inside one document count as well. A line that repeats alone,
    between other neighbours, stays. Texts without repeats keep every byte;
    NULL stays NULL. Of equal documents of several lines, the one with the
    smallest id keeps its text and the others lose theirs, but for single lines
    where the text repeats itself. Rows equal in id and text are one document
    and keep the same text. Should two different lines have one hash, passages
    with either stay. Other columns pass through, whatever their names; a column
    named ``n_removed_lines`` is replaced.
    """
    columns = [c for c in documents.columns if c.lower() != "n_removed_lines"]
    # The row travels as one struct, so that its columns may have any name.
    rows = documents.select(F.struct(*columns).alias("row"))
    removed = repeated_lines(documents)
    same_id = F.col("row.doc_id").eqNullSafe(F.col("_id"))
    rows = rows.join(removed, same_id & (F.xxhash64("row.text") == F.col("_hash")), "left")

    def without_removed(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        left = F.array_except(numbers, F.col("_removed"))
        return F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")

    text = F.when(F.col("_removed").isNull(), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), without_removed)
    )
    return rows.select(
        *(text.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in columns),
        F.coalesce(F.array_size("_removed"), F.lit(0)).cast("long").alias("n_removed_lines"),
    )
