"""Quality rules applied as a short-circuit cascade, in Spark expressions only.

Every rule is a condition on the whole text that rejects a document. A
document needs only one rejection, so the rules are tried one after the other
and the first that rejects ends the work on that document. The best order puts
rules first that reject much for little work: each rule is timed on a sample,
its rejections are counted, and the rules are sorted by rejections per second.
The order decides how long the job takes, never which documents it keeps.

All measures are array and text functions inside one row, so nothing is
shuffled and a long document costs time in proportion to its length.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 2000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once per row."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def count_characters(text: Column, pattern: str) -> Column:
    """Number of characters that the character class ``pattern`` matches."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def word_characters(text_words: Column) -> Column:
    return F.length(F.array_join(text_words, "")).cast("long")


def symbols(text: Column) -> Column:
    return count_characters(text, r"[#*$%&|<>]")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(text_words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more."""

    def of_windows(hashes: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), let(hashes, covered)
        ).otherwise(F.lit(0).cast("long"))

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; their positions, in order,
        # give the number of words that they cover together.
        pairs = F.array_sort(
            F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        )
        return let(pairs, lambda p: length_covered(F.array_sort(repeated_positions(p))))

    def repeated_positions(pairs: Column) -> Column:
        def same(pair: Column, other: Column) -> Column:
            return F.coalesce(F.get(pairs, other)["hash"] == pair["hash"], F.lit(False))

        marked = F.filter(pairs, lambda pair, i: same(pair, i - 1) | same(pair, i + 1))
        return F.transform(marked, lambda pair: pair["at"])

    def length_covered(positions: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))
        return F.aggregate(
            positions,
            start,
            lambda seen, at: F.struct(
                (seen["total"] + at + window - F.greatest(at, seen["end"])).alias("total"),
                (at + window).alias("end"),
            ),
            lambda seen: seen["total"],
        )

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (window - 1)),
            lambda at: F.xxhash64(F.slice(hashes, at, window)),
        )

    hashed = F.transform(text_words, lambda word: F.xxhash64(word))
    return F.when(
        F.size(text_words) >= window, let(hashed, lambda h: let(windows(h), of_windows))
    ).otherwise(F.lit(0).cast("long"))


@dataclass(frozen=True)
class Rule:
    """``rejects`` turns the text into a condition that is true for bad texts."""

    name: str
    rejects: Callable[[Column], Column]


RULES = (
    Rule("too_few_words", lambda text: F.size(words(text)) < 20),
    Rule(
        "repeated_passages",
        lambda text: let(words(text), lambda w: 100 * repeated_words(w) > 30 * F.size(w)),
    ),
    Rule("symbols", lambda text: 10 * symbols(text) > F.size(words(text))),
    Rule(
        "repeated_lines",
        lambda text: 2 * duplicate_lines(text) > F.size(F.split(text, "\n")),
    ),
    Rule("capitals", lambda text: 10 * count_characters(text, r"\p{Lu}") > 4 * F.length(text)),
)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules sorted by rejections per second on up to SAMPLE_ROWS documents.

    The sample is the first rows that Spark reads, so that ordering costs the
    same on any table. An unlucky sample makes the cascade slower, not wrong.
    """
    sample = documents.select(F.coalesce("text", F.lit("")).alias("text")).limit(SAMPLE_ROWS)
    sample = sample.cache()
    sample.count()
    gains = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(F.col("text")))).first()[0]
        gains[rule.name] = rejected / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gains[rule.name])


def rejected_by(text: Column, ordered: list[Rule]) -> Column:
    """Name of the first rule that rejects the text, or NULL."""
    verdict = None
    for rule in ordered:
        rejects = rule.rejects(text)
        verdict = (F if verdict is None else verdict).when(rejects, rule.name)
    return verdict


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rejected_by``: the first rule that rejects a document, else NULL.

    NULL and empty texts have no words and are rejected as too short. Rows
    are judged one by one, so repeated rows share their verdict and an empty
    table stays empty. A column named ``rejected_by`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumn("rejected_by", rejected_by(text, order_rules(documents, rules)))


def accepted(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.where(rejected_by(text, order_rules(documents, rules)).isNull())


def measures(text: Column) -> Column:
    """Struct of the counts that the rules look at."""
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            word_characters(w).alias("word_chars"),
            symbols(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
