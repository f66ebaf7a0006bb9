"""Document quality from a conditional random field over lines.

Every line is good or bad. What it looks like (words, symbols, capitals,
repeats), what its neighbours look like, and the labels beside it decide which.
Forward-backward sums over all labellings give each line's chance of being
good, and their mean, weighted by line length, is the document's score.

The field is fitted on a bounded sample of labelled documents, every line taking
its document's label. Only line features of that sample reach the driver.
Scoring runs over all documents where they lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from shelfcast.llm.arrow import annotate, utf8

SAMPLE_DOCUMENTS = 4000
STEPS = 150

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_STOPS = b".,;:?"
_SPACES = b" \t\n\r\x0b\x0c"
_OWN = 10  # features of the line itself, the first of which is its length in bytes


def line_features(text: bytes) -> np.ndarray:
    """One row per line that has a word."""
    rows, seen = [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, count = len(line), len(words)
        letters = size - len(line.translate(None, _LETTERS))
        capitals = size - len(line.translate(None, _UPPER))
        digits = size - len(line.translate(None, _DIGITS))
        stops = size - len(line.translate(None, _STOPS))
        spaces = size - len(line.translate(None, _SPACES))
        rows.append(
            (
                size,
                np.log1p(count),
                letters / count / 10,
                capitals / count,
                digits / count,
                stops / count,
                (size - letters - digits - stops - spaces) / count,
                len(set(words)) / count,
                (1 - len(set(words)) / count) * np.log1p(count),
                line in seen,
            )
        )
        seen.add(line)
    return np.array(rows, np.float32).reshape(-1, _OWN)


@dataclass(frozen=True)
class LineField:
    """Weights of the features for a good line, and of neighbouring labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray  # pairs[a, b]: label a followed by label b

    def inputs(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scaled features of each line, of the one before and of the one after, and 1."""
        own = np.clip((rows[:, 1:] - self.mean) / self.scale, -4, 4)
        ends = np.cumsum(lengths)
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        before[(ends - lengths)[lengths > 0]] = 0
        after[ends[lengths > 0] - 1] = 0
        return np.hstack((own, before, after, np.ones((len(own), 1))))


def forward_backward(
    good: np.ndarray, lengths: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line being good, and the expected count of label pairs.

    ``good`` holds the log-odds of the lines of all documents, one after the
    other. All documents take a step at a time, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    odds = np.clip(good, -30, 30)
    local = np.stack((np.exp(-odds / 2), np.exp(odds / 2)), axis=1)
    step = np.exp(pairs)
    forward, backward = np.ones((len(good), 2)), np.ones((len(good), 2))
    for t in range(longest):
        at = starts[: active[t]] + t
        value = local[at] * (forward[at - 1] @ step if t else 1.0)
        forward[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        value = (local[at + 1] * backward[at + 1]) @ step.T
        backward[at] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    chance = both[:, 1] / both.sum(axis=1)
    inner = np.ones(len(good), bool)
    inner[(np.cumsum(lengths) - 1)[lengths > 0]] = False
    at = np.flatnonzero(inner)
    joint = forward[at, :, None] * step * (local[at + 1] * backward[at + 1])[:, None, :]
    return chance, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(documents: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> LineField:
    """Climb the likelihood of the labelled lines; both labels weigh the same.

    Without documents of both labels nothing can be learnt, and every line
    scores one half.
    """
    width = 3 * (_OWN - 1) + 1
    rows = np.concatenate([*documents, np.empty((0, _OWN), np.float32)]).astype(float)
    flat = LineField(np.zeros(_OWN - 1), np.ones(_OWN - 1), np.zeros(width), np.zeros((2, 2)))
    if len(set(labels.tolist())) < 2 or not len(rows):
        return flat
    lengths = np.array([len(d) for d in documents])
    mean, scale = rows[:, 1:].mean(axis=0), rows[:, 1:].std(axis=0) + 1e-3
    x = LineField(mean, scale, flat.weights, flat.pairs).inputs(rows, lengths)
    share = np.array([np.mean(labels == 0), np.mean(labels == 1)])
    y = np.repeat(labels, lengths)
    balance = 0.5 / share[y]
    same = np.bincount(labels, np.maximum(lengths - 1, 0), 2)
    theta, speed, power = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for k in range(1, steps + 1):
        pairs = theta[width:].reshape(2, 2)
        chance, expected = forward_backward(x @ theta[:width], lengths, pairs)
        slope = np.concatenate(
            (x.T @ (balance * (y - chance)), (np.diag(same) - expected).ravel())
        ) / len(rows) - 1e-3 * theta
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        theta += 0.05 * (speed / (1 - 0.9**k)) / (np.sqrt(power / (1 - 0.99**k)) + 1e-8)
    return LineField(mean, scale, theta[:width], theta[width:].reshape(2, 2))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit the field on up to ``sample`` documents of ``labels(doc_id, quality)``.

    The sample is drawn by a hash of the id. Labels other than 0 and 1, and
    those without a document, are passed over.
    """
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make():
        def compute(column: pa.Array) -> list[pa.Array]:
            rows = [line_features(t).ravel().tolist() for t in utf8(column)]
            return [pa.array(rows, pa.list_(pa.float32()))]

        return compute

    rows = annotate(
        texts, "text", make, [StructField("lines", ArrayType(FloatType()))], drop=("text",)
    ).collect()
    rows.sort(key=lambda r: (r["doc_id"], len(r["lines"])))
    features = [np.array(r["lines"], np.float32).reshape(-1, _OWN) for r in rows]
    return fit(features, np.array([r["quality"] for r in rows], int))


def score(documents: DataFrame, field: LineField, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score`` from 0 to 1 to every document; a text without words scores 0."""
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def make():
        model = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [line_features(t) for t in utf8(texts)]
            lengths = np.array([len(f) for f in found], int)
            rows = np.concatenate([*found, np.empty((0, _OWN), np.float32)]).astype(float)
            odds = model.inputs(rows, lengths) @ model.weights
            chance, _ = forward_backward(odds, lengths, model.pairs)
            document = np.repeat(np.arange(len(found)), lengths)
            total = np.bincount(document, rows[:, 0], len(found))
            good = np.bincount(document, rows[:, 0] * chance, len(found))
            return [pa.array(np.clip(good / np.maximum(total, 1), 0, 1), pa.float64())]

        return compute

    return annotate(documents, "text", make, [StructField("score", DoubleType())], drop)
