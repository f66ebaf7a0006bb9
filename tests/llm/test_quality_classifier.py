"""The line field against sums over all labellings, and on texts made for the test."""

import itertools
import random

import numpy as np

from shelfcast.llm.quality_classifier import forward_backward, score, train


def test_forward_backward_equals_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5])
    odds, pairs = rng.normal(size=9), rng.normal(size=(2, 2))
    chance, expected = forward_backward(odds, lengths, pairs)
    want, counts, start = [], np.zeros((2, 2)), 0
    for n in lengths:
        total, good, joint = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(odds[start : start + n] @ np.array(labels, float) + sum(pairs[s] for s in steps))
            total += weight
            good += weight * np.array(labels)
            for s in steps:
                joint[s] += weight
        want += list(good / total)
        counts += joint / total
        start += n
    assert np.allclose(chance, want) and np.allclose(expected, counts)


def test_held_out_documents_and_odd_rows(spark):
    rng = random.Random(6)
    words = "a plain sentence of made up words goes on here with more to say".split()

    def text(good):
        lines = []
        for _ in range(rng.randint(1, 12)):
            line = rng.sample(words, 9)
            lines.append(" ".join(line) + "." if good else "!! ".join(line).upper() + " $$$")
        return "\n".join(lines)

    rows = [(n, text(n % 3 > 0), n % 3 > 0) for n in range(240)]
    df = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, int(good)) for i, _, good in rows[:160]] + [(None, 1), (5, None), (9999, 0)],
        "doc_id long, quality int",
    )
    field = train(df, labels)
    found = {r["doc_id"]: r["score"] for r in score(df, field).collect()}
    assert all((found[i] > 0.5) == good for i, _, good in rows[160:])
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("x" * 90_000,), ("\n" * 5000 + "a",)], "text string")
    assert all(0 <= r["score"] <= 1 for r in score(odd, field).collect())
    assert score(odd.limit(0), field).count() == 0
    unlearnt = train(df, labels.limit(0))
    assert {r["score"] for r in score(df, unlearnt).collect()} == {0.5}
