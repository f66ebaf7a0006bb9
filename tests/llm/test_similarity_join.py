"""The similarity join against all pairs, on texts and sets made up for the test."""

import random

import numpy as np
import pytest

from shelfcast.llm import similarity_join
from shelfcast.llm.similarity_join import (
    block_keys,
    difference_keys,
    least_common,
    similar_groups,
    too_different,
)


def shingle_set(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lowered.split()
    width = min(3, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def linked(a, b, percent):
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def smallest_reachable(sets, percent):
    label = list(range(len(sets)))
    links = [(i, j) for i in label for j in range(i) if linked(sets[i], sets[j], percent)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def edited_copies(rng, size, count, most_edits, vocabulary):
    """Copies of one text, many of them just above or below the threshold."""
    base = rng.choices(vocabulary, k=size)
    yield " ".join(base)
    for _ in range(count):
        copy = list(base)
        for _ in range(rng.randint(0, most_edits)):
            copy[rng.randrange(size)] = rng.choice(vocabulary)
        yield " ".join(copy[: size - rng.choice((0, 0, 0, 2, 9))])


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "PAIRED_MEMBERS", 12)  # so that many buckets are divided
    rng = random.Random(11)
    vocabulary = [f"w{n}é" for n in range(500)]
    texts = [None, "", " \n", "One", "one", "a b", "A\tb", "a b c", "x" * 100_000, "a b c"]
    texts += edited_copies(rng, 300, 150, 8, vocabulary)
    texts += edited_copies(rng, 60, 60, 2, vocabulary)
    phrase = " ".join(rng.choices(vocabulary, k=12))
    texts += [f"{phrase} {' '.join(rng.choices(vocabulary, k=9))}" for _ in range(60)]
    rng.shuffle(texts)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id long")
    sets = [shingle_set(t) for t in texts]
    label = smallest_reachable(sets, 90)
    sizes = np.bincount(label)
    assert sizes.max() > 40 and (sizes == 1).sum() > 60
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(df, percent=90).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in range(len(texts))}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_links_beside_the_centre_share_a_difference(percent):
    rng = np.random.default_rng(percent)
    checked = 0
    for _ in range(150):
        level = np.sort(rng.integers(0, 60, 140)) << 55
        universe = level + np.arange(140)
        core = rng.permutation(140)[: rng.integers(20, 90)]

        def variant():
            kept = core[rng.random(len(core)) < rng.uniform(0.8, 1)]
            return np.sort(universe[np.union1d(kept, rng.permutation(140)[: rng.integers(0, 9)])])

        centre, *group = (variant() for _ in range(14))
        keys = [difference_keys(x, centre, percent) for x in group]
        for i, x in enumerate(group):
            for j, y in enumerate(group[:i]):
                common = len(np.intersect1d(x, y))
                if common >= least_common(len(x), len(y), percent):
                    assert not too_different(x, y, percent)
                    if not (keys[i][0] and keys[j][0]):
                        checked += 1
                        assert np.array_equal(x, y) or len(np.intersect1d(keys[i][2], keys[j][2]))
    assert checked > 50


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (4, "A b c d"), (None, "only here"), (6, None)]
    found = similar_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(4, 2, 4), (6, 0, 6), (None, 1, None), (None, 2, 4)]


@pytest.mark.parametrize("percent", [60, 85, 90])
def test_linked_sets_share_a_block_and_others_do_not(percent):
    rng = np.random.default_rng(percent)
    for _ in range(2000):
        a = int(np.exp(rng.uniform(0, 6.5)))
        b = int(rng.integers(a, 100 * a // percent + 1))
        common = least_common(a, b, percent)
        if common < b:
            hashes = rng.integers(0, 1 << 64, a + b - common, dtype=np.uint64)
            x, y = np.sort(hashes[:a]), np.sort(np.concatenate((hashes[:common], hashes[a:])))
            assert len(np.intersect1d(block_keys(x, percent), block_keys(y, percent)))
    # Texts that share one phrase, however many they are, don't become candidates.
    phrase = rng.integers(0, 1 << 64, 20, dtype=np.uint64)
    others = (np.sort(np.append(phrase, rng.integers(0, 1 << 64, 400, dtype=np.uint64))) for _ in range(500))
    _, counts = np.unique(np.concatenate([block_keys(x, 90) for x in others]), return_counts=True)
    assert (counts > 1).sum() < 50


def test_copies_of_one_text_are_not_all_compared_with_each_other(spark, monkeypatch):
    rng = random.Random(8)
    original = [f"w{n}" for n in range(300)]
    texts = [" ".join(original)]
    for n in range(50):
        copy = list(original)
        copy[rng.randrange(300)] = f"c{n}"
        texts.append(" ".join(copy))
    compared = []
    verified = similarity_join._verified

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return verified(pairs, sets, percent)

    monkeypatch.setattr(similarity_join, "_verified", counted)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similarity_join.similar_groups(df, percent=90).collect()
    assert len(found) == 51 and {row["component_id"] for row in found} == {0}
    assert sum(compared) < 3 * len(texts)  # all pairs are 1,275
